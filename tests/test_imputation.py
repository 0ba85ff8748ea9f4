"""Formula checks, the fills and the implausibility flag on small built rows."""

from __future__ import annotations

import random
import statistics

import pytest
from pyspark.sql import functions as F

from tillroll.operators import imputation as I
from tillroll.session import new_run_dir

SCHEMA = (
    "file_path string, seq int, record_id string, transaction_id string, branch_id string, order_channel string, payment_method string, "
    "order_items string, order_subtotal double, discount_applied double, total_amount double"
)


def frame(spark, rows):
    """Made-up sale rows with the given branch, codes, items and money fields."""
    full = [("f.json", i, f"r{i}", f"t{i}", *r) for i, r in enumerate(rows)]
    return spark.createDataFrame(full, SCHEMA)


def money(spark, triples, branch="BR-01"):
    return frame(spark, [(branch, "IN_STORE", "CASH", "burger", s, d, t) for s, d, t in triples])


def test_formula_matches_discounted_rows(spark):
    rows = [(6675.0, 0.2, 5340.0), (1000.0, 0.1, 900.0), (2500.0, 0.05, 2375.0), (800.0, 0.0, 800.0), (1234.5, 0.5, 617.25)]
    out = I.validate_formula(money(spark, rows)).first()
    assert (out.n_checked, out.n_match, out.match_rate) == (5, 5, 1.0)
    # Treating the rate as an amount would match none of the discounted rows.
    naive = [s - d for s, d, _ in rows if d > 0]
    assert all(abs(n - t) > 0.01 for n, (_, d, t) in zip(naive, [r for r in rows if r[1] > 0]))


def test_formula_with_nothing_checked(spark):
    out = I.validate_formula(money(spark, [(None, 0.1, 5.0)])).first()
    assert (out.n_checked, out.n_match, out.match_rate) == (0, 0, 0.0)


def test_mismatches_are_first_ten_in_order(spark):
    rows = [(100.0, 0.0, 50.0)] * 12 + [(100.0, 0.0, 100.0)]
    out = I.formula_mismatches(money(spark, rows)).collect()
    assert [r.seq for r in out] == list(range(10))
    assert all(r.predicted_total == 100.0 for r in out)


def test_solver_cases(spark):
    rows = [(1000.0, 0.1, None), (None, 0.1, 900.0), (500.0, 0.0, None), (None, None, 500.0), (None, 1.0, 10.0), (0.0, None, 5.0), (10.0, 0.1, 9.0)]
    got = {r.seq: (r.solved_field, r.solved_value) for r in I.solve_missing_field(money(spark, rows)).collect()}
    assert got[0] == ("total_amount", pytest.approx(900.0))
    assert got[1] == ("order_subtotal", pytest.approx(1000.0))
    assert got[2] == ("total_amount", 500.0)
    assert got[3] == (None, None)
    assert got[4] == ("order_subtotal", None)
    assert got[5] == ("discount_applied", None)
    assert got[6] == (None, None)


def test_algebraic_fill_respects_zero_and_null_discount(spark):
    rows = [(500.0, 0.0, None), (500.0, None, None), (400.0, 0.25, 123.0)]
    got = {r.seq: r for r in I.impute_algebraic(money(spark, rows)).collect()}
    assert (got[0].total_amount, got[0].total_amount_imputed, got[0].imputation_method) == (500.0, True, "algebraic")
    assert (got[1].total_amount, got[1].total_amount_imputed, got[1].imputation_method) == (None, False, None)
    assert (got[2].total_amount, got[2].total_amount_imputed) == (123.0, False)


def test_median_fill_uses_branch_then_overall(spark):
    rows = [
        ("BR-01", "IN_STORE", "CASH", "a", None, None, 100.0),
        ("BR-01", "IN_STORE", "CASH", "a", None, None, 300.0),
        ("BR-01", "IN_STORE", "CASH", "a", None, None, None),
        ("BR-02", "IN_STORE", "CASH", "a", None, None, None),
        (None, "IN_STORE", "CASH", "a", None, None, 1000.0),
        (None, "IN_STORE", "CASH", "a", None, None, None),
    ]
    filled = I.impute_algebraic(frame(spark, rows))
    got = {r.seq: r for r in I.impute_branch_median(filled).collect()}
    assert got[2].total_amount == 200.0 and got[2].imputation_method == "branch_median_fallback"
    assert got[3].total_amount == 300.0  # overall median of 100, 300, 1000
    assert got[5].total_amount == 300.0
    assert got[0].total_amount_imputed is False


def test_median_fill_without_known_totals_leaves_nulls(spark):
    filled = I.impute_algebraic(frame(spark, [("BR-01", "A", "B", "x", None, None, None)]))
    row = I.impute_branch_median(filled).first()
    assert (row.total_amount, row.total_amount_imputed, row.imputation_method) == (None, False, None)


def _flag_rows(spark, rows):
    df = spark.createDataFrame(
        [("f.json", i, *r) for i, r in enumerate(rows)],
        "file_path string, seq int, branch_id string, order_subtotal double, total_amount double, "
        "total_amount_imputed boolean, imputation_method string",
    )
    return {r.seq: r.imputation_flagged_implausible for r in I.flag_implausible(df).collect()}


def test_flag_total_above_subtotal_only_when_imputed(spark):
    got = _flag_rows(spark, [("BR-01", 100.0, 500.0, True, "regression"), ("BR-01", 100.0, 500.0, False, None)])
    assert got == {0: True, 1: False}


def test_flag_compares_with_the_observed_median_of_the_branch(spark):
    observed = [("BR-14", None, t, False, None) for t in (40.0, 44.0, 48.0)] + [("BR-02", None, 9000.0, False, None)]
    imputed = [("BR-14", None, t, True, "branch_median_fallback") for t in (131.0, 133.0, 15.0, 14.0)]
    got = _flag_rows(spark, observed + imputed)
    assert [got[i] for i in range(4, 8)] == [False, True, False, True]
    assert not any(got[i] for i in range(4))


def test_model_fills_unseen_codes_within_the_label_range(spark):
    known = [("BR-14" if i % 3 else "BR-02", "ONLINE", "POS", "suya wrap" + ", tea" * (i % 4), None, None, 100.0 + 50 * (i % 4)) for i in range(60)]
    missing = [("BR-14", "ONLINE", "POS", "suya wrap", None, None, None), ("BR-77", "PHONE", "CARD", "", None, None, None)]
    filled = I.impute_algebraic(frame(spark, known + missing))
    path = new_run_dir(spark, "test-model")
    fresh = I.impute_regression(filled, I.train_total_model(I.regression_training_set(filled), model_path=path))
    totals = {r.seq: r.total_amount for r in fresh.collect()}
    assert set(totals) == {60, 61} and all(100.0 <= t <= 250.0 for t in totals.values())
    assert totals[60] == pytest.approx(100.0, abs=25.0)
    assert {r.seq: r.total_amount for r in I.impute_regression(filled, I.load_total_model(path)).collect()} == totals


def test_no_model_below_thirty_rows(spark):
    rows = [("BR-01", "IN_STORE", "CASH", "a", 10.0, 0.0, 10.0)] * 29
    assert I.train_total_model(I.regression_training_set(frame(spark, rows))) is None


def test_n_items_counts_non_blank_entries(spark):
    rows = [("BR-01", "A", "B", text, 1.0, 0.0, 1.0) for text in ["a, b(x3), ,c", None, "", " , "]]
    got = [r.n_items for r in I.regression_training_set(frame(spark, rows)).orderBy("seq").collect()]
    assert got == [3, 0, 0, 0]


def test_fence_interpolates_and_flags(spark):
    subs = [1000.0 + 10 * i for i in range(10)] + [0.0, -50.0, 500000.0]
    df = money(spark, [(s, 0.0, s) for s in subs])
    got = {r.order_subtotal: r.anomaly for r in I.subtotal_anomalies(df).collect()}
    assert got == {0.0: "non_positive", -50.0: "non_positive", 500000.0: "implausibly_large"}
    vals = sorted(subs)
    q = statistics.quantiles(vals, n=4, method="inclusive")
    fence = I.subtotal_fence(df).first()
    assert fence.q1 == pytest.approx(q[0]) and fence.q3 == pytest.approx(q[2])


def test_fence_with_no_spread_is_the_maximum(spark):
    df = money(spark, [(100.0, 0.0, 100.0)] * 5 + [(100.0, 0.0, 100.0)])
    assert I.subtotal_fence(df).first().fence == 100.0
    assert I.subtotal_anomalies(df).count() == 0


def test_approximate_fence_is_close(spark):
    rng = random.Random(7)
    df = money(spark, [(round(rng.uniform(100, 20000), 2), 0.0, 1.0) for _ in range(3000)])
    exact = I.subtotal_fence(df).first()
    approx = I.approx_subtotal_fence(df).first()
    assert approx.fence == pytest.approx(exact.fence, rel=0.01)
    assert approx.n_over == df.filter(F.col("order_subtotal") > approx.fence).count()


def test_flagging_leaves_the_sales_where_they_are(spark, shuffles):
    fields = "branch_id string, order_subtotal double, total_amount double, total_amount_imputed boolean"
    sales = spark.createDataFrame([("a", None, 9.0, False), ("a", None, 90.0, True), ("b", None, 8.0, True)], fields)
    flagged = I.flag_implausible(sales)
    assert shuffles(flagged) == 0
    assert {(r.total_amount, r.imputation_flagged_implausible) for r in flagged.collect()} == {(9.0, False), (90.0, True), (8.0, False)}
