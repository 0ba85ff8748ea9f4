"""The cleaning run end to end on a few built records."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tillroll.plans.cleaning import clean_records
from tillroll.session import new_run_dir
from tillroll.sources.landing import TYPED_RECORD_SCHEMA

MENU = ["jollof rice", "burger", "coke", "zobo"]


def _records(spark):
    t = dt.datetime(2026, 6, 17, 12, 0)
    # Made-up raw records: sales with missing totals, a typo, an unknown branch, and one expense.
    base = {name: None for name in TYPED_RECORD_SCHEMA.fieldNames()}
    rows = []

    def sale(seq, branch, items, s, d, total):
        r = dict(base, record_id=f"r{seq}", record_type="SALE", batch_id="B1", branch_id=branch,
                 branch_name="stale name", transaction_id=f"T{seq}", order_channel="ONLINE",
                 order_items=items, order_subtotal=s, discount_applied=d, total_amount=total,
                 payment_method="CASH", transaction_status="COMPLETED", order_source="ONLINE",
                 customer_arrival_time=t, customer_departure_time=t + dt.timedelta(minutes=20), ingested_at=t)
        rows.append(("b.json", seq, *[r[n] for n in TYPED_RECORD_SCHEMA.fieldNames()]))

    sale(0, "BR-01", "burgr(x2), coke", 100.0, 0.1, 90.0)
    sale(1, "BR-01", "zobo", 200.0, 0.0, 200.0)
    sale(2, "BR-01", "jollof rice", 300.0, None, None)   # no formula fill: median
    sale(3, "BR-02", "coke", 50.0, 0.2, None)            # formula fill: 40
    sale(4, "BR-99", "coke", None, None, None)           # unknown branch: overall median
    exp = dict(base, record_id="e1", record_type="EXPENSE", batch_id="B1", branch_id="BR-02", amount=10.0, ingested_at=t)
    rows.append(("b.json", 5, *[exp[n] for n in TYPED_RECORD_SCHEMA.fieldNames()]))
    schema = "file_path string, seq int, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in TYPED_RECORD_SCHEMA.fields)
    return spark.createDataFrame(rows, schema)


def test_cleaning_run_with_median_fallback(spark):
    raw = _records(spark)
    outlets = spark.createDataFrame(
        [("BR-01", "Ember Kitchen One", "Ada"), ("BR-02", "Ember Kitchen Two", "Bo")],
        "branch_id string, branch_name string, branch_manager string",
    )
    menu = spark.createDataFrame([(i + 1, i, n) for i, n in enumerate(MENU)], "menu_item_id int, menu_pos int, item_name string")
    result = clean_records(raw, outlets, menu, new_run_dir(spark, "test-cleaning"))
    assert result.model_path is None and result.medians_path is not None
    got = {r.seq: r for r in result.sales.collect()}
    assert len(got) == 5
    assert got[0].order_items_clean == "burger(x2), coke" and got[0].order_items_typo_fixed
    assert got[0].branch_name == "Ember Kitchen One" and got[4].branch_name is None
    assert got[3].total_amount == 40.0 and got[3].imputation_method == "algebraic"
    # BR-01 known totals 90 and 200; the overall median of 90, 200, 40 is 90.
    assert got[2].total_amount == 145.0 and got[2].imputation_method == "branch_median_fallback"
    assert got[4].total_amount == 90.0 and got[4].imputation_method == "branch_median_fallback"
    summary = result.summary.first()
    assert (summary.n_raw, summary.n_sales, summary.n_expenses) == (6, 5, 1)
    assert (summary.n_typo_fixed_orders, summary.n_algebraic, summary.n_fallback) == (1, 1, 2)
    stages = {r.stage for r in result.profiles.select("stage").distinct().collect()}
    assert stages == {"raw", "cleaned"}
    assert result.expenses.filter(F.col("branch_name") == "Ember Kitchen Two").count() == 1


def test_saved_run_writes_outputs_and_profiles(spark, small_dir):
    from tillroll.plans.cleaning import run_cleaning

    result = run_cleaning(spark, small_dir, save=True)
    out = result.sales.inputFiles()[0].rsplit("/cleaned_sales/", 1)[0] + "/output"
    stages = {r.stage for r in spark.read.parquet(f"{out}/quality_profiles").select("stage").distinct().collect()}
    assert stages == {"raw", "cleaned"}
    assert spark.read.parquet(f"{out}/summary").count() == 1
    assert spark.read.parquet(f"{out}/expense_profile").count() == 14
    assert result.model_path is not None or result.medians_path is not None


def test_a_run_without_missing_totals_fits_nothing(spark, small_dir):
    from tillroll.plans.cleaning import clean_records
    from tillroll.plans.feed import read_batches
    from tillroll.session import new_run_dir
    from tillroll.sources.dimensions import menu_dimension
    from tillroll.sources.tables import Tables

    t = Tables(spark, small_dir)
    raw = read_batches(spark, small_dir).where("record_type != 'SALE' or total_amount is not null")
    result = clean_records(raw, t.outlets, menu_dimension(t.menu_catalog), new_run_dir(spark, "test-complete"))
    assert result.model_path is None and result.medians_path is None
    assert result.sales.count() == raw.where("record_type = 'SALE'").count()
