"""Changes between table versions, and medians from daily summaries, against plain versions."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from tillroll.operators.changes import row_changes
from tillroll.operators.medians import PERIODS, daily_summaries, median_history
from tillroll.plans import warehouse as W


def test_row_changes_names_what_differs(spark):
    schema = "k bigint, a string, b string, n int"
    before = spark.createDataFrame([(1, "x", None, 1), (2, "x", None, 1), (3, "x", "y", 1), (4, "x", "y", 1)], schema)
    after = spark.createDataFrame([(1, "x", None, 1), (2, None, "x", 1), (3, "X", "y", 2), (5, "x", "y", 1)], schema)
    found = row_changes(before, after, ["k"], ["k", "a", "b", "n"], F.col("k").cast("string"))
    assert sorted((r[0], r[1], r[2]) for r in found.collect()) == [
        ("2", "changed", ["a", "b"]), ("3", "changed", ["a", "n"]), ("4", "deleted", []), ("5", "inserted", [])
    ]


def test_versions_are_compared_with_one_shuffle_of_each(spark, shuffles):
    before = spark.range(5).selectExpr("string(id) AS k", "1 AS a")
    after = spark.range(7).selectExpr("string(id) AS k", "int(id % 2) AS a")
    assert shuffles(row_changes(before, after, ["k"], ["k", "a"], F.col("k"))) == 2


def test_a_load_deletes_nothing_and_its_repetition_changes_nothing(spark, small_dir, tmp_path):
    inputs = W.inputs_from_folder(spark, small_dir)
    first = W.load_warehouse(inputs, f"{tmp_path}/first", quarantine=True)
    before = {"branches": W.empty_branches(spark), "menu_items": W.stored_menu(inputs.menu_catalog), "sales": inputs.sales, "sales_items": inputs.lines, "expenses": inputs.expenses}
    changes = {(r[0], r[1]): r[2] for r in W.table_changes(before, first).groupBy("table_name", "change").count().collect()}
    assert all(change != "deleted" for _, change in changes)
    for table, old in before.items():
        assert first[table].count() - old.count() == changes.get((table, "inserted"), 0)
    inputs.branches, inputs.menu_items = first["branches"], first["menu_items"]
    inputs.sales, inputs.lines, inputs.expenses = first["sales"], first["sales_items"], first["expenses"]
    assert W.table_changes(first, W.load_warehouse(inputs, f"{tmp_path}/again", quarantine=True)).isEmpty()


def test_medians_of_periods_keep_their_rank(spark):
    numbers, start = random.Random(5), dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    sales = [("hot", start + dt.timedelta(days=numbers.choice([0, 1, 6, 7, 40, 95]), hours=3), round(numbers.lognormvariate(5, 1), 2)) for _ in range(8000)]
    sales += [("calm", start + dt.timedelta(days=d), 10.0 + d % 3) for d in range(0, 120, 5)]
    table = spark.createDataFrame(sales, "branch_id string, customer_arrival_time timestamp, total_amount double")
    summaries = daily_summaries(table.withColumn("transaction_status", F.lit("COMPLETED")))
    found = median_history(summaries).collect()
    days = {(b, t.date()) for b, t, _ in sales}
    assert {(r["branch_id"], r["day"], r["period"]) for r in found} == {(b, d, p) for b, d in days for p in PERIODS}
    for r in found:
        amounts = [a for b, t, a in sales if b == r["branch_id"] and 0 <= (r["day"] - t.date()).days < PERIODS[r["period"]]]
        assert r["n_sales"] == len(amounts)
        assert sum(a <= r["median_total"] for a in amounts) >= 0.49 * len(amounts)
        assert sum(a >= r["median_total"] for a in amounts) >= 0.49 * len(amounts)
