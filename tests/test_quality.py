"""Quality profiles on small built rows."""

from __future__ import annotations

import datetime as dt

import pytest
from tillroll.operators import records as REC


@pytest.fixture(scope="module")
def raw(spark):
    # Made-up raw records covering nulls, blanks, a lower-case tag and repeated ids.
    rows = [
        ("f", 0, "SALE", "BR-06", None, "T1", None, 100.0, "COMPLETED", "burger", "ONLINE", "ONLINE"),
        ("f", 1, "SALE", "BR-06", "Name", "T1", "M1", None, "COMPLETED", "   ", "ONLINE", "PHYSICAL"),
        ("f", 2, "SALE", "BR-01", "Name", "T2", "", 50.0, "FAILED", None, "IN_STORE", "PHYSICAL"),
        ("f", 3, "SALE", "BR-01", "Name", None, None, 60.0, "COMPLETED", "", None, "PHYSICAL"),
        ("f", 4, "SALE", None, "Name", None, None, 70.0, "COMPLETED", "zobo", "PHONE", None),
        ("f", 5, "EXPENSE", "BR-01", None, None, None, None, None, None, None, None),
        ("f", 6, "EXPENSE", "BR-09", None, None, None, None, None, None, None, None),
        ("f", 7, "sale", "BR-01", None, "T3", None, None, "COMPLETED", "", None, None),
        ("f", 8, "SALE", "BR-01", "Name", "T2", None, 55.0, "COMPLETED", "tea", "IN_STORE", "PHYSICAL"),
    ]
    return spark.createDataFrame(
        rows,
        "file_path string, seq int, record_type string, branch_id string, branch_name string, "
        "transaction_id string, membership_id string, total_amount double, transaction_status string, "
        "order_items string, order_channel string, order_source string",
    )


def test_empty_columns_are_named_and_dropped_only_on_request(spark, raw):
    from pyspark.sql import functions as F

    sales = REC.sales_of(raw).withColumn("gone", F.lit(None).cast("string"))
    kept = {r.column_name: r.kept for r in REC.drop_empty_columns(sales).collect()}
    assert kept["order_items"] is True and kept["gone"] is False
    assert "gone" in sales.columns
    assert "gone" not in REC.without_empty_columns(sales).columns
    no_sales = REC.drop_empty_columns(raw.filter(F.col("record_type") == "none"))
    assert all(not r.kept for r in no_sales.collect())
