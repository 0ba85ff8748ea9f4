"""Record-level operators: split by tag, empty columns, branch repair.

Tags are compared exactly: ``SALE`` and ``EXPENSE`` are kept, anything else
(``REFUND``, lower-case tags) is left out of both tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.sources.landing import EXPENSE_FIELDS, SALE_FIELDS, SHARED_FIELDS

SALE = "SALE"
EXPENSE = "EXPENSE"
LINEAGE = ["file_path", "seq", "modified_at"]
IDENTITY = ["file_path", "seq"]


def sales_of(records: DataFrame) -> DataFrame:
    return records.filter(F.col("record_type") == F.lit(SALE))


def expenses_of(records: DataFrame) -> DataFrame:
    return records.filter(F.col("record_type") == F.lit(EXPENSE))


def sale_or_expense(records: DataFrame) -> DataFrame:
    return records.filter(F.col("record_type").isin(SALE, EXPENSE))


def split_record_types(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(sales, expenses), each with its own columns and the lineage columns."""
    lineage = [c for c in LINEAGE if c in records.columns]
    sales = sales_of(records).select(*lineage, *SHARED_FIELDS, *SALE_FIELDS)
    expenses = expenses_of(records).select(*lineage, *SHARED_FIELDS, *EXPENSE_FIELDS)
    return sales, expenses


def split_identities(records: DataFrame) -> DataFrame:
    """Identity of every row the split keeps, tagged with its table."""
    sales, expenses = split_record_types(records)
    return sales.select(*IDENTITY, "record_id", F.lit(SALE).alias("kind")).unionByName(
        expenses.select(*IDENTITY, "record_id", F.lit(EXPENSE).alias("kind"))
    )


def drop_empty_columns(df: DataFrame) -> DataFrame:
    """Which columns have at least one non-null value (``kept``).

    One aggregate pass; empty text counts as a value.
    """
    counts = df.agg(*[F.count(F.col(c)).alias(c) for c in df.columns])
    pairs = [F.struct(F.lit(c).alias("column_name"), (F.col(c) > 0).alias("kept")) for c in df.columns]
    return counts.select(F.inline(F.array(*pairs)))


def without_empty_columns(df: DataFrame) -> DataFrame:
    """The frame without its all-null columns (an explicit, optional step)."""
    kept = [r["column_name"] for r in drop_empty_columns(df).collect() if r["kept"]]
    return df.select(*kept)


def repair_branch_fields(records: DataFrame, outlets: DataFrame) -> DataFrame:
    """Overwrite branch name (and, on sales, manager) from the registry.

    The match is on the exact branch id; a null or unknown id gives null
    even where the record had a value.  Expenses carry no manager.
    """
    registry = outlets.select(
        F.col("branch_id").alias("_reg_id"),
        F.col("branch_name").alias("_reg_name"),
        F.col("branch_manager").alias("_reg_manager"),
    )
    joined = records.join(registry, F.col("branch_id") == F.col("_reg_id"), "left")
    manager = F.when(F.col("record_type") == F.lit(SALE), F.col("_reg_manager"))
    out = joined.withColumns({"branch_name": F.col("_reg_name"), "branch_manager": manager})
    return out.drop("_reg_id", "_reg_name", "_reg_manager")


def unresolved_branches(records: DataFrame, outlets: DataFrame) -> DataFrame:
    """Branch ids of sales and expenses that the registry does not know."""
    counts = (
        sale_or_expense(records)
        .filter(F.col("branch_id").isNotNull())
        .groupBy("branch_id")
        .agg(F.count(F.lit(1)).alias("n_records"))
    )
    return counts.join(outlets.select("branch_id"), "branch_id", "left_anti")


def record_type_mix(records: DataFrame) -> DataFrame:
    """Count and share of each exact record tag."""
    counts = records.groupBy("record_type").agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n").alias("_total"))
    return counts.crossJoin(F.broadcast(total)).select(
        "record_type", "n", (F.col("n") / F.col("_total")).alias("share")
    )
