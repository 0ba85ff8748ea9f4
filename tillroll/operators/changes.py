"""What differs between two versions of a table, by key and column.

Both versions are shuffled once, on the key, with just the compared columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_changes(before: DataFrame, after: DataFrame, key: list[str], columns: list[str], name: Column) -> DataFrame:
    """(row_key, change, changed_columns) for every inserted, deleted or changed key.

    ``key`` is unique in both tables and never null.  ``columns`` are compared
    by value, text exactly and null as equal to null; ``before`` takes the
    types of ``after``.  ``name`` writes the key as one string.
    """
    compared = sorted(set(columns) - set(key))
    types = {f.name: f.dataType for f in after.schema.fields}
    before = before.select(*[F.col(c).cast(types[c]).alias(c) for c in [*key, *compared]])
    old = before.select(*key, F.lit(True).alias("_old"), *[F.col(c).alias(f"_old_{c}") for c in compared])
    both = after.select(*key, F.lit(True).alias("_new"), *compared).join(old, key, "full_outer")
    gone, new = F.col("_new").isNull(), F.col("_old").isNull()
    differs = F.array_compact(F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"_old_{c}")), F.lit(c)) for c in compared]))
    none = F.array().cast("array<string>")
    change = F.when(gone, "deleted").when(new, "inserted").otherwise("changed")
    rows = both.select(name.alias("row_key"), change.alias("change"), F.when(gone | new, none).otherwise(differs).alias("changed_columns"))
    return rows.where((F.col("change") != "changed") | (F.size("changed_columns") > 0))
