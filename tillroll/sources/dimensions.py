"""Branch and menu dimensions.

The branch registry arrives without a region; the region comes from a
state-to-region map, matched on the state with surrounding white space
removed (case matters).  The menu arrives with inconsistent case and
padding; its normalised names are the vocabulary the item cleaner corrects
towards and the lookup the loader resolves item lines with.

Both are small reference tables.  Joins against them are left to Spark's
size-checked broadcast (``spark.sql.autoBroadcastJoinThreshold``, and AQE
at run time) rather than forced with a hint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from tillroll.functions.text import strip

BRANCH_COLUMNS = ["branch_id", "branch_name", "city", "state", "address", "branch_manager"]
UNMAPPED_REGION = "Other"


class UnmappedStateError(ValueError):
    """Raised by a strict branch dimension when a state has no region."""


def branch_dimension(outlets: DataFrame, state_regions: DataFrame, strict: bool = True) -> DataFrame:
    """The registry with each branch's region.

    strict: fail, naming the states, when a branch state has no region;
    otherwise such branches get the region ``Other``.
    """
    regions = state_regions.select(F.col("state").alias("_state_key"), "region")
    joined = outlets.select(*BRANCH_COLUMNS).join(
        regions, strip(F.col("state")) == F.col("_state_key"), "left"
    )
    if strict:
        missing = [
            r["state"]
            for r in joined.filter(F.col("_state_key").isNull())
            .select("state")
            .distinct()
            .orderBy("state")
            .collect()
        ]
        if missing:
            raise UnmappedStateError(f"branch states without a region: {missing}")
    return joined.select(
        *BRANCH_COLUMNS, F.coalesce(F.col("region"), F.lit(UNMAPPED_REGION)).alias("region")
    )


def menu_dimension(menu_catalog: DataFrame) -> DataFrame:
    """Normalised menu names (lower-cased, stripped) with their file position."""
    by_id = Window.orderBy("menu_item_id")
    return menu_catalog.select(
        F.col("menu_item_id").cast("int").alias("menu_item_id"),
        (F.row_number().over(by_id) - 1).cast("int").alias("menu_pos"),
        F.lower(strip(F.col("item_name"))).alias("item_name"),
    )


def branches_per_region(branches: DataFrame) -> DataFrame:
    """Number of registered branches in each region."""
    return branches.groupBy("region").agg(F.count(F.lit(1)).alias("n_branches"))
