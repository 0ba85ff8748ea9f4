"""How many guests a branch had at once.

Arrivals and departures are changes of the number of guests.  A branch's
changes are dealt out in slices of an hour, so a busy branch is spread over
many tasks; each slice starts with the sum of the slices before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLICE, DAY = 3_600_000_000, 86_400_000_000


def _period(at: Column, length: int) -> Column:
    """The number of whole periods since 1970, in whole numbers throughout."""
    return ((at - F.pmod(at, F.lit(length))) / length).cast("long")


def peak_occupancy(sales: DataFrame, branch: str = "branch_id", arrival: str = "customer_arrival_time", departure: str = "customer_departure_time") -> DataFrame:
    """(branch, day, peak_guests, peak_start) for every UTC day with a guest.

    A guest is there from the arrival up to, but not at, the departure; visits
    without both times, or that do not end after they begin, count nowhere.
    ``peak_start`` is the first instant of the day with the most guests.
    """
    stays = sales.select(F.col(branch).alias("branch"), F.unix_micros(arrival).alias("start"), F.unix_micros(departure).alias("stop"))
    ends = F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("n")), F.struct(F.col("stop").alias("at"), F.lit(-1).alias("n")))
    changes = stays.where("stop > start").select("branch", F.inline(ends)).groupBy("branch", "at").agg(F.sum("n").alias("n"))
    changes = changes.withColumn("slice", _period(F.col("at"), SLICE))

    in_branch = Window.partitionBy("branch").orderBy("slice")
    slices = changes.groupBy("branch", "slice").agg(F.sum("n").alias("sum"), F.min("at").alias("first"))
    before = F.coalesce(F.sum("sum").over(in_branch.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    slices = slices.select(F.col("branch").alias("_branch"), F.col("slice").alias("_slice"), before.alias("before"), F.lead("first").over(in_branch).alias("next"))

    in_slice = Window.partitionBy("branch", "slice").orderBy("at")
    joined = changes.join(slices, F.col("branch").eqNullSafe(F.col("_branch")) & (F.col("slice") == F.col("_slice")))
    spans = joined.select(
        "branch", "at", (F.col("before") + F.sum("n").over(in_slice)).alias("guests"), F.coalesce(F.lead("at").over(in_slice), "next").alias("until")
    )
    days = F.sequence(_period(F.col("at"), DAY), _period(F.col("until") - 1, DAY))
    spans = spans.where("guests > 0").withColumn("day", F.explode(days))
    begins = F.greatest(F.col("at"), F.col("day") * DAY)
    peak = spans.groupBy("branch", "day").agg(F.max(F.struct("guests", (-begins).alias("begins"))).alias("peak"))
    return peak.select(
        F.col("branch").alias(branch),
        F.date_from_unix_date(F.col("day").cast("int")).alias("day"),
        F.col("peak.guests").alias("peak_guests"),
        F.timestamp_micros(-F.col("peak.begins")).alias("peak_start"),
    )
