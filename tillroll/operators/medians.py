"""Medians of any period from stored daily summaries.

A summary holds up to ``POINTS`` amounts of a branch's day, evenly spaced by
rank, each with the number of sales that it stands for.  Summaries of several
days are combined by putting their points together.  A day with fewer sales is
held exactly; otherwise an amount's rank is off by less than 1 / ``POINTS`` of
the day's sales, and so is the median's rank within any period.  The same sales
always give the same summary.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.timestamps import utc_date

POINTS = 256
PERIODS = {"1W": 7, "1M": 30, "3M": 90}


def daily_summaries(sales: DataFrame, points: int = POINTS) -> DataFrame:
    """(branch_id, day, n_sales, points) of the completed sales with a total, per UTC day of arrival."""
    known = sales.where("transaction_status = 'COMPLETED' and total_amount is not null and customer_arrival_time is not null")
    # Equal amounts are counted first, so a busy branch's day is ranked by its distinct amounts.
    amounts = known.groupBy("branch_id", utc_date(F.col("customer_arrival_time")).alias("day"), F.col("total_amount").cast("double").alias("value")).agg(F.count("*").alias("n"))
    of_day = Window.partitionBy("branch_id", "day")
    ranked = amounts.withColumns({"upto": F.sum("n").over(of_day.orderBy("value")), "n_sales": F.sum("n").over(of_day)})
    # Every ``step``-th sale stands for itself and those since the last one; the greatest for the rest.
    step = F.ceil(F.col("n_sales") / points)
    ends = F.floor(F.col("upto") / step) - F.floor((F.col("upto") - F.col("n")) / step)
    rest = F.when(F.col("upto") == F.col("n_sales"), F.col("n_sales") % step).otherwise(0)
    held = ranked.withColumn("weight", (ends * step + rest).cast("bigint")).where("weight > 0")
    return held.groupBy("branch_id", "day").agg(F.first("n_sales").alias("n_sales"), F.collect_list(F.struct("value", "weight")).alias("points"))


def median_history(summaries: DataFrame, periods: dict[str, int] = PERIODS) -> DataFrame:
    """(branch_id, day, period, n_sales, median_total) for the periods that end with each day of the summaries."""
    number = F.datediff("day", F.lit("1970-01-01").cast("date"))
    parts = []
    for name, days in periods.items():
        recent = Window.partitionBy("branch_id").orderBy("number").rangeBetween(1 - days, 0)
        parts.append(F.struct(F.lit(name).alias("period"), F.sum("n_sales").over(recent).alias("n_sales"), F.flatten(F.collect_list("points").over(recent)).alias("points")))
    rows = summaries.withColumn("number", number).select("branch_id", "day", F.array(*parts).alias("all"))
    rows = rows.select("branch_id", "day", F.explode("all").alias("p")).select("branch_id", "day", "p.*")

    def step(state: Column, point: Column) -> Column:
        upto = state["upto"] + point["weight"]
        reached = F.when(state["value"].isNotNull(), state["value"]).when(2 * upto >= F.col("n_sales"), point["value"])
        return F.struct(upto.alias("upto"), reached.alias("value"))

    start = F.struct(F.lit(0).cast("bigint").alias("upto"), F.lit(None).cast("double").alias("value"))
    median = F.aggregate(F.sort_array("points"), start, step, lambda s: s["value"])
    return rows.select("branch_id", "day", "period", "n_sales", median.alias("median_total"))
