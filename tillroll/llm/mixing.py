"""Interleave sources by target weights with bounded deviation.

Each source's text is cut into blocks of about equal size.  Block ``i`` of a
source with weight ``w`` is released at slot ``floor(i / w)`` and due before
slot ``ceil((i + 1) / w)``; serving the released block with the earliest
deadline keeps every source within one block of its target at every slot.

The weights are rounded to multiples of ``1 / period``, which makes that
schedule repeat: only one period is worked out on the driver, and any block's
slot follows from its number by arithmetic.  Every row is kept.  When a source
runs out its slots stay empty, and the others go on in their order.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.common import column, stored

PERIOD = 10_000
BLOCK_CHARS = 1_000_000
ROWS_A_BUCKET = 20_000


def turns_a_period(weights: Mapping[str, float], period: int = PERIOD) -> dict[str, int]:
    """Weights as whole turns that add up to ``period``, one at least each."""
    if not weights or min(weights.values()) <= 0 or len(weights) > period:
        raise ValueError("weights must be positive, and no more sources than slots in a period")
    left, total = period - len(weights), sum(weights.values())
    exact = {k: left * w / total for k, w in weights.items()}
    turns = {k: 1 + int(x) for k, x in exact.items()}
    for k in sorted(exact, key=lambda k: (int(exact[k]) - exact[k], k))[: period - sum(turns.values())]:
        turns[k] += 1
    return turns


def period_schedule(turns: Mapping[str, int]) -> list[tuple[str, int]]:
    """The (source, block of the period) served in each slot of one period."""
    period = sum(turns.values())
    waiting = [(0, source, 0) for source in sorted(turns)]
    heapq.heapify(waiting)
    ready: list[tuple[int, str, int]] = []
    served = []
    for slot in range(period):
        while waiting and waiting[0][0] <= slot:
            _, source, i = heapq.heappop(waiting)
            heapq.heappush(ready, (-(-(i + 1) * period // turns[source]), source, i))
        _, source, i = heapq.heappop(ready)
        served.append((source, i))
        if i + 1 < turns[source]:
            heapq.heappush(waiting, ((i + 1) * period // turns[source], source, i + 1))
    return served


def tempered_weights(sizes: Mapping[str, int], power: float = 0.7) -> dict[str, float]:
    """Weights by size to a power below 1, which lifts small sources."""
    return {k: max(v, 1) ** power for k, v in sizes.items()}


def mix_sources(
    df: DataFrame,
    source: str,
    size: Column,
    order: Column,
    weights: Mapping[str, float] | None = None,
    period: int = PERIOD,
    block_size: int = BLOCK_CHARS,
) -> DataFrame:
    """``df`` with ``mix_block`` (the source's block) and ``mix_slot`` (its turn).

    Sorting by ``mix_slot`` gives the mixture.  ``size`` is a row's share of a
    block (null or negative counts 0); ``order``, a 64-bit hash, fixes the
    order within a source.  Rows without a source form the source ``''``.
    ``weights`` must then name every source; without it, sizes to the power
    0.7 are the targets.  A row longer than a block fills the block it starts
    in and the following ones.  Repeated rows are all kept.
    """
    spark = df.sparkSession
    # The input stands in a column of its own, so that no name of it can clash with those made here.
    rows = df.select(
        F.struct(*map(column, df.columns)).alias("_row"),
        F.coalesce(column(source).cast("string"), F.lit("")).alias("_source"),
        F.greatest(F.coalesce(size.cast("long"), F.lit(0)), F.lit(0)).alias("_size"),
        order.alias("_order"),
    )
    # A source is numbered in buckets of bounded size, so a hot source never meets in one task.
    fine = rows.groupBy("_source", F.shiftright("_order", 48).alias("_cell")).agg(
        F.count("*").alias("_n"), F.sum("_size").alias("_sum")
    )
    cells = stored(fine, "mix-cells")
    totals = cells.groupBy("_source").agg(F.sum("_n").alias("n"), F.sum("_sum").alias("size"))
    found = {r["_source"]: r for r in totals.limit(period + 1).collect()}
    if not found:
        return df.drop("mix_block", "mix_slot").withColumns({"mix_block": F.lit(0).cast("long"), "mix_slot": F.lit(0).cast("long")})
    if len(found) > period:
        raise ValueError(f"more than {period} sources: raise the period")
    targets = dict(weights) if weights is not None else tempered_weights({k: r["size"] for k, r in found.items()})
    if missing := sorted(set(found) - set(targets)):
        raise ValueError(f"sources without a target weight: {missing[:5]}")
    turns = turns_a_period({k: targets[k] for k in found}, period)

    largest = max(r["n"] for r in found.values())
    bits = min(16, max(0, (largest // ROWS_A_BUCKET).bit_length()))
    bucket = lambda cell: F.shiftright(cell, 16 - bits)
    before = cells.groupBy("_source", bucket(F.col("_cell")).alias("_bucket")).agg(F.sum("_sum").alias("_sum"))
    earlier = Window.partitionBy("_source").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = before.select("_source", "_bucket", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))

    within = Window.partitionBy("_source", "_bucket").orderBy("_order").rowsBetween(Window.unboundedPreceding, 0)
    placed = (
        rows.withColumn("_bucket", bucket(F.shiftright("_order", 48)))
        .withColumn("_upto", F.sum("_size").over(within) - F.col("_size"))
        .join(before, ["_source", "_bucket"])
        .withColumn("mix_block", F.floor((F.col("_before") + F.col("_upto")) / F.lit(block_size)).cast("long"))
    )
    served = spark.createDataFrame(
        [(s, i, slot, turns[s]) for slot, (s, i) in enumerate(period_schedule(turns))],
        "_source string, _turn long, _slot long, _turns long",
    )
    counts = F.create_map(*[F.lit(x) for pair in turns.items() for x in pair])
    placed = placed.withColumn("_count", F.element_at(counts, F.col("_source")).cast("long"))
    placed = placed.withColumn("_turn", F.pmod("mix_block", "_count"))
    placed = placed.join(F.broadcast(served.drop("_turns")), ["_source", "_turn"])
    slot = F.floor(F.col("mix_block") / F.col("_count")).cast("long") * period + F.col("_slot")
    kept = [F.col("_row").getField(c).alias(c) for c in df.columns if c not in ("mix_block", "mix_slot")]
    return placed.select(*kept, "mix_block", slot.alias("mix_slot"))
