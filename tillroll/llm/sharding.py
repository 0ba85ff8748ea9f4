"""Stable placement of rows on shards through a permutation-filled table.

Every shard has its own preference order over the slots of a prime-sized
table.  The shards take turns; in its turn a shard claims its most preferred
free slot.  The filled table spreads the slots evenly (or by weight), and
removing a shard moves few rows besides its own.  A row's slot is a hash of
its key, so placement is one look-up in a broadcast table whose size is a
parameter, never a function of the data.
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import row_digest

#: A prime far above the shard count keeps shard sizes within about 1 %.
SLOTS = 65537


def _is_prime(n: int) -> bool:
    return n > 1 and all(n % d for d in range(2, int(n**0.5) + 1))


def slot_owners(shards: Sequence[str] | Mapping[str, float], slots: int = SLOTS) -> list[int]:
    """Owner (position in ``shards``) of every slot.

    ``shards`` may map names to weights: a shard of half the largest weight
    claims a slot every other turn.  Needs distinct names, positive weights,
    a prime number of slots and at least one slot a shard.
    """
    names = list(shards)
    weights = [float(shards[n]) for n in names] if isinstance(shards, Mapping) else [1.0] * len(names)
    if not names or len(set(names)) < len(names) or min(weights) <= 0:
        raise ValueError("shards need distinct names and positive weights")
    if not _is_prime(slots) or slots < len(names):
        raise ValueError("the number of slots must be a prime and at least the number of shards")
    starts, steps = [], []
    for name in names:
        digest = hashlib.sha256(name.encode()).digest()
        starts.append(int.from_bytes(digest[:8], "big") % slots)
        steps.append(int.from_bytes(digest[8:16], "big") % (slots - 1) + 1 if slots > 2 else 1)
    owners, tries, credit, free = [-1] * slots, [0] * len(names), [0.0] * len(names), slots
    top = max(weights)
    while free:
        for i, weight in enumerate(weights):
            credit[i] += weight / top
            if credit[i] < 1 - 1e-9 or not free:
                continue
            credit[i] -= 1
            while owners[slot := (starts[i] + tries[i] * steps[i]) % slots] >= 0:
                tries[i] += 1
            owners[slot] = i
            free -= 1
    return owners


def slot_table(spark: SparkSession, shards: Sequence[str] | Mapping[str, float], slots: int = SLOTS) -> DataFrame:
    """The filled table as rows (slot, shard), built from one literal array."""
    names = list(shards)
    owners = F.lit(",".join(map(str, slot_owners(shards, slots))))
    table = spark.range(1).select(F.posexplode(F.split(owners, ",")).alias("slot", "owner"))
    return table.select("slot", F.element_at(F.array(*map(F.lit, names)), F.col("owner").cast("int") + 1).alias("shard"))


def assign_shards(
    df: DataFrame, key: str, shards: Sequence[str] | Mapping[str, float], slots: int = SLOTS
) -> DataFrame:
    """``df`` with the columns ``slot`` and ``shard``.

    Equal keys share a shard.  Rows without a key are spread by a hash of the
    whole row, so that many of them do not fill one shard.  Existing columns
    named ``slot`` or ``shard`` are replaced.  An empty table stays empty.
    """
    hashed = F.when(F.col(f"`{key}`").isNotNull(), F.xxhash64(F.col(f"`{key}`"))).otherwise(row_digest(df))
    placed = df.withColumn("slot", F.pmod(hashed, F.lit(slots)).cast("int"))
    if "shard" in df.columns:
        placed = placed.drop("shard")
    return placed.join(F.broadcast(slot_table(df.sparkSession, shards, slots)), "slot").select(*placed.columns, "shard")
