"""Near-duplicate documents by min-max hashing of word shingles.

A text's set holds the hashes of its distinct five-word shingles.  Every
permutation gives two signature values, the least and the greatest hash, so a
signature costs half the evaluations.  Values are banded; texts that share a
band are candidates, and candidates are confirmed on their full sets.

Work stays linear in the size of a group of copies.  Equal sets are folded to
one representative first.  Within a band's bucket each text is compared with
the bucket's first text only; what these links leave in different components
is then compared across components.  With the default banding a pair at the
threshold shares no band with a probability below one in 100,000, for sets of
some 60 shingles or more.  Shorter sets have fewer values to agree on: with 12
shingles it is about one in 40,000.  Sets of up to 11 shingles get further
keys, one for every part that a similar set must contain, and miss no pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.common import hand_back, stored

SHINGLE_WORDS = 5
BANDS, BAND_VALUES = 60, 6
PERMUTATIONS = BANDS * BAND_VALUES // 2
#: A sketch holds four bits of every signature value, in words of 64 bits.
SKETCH_WORDS = -(-2 * PERMUTATIONS // 16)
REMEMBERED = 100_000
#: Sets that may differ from a similar one by up to this many shingles are matched exactly.
MOST_LEFT_OUT = 2
#: Sets of up to this size (4 kB) travel with their rows when components are compared.
CARRIED_SET = 512

_numbers = np.random.default_rng(20_011)
_FACTORS = (_numbers.integers(0, 2**31, (PERMUTATIONS, 1), np.uint32) << np.uint32(1)) | np.uint32(1)
_SHIFTS = _numbers.integers(0, 2**32, (PERMUTATIONS, 1), np.uint32)
_BAND_FACTORS = _numbers.integers(0, 2**63, (BANDS, BAND_VALUES), np.uint64) | np.uint64(1)


def _mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Shingler:
    """Shingle sets of texts; hashes of frequent words are remembered."""

    def __init__(self) -> None:
        class Hashes(dict):
            def __missing__(self, word: bytes) -> int:
                if len(self) >= REMEMBERED:
                    self.clear()
                found = self[word] = xxhash.xxh64_intdigest(word)
                return found

        self.hashes = Hashes()

    def shingles(self, text: str | None) -> np.ndarray:
        """Sorted distinct hashes; words are split at ASCII white space and A-Z is lower-cased."""
        words = (text or "").encode("utf-8", "surrogatepass").lower().split()
        if not words:
            return np.empty(0, np.uint64)
        codes = np.fromiter(map(self.hashes.__getitem__, words), np.uint64, len(words))
        width = min(SHINGLE_WORDS, len(words))
        total = np.full(len(words) - width + 1, width, np.uint64)
        for k in range(width):
            total = _mix(total + codes[k : len(codes) - width + 1 + k])
        return np.unique(total)


@lru_cache(1)
def shingler_here() -> Shingler:
    """The shingler of a worker, kept between tasks with its words."""
    return Shingler()


def signature(shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit key a band, and four bits of every value as a sketch.

    The values are the least and the greatest hash under each permutation.
    """
    low = np.full(PERMUTATIONS, 2**32 - 1, np.uint32)
    high = np.zeros(PERMUTATIONS, np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(short), 2048):
        permuted = short[at : at + 2048] * _FACTORS + _SHIFTS
        np.minimum(low, permuted.min(1), out=low)
        np.maximum(high, permuted.max(1), out=high)
    values = np.concatenate([low.reshape(BANDS, -1), high.reshape(BANDS, -1)], 1).astype(np.uint64)
    values = _mix(values)
    parts = np.pad((values.ravel() & np.uint64(15)).astype(np.uint8), (0, 16 * SKETCH_WORDS - values.size))
    sketch = (parts[::2] << 4 | parts[1::2]).view(np.int64)
    return _mix((values * _BAND_FACTORS).sum(1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)), sketch


def part_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Keys of all parts of a short set that a similar set can have in common with it.

    Two similar sets have at least ``percent`` of either in common, so both
    yield the key of their common part.  Longer sets have no such keys.
    """
    left_out = len(shingles) * (100 - percent) // 100
    if left_out > MOST_LEFT_OUT:
        return np.empty(0, np.uint64)
    codes = _mix(shingles + np.uint64(BANDS))
    sums = [codes.sum(keepdims=True, dtype=np.uint64)]
    if left_out >= 1:
        sums.append(sums[0] - codes)
    if left_out >= 2:
        one, other = np.triu_indices(len(codes), 1)
        sums.append(sums[0] - codes[one] - codes[other])
    return _mix(np.concatenate(sums))


def _lists(rows: list[np.ndarray]) -> pa.ListArray:
    offsets = pa.array(np.cumsum([0, *map(len, rows)]), pa.int32())
    return pa.ListArray.from_arrays(offsets, pa.array(np.concatenate([np.empty(0, np.int64), *rows]), pa.int64()))


def _may_reach(percent: int) -> Column:
    """Whether two sketches leave room for the similarity.

    Four bits of a value differ with probability 15 / 16 * (1 - similarity);
    pairs over five standard deviations above that at the threshold are out.
    """
    apart = (100 - percent) / 100 * 15 / 16
    most = 2 * PERMUTATIONS * apart + 5 * (2 * PERMUTATIONS * apart * (1 - apart)) ** 0.5
    differ = []
    for i in range(SKETCH_WORDS):
        odd = F.col("sketch_a")[i].bitwiseXOR(F.col("sketch_b")[i])
        for shift in (1, 2):
            odd = odd.bitwiseOR(F.shiftrightunsigned(odd, shift))
        differ.append(F.bit_count(odd.bitwiseAND(F.lit(0x1111111111111111))))
    return sum(differ[1:], differ[0]) <= most


def _signatures(df: DataFrame, key: str, text: str, percent: int) -> DataFrame:
    """(id, n_shingles, set_digest, bands, sketch) per row; no bands without words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = shingler_here()
        for batch in batches:
            counts, digests, bands, sketches = [], [], [], []
            for found in (shingler.shingles(x.as_py()) for x in batch.column(1)):
                counts.append(len(found))
                digests.append(xxhash.xxh128_digest(found.tobytes()))
                keys, sketch = signature(found)
                bands.append(np.concatenate([keys, part_keys(found, percent)]).view(np.int64) if len(found) else np.empty(0, np.int64))
                sketches.append(sketch)
            columns = [batch.column(0), pa.array(counts, pa.int64()), pa.array(digests, pa.binary()), _lists(bands), _lists(sketches)]
            del batch, bands, sketches
            yield pa.RecordBatch.from_arrays(columns, ["id", "n_shingles", "set_digest", "bands", "sketch"])
            del columns
        hand_back()

    kind = df.schema[key].dataType.simpleString()
    rows = df.select(F.col(f"`{key}`").alias("id"), F.col(f"`{text}`").alias("text"))
    return rows.mapInArrow(run, f"id {kind}, n_shingles bigint, set_digest binary, bands array<bigint>, sketch array<bigint>")


def _sets(df: DataFrame) -> DataFrame:
    """(id, shingles) of rows (id, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = shingler_here()
        for batch in batches:
            found = _lists([shingler.shingles(value.as_py()).view(np.int64) for value in batch.column(1)])
            columns = [batch.column(0), found]
            del batch, found
            yield pa.RecordBatch.from_arrays(columns, ["id", "shingles"])
            del columns
        hand_back()

    return df.mapInArrow(run, f"id {df.schema['id'].dataType.simpleString()}, shingles array<bigint>")


def _alike(a: Column, b: Column, percent: int) -> Column:
    """Whether two sets share at least ``percent`` of their union; true if one is null."""
    common = F.size(F.array_intersect(a, b))
    return a.isNull() | b.isNull() | (100 * common >= percent * (F.size(a) + F.size(b) - common))


def _confirmed(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets reach the similarity."""
    pairs = stored(pairs, "duplicate-pairs")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    sets = stored(_sets(texts.join(stored(wanted, "duplicate-ids"), "id", "left_semi")).dropDuplicates(["id"]), "duplicate-sets")
    both = pairs.join(sets.withColumnsRenamed({"id": "a", "shingles": "sa"}), "a").join(
        sets.withColumnsRenamed({"id": "b", "shingles": "sb"}), "b"
    )
    return stored(both.where(_alike(F.col("sa"), F.col("sb"), percent)).select("a", "b"), "duplicate-links")


def components(links: DataFrame) -> DataFrame:
    """(id, root) of every linked id, by repeated contraction.

    In each round a node moves to the neighbour that comes first in a hashed
    order, and links are redrawn between the new places.  The number of nodes
    falls by a constant factor a round, for chains as for stars.
    """
    edges = stored(links.select("a", "b").distinct(), "component-links")
    labels = stored(edges.select(F.explode(F.array("a", "b")).alias("id")).distinct().withColumn("root", F.col("id")), "component-labels")
    order = lambda c: F.struct(F.xxhash64(c).alias("h"), F.col(c).alias("id"))
    while not edges.isEmpty():
        around = edges.select("a", "b").union(edges.select("b", "a"))
        moves = around.groupBy("a").agg(F.min(order("b")).alias("n"))
        moves = stored(moves.select(F.col("a").alias("from"), F.least("n", order("a"))["id"].alias("to")), "component-moves")
        labels = labels.join(moves, labels["root"] == moves["from"], "left")
        labels = stored(labels.select("id", F.coalesce("to", "root").alias("root")), "component-labels")
        a, b = (moves.select(F.col("from").alias(c), F.col("to").alias(f"to_{c}")) for c in "ab")
        edges = edges.join(a, "a").join(b, "b").where("to_a != to_b")
        edges = stored(edges.select(F.col("to_a").alias("a"), F.col("to_b").alias("b")).distinct(), "component-links")
    return labels


def _labelled(members: DataFrame, labels: DataFrame) -> DataFrame:
    return members.join(labels, "id", "left").withColumn("root", F.coalesce("root", "id"))


def near_duplicates(df: DataFrame, key: str, text: str, percent: int = 75) -> DataFrame:
    """(key, n_shingles, component_id, kept) for every row of ``df``.

    Two texts are linked if their sets share at least ``percent`` of their
    union.  ``component_id`` is the smallest key reachable over links, and
    ``kept`` marks the row with that key.  A text of fewer than five words is
    one shingle; null and wordless texts have none and are linked with
    nothing.  Rows without a key are linked with nothing and kept, with a null
    component.  Repeated rows share their component.
    """
    signed = stored(_signatures(df, key, text, percent), "duplicate-signatures")
    texts = df.select(F.col(f"`{key}`").alias("id"), F.col(f"`{text}`").alias("text"))
    with_words = signed.where("n_shingles > 0 and id is not null")
    copies = stored(with_words.groupBy("set_digest").agg(F.min("id").alias("first")), "duplicate-copies")
    firsts = with_words.join(copies, [with_words["set_digest"] == copies["set_digest"], with_words["id"] == copies["first"]], "left_semi")
    spread = firsts.select("id", "n_shingles", F.explode("bands").alias("band"))
    shared = spread.groupBy("band").agg(F.min("id").alias("pivot"), F.max("id").alias("_last")).where("pivot != _last")
    members = stored(spread.join(shared.drop("_last"), "band"), "duplicate-buckets")

    links = _confirmed(members.where("id != pivot").select(F.col("pivot").alias("a"), F.col("id").alias("b")).distinct(), texts, percent)
    labels = components(links)

    # Buckets that still hold several components: compare their members across components.
    # Short sets are compared within the join, so that a large bucket of texts with a common
    # passage leaves its links only, and not every pair below the threshold.
    placed = _labelled(members, labels)
    split = placed.groupBy("band").agg(F.min("root").alias("_low"), F.max("root").alias("_high")).where("_low != _high")
    open_members = stored(placed.join(split.select("band"), "band", "left_semi"), "duplicate-open")
    short = stored(open_members.where(F.col("n_shingles") <= CARRIED_SET).select("id").distinct(), "duplicate-ids")
    carried = _sets(texts.join(short, "id", "left_semi")).dropDuplicates(["id"])
    details = firsts.select("id", "sketch").dropDuplicates(["id"]).join(carried, "id", "left")
    open_members = open_members.join(stored(details.join(open_members, "id", "left_semi"), "duplicate-sets"), "id")
    left, right = (open_members.select(F.col("band").alias(f"band_{s}"), *[F.col(c).alias(f"{c}_{s}") for c in ("id", "root", "n_shingles", "pivot", "sketch", "shingles")]) for s in "ab")
    size_fits = (100 * F.col("n_shingles_a") >= percent * F.col("n_shingles_b")) & (100 * F.col("n_shingles_b") >= percent * F.col("n_shingles_a"))
    # A sketch of few shingles is no safe guide.
    short_sets = F.greatest("n_shingles_a", "n_shingles_b") * (100 - percent) < 100 * (MOST_LEFT_OUT + 1)
    tried = (F.col("id_a") == F.col("pivot_a")) | (F.col("id_b") == F.col("pivot_b"))
    # A set too long to carry is null here: such pairs are confirmed afterwards.
    alike = _alike(F.col("shingles_a"), F.col("shingles_b"), percent)
    across = left.join(right, (F.col("band_a") == F.col("band_b")) & (F.col("root_a") < F.col("root_b")) & size_fits & ~tried & (short_sets | _may_reach(percent)) & alike)
    more = _confirmed(across.select(F.col("id_a").alias("a"), F.col("id_b").alias("b")).distinct(), texts, percent)
    labels = components(links.union(more)) if not more.isEmpty() else labels

    # The smallest key of a component comes from its representatives, as each is the smallest of its copies.
    least = labels.groupBy("root").agg(F.min("id").alias("component_id"))
    found = stored(labels.join(least, "root").select("id", "component_id"), "duplicate-components")
    by_set = copies.join(found, copies["first"] == found["id"], "left")
    by_set = by_set.select("set_digest", F.coalesce("component_id", "first").alias("component_id"))
    result = signed.drop("bands", "sketch").join(by_set, "set_digest", "left")
    component: Column = F.when((F.col("n_shingles") > 0) & F.col("id").isNotNull(), F.col("component_id")).otherwise(F.col("id"))
    return result.select(
        F.col("id").alias(key), "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(True)).alias("kept")
    )
