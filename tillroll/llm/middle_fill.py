"""Texts rearranged so that a model learns to fill in a missing middle.

Two cuts, drawn from a hash of the document's key, split a text into prefix,
middle and suffix; the middle moves to the end, behind marks.

A text is cut in units (characters or words), while it is stored as UTF-8, so
the units before each place have to be counted.  A rolling hash cuts the text
into chunks whose limits depend on the content only.  Passages that many
documents share thus give equal chunks, and a worker remembers a short summary
of each: how many units start in it, and whether a unit runs over its edges.
Summaries are looked up by the chunk's whole content, so a hash collision
cannot mix them up.  Adding them up finds the chunk of a cut, and only that
chunk is searched.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tillroll.llm.common import column, with_fields

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Percent of texts that are rearranged, and percent of those with the suffix first.
REARRANGED, SUFFIX_FIRST = 90, 20

#: Chunks hold about 2 kB: one place in 2 ** CHUNK_BITS ends one.
CHUNK_BITS, LEAST_CHUNK, MOST_CHUNK = 11, 256, 16_384
#: Content of remembered chunks, in bytes a worker.
REMEMBERED = 32_000_000

_ROLL = np.random.default_rng(7_919).integers(0, 2**32, 256, np.uint32)


def chunk_ends(data: np.ndarray) -> list[int]:
    """Ends of the chunks of a text, set by the 32 bytes before each."""
    rolled = _ROLL[data]
    for step in (1, 2, 4, 8, 16):
        rolled[step:] += rolled[:-step] << np.uint32(step)
    fit = np.flatnonzero(rolled < 2 ** (32 - CHUNK_BITS)) + 1
    ends = [0]
    while ends[-1] < len(data):
        least = ends[-1] + LEAST_CHUNK
        at = int(np.searchsorted(fit, least))
        end = int(fit[at]) if at < len(fit) else len(data)
        ends.append(min(end, ends[-1] + MOST_CHUNK, len(data)))
    return ends[1:]


def _characters(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    first = (data & 0xC0) != 0x80
    return first, np.zeros_like(first)


def _words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    inside = (data != 32) & ((data < 9) | (data > 13))
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    return first, inside


#: unit: function that marks the bytes where a unit starts, and those that go on if the next one does.
UNITS: dict[str, Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]] = {"characters": _characters, "words": _words}


class Summary(NamedTuple):
    """Units that start in a chunk, taken alone, and whether one runs over its edges."""

    units: int
    opens: bool
    closes: bool


class UnitFinder:
    """Finds units in texts; summaries of chunks are remembered by content."""

    def __init__(self, unit: str):
        self.marks = UNITS[unit]
        self.latest: dict[bytes, Summary] = {}
        self.older: dict[bytes, Summary] = {}
        self.held = 0

    def summary(self, chunk: bytes) -> Summary:
        found = self.latest.get(chunk)
        if found is None:
            found = self.older.get(chunk)
            if found is None:
                first, inside = self.marks(np.frombuffer(chunk, np.uint8))
                found = Summary(int(np.count_nonzero(first)), bool(inside[0]), bool(inside[-1]))
            if self.held > REMEMBERED // 2:
                self.latest, self.older, self.held = {}, self.latest, 0
            self.latest[chunk] = found
            self.held += len(chunk)
        return found

    def measure(self, raw: bytes) -> tuple[list[int], list[int], list[bool]]:
        """Chunk edges, the units that start before each, and whether one runs over it."""
        edges = [0, *chunk_ends(np.frombuffer(raw, np.uint8))]
        before, over = [0], [False]
        for start, end in pairwise(edges):
            part = self.summary(raw[start:end])
            over[-1] = over[-1] and part.opens
            before.append(before[-1] + part.units - over[-1])
            over.append(part.closes)
        return edges, before, over

    def place(self, raw: bytes, measured: tuple[list[int], list[int], list[bool]], unit: int) -> int:
        """The byte where a unit starts; 0 for the first one, the end for the number of units."""
        edges, before, over = measured
        if unit == 0 or unit == before[-1]:
            return len(raw) if unit else 0
        chunk = int(np.searchsorted(before, unit, "right")) - 1
        first, _ = self.marks(np.frombuffer(raw[edges[chunk] : edges[chunk + 1]], np.uint8))
        return edges[chunk] + int(np.flatnonzero(first)[unit - before[chunk] + over[chunk]])


@lru_cache(2)
def finder_here(unit: str) -> UnitFinder:
    """The finder of a worker, kept between tasks with the chunks it knows."""
    return UnitFinder(unit)


def rearrange(raw: bytes, drawn: bytes, finder: UnitFinder, rearranged: int, suffix_first: int) -> tuple:
    """(units, form, units in prefix, units in middle, new text) of one text."""
    one, other, whether, order = (int.from_bytes(drawn[i : i + 4], "big") for i in (0, 4, 8, 12))
    measured = finder.measure(raw)
    n = measured[1][-1]
    marks = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]
    if not raw or whether % 100 >= rearranged or any(m in raw for m in marks):
        return n, "plain", None, None, raw
    low, high = sorted((one % (n + 1), other % (n + 1)))
    a, b = finder.place(raw, measured, low), finder.place(raw, measured, high)
    prefix, suffix, middle = marks[0] + raw[:a], marks[1] + raw[b:], marks[2] + raw[a:b]
    if order % 100 < suffix_first:
        return n, "spm", low, high - low, suffix + prefix + middle
    return n, "psm", low, high - low, prefix + suffix + middle


def fill_in_middle(
    df: DataFrame, key: str, text: str, unit: str = "characters", seed: int = 1, rearranged: int = REARRANGED, suffix_first: int = SUFFIX_FIRST
) -> DataFrame:
    """``df``, its text rearranged, with ``form``, ``n_units``, ``prefix_units`` and ``middle_units``.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix first) or
    ``plain``: unchanged, with null unit counts.  Empty texts and texts that
    hold a mark stay plain; a null text becomes an empty one.  The draw depends
    on ``seed`` and the key only, so repeated rows give the same result; null
    keys share one draw.  Existing columns with the new names are replaced.
    """
    kinds = {"n_units": pa.int64(), "form": pa.string(), "prefix_units": pa.int64(), "middle_units": pa.int64(), text: pa.string()}

    @F.arrow_udf(StructType([StructField(name, StringType() if kind == pa.string() else LongType()) for name, kind in kinds.items()]))
    def moved(keys: pa.Array, texts: pa.Array) -> pa.Array:
        finder = finder_here(unit)
        drawn = (hashlib.sha256(k.as_py().encode()).digest() for k in keys)
        rows = [rearrange(t.as_buffer().to_pybytes(), d, finder, rearranged, suffix_first) for t, d in zip(texts, drawn, strict=True)]
        columns = list(zip(*rows, strict=True)) or [()] * len(kinds)
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds.values(), strict=True)], list(kinds))

    named = F.concat(F.lit(f"{seed}:"), F.coalesce(column(key).cast("string"), F.lit("")))
    made = moved(named, F.coalesce(column(text), F.lit("")))
    return with_fields(df, made, list(kinds))


def restored(text: Column, form: Column) -> Column:
    """The text before it was rearranged."""
    parts = F.split(text, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    order = F.when(form == "psm", F.concat(parts[1], parts[3], parts[2])).when(form == "spm", F.concat(parts[2], parts[3], parts[1]))
    return F.when(form == "plain", text).otherwise(order)
