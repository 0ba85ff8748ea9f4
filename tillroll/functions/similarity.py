"""Name similarity by longest common subsequence, as Spark expressions.

score(a, b) = 200 * LCS(a, b) / (len a + len b), over code points: the
insert/delete similarity on a 0-100 scale (not Levenshtein, which would
also allow substitutions).  The LCS length is computed inside the JVM with
higher-order functions:

* for strings ``b`` of up to 62 code points, with the bit-parallel
  recurrence of Crochemore et al. (2001) / Hyyrö (2004): one 64-bit word per
  pair, one step per character of ``a``;
* for longer ``b``, with the classic row-by-row dynamic programme.

The per-character match masks of ``b`` are computed once per menu item
(:func:`char_masks`), so scoring a name is a fold over its characters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.text import code_points

MAX_BITS = 62


def _one_bit(position: Column) -> Column:
    """A 64-bit word with only bit ``position`` set."""
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), position)


def char_masks(df: DataFrame, key: str, text: str) -> DataFrame:
    """Per row of ``df``: a map from each character of ``text`` to its bit mask.

    Bit i of a character's mask is set when ``text`` has that character at
    position i.  Returns ``key``, ``_chars`` (the characters) and ``_masks``.
    """
    chars = df.select(key, code_points(F.col(text)).alias("_chars"))
    exploded = chars.select(key, F.posexplode("_chars").alias("_pos", "_ch")).filter(
        F.col("_pos") < MAX_BITS
    )
    masks = (
        exploded.groupBy(key, "_ch")
        .agg(F.sum(_one_bit(F.col("_pos"))).alias("_mask"))
        .groupBy(key)
        .agg(F.map_from_entries(F.collect_list(F.struct("_ch", "_mask"))).alias("_masks"))
    )
    return chars.join(masks, key, "left")


def lcs_bitparallel(a_chars: Column, b_len: Column, b_masks: Column) -> Column:
    """LCS length for ``b`` of at most 62 characters, from ``b``'s masks."""
    full = _one_bit(b_len) - F.lit(1)

    def step(v: Column, c: Column) -> Column:
        u = v.bitwiseAND(F.coalesce(F.try_element_at(b_masks, c), F.lit(0).cast("bigint")))
        return (v + u).bitwiseOR(v - u).bitwiseAND(full)

    final = F.aggregate(a_chars, full, step)
    return b_len - F.bit_count(final)


def lcs_table(a_chars: Column, b_chars: Column) -> Column:
    """LCS length by the row-by-row dynamic programme (any length)."""
    m = F.size(b_chars)
    first_row = F.array_repeat(F.lit(0), m + F.lit(1))

    def next_row(row: Column, c: Column) -> Column:
        def cell(acc: Column, j: Column) -> Column:
            left = F.try_element_at(acc, j)  # new[j - 1]
            diag = F.try_element_at(row, j)  # old[j - 1]
            up = F.try_element_at(row, j + F.lit(1))  # old[j]
            value = F.when(F.try_element_at(b_chars, j) == c, diag + F.lit(1)).otherwise(F.greatest(left, up))
            return F.concat(acc, F.array(value))

        return F.aggregate(F.sequence(F.lit(1), F.greatest(m, F.lit(1))), F.array(F.lit(0)), cell)

    last = F.aggregate(a_chars, first_row, next_row)
    return F.when(m == 0, F.lit(0)).otherwise(F.element_at(last, m + F.lit(1)))


def lcs_length(a_chars: Column, b_chars: Column, b_masks: Column) -> Column:
    b_len = F.size(b_chars)
    return F.when(b_len <= MAX_BITS, lcs_bitparallel(a_chars, b_len, b_masks)).otherwise(
        lcs_table(a_chars, b_chars)
    )


def similarity(lcs: Column, a_len: Column, b_len: Column) -> Column:
    """200 * LCS / (len a + len b); two empty strings are identical (100)."""
    total = a_len + b_len
    return F.when(total == 0, F.lit(100.0)).otherwise(F.lit(200.0) * lcs / total)
