"""How far apart the sources of each language are in the words they use.

Terms are counted without a string object a word.  A term of up to eight bytes
is one 64-bit word, one of up to sixteen bytes two; these are radix-sorted, and
runs of equal words are counted.  Longer terms go to buckets of similar length
and are sorted there as bytes.  Each task so sends on one row for every
distinct term of a source; Spark adds the rows up.

Sources are compared in blocks of terms: a block holds the shares of all
sources of a language for some thousand terms, and gives one partial distance
for each pair of sources, not one row for each pair and term.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.common import stored

#: Terms in fewer documents of a language say little about a source.
LEAST_DOCUMENTS = 30
MOST_TERMS = 50
#: Added to every count, so that an unseen term keeps a share.
SMOOTHING = 5
SCALE = 1_000_000_000
#: Bytes of text whose terms are sorted together.
CHUNK_BYTES = 1 << 24
#: A comparison block holds this many shares (8 bytes each), and some terms at least with many sources.
BLOCK_CELLS, BLOCK_TERMS = 1 << 18, 1 << 10

#: Letters by byte, capitals as small ones; 0 for bytes that end a term.
_LETTERS = np.array([c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 0 for c in range(256)], np.uint8)
#: Masks that keep the first n bytes of a word.
_FIRST = np.array([0, *[(2**64 - 1) << (64 - 8 * n) & (2**64 - 1) for n in range(1, 9)]], np.uint64)


def radix_order(words: list[np.ndarray]) -> np.ndarray:
    """The stable ascending order of rows of 64-bit words, most significant first."""
    order = np.arange(len(words[0]))
    for word in reversed(words):
        for shift in (0, 16, 32, 48):
            digit = (word >> np.uint64(shift)).astype(np.uint16)
            if len(digit) and (digit != digit[0]).any():
                order = order[np.argsort(digit[order], kind="stable")]
    return order


def _runs(parts: list[np.ndarray], docs: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First row, rows and documents of every run of equal terms within a group."""
    term = np.zeros(len(docs), bool)
    term[:1] = True
    for part in parts:
        term[1:] |= part[1:] != part[:-1]
    in_group, in_doc = term.copy(), term.copy()
    in_group[1:] |= groups[1:] != groups[:-1]
    in_doc[1:] |= docs[1:] != docs[:-1]
    first = np.flatnonzero(in_group)
    return first, np.diff(first, append=len(docs)), np.add.reduceat(in_doc, first, dtype=np.int64)


def count_terms(data: np.ndarray, offsets: np.ndarray, groups: np.ndarray) -> Iterator[tuple[list[bytes], np.ndarray, np.ndarray, np.ndarray]]:
    """(terms, group, occurrences, documents) for the texts between ``offsets``.

    ``groups`` numbers each text's group; texts of one group stand together.
    """
    size = len(data)
    data = np.concatenate([_LETTERS[data], np.zeros(16, np.uint8)])
    inside = data[:size] != 0
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    low, high = offsets[:-1][offsets[:-1] < offsets[1:]], offsets[1:][offsets[:-1] < offsets[1:]]
    opens[low], closes[high - 1] = inside[low], inside[high - 1]
    starts = np.flatnonzero(opens)
    lengths = np.flatnonzero(closes) + 1 - starts
    docs = np.repeat(np.arange(len(groups), dtype=np.int32), np.diff(np.searchsorted(starts, offsets)))

    eight = np.ndarray(size + 9, ">u8", data, strides=(1,))
    for words, chosen in ((1, lengths <= 8), (2, (lengths > 8) & (lengths <= 16))):
        at, length, doc = starts[chosen], lengths[chosen], docs[chosen]
        if len(at):
            parts = [eight[at + 8 * k].astype(np.uint64) & _FIRST[np.clip(length - 8 * k, 0, 8)] for k in range(words)]
            order = radix_order(parts)
            parts, doc = [p[order] for p in parts], doc[order]
            first, rows, found = _runs(parts, doc, groups[doc])
            text = np.stack([p[first] for p in parts], 1).astype(">u8").view(f"S{8 * words}").ravel()
            yield text.tolist(), groups[doc[first]], rows, found

    width = 32
    while width < 2 * lengths.max(initial=0):
        chosen = (lengths > max(16, width // 2)) & (lengths <= width)
        at, length, doc = starts[chosen], lengths[chosen], docs[chosen]
        if len(at):
            text = np.array([data[a : a + n].tobytes() for a, n in zip(at, length, strict=True)], f"S{width}")
            order = np.argsort(text, kind="stable")
            text, doc = text[order], doc[order]
            first, rows, found = _runs([text], doc, groups[doc])
            yield text[first].tolist(), groups[doc[first]], rows, found
        width *= 2


def _term_counts(df: DataFrame, lang: str, source: str, text: str) -> DataFrame:
    """(lang, source, term, n, docs) of every term, some in several rows; an empty term counts the documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, sources = (batch.column(i).dictionary_encode() for i in (0, 1))
            codes = np.asarray(langs.indices).astype(np.int64) * len(sources.dictionary) + np.asarray(sources.indices)
            order = np.argsort(codes, kind="stable")
            codes, texts = codes[order], batch.column(2).cast(pa.large_binary()).take(pa.array(order))

            def rows(terms: list[bytes], groups: np.ndarray, n: np.ndarray, docs: np.ndarray) -> pa.RecordBatch:
                names = [d.dictionary.take(pa.array(c)) for d, c in zip((langs, sources), np.divmod(groups, len(sources.dictionary)), strict=True)]
                values = [*names, pa.array(terms, pa.binary()).cast(pa.string()), pa.array(n, pa.int64()), pa.array(docs, pa.int64())]
                return pa.RecordBatch.from_arrays(values, ["lang", "source", "term", "n", "docs"])

            groups, docs = np.unique(codes, return_counts=True)
            yield rows([b""] * len(groups), groups, np.zeros(len(groups)), docs)
            offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
            data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
            at = 0
            while at < len(texts):
                end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + CHUNK_BYTES, "right")) - 1)
                for found in count_terms(data[offsets[at] : offsets[end]], offsets[at : end + 1] - offsets[at], codes[at:end]):
                    yield rows(*found)
                at = end

    read = df.select(*[F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("")).alias(n) for c, n in ((lang, "lang"), (source, "source"), (text, "text"))])
    return read.mapInArrow(run, "lang string, source string, term string, n bigint, docs bigint")


def _share(n: Column, total: Column, terms: Column) -> Column:
    """The smoothed share of a term in billionths, in whole numbers of any size."""
    exact = lambda c: c.cast("decimal(20,0)")
    above, below = exact(n + SMOOTHING) * F.lit(SCALE).cast("decimal(10,0)"), exact(total + SMOOTHING * terms)
    return F.call_function("div", above, below) + 1


def _distances(key: tuple, table: pa.Table) -> pa.Table:
    """Partial distances between all sources over the terms of one block."""
    terms, sources = table.column("term").combine_chunks(), table.column("source").combine_chunks()
    # Every block names a pair in the same order.
    names = sources.unique().sort()
    shares, code = table.column("share").to_numpy(), np.asarray(pc.index_in(sources, names))
    unseen = np.asarray(terms.is_null())
    columns = terms.filter(pa.array(~unseen)).dictionary_encode()
    cells = np.zeros((len(names), len(columns.dictionary)), np.int64)
    cells[code[unseen]] = shares[unseen, None]
    cells[code[~unseen], np.asarray(columns.indices)] = shares[~unseen]
    one, other = np.triu_indices(len(cells), 1)
    apart = [np.abs(cells[i + 1 :] - cells[i]).sum(1) for i in range(len(cells))]
    values = [pa.repeat(key[0], len(one)), names.take(pa.array(one)), names.take(pa.array(other)), pa.array(np.concatenate(apart).astype(np.int64))]
    return pa.Table.from_arrays(values, ["lang", "a", "b", "apart"])


def audit_sources(
    df: DataFrame, lang: str, source: str, text: str, least_documents: int = LEAST_DOCUMENTS, most_terms: int = MOST_TERMS
) -> DataFrame:
    """(lang, source, part, item, value, rank): what sets each source apart.

    Terms are runs of letters and non-ASCII characters, with A-Z lower-cased.
    A language keeps the terms in at least ``least_documents`` of its rows.
    ``pair`` rows give the distance to every other source of the language, the
    sum of the differences of all shares in billionths, farthest first.
    ``term`` rows give up to ``most_terms`` terms that a source uses more than
    its language does, by how much.  Ties go to the smaller item.

    A null language, source or text counts as an empty one.  A source without
    terms is compared by its smoothed shares; in a language that keeps no term
    all distances are 0.  Repeated rows count each time; no rows give no rows.
    """
    # Dealt out by term once, the rows stay in place for the sums of a source and of its language.
    counts = _term_counts(df, lang, source, text).repartition("lang", "term")
    counts = counts.groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    term = Window.partitionBy("lang", "term")
    known = counts.withColumns({"n_lang": F.sum("n").over(term), "docs": F.sum("docs").over(term), "_first": F.min("source").over(term) == F.col("source")})
    known = stored(known.where((F.col("docs") >= least_documents) | (F.col("term") == "")).drop("docs"), "term-counts")
    seen = known.where("term != ''").drop("_first")

    langs = known.where("term != '' and _first").groupBy("lang").agg(F.count("*").alias("terms"), F.sum("n_lang").alias("total_lang"))
    totals = seen.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sources = known.where("term = ''").select("lang", "source").join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
    sources = stored(sources.fillna(0, ["total", "terms", "total_lang"]), "source-totals")
    held = F.greatest(F.lit(BLOCK_CELLS) / F.count("*"), F.lit(BLOCK_TERMS))
    sizes = sources.groupBy("lang").agg(F.greatest(F.ceil(F.max("terms") / held), F.lit(1)).cast("int").alias("blocks"))

    rated = seen.join(sources, ["lang", "source"]).withColumn("share", _share(F.col("n"), F.col("total"), F.col("terms")))
    excess = F.col("share") - _share(F.col("n_lang"), F.col("total_lang"), F.col("terms"))
    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    over = rated.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), excess.alias("value")).where("value > 0")
    over = over.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most_terms)

    block = F.pmod(F.xxhash64("term"), F.col("blocks")).cast("int")
    cells = rated.join(sizes, "lang").select("lang", block.alias("block"), "source", "term", "share")
    unseen = sources.where("terms > 0").withColumn("share", _share(F.lit(0), F.col("total"), F.col("terms")))
    unseen = unseen.unionByName(sources.where("terms = 0").withColumn("share", F.lit(0).cast("long"))).join(sizes, "lang")
    unseen = unseen.select("lang", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), "source", F.lit(None).cast("string").alias("term"), "share")

    partial = cells.union(unseen).groupBy("lang", "block").applyInArrow(_distances, "lang string, a string, b string, apart bigint")
    pairs = stored(partial.groupBy("lang", "a", "b").agg(F.sum("apart").alias("value")), "source-distances")
    either = pairs.select("lang", F.col("a").alias("source"), F.col("b").alias("item"), "value").union(pairs.select("lang", "b", "a", "value"))
    either = either.select("lang", "source", F.lit("pair").alias("part"), "item", "value").withColumn("rank", F.row_number().over(best))
    return either.unionByName(over)
