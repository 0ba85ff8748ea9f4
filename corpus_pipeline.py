"""From raw documents to a mixed, tokenised training corpus.

Stages run in order; each works on all documents that its predecessor kept,
and its result is written and read again before the next one starts, so a
lost executor costs one stage at most.  All but the last return the columns
of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import mixing, near_duplicates, quality, secret_scan, sentencepiece_codec
from tillroll.llm.common import row_digest, stored
from tillroll.llm.queries import piece_model
from tillroll.session import keep_batches_small
from tillroll.sources.tables import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects, wordless ones included."""
    keep_batches_small(spark)
    model = quality.train_quality_model(docs, "text")
    return docs.where(quality.quality_score(F.col("text"), model) >= 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of every near-duplicate group.

    Only texts decide: different texts under one id all stay, and of copies
    without an id one does.  Rows are told apart by a number written with them.
    """
    keep_batches_small(spark)
    rows = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")
    found = near_duplicates.near_duplicates(rows, "_row", "text").select("_row", "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))
    groups = rows.select("_row", "doc_id").join(found, "_row").groupBy("component_id").agg(first.alias("first"))
    kept = stored(groups.select("first._row"), "kept-documents")
    return rows.join(kept, "_row", "left_semi").select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace credentials in the texts; widely copied examples stay."""
    clean = secret_scan.redact(docs, "text", repository="doc_id", owner="source")
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def with_mixture(docs: DataFrame) -> DataFrame:
    """``docs`` with ``mix_block`` and ``mix_slot``; the same documents get the same places."""
    return mixing.mix_sources(docs, "source", F.length("text"), row_digest(docs.select("doc_id", "source")))


def mix_by_source(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put the documents in the order of the source mixture; all are kept."""
    mixed = with_mixture(docs)
    return mixed.repartitionByRange("mix_slot", F.xxhash64("doc_id")).sortWithinPartitions("mix_slot").select(docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids in place of the texts, with each document's place in the mixture.

    Files are read back in any order, so the place is a column: sorting by
    ``mix_slot`` gives the mixture.
    """
    keep_batches_small(spark)
    return sentencepiece_codec.encode(with_mixture(docs), "text", piece_model())


STAGES = [
    ("quality classifier", keep_good_texts),
    ("near-duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("source mixture", mix_by_source),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"corpus-{name.replace(' ', '-')}")
    return docs
