"""The training-data operators applied to the tables of a data folder.

Each function takes (spark, folder) and runs over the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import (
    license_scan,
    middle_fill,
    mixing,
    near_duplicates,
    neighbours,
    quality,
    secret_scan,
    sentencepiece_codec,
    sharding,
    source_divergence,
    topk,
    url_filter,
    warc,
)
from tillroll.sources.tables import read_table

SHARDS = [f"shard-{i:03d}" for i in range(128)]
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]
#: Phrases that always count as a mention of a license.
LICENSE_PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}


def piece_model() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """About the 20 nearest vectors of every twentieth embedding."""
    return neighbours.nearest(read_table(spark, folder, "embeddings"), "vec_id", "embedding", F.col("vec_id") % 20 == 0)


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Component of near-duplicates of every document."""
    return near_duplicates.near_duplicates(read_table(spark, folder, "documents"), "doc_id", "text")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard of every document."""
    placed = sharding.assign_shards(read_table(spark, folder, "documents"), "doc_id", SHARDS)
    return placed.select("doc_id", "slot", "shard")


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on every page's URL."""
    judged = url_filter.filter_urls(read_table(spark, folder, "pages"), "url", URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document in a mixture that lifts small sources."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", F.length("text").alias("size"))
    mixed = mixing.mix_sources(docs, "source", F.col("size"), F.xxhash64("doc_id"))
    return mixed.select("doc_id", "source", "mix_block", "mix_slot")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality and verdict for every document."""
    judged = quality.judge_quality(read_table(spark, folder, "documents"), "text")
    return judged.select("doc_id", "quality", "kept")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's record after a round trip through WARC archives."""
    return warc.archive_report(read_table(spark, folder, "pages"), "page_id", "url", "html")


def best_products(spark: SparkSession, folder: str) -> DataFrame:
    """The exact 20 best inner products of every twentieth embedding."""
    return topk.top_k(read_table(spark, folder, "embeddings"), "vec_id", "embedding", F.col("vec_id") % 20 == 0)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document, checked by decoding them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return sentencepiece_codec.encode(docs, "text", piece_model())


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credential spans in every document."""
    return secret_scan.scan_report(read_table(spark, folder, "documents"), "doc_id", "text", "source")


def license_report(df: DataFrame, key: str, text: str) -> DataFrame:
    """Places of the license phrases in every text, and all licenses that it names.

    ``base_labels`` come from the phrases alone; ``labels`` add every detection
    that no other outranks.  ``score`` is the strength of the surest one.
    """
    found = license_scan.find_licenses(df.select(F.col(key).alias("key"), F.col(text).alias("text")), "text", LICENSE_PHRASES)
    phrases = F.filter("licenses", lambda d: d["kind"] == "phrase")
    standing = F.filter("licenses", lambda d: (d["kind"] == "phrase") | ~d["outranked"])
    places = F.transform(phrases, lambda d: d["first_word"])
    listed = lambda some: F.array_join(F.array_sort(F.array_distinct(F.transform(some, lambda d: d["label"]))), ",")
    return found.select(
        F.col("key").alias(key),
        "n_words",
        F.size(phrases).cast("long").alias("n_base"),
        F.array_min(places).alias("first_word"),
        F.array_max(places).alias("last_word"),
        listed(phrases).alias("base_labels"),
        listed(standing).alias("labels"),
        F.coalesce(F.array_max(F.transform("licenses", lambda d: d["strength"])), F.lit(0.0)).alias("score"),
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses that every document names."""
    return license_report(read_table(spark, folder, "documents"), "doc_id", "text")


def source_word_use(spark: SparkSession, folder: str) -> DataFrame:
    """How the sources of each language differ in the words they use."""
    return source_divergence.audit_sources(read_table(spark, folder, "documents"), "lang", "source", "text")


def middle_filled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document rearranged for filling in its middle, with digests of the new text and of the way back."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    moved = middle_fill.fill_in_middle(docs, "doc_id", "text")
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return moved.select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        F.col("prefix_units").alias("prefix_chars"),
        F.col("middle_units").alias("middle_chars"),
        digest(F.col("text")).alias("output_sha256"),
        digest(middle_fill.restored(F.col("text"), F.col("form"))).alias("restored_sha256"),
    )
