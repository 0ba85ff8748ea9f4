"""The landing area: JSON batch files and their records.

A batch file is one JSON object ``{"batch_id", "ingested_at", "records": [...]}``
stored under ``year=YYYY/month=MM/day=DD/``.  Two frames describe a landing
area:

* the *listing*, one row per file: ``file_path`` (relative to the landing
  root), ``batch_id``, ``ingested_at``, ``modified_at``, ``file_size``,
  ``records_present`` and the partition values ``year``, ``month``, ``day``;
* the *records*, one row per element of ``records``, with ``file_path`` and
  ``seq`` (the position in the file) as lineage and every field as text or
  double, exactly as delivered.

:func:`scan_landing` builds both from real files with a fixed schema (no
inference).  The readers below take the two frames, so they work the same
on a scan of files, on a stream's micro-batch, or on tables that already
hold the listing and the flattened records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.timestamps import parse_date, parse_instant, utc_date, utc_instant

SHARED_FIELDS = ["record_id", "record_type", "batch_id", "branch_id", "branch_name", "ingested_at"]
SALE_FIELDS = [
    "branch_manager",
    "transaction_id",
    "membership_id",
    "order_channel",
    "order_items",
    "order_subtotal",
    "discount_applied",
    "total_amount",
    "payment_method",
    "transaction_status",
    "order_source",
    "customer_arrival_time",
    "customer_departure_time",
]
EXPENSE_FIELDS = [
    "expense_category",
    "amount",
    "currency",
    "raised_by",
    "approved_by",
    "paid_by",
    "approval_status",
    "expense_date",
]
MONEY_FIELDS = {"order_subtotal", "discount_applied", "total_amount", "amount"}
TIME_FIELDS = {"customer_arrival_time", "customer_departure_time", "ingested_at"}
DATE_FIELDS = {"expense_date"}

#: Field order of a typed record (after the lineage columns).
RECORD_FIELDS = [
    "record_id",
    "record_type",
    "batch_id",
    "branch_id",
    "branch_name",
    "branch_manager",
    "transaction_id",
    "membership_id",
    "order_channel",
    "order_items",
    "order_subtotal",
    "discount_applied",
    "total_amount",
    "payment_method",
    "transaction_status",
    "order_source",
    "customer_arrival_time",
    "customer_departure_time",
    "ingested_at",
    "expense_category",
    "amount",
    "currency",
    "raised_by",
    "approved_by",
    "paid_by",
    "approval_status",
    "expense_date",
]

#: One record as it sits in a batch file: times and dates are text.
RAW_RECORD_SCHEMA = T.StructType(
    [
        T.StructField(name, T.DoubleType() if name in MONEY_FIELDS else T.StringType(), True)
        for name in RECORD_FIELDS
    ]
)

#: One record after :func:`typed_records`: times are timestamps, the date a date.
TYPED_RECORD_SCHEMA = T.StructType(
    [
        T.StructField(
            name,
            T.DoubleType()
            if name in MONEY_FIELDS
            else T.TimestampType()
            if name in {"customer_arrival_time", "customer_departure_time", "ingested_at"}
            else T.DateType()
            if name == "expense_date"
            else T.StringType(),
            True,
        )
        for name in RECORD_FIELDS
    ]
)

#: The envelope of a batch file.
BATCH_FILE_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.StringType(), True),
        T.StructField("ingested_at", T.StringType(), True),
        T.StructField("records", T.ArrayType(RAW_RECORD_SCHEMA), True),
    ]
)

#: Names of batch files, plain or compressed.
BATCH_FILE_GLOB = "{*.json,*.json.gz}"

LISTING_COLUMNS = [
    "file_path",
    "batch_id",
    "ingested_at",
    "modified_at",
    "file_size",
    "records_present",
    "year",
    "month",
    "day",
]


class EmptyLandingError(RuntimeError):
    """Raised when a read finds no batch file at all."""


def landing_path(path: F.Column) -> F.Column:
    """The path of a batch file relative to the landing root.

    That is its ``year=/month=/day=`` folders (those present) and its name.
    """
    return F.regexp_replace(path, r"^.*?((year=[0-9]+/)?(month=[0-9]+/)?(day=[0-9]+/)?[^/]+)$", "$1")


def batch_files(spark: SparkSession, root: str, stream: bool = False) -> DataFrame:
    """The batch files under ``root`` read with the fixed envelope schema.

    One row per file with the envelope, the partition values and the file
    metadata.  A damaged file fails the read.  With ``stream=True`` the same plan is a file stream.
    """
    reader = spark.readStream if stream else spark.read
    raw = (
        reader.schema(BATCH_FILE_SCHEMA)
        .option("multiLine", True)
        .option("mode", "FAILFAST")
        .option("pathGlobFilter", BATCH_FILE_GLOB)
        .json(root)
    )
    return raw.select(
        landing_path(F.col("_metadata.file_path")).alias("file_path"),
        "batch_id",
        "ingested_at",
        F.col("_metadata.file_modification_time").alias("modified_at"),
        F.col("_metadata.file_size").alias("file_size"),
        F.col("records").isNotNull().alias("records_present"),
        F.col("records"),
        *[F.col(c).cast("int").alias(c) for c in ("year", "month", "day") if c in raw.columns],
    )


def listing_of(files: DataFrame) -> DataFrame:
    """The listing columns of :func:`batch_files` (no records)."""
    return files.select(*[c for c in LISTING_COLUMNS if c in files.columns])


def records_of(files: DataFrame) -> DataFrame:
    """Flatten the records of batch files; ``seq`` is the position in the file."""
    exploded = files.select("file_path", F.posexplode("records").alias("seq", "r"))
    return exploded.select(
        "file_path", F.col("seq").cast("int").alias("seq"), *[F.col(f"r.{c}").alias(c) for c in RECORD_FIELDS]
    )


def scan_landing(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """(listing, records) of the landing area under ``root``."""
    files = batch_files(spark, root)
    return listing_of(files), records_of(files)


def typed_records(records: DataFrame) -> DataFrame:
    """Apply the fixed record types.

    Money becomes double; the three times become UTC timestamps (ISO-8601
    with ``Z`` or an offset, anything else null); ``expense_date`` becomes a
    date from ``YYYY-MM-DD`` text, else null.  Text is left as delivered.
    """
    cols = [F.col("file_path"), F.col("seq").cast("int").alias("seq")]
    for name in RECORD_FIELDS:
        c = F.col(name)
        if name in MONEY_FIELDS:
            c = c.cast("double")
        elif name in TIME_FIELDS:
            c = parse_instant(c.cast("string"))
        elif name in DATE_FIELDS:
            c = parse_date(c.cast("string"))
        cols.append(c.alias(name))
    return records.select(*cols)


def read_batches(listing: DataFrame, records: DataFrame) -> DataFrame:
    """Typed records of every listed file that has a ``records`` key.

    Repeated records, replayed files and unknown tags are kept.  Fails when
    the listing is empty.
    """
    if listing.limit(1).count() == 0:
        raise EmptyLandingError("no batch file found in the landing area")
    present = listing.filter(F.col("records_present")).select("file_path")
    return typed_records(records.join(present, "file_path", "left_semi"))


def batch_provenance(listing: DataFrame, records: DataFrame) -> DataFrame:
    """Every listed file with the number of records the read took from it."""
    counts = records.groupBy("file_path").agg(F.count(F.lit(1)).alias("_n"))
    return listing.join(counts, "file_path", "left").select(
        "file_path",
        "batch_id",
        "modified_at",
        F.when(F.col("records_present"), F.coalesce("_n", F.lit(0))).otherwise(F.lit(0)).cast(
            "bigint"
        ).alias("n_records"),
    )


def recent_files(listing: DataFrame, as_of=None, minutes: int = 1440) -> DataFrame:
    """Files of a look-back window.

    Taken: partition date between the UTC dates of ``as_of - minutes`` and
    ``as_of`` inclusive, and modified at or after ``as_of - minutes``.  The
    partition test prunes day folders; the time test skips older files.  A time
    without a zone is UTC; without ``as_of`` the window ends now.  Applied to
    :func:`batch_files`, it keeps older files from being parsed at all.
    """
    now = utc_instant(as_of)
    cutoff = F.timestamp_micros(F.unix_micros(now) - F.lit(int(minutes) * 60_000_000))
    part_date = F.make_date("year", "month", "day")
    return listing.filter(
        (part_date >= utc_date(cutoff))
        & (part_date <= utc_date(now))
        & (F.col("modified_at") >= cutoff)
    )


def files_missed_by_lookback(listing: DataFrame, minutes: int = 1440) -> DataFrame:
    """Files that :func:`recent_files` takes in no run, with a run at every full hour UTC.

    A run takes a file from the later of its modification and the start of its
    partition's day, until ``minutes`` after either the modification or the
    day's end.  So the first full hour in reach decides.
    """
    hour, day, back = 3_600_000_000, 86_400_000_000, int(minutes) * 60_000_000
    modified = F.unix_micros("modified_at")
    starts = F.unix_date(F.make_date("year", "month", "day")).cast("bigint") * day
    earliest = F.greatest(modified, starts)
    first_run = earliest + F.pmod(-earliest, F.lit(hour))
    taken = (first_run <= modified + back) & (first_run < starts + day + back)
    return listing.filter(~F.coalesce(taken, F.lit(False)))


def files_since(listing: DataFrame, since) -> DataFrame:
    """Files, in any partition, modified at or after ``since``."""
    return listing.filter(F.col("modified_at") >= utc_instant(since))


def read_recent_batches(listing: DataFrame, records: DataFrame, as_of, minutes: int = 1440) -> DataFrame:
    taken = recent_files(listing, as_of, minutes).filter(F.col("records_present"))
    return typed_records(records).join(
        taken.select("file_path", "modified_at"), "file_path", "inner"
    )


def read_batches_since(listing: DataFrame, records: DataFrame, since) -> DataFrame:
    taken = files_since(listing, since).filter(F.col("records_present"))
    return typed_records(records).join(
        taken.select("file_path", "modified_at"), "file_path", "inner"
    )
