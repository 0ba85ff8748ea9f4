r"""WARC archives as a Spark data source, read and written.

``spark.read.format("warc").load(folder)`` plans one partition a file, or a
few small files together.  Records are single gzip members; the member's
header says how long it is (the ``sl`` field), so the reader inflates only the
headers of a record and steps over the rest unless the payload is wanted.
Filters on ``record_type``, ``record_id``, ``refers_to``, ``target_uri`` and
``payload_digest`` are pushed into the reader, which then decides on the
headers alone.  With the option ``payload=false`` no payload is decoded.

A repeated payload is stored once: later records are ``revisit`` records that
name the first one and keep the HTTP headers, with the payload's length.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    EqualTo,
    Filter,
    In,
    InputPartition,
    WriterCommitMessage,
)

from tillroll.session import new_run_dir

SCHEMA = (
    "record_id string, record_type string, target_uri string, refers_to string,"
    " payload_digest string, payload_bytes bigint, payload binary"
)
#: Where each column stands in a record's headers.
HEADERS = {
    "record_id": "WARC-Record-ID",
    "record_type": "WARC-Type",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
}
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Small files share a partition up to this size.
PARTITION_BYTES = 16 * 1024**2
MEMBER = struct.Struct("<4sIBBH2sHII")
LEAST_REPEATED = 100


def _plain(value: str | None) -> str:
    """A header value on one line."""
    return " ".join((value or "").split())


def to_member(record: dict) -> bytes:
    """One record as a gzip member that states its own length."""
    payload = record["payload"] or b""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {record['payload_bytes']}\r\n\r\n".encode()
    block = http + (payload if record["record_type"] == "response" else b"")
    lines = ["WARC/1.1", *(f"{name}: {_plain(record[c])}" for c, name in HEADERS.items() if record[c] is not None)]
    if record["record_type"] == "revisit":
        lines.append(f"WARC-Profile: {PROFILE}")
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}", "", ""]
    raw = "\r\n".join(lines).encode() + block + b"\r\n\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, -15)
    body = packer.compress(raw) + packer.flush()
    size = MEMBER.size + len(body) + 8
    head = MEMBER.pack(b"\x1f\x8b\x08\x04", 0, 0, 255, 12, b"sl", 8, size, len(raw) % 2**32)
    return head + body + struct.pack("<II", zlib.crc32(raw), len(raw) % 2**32)


def _parsed(raw: bytes) -> tuple[dict[str, str], int] | None:
    """Headers (names in lower case) and where the payload starts, once complete."""
    first = raw.find(b"\r\n\r\n")
    if first < 0:
        return None
    named = dict(line.partition(": ")[::2] for line in raw[:first].decode("utf-8", "replace").split("\r\n")[1:])
    found = {k.lower(): v for k, v in named.items()}
    if not found.get("content-type", "").startswith("application/http"):
        return found, first + 4
    second = raw.find(b"\r\n\r\n", first + 4)
    if second < 0:
        return None
    for line in raw[first + 4 : second].decode("utf-8", "replace").split("\r\n")[1:]:
        name, _, value = line.partition(": ")
        found[f"http-{name.lower()}"] = value
    return found, second + 4


def read_members(source: pa.NativeFile, wanted: dict[str, set[str]], payload: bool) -> Iterator[tuple]:
    """Rows of one file; ``wanted`` holds the values allowed per column."""
    at, size = 0, source.size()
    while at < size:
        source.seek(at)
        start = source.read(64 * 1024)
        told = MEMBER.unpack_from(start) if len(start) >= MEMBER.size and start[3] == 4 else None
        length = told[7] if told and told[5] == b"sl" else None
        unpack, raw = zlib.decompressobj(31), b""
        chunk, more = start, 4096
        # Headers first: a few kB are inflated until they are complete.
        while (head := _parsed(raw)) is None and not unpack.eof:
            raw += unpack.decompress(chunk, more)
            chunk = unpack.unconsumed_tail or source.read(64 * 1024)
            if not chunk and not unpack.eof and not raw:
                raise ValueError(f"a WARC record ends early at byte {at}")
        if head is None:
            raise ValueError(f"no WARC record at byte {at}")
        headers, begin = head
        row = {c: headers.get(name.lower()) for c, name in HEADERS.items()}
        fits = all(row[c] in values for c, values in wanted.items())
        body = None
        if length is None or fits and payload and row["record_type"] != "revisit":
            parts = [raw]
            while not unpack.eof:
                if not chunk:
                    raise ValueError(f"a WARC record ends early at byte {at}")
                part = unpack.decompress(chunk, 1 << 20)
                chunk = unpack.unconsumed_tail or (b"" if unpack.eof else source.read(1 << 20))
                if fits and payload:
                    parts.append(part)
            if length is None:
                length = source.tell() - at - len(unpack.unused_data)
            if fits and payload and row["record_type"] != "revisit":
                body = b"".join(parts)[begin:-4]
        if fits:
            told_bytes = headers.get("http-content-length")
            yield (*row.values(), int(told_bytes) if told_bytes else None, body)
        at += length


@dataclass
class WarcFiles(InputPartition):
    paths: list[str]


class WarcReader(DataSourceReader):
    def __init__(self, path: str, payload: bool):
        self.path, self.payload, self.wanted = path, payload, {}

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for one in filters:
            column = one.attribute[0] if isinstance(one, EqualTo | In) and len(one.attribute) == 1 else None
            if column not in HEADERS:
                yield one
                continue
            values = {one.value} if isinstance(one, EqualTo) else set(one.value)
            self.wanted[column] = self.wanted.get(column, values) & values

    def partitions(self) -> Sequence[InputPartition]:
        store, folder = fs.FileSystem.from_uri(self.path)
        found = store.get_file_info(fs.FileSelector(folder))
        files = sorted((f.path, f.size) for f in found if f.is_file and f.path.endswith(".warc.gz"))
        groups, size = [WarcFiles([])], 0
        for path, length in files:
            if groups[-1].paths and size + length > PARTITION_BYTES:
                groups.append(WarcFiles([]))
                size = 0
            groups[-1].paths.append(path)
            size += length
        return groups

    def read(self, partition: WarcFiles) -> Iterator[tuple]:
        store, _ = fs.FileSystem.from_uri(self.path)
        for path in partition.paths:
            with store.open_input_file(path) as source:
                yield from read_members(source, self.wanted, self.payload)


@dataclass
class Written(WriterCommitMessage):
    path: str | None


class WarcWriter(DataSourceArrowWriter):
    """Each attempt writes a file of its own; the commit gives it its name."""

    def __init__(self, path: str):
        self.path = path

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WriterCommitMessage:
        store, folder = fs.FileSystem.from_uri(self.path)
        store.create_dir(f"{folder}/_attempts", recursive=True)
        path, out = f"{folder}/_attempts/{uuid.uuid4().hex}", None
        for batch in iterator:
            for at in range(0, batch.num_rows, 64):
                for record in batch.slice(at, 64).to_pylist():
                    out = out or store.open_output_stream(path, compression=None)
                    out.write(to_member(record))
        if out:
            out.close()
        return Written(path if out else None)

    def commit(self, messages: list[WriterCommitMessage | None]) -> None:
        store, folder = fs.FileSystem.from_uri(self.path)
        store.create_dir(folder, recursive=True)
        run = uuid.uuid4().hex[:8]
        for i, message in enumerate(m for m in messages if m and m.path):
            store.move(message.path, f"{folder}/part-{i:05d}-{run}.warc.gz")


class WarcDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: object) -> DataSourceReader:
        return WarcReader(self.options["path"], self.options.get("payload", "true").lower() == "true")

    def writer(self, schema: object, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options["path"])


def register(spark: SparkSession) -> None:
    """Make the format ``warc`` known, with filters pushed into its reader."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


def as_records(df: DataFrame, key: str, url: str, html: str, least_repeated: int = LEAST_REPEATED) -> DataFrame:
    """Pages as WARC records; repeated payloads become revisits.

    The response is the one with the smallest key; payloads under
    ``least_repeated`` bytes are always stored.  A null page is empty.
    """
    payload = F.encode(F.coalesce(F.col(f"`{html}`"), F.lit("")), "utf-8")
    pages = df.select(F.col(f"`{key}`").alias("page"), F.col(f"`{url}`").alias("target_uri"), payload.alias("payload"))
    sized = pages.select("page", F.sha2("payload", 256).alias("payload_digest"), F.length("payload").alias("payload_bytes"))
    firsts = sized.where(F.col("payload_bytes") >= least_repeated).groupBy("payload_digest")
    firsts = firsts.agg(F.min("page").alias("first"), F.count("*").alias("n")).where("n > 1")
    # Only digests and keys meet here; the payloads themselves are never shuffled by content.
    repeats = sized.join(firsts, "payload_digest").where("page != first").select("page", "payload_digest", "first").distinct()
    rows = pages.withColumn("payload_digest", F.sha2("payload", 256)).join(repeats, ["page", "payload_digest"], "left")
    again = F.col("first").isNotNull()
    return rows.select(
        F.col("page").cast("string").alias("record_id"),
        F.when(again, "revisit").otherwise("response").alias("record_type"),
        "target_uri",
        F.col("first").cast("string").alias("refers_to"),
        "payload_digest",
        F.length("payload").cast("long").alias("payload_bytes"),
        F.when(~again, F.col("payload")).alias("payload"),
    )


def archive_report(df: DataFrame, key: str, url: str, html: str) -> DataFrame:
    """Write pages to archives, read them back and describe each record.

    Digests and lengths of responses come from the payloads that were read,
    those of revisits from their headers.
    """
    spark = df.sparkSession
    register(spark)
    path = new_run_dir(spark, "warc")
    path = path if "://" in path else path.replace("file:", "", 1)
    as_records(df, key, url, html).write.format("warc").mode("append").save(path)
    read = spark.read.format("warc").load(path)
    kind = df.schema[key].dataType
    from_payload: Column = F.col("payload").isNotNull()
    return read.select(
        F.col("record_id").cast(kind).alias(key),
        F.when(from_payload, F.length("payload")).otherwise(F.col("payload_bytes")).cast("long").alias("payload_bytes"),
        F.when(from_payload, F.sha2("payload", 256)).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type",
        F.col("refers_to").cast(kind).alias("refers_to"),
    )
