"""Jobs that write a run's rows out and read them back.

Both write into a fresh folder under the shared checkpoint location and
return what was read back from it, so the result proves the round trip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tillroll.operators import records as REC
from tillroll.session import new_run_dir
from tillroll.sources import landing as L
from tillroll.sources import sinks as S
from tillroll.sources import tables as TB

CSV_COLUMNS = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("seq", T.IntegerType()),
        T.StructField("record_id", T.StringType()),
        T.StructField("transaction_id", T.StringType()),
        T.StructField("branch_id", T.StringType()),
        T.StructField("order_items", T.StringType()),
        T.StructField("order_subtotal", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("customer_arrival_time", T.TimestampType()),
    ]
)

AUDIT_IDENTITY = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("seq", T.IntegerType()),
        T.StructField("record_id", T.StringType()),
    ]
)


def csv_roundtrip(rows: DataFrame, folder: str, times: int = 2) -> DataFrame:
    """Append ``rows`` to a CSV folder ``times`` times and read the folder back."""
    for _ in range(times):
        S.append_csv(rows.select(*CSV_COLUMNS.fieldNames()), folder)
    return S.read_csv(rows.sparkSession, folder, CSV_COLUMNS)


def csv_append_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """SALE rows of the landing area appended twice to CSV and read back."""
    t = TB.Tables(spark, folder)
    sales = REC.sales_of(L.read_batches(t.feed_files, t.feed_records))
    return csv_roundtrip(sales, f"{new_run_dir(spark, 'csv_append')}/sales")


CSV_APPEND_ROUNDTRIP_SQL = """
SELECT file_path, seq, record_id, nullif(transaction_id, '') AS transaction_id, nullif(branch_id, '') AS branch_id,
       nullif(order_items, '') AS order_items, order_subtotal, total_amount,
       CASE WHEN regexp_full_match(customer_arrival_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})')
            THEN try_cast(customer_arrival_time AS TIMESTAMPTZ) END AS customer_arrival_time
FROM feed_records, (SELECT 1 UNION ALL SELECT 2) copies(n)
WHERE record_type = 'SALE' AND file_path IN (SELECT file_path FROM feed_files WHERE records_present)
"""


def json_audit(listing: DataFrame, records: DataFrame, root: str) -> DataFrame:
    """Write a run's sales and expenses as labelled JSON and read them back."""
    raw = L.read_batches(listing, records)
    sales, expenses = REC.split_record_types(raw)
    label = S.audit_label(listing.select("file_path"))
    if label is None:
        raise L.EmptyLandingError("no stamped batch file to label the audit copy")
    out = S.write_audit(sales, expenses, root, label)
    return S.read_audit(raw.sparkSession, out, AUDIT_IDENTITY)


def json_audit_sink(spark: SparkSession, folder: str) -> DataFrame:
    t = TB.Tables(spark, folder)
    return json_audit(t.feed_files, t.feed_records, new_run_dir(spark, "audit")).select(
        "kind", "label", "file_path", "seq", "record_id"
    )


JSON_AUDIT_SINK_SQL = """
SELECT CASE record_type WHEN 'SALE' THEN 'sales' ELSE 'expenses' END AS kind,
       (SELECT min(s) || '_' || max(s) FROM (SELECT regexp_extract(file_path, '_([0-9]{8}T[0-9]{6}Z)\\.json$', 1) AS s FROM feed_files) WHERE s <> '') AS label,
       file_path, seq, record_id
FROM feed_records
WHERE record_type IN ('SALE', 'EXPENSE') AND file_path IN (SELECT file_path FROM feed_files WHERE records_present)
"""
