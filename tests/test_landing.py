"""Reading real batch files, look-back windows, and the CSV and JSON sinks."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest

from tillroll.plans import outputs as O
from tillroll.sources import landing as L

UTC = dt.timezone.utc

# Made-up batch files for the test: two with records, one without a records key.
FILES = {
    "year=2026/month=06/day=17/batch_BATCH-aaaa0001_20260617T101500Z.json": (
        {"batch_id": "BATCH-1", "ingested_at": "2026-06-17T10:15:00Z", "records": [
            {"record_id": "s1", "record_type": "SALE", "branch_id": "BR-01", "order_items": "zobo(x2), coke",
             "order_subtotal": 100.5, "discount_applied": 0.1, "total_amount": 90.45,
             "customer_arrival_time": "2026-06-17T09:00:00+01:00", "customer_departure_time": "not recorded"},
            {"record_id": "e1", "record_type": "EXPENSE", "branch_id": "BR-02", "amount": 20.0,
             "expense_date": "2026-02-30", "ingested_at": "2026-06-17T10:15:00.250Z"},
            {"record_id": "x1", "record_type": "REFUND"},
        ]},
        dt.datetime(2026, 6, 17, 10, 16, tzinfo=UTC),
    ),
    "year=2026/month=06/day=18/batch_BATCH-aaaa0002_20260618T080000Z.json": (
        {"batch_id": "BATCH-2", "ingested_at": "2026-06-18T08:00:00Z", "records": [
            {"record_id": "s2", "record_type": "sale", "expense_date": "2026-06-18"},
        ]},
        dt.datetime(2026, 6, 18, 8, 1, tzinfo=UTC),
    ),
    "year=2026/month=06/day=10/batch_BATCH-aaaa0003_20260610T080000Z.json": (
        {"batch_id": "BATCH-3", "ingested_at": "2026-06-10T08:00:00Z"},
        dt.datetime(2026, 6, 18, 9, 0, tzinfo=UTC),
    ),
}


@pytest.fixture(scope="module")
def landing():
    root = tempfile.mkdtemp(prefix="landing-")
    for rel, (body, mtime) in FILES.items():
        path = os.path.join(root, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w") as out:
            json.dump(body, out)
        os.utime(path, (mtime.timestamp(), mtime.timestamp()))
    return root


def test_scan_reads_files_with_fixed_schema(spark, landing):
    listing, records = L.scan_landing(spark, landing)
    files = {r.file_path: r for r in listing.collect()}
    assert set(files) == set(FILES)
    assert [files[p].records_present for p in sorted(files)] == [False, True, True]
    rows = L.read_batches(listing, records).collect()
    assert sorted((r.file_path[-30:], r.seq, r.record_id) for r in rows) == sorted(
        [(p[-30:], i, rec["record_id"]) for p, (b, _) in FILES.items() for i, rec in enumerate(b.get("records", []))]
    )
    by_id = {r.record_id: r for r in rows}
    assert by_id["s1"].customer_arrival_time == dt.datetime(2026, 6, 17, 8, 0)
    assert by_id["s1"].customer_departure_time is None
    assert by_id["e1"].ingested_at == dt.datetime(2026, 6, 17, 10, 15, 0, 250000)
    assert by_id["e1"].expense_date is None
    assert by_id["s2"].expense_date == dt.date(2026, 6, 18)


def test_empty_landing_fails(spark):
    empty = spark.createDataFrame([], "file_path string, records_present boolean")
    with pytest.raises(L.EmptyLandingError):
        L.read_batches(empty, spark.createDataFrame([], "file_path string, seq int"))


def test_recent_window_uses_partition_and_modification_time(spark, landing):
    listing, records = L.scan_landing(spark, landing)
    as_of = dt.datetime(2026, 6, 18, 12, 0)
    taken = {r.file_path[:26] for r in L.recent_files(listing, as_of, minutes=1440).collect()}
    # Day 17 folder modified before the cutoff is skipped; the late upload in day 10 is outside the window.
    assert taken == {"year=2026/month=06/day=18/"}
    since = {r.file_path[:26] for r in L.files_since(listing, dt.datetime(2026, 6, 18, 8, 1)).collect()}
    assert since == {"year=2026/month=06/day=18/", "year=2026/month=06/day=10/"}


def test_provenance_counts_every_file(spark, landing):
    listing, records = L.scan_landing(spark, landing)
    got = {r.file_path[-14:]: r.n_records for r in L.batch_provenance(listing, records).collect()}
    assert sorted(got.values()) == [0, 1, 3]


def test_csv_roundtrip_keeps_odd_text(spark):
    rows = [
        # Made-up sale rows with commas, quotes, tabs, new lines and accents in text.
        ("p/a.json", 0, "r1", "TXN-1", "BR-01", 'zobo(x2), "special", coke', 0.1 + 0.2, 1e-7, dt.datetime(2026, 1, 2, 3, 4, 5, 123456)),
        ("p/a.json", 1, "r2", None, "BR-0\t2", "line one\nline two, ẹ̀ à", 12345678.91, None, None),
        ("p/b.json", 0, "r3", "", " BR-03", "\tpepper soup  ", -0.0, 5.0, dt.datetime(1999, 12, 31, 23, 59, 59)),
    ]
    df = spark.createDataFrame(rows, O.CSV_COLUMNS)
    folder = tempfile.mkdtemp(prefix="csv-") + "/out"
    back = O.csv_roundtrip(df, folder).collect()
    assert len(back) == 6
    want = [tuple(None if v == "" else v for v in r) for r in rows]
    got = sorted((tuple(r) for r in back), key=str)
    assert got == sorted(want * 2, key=str)


def test_cleaning_run_reads_batch_files(spark, landing, small_dir):
    from tillroll.plans.cleaning import run_cleaning

    result = run_cleaning(spark, small_dir, save=False, landing_root=landing)
    assert sorted(r.record_id for r in result.sales.collect()) == ["s1"]
    assert [r.record_id for r in result.expenses.collect()] == ["e1"]
    summary = result.summary.first()
    assert (summary.n_raw, summary.n_sales, summary.n_expenses) == (4, 1, 1)
