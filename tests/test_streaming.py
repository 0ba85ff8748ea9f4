"""The incremental stream over a few made-up batch files."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest

from tillroll.sources import landing as L

UTC = dt.timezone.utc


def _sale(record_id, txn, status, total, payment="CASH", branch="BR-01", items="burger, coke"):
    # Made-up sale record in the raw batch format.
    return {
        "record_id": record_id, "record_type": "SALE", "branch_id": branch, "branch_name": "x",
        "transaction_id": txn, "order_channel": "ONLINE", "order_items": items,
        "order_subtotal": 100.0, "discount_applied": 0.0, "total_amount": total,
        "payment_method": payment, "transaction_status": status, "order_source": "ONLINE",
        "customer_arrival_time": "2026-06-17T10:00:00Z", "customer_departure_time": "2026-06-17T10:20:00Z",
        "ingested_at": "2026-06-17T11:00:00Z", "batch_id": "B",
    }


def _write(root, rel, records, minute):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as out:
        json.dump({"batch_id": "B", "ingested_at": "2026-06-17T11:00:00Z", "records": records}, out)
    ts = dt.datetime(2026, 6, 17, 12, minute, tzinfo=UTC).timestamp()
    os.utime(path, (ts, ts))


def test_lookback_prunes_day_folders_and_reads_times_as_utc(spark, tmp_path):
    for day in (15, 17):
        _write(str(tmp_path), f"year=2026/month=06/day={day}/batch_B{day}_20260617T110000Z.json", [_sale(f"r{day}", "T", "COMPLETED", 1.0)], 1)
    files = L.recent_files(L.batch_files(spark, str(tmp_path)), "2026-06-17T12:01:00", 1)
    assert [r.record_id for r in L.records_of(files).collect()] == ["r17"]
    assert L.recent_files(L.batch_files(spark, str(tmp_path)), dt.datetime(2026, 6, 17, 12, 3), 1).count() == 0
    plan = files._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "PartitionFilters: []" not in plan
