"""Session helpers."""

from __future__ import annotations

import pyarrow as pa


def test_shuffle_partitions_follow_input_size():
    from tillroll.session import shuffle_partitions_for

    assert shuffle_partitions_for(10 * 1024**2, cores=8) == 16
    assert shuffle_partitions_for(100 * 1024**4, cores=8000) == 819200


def test_shared_folder_comes_from_the_session(spark):
    from tillroll.session import new_run_dir, shared_dir

    base = shared_dir(spark)
    assert base.rstrip("/").endswith("checkpoints") or "checkpoints" in base
    assert new_run_dir(spark, "job").startswith(f"{base}/tillroll/job/")


def test_python_tasks_get_small_batches_unless_the_session_sets_its_own(spark):
    from corpus_pipeline import keep_good_texts
    from tillroll.session import BATCH_ROWS, keep_batches_small

    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    session = spark.newSession()
    rows = session.range(0, 3 * BATCH_ROWS, 1, 1)

    def largest() -> int:
        sizes = rows.mapInArrow(lambda batches: (pa.record_batch({"id": [b.num_rows]}) for b in batches), "id long")
        return max(r["id"] for r in sizes.collect())

    assert largest() == 3 * BATCH_ROWS
    keep_good_texts(session, session.createDataFrame([(1, "some words")], "doc_id long, text string"), "")
    assert largest() == BATCH_ROWS
    session.conf.set(setting, "2000")
    keep_batches_small(session)
    assert largest() == 2000
