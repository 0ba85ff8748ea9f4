"""Spark session settings and the shared working folder.

Every job in the package is a lazy DataFrame plan; the settings below are
the ones the plans are written for: UTC session time, adaptive execution
(runtime re-planning, partition coalescing and skew-join splitting) and no
web UI.  On a cluster the operator supplies its own session and the shared
folder in ``spark.checkpoint.dir``; the helpers here only fill in what is
missing, which in practice means local runs and tests.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings the plans assume.  Shuffle partitions are left to the caller:
#: on a cluster they should follow the data size (see
#: :func:`shuffle_partitions_for`), locally the core count.  Adaptive
#: execution then coalesces small partitions towards the advisory size and
#: splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

#: Rows of long texts that go to a Python task at once.
BATCH_ROWS = 1_000


def shuffle_partitions_for(input_bytes: int, cores: int, target_bytes: int = 128 * 1024**2) -> int:
    """Shuffle partitions for an input of ``input_bytes``.

    Enough partitions that each holds about ``target_bytes`` (so a task's
    share fits in executor memory without spilling much), and at least two
    per core.  Adaptive execution merges the ones that turn out small.
    """
    by_size = -(-int(input_bytes) // int(target_bytes))
    return max(2 * int(cores), by_size)


def build_session(
    master: str | None = None,
    app_name: str = "tillroll",
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the plans expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    It is ``spark.checkpoint.dir`` as the cluster names it.  Only when that
    is unset and Spark runs in local mode does this create a folder of its
    own (and register it as the checkpoint folder); a cluster without the
    setting is an error, because a machine-local folder would not be seen
    by the executors.
    """
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.conf.get("spark.checkpoint.dir", None)
        except Exception:
            configured = None
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="tillroll-")
        spark.sparkContext.setCheckpointDir(folder)
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
    )


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/tillroll/{job}/{uuid.uuid4().hex}"


def keep_batches_small(spark: SparkSession) -> None:
    """Hand rows to Python tasks in batches of :data:`BATCH_ROWS`, unless the session has its own limit.

    Both the executor and each of its workers hold whole batches, outside the
    JVM's heap.  With Spark's 10,000 long texts that is hundreds of MB.
    """
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if spark.conf.get(setting, None) is None:
        spark.conf.set(setting, str(BATCH_ROWS))


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` has somewhere to write."""
    folder = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return folder
