"""Session settings and the shared work area for jobs that write.

Jobs that write (runs, backfills, compaction, streams) keep their tables and
checkpoints under the cluster's shared checkpoint folder, read from the
session (``spark.checkpoint.dir``). Only a local session without that setting
gets a fresh folder of its own.
"""

from __future__ import annotations

import posixpath
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Settings every job relies on: UTC output, runtime re-planning, skew handling.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Python tasks hold a few copies of an Arrow batch at once, beside the executor's heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "slo-rollup") -> SparkSession:
    """A session with the settings the jobs expect; for local runs and tests."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in JOB_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def configure(spark: SparkSession) -> None:
    """Apply the job settings to an existing session.

    Timestamps are presented in UTC (every computation is zone-independent
    anyway); the other settings only affect performance.
    """
    for key, value in JOB_CONF.items():
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session.

    When the session names none and runs in local mode, a fresh folder is
    created and registered; on a cluster a missing setting is an error,
    because a machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get(CHECKPOINT_DIR_KEY, None) or spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_DIR_KEY} to a shared folder before running jobs that write")
        configured = tempfile.mkdtemp(prefix="slo-rollup-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def fresh_work_dir(spark: SparkSession, name: str) -> str:
    """A new, empty folder under the checkpoint root for one job run."""
    return posixpath.join(checkpoint_root(spark), "work", f"{name}-{uuid.uuid4().hex[:12]}")
