"""Session settings the library relies on.

All event times in the click-stream tables are epoch milliseconds, and arrival
times are UTC instants.  Windows, watermarks and day boundaries are computed in
UTC, so every entry point pins the session time zone.  Adaptive execution is
switched on so Spark can coalesce small shuffle partitions, split skewed join
partitions and turn joins against small runtime results into broadcasts.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

#: Files are read in parts of at most the first size. Shuffles are cut finely and joined to parts of
#: at most the last size when they run.  So a task's memory stays the same as tables grow.  Values
#: that the session already has are kept.
TASK_SIZES = {"spark.sql.files.maxPartitionBytes": "32m",
              "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "1000",
              "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m"}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings every job assumes to an existing session."""
    conf = spark.conf
    conf.set("spark.sql.session.timeZone", "UTC")
    conf.set("spark.sql.adaptive.enabled", "true")
    conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    for key, value in TASK_SIZES.items():
        if conf.get(key, None) is None:
            conf.set(key, value)
    conf.set("spark.sql.execution.arrow.pyspark.enabled", "true")
    # Stream state (deduplication, joins, per-key processors) lives in RocksDB,
    # off the JVM heap, so large state does not pressure executor memory.
    conf.set("spark.sql.streaming.stateStore.providerClass",
             "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    return spark


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "tidemark") -> SparkSession:
    """A local session for tests and small runs (no web UI)."""
    spark = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return configure(spark)


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints, stream state and job tables.

    On a cluster this is the folder named by ``spark.checkpoint.dir``, which must
    be on storage every executor can reach.  Only when the setting is absent
    (local runs and tests) is a fresh local scratch folder created and recorded
    in the session, so later calls in the same session reuse it.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder on storage that all executors share")
        root = tempfile.mkdtemp(prefix="tidemark-")
        spark.conf.set(CHECKPOINT_CONF, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def job_folder(spark: SparkSession, name: str) -> str:
    """A path, not yet used, under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
