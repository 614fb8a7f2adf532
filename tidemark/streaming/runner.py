"""Running streaming queries to completion and idempotent per-batch writes.

Jobs here use ``foreachBatch`` with the batch id as the unit of idempotence:
every table written from a batch is partitioned by ``batch_id`` (or by the
keys the batch touched) and written with dynamic partition overwrite, so a
batch replayed after a failure replaces its own output instead of adding to
it.  Stream progress and state live under a checkpoint folder; starting the
same job again with the same folder resumes after the last committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def start(writer: DataStreamWriter, checkpoint: str, available_now: bool = True,
          processing_time: str | None = None) -> StreamingQuery:
    """Start a stream with its checkpoint; ``available_now`` drains what exists and stops."""
    w = writer.option("checkpointLocation", checkpoint)
    if available_now:
        w = w.trigger(availableNow=True)
    elif processing_time:
        w = w.trigger(processingTime=processing_time)
    return w.start()


def drain(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def overwrite_partitions(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    """Write ``df`` replacing only the partitions it holds (dynamic overwrite)."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_cols).parquet(path))


def has_data(path: str) -> bool:
    """Whether a folder has files of its own, on whatever storage the path names."""
    spark = SparkSession.active()
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    store = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    return store.exists(folder) and any(not x.getPath().getName().startswith((".", "_")) for x in store.listStatus(folder))
