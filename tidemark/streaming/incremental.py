"""Streams that keep running values, or the newest row of each key.

Each micro-batch writes only what it changes, under paths keyed by batch id (empty batches
write nothing), and readers combine the changes.  A batch replayed after a failure rewrites
the same outputs, so results do not depend on failures or on how the input is split into
batches.

:func:`previous_version` serves streams that carry a small table from batch to batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans.prefix import Acc, across_chunks, within_chunks
from tidemark.streaming.groups import GROUP, keep_groups, newest_groups
from tidemark.streaming.runner import drain, has_data, overwrite_partitions, start


def previous_version(spark: SparkSession, path: str, batch_id: int | None = None) -> DataFrame | None:
    """The carried table as written by the latest batch (before ``batch_id``, if given), or None."""
    if not has_data(path):
        return None
    versions = spark.read.parquet(path)
    if batch_id is not None:
        versions = versions.where(F.col("batch_id") < batch_id)
    last = versions.agg(F.max("batch_id")).first()[0]
    if last is None:
        return None
    return versions.where(F.col("batch_id") == last).drop("batch_id")


def _tag(df: DataFrame, batch_id: int) -> DataFrame:
    return df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))


def running_stream(stream: DataFrame, keys: list[str], order: list[str], chunk: Column, chunks_per_span: int,
                   accs: list[Acc], folder: str, available_now: bool = True):
    """Start a stream adding running accumulators per key to every row, for any order of arrival.

    The order is cut into chunks, and a batch computes only the chunks again that it touches
    (those of a key and ``chunks_per_span`` neighbours together).  :func:`read_running` combines
    them, so a row that comes late raises the values of all later rows without rewriting them.
    """
    rows = stream.withColumn("__chunk", chunk)

    def values(some: DataFrame) -> DataFrame:
        return within_chunks(some, [*keys, *GROUP], order, "__chunk", accs)

    return keep_groups(rows, keys, F.floor(F.col("__chunk") / chunks_per_span).cast("bigint"), values, folder,
                       available_now=available_now, parts=["__chunk"])


def read_running(spark: SparkSession, folder: str, keys: list[str], accs: list[Acc], schema: str) -> DataFrame:
    """Every row with its running values so far; ``schema`` names its columns."""
    columns = [x.split()[0] for x in schema.split(", ")]
    rows = newest_groups(spark, f"{folder}/groups", f"{schema}, __chunk bigint, __n bigint, __last boolean")
    return across_chunks(rows, keys, "__chunk", accs).select(*columns)


#: After this many batches the changes so far are merged into one table.
MERGE_EVERY = 50


def _newest(changes: DataFrame, key: str, values: list[str], count_col: str | None) -> DataFrame:
    """Per key, the values of the largest rank and the sum of the counts."""
    counts = [F.sum(count_col).alias(count_col)] if count_col else []
    best = F.max_by(F.struct(*values), F.col("__rank")).alias("__b")
    return changes.groupBy(key).agg(best, F.max("__rank").alias("__rank"), *counts).select(
        key, *[F.col(f"__b.{v}").alias(v) for v in values], "__rank", *([count_col] if count_col else []))


def _changes(spark: SparkSession, folder: str, last: int | None = None) -> DataFrame:
    """The last merged table and the changes of all batches after it, up to batch ``last``."""
    table = spark.read.parquet(f"{folder}/table")
    if last is not None:
        table = table.where(F.col("batch_id") <= last)
    if not has_data(f"{folder}/merged"):
        return table
    merged = spark.read.parquet(f"{folder}/merged")
    if last is not None:
        merged = merged.where(F.col("batch_id") < last)
    newest = merged.agg(F.max("batch_id")).first()[0]
    if newest is None:
        return table
    return merged.where(F.col("batch_id") == newest).unionByName(table.where(F.col("batch_id") > newest))


def upsert_newest_stream(stream: DataFrame, key: str, rank: Column, values: list[str],
                         folder: str, count_col: str | None = None, available_now: bool = True,
                         changed: Callable[[DataFrame], None] | None = None):
    """Start a stream keeping, per key, the row with the largest ``rank`` seen so far.

    Each batch reduces its rows to one candidate per key (a grouped ``max_by``) and writes
    only these under ``folder/table``; :func:`read_newest` picks the newest.  An older row never
    replaces a newer one, whatever the order of arrival; ``count_col`` counts the rows per key.
    ``changed`` gets the current rows of the keys in each batch, again if the batch is replayed.
    """
    spark = stream.sparkSession

    def each(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        rows = batch.withColumn("__rank", rank)
        if count_col:
            rows = rows.withColumn(count_col, F.lit(1).cast("bigint"))
        overwrite_partitions(_tag(_newest(rows, key, values, count_col), batch_id), f"{folder}/table", ["batch_id"])
        if changed is not None:
            keys = spark.read.parquet(f"{folder}/table").where(F.col("batch_id") == batch_id).select(key)
            changed(_newest(_changes(spark, folder, batch_id).join(keys, key, "left_semi"), key, values, count_col).drop("__rank"))
        if batch_id % MERGE_EVERY == MERGE_EVERY - 1:
            merged = _newest(_changes(spark, folder, batch_id), key, values, count_col)
            overwrite_partitions(_tag(merged, batch_id), f"{folder}/merged", ["batch_id"])

    return start(stream.writeStream.foreachBatch(each), f"{folder}/checkpoint", available_now)


def read_newest(spark: SparkSession, folder: str, key: str, values: list[str], schema: str,
                count_col: str | None = None) -> DataFrame:
    """The newest row of every key of an upserted table."""
    if not has_data(f"{folder}/table"):
        return spark.createDataFrame([], schema)
    return _newest(_changes(spark, folder), key, values, count_col).drop("__rank")


def drain_all(*queries) -> None:
    for q in queries:
        drain(q)
