"""Streams whose results depend on groups of rows, right for any order of arrival.

Each micro-batch adds its rows to ``rows`` and derives the results of those groups again
that it touched, from all rows that these have so far.  A late row thus corrects what was
written before, however late it is, and groups without new rows cost nothing.  Copies of a
row belong to the same group and are dropped there, so no list of known ids is kept.

Tables are partitioned by ``span`` (an hour of event time, say) and batch: a batch reads only
the spans that it touches, and a batch replayed after a failure replaces its own files.
A group's newest results are those of the last batch that touched it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tidemark.streaming.runner import has_data, overwrite_partitions, start

GROUP = ["span", "group_id"]


def _write(df: DataFrame, path: str, batch_id: int) -> None:
    tagged = df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
    # Files of about equal size, also where one span has most of the rows.
    overwrite_partitions(tagged.hint("rebalance", "span"), path, ["span", "batch_id"])


def _add_rows(batch: DataFrame, path: str, batch_id: int) -> None:
    """Store a batch's rows as its tasks read them, each task a file for each of its spans."""
    overwrite_partitions(batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")), path, ["span", "batch_id"])


def save_groups(results: DataFrame, touched: DataFrame, path: str, batch_id: int) -> None:
    """Store new results (with columns ``span`` and ``group_id``) of the groups in ``touched``, empty ones included."""
    _write(results, f"{path}/results", batch_id)
    _write(touched, f"{path}/touched", batch_id)


def newest_groups(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The newest results of every group, ``span`` and ``group_id`` included."""
    columns = f"{schema}, group_id bigint, span bigint, batch_id bigint"
    if not has_data(f"{path}/results"):
        return spark.createDataFrame([], columns).drop("batch_id")
    results = spark.read.schema(columns).parquet(f"{path}/results")
    touched = spark.read.schema("group_id bigint, span bigint, batch_id bigint").parquet(f"{path}/touched")
    # In a span of one batch, no results are out of date.
    changed = [r["span"] for r in touched.groupBy("span").agg(F.min("batch_id").alias("a"), F.max("batch_id").alias("b"))
               .where("a < b").collect()]
    if not changed:
        return results.drop("batch_id")
    again = F.col("span").isin(changed)
    newest = touched.where(again).groupBy(*GROUP).agg(F.max("batch_id").alias("batch_id"))
    return results.where(~again).unionByName(
        results.where(again).join(newest, [*GROUP, "batch_id"], "left_semi").select(*results.columns)).drop("batch_id")


def _number(spark: SparkSession, path: str, load: str, batch_id: int) -> int:
    """A number for a load's batch, larger than those of all batches before; the same if the batch is replayed."""
    schema = "load string, batch_id bigint, number bigint"
    known = spark.read.schema(schema).parquet(path) if has_data(path) else spark.createDataFrame([], schema)
    own = known.where((F.col("load") == load) & (F.col("batch_id") == batch_id)).first()
    if own is not None:
        return own["number"]
    last = known.agg(F.max("number")).first()[0]
    number = 0 if last is None else last + 1
    spark.createDataFrame([(load, batch_id, number)], schema).coalesce(1).write.mode("append").parquet(path)
    return number


def keep_groups(stream: DataFrame, groups: list[str], span: Column, derive: Callable[[DataFrame], DataFrame], folder: str,
                after: Callable[[DataFrame, int], None] | None = None, load: str | None = None, available_now: bool = True,
                parts: Sequence[str] = ()):
    """Start a stream that keeps ``derive(rows)`` of every group up to date under ``folder/groups``.

    Rows equal in ``groups`` (null counts as a value) and in ``span``, a bigint, are a group.
    ``derive`` gets all distinct rows of some groups and computes each group on its own; it
    keeps the columns ``span`` and ``group_id``.  ``after(touched, batch_id)`` can then follow
    up on the groups with new rows.  Streams that read different inputs into the same ``folder``,
    one at a time, each need their own name as ``load``.  If ``derive`` treats the rows of a group
    apart by the columns ``parts``, a large group is spread over many tasks by these.
    """
    spark = stream.sparkSession
    rows = stream.withColumns({"span": span, "group_id": F.xxhash64(*groups) if groups else F.lit(0).cast("bigint")})
    kept = StructType([*rows.schema, StructField("batch_id", LongType())])

    def each(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        if load is not None:
            batch_id = _number(spark, f"{folder}/loads", load, batch_id)
        _add_rows(batch, f"{folder}/rows", batch_id)
        stored = spark.read.schema(kept).parquet(f"{folder}/rows")
        new = stored.where(F.col("batch_id") == batch_id)
        spans = [r["span"] for r in new.select("span").distinct().collect()]
        touched = new.select(*GROUP).distinct()
        some = stored.where(F.col("span").isin(spans))
        # Without groups, or earlier rows in these spans, all their rows are of touched groups.
        if groups and not some.where(F.col("batch_id") != batch_id).isEmpty():
            some = some.join(touched, GROUP, "left_semi")
        # One shuffle serves for dropping copies and for what follows.
        some = some.drop("batch_id").repartition(*GROUP, *parts).distinct()
        save_groups(derive(some), touched, f"{folder}/groups", batch_id)
        if after is not None:
            after(touched, batch_id)

    return start(rows.writeStream.foreachBatch(each), f"{folder}/checkpoint" + (f"-{load}" if load else ""), available_now)


def copy_aside(spark: SparkSession, folder: str, name: str, schema: str, condition: str, touched: DataFrame | None,
               batch_id: int) -> None:
    """Copy a batch's results that meet ``condition`` to a table of their own, ``folder/name``.

    ``touched`` takes groups out again that no longer meet it.  It can be None where a group that
    met the condition always will.
    """
    results = spark.read.schema(f"{schema}, group_id bigint, span bigint, batch_id bigint").parquet(f"{folder}/groups/results")
    found = results.where(F.col("batch_id") == batch_id).where(condition)
    save_groups(found, found.select(*GROUP).distinct() if touched is None else touched, f"{folder}/{name}", batch_id)
