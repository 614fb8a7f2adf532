"""Consecutive-event patterns on a stream, in event-time order.

Rows arrive out of event-time order, so a micro-batch cannot match them at
once.  Each batch adds its rows to a carried table of pending rows and
releases, in event-time order, those at or below the event-time watermark
(the largest time seen so far minus ``delay_ms``).  Released rows are
matched together with the last ``steps - 1`` rows released earlier for the
same key (the carried tail), so matches spanning batches are found, and each
match is emitted once: it always holds at least one newly released row.
:func:`pending_matches` matches the rows still pending without releasing them,
so that a reader sees the matches of all rows and the stream can go on later.

Rows that arrive after the watermark has passed them can add matches and break ones
already emitted.  All rows are therefore kept, and :func:`read_matches` matches the
keys with such late rows again over all their rows.

All carried tables are written under paths keyed by batch id, so a replayed
batch gives the same outputs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.streaming.incremental import previous_version
from tidemark.streaming.runner import has_data, overwrite_partitions, start


def _tag(df: DataFrame, batch_id: int) -> DataFrame:
    return df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))


def _matches(both: DataFrame, steps: int) -> DataFrame:
    """Runs of ``steps`` adjacent rows of a key that all hit and whose last row is ``__new``."""
    w = Window.partitionBy("key").orderBy("ts", "seq")
    lagged = both
    for k in range(1, steps):
        lagged = lagged.withColumn(f"__hit{k}", F.lag("hit", k).over(w)) \
            .withColumn(f"__seq{k}", F.lag("seq", k).over(w)) \
            .withColumn(f"__ts{k}", F.lag("ts", k).over(w))
    all_hit = F.col("hit")
    for k in range(1, steps):
        all_hit = all_hit & F.coalesce(F.col(f"__hit{k}"), F.lit(False))
    first = steps - 1
    return lagged.where(F.col("__new") & all_hit).select(
        "key", F.col(f"__seq{first}").alias("first_seq"),
        *[F.col(f"__ts{k}").alias(f"ts_{steps - 1 - k}") for k in range(first, 0, -1)],
        F.col("ts").alias(f"ts_{steps - 1}"))


def _with_tail(rows: DataFrame, tail: DataFrame | None) -> DataFrame:
    new = rows.withColumn("__new", F.lit(True))
    return new if tail is None else new.unionByName(tail.withColumn("__new", F.lit(False)))


def _release(spark: SparkSession, folder: str, batch_id: int, rows: DataFrame, watermark: Column, steps: int) -> None:
    """Release rows up to ``watermark``, match them, and carry the rest."""
    pending = previous_version(spark, f"{folder}/pending", batch_id)
    tail = previous_version(spark, f"{folder}/tail", batch_id)
    held = rows if pending is None else rows.unionByName(pending)
    held = held.persist()
    try:
        release, keep = held.where(F.col("ts") <= watermark), held.where(F.col("ts") > watermark)
        overwrite_partitions(_tag(keep, batch_id), f"{folder}/pending", ["batch_id"])

        both = _with_tail(release, tail)
        overwrite_partitions(_tag(_matches(both, steps), batch_id), f"{folder}/matches", ["batch_id"])

        last = Window.partitionBy("key").orderBy(F.col("ts").desc(), F.col("seq").desc())
        new_tail = both.withColumn("__r", F.row_number().over(last)) \
            .where(F.col("__r") < steps).drop("__r", "__new")
        overwrite_partitions(_tag(new_tail, batch_id), f"{folder}/tail", ["batch_id"])
    finally:
        held.unpersist()


def consecutive_stream(stream: DataFrame, key: str, seq: str, ts: str, hit: Column, folder: str,
                       steps: int = 3, delay_ms: int = 60_000, available_now: bool = True):
    """Start a stream of ``steps`` adjacent rows per key (in ``(ts, seq)`` order) that all hit.

    Matches go to ``folder/matches`` as ``key, first_seq, ts_0 .. ts_{steps-1}``.
    """
    spark = stream.sparkSession
    rows = stream.select(F.col(key).alias("key"), F.col(seq).alias("seq"), F.col(ts).alias("ts"),
                         F.coalesce(hit, F.lit(False)).alias("hit"))

    def watermark(top: int | None) -> Column:
        # With no event time seen yet nothing is released.  The newest row always stays
        # pending, so that every batch writes a version of the pending rows.
        return F.lit(top - max(delay_ms, 1) if top is not None else -(2 ** 62)).cast("bigint")

    def each(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        overwrite_partitions(_tag(batch, batch_id), f"{folder}/rows", ["batch_id"])
        batch = spark.read.parquet(f"{folder}/rows").where(F.col("batch_id") == batch_id).drop("batch_id")
        seen = previous_version(spark, f"{folder}/max_ts", batch_id)
        before = seen.first()["m"] if seen is not None else None
        top = max((x for x in (before, batch.agg(F.max("ts")).first()[0]) if x is not None), default=None)
        overwrite_partitions(_tag(spark.createDataFrame([(top,)], "m bigint"), batch_id),
                             f"{folder}/max_ts", ["batch_id"])
        late = F.col("ts") <= watermark(before)
        overwrite_partitions(_tag(batch.where(late).select("key").distinct(), batch_id), f"{folder}/late", ["batch_id"])
        _release(spark, folder, batch_id, batch.where(~late), watermark(top), steps)

    return start(rows.writeStream.foreachBatch(each), f"{folder}/checkpoint", available_now)


def pending_matches(spark: SparkSession, folder: str, steps: int = 3) -> DataFrame | None:
    """The matches that end in a row still pending, if no earlier row arrives any more."""
    pending = previous_version(spark, f"{folder}/pending")
    if pending is None:
        return None
    return _matches(_with_tail(pending, previous_version(spark, f"{folder}/tail")), steps)


def read_matches(spark: SparkSession, folder: str, schema: str, pending_too: bool = False, steps: int = 3) -> DataFrame:
    """The matches of the rows released so far, late ones included, on request with those of :func:`pending_matches`."""
    path = f"{folder}/matches"
    found = spark.read.parquet(path).drop("batch_id") if has_data(path) else spark.createDataFrame([], schema)
    pending = pending_matches(spark, folder, steps) if pending_too else None
    if pending is not None:
        found = found.unionByName(pending)
    if not has_data(f"{folder}/late"):
        return found
    late = spark.read.parquet(f"{folder}/late").select(F.col("key").alias("late_key")).distinct()
    is_late = F.col("key").eqNullSafe(F.col("late_key"))
    rows = spark.read.parquet(f"{folder}/rows").drop("batch_id").where(F.col("ts").isNotNull())
    if not pending_too:
        rows = rows.join(previous_version(spark, f"{folder}/pending").select("seq"), "seq", "left_anti")
    again = _matches(_with_tail(rows.join(late, is_late, "left_semi"), None), steps)
    return found.join(late, is_late, "left_anti").unionByName(again)
