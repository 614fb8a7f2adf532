"""Per-key window counts with allowed lateness, emitted as a stream.

Spark's own watermark drops late rows one micro-batch behind and has no
output for them, so this classifier applies the row-level rule itself
(see :mod:`tidemark.operators.lateness`).  Each micro-batch drops copies of
rows that it or an earlier batch has, then

1. gives every row the watermark it saw on arrival: the largest event time
   of all earlier rows (carried from earlier batches, then running inside
   the batch in arrival order) minus the delay and 1 ms;
2. classifies rows as on time, late refinement or too late;
3. adds on-time rows to the open windows, emits a re-fire row for each
   late refinement (updated count), and writes too-late rows to the late
   output;
4. emits the first result of every window the batch's watermark closed.

Open and recently closed windows, the largest event time and the ids of all
rows are carried to the next batch in tables keyed by batch id.  A closed window is dropped once
its allowed lateness has passed.  :func:`open_windows` gives the windows that
are still open, for readers who take the input as complete.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.time import arrival_chunk, window_start
from tidemark.operators.lateness import lateness_status
from tidemark.plans.prefix import max_of, running
from tidemark.streaming.incremental import previous_version
from tidemark.streaming.runner import has_data, overwrite_partitions, start

WINDOWS_SCHEMA = "key string, window_start bigint, window_end bigint, on_time bigint, refires bigint"


def _tag(df: DataFrame, batch_id: int) -> DataFrame:
    return df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))


def _without_known(batch: DataFrame, ids: list[str], arrived: Column, path: str, batch_id: int) -> DataFrame:
    """The rows whose ids no earlier batch had; notes the ids of this one.

    Copies of a row have the same arrival time, so only ids that ``arrived`` when this batch's did are read.
    """
    overwrite_partitions(_tag(batch.select(*ids), batch_id), path, ["batch_id"])
    known = batch.sparkSession.read.parquet(path).where((F.col("batch_id") < batch_id) & arrived).select(*ids)
    return batch if known.isEmpty() else batch.join(known, ids, "left_anti")


def lateness_stream(stream: DataFrame, key: str, ts: str, order: list[str], arrival_ts: str,
                    folder: str, size_ms: int = 10_000, delay_ms: int = 2_000,
                    allowed_ms: int = 60_000, available_now: bool = True):
    """Start the classifier over ``stream`` (rows with ``key``, ``ts``, the ``order`` columns).

    The last of ``order`` is the row's id: rows equal in it are copies and count once.

    Outputs under ``folder``: ``emits`` (``key, window_start, window_end,
    emit_seq, views``; ``emit_seq`` null for a window's first result and the
    refining row's seq otherwise) and ``late`` (the too-late rows).
    """
    spark = stream.sparkSession
    seq, win = order[-1], ["key", "window_start", "window_end"]

    def each(batch: DataFrame, batch_id: int) -> None:
        batch = batch.withColumn("__chunk", arrival_chunk(arrival_ts, 1_000))
        top, first, last = batch.agg(F.max(ts), F.min("__chunk"), F.max("__chunk")).first()
        if first is None:
            return
        seen = previous_version(spark, f"{folder}/max_ts", batch_id)
        prior_max = seen.first()["m"] if seen is not None else None
        windows = previous_version(spark, f"{folder}/windows", batch_id)
        if windows is None:
            windows = spark.createDataFrame([], WINDOWS_SCHEMA)
        known = [v for v in (prior_max, top) if v is not None]
        new_max = max(known) if known else None
        wm_after = None if new_max is None else new_max - delay_ms - 1
        overwrite_partitions(_tag(spark.range(0, 1, 1, 1).select(F.lit(new_max).cast("bigint").alias("m")), batch_id),
                             f"{folder}/max_ts", ["batch_id"])

        rows = _without_known(batch, [seq, "__chunk"], F.col("__chunk").between(first, last), f"{folder}/ids", batch_id)
        rows = running(rows, [], order, "__chunk", [max_of("__max", F.col(ts))], inclusive=False, dedupe_on=[seq])
        before = F.greatest(F.col("__max"), F.lit(prior_max).cast("bigint")) - F.lit(delay_ms + 1)
        end = window_start(ts, size_ms) + F.lit(size_ms)
        rows = rows.where(F.col(key).isNotNull()).select(
            F.col(key).alias("key"), (end - F.lit(size_ms)).alias("window_start"), end.alias("window_end"),
            lateness_status(before, end, allowed_ms).alias("status"), *order, F.col(ts).alias("__ts"))

        # On-time rows are only counted. The others stay single rows, which come after the counts in the order below.
        alone = [F.when(F.col("status") != "on_time", F.col(c)).alias(c) for c in (*order, "__ts")]
        counts = rows.groupBy(*win, "status", *alone).agg(F.count(F.lit(1)).alias("n")).select(
            *win, "status", *order, "__ts", *[F.when(F.col("status") == status, F.col("n")).otherwise(0).alias(name)
                                              for status, name in (("on_time", "on_time"), ("refire", "refires"))])
        w = Window.partitionBy(*win).orderBy(*order)
        so_far = w.rowsBetween(Window.unboundedPreceding, 0)
        found = counts.unionByName(windows, allowMissingColumns=True).select(
            *win, "status", seq, "__ts", F.lead(F.lit(1)).over(w).isNull().alias("last"),
            *[F.sum(c).over(so_far).alias(c) for c in ("on_time", "refires")])
        # Small parts of the shuffle are joined before the rows are kept, too.
        found.sparkSession.conf.set("spark.sql.optimizer.canChangeCachedPlanOutputPartitioning", "true")
        found = found.where(F.col("last") | F.col("status").isin("refire", "late")).persist()
        try:
            overwrite_partitions(_tag(found.where(F.col("status") == "late").select(
                seq, F.col("key").alias(key), F.col("__ts").alias(ts)), batch_id), f"{folder}/late", ["batch_id"])

            merged = found.where("last").select(*win, "on_time", "refires")
            refired = found.where(F.col("status") == "refire").select(
                *win, F.col(seq).alias("emit_seq"), (F.col("on_time") + F.col("refires")).alias("views"))
            close = F.col("window_end") - F.lit(1)
            if prior_max is None:
                was_open = F.lit(True)
            else:
                was_open = close > F.lit(prior_max - delay_ms - 1)
            now_closed = F.lit(wm_after).isNotNull() & (close <= F.lit(wm_after))
            fired = merged.where(was_open & now_closed & (F.col("on_time") > 0)).select(
                *win, F.lit(None).cast("bigint").alias("emit_seq"), F.col("on_time").alias("views"))
            overwrite_partitions(_tag(fired.unionByName(refired), batch_id), f"{folder}/emits", ["batch_id"])

            expired = F.lit(wm_after).isNotNull() & (F.lit(wm_after) >= close + F.lit(allowed_ms))
            overwrite_partitions(_tag(merged.where(~expired), batch_id), f"{folder}/windows", ["batch_id"])
        finally:
            found.unpersist()

    return start(stream.writeStream.foreachBatch(each), f"{folder}/checkpoint", available_now)


def open_windows(spark: SparkSession, folder: str, delay_ms: int = 2_000) -> DataFrame | None:
    """What every window still open would emit first, if no earlier row arrives any more.

    Nothing is written, so the stream can go on later.
    """
    windows = previous_version(spark, f"{folder}/windows")
    if windows is None:
        return None
    top = previous_version(spark, f"{folder}/max_ts").first()["m"]
    wm = None if top is None else top - delay_ms - 1
    still_open = F.lit(wm).isNull() | (F.col("window_end") - 1 > F.lit(wm))
    return windows.where(still_open & (F.col("on_time") > 0)).select(
        "key", "window_start", "window_end", F.lit(None).cast("bigint").alias("emit_seq"),
        F.col("on_time").alias("views"))


def read_emits(spark: SparkSession, folder: str, open_too: bool = False) -> DataFrame:
    """The emissions written so far, on request with those of :func:`open_windows`."""
    schema = "key string, window_start bigint, window_end bigint, emit_seq bigint, views bigint"
    found = spark.createDataFrame([], schema)
    if has_data(f"{folder}/emits"):
        found = spark.read.schema(schema + ", batch_id bigint").parquet(f"{folder}/emits").drop("batch_id")
    windows = open_windows(spark, folder) if open_too else None
    return found if windows is None else found.unionByName(windows)
