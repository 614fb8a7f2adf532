"""Window and running aggregates kept current by streams.

Each gives the result of the batch job of the same name over all clicks read so far.  Results
are there after every batch, before a window ends, and clicks that come late correct them.
Run a job again with the same ``state_dir`` to go on after the files already read.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.time import arrival_chunk, window_start
from tidemark.functions.udf import fold_by_key, merge_sorted
from tidemark.jobs.running import block_summary, last_clicks
from tidemark.jobs.udfs import add_and_latest, click_and_latest
from tidemark.jobs.window_process import early_counts
from tidemark.operators.numbered import count_windows, over_last_rows
from tidemark.operators.windows import assign_sliding, assign_tumbling, window_distinct_count
from tidemark.plans.prefix import count_of
from tidemark.session import configure, job_folder
from tidemark.sources.tables import stream_table
from tidemark.streaming.groups import GROUP, keep_groups, newest_groups
from tidemark.streaming.incremental import read_running, running_stream
from tidemark.streaming.runner import drain, has_data, overwrite_partitions, start

HOUR_MS = 3_600_000


def _clicks(spark: SparkSession, data_dir: str, files_per_trigger: int | None, *columns: str) -> DataFrame:
    """Clicks as a stream with ``seq`` and ``columns``, none of them null."""
    clicks = stream_table(configure(spark), data_dir, "click_events", files_per_trigger)
    return clicks.select("seq", *columns).na.drop(subset=list(columns))


def _by_window(rows: DataFrame, groups: list[str], derive: Callable[[DataFrame], DataFrame], schema: str, name: str,
               state_dir: str | None) -> DataFrame:
    """Keep ``derive(rows)`` for each of ``groups``, whose windows begin at ``window_start``."""
    spark = rows.sparkSession
    folder = state_dir or job_folder(spark, name)
    span = window_start("window_start", HOUR_MS)

    def derived(some: DataFrame) -> DataFrame:
        return derive(some).withColumns({"span": span, "group_id": F.xxhash64(*groups)})

    drain(keep_groups(rows, groups, span, derived, folder))
    return newest_groups(spark, f"{folder}/groups", schema).drop(*GROUP)


def tumbling_user_count_stream(spark: SparkSession, data_dir: str, state_dir: str | None = None,
                               files_per_trigger: int | None = None) -> DataFrame:
    """Clicks per user in 5 s tumbling windows."""
    rows = assign_tumbling(_clicks(spark, data_dir, files_per_trigger, "user", "timestamp"), "timestamp", 5_000)
    window = ["user", "window_start", "window_end"]
    return _by_window(rows, window[:2], lambda x: x.groupBy(*window).agg(F.count(F.lit(1)).alias("clicks")),
                      "user string, window_start bigint, window_end bigint, clicks bigint", "tumbling_user_count", state_dir)


def window_uv_stream(spark: SparkSession, data_dir: str, state_dir: str | None = None,
                     files_per_trigger: int | None = None) -> DataFrame:
    """Exact distinct users per 10 s tumbling window."""
    rows = assign_tumbling(_clicks(spark, data_dir, files_per_trigger, "user", "timestamp"), "timestamp", 10_000)
    return _by_window(rows, ["window_start"], lambda x: window_distinct_count(x, "user", "timestamp", 10_000),
                      "window_start bigint, window_end bigint, uv bigint", "window_uv", state_dir)


def sliding_url_count_stream(spark: SparkSession, data_dir: str, state_dir: str | None = None,
                             files_per_trigger: int | None = None) -> DataFrame:
    """Views per URL over 10 s windows sliding by 5 s."""
    rows = assign_sliding(_clicks(spark, data_dir, files_per_trigger, "url", "timestamp"), "timestamp", 10_000, 5_000)
    window = ["url", "window_start", "window_end"]
    return _by_window(rows, window[:2], lambda x: x.groupBy(*window).agg(F.count(F.lit(1)).alias("views")),
                      "url string, window_start bigint, window_end bigint, views bigint", "sliding_url_count", state_dir)


def window_early_fire_stream(spark: SparkSession, data_dir: str, state_dir: str | None = None, tick_ms: int = 1_000,
                             files_per_trigger: int | None = None, input_complete: bool = True) -> DataFrame:
    """Cumulative views per URL at each tick inside 10 s windows.

    While more clicks are expected (``input_complete`` false), ticks after the newest click seen
    are left out, as their counts aren't known yet.
    """
    rows = assign_tumbling(_clicks(spark, data_dir, files_per_trigger, "url", "timestamp"), "timestamp", 10_000)
    folder = state_dir or job_folder(spark, "window_early_fire")
    ticks = _by_window(rows, ["url", "window_start"], lambda x: early_counts(x, tick_ms),
                       "url string, window_start bigint, window_end bigint, tick bigint, views bigint", "", folder)
    if input_complete or not has_data(f"{folder}/rows"):
        return ticks
    newest = spark.read.schema("timestamp bigint").parquet(f"{folder}/rows").agg(F.max("timestamp")).first()[0]
    return ticks.where(F.col("tick") <= newest)


def _numbered_clicks(spark: SparkSession, data_dir: str, name: str, state_dir: str | None, files_per_trigger: int | None) -> DataFrame:
    """Every user's clicks with their number (``row_no``) in arrival order."""
    spark = configure(spark)
    folder, accs = state_dir or job_folder(spark, name), [count_of("row_no", F.lit(1))]
    clicks = stream_table(spark, data_dir, "click_events", files_per_trigger).where("user IS NOT NULL")
    drain(running_stream(clicks, ["user"], ["ingest_ts", "seq"], arrival_chunk("ingest_ts", 1_000), 3600, accs, folder))
    return read_running(spark, folder, ["user"], accs,
                        "seq bigint, ingest_ts timestamp, user string, url string, timestamp bigint, row_no bigint")


def count_window_stream(spark: SparkSession, data_dir: str, state_dir: str | None = None, size: int = 10,
                        files_per_trigger: int | None = None) -> DataFrame:
    """Per user, a summary of every complete block of ``size`` consecutive clicks."""
    clicks = _numbered_clicks(spark, data_dir, "count_window", state_dir, files_per_trigger)
    return count_windows(clicks, "user", "row_no", size, block_summary())


def count_window_sliding_stream(spark: SparkSession, data_dir: str, state_dir: str | None = None, size: int = 10,
                                slide: int = 3, files_per_trigger: int | None = None) -> DataFrame:
    """At every ``slide``-th click of a user, a summary of their last ``size`` clicks."""
    clicks = _numbered_clicks(spark, data_dir, "count_window_sliding", state_dir, files_per_trigger)
    return last_clicks(clicks, size, slide)


def expiring_last_url_stream(spark: SparkSession, data_dir: str, state_dir: str | None = None, ttl_ms: int = 10_000,
                             files_per_trigger: int | None = None) -> DataFrame:
    """Per user, the stored last URL read at each click, expired ``ttl_ms`` of arrival time after its write."""
    clicks = _numbered_clicks(spark, data_dir, "expiring_last_url", state_dir, files_per_trigger)
    out = over_last_rows(clicks, "user", "row_no", 1, 1, {"prev": F.max(F.struct("ingest_ts", "url"))})
    fresh = F.unix_micros("ingest_ts") - F.unix_micros("prev.ingest_ts") < ttl_ms * 1000
    return out.select("seq", "user", F.when(fresh, F.col("prev.url")).alias("prev_url"))


def udaf_reduce_stream(spark: SparkSession, data_dir: str, state_dir: str | None = None,
                       files_per_trigger: int | None = None) -> DataFrame:
    """Each user's clicks folded by a caller's function into (click count, latest event time).

    Each batch stores the fold of its own clicks; these are folded again when they are read.
    """
    spark = configure(spark)
    folder = state_dir or job_folder(spark, "udaf_reduce")
    clicks = (stream_table(spark, data_dir, "click_events", files_per_trigger).where("user IS NOT NULL")
              .dropDuplicates(["seq"]).select("user", "timestamp"))
    names, schema = ["clicks", "latest_ts"], "clicks bigint, latest_ts bigint"

    def each(batch: DataFrame, batch_id: int) -> None:
        folded = fold_by_key(batch, "user", click_and_latest, add_and_latest, names, schema)
        overwrite_partitions(folded.withColumn("batch_id", F.lit(batch_id).cast("bigint")), f"{folder}/folds", ["batch_id"])

    drain(start(clicks.writeStream.foreachBatch(each), f"{folder}/checkpoint"))
    full = f"user string, {schema}"
    if not has_data(f"{folder}/folds"):
        return spark.createDataFrame([], full)
    return merge_sorted(spark.read.schema(full).parquet(f"{folder}/folds"), "user", names, add_and_latest,
                        lambda user, acc: (user, *acc), full)
