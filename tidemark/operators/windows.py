"""Event-time window aggregates over click-like DataFrames.

Times are epoch-ms ``bigint`` columns; windows are half-open and epoch aligned.
All aggregates are built-in, so Spark runs a partial aggregate before each
shuffle and the shuffle carries one row per group and map task, whatever the
skew of users or URLs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.time import sliding_window_starts, window_start
from tidemark.plans.prefix import last_of, max_of, running


def assign_tumbling(df: DataFrame, ts: str, size_ms: int, offset_ms: int = 0) -> DataFrame:
    """Add ``window_start`` and ``window_end`` of the tumbling window of each row."""
    start = window_start(ts, size_ms, offset_ms)
    return df.withColumn("window_start", start) \
             .withColumn("window_end", F.col("window_start") + F.lit(size_ms))


def assign_sliding(df: DataFrame, ts: str, size_ms: int, slide_ms: int) -> DataFrame:
    """One row per (row, sliding window holding it), with the window bounds."""
    return (df.withColumn("window_start", F.explode(sliding_window_starts(ts, size_ms, slide_ms)))
              .withColumn("window_end", F.col("window_start") + F.lit(size_ms)))


def tumbling_count(df: DataFrame, key: str, ts: str, size_ms: int, out: str = "clicks",
                   offset_ms: int = 0) -> DataFrame:
    """Rows per key per tumbling window: ``key, window_start, window_end, out``."""
    w = assign_tumbling(df.select(key, ts), ts, size_ms, offset_ms)
    return w.groupBy(key, "window_start", "window_end").agg(F.count(F.lit(1)).alias(out))


def sliding_count(df: DataFrame, key: str, ts: str, size_ms: int, slide_ms: int,
                  out: str = "views") -> DataFrame:
    """Rows per key per sliding window: ``key, window_start, window_end, out``."""
    w = assign_sliding(df.select(key, ts), ts, size_ms, slide_ms)
    return w.groupBy(key, "window_start", "window_end").agg(F.count(F.lit(1)).alias(out))


def window_distinct_count(df: DataFrame, key: str, ts: str, size_ms: int,
                          out: str = "uv") -> DataFrame:
    """Exact distinct ``key`` values per tumbling window.

    Counted as two grouped aggregates: first ``(window, key)`` (a partial
    aggregate collapses a hot key to one row per map task), then per window.
    The same shape works on a stream, where ``countDistinct`` is not allowed.
    """
    w = assign_tumbling(df.select(key, ts), ts, size_ms)
    per_key = w.groupBy("window_start", "window_end", key).agg(F.count(F.lit(1)).alias("n"))
    return per_key.groupBy("window_start", "window_end").agg(F.count(F.lit(1)).alias(out))


def window_approx_distinct(df: DataFrame, key: str, ts: str, size_ms: int,
                           out: str = "uv_estimate", rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ distinct estimate per tumbling window (mergeable sketches).

    ``rsd`` 0.02 keeps 95% of estimates within about 4% of the true count with
    4,096 registers (about 3 KB) per window sketch, the size each task sends
    to the shuffle per window it saw.
    """
    w = assign_tumbling(df.select(key, ts), ts, size_ms)
    return (w.groupBy("window_start", "window_end")
             .agg(F.greatest(F.approx_count_distinct(key, rsd), F.lit(1)).cast("bigint").alias(out)))


def sliding_pv_per_uv(df: DataFrame, user: str, ts: str, size_ms: int,
                      slide_ms: int) -> DataFrame:
    """Page views, unique users and their ratio per sliding window."""
    w = assign_sliding(df.select(user, ts), ts, size_ms, slide_ms)
    per_user = w.groupBy("window_start", "window_end", user).agg(F.count(F.lit(1)).alias("n"))
    agg = per_user.groupBy("window_start", "window_end").agg(
        F.sum("n").alias("pv"), F.count(F.lit(1)).alias("uv"))
    return agg.withColumn("pv_per_uv", F.col("pv").cast("double") / F.col("uv"))


def hourly_pv_uv(df: DataFrame, url: str, user: str, ts: str) -> DataFrame:
    """Views and exact distinct non-null users per URL per hour.

    Two aggregates: per ``(url, hour, user)`` then per ``(url, hour)``, so a
    hot user or URL never builds one huge distinct set in a single task.
    """
    h = df.select(url, user, ts).withColumn("hour_start", window_start(ts, 3_600_000))
    per_user = h.groupBy(url, "hour_start", user).agg(F.count(F.lit(1)).alias("n"))
    return per_user.groupBy(url, "hour_start").agg(
        F.sum("n").alias("pv"), F.count(user).alias("uv"))


def assign_sessions(df: DataFrame, key: str, ts: str, tiebreak: str, gap_ms: int,
                    keep: list[str] | None = None, chunk_ms: int = 1_000,
                    dedupe_on: list[str] | None = None) -> DataFrame:
    """Tag each row with ``session_start``, the first time of its gap-based session.

    Rows are ordered by ``(ts, tiebreak)`` per key; a session starts where
    ``ts`` exceeds the previous time by more than ``gap_ms`` (rows exactly one
    gap apart share a session).  The previous time of each row and the start
    of its session are running values in time order, computed by the chunked
    prefix plan, so a key with a third of all rows is still spread over many
    tasks.
    """
    cols = list(dict.fromkeys([key, ts, tiebreak] + list(keep or []) + list(dedupe_on or [])))
    data = df.select(*cols).withColumn("__chunk", window_start(ts, chunk_ms))
    order = [ts, tiebreak]
    prev = running(data, [key], order, "__chunk", [last_of("__prev", F.col(ts))],
                   inclusive=False, dedupe_on=dedupe_on)
    marked = prev.withColumn(
        "__mark", F.when(F.col("__prev").isNull() | (F.col(ts) - F.col("__prev") > gap_ms),
                         F.col(ts))).drop("__prev")
    return running(marked, [key], order, "__chunk", [max_of("session_start", F.col("__mark"))]) \
        .drop("__mark", "__chunk")


def session_stats(df: DataFrame, key: str, ts: str, tiebreak: str, gap_ms: int,
                  url: str | None = None, chunk_ms: int = 1_000,
                  dedupe_on: list[str] | None = None) -> DataFrame:
    """Gap-based sessions per key: bounds, row count and optional entry/exit URL.

    ``session_end`` is the last time plus the gap.  Rows are tagged by
    :func:`assign_sessions` and aggregated per ``(key, session_start)``.
    """
    sess = assign_sessions(df, key, ts, tiebreak, gap_ms, [url] if url else [], chunk_ms, dedupe_on)
    by = F.struct(F.col(ts), F.col(tiebreak))
    aggs = [(F.max(ts) + F.lit(gap_ms)).alias("session_end"), F.count(F.lit(1)).alias("clicks")]
    if url:
        aggs += [F.min_by(F.struct(F.col(url).alias("u")), by)["u"].alias("entry_url"),
                 F.max_by(F.struct(F.col(url).alias("u")), by)["u"].alias("exit_url")]
    return sess.groupBy(key, "session_start").agg(*aggs)
