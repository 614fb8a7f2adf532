"""Window jobs that need more than a grouped count: eviction, early firing,
and timer-driven periodic reports.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.jobs.common import clicks
from tidemark.operators.windows import assign_tumbling

SIZE_MS = 10_000


def window_evict(spark: SparkSession, data_dir: str, keep: int = 3) -> DataFrame:
    """Per user and 10 s window, only the last ``keep`` clicks to arrive, with their URLs.

    ``row_number`` over arrival (descending) with a ``<= keep`` filter is
    planned as a window group limit, so each map task forwards at most
    ``keep`` rows per (user, window) to the shuffle.
    """
    c = clicks(spark, data_dir, ["ingest_ts", "user", "url", "timestamp"], ["user", "timestamp"])
    w = assign_tumbling(c, "timestamp", SIZE_MS)
    last = Window.partitionBy("user", "window_start").orderBy(F.col("ingest_ts").desc(), F.col("seq").desc())
    kept = w.withColumn("__r", F.row_number().over(last)).where(F.col("__r") <= keep)
    agg = kept.groupBy("user", "window_start", "window_end").agg(
        F.count(F.lit(1)).alias("kept_rows"),
        F.array_sort(F.collect_list(F.struct("ingest_ts", "seq", "url"))).alias("__rows"))
    return agg.select("user", "window_start", "window_end", "kept_rows",
                      F.transform("__rows", lambda r: r["url"]).alias("urls"))


WINDOW_EVICT_SQL = """
WITH c AS (SELECT DISTINCT ON (seq) * FROM click_events WHERE "user" IS NOT NULL AND "timestamp" IS NOT NULL),
w AS (SELECT "user", "timestamp" - (("timestamp" % 10000) + 10000) % 10000 AS window_start, url, ingest_ts, seq,
             row_number() OVER (PARTITION BY "user", "timestamp" - (("timestamp" % 10000) + 10000) % 10000
                                ORDER BY ingest_ts DESC, seq DESC) AS rn FROM c)
SELECT "user", window_start, window_start + 10000 AS window_end, count(*)::BIGINT AS kept_rows,
       list(url ORDER BY ingest_ts, seq) AS urls
FROM w WHERE rn <= 3 GROUP BY "user", window_start
"""


def window_early_fire(spark: SparkSession, data_dir: str, tick_ms: int = 1_000) -> DataFrame:
    """Cumulative views per URL at each tick inside 10 s windows, before the window completes.

    Ticks are ``start, start + tick, ..., end - tick`` and ``end - 1``.  Each
    click is counted at the first tick at or after its time, so clicks are
    first counted per ``(url, window, tick index)``; the at most eleven
    counts of a window are then gathered and turned into running totals,
    one row per tick from the first non-zero one.
    """
    c = clicks(spark, data_dir, ["url", "timestamp"], ["url", "timestamp"])
    return early_counts(assign_tumbling(c, "timestamp", SIZE_MS), tick_ms)


def early_counts(w: DataFrame, tick_ms: int) -> DataFrame:
    """The running totals of :func:`window_early_fire` for clicks with their window."""
    ticks = SIZE_MS // tick_ms
    k = F.floor((F.col("timestamp") - F.col("window_start") + F.lit(tick_ms - 1)) / tick_ms).cast("int")
    per_tick = w.groupBy("url", "window_start", "window_end", k.alias("k")).agg(F.count(F.lit(1)).alias("n"))
    per_window = per_tick.groupBy("url", "window_start", "window_end").agg(
        F.collect_list(F.struct("k", "n")).alias("__counts"))
    exploded = per_window.select("url", "window_start", "window_end", "__counts",
                                 F.explode(F.sequence(F.lit(0), F.lit(ticks))).alias("j"))
    views = F.aggregate(F.filter("__counts", lambda x: x["k"] <= F.col("j")), F.lit(0).cast("bigint"),
                        lambda acc, x: acc + x["n"])
    tick = F.when(F.col("j") == ticks, F.col("window_end") - 1) \
        .otherwise(F.col("window_start") + F.col("j") * tick_ms)
    out = exploded.select("url", "window_start", "window_end", tick.cast("bigint").alias("tick"),
                          views.alias("views"))
    return out.where(F.col("views") > 0)


WINDOW_EARLY_FIRE_SQL = """
WITH c AS (SELECT DISTINCT ON (seq) * FROM click_events WHERE url IS NOT NULL AND "timestamp" IS NOT NULL),
w AS (SELECT url, "timestamp" AS ts, "timestamp" - (("timestamp" % 10000) + 10000) % 10000 AS ws FROM c),
t AS (SELECT url, ws, j, count(*) FILTER (ts <= CASE WHEN j = 10 THEN ws + 9999 ELSE ws + 1000 * j END) AS views
      FROM w, range(11) r(j) GROUP BY url, ws, j)
SELECT url, ws AS window_start, ws + 10000 AS window_end,
       CASE WHEN j = 10 THEN ws + 9999 ELSE ws + 1000 * j END AS tick, views::BIGINT AS views
FROM t WHERE views > 0
"""


PERIODIC_SCHEMA = "user string, report_time bigint, pv bigint"


def _periodic_reports(period_ms: int):
    """Per-partition scan over ``(user, timestamp, n)`` sorted by user then time.

    Carries the open report (user, report time, running count) from one Arrow
    batch to the next.  Within a user the next report time is found with a
    binary search, so the work per user is one search per report.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        user, due, total = None, None, 0
        out_u, out_t, out_n = [], [], []

        def emit(u, t, n):
            out_u.append(u)
            out_t.append(t)
            out_n.append(n)

        for pdf in batches:
            if pdf.empty:
                continue
            users = pdf["user"].to_numpy()
            ts = pdf["timestamp"].to_numpy(dtype=np.int64)
            cnt = np.concatenate([[0], np.cumsum(pdf["n"].to_numpy(dtype=np.int64))])
            starts = np.flatnonzero(np.r_[True, users[1:] != users[:-1]])
            ends = np.r_[starts[1:], len(users)]
            for s, e in zip(starts, ends):
                u = users[s]
                if u != user:
                    if due is not None:
                        emit(user, due, total)
                    user, due, total = u, None, 0
                i = s
                while i < e:
                    if due is None:
                        due = int(ts[i]) + period_ms
                    j = s + int(np.searchsorted(ts[s:e], due, side="right"))
                    total += int(cnt[j] - cnt[i])
                    if j < e:
                        emit(user, due, total)
                        due = None
                    i = j
            if out_u:
                yield pd.DataFrame({"user": out_u, "report_time": out_t, "pv": out_n})
                out_u, out_t, out_n = [], [], []
        if due is not None:
            emit(user, due, total)
        if out_u:
            yield pd.DataFrame({"user": out_u, "report_time": out_t, "pv": out_n})
    return run


def periodic_pv(spark: SparkSession, data_dir: str, period_ms: int = 10_000) -> DataFrame:
    """Each user's cumulative click count, reported ``period_ms`` after the click that set the timer.

    Per user in ``(timestamp, seq)`` order, the first click sets a report at
    ``T = timestamp + period``; the report counts the user's clicks with time
    ``<= T``; the first later click sets the next report.  Pending reports
    are made at the end of input.

    Clicks are first counted per ``(user, timestamp)`` with a partial
    aggregate, which bounds a user's rows by the distinct milliseconds they
    clicked in; then each user's counts are scanned in time order inside one
    task (``mapInPandas`` over a partitioned, sorted input), carrying state
    between Arrow batches instead of loading the user at once.
    """
    c = clicks(spark, data_dir, ["user", "timestamp"], ["user", "timestamp"])
    per_ms = c.groupBy("user", "timestamp").agg(F.count(F.lit(1)).alias("n"))
    ordered = per_ms.repartition("user").sortWithinPartitions("user", "timestamp")
    return ordered.mapInPandas(_periodic_reports(period_ms), PERIODIC_SCHEMA)
