"""Watermark and late-data jobs over the recorded click arrival log.

Arrival order is ``(ingest_ts, seq)``.  These jobs audit, row by row, what an
event-time stream processor would have done with the clicks as they arrived:
the watermark after each click, which clicks were late for their window, and
which window results they would have changed.  See
:mod:`tidemark.operators.lateness` for the rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.jobs.common import raw_clicks
from tidemark.jobs.ingest import INGEST_CLICK_LINES_SQL, accepted_click_lines
from tidemark.operators.lateness import (first_watermark_reaching, lateness_status,
                                         with_watermarks, window_end_of)
from tidemark.session import job_folder

_ORDER = ["ingest_ts", "seq"]
SIZE_MS = 10_000


def _watermark_after(spark, data_dir, delay_ms: int) -> DataFrame:
    df = raw_clicks(spark, data_dir).select("seq", "ingest_ts", "timestamp")
    out = with_watermarks(df, "timestamp", _ORDER, "ingest_ts", delay_ms, before=None,
                          after="watermark", dedupe_on=["seq"])
    return out.select("seq", "watermark")


def watermark_monotonic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watermark after each click for input assumed in order: largest time so far minus 1 ms."""
    return _watermark_after(spark, data_dir, 0)


def watermark_bounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watermark after each click allowing 5 s of disorder."""
    return _watermark_after(spark, data_dir, 5_000)


_WM_SQL = """
WITH c AS (SELECT DISTINCT ON (seq) * FROM click_events)
SELECT seq, max("timestamp") OVER (ORDER BY ingest_ts, seq ROWS UNBOUNDED PRECEDING) - {shift} AS watermark
FROM c
"""
WATERMARK_MONOTONIC_SQL = _WM_SQL.format(shift=1)
WATERMARK_BOUNDED_SQL = _WM_SQL.format(shift=5001)


def watermark_punctuated(spark: SparkSession, data_dir: str, marker_user: str = "crawler_01") -> DataFrame:
    """Watermark moved only by marker clicks (a given user's clicks with a time)."""
    df = raw_clicks(spark, data_dir).select("seq", "ingest_ts", "user", "timestamp")
    df = df.withColumn("is_marker", F.coalesce((F.col("user") == marker_user) & F.col("timestamp").isNotNull(),
                                               F.lit(False)))
    df = df.withColumn("__mark_ts", F.when(F.col("is_marker"), F.col("timestamp")))
    out = with_watermarks(df, "__mark_ts", _ORDER, "ingest_ts", 0, before=None,
                          after="watermark", dedupe_on=["seq"])
    return out.select("seq", "is_marker", "watermark")


WATERMARK_PUNCTUATED_SQL = """
WITH c AS (SELECT DISTINCT ON (seq) *, coalesce("user" = 'crawler_01' AND "timestamp" IS NOT NULL, false) AS m
           FROM click_events)
SELECT seq, m AS is_marker,
       max(CASE WHEN m THEN "timestamp" END) OVER (ORDER BY ingest_ts, seq ROWS UNBOUNDED PRECEDING) - 1 AS watermark
FROM c
"""


def watermark_union(spark: SparkSession, data_dir: str, events_delay_ms: int = 2_000,
                    lines_delay_ms: int = 5_000) -> DataFrame:
    """Watermark downstream of a union of clicks and parsed click lines: the smaller of the two.

    Each input keeps its own bounded-disorder watermark; the merged watermark
    is null until both inputs have one.  Merged arrival order is
    ``(ingest_ts, source, seq)``.
    """
    from tidemark.functions.time import arrival_chunk
    from tidemark.plans.prefix import max_of, running
    events = raw_clicks(spark, data_dir).select(F.lit("events").alias("source"), "seq", "ingest_ts",
                                                "timestamp")
    lines = accepted_click_lines(spark, data_dir).select(F.lit("lines").alias("source"), "seq",
                                                         "ingest_ts", "timestamp")
    both = events.unionByName(lines).withColumn("__chunk", arrival_chunk("ingest_ts", 1_000))
    src = F.col("source")
    out = running(both, [], ["ingest_ts", "source", "seq"], "__chunk",
                  [max_of("__ev", F.when(src == "events", F.col("timestamp"))),
                   max_of("__ln", F.when(src == "lines", F.col("timestamp")))],
                  dedupe_on=["source", "seq"])
    ev = F.col("__ev") - (events_delay_ms + 1)
    ln = F.col("__ln") - (lines_delay_ms + 1)
    wm = F.when(ev.isNotNull() & ln.isNotNull(), F.least(ev, ln))
    return out.select("source", "seq", wm.alias("watermark"))


def _late_rows(spark, data_dir, delay_ms: int, columns: list[str], after: str | None = None) -> DataFrame:
    df = raw_clicks(spark, data_dir).where(F.col("timestamp").isNotNull()) \
        .select(*dict.fromkeys(["seq", "ingest_ts", "timestamp"] + columns))
    out = with_watermarks(df, "timestamp", _ORDER, "ingest_ts", delay_ms, before="wm_before",
                          after=after, dedupe_on=["seq"])
    out = out.withColumn("window_end", window_end_of("timestamp", SIZE_MS))
    return out.withColumn("window_start", F.col("window_end") - SIZE_MS)


def late_allowed(spark: SparkSession, data_dir: str, delay_ms: int = 2_000,
                 allowed_ms: int = 60_000) -> DataFrame:
    """Each click's status for per-URL 10 s windows: on time, late refinement, or too late."""
    rows = _late_rows(spark, data_dir, delay_ms, ["url"])
    return rows.select("seq", "url", "timestamp", "wm_before",
                       lateness_status(F.col("wm_before"), F.col("window_end"), allowed_ms).alias("status"))


_STATUS_CTE = """
c AS (SELECT DISTINCT ON (seq) * FROM click_events WHERE "timestamp" IS NOT NULL),
w AS (SELECT *, max("timestamp") OVER (ORDER BY ingest_ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                 - {shift} AS wm_before,
             "timestamp" - (("timestamp" % 10000) + 10000) % 10000 AS window_start FROM c),
s AS (SELECT *, window_start + 10000 AS window_end,
             CASE WHEN wm_before IS NULL OR wm_before < window_start + 9999 THEN 'on_time'
                  WHEN wm_before < window_start + 9999 + 60000 THEN 'refire' ELSE 'late' END AS status FROM w)
"""

LATE_ALLOWED_SQL = "WITH " + _STATUS_CTE.format(shift=2001) + """
SELECT seq, url, "timestamp", wm_before, status FROM s
"""


def late_row_audit(spark: SparkSession, data_dir: str, delay_ms: int = 2_000,
                   allowed_ms: int = 60_000) -> DataFrame:
    """Per URL and 10 s window, how many clicks were on time, late refinements or too late."""
    rows = _late_rows(spark, data_dir, delay_ms, ["url"]).where(F.col("url").isNotNull())
    st = lateness_status(F.col("wm_before"), F.col("window_end"), allowed_ms)
    rows = rows.withColumn("status", st)
    return rows.groupBy("url", "window_start", "window_end").agg(
        F.count(F.when(F.col("status") == "on_time", 1)).alias("on_time"),
        F.count(F.when(F.col("status") == "refire", 1)).alias("refire"),
        F.count(F.when(F.col("status") == "late", 1)).alias("late"))


LATE_ROW_AUDIT_SQL = "WITH " + _STATUS_CTE.format(shift=2001) + """
SELECT url, window_start, window_end, count(*) FILTER (status = 'on_time')::BIGINT AS on_time,
       count(*) FILTER (status = 'refire')::BIGINT AS refire, count(*) FILTER (status = 'late')::BIGINT AS late
FROM s WHERE url IS NOT NULL GROUP BY ALL
"""


def late_side_output(spark: SparkSession, data_dir: str, delay_ms: int = 2_000,
                     allowed_ms: int = 60_000, out_dir: str | None = None) -> DataFrame:
    """Clicks arriving after their window's allowed lateness, written to their own table."""
    rows = _late_rows(spark, data_dir, delay_ms, ["user", "url"])
    late = rows.where(lateness_status(F.col("wm_before"), F.col("window_end"), allowed_ms) == "late") \
        .select("seq", "user", "url", "timestamp", "wm_before")
    out = out_dir or job_folder(spark, "late_side_output")
    late.write.parquet(out)
    return spark.read.schema(late.schema).parquet(out)


LATE_SIDE_OUTPUT_SQL = "WITH " + _STATUS_CTE.format(shift=2001) + """
SELECT seq, "user", url, "timestamp", wm_before FROM s WHERE status = 'late'
"""


def late_drop(spark: SparkSession, data_dir: str, delay_ms: int = 5_000) -> DataFrame:
    """Per-user 10 s window counts leaving out clicks whose window had closed on arrival."""
    rows = _late_rows(spark, data_dir, delay_ms, ["user"])
    kept = rows.where(F.col("user").isNotNull()
                      & (lateness_status(F.col("wm_before"), F.col("window_end"), 0) == "on_time"))
    return kept.groupBy("user", "window_start", "window_end").agg(F.count(F.lit(1)).alias("views"))


LATE_DROP_SQL = "WITH " + _STATUS_CTE.format(shift=5001) + """
SELECT "user", window_start, window_end, count(*)::BIGINT AS views
FROM s WHERE "user" IS NOT NULL AND status = 'on_time' GROUP BY ALL
"""


def window_close_report(spark: SparkSession, data_dir: str, delay_ms: int = 5_000) -> DataFrame:
    """Per user and 10 s window, the on-time count and the watermark that closed the window."""
    rows = _late_rows(spark, data_dir, delay_ms, ["user"], after="wm_after")
    kept = rows.where(F.col("user").isNotNull()
                      & (lateness_status(F.col("wm_before"), F.col("window_end"), 0) == "on_time"))
    counts = kept.groupBy("user", "window_start", "window_end").agg(F.count(F.lit(1)).alias("views"))
    closes = first_watermark_reaching(counts, "window_end", rows, "wm_after", SIZE_MS)
    return counts.join(closes, "window_end", "left") \
        .select("user", "window_start", "window_end", "views", "close_watermark")


WINDOW_CLOSE_REPORT_SQL = "WITH " + _STATUS_CTE.format(shift=5001) + """,
a AS (SELECT max("timestamp") OVER (ORDER BY ingest_ts, seq ROWS UNBOUNDED PRECEDING) - 5001 AS wm_after FROM c),
v AS (SELECT "user", window_start, window_end, count(*)::BIGINT AS views
      FROM s WHERE "user" IS NOT NULL AND status = 'on_time' GROUP BY ALL)
SELECT "user", window_start, window_end, views,
       (SELECT min(wm_after) FROM a WHERE wm_after >= v.window_end - 1) AS close_watermark
FROM v
"""


def url_window_lateness(spark: SparkSession, data_dir: str, delay_ms: int = 2_000,
                        allowed_ms: int = 60_000, late_dir: str | None = None) -> DataFrame:
    """Per-URL 10 s window results with allowed lateness, as they would be emitted.

    Each window with on-time clicks fires once with their count (``emit_seq``
    null); each late refinement re-emits the updated count, tagged with its
    seq.  Clicks past the allowed lateness are written to a late-data table.
    """
    rows = _late_rows(spark, data_dir, delay_ms, ["url"]).where(F.col("url").isNotNull())
    rows = rows.withColumn("status", lateness_status(F.col("wm_before"), F.col("window_end"), allowed_ms))
    late_out = late_dir or job_folder(spark, "url_window_late_rows")
    rows.where(F.col("status") == "late").select("seq", "url", "timestamp") \
        .write.parquet(late_out)
    key = ["url", "window_start", "window_end"]
    on_time = rows.where(F.col("status") == "on_time").groupBy(*key) \
        .agg(F.count(F.lit(1)).alias("on_time"))
    refires = rows.where(F.col("status") == "refire")
    w = Window.partitionBy(*key).orderBy(*_ORDER).rowsBetween(Window.unboundedPreceding, 0)
    refires = refires.select(*key, "seq", F.count(F.lit(1)).over(w).alias("n"))
    fired = on_time.select(*key, F.lit(None).cast("bigint").alias("emit_seq"), F.col("on_time").alias("views"))
    refired = refires.join(on_time, key, "left").select(
        *key, F.col("seq").alias("emit_seq"), (F.coalesce(F.col("on_time"), F.lit(0)) + F.col("n")).alias("views"))
    return fired.unionByName(refired)


URL_WINDOW_LATENESS_SQL = "WITH " + _STATUS_CTE.format(shift=2001) + """,
o AS (SELECT url, window_start, window_end, count(*) AS n FROM s
      WHERE url IS NOT NULL AND status = 'on_time' GROUP BY ALL),
r AS (SELECT url, window_start, window_end, seq,
             count(*) OVER (PARTITION BY url, window_start ORDER BY ingest_ts, seq ROWS UNBOUNDED PRECEDING) AS n
      FROM s WHERE url IS NOT NULL AND status = 'refire')
SELECT url, window_start, window_end, NULL::BIGINT AS emit_seq, n::BIGINT AS views FROM o
UNION ALL
SELECT r.url, r.window_start, r.window_end, r.seq, (coalesce(o.n, 0) + r.n)::BIGINT
FROM r LEFT JOIN o USING (url, window_start, window_end)
"""


WATERMARK_UNION_SQL = """
WITH l AS ({lines}),
u AS (SELECT 'events' AS source, seq, ingest_ts, "timestamp" FROM (SELECT DISTINCT ON (seq) * FROM click_events)
      UNION ALL SELECT 'lines', seq, ingest_ts, "timestamp" FROM l),
w AS (SELECT source, seq, max(CASE WHEN source = 'events' THEN "timestamp" END) OVER o - 2001 AS ev,
             max(CASE WHEN source = 'lines' THEN "timestamp" END) OVER o - 5001 AS ln FROM u
      WINDOW o AS (ORDER BY ingest_ts, source, seq ROWS UNBOUNDED PRECEDING))
SELECT source, seq, CASE WHEN ev IS NOT NULL AND ln IS NOT NULL THEN least(ev, ln) END AS watermark FROM w
""".replace("{lines}", INGEST_CLICK_LINES_SQL)
