"""Bringing feeds together: reconciling two live feeds, and loading several into one click table."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.parse import full_trim, parse_click_line
from tidemark.functions.time import arrival_chunk, window_start
from tidemark.jobs.ingest import INGEST_CLICK_LINES_SQL
from tidemark.operators.lateness import first_watermark_reaching
from tidemark.operators.nearest import in_slots, nearest_in_slots
from tidemark.operators.windows import assign_tumbling
from tidemark.plans.prefix import max_of
from tidemark.session import configure, job_folder
from tidemark.sources.tables import stream_table
from tidemark.streaming.groups import GROUP, copy_aside, keep_groups, newest_groups
from tidemark.streaming.incremental import read_running, running_stream
from tidemark.streaming.runner import drain

HOUR_MS = 3_600_000
_PAIRS = "seq bigint, origin string, key string, timestamp bigint, partner_seq bigint, gap_ms bigint"


def feed_reconciliation(spark: SparkSession, data_dir: str, state_dir: str | None = None, within_ms: int = 5_000,
                        files_per_trigger: int | None = None) -> DataFrame:
    """For each mark of two feeds its nearest counterpart in the other feed, at most ``within_ms`` away.

    Marks without one, which the other feed may have lost, are also in the table ``alerts`` under
    ``state_dir``.  A counterpart that comes late takes them out again.
    """
    spark = configure(spark)
    folder = state_dir or job_folder(spark, "feed_reconciliation")
    marks = stream_table(spark, data_dir, "keyed_marks", files_per_trigger).where("origin IN ('feed_a', 'feed_b')")
    marks = in_slots(marks, "timestamp", within_ms)

    def match(rows: DataFrame) -> DataFrame:
        found = nearest_in_slots(rows, ["key", "slot", *GROUP], F.col("origin") == "feed_a", "timestamp", "seq", within_ms)
        # A mark without a key has no counterpart.
        return found.drop("slot").withColumns({c: F.when(F.col("key").isNotNull(), F.col(c)) for c in ("partner_seq", "gap_ms")})

    def alert(touched: DataFrame, batch_id: int) -> None:
        copy_aside(spark, folder, "alerts", _PAIRS, "partner_seq IS NULL", touched, batch_id)

    drain(keep_groups(marks, ["key", "slot"], window_start("slot", HOUR_MS), match, folder, alert))
    return newest_groups(spark, f"{folder}/groups", _PAIRS).drop(*GROUP)


FEED_RECONCILIATION_SQL = """
WITH m AS (SELECT DISTINCT ON (seq) * FROM keyed_marks WHERE origin IN ('feed_a', 'feed_b')),
p AS (SELECT a.seq, b.seq AS partner_seq, b."timestamp" - a."timestamp" AS gap_ms,
             row_number() OVER (PARTITION BY a.seq ORDER BY abs(b."timestamp" - a."timestamp"), b."timestamp", b.seq) AS n
      FROM m a JOIN m b ON a.key = b.key AND a.origin <> b.origin AND abs(b."timestamp" - a."timestamp") <= 5000)
SELECT m.seq, origin, key, "timestamp", partner_seq, gap_ms FROM m LEFT JOIN p ON p.seq = m.seq AND n = 1
"""

def merged_feed_windows(spark: SparkSession, data_dir: str, state_dir: str | None = None, late_dir: str | None = None,
                        events_delay_ms: int = 2_000, lines_delay_ms: int = 5_000,
                        files_per_trigger: int | None = None) -> DataFrame:
    """Clicks per 10 s window over click records and click lines, each with a watermark of its own.

    The smaller watermark holds for both, so a slow feed keeps windows open.  ``closed_by`` is the
    feed whose click closed a window, null while it is open.  Clicks that came after that are counted
    as late and written to ``late_dir``.  Clicks count in arrival order, whatever order their files
    come in; run it again with the same ``state_dir`` to go on.
    """
    spark = configure(spark)
    folder, size = state_dir or job_folder(spark, "merged_feed_windows"), 10_000
    columns = "feed", "seq", "ingest_ts", "user", "url", "timestamp"
    events = stream_table(spark, data_dir, "click_events", files_per_trigger).withColumn("feed", F.lit("events"))
    lines = (stream_table(spark, data_dir, "click_lines", files_per_trigger).withColumn("click", parse_click_line("line"))
             .select(F.lit("lines").alias("feed"), "seq", "ingest_ts", "click.*"))
    clicks = events.select(*columns).unionByName(lines.select(*columns)).where("timestamp IS NOT NULL")

    newest = [max_of(f"{x}_ts", F.when(F.col("feed") == x, F.col("timestamp"))) for x in ("events", "lines")]
    drain(running_stream(clicks, [], ["ingest_ts", "feed", "seq"], arrival_chunk("ingest_ts", 1_000), 3600, newest, folder))
    rows = read_running(spark, folder, [], newest, "feed string, seq bigint, ingest_ts timestamp, user string, url string, "
                                                   "timestamp bigint, events_ts bigint, lines_ts bigint")
    own = F.col("events_ts") - (events_delay_ms + 1), F.col("lines_ts") - (lines_delay_ms + 1)
    # A click never closes its own window, so the watermark after it tells as well as the one before whether it is late.
    rows = assign_tumbling(rows, "timestamp", size).withColumn(
        "watermark", F.when(own[0].isNotNull() & own[1].isNotNull(), F.least(*own)))
    rows = rows.withColumn("is_late", F.coalesce(F.col("watermark") >= F.col("window_end") - 1, F.lit(False)))
    rows.where("is_late").select(*columns).write.parquet(late_dir or job_folder(spark, "merged_feed_late_rows"))

    windows = rows.groupBy("window_start", "window_end").agg(
        *(F.count(F.when(~F.col("is_late") & (F.col("feed") == x), 1)).alias(f"{x}_views") for x in ("events", "lines")),
        F.count(F.when(F.col("is_late"), 1)).alias("late"))
    closes = first_watermark_reaching(windows, "window_end", rows, "watermark", size, F.struct("ingest_ts", "feed", "seq"), "first")
    return windows.join(closes, "window_end", "left").select(
        "window_start", "window_end", "events_views", "lines_views", "late", F.col("first.feed").alias("closed_by"))


MERGED_FEED_WINDOWS_SQL = f"""
WITH u AS (SELECT 'events' AS feed, seq, ingest_ts, "timestamp" AS t FROM (SELECT DISTINCT ON (seq) * FROM click_events)
           WHERE "timestamp" IS NOT NULL
           UNION ALL SELECT 'lines', seq, ingest_ts, "timestamp" FROM ({INGEST_CLICK_LINES_SQL})),
m AS (SELECT *, max(t) FILTER (feed = 'events') OVER o - 2001 AS e, max(t) FILTER (feed = 'lines') OVER o - 5001 AS l,
             row_number() OVER (ORDER BY ingest_ts, feed, seq) AS n
      FROM u WINDOW o AS (ORDER BY ingest_ts, feed, seq ROWS UNBOUNDED PRECEDING)),
j AS (SELECT *, CASE WHEN e IS NOT NULL AND l IS NOT NULL THEN least(e, l) END AS after FROM m),
b AS (SELECT *, lag(after) OVER (ORDER BY n) AS before, t - ((t % 10000) + 10000) % 10000 AS s FROM j),
w AS (SELECT s, count(*) FILTER (feed = 'events' AND NOT late) AS ev, count(*) FILTER (feed = 'lines' AND NOT late) AS li,
             count(*) FILTER (late) AS late FROM (SELECT *, coalesce(before >= s + 9999, false) AS late FROM b) GROUP BY s),
a AS (SELECT after, min(n) AS n, arg_min(feed, n) AS feed FROM j WHERE after IS NOT NULL GROUP BY after)
SELECT s AS window_start, s + 10000 AS window_end, ev::BIGINT AS events_views, li::BIGINT AS lines_views, late::BIGINT AS late,
       a.feed AS closed_by
FROM (SELECT *, s + 9999 AS close FROM w) w ASOF LEFT JOIN a ON w.close <= a.after
"""

_DELIVERIES = ("user string, url string, timestamp bigint, rejected string, raw string, deliveries bigint, "
               "first_ingest_ts timestamp")


def click_warehouse_load(spark: SparkSession, data_dir: str, state_dir: str | None = None,
                         files_per_trigger: int | None = None) -> DataFrame:
    """Load click records and click lines into one table with a row for each click.

    Deliveries of the same user, URL and time are one click, from whichever input.  Each counts
    once, however often it is loaded, so loading an input again, or other files with some of
    its rows, changes nothing.  The table ``rejects`` under ``state_dir`` has the deliveries
    without a usable user, URL or time, as (rejected, raw): input and seq, and what was delivered.
    """
    spark = configure(spark)
    folder = state_dir or job_folder(spark, "click_warehouse_load")
    events = stream_table(spark, data_dir, "click_events", files_per_trigger).select(
        F.lit("click_events").alias("source"), "seq", "ingest_ts", full_trim("user").alias("user"), full_trim("url").alias("url"),
        "timestamp", F.to_json(F.struct("user", "url", "timestamp")).alias("raw"))
    lines = stream_table(spark, data_dir, "click_lines", files_per_trigger).withColumn("click", parse_click_line("line")).select(
        F.lit("click_lines").alias("source"), "seq", "ingest_ts", "click.user", "click.url", "click.timestamp",
        F.col("line").alias("raw"))
    good = F.coalesce((F.col("user") != "") & (F.col("url") != "") & F.col("timestamp").isNotNull(), F.lit(False))
    rows = events.unionByName(lines).withColumn("rejected", F.when(~good, F.concat_ws(":", "source", "seq")))
    rows = rows.withColumns({c: F.when(good, F.col(c)) for c in ("user", "url", "timestamp")} | {"raw": F.when(~good, F.col("raw"))})
    # Times that no clock shows share one span, so that they don't make many small ones.
    span = F.when(F.col("timestamp").between(0, 2**42), window_start("timestamp", HOUR_MS)).when(
        good, F.lit(-1)).otherwise(window_start(F.unix_millis("ingest_ts"), HOUR_MS))
    click = ["user", "url", "timestamp", "rejected"]

    def merge(some: DataFrame) -> DataFrame:
        return some.groupBy(*click, *GROUP).agg(F.max("raw").alias("raw"), F.count(F.lit(1)).alias("deliveries"),
                                                F.min("ingest_ts").alias("first_ingest_ts"))

    def set_aside(touched: DataFrame, batch_id: int) -> None:
        copy_aside(spark, folder, "rejects", _DELIVERIES, "rejected IS NOT NULL", None, batch_id)

    load = hashlib.sha256(data_dir.encode()).hexdigest()[:16]
    drain(keep_groups(rows, click, span, merge, folder, set_aside, load))
    return newest_groups(spark, f"{folder}/groups", _DELIVERIES).where("rejected IS NULL").select(
        "user", "url", "timestamp", "deliveries", "first_ingest_ts")


CLICK_WAREHOUSE_LOAD_SQL = f"""
WITH e AS (SELECT DISTINCT ON (seq) ingest_ts, regexp_replace("user", '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS u,
                  regexp_replace(url, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS r, "timestamp" AS t FROM click_events),
d AS (SELECT * FROM e UNION ALL SELECT ingest_ts, "user", url, "timestamp" FROM ({INGEST_CLICK_LINES_SQL}))
SELECT u AS "user", r AS url, t AS "timestamp", count(*)::BIGINT AS deliveries, min(ingest_ts) AS first_ingest_ts
FROM d WHERE u <> '' AND r <> '' AND t IS NOT NULL GROUP BY ALL
"""
