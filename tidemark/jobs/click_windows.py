"""Windowed click analytics: page views, unique visitors, top-N and sessions.

Each job reads ``click_events`` from a data folder, keeps one row per ``seq``
(copies re-read after a restart count once) and applies an operator from
:mod:`tidemark.operators`.  Late arrivals count: these are batch results over
the whole recorded stream.  Times and window bounds are epoch milliseconds.

The ``*_SQL`` constants state the same results in DuckDB SQL over views named
after the tables; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.jobs.common import click_rows, clicks
from tidemark.operators import ranking, windows

SIZE_10S = 10_000
SLIDE_5S = 5_000

# Deduplicated clicks shared by the SQL statements below.
_CLICKS_CTE = "c AS (SELECT DISTINCT ON (seq) * FROM click_events)"


def sliding_url_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views per URL over 10 s windows sliding by 5 s."""
    c = clicks(spark, data_dir, ["url", "timestamp"], ["url", "timestamp"])
    return windows.sliding_count(c, "url", "timestamp", SIZE_10S, SLIDE_5S, "views") \
        .select("url", "window_start", "window_end", "views")


SLIDING_URL_COUNT_SQL = f"""
WITH {_CLICKS_CTE},
k AS (SELECT url, "timestamp" - (("timestamp" % 5000) + 5000) % 5000 - r * 5000 AS window_start
      FROM c, range(2) t(r) WHERE url IS NOT NULL AND "timestamp" IS NOT NULL)
SELECT url, window_start, window_start + 10000 AS window_end, count(*)::BIGINT AS views
FROM k GROUP BY url, window_start
"""


def window_top_urls(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """The n most viewed URLs of every 10 s window sliding by 5 s, ranked.

    Ties rank by URL ascending (code-point order).  A window with fewer URLs
    returns the rows it has.
    """
    counts = sliding_url_count(spark, data_dir)
    return ranking.top_n(counts, ["window_start"], "views", "url", n) \
        .select("window_start", "window_end", "url", "views", "rnk")


WINDOW_TOP_URLS_SQL = f"""
WITH v AS ({SLIDING_URL_COUNT_SQL})
SELECT window_start, window_end, url, views, rnk::INTEGER AS rnk FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY views DESC, url) AS rnk FROM v)
WHERE rnk <= 2
"""


def window_top_urls_all(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """The top two URLs of each sliding window as one row with an ordered array."""
    counts = sliding_url_count(spark, data_dir)
    return ranking.top_n_as_array(counts, ["window_start", "window_end"], "views", "url", n,
                                  "top_urls").select("window_start", "window_end", "top_urls")


def top_users_per_window(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The three most active users of each 10 s window sliding by 5 s."""
    c = clicks(spark, data_dir, ["user", "timestamp"], ["user", "timestamp"])
    counts = windows.sliding_count(c, "user", "timestamp", SIZE_10S, SLIDE_5S, "clicks")
    return ranking.top_n(counts, ["window_start"], "clicks", "user", n) \
        .select("window_start", "window_end", "user", "clicks", "rnk")


TOP_USERS_PER_WINDOW_SQL = f"""
WITH {_CLICKS_CTE},
k AS (SELECT "user", "timestamp" - (("timestamp" % 5000) + 5000) % 5000 - r * 5000 AS window_start
      FROM c, range(2) t(r) WHERE "user" IS NOT NULL AND "timestamp" IS NOT NULL),
v AS (SELECT window_start, window_start + 10000 AS window_end, "user", count(*)::BIGINT AS clicks
      FROM k GROUP BY ALL)
SELECT window_start, window_end, "user", clicks, rnk::INTEGER AS rnk FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY clicks DESC, "user") AS rnk FROM v)
WHERE rnk <= 3
"""


def tumbling_user_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks per user in 5 s tumbling windows."""
    c = clicks(spark, data_dir, ["user", "timestamp"], ["user", "timestamp"])
    return windows.tumbling_count(c, "user", "timestamp", 5_000, "clicks")


TUMBLING_USER_COUNT_SQL = f"""
WITH {_CLICKS_CTE},
k AS (SELECT "user", "timestamp" - (("timestamp" % 5000) + 5000) % 5000 AS window_start
      FROM c WHERE "user" IS NOT NULL AND "timestamp" IS NOT NULL)
SELECT "user", window_start, window_start + 5000 AS window_end, count(*)::BIGINT AS clicks
FROM k GROUP BY ALL
"""


def bucketed_url_pv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views per URL in 10 s buckets (the per-URL bucket map a keyed process keeps)."""
    c = clicks(spark, data_dir, ["url", "timestamp"], ["url", "timestamp"])
    return windows.tumbling_count(c, "url", "timestamp", SIZE_10S, "views")


BUCKETED_URL_PV_SQL = f"""
WITH {_CLICKS_CTE},
k AS (SELECT url, "timestamp" - (("timestamp" % 10000) + 10000) % 10000 AS window_start
      FROM c WHERE url IS NOT NULL AND "timestamp" IS NOT NULL)
SELECT url, window_start, window_start + 10000 AS window_end, count(*)::BIGINT AS views
FROM k GROUP BY ALL
"""


def offset_day_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks per user per calendar day of UTC+8: one-day windows shifted by -8 h."""
    c = clicks(spark, data_dir, ["user", "timestamp"], ["user", "timestamp"])
    return windows.tumbling_count(c, "user", "timestamp", 86_400_000, "clicks",
                                  offset_ms=-8 * 3_600_000)


OFFSET_DAY_WINDOW_SQL = f"""
WITH {_CLICKS_CTE},
k AS (SELECT "user", "timestamp" - ((("timestamp" + 28800000) % 86400000) + 86400000) % 86400000
             AS window_start
      FROM c WHERE "user" IS NOT NULL AND "timestamp" IS NOT NULL)
SELECT "user", window_start, window_start + 86400000 AS window_end, count(*)::BIGINT AS clicks
FROM k GROUP BY ALL
"""


def ingest_time_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks per user in 5 s tumbling windows of arrival time (event time ignored)."""
    c = clicks(spark, data_dir, ["user", "ingest_ts"], ["user"])
    c = c.withColumn("arrival_ms", F.unix_millis("ingest_ts"))
    return windows.tumbling_count(c, "user", "arrival_ms", 5_000, "clicks")


INGEST_TIME_WINDOW_SQL = f"""
WITH {_CLICKS_CTE},
a AS (SELECT "user", epoch_us(ingest_ts) // 1000 AS ms FROM c WHERE "user" IS NOT NULL),
k AS (SELECT "user", ms - ((ms % 5000) + 5000) % 5000 AS window_start FROM a)
SELECT "user", window_start, window_start + 5000 AS window_end, count(*)::BIGINT AS clicks
FROM k GROUP BY ALL
"""


def window_uv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct users per 10 s tumbling window."""
    c = clicks(spark, data_dir, ["user", "timestamp"], ["user", "timestamp"])
    return windows.window_distinct_count(c, "user", "timestamp", SIZE_10S, "uv")


WINDOW_UV_SQL = f"""
WITH {_CLICKS_CTE},
k AS (SELECT "user", "timestamp" - (("timestamp" % 10000) + 10000) % 10000 AS window_start
      FROM c WHERE "user" IS NOT NULL AND "timestamp" IS NOT NULL)
SELECT window_start, window_start + 10000 AS window_end, count(DISTINCT "user")::BIGINT AS uv
FROM k GROUP BY ALL
"""


def window_uv_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct users per 10 s window with mergeable HLL++ sketches."""
    c = clicks(spark, data_dir, ["user", "timestamp"], ["user", "timestamp"])
    return windows.window_approx_distinct(c, "user", "timestamp", SIZE_10S, "uv_estimate")


def sliding_pv_per_uv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views per unique visitor over 10 s windows sliding by 2 s."""
    c = clicks(spark, data_dir, ["user", "timestamp"], ["user", "timestamp"])
    return windows.sliding_pv_per_uv(c, "user", "timestamp", SIZE_10S, 2_000)


SLIDING_PV_PER_UV_SQL = f"""
WITH {_CLICKS_CTE},
k AS (SELECT "user", "timestamp" - (("timestamp" % 2000) + 2000) % 2000 - r * 2000 AS window_start
      FROM c, range(5) t(r) WHERE "user" IS NOT NULL AND "timestamp" IS NOT NULL)
SELECT window_start, window_start + 10000 AS window_end, count(*)::BIGINT AS pv,
       count(DISTINCT "user")::BIGINT AS uv, count(*) / count(DISTINCT "user") AS pv_per_uv
FROM k GROUP BY ALL
"""


def hourly_url_pv_uv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views and exact unique visitors per URL per hour of event time."""
    c = clicks(spark, data_dir, ["url", "user", "timestamp"], ["url", "timestamp"])
    return windows.hourly_pv_uv(c, "url", "user", "timestamp")


HOURLY_URL_PV_UV_SQL = f"""
WITH {_CLICKS_CTE}
SELECT url, "timestamp" - (("timestamp" % 3600000) + 3600000) % 3600000 AS hour_start,
       count(*)::BIGINT AS pv, count(DISTINCT "user")::BIGINT AS uv
FROM c WHERE url IS NOT NULL AND "timestamp" IS NOT NULL GROUP BY ALL
"""


def session_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user sessions split by gaps of more than 10 s."""
    df = click_rows(spark, data_dir, ["user", "timestamp"], ["user", "timestamp"])
    return windows.session_stats(df, "user", "timestamp", "seq", SIZE_10S, dedupe_on=["seq"]) \
        .select("user", "session_start", "session_end", "clicks")


def user_session_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user sessions (10 s gap) with bounds, clicks and entry and exit URLs."""
    df = click_rows(spark, data_dir, ["user", "url", "timestamp"], ["user", "timestamp"])
    return windows.session_stats(df, "user", "timestamp", "seq", SIZE_10S, url="url", dedupe_on=["seq"]) \
        .select("user", "session_start", "session_end", "clicks", "entry_url", "exit_url")


_SESSIONS_SQL = f"""
WITH {_CLICKS_CTE},
o AS (SELECT "user", url, "timestamp" AS ts, seq,
             lag("timestamp") OVER (PARTITION BY "user" ORDER BY "timestamp", seq) AS prev
      FROM c WHERE "user" IS NOT NULL AND "timestamp" IS NOT NULL),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR ts - prev > 10000 THEN 1 ELSE 0 END)
               OVER (PARTITION BY "user" ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) AS sid FROM o)
"""

SESSION_WINDOW_SQL = _SESSIONS_SQL + """
SELECT "user", min(ts) AS session_start, max(ts) + 10000 AS session_end, count(*)::BIGINT AS clicks
FROM s GROUP BY "user", sid
"""

USER_SESSION_STATS_SQL = _SESSIONS_SQL + """
SELECT "user", min(ts) AS session_start, max(ts) + 10000 AS session_end, count(*)::BIGINT AS clicks,
       arg_min_null(url, (ts, seq)) AS entry_url, arg_max_null(url, (ts, seq)) AS exit_url
FROM s GROUP BY "user", sid
"""
