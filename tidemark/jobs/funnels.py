"""Shop funnels and collector health built from the click log.

* ``session_checkout_funnel``: of the sessions entering on each URL, how many
  reached the basket and how many went on to check out, which shows which
  landing pages convert.
* ``basket_abandonment``: the sessions that put something in the basket but
  never checked out after it, and the page they left from.
* ``search_to_item_rate``: for each search query, how often an item page
  follows later in the session, which rates the search results.
* ``user_path_transitions``: how often visitors go from one page to another
  within a session, which maps how the shop is navigated.
* ``page_engagement_report``: per page, how often visits begin, end or consist
  of it alone, and how long visitors stay before their next click.
* ``visitor_retention``: of the visitors who first came in an hour, how many
  click in each later hour, which shows whether the site keeps them.
* ``click_late_rate_by_hour``: per arrival hour, how many clicks a
  2-second-delay event-time pipeline with 60 seconds of allowed lateness
  would have counted on time, as late refinements, or not at all, which
  shows when collectors lag.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.jobs.click_windows import _SESSIONS_SQL
from tidemark.functions.time import window_start
from tidemark.jobs.common import click_rows
from tidemark.jobs.lateness import _STATUS_CTE, _late_rows
from tidemark.operators.lateness import lateness_status
from tidemark.operators.windows import assign_sessions
from tidemark.plans.prefix import last_of, running


def session_checkout_funnel(spark: SparkSession, data_dir: str, basket: str = "/basket",
                            checkout: str = "/checkout", gap_ms: int = 10_000) -> DataFrame:
    """Per entry URL: sessions, sessions reaching the basket, and those checking out after it.

    Sessions are per user with a 10 s gap, in (timestamp, seq) order; the
    entry URL is the first click's (null kept).  A session converts when a
    checkout click comes after its first basket click.
    """
    c = click_rows(spark, data_dir, ["user", "url", "timestamp"], ["user", "timestamp"])
    tagged = assign_sessions(c, "user", "timestamp", "seq", gap_ms, keep=["url"], dedupe_on=["seq"])
    by = F.struct("timestamp", "seq")
    per_session = tagged.groupBy("user", "session_start").agg(
        F.min_by(F.struct(F.col("url").alias("u")), by)["u"].alias("entry_url"),
        F.min(F.when(F.col("url") == basket, by)).alias("first_basket"),
        F.max(F.when(F.col("url") == checkout, by)).alias("last_checkout"))
    converted = F.col("last_checkout") > F.col("first_basket")
    out = per_session.groupBy("entry_url").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count("first_basket").alias("reached_basket"),
        F.count(F.when(converted, 1)).alias("converted"))
    return out.withColumn("conversion_rate", F.col("converted") / F.col("sessions"))


SESSION_CHECKOUT_FUNNEL_SQL = _SESSIONS_SQL + """,
p AS (SELECT "user", sid, arg_min_null(url, (ts, seq)) AS entry_url,
             min(CASE WHEN url = '/basket' THEN {'t': ts, 's': seq} END) AS b, max(CASE WHEN url = '/checkout' THEN {'t': ts, 's': seq} END) AS k
      FROM s GROUP BY "user", sid)
SELECT entry_url, count(*)::BIGINT AS sessions, count(b)::BIGINT AS reached_basket,
       count(*) FILTER (k > b)::BIGINT AS converted, count(*) FILTER (k > b) / count(*) AS conversion_rate
FROM p GROUP BY entry_url
"""


def click_late_rate_by_hour(spark: SparkSession, data_dir: str, delay_ms: int = 2_000,
                            allowed_ms: int = 60_000) -> DataFrame:
    """Per arrival hour: clicks on time, as late refinements and too late, for 10 s windows."""
    rows = _late_rows(spark, data_dir, delay_ms, [])
    rows = rows.withColumn("status", lateness_status(F.col("wm_before"), F.col("window_end"), allowed_ms))
    hour = F.date_trunc("hour", "ingest_ts")
    return rows.groupBy(hour.alias("arrival_hour")).agg(
        F.count(F.lit(1)).alias("clicks"),
        F.count(F.when(F.col("status") == "on_time", 1)).alias("on_time"),
        F.count(F.when(F.col("status") == "refire", 1)).alias("refire"),
        F.count(F.when(F.col("status") == "late", 1)).alias("late"))


CLICK_LATE_RATE_BY_HOUR_SQL = "WITH " + _STATUS_CTE.format(shift=2001) + """
SELECT date_trunc('hour', ingest_ts) AS arrival_hour, count(*)::BIGINT AS clicks,
       count(*) FILTER (status = 'on_time')::BIGINT AS on_time, count(*) FILTER (status = 'refire')::BIGINT AS refire,
       count(*) FILTER (status = 'late')::BIGINT AS late
FROM s GROUP BY ALL
"""


def user_path_transitions(spark: SparkSession, data_dir: str, gap_ms: int = 10_000) -> DataFrame:
    """How often a click on one URL is followed, in the same session, by a click on another.

    Per user in ``(timestamp, seq)`` order, a click and the one before it are
    in the same session when at most ``gap_ms`` apart, so each such click
    gives one transition ``from_url -> to_url`` (null URLs kept).  The
    previous click comes from one pass of the chunked running plan; the
    transitions are then counted with a partial aggregate.  One row per pair:
    from_url, to_url, transitions, users (distinct users making it).
    """
    c = click_rows(spark, data_dir, ["user", "url", "timestamp"], ["user", "timestamp"]) \
        .withColumn("__chunk", F.floor(F.col("timestamp") / 1000).cast("bigint"))
    prev = F.struct(F.col("timestamp").alias("t"), F.col("url").alias("u"))
    rows = running(c, ["user"], ["timestamp", "seq"], "__chunk", [last_of("__prev", prev)],
                   inclusive=False, dedupe_on=["seq"])
    steps = rows.where(F.col("__prev").isNotNull() & (F.col("timestamp") - F.col("__prev.t") <= gap_ms)) \
        .select(F.col("__prev.u").alias("from_url"), F.col("url").alias("to_url"), "user")
    per_user = steps.groupBy("from_url", "to_url", "user").agg(F.count(F.lit(1)).alias("n"))
    return per_user.groupBy("from_url", "to_url").agg(
        F.sum("n").alias("transitions"), F.count(F.lit(1)).alias("users"))


USER_PATH_TRANSITIONS_SQL = """
WITH c AS (SELECT DISTINCT ON (seq) * FROM click_events WHERE "user" IS NOT NULL AND "timestamp" IS NOT NULL),
p AS (SELECT "user", url AS to_url, "timestamp" AS ts,
             lag(url) OVER w AS from_url, lag("timestamp") OVER w AS prev_ts
      FROM c WINDOW w AS (PARTITION BY "user" ORDER BY "timestamp", seq))
SELECT from_url, to_url, count(*)::BIGINT AS transitions, count(DISTINCT "user")::BIGINT AS users
FROM p WHERE prev_ts IS NOT NULL AND ts - prev_ts <= 10000 GROUP BY from_url, to_url
"""


def basket_abandonment(spark: SparkSession, data_dir: str, basket: str = "/basket",
                       checkout: str = "/checkout", gap_ms: int = 10_000) -> DataFrame:
    """Sessions that reached the basket but did not check out after it, with where they ended.

    Sessions are per user with a 10 s gap in (timestamp, seq) order.  One row
    per abandoned session: user, session_start, clicks, first_basket (time of
    its first basket click) and exit_url (its last click's URL, null kept).
    """
    c = click_rows(spark, data_dir, ["user", "url", "timestamp"], ["user", "timestamp"])
    tagged = assign_sessions(c, "user", "timestamp", "seq", gap_ms, keep=["url"], dedupe_on=["seq"])
    by = F.struct("timestamp", "seq")
    per_session = tagged.groupBy("user", "session_start").agg(
        F.count(F.lit(1)).alias("clicks"),
        F.min(F.when(F.col("url") == basket, by)).alias("first_basket"),
        F.max(F.when(F.col("url") == checkout, by)).alias("__last_checkout"),
        F.max_by(F.struct(F.col("url").alias("u")), by)["u"].alias("exit_url"))
    abandoned = F.col("first_basket").isNotNull() & (
        F.col("__last_checkout").isNull() | (F.col("__last_checkout") <= F.col("first_basket")))
    return per_session.where(abandoned).select(
        "user", "session_start", "clicks", F.col("first_basket.timestamp").alias("first_basket"), "exit_url")


BASKET_ABANDONMENT_SQL = _SESSIONS_SQL + """,
p AS (SELECT "user", sid, min(ts) AS session_start, count(*)::BIGINT AS clicks,
             min(CASE WHEN url = '/basket' THEN {'t': ts, 's': seq} END) AS b, max(CASE WHEN url = '/checkout' THEN {'t': ts, 's': seq} END) AS k,
             arg_max_null(url, (ts, seq)) AS exit_url
      FROM s GROUP BY "user", sid)
SELECT "user", session_start, clicks, b.t AS first_basket, exit_url FROM p
WHERE b IS NOT NULL AND (k IS NULL OR k <= b)
"""


def search_to_item_rate(spark: SparkSession, data_dir: str, gap_ms: int = 10_000) -> DataFrame:
    """Per search query: its searches, how many an item page follows in the same session, and their share.

    The query is the text between ``/search?q=`` and the next ``&``, as it was sent.  A session's
    last item page decides for all its searches, so no task needs a session's rows together.
    """
    c = click_rows(spark, data_dir, ["user", "url", "timestamp"], ["user", "timestamp"])
    tagged = assign_sessions(c, "user", "timestamp", "seq", gap_ms, keep=["url"], dedupe_on=["seq"])
    by = F.struct("timestamp", "seq")
    items = (tagged.where(F.col("url").startswith("/item?sku=")).groupBy("user", "session_start")
             .agg(F.max(by).alias("last_item")))
    searches = tagged.where(F.col("url").startswith("/search?q=")).select(
        "user", "session_start", by.alias("at"),
        F.substring_index(F.expr("substring(url, 11)"), "&", 1).alias("query"))
    out = searches.join(items, ["user", "session_start"], "left").groupBy("query").agg(
        F.count(F.lit(1)).alias("searches"), F.count(F.when(F.col("last_item") > F.col("at"), 1)).alias("followed"))
    return out.withColumn("rate", F.col("followed") / F.col("searches"))


SEARCH_TO_ITEM_RATE_SQL = _SESSIONS_SQL + """,
i AS (SELECT *, max(CASE WHEN starts_with(url, '/item?sku=') THEN {'t': ts, 's': seq} END)
                OVER (PARTITION BY "user", sid) AS item FROM s)
SELECT split_part(substr(url, 11), '&', 1) AS query, count(*)::BIGINT AS searches,
       count(*) FILTER (item > {'t': ts, 's': seq})::BIGINT AS followed,
       count(*) FILTER (item > {'t': ts, 's': seq}) / count(*) AS rate
FROM i WHERE starts_with(url, '/search?q=') GROUP BY 1
"""


def page_engagement_report(spark: SparkSession, data_dir: str, gap_ms: int = 10_000) -> DataFrame:
    """Per URL: views, visitors, session entries, exits, bounces and mean time to the next click.

    Sessions are per user with a 10 s gap in (timestamp, seq) order; clicks
    without a URL share one row.  Each click counts for its own URL and, if it
    goes on with a session, for the URL of the click before it, which thus was
    no exit.  The click before and whether it was an entry are running values.
    """
    c = click_rows(spark, data_dir, ["user", "url", "timestamp"], ["user", "timestamp"]) \
        .withColumn("__chunk", F.floor(F.col("timestamp") / 1000).cast("bigint"))
    prev = F.struct(F.col("timestamp").alias("t"), F.col("url").alias("u"))
    order = ["timestamp", "seq"]
    rows = running(c, ["user"], order, "__chunk", [last_of("__prev", prev)], inclusive=False, dedupe_on=["seq"])
    entry = F.col("__prev").isNull() | (F.col("timestamp") - F.col("__prev.t") > gap_ms)
    rows = running(rows.withColumn("__entry", entry.cast("bigint")), ["user"], order, "__chunk",
                   [last_of("__prev_entry", F.col("__entry"))], inclusive=False)

    def part(url, views, entries, followed, dwell, followed_entries):
        values = {"views": views, "entries": entries, "followed": followed, "dwell": dwell,
                  "followed_entries": followed_entries}
        return F.struct(url.alias("url"), *(F.lit(v).cast("bigint").alias(k) for k, v in values.items()))

    own = part(F.col("url"), 1, F.col("__entry"), 0, 0, 0)
    before = part(F.col("__prev.u"), 0, 0, 1, F.col("timestamp") - F.col("__prev.t"), F.col("__prev_entry"))
    parts = F.when(F.col("__entry") == 1, F.array(own)).otherwise(F.array(own, before))
    sums = ["views", "entries", "followed", "dwell", "followed_entries"]
    per_user = rows.select("user", F.inline(parts)).groupBy("url", "user").agg(*(F.sum(x).alias(x) for x in sums))
    per_url = per_user.groupBy("url").agg(F.count(F.lit(1)).alias("visitors"), *(F.sum(x).alias(x) for x in sums))
    return per_url.select(
        "url", "views", "visitors", "entries", (F.col("views") - F.col("followed")).alias("exits"),
        (F.col("entries") - F.col("followed_entries")).alias("bounces"),
        F.when(F.col("followed") > 0, F.col("dwell") / F.col("followed")).alias("avg_dwell_ms"))


PAGE_ENGAGEMENT_REPORT_SQL = _SESSIONS_SQL + """,
n AS (SELECT *, row_number() OVER w AS nth, lead(ts) OVER w AS next_ts
      FROM s WINDOW w AS (PARTITION BY "user", sid ORDER BY ts, seq))
SELECT url, count(*)::BIGINT AS views, count(DISTINCT "user")::BIGINT AS visitors,
       count(*) FILTER (nth = 1)::BIGINT AS entries, count(*) FILTER (next_ts IS NULL)::BIGINT AS exits,
       count(*) FILTER (nth = 1 AND next_ts IS NULL)::BIGINT AS bounces, avg(next_ts - ts) AS avg_dwell_ms
FROM n GROUP BY url
"""


def visitor_retention(spark: SparkSession, data_dir: str, hour_ms: int = 3_600_000) -> DataFrame:
    """Per hour of a user's first click and later hour, how many of those users click in it.

    Clicks are reduced to the hours of each user first, so neither copies nor a user with many
    clicks matter after that.
    """
    clicks = click_rows(spark, data_dir, ["user", "timestamp"], ["user", "timestamp"])
    hours = clicks.select("user", window_start("timestamp", hour_ms).alias("hour")).distinct()
    first = F.min("hour").over(Window.partitionBy("user"))
    active = (hours.withColumn("cohort_start", first)
              .groupBy("cohort_start", ((F.col("hour") - F.col("cohort_start")) / hour_ms).cast("bigint").alias("hours_later"))
              .agg(F.count(F.lit(1)).alias("active_users")))
    # All users of a cohort click in its first hour.
    users = F.max(F.when(F.col("hours_later") == 0, F.col("active_users"))).over(Window.partitionBy("cohort_start"))
    return active.select("cohort_start", "hours_later", users.alias("cohort_users"), "active_users",
                         (F.col("active_users") / users).alias("retention"))


VISITOR_RETENTION_SQL = """
WITH c AS (SELECT DISTINCT "user", "timestamp" - (("timestamp" % 3600000) + 3600000) % 3600000 AS h FROM click_events
           WHERE "user" IS NOT NULL AND "timestamp" IS NOT NULL),
f AS (SELECT "user", min(h) AS cohort_start FROM c GROUP BY "user"),
n AS (SELECT cohort_start, count(*)::BIGINT AS cohort_users FROM f GROUP BY cohort_start)
SELECT cohort_start, (h - cohort_start) // 3600000 AS hours_later, cohort_users, count(*)::BIGINT AS active_users,
       count(*) / cohort_users AS retention
FROM c JOIN f USING ("user") JOIN n USING (cohort_start) GROUP BY cohort_start, h, cohort_users
"""
