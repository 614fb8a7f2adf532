"""Per-click transformations: projection, filters, rule-based flat maps, routing,
merging two streams, and SQL over a registered click table.

All of these are narrow: apart from dropping copies of a click (a shuffle on
``seq``, which is evenly spread), Spark runs them in one stage with the
filters pushed into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.jobs.common import clicks
from tidemark.jobs.ingest import INGEST_CLICK_LINES_SQL, accepted_click_lines
from tidemark.operators import basic
from tidemark.plans.dedupe import distinct_records
from tidemark.session import configure, job_folder
from tidemark.sinks.catalog import OWN, release_name
from tidemark.sinks.files import write_routed
from tidemark.sources import tables

_CLICK_COLS = ["seq", "user", "url", "timestamp"]
_DISTINCT = "(SELECT DISTINCT ON (seq) * FROM click_events)"


def project_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each click as its user paired with the count 1."""
    return clicks(spark, data_dir, ["user"]).select("seq", "user", F.lit(1).cast("bigint").alias("one"))


PROJECT_CLICKS_SQL = f'SELECT seq, "user", 1::BIGINT AS one FROM {_DISTINCT}'


def filter_user(spark: SparkSession, data_dir: str, user: str = "crawler_01") -> DataFrame:
    """The clicks of one user (exact comparison)."""
    df = tables.read_clicks(configure(spark), data_dir).where(F.col("user") == user)
    return distinct_records(df, ["seq"], _CLICK_COLS).select(*_CLICK_COLS)


FILTER_USER_SQL = f"""SELECT seq, "user", url, "timestamp" FROM {_DISTINCT} WHERE "user" = 'crawler_01'"""


def filter_url_keyword(spark: SparkSession, data_dir: str, keyword: str = "search") -> DataFrame:
    """The clicks whose URL contains ``keyword`` (case-sensitive substring)."""
    df = tables.read_clicks(configure(spark), data_dir).where(F.col("url").contains(keyword))
    return distinct_records(df, ["seq"], _CLICK_COLS).select(*_CLICK_COLS)


FILTER_URL_KEYWORD_SQL = f"""SELECT seq, "user", url, "timestamp" FROM {_DISTINCT} WHERE contains(url, 'search')"""


def flat_map_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """crawler_01 emits its user; ana_q emits its user then its url; others emit nothing."""
    df = clicks(spark, data_dir, ["user", "url"])
    u = F.col("user")
    return basic.emit_by_rules(df, [(u == "crawler_01", [u]), (u == "ana_q", [u, F.col("url")])],
                               ["seq"], "pos", "value")


FLAT_MAP_RULES_SQL = f"""
SELECT seq, 0::INTEGER AS pos, "user" AS value FROM {_DISTINCT} WHERE "user" IN ('crawler_01', 'ana_q')
UNION ALL SELECT seq, 1::INTEGER, url FROM {_DISTINCT} WHERE "user" = 'ana_q'
"""


def repeat_by_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each click's user once (crawler_01), twice (ana_q) or not at all."""
    df = clicks(spark, data_dir, ["user"])
    u = F.col("user")
    out = basic.repeat_by_rules(df, [(u == "crawler_01", 1), (u == "ana_q", 2)], ["seq", "user"])
    return out.select("seq", "copy_no", "user")


REPEAT_BY_RULE_SQL = f"""
SELECT seq, 1::INTEGER AS copy_no, "user" FROM {_DISTINCT} WHERE "user" IN ('crawler_01', 'ana_q')
UNION ALL SELECT seq, 2::INTEGER, "user" FROM {_DISTINCT} WHERE "user" = 'ana_q'
"""


def split_by_filter(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Three branches by independent predicates on the user, each written to its own output.

    The branches are written in one pass as sub-folders of one folder; the
    result is every branch read back, tagged with its name.
    """
    spark = configure(spark)
    df = clicks(spark, data_dir, ["user", "url", "timestamp"]).select(*_CLICK_COLS)
    u = F.col("user")
    tagged = basic.branches_of(df, {
        "crawler": u == "crawler_01",
        "ana": u == "ana_q",
        "other": u.isNotNull() & (u != "crawler_01") & (u != "ana_q"),
    })
    out = out_dir or job_folder(spark, "split_by_filter")
    write_routed(tagged, "branch", out)
    return spark.read.schema(tagged.schema).parquet(out).select("branch", *_CLICK_COLS)


SPLIT_BY_FILTER_SQL = f"""
SELECT 'crawler' AS branch, seq, "user", url, "timestamp" FROM {_DISTINCT} WHERE "user" = 'crawler_01'
UNION ALL SELECT 'ana', seq, "user", url, "timestamp" FROM {_DISTINCT} WHERE "user" = 'ana_q'
UNION ALL SELECT 'other', seq, "user", url, "timestamp" FROM {_DISTINCT}
          WHERE "user" IS NOT NULL AND "user" NOT IN ('crawler_01', 'ana_q')
"""


def split_by_tag(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Route each click to its first matching side output, else the main output.

    ``crawler`` keeps user, url and timestamp; ``ana`` keeps user and url;
    ``main`` keeps the whole click.  All routes are written in one pass.
    """
    spark = configure(spark)
    df = clicks(spark, data_dir, ["user", "url", "timestamp"]).select(*_CLICK_COLS)
    u = F.col("user")
    routed = basic.route_first_match(df, [
        ("crawler", u == "crawler_01", ["seq", "user", "url", "timestamp"]),
        ("ana", u == "ana_q", ["seq", "user", "url"]),
    ], "main")
    out = out_dir or job_folder(spark, "split_by_tag")
    write_routed(routed, "route", out)
    return spark.read.schema(routed.schema).parquet(out).select("route", *_CLICK_COLS)


SPLIT_BY_TAG_SQL = f"""
SELECT CASE WHEN "user" = 'crawler_01' THEN 'crawler' WHEN "user" = 'ana_q' THEN 'ana' ELSE 'main' END AS route,
       seq, "user", url, CASE WHEN "user" = 'ana_q' THEN NULL ELSE "timestamp" END AS "timestamp"
FROM {_DISTINCT}
"""


def connect_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks and login attempts mapped to one shape and merged."""
    spark = configure(spark)
    c = clicks(spark, data_dir, ["user", "url", "timestamp"]).select(
        F.lit("click").alias("source"), "seq", F.col("user").alias("actor"),
        F.col("url").alias("action"), "timestamp")
    logins = distinct_records(tables.read_logins(spark, data_dir), ["seq"],
                              ["user_id", "event_type", "timestamp"])
    lg = logins.select(F.lit("login").alias("source"), "seq", F.col("user_id").alias("actor"),
                       F.col("event_type").alias("action"), "timestamp")
    return c.unionByName(lg)


CONNECT_MAP_SQL = f"""
SELECT 'click' AS source, seq, "user" AS actor, url AS action, "timestamp" FROM {_DISTINCT}
UNION ALL
SELECT 'login', seq, user_id, event_type, "timestamp" FROM (SELECT DISTINCT ON (seq) * FROM login_events)
"""


def union_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Structured clicks and clicks parsed from text lines, merged with duplicates kept."""
    ev = clicks(spark, data_dir, ["user", "url", "timestamp"]).select(
        F.lit("events").alias("source"), *_CLICK_COLS)
    ln = accepted_click_lines(spark, data_dir).select(F.lit("lines").alias("source"), *_CLICK_COLS)
    return ev.unionByName(ln)


UNION_STREAMS_SQL = f"""
SELECT 'events' AS source, seq, "user", url, "timestamp" FROM {_DISTINCT}
UNION ALL SELECT 'lines', seq, "user", url, "timestamp" FROM ({INGEST_CLICK_LINES_SQL})
"""


def table_insert(spark: SparkSession, data_dir: str, source_table: str = "clicks_source",
                 target_table: str = "default.click_urls") -> DataFrame:
    """Select user and url from a named click table and insert them into another named table.

    The clicks are registered under ``source_table``; ``target_table`` is a
    Parquet table created in a new folder of the shared checkpoint area.  The
    target's content after the insert is returned.
    """
    spark = configure(spark)
    clicks(spark, data_dir, ["user", "url"]).createOrReplaceTempView(source_table)
    location = job_folder(spark, target_table.split(".")[-1])
    release_name(spark, target_table)
    spark.sql(f"CREATE TABLE {target_table} (`user` STRING, url STRING) USING parquet "
              f"LOCATION '{location}' {OWN}")
    spark.sql(f"INSERT INTO {target_table} SELECT `user`, url FROM {source_table}")
    return spark.table(target_table)


TABLE_INSERT_SQL = f'SELECT "user", url FROM {_DISTINCT}'
