"""Ingestion: raw click lines and topic records to typed rows, with rejects.

Parsing is a pure Column expression (:mod:`tidemark.functions.parse`).  The
ingest jobs route accepted and rejected rows in one pass over the input into
two tables under an output folder, and return the accepted table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.parse import parse_click_line, parse_sensor_value
from tidemark.plans.dedupe import distinct_records
from tidemark.session import configure, job_folder
from tidemark.sinks.files import read_route, write_routed
from tidemark.sources import tables

SENSOR_ID = ["cluster", "topic", "kafka_partition", "kafka_offset"]


def parsed_click_lines(df: DataFrame) -> DataFrame:
    """Distinct click lines with a ``click`` struct (null when the line does not parse)."""
    lines = distinct_records(df, ["seq"], ["ingest_ts", "line"])
    return lines.withColumn("click", parse_click_line("line"))


def accepted_click_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks parsed from ``click_lines``: seq, ingest_ts, user, url, timestamp."""
    p = parsed_click_lines(tables.read_click_lines(configure(spark), data_dir))
    return p.where(F.col("click").isNotNull()).select(
        "seq", "ingest_ts", "click.user", "click.url", "click.timestamp")


def ingest_click_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse click lines into a clicks table and quarantine the rest in a rejects table.

    Both tables are written in one pass, as routes ``clicks`` and ``rejects``
    of one folder; rejects keep seq and the raw line.  Returns the clicks table.
    """
    spark = configure(spark)
    out = out_dir or job_folder(spark, "ingest_click_lines")
    p = parsed_click_lines(tables.read_click_lines(spark, data_dir))
    routed = p.select(
        F.when(F.col("click").isNull(), "rejects").otherwise("clicks").alias("route"),
        "seq", "ingest_ts", "click.user", "click.url", "click.timestamp",
        F.when(F.col("click").isNull(), F.col("line")).alias("line"))
    write_routed(routed, "route", out)
    return read_route(spark, out, routed.schema, "route", "clicks").drop("line")


def click_line_rejects(spark: SparkSession, out_dir: str) -> DataFrame:
    """The rejects table written by :func:`ingest_click_lines`: seq and raw line."""
    from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType
    schema = StructType([StructField("seq", LongType()), StructField("ingest_ts", TimestampType()),
                         StructField("user", StringType()), StructField("url", StringType()),
                         StructField("timestamp", LongType()), StructField("line", StringType()),
                         StructField("route", StringType())])
    return read_route(spark, out_dir, schema, "route", "rejects").select("seq", "line")


INGEST_CLICK_LINES_SQL = r"""
WITH l AS (SELECT DISTINCT ON (seq) * FROM click_lines),
f AS (SELECT seq, ingest_ts,
             CASE WHEN contains(line, ',') THEN string_split(line, ',') ELSE string_split(line, ' ') END AS a
      FROM l),
t AS (SELECT seq, ingest_ts,
             regexp_replace(a[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS u,
             regexp_replace(a[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS r,
             regexp_replace(a[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS s FROM f WHERE len(a) >= 3)
SELECT seq, ingest_ts, u AS "user", r AS url, TRY_CAST(s AS BIGINT) AS "timestamp"
FROM t WHERE regexp_full_match(s, '[+-]?[0-9]+') AND TRY_CAST(s AS BIGINT) IS NOT NULL
"""


def parsed_sensor_messages(df: DataFrame, distinct: bool = True) -> DataFrame:
    """Topic records with a ``reading`` struct (null when the value does not parse).

    With ``distinct`` copies of a record are dropped here; without it they are
    left for a later shuffle to drop (the running plan's ``dedupe_on``).
    """
    recs = df.select(*SENSOR_ID, "kafka_ts", "value")
    if distinct:
        recs = distinct_records(recs, SENSOR_ID)
    return recs.withColumn("reading", parse_sensor_value("value"))


def sensor_readings(spark: SparkSession, data_dir: str, distinct: bool = True) -> DataFrame:
    """Accepted readings: the four record coordinates, kafka_ts, id, ts, vc."""
    p = parsed_sensor_messages(tables.read_sensor_messages(configure(spark), data_dir), distinct)
    return p.where(F.col("reading").isNotNull()).select(
        *SENSOR_ID, "kafka_ts", "reading.id", "reading.ts", "reading.vc")


def parse_sensor_messages(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse topic records into readings; rejected records go to a rejects table.

    One pass writes routes ``readings`` and ``rejects`` (coordinates and raw
    value).  Returns the readings: coordinates, id, ts, vc.
    """
    spark = configure(spark)
    out = out_dir or job_folder(spark, "parse_sensor_messages")
    p = parsed_sensor_messages(tables.read_sensor_messages(spark, data_dir))
    routed = p.select(
        F.when(F.col("reading").isNull(), "rejects").otherwise("readings").alias("route"),
        *SENSOR_ID, "reading.id", "reading.ts", "reading.vc",
        F.when(F.col("reading").isNull(), F.col("value")).alias("value"))
    write_routed(routed, "route", out)
    return read_route(spark, out, routed.schema, "route", "readings").drop("value")


_SENSOR_FIELDS_CTE = """
m AS (SELECT DISTINCT ON (cluster, topic, kafka_partition, kafka_offset) * FROM sensor_messages),
f AS (SELECT *, string_split(value, ',') AS a FROM m WHERE value IS NOT NULL),
r AS (SELECT cluster, topic, kafka_partition, kafka_offset, kafka_ts, a[1] AS id,
             TRY_CAST(a[2] AS BIGINT) AS ts, TRY_CAST(a[3] AS INTEGER) AS vc FROM f
      WHERE len(a) >= 3 AND regexp_full_match(a[2], '[+-]?[0-9]+') AND regexp_full_match(a[3], '[+-]?[0-9]+')
        AND TRY_CAST(a[2] AS BIGINT) IS NOT NULL AND TRY_CAST(a[3] AS INTEGER) IS NOT NULL)
"""

PARSE_SENSOR_MESSAGES_SQL = f"""
WITH {_SENSOR_FIELDS_CTE}
SELECT cluster, topic, kafka_partition, kafka_offset, id, ts, vc FROM r
"""


CLICK_STREAM_TOP_URLS_SQL = f"""
WITH a AS ({INGEST_CLICK_LINES_SQL}),
k AS (SELECT url, "timestamp" - (("timestamp" % 5000) + 5000) % 5000 - r * 5000 AS window_start
      FROM a, range(2) t(r)),
v AS (SELECT window_start, window_start + 10000 AS window_end, url, count(*)::BIGINT AS views FROM k GROUP BY ALL)
SELECT window_start, window_end, url, views, rnk::INTEGER AS rnk FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY views DESC, url) AS rnk FROM v)
WHERE rnk <= 2
"""
