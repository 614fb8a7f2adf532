"""Configured and SQL-defined jobs: SQL over a click stream, a named SQL script
over the sensor topic, a configured topic-to-table stream, and one stream
per topic and cluster.

Job settings come from ``tidemark/conf/sensor_jobs.json``; named SQL scripts
from ``tidemark/sql/*.sql``.
"""

from __future__ import annotations

import json
import logging
import os
import re
from string import Template

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.parse import parse_sensor_value
from tidemark.session import configure, job_folder
from tidemark.sources.tables import stream_table
from tidemark.sources.topics import COORDINATES, configured_topic, recorded_topic, recorded_topic_stream
from tidemark.sinks.catalog import OWN, release_name
from tidemark.streaming.runner import drain, has_data, overwrite_partitions, start

log = logging.getLogger("tidemark.jobs.sql")

_HERE = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
CONFIG_PATH = os.path.join(_HERE, "conf", "sensor_jobs.json")
SQL_DIR = os.path.join(_HERE, "sql")


def job_config(name: str, path: str = CONFIG_PATH) -> dict:
    with open(path, encoding="utf-8") as f:
        return json.load(f)[name]


def script_statements(script_path: str, job: str, settings: dict) -> list[str]:
    """The statements of the named job in a SQL script file, with settings filled in."""
    with open(script_path, encoding="utf-8") as f:
        text = f.read()
    parts = re.split(r"^-- job: *(\S+) *$", text, flags=re.M)
    jobs = {parts[i]: parts[i + 1] for i in range(1, len(parts) - 1, 2)}
    body = Template(jobs[job]).substitute(settings)
    body = "\n".join(line for line in body.splitlines() if not line.lstrip().startswith("--"))
    return [s.strip() for s in re.split(r";\s*$", body, flags=re.M) if s.strip()]


def sql_over_stream(spark: SparkSession, data_dir: str, state_dir: str | None = None,
                    view: str = "click_stream") -> DataFrame:
    """``select url, user`` over the click stream registered as a named view; the result is a stream.

    The stream's rows are written to a Parquet table as they arrive; the table
    is returned.
    """
    spark = configure(spark)
    folder = state_dir or job_folder(spark, "sql_over_stream")
    stream = (stream_table(spark, data_dir, "click_events")
              .dropDuplicates(["seq"]))
    stream.createOrReplaceTempView(view)
    result = spark.sql(f"SELECT url, `user` FROM {view}")
    writer = result.writeStream.format("parquet").option("path", f"{folder}/result")
    drain(start(writer, f"{folder}/checkpoint"))
    return spark.read.schema(result.schema).parquet(f"{folder}/result")


SQL_OVER_STREAM_SQL = 'SELECT url, "user" FROM (SELECT DISTINCT ON (seq) * FROM click_events)'


def sensor_sql_insert(spark: SparkSession, data_dir: str, job: str = "sensor_sql_insert") -> DataFrame:
    """Run a named SQL job: a CSV source table over the sensor topic, a sink table, and an insert.

    The recorded topic is registered as ``sensor_topic``; the script declares
    ``s1`` (CSV fields of the configured cluster and topic, exactly three,
    quotes removed from wholly quoted fields) and the sink ``s2``, then
    inserts every accepted record.  The number of skipped records is logged.
    """
    spark = configure(spark)
    conf = job_config(job)
    settings = dict(conf["settings"])
    settings["sink_location"] = job_folder(spark, job)
    recorded_topic(spark, data_dir).createOrReplaceTempView("sensor_topic")
    release_name(spark, settings["sink"])
    for stmt in script_statements(os.path.join(SQL_DIR, conf["script"]), job, settings):
        spark.sql(stmt)
    sink = spark.table(settings["sink"])
    considered = spark.table("sensor_topic").where(
        (F.col("cluster") == settings["cluster"]) & (F.col("topic") == settings["topic"])).count()
    log.info("%s: %d records skipped", job, considered - sink.count())
    return sink


SENSOR_SQL_INSERT_SQL = """
WITH m AS (SELECT DISTINCT ON (cluster, topic, kafka_partition, kafka_offset) * FROM sensor_messages
           WHERE cluster = 'primary' AND topic = 'sensor.readings' AND value IS NOT NULL),
f AS (SELECT kafka_partition, kafka_offset, string_split(value, ',') AS a FROM m),
u AS (SELECT kafka_partition, kafka_offset, len(a) AS n,
             regexp_replace(a[1], '^"(.*)"$', '\\1') AS id, regexp_replace(a[2], '^"(.*)"$', '\\1') AS t,
             regexp_replace(a[3], '^"(.*)"$', '\\1') AS v FROM f)
SELECT kafka_partition, kafka_offset, id, TRY_CAST(t AS BIGINT) AS ts, TRY_CAST(v AS INTEGER) AS vc FROM u
WHERE n = 3 AND regexp_full_match(t, '[+-]?[0-9]+') AND regexp_full_match(v, '[+-]?[0-9]+')
  AND TRY_CAST(t AS BIGINT) IS NOT NULL AND TRY_CAST(v AS INTEGER) IS NOT NULL
"""


def sensor_topic_to_table(spark: SparkSession, data_dir: str, state_dir: str | None = None,
                          job: str = "sensor_topic_to_table") -> DataFrame:
    """Configured stream: topic records to parsed readings appended to the SQL table ``sensor``.

    Topic, group and table names come from the job configuration.  Each
    micro-batch parses its records; readings go to the table and rejects
    (coordinates and raw value) to the rejects table, both keyed by batch id
    so a replayed batch is not written twice.  Values travel as data; no SQL
    text is built from them.  Returns ``kafka_partition, kafka_offset, id, ts, vc``.
    """
    spark = configure(spark)
    conf = job_config(job)
    src, sink = conf["source"], conf["sink"]
    folder = state_dir or job_folder(spark, job)
    stream = recorded_topic_stream(spark, data_dir, src["cluster"], src["topic"])
    parsed = stream.select(*COORDINATES, "value", parse_sensor_value("value").alias("r"))
    table_path = f"{folder}/{sink['table']}"
    rejects_path = f"{folder}/{sink['rejects_table']}"

    def each(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            bid = F.lit(batch_id).cast("bigint").alias("batch_id")
            ok = batch.where(F.col("r").isNotNull()).select(
                "r.id", "r.ts", "r.vc", "kafka_partition", "kafka_offset", bid)
            bad = batch.where(F.col("r").isNull()).select(*COORDINATES, "value", bid)
            overwrite_partitions(ok, table_path, ["batch_id"])
            overwrite_partitions(bad, rejects_path, ["batch_id"])
        finally:
            batch.unpersist()

    drain(start(parsed.writeStream.foreachBatch(each), f"{folder}/checkpoint"))
    table = f"{sink.get('database', 'default')}.{sink['table']}"
    release_name(spark, table)
    spark.sql(f"CREATE TABLE {table} (id STRING, ts BIGINT, vc INT, kafka_partition INT, "
              f"kafka_offset BIGINT, batch_id BIGINT) USING parquet PARTITIONED BY (batch_id) "
              f"LOCATION '{table_path}' {OWN}")
    if has_data(table_path):
        spark.sql(f"MSCK REPAIR TABLE {table}")
    return spark.table(table).select("kafka_partition", "kafka_offset", "id", "ts", "vc")


SENSOR_TOPIC_TO_TABLE_SQL = """
WITH m AS (SELECT DISTINCT ON (cluster, topic, kafka_partition, kafka_offset) * FROM sensor_messages
           WHERE cluster = 'primary' AND topic = 'sensor.readings' AND value IS NOT NULL),
f AS (SELECT kafka_partition, kafka_offset, string_split(value, ',') AS a FROM m)
SELECT kafka_partition, kafka_offset, a[1] AS id, TRY_CAST(a[2] AS BIGINT) AS ts, TRY_CAST(a[3] AS INTEGER) AS vc
FROM f WHERE len(a) >= 3 AND regexp_full_match(a[2], '[+-]?[0-9]+') AND regexp_full_match(a[3], '[+-]?[0-9]+')
  AND TRY_CAST(a[2] AS BIGINT) IS NOT NULL AND TRY_CAST(a[3] AS INTEGER) IS NOT NULL
"""


def multi_topic_streams(spark: SparkSession, data_dir: str | None, state_dir: str | None = None,
                        job: str = "multi_topic_streams") -> DataFrame:
    """One stream per configured (cluster alias, topic) reader, each to its own table.

    Brokers, topic, group and starting offset come from the configuration.  With a
    ``data_dir`` its recorded topic log is replayed from the start instead.
    Returns both tables' records: cluster, topic, kafka_partition, kafka_offset, value.
    """
    spark = configure(spark)
    conf = job_config(job)
    folder = state_dir or job_folder(spark, job)
    queries, paths = [], []
    for reader in conf["readers"]:
        name = f"{reader['alias']}__{reader['topic']}"
        stream = configured_topic(spark, reader, conf["clusters"], data_dir).select(*COORDINATES, "value")
        path = f"{folder}/{name}"
        writer = stream.writeStream.format("parquet").option("path", path)
        queries.append(start(writer, f"{folder}/checkpoint_{name}"))
        paths.append(path)
    for q in queries:
        drain(q)
    schema = "cluster string, topic string, kafka_partition int, kafka_offset bigint, value string"
    out = None
    for p in paths:
        part = spark.read.schema(schema).parquet(p) if has_data(p) else spark.createDataFrame([], schema)
        out = part if out is None else out.unionByName(part)
    return out


MULTI_TOPIC_STREAMS_SQL = """
SELECT DISTINCT ON (cluster, topic, kafka_partition, kafka_offset) cluster, topic, kafka_partition, kafka_offset, value
FROM sensor_messages
WHERE (cluster = 'primary' AND topic = 'sensor.readings') OR (cluster = 'secondary' AND topic = 'sensor.readings.b')
"""
