"""Water-level sensor analytics over topic records (``sensor_messages``).

A record is identified by ``(cluster, topic, kafka_partition, kafka_offset)``;
copies re-read after a restart count once.  Values ``id,ts,vc`` are parsed by
:func:`tidemark.functions.parse.parse_sensor_value`.  Record order is
``(kafka_ts, cluster, topic, kafka_partition, kafka_offset)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.parse import parse_sensor_value
from tidemark.functions.time import arrival_chunk
from tidemark.jobs.ingest import _SENSOR_FIELDS_CTE, SENSOR_ID, sensor_readings
from tidemark.operators.windows import assign_tumbling
from tidemark.plans.prefix import count_of, first_of, last_of, running, sum_of
from tidemark.session import configure, job_folder
from tidemark.sources.tables import read_sensor_messages

RECORD_ORDER = ["kafka_ts"] + SENSOR_ID
CHUNK_MS = 1_000


def rolling_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running sum of water level per sensor, one row per reading; ts stays the first reading's."""
    r = sensor_readings(spark, data_dir, distinct=False) \
        .withColumn("__chunk", arrival_chunk("kafka_ts", CHUNK_MS))
    out = running(r, ["id"], RECORD_ORDER, "__chunk",
                  [sum_of("vc_sum", F.col("vc").cast("bigint")), first_of("first_ts", F.col("ts"))],
                  dedupe_on=SENSOR_ID)
    return out.select(*SENSOR_ID, "id", F.col("first_ts").alias("ts"), "vc_sum")


ROLLING_SUM_SQL = "WITH " + _SENSOR_FIELDS_CTE + """
SELECT cluster, topic, kafka_partition, kafka_offset, id,
       first(ts) OVER w AS ts, sum(vc) OVER w::BIGINT AS vc_sum FROM r
WINDOW w AS (PARTITION BY id ORDER BY kafka_ts, cluster, topic, kafka_partition, kafka_offset
             ROWS UNBOUNDED PRECEDING)
"""


def sensor_level_windows(spark: SparkSession, data_dir: str, size_ms: int = 60_000) -> DataFrame:
    """Per sensor and one-minute window of reading time: count, min, max and mean level."""
    r = sensor_readings(spark, data_dir).select("id", "ts", "vc")
    w = assign_tumbling(r, "ts", size_ms)
    return w.groupBy("id", "window_start", "window_end").agg(
        F.count(F.lit(1)).alias("readings"), F.min("vc").alias("min_vc"),
        F.max("vc").alias("max_vc"), F.avg("vc").alias("avg_vc"))


SENSOR_LEVEL_WINDOWS_SQL = "WITH " + _SENSOR_FIELDS_CTE + """
SELECT id, ts - ((ts % 60000) + 60000) % 60000 AS window_start, ts - ((ts % 60000) + 60000) % 60000 + 60000
       AS window_end, count(*)::BIGINT AS readings, min(vc) AS min_vc, max(vc) AS max_vc, avg(vc) AS avg_vc
FROM r GROUP BY ALL
"""


def newest_per_sensor(readings: DataFrame) -> DataFrame:
    """Each sensor's newest reading (largest ts, ties to the later record) and its reading count.

    A grouped ``max_by`` over a struct, so partial aggregation keeps one
    candidate per sensor and map task; an older reading never wins.
    """
    rank = F.struct(F.col("ts"), *[F.col(c) for c in RECORD_ORDER])
    best = F.max_by(F.struct(F.col("ts"), F.col("vc")), rank)
    return readings.groupBy("id").agg(best.alias("b"), F.count(F.lit(1)).alias("readings")) \
        .select("id", F.col("b.ts").alias("ts"), F.col("b.vc").alias("vc"), "readings")


def sensor_latest_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sensor's newest accepted reading and its number of readings (see the streaming upsert)."""
    return newest_per_sensor(sensor_readings(spark, data_dir))


SENSOR_LATEST_UPSERT_SQL = "WITH " + _SENSOR_FIELDS_CTE + """
SELECT id, arg_max(ts, (ts, kafka_ts, cluster, topic, kafka_partition, kafka_offset)) AS ts,
       arg_max(vc, (ts, kafka_ts, cluster, topic, kafka_partition, kafka_offset)) AS vc, count(*)::BIGINT AS readings
FROM r GROUP BY id
"""


def sensor_level_alerts(spark: SparkSession, data_dir: str, history: int = 20, k: float = 3.0,
                        block: int = 10_000) -> DataFrame:
    """Readings whose level leaves the band of the sensor's previous readings.

    Per sensor in reading-time order ``(ts, record coordinates)``, the band of
    reading n is the mean of readings ``n - history .. n - 1`` plus or minus
    ``k`` population standard deviations; a reading with a full history
    outside the band is an alert.  Readings are numbered per sensor with the
    chunked running count, and the frame runs over blocks of ``block``
    numbers, each given the last ``history`` readings of the block before as
    context, so a sensor sending a large share of all readings is still spread
    over many tasks.
    """
    r = sensor_readings(spark, data_dir, distinct=False) \
        .withColumn("__chunk", F.floor(F.col("ts") / 1000).cast("bigint"))
    order = ["ts"] + SENSOR_ID
    numbered = running(r, ["id"], order, "__chunk", [count_of("__n", F.lit(1))],
                       dedupe_on=SENSOR_ID).drop("__chunk")
    blk = F.floor((F.col("__n") - 1) / block).cast("bigint")
    own = numbered.withColumn("__blk", blk).withColumn("__own", F.lit(True))
    context = numbered.where((F.col("__n") - 1) % block >= block - history) \
        .withColumn("__blk", blk + 1).withColumn("__own", F.lit(False))
    w = Window.partitionBy("id", "__blk").orderBy("__n").rangeBetween(-history, -1)
    scored = own.unionByName(context).select(
        "*", F.count(F.lit(1)).over(w).alias("__h"), F.avg("vc").over(w).alias("mean_before"),
        F.stddev_pop("vc").over(w).alias("std_before"))
    out = scored.where(F.col("__own") & (F.col("__h") == history)
                       & (F.abs(F.col("vc") - F.col("mean_before")) > F.lit(k) * F.col("std_before")))
    return out.select(*SENSOR_ID, "id", "ts", "vc", "mean_before", "std_before")


SENSOR_LEVEL_ALERTS_SQL = "WITH " + _SENSOR_FIELDS_CTE + """,
s AS (SELECT *, count(*) OVER w AS h, avg(vc) OVER w AS mean_before, stddev_pop(vc) OVER w AS std_before FROM r
      WINDOW w AS (PARTITION BY id ORDER BY ts, cluster, topic, kafka_partition, kafka_offset
                   ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING))
SELECT cluster, topic, kafka_partition, kafka_offset, id, ts, vc, mean_before, std_before FROM s
WHERE h = 20 AND abs(vc - mean_before) > 3 * std_before
"""


def sensor_gap_report(spark: SparkSession, data_dir: str, max_gap_ms: int = 60_000) -> DataFrame:
    """Silences: per sensor, each gap of more than ``max_gap_ms`` between consecutive readings.

    Readings are taken per sensor in reading-time order ``(ts, record
    coordinates)``; the previous reading's time is a running value of the
    chunked plan, so a busy sensor is still spread over many tasks.  One row
    per gap: id, gap_start (time of the reading before it), gap_end (time of
    the reading after it) and gap_ms.
    """
    r = sensor_readings(spark, data_dir, distinct=False) \
        .withColumn("__chunk", F.floor(F.col("ts") / 1000).cast("bigint"))
    order = ["ts"] + SENSOR_ID
    prev = running(r, ["id"], order, "__chunk", [last_of("gap_start", F.col("ts"))],
                   inclusive=False, dedupe_on=SENSOR_ID)
    gaps = prev.withColumn("gap_ms", F.col("ts") - F.col("gap_start")).where(F.col("gap_ms") > max_gap_ms)
    return gaps.select("id", "gap_start", F.col("ts").alias("gap_end"), "gap_ms")


SENSOR_GAP_REPORT_SQL = "WITH " + _SENSOR_FIELDS_CTE + """,
g AS (SELECT id, lag(ts) OVER (PARTITION BY id ORDER BY ts, cluster, topic, kafka_partition, kafka_offset)
             AS gap_start, ts AS gap_end FROM r)
SELECT id, gap_start, gap_end, gap_end - gap_start AS gap_ms FROM g WHERE gap_end - gap_start > 60000
"""


def topic_delivery_audit(spark: SparkSession, data_dir: str, replay_dir: str | None = None) -> DataFrame:
    """Per topic partition: records, redeliveries, missing offsets and records that don't parse.

    Shows lost or damaged data.  Each unbroken range of missing offsets is
    written to ``replay_dir`` (a new folder; by default in a job folder) as cluster, topic,
    kafka_partition, from_offset and to_offset, so that it can be read again.
    """
    messages = read_sensor_messages(configure(spark), data_dir)
    rejected = parse_sensor_value("value").isNull().cast("bigint")
    records = messages.groupBy(*SENSOR_ID).agg(
        F.count(F.lit(1)).alias("copies"), F.max(rejected).alias("rejected"), F.max("kafka_ts").alias("kafka_ts"))

    *partition, offset = SENSOR_ID
    chunks = messages.select(*SENSOR_ID, F.floor(F.col(offset) / 100_000).cast("bigint").alias("__chunk"))
    before = running(chunks, partition, [offset], "__chunk", [last_of("before", F.col(offset))],
                     inclusive=False, dedupe_on=SENSOR_ID)
    missing = before.where(F.col(offset) - F.col("before") > 1).select(
        *partition, (F.col("before") + 1).alias("from_offset"), (F.col(offset) - 1).alias("to_offset"))
    missing.write.parquet(replay_dir or job_folder(spark, "missing_offsets"))

    return records.groupBy(*partition).agg(
        F.count(F.lit(1)).alias("records"), (F.sum("copies") - F.count(F.lit(1))).alias("redelivered"),
        F.min(offset).alias("first_offset"), F.max(offset).alias("last_offset"),
        (F.max(offset) - F.min(offset) + 1 - F.count(F.lit(1))).alias("missing"),
        F.sum("rejected").alias("rejected"), F.max("kafka_ts").alias("last_kafka_ts"))


TOPIC_DELIVERY_AUDIT_SQL = "WITH " + _SENSOR_FIELDS_CTE + """,
d AS (SELECT cluster, topic, kafka_partition, count(*) AS n, count(DISTINCT kafka_offset) AS records,
             min(kafka_offset) AS low, max(kafka_offset) AS high, max(kafka_ts) AS last
      FROM sensor_messages GROUP BY ALL),
a AS (SELECT cluster, topic, kafka_partition, count(*) AS accepted FROM r GROUP BY ALL)
SELECT d.cluster, d.topic, d.kafka_partition, records::BIGINT AS records, (n - records)::BIGINT AS redelivered,
       low AS first_offset, high AS last_offset, (high - low + 1 - records)::BIGINT AS missing,
       (records - coalesce(accepted, 0))::BIGINT AS rejected, last AS last_kafka_ts
FROM d LEFT JOIN a USING (cluster, topic, kafka_partition)
"""
