"""Topic sources: live brokers through Spark's Kafka source, or a recorded topic log.

A recorded topic log is a table of records with their coordinates
``(cluster, topic, kafka_partition, kafka_offset)``, ``kafka_ts`` (append
time), ``msg_key`` and ``value``; a record re-read after a restart appears
again with the same coordinates and counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.tables import read_sensor_messages, stream_table

COORDINATES = ["cluster", "topic", "kafka_partition", "kafka_offset"]


def kafka_stream(spark: SparkSession, options: dict[str, str], alias: str) -> DataFrame:
    """Message values of a topic on a live cluster as text, with their coordinates.

    ``options`` are those of :func:`kafka_options`.  ``startingOffsets`` applies only to a query
    without a checkpoint; a restarted query resumes from the offsets in its checkpoint.  Needs
    Spark's Kafka connector on the classpath.
    """
    raw = spark.readStream.format("kafka").options(**options).load()
    return raw.select(F.lit(alias).alias("cluster"), "topic",
                      F.col("partition").alias("kafka_partition"), F.col("offset").alias("kafka_offset"),
                      F.col("timestamp").alias("kafka_ts"), F.col("key").cast("string").alias("msg_key"),
                      F.col("value").cast("string").alias("value"))


def kafka_options(reader: dict, clusters: dict) -> dict[str, str]:
    """The options of Spark's Kafka source for a configured reader.

    ``reader`` names a cluster ``alias``, a ``topic``, a consumer ``group`` and, if it isn't the
    latest, where to start without a checkpoint (``starting_offsets``); ``clusters`` has the
    brokers of each alias.
    """
    return {"kafka.bootstrap.servers": clusters[reader["alias"]]["bootstrap"], "subscribe": reader["topic"],
            "kafka.group.id": reader["group"], "startingOffsets": reader.get("starting_offsets", "latest")}


def configured_topic(spark: SparkSession, reader: dict, clusters: dict, data_dir: str | None) -> DataFrame:
    """A configured reader as a stream: of the recorded log in ``data_dir``, from its start, or of live brokers."""
    if data_dir is not None:
        return recorded_topic_stream(spark, data_dir, reader["alias"], reader["topic"])
    return kafka_stream(spark, kafka_options(reader, clusters), reader["alias"])


def recorded_topic(spark: SparkSession, data_dir: str, cluster: str | None = None,
                   topic: str | None = None) -> DataFrame:
    """Distinct records of a recorded topic log (batch), optionally one cluster and topic."""
    df = read_sensor_messages(spark, data_dir)
    if cluster is not None:
        df = df.where(F.col("cluster") == cluster)
    if topic is not None:
        df = df.where(F.col("topic") == topic)
    return df.dropDuplicates(COORDINATES)


def recorded_topic_stream(spark: SparkSession, data_dir: str, cluster: str | None = None,
                          topic: str | None = None) -> DataFrame:
    """A recorded topic log replayed as a stream; copies dropped, however late they come."""
    df = stream_table(spark, data_dir, "sensor_messages")
    if cluster is not None:
        df = df.where(F.col("cluster") == cluster)
    if topic is not None:
        df = df.where(F.col("topic") == topic)
    return df.dropDuplicates(COORDINATES)
