"""Readers for the click-stream tables, batch and streaming.

Every reader passes an explicit schema: nothing is inferred from data, and the
same schema serves ``spark.read`` and ``spark.readStream``.  Each table lives in
``<data_dir>/<name>.parquet``, a single file or a folder of files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (IntegerType, LongType, StringType, StructField,
                               StructType, TimestampType)

CLICK_EVENTS = StructType([
    StructField("seq", LongType()),
    StructField("ingest_ts", TimestampType()),
    StructField("user", StringType()),
    StructField("url", StringType()),
    StructField("timestamp", LongType()),
])

CLICK_LINES = StructType([
    StructField("seq", LongType()),
    StructField("ingest_ts", TimestampType()),
    StructField("line", StringType()),
])

SENSOR_MESSAGES = StructType([
    StructField("topic", StringType()),
    StructField("kafka_partition", IntegerType()),
    StructField("kafka_offset", LongType()),
    StructField("kafka_ts", TimestampType()),
    StructField("msg_key", StringType()),
    StructField("value", StringType()),
    StructField("cluster", StringType()),
])

LOGIN_EVENTS = StructType([
    StructField("seq", LongType()),
    StructField("user_id", StringType()),
    StructField("ip_address", StringType()),
    StructField("event_type", StringType()),
    StructField("timestamp", LongType()),
])

WORD_LINES = StructType([
    StructField("line_id", LongType()),
    StructField("value", StringType()),
])

KEYED_MARKS = StructType([
    StructField("seq", LongType()),
    StructField("origin", StringType()),
    StructField("key", StringType()),
    StructField("timestamp", LongType()),
])

SCHEMAS = {
    "click_events": CLICK_EVENTS,
    "click_lines": CLICK_LINES,
    "sensor_messages": SENSOR_MESSAGES,
    "login_events": LOGIN_EVENTS,
    "word_lines": WORD_LINES,
    "keyed_marks": KEYED_MARKS,
}

# Columns that identify one record; rows equal in them are copies of one record.
RECORD_KEYS = {
    "click_events": ["seq"],
    "click_lines": ["seq"],
    "sensor_messages": ["cluster", "topic", "kafka_partition", "kafka_offset"],
    "login_events": ["seq"],
    "keyed_marks": ["seq"],
    "word_lines": ["line_id"],
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of one table with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def _is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is one file, on whatever storage it names."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    store = at.getFileSystem(spark._jsc.hadoopConfiguration())
    return store.exists(at) and store.getFileStatus(at).isFile()


def stream_table(spark: SparkSession, data_dir: str, name: str,
                 files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of one table: new files become micro-batches.

    A table stored as a folder of Parquet files is watched directly; a table
    stored as one file is picked out of its parent folder by name (a stream
    source must watch a folder).
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    path = table_path(data_dir, name)
    if _is_file(spark, path):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)
    return reader.parquet(path)


def read_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "click_events")


def read_click_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "click_lines")


def read_sensor_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sensor_messages")


def read_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "login_events")


def read_word_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "word_lines")


def read_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "keyed_marks")
