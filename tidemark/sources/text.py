"""Text files and given records as DataFrames.

A text file becomes one row per line in a fixed one-column schema
(``value string``), read in parallel by file splits; the stream form turns
each new file in a folder into a micro-batch.  Given records become a table
with an explicit schema, never one inferred from the values.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

LINE = StructType([StructField("value", StringType())])


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text file(s) at ``path`` (UTF-8, LF or CRLF)."""
    return spark.read.schema(LINE).text(path)


def stream_lines(spark: SparkSession, folder: str, files_per_trigger: int | None = None) -> DataFrame:
    """New text files in ``folder`` as a stream of lines."""
    reader = spark.readStream.schema(LINE)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.text(folder)


def from_values(spark: SparkSession, rows: Iterable[tuple], schema: StructType | str) -> DataFrame:
    """A table from given records with an explicit schema."""
    return spark.createDataFrame(list(rows), schema)
