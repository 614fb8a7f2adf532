"""Shared preparation of the click-stream tables for the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans.dedupe import distinct_records
from tidemark.session import configure
from tidemark.sources import tables


def clicks(spark: SparkSession, data_dir: str, columns: list[str],
           not_null: list[str] = ()) -> DataFrame:
    """Distinct clicks (one row per seq) with only ``columns``, optionally
    dropping rows with nulls in ``not_null``.  Filters run before the
    deduplicating shuffle and are pushed into the Parquet scan."""
    df = tables.read_clicks(configure(spark), data_dir)
    for c in not_null:
        df = df.where(F.col(c).isNotNull())
    return distinct_records(df, ["seq"], columns)


def click_rows(spark: SparkSession, data_dir: str, columns: list[str],
               not_null: list[str] = ()) -> DataFrame:
    """Clicks with ``seq`` and ``columns``, copies still in: for plans that drop
    copies inside their own shuffle (the running plan's ``dedupe_on``)."""
    df = tables.read_clicks(configure(spark), data_dir)
    for c in not_null:
        df = df.where(F.col(c).isNotNull())
    return df.select(*dict.fromkeys(["seq"] + list(columns)))


def raw_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_clicks(configure(spark), data_dir)


def keyed_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    df = tables.read_marks(configure(spark), data_dir)
    return df.where(F.col("key").isNotNull()).dropDuplicates(["seq"])
