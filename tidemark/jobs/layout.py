"""Layout jobs: where click rows and keyed marks sit across partitions.

Every input row is kept, full repeats included; each result row says which
partition it was placed in.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import layout
from tidemark.session import configure
from tidemark.sources import sliced, tables


def partition_by_key(spark: SparkSession, data_dir: str, n: int = 16) -> DataFrame:
    """All clicks of one user in the same of n partitions (hash on user)."""
    return layout.by_key(tables.read_clicks(configure(spark), data_dir), n, "user")


def partition_random(spark: SparkSession, data_dir: str, n: int = 16) -> DataFrame:
    """Clicks spread at random over n partitions, whatever their user."""
    return layout.at_random(tables.read_clicks(configure(spark), data_dir), n)


def partition_balanced(spark: SparkSession, data_dir: str, n: int = 16) -> DataFrame:
    """Clicks dealt round-robin so every partition holds floor or ceil of rows / n."""
    return layout.round_robin(tables.read_clicks(configure(spark), data_dir), n)


def partition_custom(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """Clicks placed by a caller's expression: the parity of seq.

    A table read by more than n tasks is placed by as many, several for each partition.
    """
    df = tables.read_clicks(configure(spark), data_dir)
    pieces = math.ceil(df.rdd.getNumPartitions() / n)
    return layout.by_expression(df, n, F.pmod(F.col("seq"), F.lit(n)).cast("int"), pieces=max(pieces, 1))


def replicate_rows(spark: SparkSession, data_dir: str, n: int = 4) -> DataFrame:
    """Every keyed mark copied to all n partitions, as for a broadcast lookup."""
    return layout.replicate(tables.read_marks(configure(spark), data_dir), n)


def sliced_source_read(spark: SparkSession, data_dir: str, n: int = 8) -> DataFrame:
    """The click log read by a custom source of n parallel readers, each its own slice."""
    spark = configure(spark)
    sliced.register(spark)
    return (spark.read.format("click_slices")
            .option("path", tables.table_path(data_dir, "click_events"))
            .option("slices", n).load())
