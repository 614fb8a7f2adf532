"""Layout jobs keep every row and place rows as they promise."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tidemark.jobs import layout
from tidemark.sources.tables import read_clicks, read_marks


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


def _placed_as_tagged(df, col="partition_id"):
    return df.where(F.col(col) != F.spark_partition_id()).count() == 0


def test_by_key_keeps_rows_and_groups_users(spark, odd):
    df = layout.partition_by_key(spark, odd)
    assert df.count() == read_clicks(spark, odd).count()
    assert df.groupBy("user").agg(F.countDistinct("partition_id").alias("n")).where("n > 1").count() == 0
    assert _placed_as_tagged(df)


def test_random_spreads_a_hot_user(spark, odd):
    df = layout.partition_random(spark, odd)
    n = df.count()
    sizes = [r[1] for r in df.groupBy("partition_id").count().collect()]
    assert sum(sizes) == n and max(sizes) <= 1.2 * n / 16 + 100


def test_balanced_is_floor_or_ceil(spark, odd):
    df = layout.partition_balanced(spark, odd)
    n = df.count()
    sizes = sorted(r[1] for r in df.groupBy("partition_id").count().collect())
    assert len(sizes) == 16 and sizes[0] >= n // 16 and sizes[-1] <= -(-n // 16)
    assert _placed_as_tagged(df)


def test_custom_places_by_parity(spark, odd):
    df = layout.partition_custom(spark, odd)
    assert df.where(F.col("partition_id") != F.pmod("seq", F.lit(2))).count() == 0
    assert _placed_as_tagged(df)


def test_replicate_copies_to_every_partition(spark, odd):
    df = layout.replicate_rows(spark, odd)
    assert df.count() == 4 * read_marks(spark, odd).count()
    assert _placed_as_tagged(df)


def test_sliced_source_reads_each_row_once(spark, odd):
    df = layout.sliced_source_read(spark, odd)
    src = read_clicks(spark, odd)
    assert df.drop("slice").exceptAll(src).count() == 0 and src.exceptAll(df.drop("slice")).count() == 0
    assert df.where(F.col("slice") != F.pmod("seq", F.lit(8))).count() == 0
