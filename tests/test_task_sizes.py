"""Large tables are spread over many tasks, whatever the session's number of shuffle partitions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import tables
from tidemark.jobs import click_windows, feeds, lateness, layout
from tidemark.plans.dedupe import distinct_records
from tidemark.session import configure
from tidemark.streaming.runner import has_data


def test_large_partitions_lie_in_several_pieces(spark, tmp_path):
    rows = [(i, tables.arrival(i), f"u{i % 7}", "/", i) for i in range(400)]
    spark.createDataFrame(rows, tables.SCHEMAS["click_events"]).repartition(20).write.parquet(f"{tmp_path}/click_events.parquet")
    placed = layout.partition_custom(spark, str(tmp_path)).withColumn("task", F.spark_partition_id())
    assert placed.where(F.col("partition_id") != F.col("seq") % 2).count() == 0
    tasks = placed.groupBy("task").agg(F.countDistinct("partition_id").alias("n")).collect()
    assert len(tasks) > 2 and all(t["n"] == 1 for t in tasks)


@pytest.fixture(scope="module")
def busy_day(spark, tmp_path_factory):
    """4,000 clicks within two hours, each with a user, URL and time of its own, and as many lines."""
    folder = tmp_path_factory.mktemp("busy")
    rows = [(i, tables.arrival(2 * i), f"u{i * 7919 % 4001}", f"/p{i * 104729 % 4001}", 1_772_409_600_000 + 2_000 * i) for i in range(4000)]
    tables.write(spark, folder, "click_events", rows)
    tables.write(spark, folder, "click_lines", [(i, at, f"{user},{url},{ts}") for i, at, user, url, ts in rows])
    return str(folder)


@pytest.mark.parametrize("job", [lateness.watermark_bounded, lateness.watermark_monotonic, lateness.watermark_union, lateness.late_allowed,
                                 lateness.late_drop, lateness.late_row_audit, lateness.window_close_report,
                                 click_windows.sliding_url_count, click_windows.sliding_pv_per_uv, click_windows.top_users_per_window,
                                 click_windows.window_top_urls_all], ids=lambda job: job.__name__)
def test_tasks_stay_small(spark, busy_day, job):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "2k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    tasks = job(session, busy_day).select(F.spark_partition_id().alias("task")).distinct().count()
    assert tasks > int(session.conf.get("spark.sql.shuffle.partitions"))


def test_a_load_without_rejects_keeps_no_list_of_its_clicks_with_them(spark, busy_day, tmp_path):
    assert feeds.click_warehouse_load(spark, busy_day, str(tmp_path)).count() == 4000
    assert not has_data(f"{tmp_path}/rejects/touched") or spark.read.parquet(f"{tmp_path}/rejects/touched").isEmpty()


def test_copies_are_looked_for_only_after_the_shuffle(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (2, "a")], "seq bigint, url string")
    assert sorted(map(tuple, distinct_records(rows, ["seq"]).collect())) == [(1, "a"), (2, "a")]
    plan = distinct_records(rows, ["seq"])._jdf.queryExecution().executedPlan().toString()
    later, earlier = plan.split("Exchange")
    assert "HashAggregate" in later and "HashAggregate" not in earlier


def test_top_urls_hold_no_clicks_while_reading_files(spark, busy_day):
    plan = click_windows.window_top_urls_all(spark, busy_day)._jdf.queryExecution().executedPlan().toString()
    reading = plan.split("Exchange")[-1]
    assert "FileScan" in reading and "HashAggregate" not in reading


def test_files_are_read_in_small_parts_unless_the_session_says_otherwise(spark):
    key = "spark.sql.files.maxPartitionBytes"
    session = spark.newSession()
    assert configure(session).conf.get(key) == "32m"
    session.conf.set(key, "64m")
    assert configure(session).conf.get(key) == "64m"
