"""Store writers, per-partition resources and partition-count independence."""

from __future__ import annotations

import os
import time

import pandas as pd
from pyspark.sql import functions as F

from tidemark.functions import udf as runner
from tidemark.jobs import click_windows, lateness, udfs
from tidemark.jobs.sql_jobs import job_config
from tidemark.sinks.console import show
from tidemark.sinks.stores import StoreClient, append_absent, write_partitions
from tidemark.sources.text import from_values
from tidemark.sources.topics import kafka_options


def test_write_partitions_batches_retries_and_one_client_per_partition(spark, tmp_path):
    # Defined here so that Spark ships the class to its Python workers by value.
    class FlakyRecorder(StoreClient):
        """A stand-in store client that fails every first attempt of a batch and
        records what it receives in a folder (one file per client)."""

        def __init__(self, folder):
            import uuid
            self.path = os.path.join(folder, f"client-{uuid.uuid4().hex}.txt")
            self.failed = set()
            self.batches = 0

        def write(self, rows):
            key = tuple(r["seq"] for r in rows)
            if key not in self.failed:
                self.failed.add(key)
                raise ConnectionError("made-up transient failure")
            self.batches += 1
            with open(self.path, "a", encoding="utf-8") as f:
                for r in rows:
                    f.write(f"{r['seq']}\n")

        def close(self):
            with open(self.path, "a", encoding="utf-8") as f:
                f.write(f"closed {self.batches}\n")

    df = spark.range(0, 2500, 1, 3).withColumnRenamed("id", "seq")
    folder = str(tmp_path)
    write_partitions(df, lambda: FlakyRecorder(folder), batch_size=1000, retries=5, backoff_s=0)
    files = [os.path.join(folder, f) for f in os.listdir(folder)]
    assert len(files) == 3
    seqs, closes = [], 0
    for path in files:
        for line in open(path, encoding="utf-8").read().splitlines():
            if line.startswith("closed"):
                closes += 1
            else:
                seqs.append(int(line))
    assert closes == 3 and sorted(seqs) == list(range(2500))


def test_per_partition_resource_sees_its_partition_index(spark):
    class Tagger(runner.PartitionResource):
        def map(self, batch: pd.DataFrame) -> pd.DataFrame:
            return pd.DataFrame({"id": batch["id"], "p": self.partition_index})

    df = spark.range(0, 100, 1, 4)
    out = runner.per_partition(df, Tagger, "id bigint, p int")
    assert out.where(F.col("p") != F.spark_partition_id()).count() == 0
    assert out.count() == 100


def test_statuses_cover_every_row_once(spark, data_root):
    odd = os.path.join(data_root, "odd")
    statuses = lateness.late_allowed(spark, odd)
    counts = {r.status: r["count"] for r in statuses.groupBy("status").count().collect()}
    assert set(counts) <= {"on_time", "refire", "late"}
    distinct = spark.read.parquet(os.path.join(odd, "click_events.parquet")) \
        .where("timestamp IS NOT NULL").select("seq").distinct().count()
    assert sum(counts.values()) == distinct == statuses.select("seq").distinct().count()


def test_a_failed_write_is_repeated_without_repeating_rows(spark, tmp_path):
    table, attempts = str(tmp_path / "table"), []

    def append(rows):
        attempts.append(rows.count())
        if len(attempts) == 1:  # a made-up failure after half of the rows
            rows.where("seq < 50").write.mode("append").parquet(table)
            raise ConnectionError("made-up failure")
        rows.write.mode("append").parquet(table)

    batch = spark.range(100).withColumnRenamed("id", "seq")
    spark.createDataFrame([], "seq long").write.parquet(table)
    for _ in range(2):  # the second time as a replayed batch
        append_absent(batch, "seq", lambda: spark.read.schema("seq long").parquet(table), append, backoff_s=0)
    assert attempts == [100, 50, 0]
    assert sorted(r.seq for r in spark.read.parquet(table).collect()) == list(range(100))


def test_topic_readers_take_brokers_group_and_offset_from_the_configuration():
    conf = job_config("multi_topic_streams")
    assert [kafka_options(r, conf["clusters"]) for r in conf["readers"]] == [
        {"kafka.bootstrap.servers": "primary-broker:9092", "subscribe": "sensor.readings", "kafka.group.id": "multi-topic",
         "startingOffsets": "latest"},
        {"kafka.bootstrap.servers": "secondary-broker:9092", "subscribe": "sensor.readings.b", "kafka.group.id": "multi-topic",
         "startingOffsets": "latest"}]
    assert kafka_options({"alias": "a", "topic": "t", "group": "g"}, {"a": {"bootstrap": "b:1"}})["startingOffsets"] == "latest"


def test_top_urls_as_one_row_per_window(spark, data_root):
    odd = os.path.join(data_root, "odd")
    expected = {}
    for r in click_windows.window_top_urls(spark, odd).orderBy("window_start", "rnk").collect():
        expected.setdefault((r.window_start, r.window_end), []).append((r.url, r.views))
    got = click_windows.window_top_urls_all(spark, odd).collect()
    assert {(r.window_start, r.window_end): [(x.url, x.views) for x in r.top_urls] for r in got} == expected
    assert len(got) == len(expected)


def test_every_click_is_mapped_with_its_partition(spark, data_root):
    odd = os.path.join(data_root, "odd")
    got = udfs.udf_partition(spark, odd)
    assert got.where(F.col("partition_index") != F.spark_partition_id()).count() == 0
    clicks = spark.read.parquet(os.path.join(odd, "click_events.parquet")).select("seq", "timestamp").distinct()
    assert got.select("seq", "timestamp").exceptAll(clicks).isEmpty() and got.count() == clicks.count()


def test_approximate_visitors_are_near_the_exact_ones(spark, data_root):
    odd = os.path.join(data_root, "odd")
    exact, about = click_windows.window_uv(spark, odd), click_windows.window_uv_approx(spark, odd)
    both = exact.join(about, ["window_start", "window_end"], "full").collect()
    assert len(both) == exact.count() and all(abs(r.uv_estimate - r.uv) <= max(1, 0.1 * r.uv) for r in both)


def test_given_records_and_printing(spark, capsys):
    table = from_values(spark, [(1, None), (2, "two")], "id long, name string")
    assert [tuple(r) for r in table.collect()] == [(1, None), (2, "two")] and table.dtypes == [("id", "bigint"), ("name", "string")]
    show(table.where("id = 2"), label="second")
    printed = capsys.readouterr().out
    assert "-- second" in printed and "two" in printed and "NULL" not in printed
