"""Streams give the batch result whatever the batch split, and resume after a stop.

The input is cut by arrival time into several files, read one file per
micro-batch; a second run with the same state folder picks up files added
after the first run stopped.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows
from tidemark.functions.parse import int_text_as
from tables import SCHEMAS, arrival, clicks
from tidemark.jobs import (click_windows, feeds, security, transforms,
                           udfs, window_process, window_streams)
from tidemark.sources.tables import read_clicks, read_word_lines
from tidemark.streaming.groups import newest_groups


def _split(df, order_col, parts, folder, name):
    """Write ``df`` as ``parts`` files in ``folder/<name>.parquet``, in ``order_col`` order."""
    bounds = df.approxQuantile(order_col, [i / parts for i in range(1, parts)], 0.0)
    edges = [None] + bounds + [None]
    paths = []
    for i in range(parts):
        cond = F.lit(True)
        if edges[i] is not None:
            cond &= F.col(order_col) >= edges[i]
        if edges[i + 1] is not None:
            cond &= F.col(order_col) < edges[i + 1]
        path = os.path.join(folder, f"{name}.parquet", f"part-{i:03d}")
        df.where(cond).drop("__t").coalesce(1).write.mode("overwrite").parquet(path + ".tmp")
        src = [f for f in os.listdir(path + ".tmp") if f.endswith(".parquet")][0]
        paths.append((os.path.join(path + ".tmp", src), path + ".parquet"))
    return paths


def _publish(paths):
    for src, dst in paths:
        os.link(src, dst)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_a_table_of_another_owner_is_left_alone(spark, data_root):
    spark.sql("CREATE TABLE IF NOT EXISTS default.someone_s (x INT) USING parquet")
    try:
        with pytest.raises(ValueError, match="not a result table"):
            transforms.table_insert(spark, os.path.join(data_root, "sf0.001"), target_table="default.someone_s")
        assert spark.table("default.someone_s").columns == ["x"]
    finally:
        spark.sql("DROP TABLE default.someone_s")


def test_numbers_with_a_trailing_line_break_are_rejected(spark):
    texts = spark.createDataFrame([("7\r",), ("7\n",), ("-7",)], "x string")
    assert [r[0] for r in texts.select(int_text_as("x", "int")).collect()] == [None, None, -7]


@pytest.mark.parametrize("table, job, sql", [
    ("login_events", security.account_takeover_alerts, security.ACCOUNT_TAKEOVER_ALERTS_SQL),
    ("keyed_marks", feeds.feed_reconciliation, feeds.FEED_RECONCILIATION_SQL),
    ("click_events", feeds.merged_feed_windows, feeds.MERGED_FEED_WINDOWS_SQL)])
def test_files_in_any_order_give_the_same_result(spark, data_root, tmp_path, table, job, sql):
    source = os.path.join(data_root, "odd")
    rows = spark.read.parquet(os.path.join(source, f"{table}.parquet"))
    folder = tmp_path / "data" / f"{table}.parquet"
    folder.mkdir(parents=True)
    os.symlink(os.path.join(source, "click_lines.parquet"), tmp_path / "data" / "click_lines.parquet")
    # By a hash, so that each file has rows of all hours and users.
    files = _split(rows.withColumn("__t", F.pmod(F.hash("seq"), F.lit(1000)).cast("double")), "__t", 4, str(tmp_path), "stage")
    for some in (files[2:], files[:2]):
        _publish([(src, str(folder / os.path.basename(dst))) for src, dst in some])
        got = job(spark, str(tmp_path / "data"), state_dir=str(tmp_path / "state"), files_per_trigger=1)
    assert_same_rows(got, source, sql)


@pytest.mark.parametrize("name, module", [
    ("tumbling_user_count", click_windows), ("window_uv", click_windows), ("sliding_url_count", click_windows),
    ("window_early_fire", window_process),
    ("udaf_reduce", udfs)])
def test_window_streams_equal_the_batch_jobs_over_late_files_and_a_restart(spark, data_root, tmp_path, name, module):
    source = os.path.join(data_root, "odd")
    rows = spark.read.parquet(os.path.join(source, "click_events.parquet")).withColumn("__t", F.unix_micros("ingest_ts"))
    folder = tmp_path / "data" / "click_events.parquet"
    folder.mkdir(parents=True)
    files = [(src, str(folder / os.path.basename(dst))) for src, dst in _split(rows, "__t", 3, str(tmp_path), "stage")]
    for some in (files[1:], files[:1]):
        _publish(some)
        got = getattr(window_streams, f"{name}_stream")(spark, str(tmp_path / "data"), state_dir=str(tmp_path / "state"),
                                                        files_per_trigger=1)
    assert_same_rows(got, source, getattr(module, f"{name.upper()}_SQL"))


def test_counts_appear_before_the_window_ends(spark, tmp_path):
    clicks(spark, tmp_path, [("u", "/a", 1500), ("u", "/a", 3200)])
    got = window_streams.window_early_fire_stream(spark, str(tmp_path), input_complete=False)
    assert sorted((r.tick, r.views) for r in got.collect()) == [(2000, 1), (3000, 1)]


def test_alerts_are_raised_and_withdrawn_while_the_stream_goes_on(spark, tmp_path):
    # Made-up attempts: a run over an hour's end, then an earlier attempt that breaks it, and one that makes another.
    hour = 3_600_000
    parts = [[(1, "a", "x", "fail", hour - 2), (2, "a", "y", "fail", hour - 1), (3, "a", "x", "fail", hour), (4, "a", None, "success", 9 * hour),
              (5, "b", "x", "fail", 1), (6, "b", "x", "fail", 3), (7, "b", "z", "success", 4), (8, "c", "x", "fail", 1)],
             [(9, "a", "x", "logout", hour - 1), (10, "b", None, "fail", 2)]]
    alerts = [[("a", 4, 9 * hour, None, 3, hour - 2, 2)], [("b", 7, 4, "z", 3, 1, 1)]]
    for part, expected in zip(parts, alerts):
        (spark.createDataFrame(part, "seq long, user_id string, ip_address string, event_type string, timestamp long").coalesce(1)
         .write.mode("append").parquet(str(tmp_path / "data" / "login_events.parquet")))
        got = security.account_takeover_alerts(spark, str(tmp_path / "data"), state_dir=str(tmp_path / "state"))
        assert _rows(got) == expected


def test_loading_deliveries_again_changes_nothing(spark, data_root, tmp_path):
    source, state = os.path.join(data_root, "odd"), str(tmp_path / "state")
    feeds.click_warehouse_load(spark, source, state_dir=state)
    again = {}
    for table in ("click_events", "click_lines"):
        rows = spark.read.parquet(os.path.join(source, f"{table}.parquet"))
        rows.where("seq % 3 = 0").repartition(3).write.parquet(str(tmp_path / "data" / f"{table}.parquet"))
        again[table] = rows.select("seq").distinct().count()
    got = feeds.click_warehouse_load(spark, str(tmp_path / "data"), state_dir=state, files_per_trigger=2)
    assert_same_rows(got, source, feeds.CLICK_WAREHOUSE_LOAD_SQL)
    rejects = newest_groups(spark, f"{state}/rejects", "rejected string, raw string").where("raw IS NOT NULL")
    assert rejects.count() == rejects.distinct().count() > 0
    assert got.agg(F.sum("deliveries")).first()[0] + rejects.count() == sum(again.values())


def test_a_lost_mark_is_on_the_alert_table_until_it_comes(spark, tmp_path):
    state = str(tmp_path / "state")
    for part in ([(1, "feed_a", "k", 59_000), (2, "feed_a", None, 1), (3, "other", "k", 59_000)], [(4, "feed_b", "k", 61_000)]):
        (spark.createDataFrame(part, "seq long, origin string, key string, timestamp long").coalesce(1)
         .write.mode("append").parquet(str(tmp_path / "data" / "keyed_marks.parquet")))
        got = _rows(feeds.feed_reconciliation(spark, str(tmp_path / "data"), state_dir=state).fillna(-1).fillna(""))
        lost = [r.seq for r in newest_groups(spark, f"{state}/alerts", "seq bigint").orderBy("seq").collect()]
        if len(got) == 2:
            assert lost == [1, 2]
    assert got == [(1, "feed_a", "k", 59_000, 4, 2_000), (2, "feed_a", "", 1, -1, -1), (4, "feed_b", "k", 61_000, 1, -2_000)]
    assert lost == [2]
