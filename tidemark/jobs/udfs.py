"""Caller-supplied Python logic over clicks: scalar UDFs, a table function,
per-partition resources, a two-argument fold, an accumulator aggregate and a
function over whole windows.

The caller's pieces are the small classes and functions at the top of each
job; the plumbing that runs them at scale is in :mod:`tidemark.functions.udf`.
They run on Arrow batches, except for the table function, which Spark calls row by row.
"""

from __future__ import annotations

import logging
from decimal import Decimal

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf, udtf
from pyspark.sql.types import (ArrayType, BooleanType, IntegerType, LongType, StringType, StructField,
                               StructType)

from tidemark.functions import udf as runner
from tidemark.jobs.common import clicks
from tidemark.operators.windows import assign_tumbling

log = logging.getLogger("tidemark.jobs.udfs")


class UrlContains:
    """A parameterised predicate: the URL contains a keyword (case-sensitive)."""

    def __init__(self, keyword: str):
        self.keyword = keyword

    def as_udf(self):
        keyword = self.keyword

        @pandas_udf(BooleanType())
        def contains(urls: pd.Series) -> pd.Series:
            return urls.str.contains(keyword, regex=False).fillna(False).astype(bool)
        return contains


@pandas_udf(IntegerType())
def code_points(texts: pd.Series) -> pd.Series:
    """Number of Unicode code points of each string."""
    return texts.str.len().astype("Int32")


def udf_scalar(spark: SparkSession, data_dir: str, keyword: str = "item") -> DataFrame:
    """Clicks whose URL contains a keyword, mapped to the URL's length in code points."""
    c = clicks(spark, data_dir, ["url"], ["url"])
    keep = UrlContains(keyword).as_udf()
    return c.where(keep(F.col("url"))).select("seq", "url", code_points("url").alias("url_chars"))


UDF_SCALAR_SQL = """
SELECT seq, url, length(url)::INTEGER AS url_chars FROM (SELECT DISTINCT ON (seq) * FROM click_events)
WHERE contains(url, 'item')
"""


@udtf(returnType=StructType([StructField("pos", IntegerType()), StructField("segment", StringType())]))
class UrlSegments:
    """Table function: the non-empty segments of a URL's path (before the first ``?``)."""

    def eval(self, url):
        if url is None:
            return
        path = url.split("?", 1)[0]
        for i, seg in enumerate(p for p in path.split("/") if p):
            yield i, seg


def udtf_flat_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each click turned into zero or more typed rows: the segments of its URL path."""
    c = clicks(spark, data_dir, ["url"], ["url"])
    seg = UrlSegments(F.col("url").outer())
    return c.lateralJoin(seg).select("seq", "pos", "segment")


UDTF_FLAT_MAP_SQL = """
WITH c AS (SELECT DISTINCT ON (seq) seq, string_split(split_part(url, '?', 1), '/') AS parts
           FROM click_events WHERE url IS NOT NULL),
p AS (SELECT seq, unnest(parts) AS segment, generate_subscripts(parts, 1) AS i FROM c)
SELECT seq, (row_number() OVER (PARTITION BY seq ORDER BY i) - 1)::INTEGER AS pos, segment
FROM p WHERE segment <> ''
"""


class EventTimeTagger(runner.PartitionResource):
    """Maps clicks to their event time, tagged with the partition index.

    Opening and closing are logged with the partition index, as a connection
    pool or client would be set up and torn down once per partition.
    """

    def open(self, partition_index: int) -> None:
        super().open(partition_index)
        log.info("open partition %d", partition_index)

    def map(self, batch: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"seq": batch["seq"], "timestamp": batch["timestamp"],
                             "partition_index": self.partition_index})

    def close(self) -> None:
        log.info("close partition %d", self.partition_index)


def udf_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each click's event time, mapped by a resource opened and closed once per partition."""
    c = clicks(spark, data_dir, ["timestamp"])
    return runner.per_partition(c, EventTimeTagger,
                                "seq bigint, timestamp bigint, partition_index int")


def click_and_latest(batch: pd.DataFrame) -> list[tuple]:
    """A click starts as (1, its timestamp)."""
    ts = batch["timestamp"].astype("object").where(batch["timestamp"].notna(), None)
    return [(1, t) for t in ts.tolist()]


def add_and_latest(a: tuple, b: tuple) -> tuple:
    """Fold two partial results: clicks add up, the later non-null timestamp wins."""
    ta, tb = a[1], b[1]
    latest = tb if ta is None else ta if tb is None else max(ta, tb)
    return a[0] + b[0], latest


def udaf_reduce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's clicks folded into (click count, latest event time)."""
    c = clicks(spark, data_dir, ["user", "timestamp"], ["user"])
    return runner.fold_by_key(c, "user", click_and_latest, add_and_latest,
                              ["clicks", "latest_ts"], "clicks bigint, latest_ts bigint")


UDAF_REDUCE_SQL = """
SELECT "user", count(*)::BIGINT AS clicks, max("timestamp") AS latest_ts
FROM (SELECT DISTINCT ON (seq) * FROM click_events) WHERE "user" IS NOT NULL GROUP BY "user"
"""


class MeanTime(runner.Accumulator):
    """Mean event time: accumulator (exact sum, count), result a double."""

    def zero(self):
        return (Decimal(0), 0)

    def add(self, acc, values: pd.Series):
        return (acc[0] + Decimal(int(values.sum())), acc[1] + int(values.size))

    def merge(self, a, b):
        return (Decimal(a[0]) + Decimal(b[0]), int(a[1]) + int(b[1]))

    def result(self, acc):
        return float(acc[0] / acc[1]) if acc[1] else None


def udaf_accumulate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's mean event time as a double, from a caller's accumulator."""
    c = clicks(spark, data_dir, ["user", "timestamp"], ["user", "timestamp"])
    agg = MeanTime()
    return runner.accumulate_by_key(
        c, "user", "timestamp", agg, ["ts_sum", "n"], "ts_sum decimal(38,0), n bigint",
        lambda k, acc: {"user": k, "clicks": int(acc[1]), "mean_ts": agg.result(acc)},
        "user string, clicks bigint, mean_ts double")


UDAF_ACCUMULATE_SQL = """
SELECT "user", count(*)::BIGINT AS clicks, avg("timestamp")::DOUBLE AS mean_ts
FROM (SELECT DISTINCT ON (seq) * FROM click_events WHERE "user" IS NOT NULL AND "timestamp" IS NOT NULL)
GROUP BY "user"
"""


def distinct_urls(key: tuple, rows: list) -> tuple:
    """Window function: from a window's key and its clicks, given as dicts with seq, url
    and timestamp, the click count and the distinct URLs sorted by code point."""
    return len(rows), sorted({r["url"] for r in rows})


WINDOW_RESULT = StructType([StructField("clicks", LongType()), StructField("urls", ArrayType(StringType()))])


def apply_to_windows(fn):
    """A vectorised UDF that calls ``fn(key, rows)`` once per gathered window."""
    @pandas_udf(WINDOW_RESULT)
    def run(users: pd.Series, starts: pd.Series, ends: pd.Series, rows: pd.Series) -> pd.DataFrame:
        out = [fn((u, s, e), list(rs)) for u, s, e, rs in zip(users, starts, ends, rows)]
        return pd.DataFrame(out, columns=["clicks", "urls"])
    return run


def udf_window(spark: SparkSession, data_dir: str, size_ms: int = 10_000) -> DataFrame:
    """Per user and 10 s window, a caller's function over the window's rows: distinct URLs.

    A window's clicks are gathered per (user, window) and handed to the function
    in Arrow batches of whole windows, so one user's clicks of 10 s must fit into
    a task's memory.
    """
    c = clicks(spark, data_dir, ["user", "url", "timestamp"], ["user", "url", "timestamp"])
    w = assign_tumbling(c, "timestamp", size_ms)
    g = w.groupBy("user", "window_start", "window_end").agg(
        F.collect_list(F.struct("seq", "url", "timestamp")).alias("__rows"))
    r = apply_to_windows(distinct_urls)("user", "window_start", "window_end", "__rows")
    return g.select("user", "window_start", "window_end", r.alias("__r")) \
        .select("user", "window_start", "window_end", "__r.clicks", "__r.urls")


UDF_WINDOW_SQL = """
WITH c AS (SELECT DISTINCT ON (seq) * FROM click_events
           WHERE "user" IS NOT NULL AND url IS NOT NULL AND "timestamp" IS NOT NULL)
SELECT "user", "timestamp" - (("timestamp" % 10000) + 10000) % 10000 AS window_start,
       "timestamp" - (("timestamp" % 10000) + 10000) % 10000 + 10000 AS window_end,
       count(*)::BIGINT AS clicks, list_sort(list_distinct(list(url))) AS urls
FROM c GROUP BY ALL
"""
