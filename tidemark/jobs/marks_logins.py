"""Joins of two keyed feeds, and consecutive-failure detection on logins.

``keyed_marks`` holds two feeds (``feed_a`` left, ``feed_b`` right) of keyed
time marks; each key appears in a short burst, so the pairs per key are few
and the joins are ordinary shuffle joins on the key (plus the window).

Login failures are found per user in event-time order with two running
"previous attempt" values from the chunked prefix plan, so a user making a
large share of all attempts is still spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.time import window_start
from tidemark.jobs.common import keyed_marks
from tidemark.plans.prefix import last_of, running
from tidemark.session import configure
from tidemark.sources import tables


def _sides(spark, data_dir):
    m = keyed_marks(spark, data_dir).select("seq", "origin", "key", "timestamp")
    left = m.where(F.col("origin") == "feed_a").select(
        "key", F.col("seq").alias("left_seq"), F.col("timestamp").alias("left_ts"))
    right = m.where(F.col("origin") == "feed_b").select(
        "key", F.col("seq").alias("right_seq"), F.col("timestamp").alias("right_ts"))
    return left, right


def window_join(spark: SparkSession, data_dir: str, size_ms: int = 5_000) -> DataFrame:
    """Every left/right pair with the same key whose times fall in the same 5 s window."""
    left, right = _sides(spark, data_dir)
    left = left.withColumn("window_start", window_start("left_ts", size_ms))
    right = right.withColumn("window_start", window_start("right_ts", size_ms))
    return left.join(right, ["key", "window_start"]) \
        .select("key", "window_start", "left_seq", "right_seq", "left_ts", "right_ts")


_SIDES_SQL = """
m AS (SELECT DISTINCT ON (seq) * FROM keyed_marks WHERE key IS NOT NULL),
a AS (SELECT key, seq AS left_seq, "timestamp" AS left_ts FROM m WHERE origin = 'feed_a'),
b AS (SELECT key, seq AS right_seq, "timestamp" AS right_ts FROM m WHERE origin = 'feed_b')
"""

WINDOW_JOIN_SQL = "WITH " + _SIDES_SQL + """
SELECT a.key, a.left_ts - ((a.left_ts % 5000) + 5000) % 5000 AS window_start, left_seq, right_seq, left_ts, right_ts
FROM a JOIN b ON a.key = b.key
 AND a.left_ts - ((a.left_ts % 5000) + 5000) % 5000 = b.right_ts - ((b.right_ts % 5000) + 5000) % 5000
"""


def history_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every left/right pair with the same key over all history, each once."""
    left, right = _sides(spark, data_dir)
    return left.join(right, "key").select("key", "left_seq", "right_seq", "left_ts", "right_ts")


HISTORY_JOIN_SQL = "WITH " + _SIDES_SQL + """
SELECT a.key, left_seq, right_seq, left_ts, right_ts FROM a JOIN b ON a.key = b.key
"""


def login_fail_triples(spark: SparkSession, data_dir: str, chunk_ms: int = 1_000) -> DataFrame:
    """Three adjacent failed logins of one user (in (timestamp, seq) order); matches overlap.

    Only ``event_type`` exactly ``'fail'`` is a failure; anything else,
    null included, breaks a run.
    """
    df = tables.read_logins(configure(spark), data_dir) \
        .select("seq", "user_id", "event_type", "timestamp") \
        .withColumn("__chunk", window_start("timestamp", chunk_ms))
    order = ["timestamp", "seq"]
    fail = F.coalesce(F.col("event_type") == "fail", F.lit(False))
    me = F.struct(fail.alias("f"), F.col("seq").alias("s"), F.col("timestamp").alias("t"))
    one = running(df, ["user_id"], order, "__chunk", [last_of("p1", me)],
                  inclusive=False, dedupe_on=["seq"])
    two = running(one, ["user_id"], order, "__chunk", [last_of("p2", F.col("p1"))], inclusive=False)
    hit = fail & F.col("p1.f") & F.col("p2.f")
    return two.where(F.coalesce(hit, F.lit(False))).select(
        "user_id", F.col("p2.s").alias("first_seq"), F.col("p2.t").alias("first_ts"),
        F.col("p1.t").alias("second_ts"), F.col("timestamp").alias("third_ts"))


LOGIN_FAIL_TRIPLES_SQL = """
WITH l AS (SELECT DISTINCT ON (seq) * FROM login_events),
o AS (SELECT user_id, seq, "timestamp" AS t, coalesce(event_type = 'fail', false) AS f,
             lead(seq, 0) OVER w AS s0, lead(coalesce(event_type = 'fail', false), 1) OVER w AS f1,
             lead(coalesce(event_type = 'fail', false), 2) OVER w AS f2,
             lead("timestamp", 1) OVER w AS t1, lead("timestamp", 2) OVER w AS t2
      FROM l WINDOW w AS (PARTITION BY user_id ORDER BY "timestamp", seq))
SELECT user_id, seq AS first_seq, t AS first_ts, t1 AS second_ts, t2 AS third_ts FROM o WHERE f AND f1 AND f2
"""
