"""Watermarks and late-data classification over a recorded arrival log.

A bounded-disorder watermark after arrival i is
``max(event time of rows 1..i) - delay - 1`` (ms); the watermark a row sees on
arrival is the one after the previous row.  A window ``[start, end)`` closes
when the watermark reaches ``end - 1``.  With allowed lateness ``L`` a row is

* ``on_time`` when its window was open on arrival,
* ``refire`` when it arrives less than ``L`` after the close (the window's
  result is emitted again, updated),
* ``late`` otherwise.

Lateness belongs to the window, not the row: an out-of-order row still counts
while its window is open.

Watermarks are stream-wide running maxima in arrival order, computed by the
chunked prefix plan: one shuffle by arrival second and a small per-second
table of maxima.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.time import arrival_chunk, window_start
from tidemark.plans.prefix import max_of, running

CHUNK_MS = 1_000


def with_watermarks(df: DataFrame, ts: str, order: list[str], arrival_ts: str,
                    delay_ms: int, before: str | None = "wm_before",
                    after: str | None = None, dedupe_on: list[str] | None = None,
                    chunk_ms: int = CHUNK_MS) -> DataFrame:
    """Add the watermark seen on arrival (``before``) and/or after each row (``after``).

    Rows with a null ``ts`` do not move the watermark.  ``order`` must be a
    total arrival order whose first column is ``arrival_ts``.
    """
    data = df.withColumn("__chunk", arrival_chunk(arrival_ts, chunk_ms))
    shift = F.lit(delay_ms + 1)
    if before and after:
        out = running(data, [], order, "__chunk", [max_of("__max_before", F.col(ts))],
                      inclusive=False, dedupe_on=dedupe_on)
        out = out.withColumn(before, F.col("__max_before") - shift)
        out = out.withColumn(after, F.greatest(F.col("__max_before"), F.col(ts)) - shift)
        return out.drop("__max_before", "__chunk")
    inclusive = after is not None
    name = after or before
    out = running(data, [], order, "__chunk", [max_of("__max", F.col(ts))],
                  inclusive=inclusive, dedupe_on=dedupe_on)
    return out.withColumn(name, F.col("__max") - shift).drop("__max", "__chunk")


def lateness_status(wm_before: Column, window_end: Column, allowed_ms: int) -> Column:
    """``on_time``, ``refire`` or ``late`` for a row given the watermark it saw."""
    close = window_end - F.lit(1)
    return (F.when(wm_before.isNull() | (wm_before < close), F.lit("on_time"))
             .when(wm_before < close + F.lit(allowed_ms), F.lit("refire"))
             .otherwise(F.lit("late")))


def first_watermark_reaching(ends: DataFrame, end_col: str, marks: DataFrame, wm_col: str,
                             size_ms: int, value: Column | None = None, name: str = "close_watermark") -> DataFrame:
    """For each window end ``e`` in ``ends``, the smallest watermark ``>= e - 1``.

    With ``value``, the smallest of these among the rows that have such a watermark, such as
    their place in arrival order.

    Watermarks only grow in arrival order, so the first watermark to reach
    ``e - 1`` is the smallest one at or above it.  Watermarks are reduced to
    one minimum per window-sized bucket (``floor((wm + 1) / size)``); the
    answer for the end ``size * k`` is the minimum over buckets ``>= k``, a
    suffix minimum over the union of bucket minima and the requested ends,
    ordered by bucket.  That table has at most one row per bucket of the time
    span plus one per distinct end; adaptive execution broadcasts it into
    the join that follows when it is small at run time.
    Returns ``end_col`` and ``name``.
    """
    buckets = (marks.where(F.col(wm_col).isNotNull())
               .groupBy(F.floor((F.col(wm_col) + 1) / size_ms).cast("bigint").alias("__k"))
               .agg(F.min(F.col(wm_col) if value is None else value).alias("__m")))
    wanted = ends.select(F.col(end_col)).distinct() \
        .select(F.col(end_col), F.floor(F.col(end_col) / size_ms).cast("bigint").alias("__k"),
                F.lit(None).cast(buckets.schema["__m"].dataType).alias("__m"))
    both = wanted.unionByName(buckets.select(F.lit(None).cast("bigint").alias(end_col), "__k", "__m"))
    w = Window.orderBy(F.col("__k").desc(), F.col(end_col).asc_nulls_first()) \
        .rowsBetween(Window.unboundedPreceding, 0)
    closes = both.select(end_col, F.min("__m").over(w).alias(name)) \
        .where(F.col(end_col).isNotNull())
    return closes


def window_end_of(ts: str, size_ms: int) -> Column:
    return window_start(ts, size_ms) + F.lit(size_ms)
