"""Running (prefix) aggregates in arrival order that scale past hot keys.

A running aggregate per key is naturally ``agg.over(partitionBy(key).orderBy(t))``,
but that puts every row of a key in one task: a user with a third of all clicks
becomes one enormous sorted partition, and an aggregate over the whole stream
(no key) runs in a single task.

Here the arrival order is cut into time chunks.  Rows are shuffled once by
``(key, chunk)``; each chunk computes its own running values with a window
inside the chunk and a one-row total.  A small table of chunk totals gets an
exclusive prefix over earlier chunks of the same key, and each row combines the
prefix of earlier chunks with its running value inside its chunk.  Every
accumulator here is associative (count, sum, min, max, first, last), so the
result equals the single-pass running aggregate.

The chunk-total table has at most one row per (key, chunk) and never more rows
than the input.  The rows are already partitioned by ``(key, chunk)`` for the
window, so joining the totals back shuffles only the totals; adaptive
execution turns that join into a broadcast when the totals turn out small at
run time.  For the keyless (stream-wide) form the totals have one row per
chunk of the arrival span, and their prefix is the only step that runs in a
single task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNBOUNDED = Window.unboundedPreceding


@dataclass(frozen=True)
class Acc:
    """One running accumulator.

    kind: ``count`` (non-null values), ``sum``, ``min``, ``max`` (values may be
    structs, which compare field by field), ``first`` or ``last`` (value at the
    first or latest row of the frame in arrival order, nulls included).
    """

    name: str
    kind: str
    expr: Column


def count_of(name, expr) -> Acc:
    return Acc(name, "count", expr)


def sum_of(name, expr) -> Acc:
    return Acc(name, "sum", expr)


def min_of(name, expr) -> Acc:
    return Acc(name, "min", expr)


def max_of(name, expr) -> Acc:
    return Acc(name, "max", expr)


def first_of(name, expr) -> Acc:
    return Acc(name, "first", expr)


def last_of(name, expr) -> Acc:
    return Acc(name, "last", expr)


def _within(acc: Acc, w) -> Column:
    k, e = acc.kind, acc.expr
    if k == "count":
        return F.count(e).over(w)
    if k == "sum":
        return F.sum(e).over(w)
    if k == "min":
        return F.min(e).over(w)
    if k == "max":
        return F.max(e).over(w)
    if k == "first":
        return F.first(e, ignorenulls=False).over(w)
    if k == "last":
        return F.last(e, ignorenulls=False).over(w)
    raise ValueError(k)


def total_of(acc: Acc, order_struct: Column) -> Column:
    """The accumulator over a whole group, as a grouped aggregate."""
    k, e = acc.kind, acc.expr
    if k == "count":
        return F.count(e)
    if k == "sum":
        return F.sum(e)
    if k == "min":
        return F.min(e)
    if k == "max":
        return F.max(e)
    if k == "first":
        return F.min_by(F.struct(e.alias("v")), order_struct)["v"]
    if k == "last":
        return F.max_by(F.struct(e.alias("v")), order_struct)["v"]
    raise ValueError(k)


def _prior(acc: Acc, total: Column, w) -> Column:
    k = acc.kind
    if k in ("count", "sum"):
        return F.sum(total).over(w)
    if k == "min":
        return F.min(total).over(w)
    if k == "max":
        return F.max(total).over(w)
    if k == "first":
        return F.first(total, ignorenulls=False).over(w)
    if k == "last":
        return F.last(total, ignorenulls=False).over(w)
    raise ValueError(k)


def combine(acc: Acc, prior: Column, within: Column, prior_n: Column,
            within_n: Column) -> Column:
    """Combine the accumulator over earlier rows (``prior``) with that over later ones."""
    k = acc.kind
    if k == "count":
        return F.coalesce(prior, F.lit(0)) + F.coalesce(within, F.lit(0))
    if k == "sum":
        return (F.when(prior.isNull(), within).when(within.isNull(), prior)
                .otherwise(prior + within))
    if k == "min":
        return F.least(prior, within)
    if k == "max":
        return F.greatest(prior, within)
    if k == "first":
        return F.when(F.coalesce(prior_n, F.lit(0)) > 0, prior).otherwise(within)
    if k == "last":
        return F.when(within_n > 0, within).otherwise(prior)
    raise ValueError(k)


def running(df: DataFrame, keys: list[str], order: list[str], chunk: str,
            accs: list[Acc], inclusive: bool = True,
            dedupe_on: list[str] | None = None) -> DataFrame:
    """Add running accumulators to every row of ``df``.

    keys: grouping columns (may be empty for one stream-wide prefix).
    order: columns giving the arrival order; must be a total order within keys.
    chunk: a column of ``df`` that is non-decreasing in ``order`` (an arrival
        time bucket).  Finer chunks spread hot keys over more tasks.
    inclusive: frame ends at the current row (True) or just before it (False).
    dedupe_on: record-identity columns.  When given, ``df`` holds copies of
        records (rows equal in these columns are equal in every column); they
        are dropped after the shuffle by ``(keys, chunk)``, so deduplication
        costs no shuffle of its own.
    """
    part = list(keys) + [chunk]
    data = df
    if dedupe_on:
        # Shuffle once by (keys, chunk); the deduplication and the window below
        # both reuse that partitioning.
        data = df.repartition(*[F.col(c) for c in part]).distinct()

    end = 0 if inclusive else -1
    w = Window.partitionBy(*part).orderBy(*order).rowsBetween(UNBOUNDED, end)
    order_struct = F.struct(*[F.col(c) for c in order])

    detail = data.select(
        "*",
        F.count(F.lit(1)).over(w).alias("__wn"),
        *[_within(a, w).alias(f"__w_{a.name}") for a in accs],
    )
    totals = data.groupBy(*part).agg(
        F.count(F.lit(1)).alias("__tn"),
        *[total_of(a, order_struct).alias(f"__t_{a.name}") for a in accs],
    )
    pw = (Window.partitionBy(*keys).orderBy(chunk) if keys else Window.orderBy(chunk)) \
        .rowsBetween(UNBOUNDED, -1)
    prior = totals.select(
        *part,
        F.sum("__tn").over(pw).alias("__pn"),
        *[_prior(a, F.col(f"__t_{a.name}"), pw).alias(f"__p_{a.name}") for a in accs],
    )
    joined = detail.join(prior, on=part, how="left")
    out_cols = [c for c in df.columns]
    return joined.select(
        *out_cols,
        *[combine(a, F.col(f"__p_{a.name}"), F.col(f"__w_{a.name}"), F.col("__pn"),
                   F.col("__wn")).alias(a.name) for a in accs],
    )


def within_chunks(data: DataFrame, keys: list[str], order: list[str], chunk: str, accs: list[Acc]) -> DataFrame:
    """The first half of :func:`running`, for results that are stored chunk by chunk.

    Adds to each row the accumulators over its chunk so far, their number of rows (``__n``) and
    whether it is the chunk's last row (``__last``).
    """
    w = Window.partitionBy(*keys, chunk).orderBy(*order)
    here = w.rowsBetween(UNBOUNDED, 0)
    return data.select("*", F.count(F.lit(1)).over(here).alias("__n"), F.lead(F.lit(1)).over(w).isNull().alias("__last"),
                       *[_within(a, here).alias(a.name) for a in accs])


def across_chunks(rows: DataFrame, keys: list[str], chunk: str, accs: list[Acc]) -> DataFrame:
    """The second half of :func:`running`: combine each row with all earlier chunks of its key."""
    part, earlier = [*keys, chunk], Window.partitionBy(*keys).orderBy(chunk).rowsBetween(UNBOUNDED, -1)
    prior = rows.where("__last").select(*part, F.sum("__n").over(earlier).alias("__pn"),
                                        *[_prior(a, F.col(a.name), earlier).alias(f"__p_{a.name}") for a in accs])
    names = {a.name: a for a in accs}
    return rows.join(prior, part, "left").select(*[
        combine(names[c], F.col(f"__p_{c}"), F.col(c), F.col("__pn"), F.col("__n")).alias(c) if c in names else F.col(c)
        for c in rows.columns if c not in ("__n", "__last")])
