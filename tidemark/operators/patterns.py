"""Patterns of named steps in each key's rows, such as three failures directly followed by a success.

A row belongs to the first step whose condition it meets, or to none.  Adjacent rows of the
same step are a run.  Runs are found within chunks of time first and then joined across
chunks, so that a key with a large part of all rows is spread over many tasks, and a run may
last as long as it likes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Step:
    """A SQL condition that at least ``at_least`` adjacent rows meet."""

    name: str
    condition: str
    at_least: int = 1


def step_of(steps: list[Step]) -> Column:
    """The name of a row's step, empty for a row of no step."""
    return F.coalesce(*(F.when(F.expr(s.condition), F.lit(s.name)) for s in steps), F.lit(""))


def runs_in_chunks(rows: DataFrame, keys: list[str], ts: str, seq: str, value: str) -> DataFrame:
    """The runs of every ``keys`` group of rows that have a column ``step``, in (``ts``, ``seq``) order.

    Returns ``keys``, run (from 1), step, n, first (ts, seq, value) and the distinct non-null
    ``seen`` values.
    """
    w = Window.partitionBy(*keys).orderBy(ts, seq)
    before = F.lag("step").over(w)
    numbered = rows.withColumn("begins", F.when(before == F.col("step"), 0).otherwise(1)).withColumn("run", F.sum("begins").over(w))
    return numbered.groupBy(*keys, "run").agg(
        F.max("step").alias("step"), F.count(F.lit(1)).alias("n"),
        F.min(F.struct(F.col(ts).alias("ts"), F.col(seq).alias("seq"), F.col(value).alias("value"))).alias("first"),
        F.collect_set(value).alias("seen"))


RUNS = "run bigint, step string, n bigint, first struct<ts: bigint, seq: bigint, value: string>, seen array<string>"


def match_steps(runs: DataFrame, key: str, chunk: str, steps: list[Step]) -> DataFrame:
    """Where the ``steps`` follow directly upon each other in a key's runs, given chunk by chunk.

    Returns ``key`` and for each step a struct (n, first, seen) of its whole run.  The last
    step's run ends the match, so each run is in at most one match as that step.
    """
    order = Window.partitionBy(key).orderBy(chunk)
    chunks = runs.groupBy(key, chunk).agg(F.max("run").alias("runs"), F.min_by("step", "run").alias("head"),
                                          F.max_by("step", "run").alias("tail"))
    # A chunk's first run goes on with the last one of the chunk before if both are of the same step.
    joins = F.when(F.lag("tail").over(order) == F.col("head"), 1).otherwise(0)
    chunks = chunks.withColumn("joins", joins).select(
        key, chunk, (F.coalesce(F.sum(F.col("runs") - F.col("joins")).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
                     - F.col("joins")).alias("earlier"))
    whole = (runs.join(chunks, [key, chunk]).groupBy(key, (F.col("earlier") + F.col("run")).alias("no"))
             .agg(F.max("step").alias("step"), F.sum("n").alias("n"), F.min("first").alias("first"),
                  F.array_distinct(F.flatten(F.collect_list("seen"))).alias("seen")))
    # The run numbered no can be step k of a match that begins at no - k.
    fits = F.array_compact(F.array(*(F.when((F.col("step") == s.name) & (F.col("n") >= s.at_least), k)
                                     for k, s in enumerate(steps))))
    found = whole.withColumn("k", F.explode(fits)).groupBy(key, (F.col("no") - F.col("k")).alias("begin")).agg(
        *(F.max(F.when(F.col("k") == k, F.struct("n", "first", "seen"))).alias(s.name) for k, s in enumerate(steps)))
    return found.where(" AND ".join(f"`{s.name}` IS NOT NULL" for s in steps)).select(key, *(s.name for s in steps))
