"""Windows over rows that are numbered within their key, from 1, in the order that matters.

:func:`tidemark.plans.prefix.running` numbers the rows of a table, and
:func:`tidemark.streaming.incremental.running_stream` those of a stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Numbers in a block, so that a key with many rows is spread over many tasks.
BLOCK = 10_000


def count_windows(rows: DataFrame, key: str, number: str, size: int, aggs: list[Column]) -> DataFrame:
    """``aggs`` over every complete run of ``size`` rows: the first ``size``, the next ones, and so on (``block_no``)."""
    blocks = rows.withColumn("block_no", F.floor((F.col(number) - 1) / size).cast("bigint") + 1)
    return blocks.groupBy(key, "block_no").agg(F.count(F.lit(1)).alias("__n"), *aggs).where(F.col("__n") == size).drop("__n")


def over_last_rows(rows: DataFrame, key: str, number: str, first: int, last: int, values: dict[str, Column],
                   block: int = BLOCK) -> DataFrame:
    """Add aggregates over the rows from ``first`` to ``last`` before each row, such as (9, 0) for the last ten.

    Numbers are cut into blocks, and the end of each block is copied into the next one, so every
    frame lies in one block.
    """
    b = F.floor((F.col(number) - 1) / block).cast("bigint")
    own = rows.withColumn("__blk", b).withColumn("__own", F.lit(True))
    tail = (rows.where((F.col(number) - 1) % block >= block - first)
            .withColumn("__blk", b + 1).withColumn("__own", F.lit(False)))
    w = Window.partitionBy(key, "__blk").orderBy(number).rangeBetween(-first, -last)
    both = own.unionByName(tail).select("*", *[v.over(w).alias(name) for name, v in values.items()])
    return both.where("__own").drop("__own", "__blk")
