"""Top-N per group.

Ranking uses ``row_number`` over a window partitioned by the group with a
total order (measure descending, then a name ascending), filtered to
``rnk <= n``.  Spark plans this as a ``WindowGroupLimit``: each map task keeps
only its top n rows per group before the shuffle, so the exchange carries at
most n rows per group and task no matter how many names a group holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, group: list[str], measure: str, name: str, n: int,
          rank_col: str = "rnk") -> DataFrame:
    """Rows with the n largest ``measure`` per ``group``; ties by ``name`` ascending."""
    w = Window.partitionBy(*group).orderBy(F.col(measure).desc(), F.col(name).asc())
    return (df.withColumn(rank_col, F.row_number().over(w).cast("int"))
              .where(F.col(rank_col) <= n))


def top_n_as_array(df: DataFrame, group: list[str], measure: str, name: str, n: int,
                   out: str) -> DataFrame:
    """The top n per group as one row holding an ordered array of structs ``(name, measure)``."""
    ranked = top_n(df, group, measure, name, n, "__rnk")
    return ranked.groupBy(*group).agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct(F.col("__rnk"), F.col(name), F.col(measure)))),
            lambda s: F.struct(s[name].alias(name), s[measure].alias(measure)),
        ).alias(out))
