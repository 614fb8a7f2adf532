"""Row-level operators: projections, filters, rule-based flat maps and routing.

All are narrow transformations (no shuffle) built from Column expressions,
so predicates reach the Parquet scan and everything runs inside whole-stage
codegen.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def emit_by_rules(df: DataFrame, rules: Sequence[tuple[Column, Sequence[Column]]],
                  keep: Sequence[str], pos_col: str = "pos", value_col: str = "value") -> DataFrame:
    """Zero or more values per row: the values of the first rule whose predicate holds.

    Rows matching no rule emit nothing.  Each emitted value gets its 0-based
    position among the row's values.  A null predicate counts as false.
    """
    values = None
    for pred, vals in reversed(list(rules)):
        arr = F.array(*[v.cast("string") for v in vals])
        values = F.when(F.coalesce(pred, F.lit(False)), arr).otherwise(
            values if values is not None else F.array().cast("array<string>"))
    return df.select(*keep, F.posexplode(values).alias(pos_col, value_col)) \
        .withColumn(pos_col, F.col(pos_col).cast("int"))


def repeat_by_rules(df: DataFrame, rules: Sequence[tuple[Column, int]], keep: Sequence[str],
                    copy_col: str = "copy_no") -> DataFrame:
    """Each row repeated n times, n from the first matching rule (0 when none matches)."""
    n = F.lit(0)
    for pred, k in reversed(list(rules)):
        n = F.when(F.coalesce(pred, F.lit(False)), F.lit(k)).otherwise(n)
    copies = F.when(n > 0, F.sequence(F.lit(1), n)).otherwise(F.array().cast("array<int>"))
    return df.select(*keep, F.explode(copies).alias(copy_col))


def branches_of(df: DataFrame, branches: dict[str, Column], branch_col: str = "branch") -> DataFrame:
    """One row per (row, branch whose predicate holds); branches may overlap.

    The branch names of a row are built as an array and exploded, so the input
    is read once however many branches there are.
    """
    names = F.filter(
        F.array(*[F.when(F.coalesce(p, F.lit(False)), F.lit(name)) for name, p in branches.items()]),
        lambda x: x.isNotNull())
    return df.select(F.explode(names).alias(branch_col), *df.columns)


def route_first_match(df: DataFrame, routes: Sequence[tuple[str, Column, Sequence[str]]],
                      default: str, route_col: str = "route") -> DataFrame:
    """Give each row exactly one route: the first whose predicate holds, else ``default``.

    Each route keeps only its own columns; the others are set to null, so the
    routes can have different shapes inside one table.
    """
    route = F.lit(default)
    for name, pred, _ in reversed(list(routes)):
        route = F.when(F.coalesce(pred, F.lit(False)), F.lit(name)).otherwise(route)
    out = df.withColumn(route_col, route)
    cols = []
    for c in df.columns:
        expr = F.col(c)
        for name, _, keep in routes:
            if c not in keep:
                expr = F.when(F.col(route_col) == name, F.lit(None).cast(df.schema[c].dataType)) \
                    .otherwise(expr)
        cols.append(expr.alias(c))
    return out.select(F.col(route_col), *cols)
