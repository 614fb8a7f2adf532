"""Running a caller's Python logic on Spark without giving up scale.

* :func:`per_partition` runs a resource that is opened once per partition,
  maps Arrow batches, and is closed once even when the partition is empty or
  fails (``mapInPandas`` with ``try/finally``).
* :func:`fold_by_key` and :func:`accumulate_by_key` run a caller's reduce or
  aggregate in two phases: every task folds its own rows per key
  (``mapInPandas``, state kept across Arrow batches), then the partial
  results are shuffled by key, sorted, and merged key by key in a second
  streaming ``mapInPandas`` pass.  A key's second phase sees at most one
  partial per input partition, never its raw rows, so a hot key does not
  end up in one task, and no per-group Python call is paid for the many
  small keys.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame

log = logging.getLogger("tidemark.udf")


class PartitionResource:
    """Base for a caller's per-partition logic: ``open``, ``map`` per batch, ``close``."""

    def open(self, partition_index: int) -> None:
        self.partition_index = partition_index

    def map(self, batch: pd.DataFrame) -> pd.DataFrame:
        raise NotImplementedError

    def close(self) -> None:
        pass


def per_partition(df: DataFrame, factory: Callable[[], PartitionResource], schema: str) -> DataFrame:
    """Apply a caller's resource to every partition of ``df``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext
        res = factory()
        res.open(TaskContext.get().partitionId())
        try:
            for b in batches:
                yield res.map(b)
        finally:
            res.close()

    return df.mapInPandas(run, schema)


def fold_by_key(df: DataFrame, key: str, start: Callable[[pd.DataFrame], list[tuple]],
                fold: Callable[[tuple, tuple], tuple], acc_cols: list[str], acc_schema: str) -> DataFrame:
    """Fold every key's rows with a two-argument function ``fold(a, b) -> acc``.

    ``start(batch)`` turns a batch's rows into one accumulator tuple per row;
    ``fold`` must be associative and commutative, since rows are folded per
    task first and the partial results merged later in any order.
    Returns ``key`` plus ``acc_cols``.
    """
    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        accs: dict = {}
        for b in batches:
            if b.empty:
                continue
            for k, rows in zip(b[key].tolist(), start(b)):
                accs[k] = fold(accs[k], rows) if k in accs else rows
        if accs:
            yield pd.DataFrame([(k, *v) for k, v in accs.items()], columns=[key, *acc_cols])

    def finish(k, acc):
        return (k, *acc)

    schema = f"{key} string, {acc_schema}"
    return merge_sorted(df.mapInPandas(partial, schema), key, acc_cols, fold, finish, schema)


class Accumulator:
    """A caller's aggregate with separate input, accumulator and result types."""

    def zero(self):
        raise NotImplementedError

    def add(self, acc, values: pd.Series):
        """Add a batch of input values (vectorised) to an accumulator."""
        raise NotImplementedError

    def merge(self, a, b):
        raise NotImplementedError

    def result(self, acc):
        raise NotImplementedError


def accumulate_by_key(df: DataFrame, key: str, value: str, agg: Accumulator,
                      acc_cols: list[str], acc_schema: str,
                      finish: Callable[[str, tuple], dict], out_schema: str) -> DataFrame:
    """Aggregate ``value`` per ``key`` with an :class:`Accumulator`, partials merged per key.

    Accumulators travel between the phases as the columns ``acc_cols``
    (typed by ``acc_schema``); ``finish(key, acc)`` gives the output row as a
    dict matching ``out_schema``.
    """
    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        accs: dict = {}
        for b in batches:
            for k, vals in b.groupby(key, sort=False)[value]:
                accs[k] = agg.add(accs.get(k, agg.zero()), vals)
        if accs:
            yield pd.DataFrame([(k, *v) for k, v in accs.items()], columns=[key, *acc_cols])

    mid = f"{key} string, {acc_schema}"
    return merge_sorted(df.mapInPandas(partial, mid), key, acc_cols, agg.merge,
                        lambda k, acc: tuple(finish(k, acc).values()), out_schema)


def merge_sorted(partials: DataFrame, key: str, acc_cols: list[str], merge: Callable,
                 finish: Callable, out_schema: str) -> DataFrame:
    """Merge partial accumulators per key: shuffle by key, sort, and fold runs of equal keys.

    One ``mapInPandas`` pass per partition carries the open key across Arrow
    batches, so the cost is one Python call per partial, not per group.
    """
    names = [f.strip().split()[0] for f in out_schema.split(",")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cur, acc = None, None
        out: list[tuple] = []
        for b in batches:
            accs = b[acc_cols].astype(object).where(b[acc_cols].notna(), None)
            for k, row in zip(b[key].tolist(), accs.itertuples(index=False, name=None)):
                if cur is not None and k == cur:
                    acc = merge(acc, row)
                else:
                    if cur is not None:
                        out.append(finish(cur, acc))
                    cur, acc = k, row
            if out:
                yield pd.DataFrame(out, columns=names)
                out = []
        if cur is not None:
            yield pd.DataFrame([finish(cur, acc)], columns=names)

    return partials.repartition(key).sortWithinPartitions(key).mapInPandas(run, out_schema)
