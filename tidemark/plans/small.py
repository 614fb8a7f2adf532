"""Broadcast only what has been measured to be small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import checkpoint_root


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Materialise ``df`` and mark it for broadcast when it has at most ``max_rows``.

    The table is written once as a reliable checkpoint in the shared checkpoint
    folder (which also cuts its lineage, so a lost executor does not recompute
    the aggregation behind it) and counted.  Above the bound the table is
    returned unmarked and the join it feeds stays a shuffle join.
    """
    checkpoint_root(df.sparkSession)
    small = df.checkpoint(eager=True)
    if small.count() <= max_rows:
        return F.broadcast(small)
    return small
