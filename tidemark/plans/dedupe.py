"""Record identity: copies of one record collapse to a single row."""

from __future__ import annotations

from pyspark.sql import DataFrame


def distinct_records(df: DataFrame, keys: list[str], columns: list[str] | None = None) -> DataFrame:
    """Keep one row per record key, after pruning to the columns a job needs.

    Copies of a record agree on every column, so a distinct over the pruned
    columns (which include the record id) keeps exactly one row per record.
    It runs as a hash aggregate, cheaper than keeping the first row per id,
    which Spark runs as a sort-based aggregate for string columns.  Rows are
    first shuffled by the record id, whatever the skew of users or URLs: there
    are few copies, so looking for them in the files' own parts would only fill
    the memory of each task with nearly all rows of its part.
    """
    if columns is not None:
        wanted = list(dict.fromkeys(list(keys) + list(columns)))
        df = df.select(*wanted)
    return df.repartition(*keys).distinct()
