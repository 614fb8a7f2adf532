"""Reading the corpus tables and keeping intermediate tables on shared storage."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.llm.words import slices
from tidemark.session import checkpoint_root


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def shared_folder(spark: SparkSession, name: str) -> str:
    """A path, not yet used, under the checkpoint folder that all executors reach."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    The result has no lineage, so a lost executor costs no recomputation, and every
    later reader sees the same rows.
    """
    path = shared_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until ``df`` has no such column in any case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def fold(id_col: str, folds: int) -> Column:
    """A row's fold, 0 to ``folds`` - 1: the CRC-32 of its id as text; -1 without an id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % folds, F.lit(-1))


def with_column_from_text(docs: DataFrame, text_col: str, name: str, kind: str, of_texts) -> DataFrame:
    """Add a column that ``of_texts()(texts)`` computes from slices of a text column.

    ``of_texts`` is called once in each task and returns a function of an Arrow string
    array.  An existing column called ``name`` is replaced.
    """
    kept = [c for c in docs.columns if c != name]
    schema = StructType([*docs.select(kept).schema, *docs.sparkSession.createDataFrame([], f"`{name}` {kind}").schema])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = of_texts()
        for part in (x for batch in batches for x in slices(batch, text_col)):
            columns = [part.column(c) for c in kept] + [compute(part.column(text_col))]
            yield pa.RecordBatch.from_arrays(columns, [*kept, name])

    return docs.mapInArrow(add, schema)
