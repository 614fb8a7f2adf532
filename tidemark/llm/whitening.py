"""Leading principal components of vectors, scaled to variance 1.

The covariance matrix is never formed, which would square the rounding errors.  Each task
reduces its centred rows block by block to the triangular factor of their QR decomposition,
and such factors are stacked and reduced again until one is left.  Its singular values
and right singular vectors are those of all rows together (see
:mod:`tidemark.llm.bidiagonal`).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.bidiagonal import leading_singular_vectors
from tidemark.llm.integer_vectors import finite, scaled, sums_of_squares
from tidemark.llm.tables import read_table, stored

#: Triangular factors that are stacked at a time, and rows of a block.
FACTORS, BLOCK = 32, 4096


@dataclass
class Whitening:
    """The number of vectors fitted and the sum of each dimension, then for each component a column that
    projects centred vectors to variance 1 and its share of all variance."""

    n: int
    sums: np.ndarray
    scale: int
    projection: np.ndarray
    explained: list[float]
    identity_error: float

    def centred(self, rows: np.ndarray) -> np.ndarray:
        """Whole-number rows less the mean, subtracted in two steps to keep all digits."""
        return (rows - self.sums // self.n) - (self.sums % self.n) / self.n


def _factor(rows: np.ndarray) -> np.ndarray:
    return np.linalg.qr(rows, mode="r")


def _frame(part: int, factor: np.ndarray) -> pd.DataFrame:
    return pd.DataFrame({"part": [part], "factor": [factor.astype("<f8").tobytes()]})


def _triangular_factor(rows: DataFrame, model: Whitening) -> np.ndarray:
    """R of the QR decomposition of all centred rows."""
    width = len(model.sums)

    def reduce_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        factor = np.zeros((0, width))
        for batch in batches:
            for first in range(0, len(batch), BLOCK):
                block = np.stack(batch["x"][first:first + BLOCK])
                factor = _factor(np.vstack([factor, model.centred(block)]))
        yield _frame(TaskContext.get().partitionId(), factor)

    def stacked(factors: pd.DataFrame) -> np.ndarray:
        # Made the same way whatever order the factors arrive in.
        return _factor(np.vstack([np.frombuffer(x, "<f8").reshape(-1, width)
                                  for x in factors.sort_values("part")["factor"]]))

    factors = stored(rows.mapInPandas(reduce_rows, "part int, factor binary"), "factors")
    while (count := factors.count()) > FACTORS:
        groups = factors.withColumn("group", F.pmod("part", F.lit(math.ceil(count / FACTORS))))
        factors = stored(groups.groupBy("group").applyInPandas(
            lambda key, x: _frame(int(key[0]), stacked(x)), "part int, factor binary"), "factors")
    return stacked(pd.DataFrame([r.asDict() for r in factors.collect()]))


def _identity_error(rows: DataFrame, model: Whitening) -> float:
    """The largest entry of the whitened rows' covariance less the identity, measured on all rows."""
    size = model.projection.shape[1]

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                white = model.centred(np.stack(batch["x"])) @ model.projection
                extended = np.column_stack([np.ones(len(white)), white])
                yield pd.DataFrame({"total": [(extended.T @ extended).ravel()]})

    places = range((size + 1)**2)
    sums = rows.mapInPandas(products, "total array<double>").agg(*(F.sum(F.col("total")[k]) for k in places)).first()
    total = np.array(list(sums)).reshape(size + 1, size + 1) / model.n
    covariance = total[1:, 1:] - np.outer(total[0, 1:], total[0, 1:])
    return float(np.abs(covariance - np.eye(size)).max())


def fit_whitening(vectors: DataFrame, vector_col: str = "embedding", components: int = 4, scale: int = 256) -> Whitening | None:
    """Find up to ``components`` leading components, largest variance first.

    Vectors become whole numbers, ``scale`` times each component rounded down, and equal ones
    count once.  :func:`finite` says which take part; those of another length than the longest
    don't.  There are fewer components where the vectors vary in fewer directions, and none for
    a single vector.  None if no vector is left.
    """
    @F.pandas_udf("array<long>")
    def whole(column: pd.Series) -> pd.Series:
        return pd.Series(list(scaled(column, scale)) if len(column) else [], dtype=object)

    vectors = finite(vectors.select(F.col(vector_col).cast("array<double>").alias("vector")), "vector")
    rows = stored(vectors.select(whole("vector").alias("x")).distinct(), "distinct-vectors")
    width = rows.agg(F.max(F.size("x"))).first()[0]
    if width is None:
        return None
    rows = rows.filter(F.size("x") == width)
    n, *sums = rows.agg(F.count("*"), *(F.sum(F.col("x")[k]) for k in range(width))).first()
    model = Whitening(n, np.array(sums, np.int64), scale, np.zeros((width, 0)), [], 0.0)
    factor = _triangular_factor(rows, model)
    square = np.zeros((width, width))
    square[:len(factor)] = factor
    squares, directions = leading_singular_vectors(square, components)
    if len(squares):
        model.projection = directions / np.sqrt(squares / n)
        model.explained = (squares / (factor**2).sum()).tolist()
        model.identity_error = _identity_error(rows, model)
    return model


def whitened(vector: Column, model: Whitening) -> Column:
    """A struct (deviation, components) for a vector.

    ``components`` are its coordinates of variance 1; ``deviation`` is the squared distance
    of ``n`` times the vector from the sum of all, in whole numbers.
    """
    @F.pandas_udf("deviation long, components array<double>")
    def project(column: pd.Series) -> pd.DataFrame:
        if not len(column):
            return pd.DataFrame({"deviation": [], "components": []})
        rows = scaled(column, model.scale)
        centred = model.centred(rows)
        return pd.DataFrame({"deviation": sums_of_squares(model.n * rows - model.sums, model.n * centred),
                             "components": list(centred @ model.projection)})

    return project(vector)


def with_whitened(vectors: DataFrame, model: Whitening, vector_col: str = "embedding", name: str = "whitened") -> DataFrame:
    """Add a column (deviation, components), see :func:`whitened`; rows without a usable vector go."""
    kept = finite(vectors, vector_col).filter(F.size(vector_col) == len(model.sums))
    return kept.withColumn(name, whitened(F.col(vector_col).cast("array<double>"), model))


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four leading whitened components of every embedding, one row for each."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    model = fit_whitening(vectors)
    if model is None or not model.explained:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, "
                                         "explained double, identity_error double")
    rows = with_whitened(vectors, model).select("vec_id", "whitened.deviation", F.posexplode("whitened.components")
                                                .alias("at", "whitened"))
    return rows.select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation",
                       "whitened", F.element_at(F.lit(model.explained), F.col("at") + 1).alias("explained"),
                       F.lit(model.identity_error).alias("identity_error"))
