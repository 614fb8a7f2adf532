"""Vectors with whole-number components, and exact sums of their squares."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Scaled components beyond this size, either way, count as this.
MOST = 2**40
_LONG = np.iinfo(np.int64).max


def finite(vectors: DataFrame, vector_col: str) -> DataFrame:
    """The rows whose vector isn't null or empty and has neither null nor non-finite components."""
    return vectors.filter((F.size(vector_col) > 0) & F.forall(
        vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))


def scaled(column: pd.Series, scale: int) -> np.ndarray:
    """Each component times ``scale``, rounded down, one row for each vector."""
    return np.clip(np.floor(np.stack(column).astype(np.float64) * scale), -MOST, MOST).astype(np.int64)


def sums_of_squares(rows: np.ndarray, about: np.ndarray | None = None) -> np.ndarray:
    """The exact sum of squares of each row of integers, or the largest long where it doesn't fit.

    ``about`` are the same rows as floating-point numbers, for integers that may have overflowed.
    """
    expected = ((rows if about is None else about).astype(np.float64)**2).sum(axis=1)
    # Sums that overflow on the way still come out right if the total fits.
    exact = (rows * rows).sum(axis=1)
    return np.where(np.abs(exact - expected) <= 1e-6 * expected, exact, _LONG)
