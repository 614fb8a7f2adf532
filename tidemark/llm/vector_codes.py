"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

Components are whole numbers, so codebooks and errors are exact and don't depend on how
the rows are spread.  A round assigns all parts in the tasks, which hand on one sum for
each entry, and the driver sees no more than these totals.

Nearest entries come from a geometric near-neighbour access tree over each codebook.  A
node has a few split points, every other entry belongs to the nearest of them, and the
node stores between which distances from each split point each subtree lies.  A query
skips a subtree if by these ranges all of it is farther away than an entry already seen.
The bounds are rounded outwards, and what is left is compared in whole numbers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.integer_vectors import finite, scaled, sums_of_squares
from tidemark.llm.tables import free_name, read_table, stored
from tidemark.plans.small import broadcast_if_small

#: Split points of a node, and relative rounding error that the bounds allow for.
SPLITS, ROUNDING = 16, 1e-12
#: Vectors that are assigned at a time.
BATCH = 4096


@dataclass
class _Node:
    """Split points, the subtree of each, and from split i to subtree j the least and largest distance."""

    splits: np.ndarray
    subtrees: list[_Node | None]
    low: np.ndarray
    high: np.ndarray


class EntryTree:
    """Finds the nearest of a codebook's entries, of equally near ones the first."""

    def __init__(self, entries: np.ndarray):
        self.entries, self.points = entries, entries.astype(np.float64)
        # Of equal entries only the first can be an answer.
        self.root = self._grow(np.sort(np.unique(entries, axis=0, return_index=True)[1]))

    def _squares(self, points: np.ndarray, members: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Squared distances between points and entries, and how far off each point's may be."""
        own, others = (points**2).sum(axis=1), self.points[members]
        lengths = (others**2).sum(axis=1)
        return own[:, None] + lengths - 2 * points @ others.T, ROUNDING * (own + lengths.max())

    def _grow(self, members: np.ndarray) -> _Node:
        # Each split point is the entry farthest from those before it.
        chosen = [0]
        nearest = self._squares(self.points[members], members[:1])[0][:, 0]
        while len(chosen) < min(SPLITS, len(members)):
            nearest[chosen] = -np.inf
            chosen.append(int(nearest.argmax()))
            nearest = np.minimum(nearest, self._squares(self.points[members], members[chosen[-1:]])[0][:, 0])
        splits = members[chosen]
        away, off = self._squares(self.points[members], splits)
        owner = away.argmin(axis=1)
        owner[chosen] = np.arange(len(chosen))
        least, most = np.sqrt(np.maximum(away - off[:, None], 0)), np.sqrt(np.maximum(away, 0) + off[:, None])
        low, high = np.zeros((2, len(splits), len(splits)))
        subtrees: list[_Node | None] = []
        for k in range(len(splits)):
            low[:, k], high[:, k] = least[owner == k].min(axis=0), most[owner == k].max(axis=0)
            below = np.setdiff1d(members[owner == k], splits)
            subtrees.append(self._grow(below) if len(below) else None)
        return _Node(splits, subtrees, low, high)

    def _visit(self, node: _Node, queries: np.ndarray, rows: np.ndarray, best: np.ndarray, seen: list) -> None:
        away, off = self._squares(queries[rows], node.splits)
        best[rows] = np.minimum(best[rows], away.min(axis=1) + off)
        near, split = np.nonzero(away - off[:, None] <= best[rows, None])
        seen.append((rows[near], node.splits[split], (away - off[:, None])[near, split]))
        least, most = np.sqrt(np.maximum(away - off[:, None], 0)), np.sqrt(np.maximum(away, 0) + off[:, None])
        closest = away.argmin(axis=1)
        # The subtree of the closest split point comes first, as it is likely to tighten the bound.
        for first in (True, False):
            for k, subtree in enumerate(node.subtrees):
                if subtree is None:
                    continue
                here = np.flatnonzero((closest == k) == first)
                reach = np.sqrt(best[rows[here], None]) * (1 + ROUNDING)
                apart = ((node.low[:, k] > (most[here] + reach) * (1 + ROUNDING))
                         | (node.high[:, k] * (1 + ROUNDING) < least[here] - reach)).any(axis=1)
                if not apart.all():
                    self._visit(subtree, queries, rows[here[~apart]], best, seen)

    def nearest(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each row of integers the nearest entry's index and its exact squared distance."""
        best, seen = np.full(len(queries), np.inf), []
        self._visit(self.root, queries.astype(np.float64), np.arange(len(queries)), best, seen)
        rows, entries, least = map(np.concatenate, zip(*seen))
        left = least <= best[rows]
        rows, entries = rows[left], entries[left]
        exact = sums_of_squares(queries[rows] - self.entries[entries])
        order = np.lexsort((entries, exact, rows))
        heads = order[np.searchsorted(rows[order], np.arange(len(queries)))]
        return entries[heads], exact[heads]


@dataclass
class Codebooks:
    """Whole-number entries by part, entry and position within the part."""

    entries: np.ndarray
    width: int
    scale: int

    def parts_of(self, column: pd.Series) -> np.ndarray:
        """Whole-number vectors by row, part and position; short last parts are filled up with zeros."""
        rows = scaled(column, self.scale)
        parts, _, size = self.entries.shape
        return np.pad(rows, ((0, 0), (0, parts * size - self.width))).reshape(len(rows), parts, size)

    def digest(self) -> str:
        """The SHA-256 of all entries' components in decimal, separated by commas."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def _part_sums(books: Codebooks):
    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        trees = [EntryTree(x) for x in books.entries]
        counts = np.zeros(books.entries.shape[:2], np.int64)
        sums = np.zeros(books.entries.shape, np.int64)
        for batch in batches:
            for first in range(0, len(batch), BATCH):
                rows = books.parts_of(batch["vector"][first:first + BATCH])
                for part, tree in enumerate(trees):
                    own, _ = tree.nearest(rows[:, part])
                    order = np.argsort(own, kind="stable")
                    used, heads = np.unique(own[order], return_index=True)
                    sums[part, used] += np.add.reduceat(rows[order, part], heads)
                    counts[part] += np.bincount(own, minlength=len(counts[part]))
        part, entry = np.nonzero(counts)
        if len(part):
            yield pd.DataFrame({"part": part, "entry": entry, "n": counts[part, entry], "sums": list(sums[part, entry])})

    return add


def fit_codebooks(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", parts: int = 4,
                  entries: int = 256, rounds: int = 4, scale: int = 1024) -> Codebooks | None:
    """Codebooks for ``parts`` equal consecutive parts, from ``rounds`` rounds over all vectors.

    Components are multiplied by ``scale`` and rounded down.  The first codebooks are the
    parts of the ``entries`` smallest ids.  Each round assigns every part to its nearest entry
    and moves the entry to the mean of its parts, rounded down; unused ones stay.  Vectors that
    :func:`finite` drops, and those of another length than that of the smallest id, take no
    part; None if none is left.  Repeated rows count each time.
    """
    rows = finite(vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector")), "vector")
    order = F.col("id").asc_nulls_last(), "vector"
    first = [r["vector"] for r in rows.orderBy(*order).limit(entries).collect()]
    if not first:
        return None
    width = len(first[0])
    rows = rows.filter(F.size("vector") == width)
    if any(len(x) != width for x in first):
        first = [r["vector"] for r in rows.orderBy(*order).limit(entries).collect()]
    size = -(-width // parts)
    books = Codebooks(np.zeros((parts, len(first), size), np.int64), width, scale)
    books.entries = books.parts_of(pd.Series(first)).transpose(1, 0, 2)
    for _ in range(rounds):
        totals = (rows.select("vector").mapInPandas(_part_sums(books), "part int, entry int, n long, sums array<long>")
                  .groupBy("part", "entry").agg(F.sum("n").alias("n"), F.array(*(F.sum(F.col("sums")[i]) for i in range(size)))
                                                .alias("sums")).collect())
        moved = books.entries.copy()
        for r in totals:
            moved[r["part"], r["entry"]] = np.array(r["sums"]) // r["n"]
        books.entries = moved
    return books


def code_of(vector: Column, books: Codebooks) -> Column:
    """A struct (code, error): two hex digits for each part, and the squared distance of all parts together."""
    @F.pandas_udf("code string, error long")
    def encode(columns: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        trees = [EntryTree(x) for x in books.entries]
        for column in columns:
            codes, errors = (np.zeros((len(column), len(trees)), kind) for kind in (np.uint8, np.int64))
            for first in range(0, len(column), BATCH):
                rows = books.parts_of(column[first:first + BATCH])
                for part, tree in enumerate(trees):
                    codes[first:first + BATCH, part], errors[first:first + BATCH, part] = tree.nearest(rows[:, part])
            most = np.iinfo(np.int64).max // len(trees)
            yield pd.DataFrame({"code": [x.tobytes().hex() for x in codes], "error": np.minimum(errors, most).sum(axis=1)})

    return encode(vector)


def with_codes(vectors: DataFrame, books: Codebooks, vector_col: str = "embedding", name: str = "coded") -> DataFrame:
    """Add a column (code, error), see :func:`code_of`, to the rows whose vector has a code; drop the others."""
    kept = finite(vectors, vector_col).filter(F.size(vector_col) == books.width)
    return kept.withColumn(name, code_of(F.col(vector_col).cast("array<double>"), books))


def summed_by(rows: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """Add the sum of ``value`` over all rows with the same ``key``; rows without one belong together."""
    other = free_name(rows, "key")
    totals = rows.groupBy(F.col(key).alias(other)).agg(F.sum(value).alias(name))
    return rows.join(broadcast_if_small(totals, 1_000_000), F.col(key).eqNullSafe(F.col(other)), "left").drop(other)


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The code of every embedding, its error, and the error of all embeddings with the same label."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding", "label")
    books = fit_codebooks(vectors)
    if books is None:
        return spark.createDataFrame([], "vec_id long, code string, error long, label_error long, codebooks_sha256 string")
    coded = stored(with_codes(vectors, books).select("vec_id", "label", "coded.code", "coded.error"), "codes")
    return summed_by(coded, "label", "error", "label_error").select(
        "vec_id", "code", "error", "label_error", F.lit(books.digest()).alias("codebooks_sha256"))
