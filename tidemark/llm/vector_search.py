"""Nearest vectors by inner product, with distances abandoned part-way.

Vectors get one more component that gives all of them the same length, so the largest
inner product is the smallest distance.  A random rotation then spreads each vector's
length evenly over its components: the distance over the first few, scaled up, estimates
the whole one.  Vectors lie in lists around sampled centres.  A query scans its nearest
lists in column blocks, and after each block a hypothesis test drops the candidates whose
partial distance already shows that they aren't among the nearest.

A list with many vectors is cut into blocks that are scanned by different tasks, so a
vector that makes up a third of all rows is no burden.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark.llm.tables import read_table, stored

#: Vectors that one task scans at a time, and columns that are added between tests.
BLOCK_ROWS, COLUMNS = 4000, 32


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a**2).sum(axis=1)[:, None] + (b**2).sum(axis=1) - 2 * a @ b.T


@dataclass
class VectorIndex:
    """A rotation, the longest vector's squared length, the lists' centres, and some rotated vectors."""

    rotation: np.ndarray
    longest: float
    centres: np.ndarray
    sample: np.ndarray

    def rotated(self, vectors: np.ndarray, query: bool = False) -> np.ndarray:
        """Vectors of equal length in rotated space; a query's length is made equal too."""
        squares = (vectors**2).sum(axis=1, keepdims=True)
        if query:
            vectors, last = vectors * np.sqrt(self.longest / squares), np.zeros_like(squares)
        else:
            last = np.sqrt(np.maximum(self.longest - squares, 0))
        return (np.hstack([vectors, last]) @ self.rotation).astype(np.float32)

    def nearest_lists(self, rotated: np.ndarray, n: int) -> np.ndarray:
        away = (self.centres**2).sum(axis=1) - 2 * rotated @ self.centres.T
        return np.argsort(away, axis=1, kind="stable")[:, :n]

    def limits(self, rotated: np.ndarray, k: int) -> np.ndarray:
        """Squared distances that a query's ``k`` nearest vectors don't exceed: those within the sample."""
        if len(self.sample) < k:
            return np.full(len(rotated), np.inf)
        return np.partition(squared_distances(rotated, self.sample), k - 1, axis=1)[:, k - 1] * (1 + 1e-5) + 1e-6


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Rows (id, vector) whose vector has finite components that aren't all zero, one for each id."""
    good = (F.size("vector") > 0) & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    return (rows.filter(F.col("id").isNotNull() & F.col("vector").isNotNull() & good & F.exists("vector", lambda x: x != 0))
            .groupBy("id").agg(F.max("vector").alias("vector")))


def fit_index(rows: DataFrame, most_sampled: int = 20_000, most_lists: int = 4096, rounds: int = 6) -> VectorIndex:
    """Find centres by k-means on at most ``most_sampled`` vectors, chosen by the hash of their ids.

    There is a list for about every 400 vectors, up to ``most_lists``.
    """
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    count, longest = rows.agg(F.count("*"), F.max(square)).first()
    sample = [r["vector"] for r in rows.orderBy(F.xxhash64("id"), "id").limit(most_sampled).collect()]
    random = np.random.default_rng(11)
    width = len(sample[0]) + 1
    rotation, _ = np.linalg.qr(random.standard_normal((width, width)))
    index = VectorIndex(rotation, longest, np.zeros((0, width)), np.zeros((0, width)))
    points = index.rotated(np.array(sample))
    index.sample = points
    lists = min(most_lists, max(1, count // 400), len(points))
    index.centres = points[random.choice(len(points), lists, replace=False)]
    for _ in range(rounds):
        own = index.nearest_lists(points, 1)[:, 0]
        sums, sizes = np.zeros_like(index.centres), np.bincount(own, minlength=lists)
        np.add.at(sums, own, points)
        index.centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], index.centres)
    return index


def scan(query: np.ndarray, points: np.ndarray, limit: np.ndarray, doubt: float = 1.2) -> tuple[np.ndarray, np.ndarray]:
    """The (query, point) pairs of rotated vectors whose squared distance is within the query's limit.

    After each block of columns a pair goes on only while its partial distance, scaled up, is
    at most 1 + doubt / sqrt(columns seen) times the limit: beyond that it is unlikely to
    be near.
    """
    width = query.shape[1]
    seen = min(COLUMNS, width)

    def within(part: np.ndarray, most: np.ndarray) -> np.ndarray:
        slack = (1 + doubt / math.sqrt(seen)) ** 2 if seen < width else 1
        return part * (width / seen) <= most * slack

    part = squared_distances(query[:, :seen], points[:, :seen])
    a, b = np.nonzero(within(part, limit[:, None]))
    part = part[a, b]
    while seen < width:
        more = slice(seen, seen + COLUMNS)
        part = part + ((query[a, more] - points[b, more])**2).sum(axis=1)
        seen = min(seen + COLUMNS, width)
        left = within(part, limit[a])
        a, b, part = a[left], b[left], part[left]
    return a, b


def _search_block(index: VectorIndex, k: int):
    def search(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        empty = pd.DataFrame({"query": [], "id": [], "score": []})
        if not len(queries) or not len(rows):
            return empty
        rows = rows.sort_values("id", ignore_index=True)
        asked, vectors = np.stack(queries["vector"]), np.stack(rows["vector"])
        points, ids, names = index.rotated(vectors), rows["id"].to_numpy(), queries["query"].to_numpy()
        limits, out = queries["most"].to_numpy(), []
        for first in range(0, len(asked), 256):
            part, own = asked[first:first + 256], names[first:first + 256]
            a, b = scan(index.rotated(part, query=True), points, limits[first:first + 256])
            a, b = a[own[a] != ids[b]], b[own[a] != ids[b]]
            score = np.concatenate([(part[a[i:i + 65536]] * vectors[b[i:i + 65536]]).sum(axis=1)
                                    for i in range(0, len(a), 65536)] or [np.zeros(0)])
            order = np.lexsort((ids[b], -score, a))
            a, b, score = a[order], b[order], score[order]
            best = np.arange(len(a)) - np.searchsorted(a, a) < k
            out.append(pd.DataFrame({"query": own[a[best]], "id": ids[b[best]], "score": score[best]}))
        return pd.concat(out)

    return search


def nearest_vectors(vectors: DataFrame, queries: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                    k: int = 20, share: float = 0.8, least_lists: int = 16) -> DataFrame:
    """For each row of ``queries`` the ``k`` rows of ``vectors`` with the largest inner product.

    A query scans ``share`` of the lists, and at least ``least_lists``; it doesn't find the
    vector with its own id.  Vectors that are null, empty, zero or have null or infinite
    components take no part, nor do those without an id or of another length than most; rows
    that repeat an id count once.  An empty table gives an empty result.

    Returns query_id, rank (from 1), ``id_col`` and score; equal scores go by id.
    """
    kind = vectors.schema[id_col].dataType.simpleString()
    rows = usable(vectors, id_col, vector_col)
    widths = rows.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    if widths is None:
        return vectors.sparkSession.createDataFrame([], f"query_id {kind}, rank int, {id_col} {kind}, score double")
    same = F.size("vector") == widths["width"]
    rows = stored(rows.filter(same), "vectors")
    index = fit_index(rows)
    lists = min(len(index.centres), max(least_lists, math.ceil(share * len(index.centres))))

    def assign(n: int, query: bool):
        @F.pandas_udf("array<int>")
        def nearest(column: pd.Series) -> pd.Series:
            if not len(column):
                return pd.Series([], dtype=object)
            return pd.Series(list(index.nearest_lists(index.rotated(np.stack(column), query), n).astype(np.int32)))
        return nearest("vector")

    placed = stored(rows.withColumn("list", assign(1, False)[0]), "vector-lists")
    @F.pandas_udf("double")
    def limit(column: pd.Series) -> pd.Series:
        # Twice as many as asked for, as some of the nearest may lie in lists that aren't scanned.
        parts = [index.limits(index.rotated(np.stack(column[i:i + 256]), query=True), 2 * k + 2)
                 for i in range(0, len(column), 256)]
        return pd.Series(np.concatenate(parts) if parts else [], dtype=float)

    sizes = {r["list"]: r["count"] for r in placed.groupBy("list").count().collect()}
    blocks = F.element_at(F.lit([math.ceil(sizes.get(i, 0) / BLOCK_ROWS) for i in range(len(index.centres))]), F.col("list") + 1)
    placed = placed.withColumn("block", F.pmod(F.xxhash64("id"), blocks).cast("int"))
    asked = usable(queries, id_col, vector_col).filter(same).select(F.col("id").alias("query"), "vector", limit("vector").alias("most"))
    asked = (asked.withColumn("list", F.explode(assign(lists, True))).filter(blocks > 0)
             .withColumn("block", F.explode(F.sequence(F.lit(0), blocks - 1))))
    found = (asked.groupBy("list", "block").cogroup(placed.groupBy("list", "block"))
             .applyInPandas(_search_block(index, k), f"query {kind}, id {kind}, score double"))
    best = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select(F.col("query").alias("query_id"), "rank", F.col("id").alias(id_col), "score"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_vectors(vectors, vectors.filter("vec_id % 20 = 0"))
