from __future__ import annotations

import os

import numpy as np

from tidemark.llm import vector_search
from tidemark.llm.vector_search import embedding_neighbours, nearest_vectors


def exact(ids, vectors, query, k):
    scores = vectors @ vectors[ids.index(query)]
    return sorted(((-s, i) for i, s in zip(ids, scores) if i != query))[:k]


def test_recall_on_the_embeddings(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.1")
    rows = {r.vec_id: r.embedding for r in spark.read.parquet(f"{data_dir}/embeddings.parquet").collect()}
    ids, vectors = list(rows), np.array(list(rows.values()), float)
    found = {}
    for r in embedding_neighbours(spark, data_dir).collect():
        found.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    assert sorted(found) == [i for i in sorted(ids) if i % 20 == 0]
    hits = 0
    for query, got in found.items():
        want = exact(ids, vectors, query, 20)
        assert [x[0] for x in sorted(got)] == list(range(1, 21))
        assert all(abs(s - vectors[ids.index(i)] @ vectors[ids.index(query)]) < 1e-9 for _, i, s in got)
        hits += len({i for _, i in want} & {x[1] for x in got})
    assert hits >= 0.95 * 20 * len(found)


def test_recall_when_some_lists_are_not_scanned(spark):
    vectors = np.random.default_rng(5).standard_normal((12_000, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    rows = spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id long, embedding array<double>")
    found = {(r.query_id, r.vec_id) for r in nearest_vectors(rows, rows.filter("vec_id % 40 = 0")).collect()}
    ids = list(range(len(vectors)))
    want = {(q, i) for q in ids[::40] for _, i in exact(ids, vectors, q, 20)}
    assert len(found & want) >= 0.95 * len(want)


def test_odd_rows_ties_and_blocks(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", 50)
    same = [(i, [1.0, 2.0, 0.5], "x") for i in range(1, 400)]
    odd = [(500, None, "x"), (501, [], "x"), (502, [0.0] * 3, "x"), (503, [1.0, None, 1.0], "x"), (None, [1.0] * 3, "x"),
           (504, [float("nan"), 1.0, 1.0], "x"), (505, [float("inf"), 1.0, 1.0], "x"), (506, [1.0], "x"),
           (600, [-1.0, 0.0, 0.0], "x"), (1, [1.0, 2.0, 0.5], "x")]
    vectors = spark.createDataFrame(same + odd, "vec_id long, embedding array<float>, score string")
    rows = nearest_vectors(vectors, vectors.filter("vec_id in (3, 503, 600)"), k=5).collect()
    got = sorted((r.query_id, r.rank, r.vec_id) for r in rows)
    assert got == [(3, 1, 1), (3, 2, 2), (3, 3, 4), (3, 4, 5), (3, 5, 6), (600, 1, 1), (600, 2, 2), (600, 3, 3),
                   (600, 4, 4), (600, 5, 5)]
    assert nearest_vectors(vectors.filter("vec_id < 0"), vectors).count() == 0
