"""Components are compared with those of numpy's eigenvalue solver on the exact covariance."""

import math
from fractions import Fraction

import numpy as np
import pytest

from tidemark.llm.bidiagonal import leading_singular_vectors
from tidemark.llm.whitening import embedding_components, fit_whitening, with_whitened

_random = np.random.default_rng(0)
_q, _p = (np.linalg.qr(_random.standard_normal((40, 40)))[0] for _ in range(2))


@pytest.mark.parametrize("matrix,rank", [
    (_random.standard_normal((40, 40)), 40), (np.eye(40), 40), (np.zeros((5, 5)), 0), (np.ones((6, 6)), 1),
    (np.array([[-3.0]]), 1), (_q @ np.diag([3] * 10 + [1] * 12 + [0] * 18) @ _p, 22),
    (_q @ np.diag(1 + np.arange(40) * 1e-13) @ _p, 40), (_q @ np.diag(10.0**-np.arange(40)) @ _p, 12)])
def test_singular_vectors(matrix, rank):
    squares, vectors = leading_singular_vectors(matrix, rank)
    expected = np.linalg.svd(matrix, compute_uv=False)**2
    assert len(squares) == rank
    if rank:
        assert np.abs(squares - expected[:rank]).max() < 1e-13 * expected[0]
        assert np.abs(matrix.T @ (matrix @ vectors) - vectors * squares).max() < 1e-13 * expected[0]
        assert np.abs(vectors.T @ vectors - np.eye(rank)).max() < 1e-13


def test_components_equal_those_of_the_exact_covariance(spark, tmp_path):
    random = np.random.default_rng(2)
    rows = [(i, (random.standard_normal(6) * [3, 1, 2, .5, .1, .2] + 9).tolist()) for i in range(300)]
    rows += [(1000 + i, [0.25] * 6) for i in range(100)]
    bad = [(1, None), (3, [1.0, None] * 3), (5, [float("nan")] * 6), (7, [float("-inf")] * 6)]
    spark.createDataFrame(rows + bad, "vec_id long, embedding array<float>").repartition(40).write.parquet(
        f"{tmp_path}/embeddings.parquet")
    kept = [(r.vec_id, tuple(math.floor(256 * x) for x in r.embedding)) for r in
            spark.read.parquet(f"{tmp_path}/embeddings.parquet").collect()
            if r.embedding and all(x is not None and math.isfinite(x) for x in r.embedding)]
    distinct = sorted({x for _, x in kept})
    n, sums = len(distinct), [sum(x) for x in zip(*distinct)]
    centred = [[Fraction(v) - Fraction(s, n) for v, s in zip(x, sums)] for x in distinct]
    covariance = np.array([[float(sum(x[i] * x[j] for x in centred) / n) for j in range(6)] for i in range(6)])
    values, vectors = np.linalg.eigh(covariance)

    found = embedding_components(spark, str(tmp_path)).collect()
    assert len(found) == 4 * len(kept) and {r.n for r in found} == {n}
    assert max(r.identity_error for r in found) < 1e-9
    whitened = {(r.vec_id, r.component): r for r in found}
    for component in range(1, 5):
        direction = vectors[:, -component] / math.sqrt(values[-component])
        expected = np.array([[v - s / n for v, s in zip(x, sums)] @ direction for _, x in kept])
        own = np.array([whitened[i, component].whitened for i, _ in kept])
        assert min(np.abs(own - expected).max(), np.abs(own + expected).max()) < 1e-8
        assert whitened[kept[0][0], component].explained == pytest.approx(values[-component] / np.trace(covariance), rel=1e-9)
    assert all(whitened[i, 1].deviation == sum((n * v - s)**2 for v, s in zip(x, sums)) for i, x in kept)


def test_odd_rows(spark, tmp_path):
    schema = "vec_id long, embedding array<double>, whitened string"
    spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert embedding_components(spark, str(tmp_path)).count() == 0
    same = spark.createDataFrame([(1, [1.0, 2.0], "a"), (1, [1.0, 2.0], "b"), (None, [], "c"), (2, [5.0], "d")], schema)
    model = fit_whitening(same)
    assert model.n == 1 and not model.explained
    # Points on a line vary in one direction only; huge components don't crash.
    line = spark.createDataFrame([(i, [float(i), 2.0 * i, 0.0], "a") for i in range(9)], schema)
    model = fit_whitening(line)
    assert model.explained == pytest.approx([1.0])
    assert [r.whitened for r in with_whitened(line, model, name="own").collect()] == ["a"] * 9
    huge = spark.createDataFrame([(1, [1e300, 1.0], "a"), (2, [-1e300, 2.0], "a")], schema)
    assert with_whitened(huge, fit_whitening(huge), name="own").count() == 2
