"""Codes are compared with a plain search over all entries, in whole numbers."""

import hashlib
import math

import numpy as np
import pytest

from tidemark.llm.vector_codes import EntryTree, embedding_codes, fit_codebooks, with_codes


def nearest(part, entries):
    return min((sum((a - b)**2 for a, b in zip(part, e)), k) for k, e in enumerate(entries))


def plain_codes(rows):
    """(id, code, error) and the codebooks of rows (id, vector), by the definition."""
    rows = sorted((i, [math.floor(1024 * x) for x in v]) for i, v in rows)
    size = len(rows[0][1]) // 4
    cut = [(i, [v[k * size:(k + 1) * size] for k in range(4)]) for i, v in rows]
    books = [[v[k] for _, v in cut[:256]] for k in range(4)]
    for _ in range(4):
        new = []
        for k, book in enumerate(books):
            own = {}
            for _, v in cut:
                own.setdefault(nearest(v[k], book)[1], []).append(v[k])
            new.append([[sum(x) // len(own[e]) for x in zip(*own[e])] if e in own else old for e, old in enumerate(book)])
        books = new
    out = {}
    for i, v in cut:
        found = [nearest(v[k], books[k]) for k in range(4)]
        out[i] = "".join(f"{k:02x}" for _, k in found), sum(d for d, _ in found)
    return out, books


@pytest.mark.parametrize("width,spread", [(2, 3), (4, 50), (16, 2000), (3, 2**40)])
def test_the_tree_finds_the_first_of_the_nearest_entries(width, spread):
    random = np.random.default_rng(width)
    entries = random.integers(-spread, spread, (256, width))
    queries = np.concatenate([random.integers(-spread, spread, (300, width)), entries[:40]])
    own, away = EntryTree(entries).nearest(queries)
    expected = [nearest(q, entries.tolist()) for q in queries.tolist()]
    assert own.tolist() == [k for _, k in expected]
    assert away.tolist() == [min(d, 2**63 - 1) for d, _ in expected]


def test_subtrees_are_skipped():
    random = np.random.default_rng(4)
    centres = random.integers(-10_000, 10_000, (16, 8))
    entries = (centres[:, None] + random.integers(-50, 50, (16, 16, 8))).reshape(-1, 8)
    tree, visits = EntryTree(entries), []
    visit = tree._visit
    tree._visit = lambda node, queries, rows, *rest: (visits.append(len(rows)), visit(node, queries, rows, *rest))
    tree.nearest(entries)
    assert sum(visits) < 3 * len(entries)


def test_codes_equal_those_of_a_plain_search(spark, tmp_path):
    random = np.random.default_rng(1)
    rows = [(i, (random.standard_normal(8) / 3).tolist(), i % 3 if i % 5 else None) for i in range(0, 800, 2)]
    rows += [(1001 + i, [0.25] * 8, 7) for i in range(90)]
    bad = [(1, None, 1), (3, [1.0, None] * 4, 1), (5, [float("nan")] * 8, 1), (7, [float("inf")] * 8, 1), (9, [], 1)]
    spark.createDataFrame(rows + bad, "vec_id long, embedding array<float>, label int").repartition(3).write.parquet(
        f"{tmp_path}/embeddings.parquet")
    kept = {r.vec_id: r for r in spark.read.parquet(f"{tmp_path}/embeddings.parquet").collect() if r.vec_id not in {1, 3, 5, 7, 9}}
    expected, books = plain_codes([(i, r.embedding) for i, r in kept.items()])
    found = {r.vec_id: r for r in embedding_codes(spark, str(tmp_path)).collect()}
    assert {i: (r.code, r.error) for i, r in found.items()} == expected
    for label in (None, 0, 1, 2, 7):
        ids = [i for i, r in kept.items() if r.label == label]
        assert {found[i].label_error for i in ids} == {sum(expected[i][1] for i in ids)}
    text = ",".join(str(x) for book in books for entry in book for x in entry)
    assert {r.codebooks_sha256 for r in found.values()} == {hashlib.sha256(text.encode()).hexdigest()}


def test_odd_rows(spark, tmp_path):
    schema = "vec_id long, embedding array<double>, label int, coded string, Code string"
    spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert embedding_codes(spark, str(tmp_path)).count() == 0
    # Repeated and missing ids, another length, a width that four doesn't divide, huge numbers, clashing names.
    rows = [(1, [0.5, 1.0, 2.0, 1e300, 3.0], 1, "x", "y"), (1, [0.5, 1.0, 2.0, 1e300, 3.0], 1, "x", "y"),
            (None, [0.0] * 5, None, "x", "y"), (2, [1.0], 1, "x", "y")]
    table = spark.createDataFrame(rows, schema)
    books = fit_codebooks(table)
    found = with_codes(table, books, name="own").collect()
    assert len(found) == 3 and {r.coded for r in found} == {"x"}
    assert all(r.own.error == 0 and len(r.own.code) == 8 for r in found)
