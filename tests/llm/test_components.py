from __future__ import annotations

import random

from tidemark.llm.components import connected_components


def test_chains_stars_and_random_graphs(spark):
    r = random.Random(5)
    edges = [(i, i + 1) for i in range(40)] + [(100, 101 + i) for i in range(30)] + [(200, 200)]
    edges += [(300 + r.randrange(60), 300 + r.randrange(60)) for _ in range(45)]
    root = {x: x for e in edges for x in e}

    def find(x):
        return x if root[x] == x else find(root[x])

    for a, b in edges:
        root[find(a)] = find(b)
    got = {r.node: r.label for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert set(got) == {x for a, b in edges if a != b for x in (a, b)}
    assert all((got[x] == got[y]) == (find(x) == find(y)) for x in got for y in got)


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
