from __future__ import annotations

import random
import re

import pytest

from tidemark.llm import near_copies as module
from tidemark.llm.near_copies import choose_bands, near_copies


def shingles(text):
    words = re.findall(r"[^\W_]+", text.lower())
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else {text}


def brute_force(rows):
    sets = [shingles(t or "") for _, t in rows]
    linked = [[j for j in range(len(rows)) if j != i and len(a & sets[j]) >= 0.8 * len(a | sets[j])]
              for i, a in enumerate(sets)]
    out, seen = {}, set()
    for i in range(len(rows)):
        if i in seen:
            continue
        group, todo = {i}, [i]
        while todo:
            new = set(linked[todo.pop()]) - group
            group |= new
            todo += new
        seen |= group
        for j in group:
            out[j] = min(rows[k][0] for k in group), len(linked[j])
    return sorted((rows[j][0], *out[j]) for j in out)


def made_rows():
    """Texts of made-up words: edited copies, repeated rows, shared passages and odd texts."""
    r = random.Random(3)
    word = lambda: "".join(r.choice("abcdeé") for _ in range(r.randint(2, 7)))
    rows, i = [], 0
    passage = " ".join(word() for _ in range(60))
    for _ in range(25):
        words = [word() for _ in range(r.randint(40, 200))]
        for _ in range(r.randint(1, 5)):
            copy = list(words)
            for _ in range(r.randint(0, 6)):
                copy[r.randrange(len(copy))] = word()
            rows.append((i := i + 1, " ".join(copy) + (" " + passage if r.random() < 0.3 else "")))
    odd = ["", None, "!!", "!!", "??", "one", "One.", "two words", "Été à Paris", "été à paris", "x " * 30_000]
    return rows + [(i + 1 + k, t) for k, t in enumerate(odd)] + rows[:3]


@pytest.mark.parametrize("block", [1500, 2])
def test_links_and_classes_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(module, "BLOCK_TEXTS", block)
    rows = made_rows()
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in rows], "doc_id long, text string, row int, node string")
    got = near_copies(docs).collect()
    assert sorted((r.doc_id, r.class_id, r.n_links) for r in got) == brute_force(rows)
    assert sorted(r.class_id for r in got if r["first"]) == sorted({r.class_id for r in got})


def test_repeated_rows_are_compared_once(spark, monkeypatch):
    sizes = spark.sparkContext.accumulator(0)
    compare = module._compare

    def counted(width, similarity):
        inner = compare(width, similarity)

        def run(group):
            sizes.add(len(group))
            return inner(group)
        return run

    monkeypatch.setattr(module, "_compare", counted)
    text = " ".join(f"w{i}" for i in range(60))
    docs = spark.createDataFrame([(1, text)] * 300 + [(2, text)] * 20 + [(3, text + " more")], "doc_id long, text string")
    assert {(r.doc_id, r.class_id, r.n_links) for r in near_copies(docs).collect()} == {(1, 1, 320), (2, 1, 320), (3, 1, 320)}
    assert sizes.value == 2


def test_empty_table(spark):
    assert near_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_bands_reach_the_recall():
    bands, rows = choose_bands(0.8, 0.999)
    assert 1 - (1 - 0.8**rows) ** bands >= 0.999
    assert bands * rows <= 128
