from __future__ import annotations

import hashlib
import re

import pytest

from tidemark.llm.exact_copies import exact_copies, split_buckets

ROWS = [(1, "a b"), (2, "ab"), (3, "a  b"), (4, "c"), (5, None), (6, ""), (7, " \n"), (8, "ab "), (9, "é é"),
        (10, "éé"), (10, "éé"), (None, "c"), (11, "x" * 200_000), (12, "x" * 200_000), (3, "a  b")]


def expected(rows):
    groups = {}
    for i, t in rows:
        groups.setdefault(re.sub("[\x20\x09-\x0d]", "", t or ""), []).append((-len(t or ""), i is None, i))
    out = []
    for i, t in rows:
        text = re.sub("[\x20\x09-\x0d]", "", t or "")
        best = min(groups[text])
        out.append((i, best[2], len(groups[text]), hashlib.sha256(text.encode()).hexdigest()))
    return sorted(out, key=repr)


@pytest.mark.parametrize("key_bits", [64, 2, 1])
def test_copies_match_grouping_by_text_even_when_keys_collide(spark, key_bits):
    docs = spark.createDataFrame([(i, t, "extra", 1) for i, t in ROWS], "doc_id long, text string, kept string, length int")
    got = exact_copies(docs, key_bits=key_bits, capacity=1, max_depth=3).collect()
    assert sorted([(r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got], key=repr) == expected(ROWS)
    kept = [r.text_sha256 for r in got if r.kept]
    assert len(kept) == len(set(kept)) == len({r.text_sha256 for r in got})
    assert all(r.doc_id == r.keep_id for r in got if r.kept)


def test_empty_table(spark):
    assert exact_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_overfull_buckets_split_until_they_fit():
    directory = split_buckets({0: 5, 1: 5, 4: 1, 7: 1}, 3, 5)
    assert directory == [0, 1, 2, 2, 3, 3, 3, 3]
    assert split_buckets({}, 3, 5) == [0] * 8
