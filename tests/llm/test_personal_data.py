from __future__ import annotations

import hashlib
import os
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tidemark.llm.personal_data import (all_spans, document_personal_data, fit_spans, luhn, masked, pattern_spans, with_masked_text,
                                        with_personal_data)

PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def plain_spans(text):
    out = []
    for order, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": True, "ip": kind != "ip" or all(int(x) <= 255 for x in m[0].split(".")),
                    "card": 12 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]:
                out.append((m.start(), order, m.end(), kind))
    return [(a, b, kind) for a, _, b, kind in sorted(out)]


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(["@", ".", "1", "25", "256", "0001", "+", "-", " ", "(", ")", "a", "b.c", "é", "\n", "4111 1111",
                                 "11111111", "12.3.4.5", "x@y.z", "+1 (336) 555-3810"]), max_size=14).map("".join))
def test_patterns_match_their_plain_form(text):
    assert pattern_spans(text) == plain_spans(text)


@pytest.fixture(scope="module")
def field(spark, data_root):
    return fit_spans(spark.read.parquet(os.path.join(data_root, "sf0.1", "documents.parquet")))


def test_field_adds_other_forms_and_leaves_plain_numbers_alone(field):
    text = "Call 1 (336) 555-3810 now."  # made-up number
    assert pattern_spans(text) == [] and masked(text, all_spans(text, field)[1]) == "Call <phone> now."
    for clean in ("In 1998, 25 of 300 came.", "Version 2.0 of 2004.", 'token = "2abc3ff2ca8fb1e4c565a0eb63815530"', "a @ b"):
        assert all_spans(clean, field)[1] == []


def test_forms_far_into_long_texts_are_learned(spark):
    filler = "plain words " * 3000
    texts = [f"{filler} write to person{i}@mail{i}.example or +1 555 010 {1000 + i} today" for i in range(60)]  # made up
    field = fit_spans(spark.createDataFrame([(x,) for x in texts], "text string"))
    assert masked("Call 1 555 010 4321 now.", all_spans("Call 1 555 010 4321 now.", field)[1]) == "Call <phone> now."


def test_odd_texts(spark, field):
    long = "9" * 50_000 + " a@b.cd " + "@" * 50_000
    docs = spark.createDataFrame([(1, None, "k"), (2, "", "k"), (3, "Ünï a@b.cd x", "k"), (3, long, None)],
                                 "doc_id long, text string, kind string")
    rows = with_personal_data(docs, field).collect()
    assert [[(x.start, x.end, x.kind) for x in r.found if x.standard] for r in rows] == \
        [[], [], [(4, 10, "email")], [(50_001, 50_007, "email")]]
    assert [r.text for r in with_masked_text(docs, field).limit(3).collect()] == [None, "", "Ünï <email> x"]
    assert with_masked_text(docs, field).columns == docs.columns


def test_digests_of_all_documents(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{data_dir}/documents.parquet").collect()}
    rows = document_personal_data(spark, data_dir).collect()
    assert len(rows) == len(texts)
    for r in rows:
        spans = plain_spans(texts[r.doc_id])
        written = ",".join(f"{kind}:{a}:{b}" for a, b, kind in spans)
        assert r.base_sha256 == hashlib.sha256(written.encode()).hexdigest()
        assert (r.n_email, r.n_ip, r.n_card, r.n_phone) == tuple(sum(x[2] == k for x in spans) for k in PLAIN)
        assert set(filter(None, written.split(","))) <= set(r.spans.split(","))
    assert sum(len(r.spans) for r in rows) > 1000
