from __future__ import annotations

import os

import numpy as np
import pyarrow as pa

from tidemark.llm.language import (FILTERS, WIDTHS, WINDOW, ByteNetwork, document_languages, fit_languages,
                                   with_language)
from tidemark.llm.words import folded


def test_held_out_documents_get_their_language(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.1")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "lang")
    rows = document_languages(spark, data_dir).join(docs, "doc_id").collect()
    assert len(rows) == docs.count() and all(0 <= r.score <= 1 for r in rows)
    held_out = [r for r in rows if r.held_out and r.lang]
    assert sum(r.lang_pred == r.lang for r in held_out) > 0.97 * len(held_out)


def test_odd_rows(spark):
    docs = spark.createDataFrame(
        [(i, t * (i + 1), lang) for lang, t in (("xx", "ababa baba "), ("yy", "ododo dodo ")) for i in range(20)]
        + [(50, None, "xx"), (51, "", "yy"), (52, "12 %%", "yy"), (53, "dodo", None), (54, "ODODO " * 40_000, None),
           (55, "½ + ²", "xx")],
        "doc_id long, text string, lang string")
    network = fit_languages(docs)
    got = {r.doc_id: r.language.lang for r in with_language(docs.filter("doc_id >= 50"), network).collect()}
    assert got == {50: "und", 51: "und", 52: "und", 53: "yy", 54: "yy", 55: "und"}
    assert fit_languages(docs.filter("doc_id < 0")) is None
    assert {r.language.lang for r in with_language(docs, None).collect()} == {"und"}


def test_every_labelled_language_is_learned(spark):
    docs = spark.createDataFrame([(f"text {i}", f"l{i:03d}") for i in range(250) for _ in range(2)], "text string, lang string")
    assert len(fit_languages(docs, most_texts=1).languages) == 250


def test_windows_equal_a_plain_network():
    network = ByteNetwork.untrained(["a", "b", "c"])
    text = "Ein Haus, deux maisons und 3 more. " * 30
    low = folded(np.frombuffer(text.encode(), np.uint8)).tolist() + [0] * (max(WIDTHS) - 1)
    sizes = [w for w in sorted(WIDTHS, reverse=True) for _ in range(FILTERS)]
    total = np.zeros(3)
    for first in range(0, len(text), WINDOW):
        places = range(first, min(first + WINDOW, len(text)))
        largest = [max(sum(network.tables[k][low[at + k], f] for k in range(width)) for at in places)
                   for f, width in enumerate(sizes)]
        score = np.exp(np.tanh(largest) @ network.weights + network.bias)
        total += len(places) * score / score.sum()
    assert np.allclose(network.languages_of(pa.array([text]))[0], total / len(text), atol=1e-5)
