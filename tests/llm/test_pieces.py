from __future__ import annotations

import os

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tidemark.llm.pieces import Pieces, with_decoded, with_pieces

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
PIECES = Pieces(PATH)


def assert_same(texts):
    ids = PIECES.encode(texts)
    assert [np.frombuffer(x, "<u4").tolist() for x in ids] == [PIECES.model.encode(x) for x in texts]
    assert [PIECES.decode(x) for x in ids] == texts


@settings(max_examples=500, deadline=None)
@given(st.lists(st.text(st.characters(exclude_characters="\0▁", exclude_categories=["Cs"]), max_size=30), max_size=5))
def test_ids_equal_the_library_s(texts):
    assert_same(texts)


def test_ids_of_documents_equal_the_library_s(spark, data_root):
    rows = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet")).collect()
    assert_same([r.text for r in rows if r.text] + ["a  b   c", " x ", "   ", "<s> <0x41>", "y" * 5000, "aaaa" * 60])


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, "a"), (2, "", "a"), (2, "", "a"), (3, "Grün 語\n", None)], "doc_id long, text string, ids string")
    rows = with_decoded(with_pieces(docs, PATH), PATH, name="back").collect()
    assert [(r.doc_id, r.back) for r in rows] == [(1, ""), (2, ""), (2, ""), (3, "Grün 語\n")]
