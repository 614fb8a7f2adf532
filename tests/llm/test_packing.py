from __future__ import annotations

import os
import zlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tidemark.llm.cutting_stock import pack_patterns
from tidemark.llm.packing import pack_documents
from tidemark.llm.tokens import WordTokens

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
TOKENS = WordTokens(PATH)


def test_every_id_lies_in_one_piece_and_sequences_have_no_gaps(spark):
    texts = ["", None, "One two.", "a\x1cb c\x85d", "It's Über ΣΑΣ 12 <|endoftext|>x", "word " * 9000] + \
            [f"text {i} " * (i % 97) for i in range(400)]
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)] + [(3, texts[3], 5), (None, "x", 5)],
                                 "doc_id long, text string, length int")
    rows = pack_documents(docs, PATH, capacity=256).collect()
    tokenizer, found, sequences = Tokenizer.from_file(PATH), {}, {}
    for r in rows:
        found.setdefault(r.doc_id, set()).add((r.start, r.length, r.ids_crc32, r.doc_tokens))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for i, t in [*enumerate(texts), (None, "x")]:
        ids = np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [2], "<u4")
        assert found[i] == {(a, min(256, len(ids) - a), zlib.crc32(ids[a:a + 256].tobytes()), len(ids))
                            for a in range(0, len(ids), 256)}
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 256
    assert sum(r.length for r in rows) > 0.95 * 256 * len(sequences)


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), PATH).count() == 0


def test_patterns_hold_all_items_and_waste_little():
    random = np.random.default_rng(1)
    sizes = np.unique(random.integers(1, 120, 80))
    counts = random.integers(1, 3000, len(sizes))
    patterns = pack_patterns(sizes, counts, 256)
    assert all(x @ sizes <= 256 for _, x in patterns)
    assert (sum(n * x for n, x in patterns) >= counts).all()
    assert sum(n for n, _ in patterns) <= 1.01 * (counts @ sizes) / 256 + 2


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(), max_size=4))
def test_word_tokens_equal_those_of_whole_texts(texts):
    assert [np.frombuffer(x, "<u4").tolist() for x in TOKENS.ids(texts)] == \
        [TOKENS.tokenizer.encode(x, add_special_tokens=False).ids for x in texts]
