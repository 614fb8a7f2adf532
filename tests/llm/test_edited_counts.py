from __future__ import annotations

import os
import random

from tidemark.llm.edited_counts import recount, with_count_tree
from tidemark.llm.tokens import WordTokens

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_counts_after_edits_equal_those_of_the_edited_texts(spark):
    r = random.Random(1)
    texts = ["".join(r.choice(["ab", "é", " ", "\n", "12", "word ", "!"]) for _ in range(r.choice([0, 3, 900, 4000])))
             for _ in range(60)] + ["", None, "x" * 5000, " " * 3000]
    rows, after = [], []
    for i, text in enumerate(texts):
        cuts = sorted(r.sample(range(len(text or "") + 1), 2 * min(r.randint(0, 6), (len(text or "") + 1) // 2)))
        edits = [(a, b, r.choice(["", " ", "new", " a b ", "x" * 700])) for a, b in zip(cuts[::2], cuts[1::2])]
        new, at = "", 0
        for a, b, x in edits:
            new, at = new + (text or "")[at:a] + x, b
        after.append(new + (text or "")[at:])
        rows.append((i, text, edits or None, "extra"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, edits array<struct<start: long, end: long, new: string>>, "
                                       "sums string")
    counts = [[len(x) // 4 for x in WordTokens(PATH).ids([t or "" for t in some])] for some in (texts, after)]
    got = sorted(recount(with_count_tree(docs, PATH), PATH).collect())
    assert [r.tokens_before for r in got] == counts[0]
    assert [r.tokens_after for r in got] == counts[1]
    long = [r for r in got if r.n_edits == 1 and len(texts[r.doc_id] or "") > 3500 and texts[r.doc_id].strip("x ")]
    assert all(r.encoded_chars < len(texts[r.doc_id]) + 700 for r in long)
    assert recount(with_count_tree(docs.limit(0), PATH), PATH).count() == 0
