"""Counts are compared with plain versions by their definitions; the lines are made up for the tests."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from tidemark.llm.line_rules import LineRules, document_line_rules, judged, with_line_rules

PROSE = "The old mill stands by the river, and every spring its wheel turns again with the first high water."
SPACES = "\x20\x09\x0a\x0b\x0c\x0d"


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    lines = text.split("\n")
    return {"n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": sum(x in "#*$%&|<>" for x in text),
            "n_dup_lines": sum(x in lines[:k] and bool(x.strip(SPACES)) for k, x in enumerate(lines)),
            "n_repeat_words": len(repeated), "failed": len(words) < 20 or 100 * len(repeated) > 30 * len(words)}


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(["a", "b", "ü", " ", "  ", "\n", "\t", "\x1c", "\xa0", " ", "#", "|", "a b a b a b a b a", "."]),
                max_size=60).map("".join))
def test_counts_equal_plain_ones(text):
    found = judged(text, LineRules())
    assert {k: found[k] for k in plain_counts(text)} == plain_counts(text)


def test_lines_that_are_not_prose_go():
    bad = ["Home | News | Sport | Contact | About us.", "Buy### now$$$ cheap*** watches&&& online%%% today!!",
           "All rights reserved.", "Please accept cookies to go on.", "spam spam spam spam spam spam spam spam ham eggs.",
           "one one two two three three four four five five so.", "A heading without an end"]
    found = judged("\n".join([PROSE, *bad, PROSE + " So it goes."]), LineRules())
    assert found["text"] == PROSE + "\n" + PROSE + " So it goes."
    assert not judged("\n".join([*bad, *bad[::-1]]), LineRules())["kept"]


def test_clean_texts_stay():
    for text in (f"{PROSE}\n\nIn winter it rests, and the miller mends", f"{PROSE}\nAll rights reserved.", "”Is it so?” he asked. " + PROSE,
                 "这 是 一 个 很 长 的 句 子 , 有 许 多 不 同 的 字 在 里 面 吗 。", PROSE + " It cost $5, or 10% less & no more."):
        found = judged(text, LineRules())
        assert found["kept"] and found["words_left"] > 15, text


def test_odd_rows(spark, tmp_path):
    long = " ".join(f"word{i}" for i in range(200_000)) + "."
    rows = [(1, None, "x"), (1, "", "x"), (None, PROSE + " So it goes.", None), (2, long, "x"), (3, PROSE + " Yes.", "x"),
            (3, PROSE + " Yes.", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string")
    found = with_line_rules(docs).collect()
    assert [(r.doc_id, r.text, r.kept) for r in found] == rows
    assert [r.judged.kept for r in found] == [False, False, True, True, True, True]
    docs.filter("false").write.parquet(f"{tmp_path}/documents.parquet")
    assert document_line_rules(spark, str(tmp_path)).count() == 0
