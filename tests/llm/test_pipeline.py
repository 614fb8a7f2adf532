from __future__ import annotations

import pytest

import corpus_pipeline


@pytest.fixture(scope="module")
def made(spark, tmp_path_factory):
    """Made-up documents: good texts, copies, an edited copy, shouted junk and odd rows."""
    folder = tmp_path_factory.mktemp("made")
    good = [" ".join(f"{w}{i}x{k}" for k in range(8) for w in "some words of text about things that are written".split()) + "."
            for i in range(12)]
    rows = [(i, t, "en", "a", len(t)) for i, t in enumerate(good)]
    rows += [(20, good[0] + " ", "en", "b", 1), (21, good[1].replace("text1x3", "word", 1), "en", "b", 1),
             (22, good[2] + " Write to a.b@c.de.", "en", None, None), (None, None, None, None, None)]
    rows += [(30 + i, f"BUY!! NOW{i}!! CHEAP!! " * 20, "en", "a", 3) for i in range(12)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long") \
        .selectExpr("*", "doc_id AS row_key", "'mine' AS Quality_Score", "'mine' AS masked_text") \
        .write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i < 12), 0) for i in [*range(11), *range(30, 41)]],
                          "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def test_each_stage_acts_and_keeps_the_columns(spark, made):
    docs = spark.read.parquet(f"{made}/documents.parquet")
    columns, kept = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, made), "test")
        assert docs.columns == columns
        rows = docs.collect()
        assert all((r.row_key, r.Quality_Score, r.masked_text) == (r.doc_id, "mine", "mine") for r in rows)
        kept[name] = {r.doc_id: r.text for r in rows}
    assert not any(i and i >= 30 for i in kept["quality"]) and set(range(12)) <= set(kept["quality"])
    assert set(kept["quality"]) - set(kept["exact copies"]) == {0}  # 20 is longer
    assert set(kept["exact copies"]) - set(kept["near copies"]) == {21, 22}
    assert set(kept["personal data"]) == set(kept["near copies"])


def test_run_packs_what_is_left(spark, made):
    rows = corpus_pipeline.run(spark, made).collect()
    assert {r.doc_id for r in rows} >= set(range(1, 12)) and all(r.length <= 4096 for r in rows)
