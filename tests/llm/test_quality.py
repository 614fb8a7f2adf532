from __future__ import annotations

import os

from pyspark.sql import functions as F

from tidemark.llm.quality import document_quality, fit_quality, with_quality


def test_held_out_documents_are_ranked_by_their_label(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    got = document_quality(spark, data_dir)
    assert got.count() == spark.read.parquet(f"{data_dir}/documents.parquet").count()
    rows = got.filter("held_out").join(labels, "doc_id").select("score", "quality", "predicted").collect()
    good, bad = ([r.score for r in rows if r.quality == q] for q in (1, 0))
    auc = sum((g > b) + (g == b) / 2 for g in good for b in bad) / (len(good) * len(bad))
    assert len(bad) > 5 and auc > 0.97
    assert sum(r.predicted == r.quality for r in rows) > 0.93 * len(rows)


def test_odd_rows_and_missing_labels(spark):
    docs = spark.createDataFrame([(1, "a b c", 1.0), (1, "a b c", 1.0), (None, None, None), (3, "", 2.0),
                                  (4, "word " * 50_000, 0.0)], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(1, 1), (3, None), (None, 0)], "doc_id long, quality int")
    rows = with_quality(docs, fit_quality(docs, labels)).collect()
    assert len(rows) == 5 and all(0 <= r.score <= 1 for r in rows)
    none = fit_quality(docs, labels.filter("false"))
    assert {r.score for r in with_quality(docs, none).collect()} == {0.5}
    assert with_quality(docs.filter(F.lit(False)), none).count() == 0
