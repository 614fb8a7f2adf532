"""Turns a table of raw documents into packed training sequences.

Each stage takes the documents that the stage before it kept, and its result is stored
as Parquet before the next stage reads it:

1. ``quality``: drop documents whose text scores below 0.3.
2. ``exact copies``: of equal texts, keep the longest.
3. ``near copies``: keep one document of each group linked by similarity 0.8 or more.
4. ``personal data``: replace addresses and numbers of persons by placeholders.
5. ``packing``: cut the texts' tokens into sequences of 4096.

All stages but the last return the columns of the documents.  Repeated rows and rows
without an id are documents of their own.  An empty text is kept once.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.exact_copies import exact_copies
from tidemark.llm.near_copies import near_copies
from tidemark.llm.packing import pack_documents
from tidemark.llm.personal_data import fit_spans, with_masked_text
from tidemark.llm.quality import fit_quality, with_quality
from tidemark.llm.tables import free_name, read_table, stored


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    model = fit_quality(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
    score = free_name(docs, "quality_score")
    return with_quality(docs, model, score_col=score).filter(F.col(score) >= 0.3).drop(score)


def _numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """Give each row a key of its own that sorts by doc_id, nulls last; return the key's name too."""
    name = free_name(docs, "row_key")
    key = F.struct(F.col("doc_id").isNull().alias("no_id"), F.coalesce("doc_id", F.lit(0)).alias("id"),
                   F.monotonically_increasing_id().alias("row"))
    return stored(docs.withColumn(name, key), "numbered"), name


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    rows, key = _numbered(docs)
    kept = exact_copies(rows, id_col=key).filter("kept").select(key)
    return rows.join(kept, key, "left_semi").drop(key)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    rows, key = _numbered(docs)
    kept = near_copies(rows, id_col=key).filter("first").select(key)
    return rows.join(kept, key, "left_semi").drop(key)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    masked = with_masked_text(docs, fit_spans(docs))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality", keep_quality),
    ("exact copies", keep_one_exact_copy),
    ("near copies", keep_one_near_copy),
    ("personal data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
