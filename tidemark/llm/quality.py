"""Text quality by a vote of the nearest labelled documents in a latent-semantic space.

A document's terms are runs of four characters by kind (capital, letter, digit, each
sign by itself) and whether words repeat the word before.  They show how a text is
written, whatever its language.  A truncated singular value decomposition of the
labelled documents' weighted term counts gives a small space; there, every document is
compared with all labelled vectors in blocks, and the nearest ones vote.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import fold, read_table, with_column_from_text
from tidemark.llm.words import utf8, word_hashes

#: Hashed term columns; the last two count words that repeat the one before, and other words.
TERMS = 2048

_KIND = np.arange(256, dtype=np.uint32)
_KIND[[*range(97, 123), *range(128, 256)]] = ord("a")
_KIND[65:91] = ord("A")
_KIND[48:58] = ord("0")


def term_counts(texts: pa.Array) -> np.ndarray:
    """One row for each text: the counts of its terms."""
    data, offsets = utf8(texts)
    n, kind = len(texts), _KIND[data]
    owner = np.repeat(np.arange(n, dtype=np.int64) * TERMS, np.diff(offsets))
    counts = np.zeros(n * TERMS, np.float32)
    if len(data) >= 4:
        term = kind[:-3] * np.uint32(0x9E3779B1) + kind[1:-2] * np.uint32(0x85EBCA77)
        term = (term + kind[2:-1] * np.uint32(0xC2B2AE3D) + kind[3:] * np.uint32(0x27D4EB2F)) >> np.uint32(8)
        whole = owner[:-3] == owner[3:]
        counts += np.bincount((owner[:-3] + term % np.uint32(TERMS - 2))[whole], minlength=n * TERMS)
    counts = counts.reshape(n, TERMS)
    words, before = word_hashes(data, offsets)
    repeats = np.zeros(len(words) + 1, np.int64)
    repeats[2:] = np.cumsum(words[1:] == words[:-1]) if len(words) else 0
    repeated = repeats[before[1:]] - repeats[np.minimum(before[:-1] + 1, before[1:])]
    counts[:, -2], counts[:, -1] = repeated, np.diff(before) - repeated
    return counts


@dataclass
class QualityModel:
    """Term weights, the space's axes, and the labelled vectors with their labels."""

    weights: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int = 25

    def place(self, counts: np.ndarray) -> np.ndarray:
        """Unit vectors in the latent space; a text without terms is the zero vector."""
        terms = np.log1p(counts) * self.weights
        terms /= np.maximum(np.linalg.norm(terms, axis=1, keepdims=True), 1e-9)
        vectors = terms @ self.axes
        return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)

    def score(self, texts: pa.Array) -> np.ndarray:
        """The share of label 1 among the nearest labelled documents, weighted by similarity."""
        out, mean = np.empty(len(texts)), float(self.labels.mean())
        for first in range(0, len(texts), 512):
            near = self.place(term_counts(texts.slice(first, 512))) @ self.vectors.T
            k = min(self.neighbours, near.shape[1])
            best = np.argpartition(near, -k, axis=1)[:, -k:]
            weight = np.maximum(np.take_along_axis(near, best, 1), 0).astype(float) ** 8
            total = weight.sum(axis=1)
            vote = (weight * self.labels[best]).sum(axis=1) / np.maximum(total, 1e-30)
            out[first:first + 512] = np.where(total > 1e-12, np.clip(vote, 0, 1), mean)
        return out


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                label_col: str = "quality", most_rows: int = 5000, dimensions: int = 48) -> QualityModel:
    """Learn from at most ``most_rows`` labelled documents, chosen by the hash of their ids.

    Rows without an id or a label don't count; of several labels for one id the mean does.
    Without any labelled document every text scores 0.5.
    """
    chosen = (labels.filter(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
              .groupBy(F.col(id_col).alias("id")).agg(F.avg(label_col).alias("label"))
              .join(docs.select(F.col(id_col).alias("id")).distinct(), "id", "left_semi")
              .orderBy(F.xxhash64("id"), "id").limit(most_rows))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    texts = texts.join(F.broadcast(chosen), "id")

    def count():
        return lambda x: pa.array([row.astype(np.uint16 if row.max() < 65536 else np.uint32).astype("<u4").tobytes()
                                   for row in term_counts(x)], pa.binary())

    rows = (with_column_from_text(texts, "text", "counts", "binary", count).drop("text")
            .groupBy("id").agg(F.first("label").alias("label"), F.min("counts").alias("counts")).orderBy("id").collect())
    if not rows:
        rows = [{"label": 0.5, "counts": np.zeros(TERMS, "<u4").tobytes()}]
    counts = np.stack([np.frombuffer(r["counts"], "<u4") for r in rows]).astype(np.float32)
    weights = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 1
    terms = np.log1p(counts) * weights
    terms /= np.maximum(np.linalg.norm(terms, axis=1, keepdims=True), 1e-9)
    axes = np.random.default_rng(0).standard_normal((TERMS, min(dimensions, len(rows)))).astype(np.float32)
    for _ in range(6):  # subspace iteration towards the leading singular vectors
        axes, _ = np.linalg.qr(terms.T @ (terms @ axes))
    model = QualityModel(weights, axes, np.zeros((0, 0)), np.array([float(r["label"]) for r in rows]))
    model.vectors = model.place(counts)
    return model


def with_quality(docs: DataFrame, model: QualityModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """Add ``score_col``, 0 to 1: the higher, the likelier the text has label 1.

    Every whole text gets a score, null and empty ones that of the empty text.  Other
    columns stay as they are.
    """
    return with_column_from_text(docs, text_col, score_col, "double", lambda: lambda x: pa.array(model.score(x)))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of all documents, learned from labelled ones outside the held-out fold."""
    docs, labels = (read_table(spark, data_dir, name) for name in ("documents", "labels"))
    model = fit_quality(docs, labels.filter(fold("doc_id", 5) > 0))
    scored = with_quality(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))
