"""Language identification by a small convolutional network over bytes.

Filters of several widths slide over the bytes of fixed-length windows; each filter's
largest response in a window goes into a softmax over the languages.  A document's
languages are the mean over all its windows, weighted by their lengths.

A filter's response is a sum of one number for each byte and position, so applying the
network takes table look-ups, and training only moves the look-ups that gave the largest
responses.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.tables import fold, read_table, with_column_from_text
from tidemark.llm.words import folded, utf8

#: Filter widths, filters of each width, and bytes in a window.
WIDTHS, FILTERS, WINDOW = (2, 3, 4), 8, 512
#: Letters, and number signs such as ½.
_MAYBE_LETTER = re.compile(r"[^\W\d_]")


@dataclass
class ByteNetwork:
    """For each position in a filter a (byte, filter) table; widest filters first."""

    languages: list[str]
    tables: list[np.ndarray]
    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def untrained(cls, languages: list[str]) -> ByteNetwork:
        random, total = np.random.default_rng(5), FILTERS * len(WIDTHS)
        tables = [random.normal(0, 0.3, (256, FILTERS * sum(w > k for w in WIDTHS))).astype(np.float32)
                  for k in range(max(WIDTHS))]
        return cls(languages, tables, random.normal(0, 0.1, (total, len(languages))), np.zeros(len(languages)))

    def responses(self, data: np.ndarray) -> np.ndarray:
        """Each filter at each byte that has ``max(WIDTHS) - 1`` bytes after it."""
        n = len(data) - len(self.tables) + 1
        out = self.tables[0][data[:n]]
        for k, table in enumerate(self.tables[1:], 1):
            out[:, :table.shape[1]] += table[data[k:k + n]]
        return out

    def chances(self, largest: np.ndarray) -> np.ndarray:
        scores = np.tanh(largest) @ self.weights + self.bias
        chance = np.exp(scores - scores.max(axis=1, keepdims=True))
        return chance / chance.sum(axis=1, keepdims=True)

    def languages_of(self, texts: pa.Array) -> np.ndarray:
        """For each whole text the chance of each language; zeros for an empty text."""
        data, offsets = utf8(texts)
        sizes, pad = np.diff(offsets), len(self.tables) - 1
        out = np.zeros((len(sizes), len(self.languages)))
        low = folded(data)
        for row in np.flatnonzero(sizes):
            text = np.concatenate([low[offsets[row]:offsets[row + 1]], np.zeros(pad, np.uint8)])
            for first in range(0, sizes[row], 128 * WINDOW):
                some = text[first:first + 128 * WINDOW + pad]
                starts = np.arange(0, len(some) - pad, WINDOW)
                lengths = np.diff(np.r_[starts, len(some) - pad])
                out[row] += lengths @ self.chances(np.maximum.reduceat(self.responses(some), starts, axis=0))
        return out / np.maximum(sizes, 1)[:, None]

    def train(self, windows: np.ndarray, truth: np.ndarray, rounds: int = 12, batch: int = 32) -> None:
        """Gradient descent on the cross-entropy, each weight with a step size of its own."""
        random, places = np.random.default_rng(6), self.weights.shape[0]
        parts = [*self.tables, self.weights, self.bias]
        squares = [np.full(x.shape, 1e-4) for x in parts]
        for _ in range(rounds):
            order = random.permutation(len(windows))
            for first in range(0, len(order), batch):
                some = windows[order[first:first + batch]]
                rows = np.arange(len(some))
                responses = np.stack([self.responses(x) for x in some])
                at = responses.argmax(axis=1)
                largest = np.take_along_axis(responses, at[:, None], 1)[:, 0]
                error = self.chances(largest)
                error[rows, truth[order[first:first + batch]]] -= 1
                back = (error @ self.weights.T) * (1 - np.tanh(largest)**2)
                gradients = []
                for k, table in enumerate(self.tables):
                    gradient, used = np.zeros(table.shape), table.shape[1]
                    np.add.at(gradient, (some[rows[:, None], at[:, :used] + k], np.arange(places)[:used]), back[:, :used])
                    gradients.append(gradient)
                gradients += [np.tanh(largest).T @ error, error.sum(axis=0)]
                for part, gradient, square in zip(parts, gradients, squares):
                    square += (gradient / len(some))**2
                    part -= (0.1 * gradient / len(some) / np.sqrt(square)).astype(part.dtype)


def has_letter(text: str) -> bool:
    return any(m[0].isalpha() for m in _MAYBE_LETTER.finditer(text))


def fit_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", most_texts: int = 400) -> ByteNetwork | None:
    """Train on one window of up to ``most_texts`` texts for each language.

    The texts are drawn at random, with a fixed seed, from those that have letters and a label.
    All labelled languages are learned; None if there is no such text.
    """
    known = docs.select(F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang")).filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not counts:
        return None
    languages = sorted(counts)
    # Each row is drawn so that a few times the texts needed are left, however large the language.
    large = {x: 4 * most_texts / n for x, n in counts.items() if n > 4 * most_texts}
    share = F.coalesce(F.element_at(F.create_map(*(F.lit(y) for pair in large.items() for y in pair)), F.col("lang"))
                       if large else F.lit(None), F.lit(1.0))
    start = F.pmod(F.xxhash64("text"), F.greatest(F.length("text") - WINDOW, F.lit(1))).cast("int") + 1
    windows = (known.withColumn("order", F.rand(7)).filter(F.col("order") < share)
               .select("lang", "order", F.substr("text", start, F.lit(WINDOW)).alias("text")))
    first = Window.partitionBy("lang").orderBy("order", "text")
    rows = (windows.withColumn("nth", F.row_number().over(first)).filter(F.col("nth") <= most_texts)
            .orderBy("lang", "nth").collect())
    data = np.zeros((len(rows), WINDOW + max(WIDTHS) - 1), np.uint8)
    for row, line in zip(data, rows):
        text = np.frombuffer(line["text"].encode()[:WINDOW], np.uint8)
        row[:len(text)] = folded(text)
    network = ByteNetwork.untrained(languages)
    network.train(data, np.array([languages.index(r["lang"]) for r in rows]))
    return network


def with_language(docs: DataFrame, network: ByteNetwork | None, text_col: str = "text", name: str = "language") -> DataFrame:
    """Add a column (lang, score): the likeliest language of the whole text and its chance.

    It is ``und`` with chance 0 if the text is null or has no letter, or nothing was learned.
    Other columns stay as they are.
    """
    kind = pa.struct([("lang", pa.string()), ("score", pa.float64())])

    def identify():
        def languages(texts: pa.Array) -> pa.Array:
            letters = [network is not None and has_letter(x or "") for x in texts.to_pylist()]
            if not any(letters):
                return pa.array([{"lang": "und", "score": 0.0}] * len(letters), kind)
            chances = network.languages_of(texts)
            return pa.array([{"lang": network.languages[int(x.argmax())], "score": min(1.0, float(x.max()))} if known
                             else {"lang": "und", "score": 0.0} for x, known in zip(chances, letters)], kind)
        return languages

    return with_column_from_text(docs, text_col, name, "struct<lang: string, score: double>", identify)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of all documents, learned from those outside the held-out fold."""
    docs = read_table(spark, data_dir, "documents")
    network = fit_languages(docs.filter(fold("doc_id", 4) != 2))
    return with_language(docs.select("doc_id", "text"), network).select(
        "doc_id", (fold("doc_id", 4) == 2).alias("held_out"), F.col("language.lang").alias("lang_pred"), "language.score")
