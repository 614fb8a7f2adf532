"""SentencePiece ids of whole texts, computed for many words at a time.

Words of equal length form a matrix of symbols.  In each round every word looks up all
pairs of neighbours among the sorted keys of mergeable pairs, merges the pair with the
best score, and so gets one symbol shorter; words without such a pair are done.  This
gives what a byte-pair model gives.  (The path with the
best sum of piece scores, which suits unigram models, differs for about half of all words.)
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import read_table, with_column_from_text

SPACE = "▁"
_WORDS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
#: Texts with a longer word are left to the library: merging takes quadratic time in a word's length.
LONGEST_WORD = 300


class Pieces:
    """A byte-pair SentencePiece model with byte fallback, whose pieces hold spaces only at their start."""

    def __init__(self, model_path: str, most_bytes: int = 96 << 20):
        from sentencepiece import SentencePieceProcessor

        self.model = model = SentencePieceProcessor(model_file=model_path)
        self.size = model.get_piece_size()
        special = [model.is_byte(i) or model.is_control(i) or model.is_unknown(i) for i in range(self.size)]
        self.text = [model.id_to_piece(i) for i in range(self.size)]
        self.ids = {x: i for i, x in enumerate(self.text) if not special[i]}
        if any(SPACE in x.lstrip(SPACE) for x in self.ids):
            raise ValueError("the model has pieces that reach over white space")
        self.bytes = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.raw = [b"" if special[i] else x.replace(SPACE, " ").encode() for i, x in enumerate(self.text)]
        for value, i in enumerate(self.bytes):
            self.raw[i] = bytes([value])
        pairs = sorted((self.ids[x[:k]] * self.size + self.ids[x[k:]], i) for x, i in self.ids.items()
                       for k in range(1, len(x)) if x[:k] in self.ids and x[k:] in self.ids)
        self.keys, self.merged = np.array(pairs, np.int64).reshape(-1, 2).T
        self.scores = np.array([model.get_score(int(i)) for i in self.merged])
        self.most_bytes, self.used, self.known = most_bytes, 0, {}

    def _merge(self, symbols: np.ndarray) -> list[np.ndarray]:
        """Merge each row of symbols as far as it goes; negative symbols are unknown characters."""
        out, rows = [None] * len(symbols), np.arange(len(symbols))
        while len(rows):
            left, right = symbols[:, :-1], symbols[:, 1:]
            key = np.where((left < 0) | (right < 0), -1, left * self.size + right)
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            score = np.where(self.keys[at] == key, self.scores[at], -np.inf)
            best = score.argmax(axis=1) if score.shape[1] else np.zeros(len(rows), int)
            going = score.max(axis=1, initial=-np.inf) > -np.inf
            for k in np.flatnonzero(~going):
                out[rows[k]] = symbols[k]
            rows, symbols, best, at = rows[going], symbols[going], best[going], at[going]
            if len(rows):
                line = np.arange(len(rows))
                symbols[line, best] = self.merged[at[line, best]]
                keep = np.arange(symbols.shape[1] - 1)
                symbols = np.take_along_axis(symbols, keep + (keep > best[:, None]), 1)
        return out

    def _learn(self, words: list[str]) -> None:
        by_length = defaultdict(list)
        for word in words:
            by_length[len(word)].append(word)
        for length, some in by_length.items():
            points = np.frombuffer("".join(some).encode("utf-32-le"), np.uint32)
            distinct, where = np.unique(points, return_inverse=True)
            ids = np.array([self.ids.get(chr(c), -int(c) - 1) for c in distinct], np.int64)
            for word, row in zip(some, self._merge(ids[where].reshape(-1, length))):
                if row.min() < 0:
                    row = np.array([i for x in row for i in
                                    ([x] if x >= 0 else [self.bytes[b] for b in chr(-x - 1).encode()])])
                self.known[word] = row.astype("<u4").tobytes()
        self.used += sum(map(len, words)) + 100 * len(words)

    def encode(self, texts: Sequence[str]) -> list[bytes]:
        """Each text's ids as little-endian 32-bit integers."""
        if self.used > self.most_bytes:
            self.used, self.known = 0, {}
        cut = []
        for text in texts:
            if not text:
                cut.append([])
            elif text[0] == " " or "  " in text or SPACE in text:
                cut.append(_WORDS.findall(SPACE + text.replace(" ", SPACE)))
            else:
                cut.append([SPACE + x for x in text.split(" ")])
        long = {k for k, words in enumerate(cut) if max(map(len, words), default=0) > LONGEST_WORD}
        self._learn(list({w for k, words in enumerate(cut) if k not in long for w in words}.difference(self.known)))
        known = self.known.__getitem__
        return [np.array(self.model.encode(texts[k]), "<u4").tobytes() if k in long else b"".join(map(known, words))
                for k, words in enumerate(cut)]

    def decode(self, ids: bytes) -> str:
        """The text of some ids, without the space that encoding puts before it."""
        return b"".join(map(self.raw.__getitem__, np.frombuffer(ids, "<u4").tolist()))[1:].decode("utf-8", "replace")


def with_pieces(docs: DataFrame, model_path: str, text_col: str = "text", name: str = "ids") -> DataFrame:
    """Add each whole text's ids as a binary column; null and empty texts have none."""
    def encode():
        pieces = Pieces(model_path)
        return lambda texts: pa.array(pieces.encode([x or "" for x in texts.to_pylist()]), pa.binary())

    return with_column_from_text(docs, text_col, name, "binary", encode)


def with_decoded(docs: DataFrame, model_path: str, ids_col: str = "ids", name: str = "text") -> DataFrame:
    """Add the text of a binary column of ids, which replaces an existing column ``name``."""
    @F.pandas_udf("string")
    def decode(column):
        pieces = Pieces(model_path)
        return column.map(lambda x: x if x is None else pieces.decode(x))

    return docs.withColumn(name, decode(ids_col))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many pieces each document has, a checksum of their ids, and whether they decode to its text."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    kind = pa.struct([("n", pa.int64()), ("ids", pa.binary()), ("same", pa.bool_())])

    def both():
        pieces = Pieces(path)

        def digest(texts: pa.Array) -> pa.Array:
            texts = [x or "" for x in texts.to_pylist()]
            return pa.array([{"n": len(ids) // 4, "ids": ids, "same": pieces.decode(ids) == x}
                             for x, ids in zip(texts, pieces.encode(texts))], kind)
        return digest

    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return with_column_from_text(docs, "text", "pieces", "struct<n: long, ids: binary, same: boolean>", both).select(
        "doc_id", F.col("pieces.n").alias("n_pieces"), F.crc32("pieces.ids").alias("ids_crc32"),
        F.col("pieces.same").alias("decodes"))
