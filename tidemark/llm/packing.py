"""Packing token streams of documents into training sequences with little padding.

Each document's ids are cut into full sequences and a rest.  A histogram of the rests'
lengths goes to the driver, where column generation finds patterns of lengths that fill
a sequence.  Every rest has a rank among those of its length class, and the ranks are
dealt out over the patterns by a join, so no step needs all documents in one place.
"""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.cutting_stock import pack_patterns
from tidemark.llm.tables import read_table, stored
from tidemark.llm.tokens import shared_tokens
from tidemark.llm.words import slices

#: Lengths are rounded up to a multiple of a sequence's 256th part when patterns are chosen.
CLASSES = 256


def _pieces(tokenizer_path: str, end_id: int, capacity: int, unit: int):
    end = np.uint32(end_id).astype("<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, seen = shared_tokens(tokenizer_path), defaultdict(int)
        part = TaskContext.get().partitionId()
        for batch in (x for b in batches for x in slices(b, "text")):
            rows = []
            for row, ids in enumerate(tokens.ids(batch.column("text").to_pylist())):
                ids += end
                total = len(ids) // 4
                for start in range(0, total, capacity):
                    length = min(capacity, total - start)
                    kind = -(-length // unit)
                    rows.append((row, start, length, zlib.crc32(ids[4 * start:4 * (start + length)]), total, kind,
                                 seen[kind]))
                    seen[kind] += 1
            row, *others = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(row)), *(pa.array(x, pa.int64()) for x in others),
                 pa.array([part] * len(row), pa.int64())],
                ["id", "start", "length", "ids_crc32", "doc_tokens", "kind", "nth", "part"])

    return cut


def _slots(sizes: dict[int, int], classes: int) -> list[tuple[int, int, int, int, int]]:
    """For each length class, which of its ranks go to which sequences.

    Rows (kind, first rank, end rank, ranks for each sequence, first sequence).
    """
    small = np.array(sorted(k for k in sizes if k < classes), int)
    patterns = pack_patterns(small, np.array([sizes[k] for k in small]), classes)
    out, used, sequence = [], defaultdict(int), 0
    for times, pattern in patterns:
        for k in np.flatnonzero(pattern):
            kind, each = int(small[k]), int(pattern[k])
            out.append((kind, used[kind], used[kind] + each * times, each, sequence))
            used[kind] += each * times
        sequence += times
    if classes in sizes:
        out.append((classes, 0, sizes[classes], 1, sequence))
    return out


def pack_documents(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                   capacity: int = 4096, end_id: int = 2) -> DataFrame:
    """Cut the token ids of every document into pieces and put these into sequences.

    A document is the ids of its whole text followed by ``end_id``; a null or empty text
    is that id alone.  Repeated rows and rows without an id are packed like others.

    Returns one row for each piece: ``id_col``, start (ids of the document before it),
    length, ids_crc32 (of its ids as little-endian 32-bit integers), doc_tokens,
    sequence_id and offset (ids before it in the sequence, without gaps).
    """
    classes = min(CLASSES, capacity)
    unit = -(-capacity // classes)
    text = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    pieces = stored(text.mapInArrow(
        _pieces(tokenizer_path, end_id, capacity, unit),
        f"id {docs.schema[id_col].dataType.simpleString()}, start long, length long, ids_crc32 long, doc_tokens long, "
        "kind long, nth long, part long"), "pieces")

    # A piece's rank in its class: those of earlier partitions, then its place in its own.
    parts = pieces.groupBy("kind", "part").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("kind").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("kind", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    sizes = {r["kind"]: r["count"] for r in pieces.groupBy("kind").count().collect()}
    slots = docs.sparkSession.createDataFrame(_slots(sizes, -(-capacity // unit)),
                                              "slot_kind long, low long, high long, each long, first long")
    ranked = pieces.join(parts, ["kind", "part"]).withColumn("rank", F.col("before") + F.col("nth"))
    # The slots number a few for each length class, whatever the number of documents.
    placed = ranked.join(F.broadcast(slots), (F.col("kind") == F.col("slot_kind")) & (F.col("rank") >= F.col("low"))
                         & (F.col("rank") < F.col("high")))
    placed = placed.withColumn("sequence_id", F.expr("first + (rank - low) div each"))
    inside = Window.partitionBy("sequence_id").orderBy("kind", "rank").rowsBetween(Window.unboundedPreceding, -1)
    return placed.select(F.col("id").alias(id_col), "start", "length", "ids_crc32", "doc_tokens", "sequence_id",
                         F.coalesce(F.sum("length").over(inside), F.lit(0)).alias("offset"))


def document_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in sequences of at most 4096 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"),
                          os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
