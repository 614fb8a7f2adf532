"""Near-duplicate documents: a MinHash-banded similarity join on word shingles.

1. Every text becomes a MinHash signature, cut into bands.  The number and width of
   the bands follow from the similarity and the recall asked for.
2. Texts of the same words are one node from here on; nodes that agree in a band are
   candidates.  A bucket of n nodes gives n - 1 edges to its smallest node, not all pairs.
3. The nodes of a candidate component meet in one group, or in the groups of all pairs
   of its blocks if it is large, where every pair is compared on its full shingle sets.
   A group returns one row for each text: its number of links and one edge.
4. Components of the verified edges are the near-duplicate classes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.llm.tables import read_table, stored
from tidemark.llm.words import mixed, shingle_hashes, slices

#: Texts and text bytes that a group of the comparison has about, at most.
BLOCK_TEXTS, BLOCK_BYTES = 1500, 16 << 20
#: A shingle in more texts of a group than this is counted by matrix product.
FREQUENT = 24


def choose_bands(similarity: float, recall: float, most_hashes: int = 128) -> tuple[int, int]:
    """The widest bands, as (bands, rows), that find a pair of this similarity with this probability."""
    best = None
    for rows in range(1, 17):
        bands = math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows))
        if bands * rows <= most_hashes:
            best = bands, rows
    if best is None:
        raise ValueError("no banding within most_hashes reaches that recall")
    return best


def _signatures(width: int, bands: int, rows: int):
    random = np.random.default_rng(7)
    factors = random.integers(0, 2**32, bands * rows, np.uint32) | np.uint32(1)
    shifts = random.integers(0, 2**32, bands * rows, np.uint32)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (x for batch in batches for x in slices(batch, "text")):
            hashes, ends = shingle_hashes(part.column("text"), width)
            starts = ends[:-1]
            short = (hashes >> np.uint64(32)).astype(np.uint32)
            signature = np.zeros((len(starts), bands), np.uint64)
            for k in range(bands * rows):
                least = np.minimum.reduceat(short * factors[k] + shifts[k], starts).astype(np.uint64)
                signature[:, k // rows] = mixed(signature[:, k // rows] + least + np.uint64(k + 1))
            same = np.stack([np.add.reduceat(hashes, starts), np.add.reduceat(mixed(hashes + np.uint64(1)), starts)], 1)
            node = pa.Array.from_buffers(pa.binary(16), len(starts), [None, pa.py_buffer(same.tobytes())])
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), part.column("text_key"), part.column("bytes"), node.cast(pa.binary()),
                 pa.ListArray.from_arrays(np.arange(0, signature.size + 1, bands, dtype=np.int32),
                                          signature.view(np.int64).ravel())],
                ["id", "text_key", "bytes", "node", "bands"])

    return sign


def common_shingles(doc: np.ndarray, shingle: np.ndarray, n: int) -> np.ndarray:
    """For texts 0 to n - 1 with distinct (doc, shingle) rows, the shingles that each pair shares."""
    order = np.argsort(shingle, kind="stable")
    doc, shingle = doc[order], shingle[order]
    heads = np.flatnonzero(np.r_[True, shingle[1:] != shingle[:-1]]) if len(doc) else np.zeros(0, int)
    sizes = np.diff(np.r_[heads, len(doc)])
    shared = np.zeros((n, n), np.float32)
    size_of, column = np.repeat(sizes, sizes), np.repeat(np.arange(len(sizes)), sizes)
    few = (size_of > 1) & (size_of <= FREQUENT)
    few_doc, few_column = doc[few], column[few]
    for step in range(1, FREQUENT):
        same = np.flatnonzero(few_column[:-step] == few_column[step:])
        if not len(same):
            break
        pairs, times = np.unique(few_doc[same].astype(np.int64) * n + few_doc[same + step], return_counts=True)
        shared.ravel()[pairs] += times
    shared += shared.T
    many = np.flatnonzero(sizes > FREQUENT)
    for some in np.array_split(many, max(1, math.ceil(len(many) / 1024))) if len(many) else []:
        present = np.zeros((n, len(some)), np.float32)
        for k, c in enumerate(some):
            present[doc[heads[c]:heads[c] + sizes[c]], k] = 1
        shared += present @ present.T
    return shared


def _compare(width: int, similarity: float):
    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates("node").sort_values("node", ignore_index=True)
        n = len(group)
        hashes, ends = shingle_hashes(pa.array(group["text"], pa.large_string()), width)
        sets = [np.unique(hashes[a:b]) for a, b in zip(ends[:-1], ends[1:])]
        sizes = np.array([len(x) for x in sets], np.float64)
        shared = common_shingles(np.repeat(np.arange(n), sizes.astype(int)), np.concatenate(sets), n)
        linked = shared >= similarity * (sizes[:, None] + sizes - shared) - 1e-6
        np.fill_diagonal(linked, False)
        if group["low"][0] != group["high"][0]:  # pairs within a block are another group's
            block = group["block"].to_numpy()
            linked &= block[:, None] != block
        label = np.arange(n)
        while True:
            lower = np.minimum(label, np.where(linked, label, n).min(axis=1))
            lower = lower[lower]
            if (lower == label).all():
                break
            label = lower
        return pd.DataFrame({"node": group["node"], "links": linked @ group["copies"].to_numpy(np.int64),
                             "other": group["node"].to_numpy()[label]})

    return compare


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5,
                similarity: float = 0.8, recall: float = 0.999) -> DataFrame:
    """One row per document: its near-duplicate class and its number of links.

    Two documents are linked if the Jaccard similarity of their sets of ``width``-word
    shingles is at least ``similarity``; a class is what links connect.  ``recall`` is
    the least probability with which the banding finds a pair right at that similarity.
    A text of fewer words is one shingle; texts without words (null counts as empty) are
    linked only if identical.  Repeated rows are rows of their own.

    Returns ``id_col``, class_id (the smallest id in the class), n_links (other documents
    linked to this one) and first (true for exactly one row of each class, one with the
    smallest id).
    """
    bands, rows = choose_bands(similarity, recall)
    text = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    text = text.select("id", "text", F.xxhash64("text").alias("text_key"), F.octet_length("text").alias("bytes"))
    id_type = docs.schema[id_col].dataType.simpleString()
    signed = stored(text.mapInArrow(_signatures(width, bands, rows),
                                    f"id {id_type}, text_key long, bytes int, node binary, bands array<long>")
                    .withColumn("row", F.monotonically_increasing_id()), "near-signed")
    order = F.struct(F.col("id").isNull().alias("no_id"), "id", "row", "text_key", "bytes")
    nodes = stored(signed.groupBy("node").agg(F.count("*").alias("copies"), F.min(order).alias("least"),
                                              F.first("bands").alias("bands")), "near-nodes")

    in_band = nodes.select("node", F.posexplode("bands").alias("band", "value"))
    buckets = in_band.groupBy("band", "value").agg(F.min("node").alias("b"), F.count("*").alias("n")).filter("n > 1")
    edges = (in_band.join(buckets, ["band", "value"]).select(F.col("node").alias("a"), "b")
             .filter("a != b").distinct())
    candidates = connected_components(edges)

    verified = stored(_verified(text, nodes, candidates, width, similarity), "near-links")
    links = verified.groupBy("node").agg(F.sum("links").alias("links"))
    classes = connected_components(verified.select(F.col("node").alias("a"), F.col("other").alias("b")).filter("a != b"))

    known = (nodes.select("node", "copies", "least").join(links, "node", "left").join(classes, "node", "left")
             .withColumn("label", F.coalesce("label", "node")))
    firsts = known.groupBy("label").agg(F.min("least").alias("first"))
    known = known.join(firsts, "label").select(
        "node", F.col("first.id").alias("class_id"), F.col("first.row").alias("first_row"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return signed.select("id", "row", "node").join(known, "node").select(
        F.col("id").alias(id_col), "class_id", "n_links", (F.col("row") == F.col("first_row")).alias("first"))


def _verified(text: DataFrame, nodes: DataFrame, candidates: DataFrame, width: int, similarity: float) -> DataFrame:
    """Compare the candidates of each component on their full shingle sets."""
    members = stored(nodes.join(candidates, "node").select("node", "copies", "label", "least.text_key", "least.bytes"),
                     "near-members")
    sizes = members.groupBy("label").agg(F.count("*").alias("n"), F.sum("bytes").alias("total"))
    total = members.agg(F.count("*"), F.coalesce(F.sum("bytes"), F.lit(0))).first()
    packs = math.ceil(max(total[0] / BLOCK_TEXTS, total[1] / BLOCK_BYTES, 1))
    blocks = F.ceil(F.greatest(F.col("n") / BLOCK_TEXTS, F.col("total") / BLOCK_BYTES)).cast("int")
    # Components of one block share a group with others; a larger one has a group for each pair of its blocks.
    placed = (members.join(sizes.withColumn("blocks", blocks), "label")
              .withColumn("pack", F.when(F.col("blocks") > 1, F.xxhash64("label"))
                          .otherwise(F.pmod(F.xxhash64("label"), F.lit(packs))))
              .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
              .drop("label", "n", "total"))
    # Rows of the same text give one text for their node.
    texts = text.groupBy("text_key", "bytes").agg(F.first("text").alias("text"))
    # The candidates grow with the corpus, so they are never broadcast.
    found = texts.join(placed.hint("merge"), ["text_key", "bytes"])
    spread = found.select("node", "copies", "text", "pack", "block",
                          F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("partner"))
    spread = spread.withColumns({"low": F.least("block", "partner"), "high": F.greatest("block", "partner")})
    return spread.groupBy("pack", "low", "high").applyInPandas(_compare(width, similarity),
                                                               "node binary, links long, other binary")


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate classes of all documents: five-word shingles, similarity 0.8."""
    return near_copies(read_table(spark, data_dir, "documents"))
