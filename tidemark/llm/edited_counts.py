"""Token counts that follow edits without encoding a whole text again.

A text is cut at white space into segments of a few hundred characters, and a tree over
the segments holds the sums of their token counts.  It is stored beside the text.  An
edit re-encodes only the segments it touches, with the next one where it removes the
white space between them, and adds the change to the sums above.
"""

from __future__ import annotations

import os
import re
from bisect import bisect_right
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.personal_data import pattern_spans
from tidemark.llm.tables import read_table, with_column_from_text
from tidemark.llm.tokens import WordTokens
from tidemark.llm.words import slices

#: Characters that a segment has before it ends at the next white space.
SEGMENT = 512
_SEGMENT = re.compile(r"[\s\S]{%d}\S*\s?|[\s\S]+" % (SEGMENT - 1))
Edit = tuple[int, int, str]
TREE = "struct<starts: array<int>, sums: array<int>>"


class CountTree:
    """Token counts of a text's segments: node k of ``sums`` holds those of nodes 2k and 2k + 1."""

    def __init__(self, starts: list[int], sums: list[int]):
        self.starts, self.sums = starts, sums

    @classmethod
    def of(cls, starts: list[int], counts: list[int]) -> CountTree:
        leaves = len(counts)
        sums = [0] * leaves + counts
        for node in range(leaves - 1, 0, -1):
            sums[node] = sums[2 * node] + sums[2 * node + 1]
        return cls(starts, sums)

    @property
    def total(self) -> int:
        return self.sums[1] if len(self.sums) > 1 else 0

    def set_count(self, segment: int, count: int) -> None:
        node = len(self.starts) + segment
        change = count - self.sums[node]
        while node:
            self.sums[node] += change
            node //= 2

    def edited(self, text: str, edits: list[Edit], count: Callable[[str], int]) -> int:
        """Replace ``edits`` (start, end, new text), sorted and apart, and return how many characters were encoded."""
        if not self.starts:
            new = "".join(x for _, _, x in edits)
            self.starts, self.sums = [0], [0, count(new)]
            return len(new)
        encoded, k, last = 0, 0, len(self.starts) - 1
        ends = [*self.starts[1:], len(text)]
        while k < len(edits):
            first = high = max(0, bisect_right(self.starts, edits[k][0]) - 1)
            parts, at = [], self.starts[first]
            while k < len(edits) and (edits[k][0] < ends[high] or high == last):
                start, end, new = edits[k]
                parts += [text[at:start], new]
                at, k = end, k + 1
                while high < last and end >= ends[high]:  # the white space at the segment's end may be gone
                    high += 1
            region = "".join(parts) + text[at:ends[high]]
            encoded += len(region)
            for segment in range(first, high + 1):
                self.set_count(segment, count(region) if segment == first else 0)
        return encoded


def with_count_tree(docs: DataFrame, tokenizer_path: str, text_col: str = "text", name: str = "tree") -> DataFrame:
    """Add each text's tree of token counts; a null or empty text has one without segments."""
    kind = pa.struct([("starts", pa.list_(pa.int32())), ("sums", pa.list_(pa.int32()))])

    def build():
        tokens = WordTokens(tokenizer_path)

        def trees(texts: pa.Array) -> pa.Array:
            cut = [_SEGMENT.findall(x or "") for x in texts.to_pylist()]
            counts = iter([len(x) // 4 for x in tokens.ids([x for segments in cut for x in segments])])
            out = []
            for segments in cut:
                starts, at = [], 0
                for x in segments:
                    starts.append(at)
                    at += len(x)
                out.append(vars(CountTree.of(starts, [next(counts) for _ in segments])))
            return pa.array(out, kind)
        return trees

    return with_column_from_text(docs, text_col, name, TREE, build)


def recount(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id") -> DataFrame:
    """Apply the ``edits`` of each row (text, tree, edits) to its tree.

    ``edits`` has structs (start, end, new) in code points of the text, in order and apart;
    null means none.  Returns ``id_col``, tokens_before, tokens_after, n_edits,
    encoded_chars (how much text was encoded for the edits) and the new sums.
    """
    names = ["id", "tokens_before", "tokens_after", "n_edits", "encoded_chars", "sums"]

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = WordTokens(tokenizer_path)
        for part in (x for batch in batches for x in slices(batch, "text")):
            rows = []
            for text, tree, edits in zip(*(part.column(c).to_pylist() for c in ("text", "tree", "edits"))):
                tree, edits = CountTree(**tree), [(x["start"], x["end"], x["new"]) for x in edits or ()]
                before = tree.total
                encoded = tree.edited(text, edits, lambda x: len(tokens.ids([x])[0]) // 4) if edits else 0
                rows.append((before, tree.total, len(edits), encoded, tree.sums))
            kinds = [pa.int64()] * 4 + [pa.list_(pa.int32())]
            yield pa.RecordBatch.from_arrays([part.column("id"), *(pa.array(x, k) for x, k in zip(zip(*rows), kinds))], names)

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce("text", F.lit("")).alias("text"), "tree", "edits")
    return rows.mapInArrow(apply, f"id {kind}, tokens_before long, tokens_after long, n_edits long, encoded_chars long, "
                                  "sums array<int>").withColumnRenamed("id", id_col)


def with_masking_edits(docs: DataFrame) -> DataFrame:
    """Add the edits that replace addresses and numbers in ``text`` by their kind."""
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("new", pa.string())]))

    def edits(text: str) -> list[dict]:
        out = []
        for a, b, what in pattern_spans(text):
            if not out or a >= out[-1]["end"]:
                out.append({"start": a, "end": b, "new": f"<{what}>"})
        return out

    return with_column_from_text(docs, "text", "edits", "array<struct<start: long, end: long, new: string>>",
                                 lambda: lambda texts: pa.array([edits(x or "") for x in texts.to_pylist()], kind))


def masked_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents before and after their personal data is masked."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return recount(with_masking_edits(with_count_tree(docs, path)), path).drop("sums")
