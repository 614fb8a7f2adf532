"""Quality rules for text, applied to its lines first and then to what they leave.

Each line is judged on its own: prose ends like a sentence and has few signs among its
words, while menus, notices of a site and lists of keywords don't.  Lines that fail are
removed, and a document that loses too many of its words with them is rejected.  A few
counts over the whole text decide about documents that are too short or repeat themselves.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import read_table, with_column_from_text

#: Words lie between these characters; lines end at line feeds only.
SPACE = re.compile(r"[\x20\x09-\x0D]+")
#: White space that isn't in SPACE although Python splits words at it.
_OTHER_SPACE = re.compile(r"[\x1C-\x1F\x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000]")
SYMBOLS = re.compile("[#*$%&|<>]")
#: Characters that end a sentence, and those that may follow them.
SENTENCE_END = re.compile(r"""[.!?…:;。！？：；।؟۔]["'”’»)\]}」』]*$""")
#: Words that a menu or a trail of links puts between its items.
SEPARATORS = frozenset("| / > » › • · – — - * :: ~ →".split())
#: Words whose signs don't belong to prose: more than one mark at the end, or symbols in place of it.
NOISE = re.compile(r"""[^\W_][^\w\s]*(?:[#*$%&|<>=^~]|!!|\?\?)[^\w\s]*$""")
_MARKS = re.compile(r"[#*$%&|<>=^~]|!!|\?\?")
#: Notices that sites repeat under their texts, in lower case.
NOTICES = re.compile(r"all rights reserved|copyright ©|© ?[0-9]{4}|terms of (?:use|service)|privacy policy|cookie policy|"
                     r"(?:uses?|accept|enable) (?:all )?(?:cookies|javascript)|lorem ipsum|click here|read more|"
                     r"(?:sign|log) (?:in|up) (?:to|for)|subscribe to|share (?:this|on)|(?:released|licensed) under")


@dataclass(frozen=True)
class LineRules:
    """Limits of the rules.

    A line fails with more than ``most_noise`` of its words in noise, or more than
    ``most_separators`` of them separators; if of at least ``least_same`` words more than
    ``most_same`` are one word, or the same as the word before; with a notice and at most
    ``notice_words`` words; and if it doesn't end like a sentence, unless it is the last one.
    A text is kept if its good lines hold at least ``least_left`` of its words.
    """

    most_noise: float = 0.2
    most_separators: float = 0.15
    most_same: float = 0.4
    least_same: int = 10
    notice_words: int = 30
    least_left: float = 0.5

    def good(self, words: list[str], line: str, last: bool) -> bool:
        """Whether a line with at least one word is prose."""
        n = len(words)
        if not last and not SENTENCE_END.search(words[-1]):
            return False
        distinct = set(words)
        if not distinct.isdisjoint(SEPARATORS) and sum(x in SEPARATORS for x in words) > self.most_separators * n:
            return False
        if _MARKS.search(line) and sum(NOISE.search(x) is not None for x in words) > self.most_noise * n:
            return False
        # With this many different words neither count can be reached.
        if n >= self.least_same and len(distinct) <= (1 - self.most_same) * n + 1 and max(
                *Counter(words).values(), sum(map(eq, words, words[1:]))) > self.most_same * n:
            return False
        return n > self.notice_words or not NOTICES.search(line.lower())


def repeated_words(words: list[str], width: int = 8) -> int:
    """How many words lie in a run of ``width`` words (a power of two) that the text has twice or more."""
    if len(words) <= width:
        return 0
    known: dict[str, int] = {}
    runs = np.array([known.setdefault(x, len(known)) for x in words], np.int64)
    step = 1
    while step < width:
        # A run of twice the length is a pair of numbers, which gets a number of its own again.
        different, runs = np.unique(runs[:-step] * len(words) + runs[step:], return_inverse=True)
        if len(different) == len(runs):
            return 0
        step *= 2
    again = np.bincount(runs)[runs] > 1
    edges = np.zeros(len(words) + 1, np.int64)
    edges[:len(again)] += again
    edges[width:] -= again
    return int((np.cumsum(edges) > 0).sum())


def judged(text: str | None, rules: LineRules) -> dict:
    """The counts of a text, its good lines, and whether it is kept."""
    text = text or ""
    n_dup_lines = words_left = 0
    all_words: list[str] = []
    seen, good = set(), []
    if _OTHER_SPACE.search(text):
        lines = [(x, [w for w in SPACE.split(x) if w]) for x in text.split("\n")]
    else:
        lines = [(x, x.split()) for x in text.split("\n")]
    lines = [x for x in lines if x[1]]
    for k, (line, words) in enumerate(lines, 1):
        all_words += words
        n_dup_lines += line in seen
        seen.add(line)
        if rules.good(words, line, k == len(lines)):
            good.append(line)
            words_left += len(words)
    n_words, n_repeat_words = len(all_words), repeated_words(all_words)
    failed = n_words < 20 or 100 * n_repeat_words > 30 * n_words
    return {"n_words": n_words, "word_chars": sum(map(len, all_words)), "n_symbols": len(SYMBOLS.findall(text)), "n_dup_lines": n_dup_lines,
            "n_repeat_words": n_repeat_words, "words_left": words_left, "failed": failed, "text": "\n".join(good),
            "kept": not failed and words_left >= rules.least_left * n_words}


JUDGED = ("struct<n_words: long, word_chars: long, n_symbols: long, n_dup_lines: long, n_repeat_words: long, words_left: long, "
          "failed: boolean, text: string, kept: boolean>")


def with_line_rules(docs: DataFrame, rules: LineRules = LineRules(), text_col: str = "text", name: str = "judged") -> DataFrame:
    """Add a column with the text's counts, the text of its good lines, and whether to keep the document.

    ``failed`` marks texts of fewer than 20 words and those in which runs of eight words that
    occur again hold more than 30 % of the words; they are never kept.  Null and empty texts
    fail.  Other columns stay as they are, also those that no rule looks at.
    """
    kind = pa.struct([(f.name, pa.string() if f.name == "text" else pa.bool_() if f.name in ("failed", "kept") else pa.int64())
                      for f in docs.sparkSession.createDataFrame([], f"x {JUDGED}").schema["x"].dataType])

    def judge():
        return lambda texts: pa.array([judged(x, rules) for x in texts.to_pylist()], kind)

    return with_column_from_text(docs, text_col, name, JUDGED, judge)


def document_line_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The counts of every document, whether it is kept, and how many words its good lines have."""
    docs = with_line_rules(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return docs.select("doc_id", *(f"judged.{x}" for x in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
                       F.col("judged.failed").alias("base_failed"), "judged.kept", "judged.words_left")
