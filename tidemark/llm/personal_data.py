"""Personal data in text: fixed patterns, and a semi-Markov random field around them.

Fixed patterns find addresses and numbers in their standard forms.  A semi-Markov
conditional random field then reads each island of text that has digits or an ``@``.  It
scores whole candidate spans by what they contain, and a dynamic program over spans of
bounded length chooses the best boundaries and kinds together.  It learns from islands
that the patterns have marked, with some telltale signs hidden, and so also finds forms
that the patterns miss, such as a phone number without its plus sign.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import read_table, with_column_from_text

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, str]

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
# These match what [0-9]+(\.[0-9]+){3}, [0-9]([ -]?[0-9])+ and so on match, in linear time.
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile("[^0-9]+")


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    twice = [int(x) * 2 for x in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(x - 9 * (x > 9) for x in twice)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    free, at = 0, text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(_LOCAL))
        found = _DOMAIN.match(text, at) if start < at else None
        if found:
            yield start, found.end()
        free = found.end() if found else at + 1
        at = text.find("@", free)


def pattern_spans(text: str) -> list[Span]:
    """Addresses and numbers in standard form, by start and then kind."""
    spans = [(a, b, "email") for a, b in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(x.lstrip("0")) <= 3 and int(x[-3:]) <= 255 for x in m[0].split(".")):
            spans.append((*m.span(), "ip"))
    for m in _CARD.finditer(text):
        digits = _NOT_DIGIT.sub("", m[0]) if m.end() - m.start() >= 12 else ""
        if 12 <= len(digits) <= 19 and luhn(digits):
            spans.append((*m.span(), "card"))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 9 <= len(_NOT_DIGIT.sub("", m[0])) <= 15:
                spans.append((*m.span(), "phone"))
    return sorted(spans, key=lambda x: (x[0], KINDS.index(x[2])))


#: Text without white space that has a digit or an @, and such neighbours one space away.
_ISLAND = re.compile(r"[^\s0-9@]{0,64}[0-9@]\S{0,64}(?: [^\s0-9@]{0,8}[0-9@]\S{0,64}){0,6}")
_ATOM = re.compile(r"[0-9]+|[^\W\d_]+|\s|.", re.DOTALL)
#: Atoms (runs of digits or letters, or single signs) that a span has at most.
MOST_ATOMS = 14
_SIGNS = re.compile(r"[ ().+\-]")
#: An island without any of these has no candidate span.
_HOPEFUL = re.compile(r"(?:[0-9][ ().+-]{0,2}){9}|[^@\s]@[^@\s]+\.[^@\s]|(?:[0-9]\.[0-9]+){3}")
#: For each kind, the feature that a span of this kind cannot do without.
_NEEDED = [11, 10, 6, 5]


def span_features(text: str, start: int, end: int, hide_plus: bool = False) -> np.ndarray:
    """What a candidate span contains, as numbers; the first is always 1."""
    span = text[start:end]
    digits = _NOT_DIGIT.sub("", span)
    parts, n = span.split("."), len(digits)
    only_number = not _SIGNS.sub("", span).strip("0123456789")
    local, at, domain = span.partition("@")
    outside = text[max(0, start - 1):start] + text[end:end + 1]
    return np.array([
        1, not any(x.isalnum() for x in outside), span[0].isalnum() or span[0] in "+(", span[-1].isalnum(),
        only_number, only_number and 9 <= n <= 15, only_number and 12 <= n <= 19,
        only_number and 12 <= n <= 19 and luhn(digits),
        span[0] == "+" and not hide_plus, only_number and 9 <= n <= 15 and "(" in span and ")" in span,
        len(parts) == 4 and all(x.isdigit() and len(x) <= 3 and int(x) <= 255 for x in parts),
        bool(at and local and "." in domain.strip(".")) and "@" not in domain,
        bool(at) and " " not in span, any(x.isalpha() for x in span), n == 0, len(span) < 7], float)


@dataclass
class SpanField:
    """Weights of the random field: by feature and label, and by label and next label.

    Label 0 is text outside any span; it covers one atom at a time.
    """

    features: np.ndarray
    steps: np.ndarray

    def _scores(self, atoms: list[int], text: str, hide_plus: bool = False):
        spans = [(i, j) for j in range(1, len(atoms)) for i in range(max(0, j - MOST_ATOMS), j)]
        values = np.array([span_features(text, atoms[i], atoms[j], hide_plus) for i, j in spans])
        scores = values @ self.features
        scores[[j - i > 1 for i, j in spans], 0] = -np.inf
        scores[:, 1:][values[:, _NEEDED] == 0] = -np.inf
        return spans, values, scores

    def best(self, text: str) -> list[Span]:
        """The most likely spans of an island."""
        atoms = [m.start() for m in _ATOM.finditer(text)] + [len(text)]
        spans, _, scores = self._scores(atoms, text)
        labels = len(self.steps)
        value = np.full((len(atoms), labels), -np.inf)
        value[0, 0], back = 0, {}
        for (i, j), score in zip(spans, scores):
            ways = value[i][:, None] + self.steps + score
            before, total = ways.argmax(axis=0), ways.max(axis=0)
            for label in np.flatnonzero(total > value[j]):
                value[j, label], back[j, label] = total[label], (i, int(before[label]))
        found, at, label = [], len(atoms) - 1, int(value[-1].argmax())
        while at > 0:
            i, before = back[at, label]
            if label:
                found.append((atoms[i], atoms[at], KINDS[label - 1]))
            at, label = i, before
        return found[::-1]

    def gradient(self, text: str, truth: list[Span], hide_plus: bool) -> tuple[np.ndarray, np.ndarray]:
        """Of the log-likelihood of the true spans: what they have less what is expected."""
        cuts = {x for a, b, _ in truth for x in (a, b)}
        atoms = sorted({m.start() for m in _ATOM.finditer(text)} | cuts | {len(text)})
        spans, values, scores = self._scores(atoms, text, hide_plus)
        labels = len(self.steps)
        ahead, behind = np.full((2, len(atoms), labels), -np.inf)
        ahead[0, 0], behind[-1] = 0, 0
        with np.errstate(divide="ignore", invalid="ignore"):
            for (i, j), score in zip(spans, scores):
                ahead[j] = np.logaddexp(ahead[j], np.logaddexp.reduce(ahead[i][:, None] + self.steps, axis=0) + score)
            for (i, j), score in zip(reversed(spans), scores[::-1]):
                behind[i] = np.logaddexp(behind[i], np.logaddexp.reduce(self.steps + score + behind[j], axis=1))
        total = np.logaddexp.reduce(ahead[-1])
        features, steps = np.zeros_like(self.features), np.zeros_like(self.steps)
        where = {span: k for k, span in enumerate(spans)}
        for k, (i, j) in enumerate(spans):
            chance = np.exp(ahead[i][:, None] + self.steps + scores[k] + behind[j] - total)
            steps -= chance
            features -= np.outer(values[k], chance.sum(axis=0))
        kinds = {(a, b): KINDS.index(kind) + 1 for a, b, kind in truth}
        at, before = 0, 0
        while at < len(atoms) - 1:
            end, label = next(((atoms.index(b), k) for (a, b), k in kinds.items() if a == atoms[at]), (at + 1, 0))
            if (at, end) not in where:
                return np.zeros_like(features), np.zeros_like(steps)
            features[:, label] += values[where[at, end]]
            steps[before, label] += 1
            at, before = end, label
        return features, steps


def _separate(spans: list[Span]) -> list[Span]:
    out: list[Span] = []
    for span in spans:
        if not out or span[0] >= out[-1][1]:
            out.append(span)
    return out


def fit_spans(docs: DataFrame, text_col: str = "text", most_texts: int = 400, most_islands: int = 300,
              rounds: int = 12) -> SpanField:
    """Train the field on ``most_islands`` islands of at most ``most_texts`` texts, both chosen by their hash.

    The texts are read as a whole, in the tasks; only the chosen islands reach the driver.
    """
    texts = docs.select(F.col(text_col).alias("text")).withColumn("order", F.xxhash64("text"))
    some = [r["order"] for r in texts.filter(F.col("text").rlike("[0-9]@|@[a-z]|[0-9][0-9 .-]{7}")).select("order")
            .distinct().orderBy("order").limit(most_texts).collect()]

    def islands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = {m[0] for x in batch.column("text").to_pylist() for m in _ISLAND.finditer(x)}
            yield pa.RecordBatch.from_arrays([pa.array(sorted(found), pa.string())], ["island"])

    rows = (texts.filter(F.col("order").isin(some)).select("text").mapInArrow(islands, "island string").distinct()
            .orderBy(F.xxhash64("island"), "island").limit(most_islands).collect())
    random = np.random.default_rng(3)
    chosen = [r["island"] for r in rows]
    truth = [_separate(pattern_spans(x)) for x in chosen]
    size = len(span_features("0", 0, 1)), len(KINDS) + 1
    field = SpanField(np.zeros(size), np.zeros((size[1], size[1])))
    squares = np.full(size, 1e-6), np.full((size[1], size[1]), 1e-6)
    for _ in range(rounds):
        for k in random.permutation(len(chosen)):
            gradients = field.gradient(chosen[k], truth[k], random.random() < 0.3)
            for weights, gradient, square in zip((field.features, field.steps), gradients, squares):
                gradient = gradient - 0.001 * weights
                square += gradient**2
                weights += 0.3 * gradient / np.sqrt(square)
    return field


def all_spans(text: str, field: SpanField) -> tuple[list[Span], list[Span]]:
    """The patterns' spans, and the same with those that the field adds between them."""
    base = pattern_spans(text)
    spans, known = list(base), 0
    for island in _ISLAND.finditer(text):
        start, end = island.span()
        while known < len(base) and base[known][0] < start - 256:
            known += 1
        near = [x for x in base[known:known + 64] if x[0] < end and x[1] > start]
        if any(a <= start + 1 and b >= end - 1 for a, b, _ in near) or not _HOPEFUL.search(island[0]):
            continue
        for a, b, kind in field.best(island[0]):
            if not any(x[0] < start + b and x[1] > start + a for x in near):
                spans.append((start + a, start + b, kind))
    return base, sorted(spans, key=lambda x: (x[0], KINDS.index(x[2])))


def with_personal_data(docs: DataFrame, field: SpanField, text_col: str = "text", name: str = "found") -> DataFrame:
    """Add a column of spans (start, end, kind, standard) in code points, end exclusive.

    ``standard`` marks those of the fixed patterns; they may overlap if of different
    kinds.  Null and empty texts have no spans.  Other columns stay as they are.
    """
    kind = "array<struct<start: long, end: long, kind: string, standard: boolean>>"

    def find():
        def found(text: str | None) -> list[dict]:
            base, spans = all_spans(text or "", field)
            known = set(base)
            return [{"start": a, "end": b, "kind": k, "standard": (a, b, k) in known} for a, b, k in spans]

        of = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string()), ("standard", pa.bool_())]))
        return lambda texts: pa.array([found(x) for x in texts.to_pylist()], of)

    return with_column_from_text(docs, text_col, name, kind, find)


def masked(text: str, spans: list[Span]) -> str:
    """The text with each span replaced by its kind in angle brackets; of overlapping ones, by the first's."""
    out, at = [], 0
    for a, b, kind in spans:
        if a >= at:
            out += [text[at:a], f"<{kind}>"]
        at = max(at, b)
    return "".join(out) + text[at:]


def with_masked_text(docs: DataFrame, field: SpanField, text_col: str = "text") -> DataFrame:
    """Replace all personal data in ``text_col`` by placeholders; a null text stays null."""
    def mask():
        return lambda texts: pa.array([x and masked(x, all_spans(x, field)[1]) for x in texts.to_pylist()], pa.string())

    return with_column_from_text(docs, text_col, text_col, "string", mask).select(docs.columns)


def _written(spans) -> Column:
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in all documents: counts and digest of the standard forms, and all spans."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = with_personal_data(docs, fit_spans(docs)).withColumn("base", F.filter("found", lambda x: x["standard"]))
    kinds = F.transform("base", lambda x: x["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(_written(F.col("base")), 256).alias("base_sha256"),
                        _written(F.col("found")).alias("spans"))
