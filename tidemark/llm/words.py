"""Hashes of words and word shingles, computed on whole batches of UTF-8 text.

A word is a run of ASCII letters, digits and bytes of non-ASCII characters; case
doesn't count for ASCII and Latin-1 letters.  Everything else separates words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_FOLD = np.zeros(256, np.uint8)
for _byte in range(256):
    if chr(_byte).isascii() and chr(_byte).isalnum():
        _FOLD[_byte] = ord(chr(_byte).lower())
    elif _byte >= 128:
        _FOLD[_byte] = _byte

_BASE = 0x9E3779B97F4A7C15
_powers = np.ones((2, 1), np.uint64)  # of _BASE and of its inverse, modulo 2**64

#: Text bytes that are hashed at a time.
PIECE = 1 << 20


def _grown_powers(n: int) -> np.ndarray:
    global _powers
    while _powers.shape[1] < n:
        size = _powers.shape[1]
        step = np.array([[pow(_BASE, size, 2**64)], [pow(_BASE, -size, 2**64)]], np.uint64)
        _powers = np.concatenate([_powers, _powers * step], axis=1)
    return _powers


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the differences between hashes over all 64 bits."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offsets of its rows; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def folded(data: np.ndarray) -> np.ndarray:
    """Bytes in lower case, with 0 for those that separate words."""
    low = _FOLD[data]
    after = np.flatnonzero(data[:-1] == 0xC3) + 1  # capital Latin-1 letters such as É
    capital = after[(data[after] >= 0x80) & (data[after] <= 0x9E)]
    low[capital] += 0x20
    return low


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word, and how many words lie before each offset."""
    low = folded(data)
    inside = low != 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    heads = offsets[:-1][offsets[:-1] < len(data)]
    begins[heads] = inside[heads]
    starts = np.flatnonzero(begins)
    before = np.searchsorted(starts, offsets)
    out, first = [], 0
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(starts, starts[first] + PIECE)))
        origin, end = starts[first], starts[last] if last < len(starts) else len(data)
        powers = _grown_powers(end - origin)
        at = starts[first:last] - origin
        value = low[origin:end].astype(np.uint64) * powers[0, :end - origin]
        out.append(mixed(np.add.reduceat(value, at) * powers[1, at]))
        first = last
    return np.concatenate(out) if out else np.zeros(0, np.uint64), before


def shingle_hashes(texts: pa.Array, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every run of ``width`` words, in text order, and each text's offset into them.

    A text of fewer words has one shingle of all its words, and a text without words
    one that stands for the text as it is, so every text has at least one.
    """
    data, offsets = utf8(texts)
    words, before = word_hashes(data, offsets)
    counts = np.diff(before)
    weights = [np.uint64(pow(_BASE, 3 * k + 2, 2**64)) for k in range(width)]
    rolled = np.zeros(max(len(words) - width + 1, 0), np.uint64)
    for k, weight in enumerate(weights):
        rolled += words[k:k + len(rolled)] * weight
    own = np.maximum(counts - width + 1, 1)
    ends = np.concatenate([[0], np.cumsum(own)])
    out = np.zeros(ends[-1], np.uint64)
    long = np.flatnonzero(counts >= width)
    source = np.repeat(before[long] - ends[long], own[long])
    target = np.repeat(counts >= width, own)
    out[target] = rolled[source + np.flatnonzero(target)]
    for row in np.flatnonzero(counts < width):
        if counts[row]:
            value = sum(int(h) * int(weights[k]) for k, h in enumerate(words[before[row]:before[row + 1]]))
        else:
            value = int.from_bytes(data[offsets[row]:offsets[row + 1]].tobytes(), "little") % (2**64 - 59) + 1
        out[ends[row]] = np.uint64(value % 2**64)
    return mixed(out), ends


def slices(batch: pa.RecordBatch, column: str, most_bytes: int = 4 << 20,
           most_rows: int = 2000) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part has at most ``most_bytes`` of text and ``most_rows``, or one row."""
    _, offsets = utf8(batch.column(column))
    first = 0
    while first < batch.num_rows:
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most_bytes, "right")) - 1)
        end = min(end, first + most_rows)
        yield batch.slice(first, end - first)
        first = end
