"""Event-time helpers on epoch-millisecond ``bigint`` columns.

Windows are half-open ``[start, start + size)`` and aligned to the epoch (plus an
optional offset).  Computing them with integer arithmetic keeps results exact
for any ``bigint`` time, keeps the expressions inside whole-stage codegen, and
works the same on batch and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def window_start(ts, size_ms: int, offset_ms: int = 0) -> Column:
    """Start of the tumbling window of ``size_ms`` holding ``ts``.

    ``floor((ts - offset) / size) * size + offset`` in exact integer arithmetic
    (``pmod`` is non-negative, so negative times floor correctly).
    """
    t = _col(ts)
    return t - F.pmod(t - F.lit(offset_ms), F.lit(size_ms))


def sliding_window_starts(ts, size_ms: int, slide_ms: int, offset_ms: int = 0) -> Column:
    """Array of the starts of every sliding window holding ``ts``, latest first.

    Windows start at multiples of ``slide_ms`` (plus offset), so a time falls in
    ``size_ms / slide_ms`` windows.  ``size_ms`` must be a multiple of ``slide_ms``.
    """
    if size_ms % slide_ms:
        raise ValueError("window size must be a multiple of the slide")
    last = window_start(ts, slide_ms, offset_ms)
    return F.array(*[last - F.lit(k * slide_ms) for k in range(size_ms // slide_ms)])


def arrival_ms(ingest_ts) -> Column:
    """Arrival time in whole epoch milliseconds (microseconds truncated)."""
    return F.unix_millis(_col(ingest_ts))


def arrival_chunk(ingest_ts, chunk_ms: int) -> Column:
    """Coarse arrival-time bucket; monotone in arrival order."""
    return F.floor(F.unix_micros(_col(ingest_ts)) / F.lit(chunk_ms * 1000)).cast("bigint")
