"""Cutting-stock patterns by column generation.

Items of whole sizes are put into bins of one capacity.  A linear program chooses how
often to use each pattern; its dual prices say what an item of each size is worth, and
a knapsack over these prices finds the next pattern to add.  The work depends on the
number of sizes, not on the number of items.
"""

from __future__ import annotations

import numpy as np


def _best_pattern(prices: np.ndarray, sizes: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable multiset of items that fits: an unbounded knapsack."""
    value, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(int(sizes[0]), capacity + 1):
        fit = np.searchsorted(sizes, room, "right")
        gains = value[room - sizes[:fit]] + prices[:fit]
        k = int(gains.argmax())
        value[room], last[room] = value[room - 1], -1
        if gains[k] > value[room] + 1e-12:
            value[room], last[room] = gains[k], k
    pattern, room = np.zeros(len(sizes)), capacity
    while room > 0:
        if last[room] < 0:
            room -= 1
        else:
            pattern[last[room]] += 1
            room -= int(sizes[last[room]])
    return float(value[capacity]), pattern


def pack_patterns(sizes: np.ndarray, counts: np.ndarray, capacity: int, gap: float = 0.003,
                  most_rounds: int = 4000) -> list[tuple[int, np.ndarray]]:
    """Patterns that together hold ``counts`` items of the given ascending ``sizes``.

    Returns (times, items of each size).  The program stops once it is within ``gap`` of
    its lower bound.  Its whole multiples are used as they are; the few items that rounding
    leaves go, largest first, into the first bin with room.
    """
    if not len(sizes):
        return []
    n, demand = len(sizes), counts.astype(float)
    columns = np.diag((capacity // sizes).astype(float))
    inverse, times = np.diag(1 / np.diag(columns)), demand / np.diag(columns)
    for _ in range(most_rounds):
        prices = inverse.sum(axis=0)
        value, pattern = _best_pattern(prices, sizes, capacity)
        if value <= 1 + gap:
            break
        change = inverse @ pattern
        usable = np.flatnonzero(change > 1e-9)
        leaving = usable[np.argmin(times[usable] / change[usable])]
        step = times[leaving] / change[leaving]
        times = np.maximum(times - step * change, 0)
        times[leaving] = step
        columns[:, leaving] = pattern
        row = inverse[leaving] / change[leaving]
        inverse -= np.outer(change, row)
        inverse[leaving] = row
    whole = np.floor(times + 1e-9).astype(int)
    patterns = [(int(t), columns[:, k].astype(int)) for k, t in enumerate(whole) if t]
    left = np.maximum(counts - columns @ whole, 0).astype(int)
    rooms, bins = [], []
    for k in range(n - 1, -1, -1):
        for _ in range(left[k]):
            at = next((i for i, room in enumerate(rooms) if room >= sizes[k]), len(rooms))
            if at == len(rooms):
                rooms.append(capacity)
                bins.append(np.zeros(n, int))
            rooms[at] -= int(sizes[k])
            bins[at][k] += 1
    return patterns + [(1, x) for x in bins]
