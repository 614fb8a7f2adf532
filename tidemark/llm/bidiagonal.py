"""Singular values and right singular vectors of a square matrix by way of a bidiagonal one.

Householder reflections make the matrix bidiagonal.  The differential quotient-difference
algorithm with shifts (dqds) finds its singular values, small ones as accurately as large
ones, as it never subtracts what it has added.  For each value a factorisation from the top
and one from the bottom meet at a twist, and where they meet best, back substitution gives
the vector.
"""

from __future__ import annotations

import numpy as np

_EPS = np.finfo(float).eps
_TINY = np.finfo(float).tiny


def _reflector(x: np.ndarray) -> np.ndarray | None:
    """A unit vector whose reflection maps ``x`` to a multiple of the first axis."""
    length = np.linalg.norm(x)
    if length == 0:
        return None
    v = x / length
    v[0] += np.copysign(1, v[0])
    return v / np.linalg.norm(v)


def bidiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``matrix`` = Q B Pᵀ with orthogonal Q and P: the diagonal of B, what lies above it, and P.

    The diagonal isn't negative.
    """
    a, n = np.array(matrix, float), len(matrix)
    right = np.eye(n)
    for k in range(n):
        v = _reflector(a[k:, k])
        if v is not None:
            a[k:, k:] -= 2 * np.outer(v, v @ a[k:, k:])
        v = _reflector(a[k, k + 1:]) if k < n - 2 else None
        if v is not None:
            a[k:, k + 1:] -= 2 * np.outer(a[k:, k + 1:] @ v, v)
            right[:, k + 1:] -= 2 * np.outer(right[:, k + 1:] @ v, v)
    sign = np.where(a.diagonal() < 0, -1, 1)
    return a.diagonal() * sign, a.diagonal(1) * sign[:-1], right


def _qd_step(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], list[float]]:
    """One dqds transform of the squares q and e; also the quantities d, all positive if the shift was low enough."""
    d, new_q, new_e, ds = q[0] - shift, [], [], []
    for k, above in enumerate(e):
        ds.append(d)
        new_q.append(d + above)
        ratio = q[k + 1] / (new_q[-1] or _TINY)
        new_e.append(above * ratio)
        d = d * ratio - shift
    return new_q + [d], new_e, ds + [d]


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Of a bidiagonal matrix without zeros on its diagonal, largest first."""
    found, blocks = [], [((diagonal**2).tolist(), (above**2).tolist(), 0.0)]
    while blocks:
        q, e, shift = blocks.pop()
        if len(q) == 1:
            found.append(q[0] + shift)
            continue
        cut = next((k for k in range(len(e) - 1, -1, -1) if e[k] <= _EPS**2 * (shift + min(q[k], q[k + 1]))), None)
        if cut is not None:
            blocks += [(q[:cut + 1], e[:cut], shift), (q[cut + 1:], e[cut + 1:], shift)]
            continue
        plain = _qd_step(q, e, 0.0)
        # 1/d are the diagonal of the inverse, so the smallest value is at least 1 / sum(1/d).
        low = (1 - 4 * len(q) * _EPS) / sum(1 / max(d, _TINY) for d in plain[2])
        if low <= _EPS * shift:
            # What is left of the smallest value no longer changes the sum.
            low = 0.0
        new = _qd_step(q, e, low) if low else plain
        if min(new[2]) < 0:
            new, low = plain, 0.0
        blocks.append((new[0], new[1], shift + low))
    return np.sort(found)[::-1]


def _twisted_vectors(diagonal: np.ndarray, above: np.ndarray, value: float):
    """Unit vectors z and the length of (BᵀB - value) z, from the best twist to the worst."""
    n, d, ratio = len(diagonal), diagonal**2, above / diagonal[:-1]

    def safe(x: float) -> float:
        return x if abs(x) > _TINY else _TINY

    s, down = np.empty(n), np.empty(n - 1)
    s[0] = -value
    for k in range(n - 1):
        down[k] = d[k] * ratio[k] / safe(s[k] + d[k])
        s[k + 1] = down[k] * ratio[k] * s[k] - value
    p, up = np.empty(n), np.empty(n - 1)
    p[-1] = d[-1] - value
    for k in range(n - 2, -1, -1):
        t = d[k] / safe(d[k] * ratio[k]**2 + p[k + 1])
        up[k] = ratio[k] * t
        p[k] = p[k + 1] * t - value
    off = np.abs(s + p + value)
    for twist in np.argsort(off, kind="stable"):
        z = np.zeros(n)
        z[twist] = 1
        for k in range(twist - 1, -1, -1):
            z[k] = -down[k] * z[k + 1]
        for k in range(twist, n - 1):
            z[k + 1] = -up[k] * z[k]
        largest = np.abs(z).max()
        if np.isfinite(largest):
            length = largest * np.linalg.norm(z / largest)
            yield z / length, off[twist] / length


def leading_singular_vectors(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The squares of the ``most`` largest singular values and, as columns, their right singular vectors.

    Values that are zero but for rounding are left out.  Of values that are equal but for
    rounding, the vectors are some orthogonal basis.
    """
    largest = np.abs(matrix).max(initial=0)
    if not largest:
        return np.zeros(0), np.zeros((len(matrix), 0))
    diagonal, above, right = bidiagonalise(matrix / largest)
    least = _EPS * max(diagonal.max(), np.abs(above).max(initial=0))
    diagonal = np.maximum(diagonal, least)
    # Where nothing is left above the diagonal, the matrix falls into blocks with vectors of their own.
    edges = np.r_[0, np.flatnonzero(np.abs(above) <= 4 * least) + 1, len(matrix)]
    found = sorted(((value, a, b) for a, b in zip(edges[:-1], edges[1:])
                    for value in squared_singular_values(diagonal[a:b], above[a:b - 1])), reverse=True)
    found = [x for x in found if x[0] > found[0][0] * (100 * len(matrix) * _EPS)**2][:most]
    vectors, rounding = np.zeros((len(matrix), len(found))), len(matrix) * _EPS * found[0][0]
    for k, (value, a, b) in enumerate(found):
        earlier, best, error = vectors[a:b, :k], np.zeros(b - a), np.inf
        # Where values of a block nearly coincide, other twists give other vectors, and seen from
        # a little aside all vectors that these values have.
        for aside in (0, rounding, 64 * rounding):
            for z, off in _twisted_vectors(diagonal[a:b], above[a:b - 1], value + aside):
                z = z - earlier @ (earlier.T @ z)
                length = np.linalg.norm(z)
                if length > 0 and (off + aside + rounding) / length < error:
                    best, error = z / length, (off + aside + rounding) / length
                if error < 8 * (aside + rounding):
                    break
            if error < 8 * (aside + rounding):
                break
        best = best - earlier @ (earlier.T @ best)
        vectors[a:b, k] = best / np.linalg.norm(best)
    return np.array([x[0] for x in found]) * largest**2, right @ vectors
