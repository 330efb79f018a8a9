"""Singular values and right singular vectors of a small square matrix, by qd transforms.

The matrix becomes bidiagonal by Householder reflections. The differential qd algorithm with
shifts then finds the squared singular values from the smallest up, each to nearly full relative
precision, and a twisted factorisation gives the vector that belongs to a value.
"""

from __future__ import annotations

import numpy as np

_EPS = float(np.finfo(float).eps)


def _reflector(x: np.ndarray) -> np.ndarray:
    """Unit w for which x - 2 w (w.x) has only a first component; zeros for a zero x."""
    norm = np.linalg.norm(x)
    if norm == 0:
        return np.zeros_like(x)
    w = x / norm
    w[0] += 1.0 if w[0] >= 0 else -1.0
    return w / np.linalg.norm(w)


def bidiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and upper diagonal of B, and V, where matrix = U B V' with orthogonal U and V."""
    a, v = np.array(matrix, float), np.eye(len(matrix))
    for k in range(len(a)):
        w = _reflector(a[k:, k])
        a[k:, k:] -= 2 * np.outer(w, w @ a[k:, k:])
        if k + 2 < len(a):
            w = _reflector(a[k, k + 1:])
            a[k:, k + 1:] -= 2 * np.outer(a[k:, k + 1:] @ w, w)
            v[:, k + 1:] -= 2 * np.outer(v[:, k + 1:] @ w, w)
    return np.diag(a).copy(), np.diag(a, 1).copy(), v


def independent_blocks(diagonal: np.ndarray, upper: np.ndarray) -> list[tuple[int, int]]:
    """Ranges of the bidiagonal matrix that don't influence each other, changing it in place.

    What is negligible becomes zero. A row whose diagonal entry is zero is rotated into the
    rows below it, which leaves the right singular vectors as they are.
    """
    scale = len(diagonal) * _EPS * max(np.abs(diagonal).max(), np.abs(upper).max(initial=0))
    for i in reversed(range(len(upper))):
        if abs(diagonal[i]) <= scale:
            diagonal[i], moved, upper[i] = 0.0, upper[i], 0.0
            for k in range(i + 1, len(diagonal)):
                if not moved:
                    break
                length = np.hypot(diagonal[k], moved)
                cosine, sine, diagonal[k], moved = diagonal[k] / length, moved / length, length, 0.0
                if k < len(upper):
                    upper[k], moved = cosine * upper[k], -sine * upper[k]
    upper[np.abs(upper) <= scale] = 0.0
    ends = [*(np.flatnonzero(upper == 0) + 1).tolist(), len(diagonal)]
    return list(zip([0, *ends], ends))


def _transform(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], list[float]]:
    """One differential qd transform: the new q and e, whose squared singular values are less by
    ``shift``, and the d of each step. A negative d says that the shift was too large."""
    new_q, new_e, d, steps = [], [], q[0] - shift, []
    for i, e_i in enumerate(e):
        steps.append(d)
        new_q.append(d + e_i)
        ratio = q[i + 1] / new_q[i] if new_q[i] else 0.0
        new_e.append(e_i * ratio)
        d = d * ratio - shift
    return new_q + [d], new_e, steps + [d]


def squared_singular_values(diagonal: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Squared singular values of the bidiagonal matrix, largest first."""
    scale = max(np.abs(diagonal).max(initial=0), np.abs(upper).max(initial=0)) or 1.0
    work = [(0.0, list((diagonal / scale) ** 2), list((upper / scale) ** 2))]
    found: list[float] = []
    while work:
        total, q, e = work.pop()
        while len(q) > 1:
            cut = next((i for i in reversed(range(len(e))) if e[i] <= _EPS ** 2 * (total + min(q[i], q[i + 1]))), None)
            if cut is not None:                  # the two sides no longer influence each other
                work.append((total, q[:cut + 1], e[:cut]))
                q, e = q[cut + 1:], e[cut + 1:]
                continue
            plain = _transform(q, e, 0.0)
            # The sum of 1/d is the trace of the inverse: its inverse lies below the least value.
            shift = 1 / sum(1 / d for d in plain[2]) if min(plain[2]) > 0 else 0.0
            shifted = _transform(q, e, shift) if total + shift > total else plain
            if min(shifted[2]) < 0:              # by rounding only
                shift, shifted = 0.0, plain
            q, e, total = shifted[0], shifted[1], total + (shift if shifted is not plain else 0.0)
        found.append(total + q[0])
    return np.sort(np.array(found))[::-1] * scale ** 2


def _twisted_vectors(diagonal: np.ndarray, upper: np.ndarray, value: float):
    """Unit eigenvectors of B'B for ``value``, one per place of the twist, the most accurate first."""
    n, tiny = len(diagonal), _EPS ** 2 * value
    q, e, off = diagonal ** 2, upper ** 2, diagonal[:-1] * upper
    from_top, from_end = np.empty(n), np.empty(n)
    down, up = np.empty(n - 1), np.empty(n - 1)          # multipliers of either factorisation
    from_top[0], from_end[-1] = -value, q[-1] - value
    for i in range(n - 1):
        pivot = q[i] + from_top[i] or tiny
        down[i], from_top[i + 1] = off[i] / pivot, e[i] * from_top[i] / pivot - value
    for i in reversed(range(n - 1)):
        pivot = e[i] + from_end[i + 1] or tiny
        up[i], from_end[i] = off[i] / pivot, q[i] * from_end[i + 1] / pivot - value
    for twist in np.argsort(np.abs(from_top + from_end + value), kind="stable"):
        z = np.zeros(n)
        z[twist] = 1.0
        for i in reversed(range(twist)):
            z[i] = -down[i] * z[i + 1]
        for i in range(twist, n - 1):
            z[i + 1] = -up[i] * z[i]
        yield z / np.linalg.norm(z)


def right_singular_vectors(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest squared singular values, and their unit vectors as columns.

    Values that rounding can't tell from zero are left out. Of equal or nearly equal values the
    vectors are made orthogonal. The largest entry of each vector is positive.
    """
    diagonal, upper, v = bidiagonalise(matrix)
    found = [(value, first, end) for first, end in independent_blocks(diagonal, upper)
             for value in squared_singular_values(diagonal[first:end], upper[first:end - 1])]
    found = sorted(found, key=lambda f: -f[0])[:count]
    found = [f for f in found if f[0] > (len(matrix) * _EPS) ** 2 * found[0][0]]
    vectors = np.zeros((len(matrix), len(found)))
    for i, (value, first, end) in enumerate(found):
        close = [vectors[first:end, j] for j in range(i) if found[j][1] == first and found[j][0] <= 1.001 * value]
        length = 0.0
        for z in _twisted_vectors(diagonal[first:end], upper[first:end - 1], value):
            for other in close * 2:
                z = z - other * (other @ z)
            if (norm := np.linalg.norm(z)) > length:
                vectors[first:end, i], length = z / norm, norm
            if length > 0.5:
                break
    vectors = v @ vectors
    largest = vectors[np.abs(vectors).argmax(axis=0), np.arange(len(found))]
    return np.array([f[0] for f in found]), vectors * np.where(largest < 0, -1.0, 1.0)
