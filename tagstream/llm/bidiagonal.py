"""Singular values and right singular vectors of a small square matrix.

Householder reflections bring the matrix to bidiagonal form.  The differential quotient
difference algorithm with shifts (Fernando and Parlett, 1994) finds the singular values
to high relative accuracy, small ones too.  A twisted factorisation at each value
(Dhillon and Parlett, 2004) gives its vector without forming products of the matrix.
"""

from __future__ import annotations

import numpy as np

_EPS = np.finfo(float).eps
#: Values whose relative gap is smaller share a subspace, in which any basis will do.
_CLOSE = 1e-9


def _reflector(x: np.ndarray) -> np.ndarray:
    """Unit vector v such that x - 2 v (v.x) has no entry but the first."""
    v = x.copy()
    v[0] += np.copysign(np.linalg.norm(x), x[0])
    size = np.linalg.norm(v)
    return v / size if size else v


def bidiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and upper diagonal of U' A V, and V."""
    a = np.array(matrix, float)
    n = len(a)
    right = np.eye(n)
    for k in range(n):
        v = _reflector(a[k:, k])
        a[k:, k:] -= 2 * np.outer(v, v @ a[k:, k:])
        if k < n - 2:
            v = _reflector(a[k, k + 1 :])
            a[k:, k + 1 :] -= 2 * np.outer(a[k:, k + 1 :] @ v, v)
            right[:, k + 1 :] -= 2 * np.outer(right[:, k + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), right


def _transform(q: np.ndarray, e: np.ndarray, shift: float) -> tuple[np.ndarray, np.ndarray, np.ndarray] | None:
    """One dqds step and its d values, or None if the shift lies above the least value."""
    n = len(q)
    after_q, after_e, ds = np.zeros(n), np.zeros(n - 1), np.zeros(n)
    d = q[0] - shift
    for i in range(n - 1):
        if d < 0:
            return None
        ds[i] = d
        after_q[i] = d + e[i]
        if after_q[i] == 0:  # the matrix falls apart here
            d = q[i + 1] - shift
        else:
            ratio = q[i + 1] / after_q[i]
            after_e[i] = e[i] * ratio
            d = d * ratio - shift
    if d < 0:
        return None
    ds[-1] = after_q[-1] = d
    return after_q, after_e, ds


def squared_singular_values(diagonal: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Squared singular values of a bidiagonal matrix, by dqds, in no set order."""
    found: list[float] = []
    blocks = [(diagonal**2, upper**2, 0.0)]
    while blocks:
        q, e, base = blocks.pop()
        while len(q) > 1:
            cuts = np.flatnonzero(e <= _EPS**2 * (q[:-1] + base))
            if e[-1] <= _EPS**2 * (q[-1] + base) and (not len(cuts) or cuts[-1] != len(e) - 1):
                cuts = np.append(cuts, len(e) - 1)
            if len(cuts):
                at = cuts[-1] + 1
                blocks.append((q[:at], e[: at - 1], base))
                q, e = q[at:], e[at:]
                continue
            if q[0] < q[-1]:  # read from the other end, small values last; the values stay
                q, e = q[::-1].copy(), e[::-1].copy()
            q, e, ds = _transform(q, e, 0.0)
            # The d values of an unshifted step bound the least value from below.
            shift = 0.0 if ds.min() == 0 else (1 - 4 * len(q) * _EPS) / (1 / ds).sum()
            step = _transform(q, e, shift) if shift > _EPS * base else None
            if step:
                q, e, _ = step
                base += shift
        found.append(float(q[0]) + base)
    return np.array(found)


def _twisted_vector(diagonal: np.ndarray, upper: np.ndarray, value: float) -> np.ndarray:
    """Unit vector z with B'B z = value z for a bidiagonal B without zeros."""
    n = len(diagonal)
    d, ratio = diagonal**2, upper / diagonal[:-1]
    tiny = np.finfo(float).tiny / _EPS
    # Factors from the top and from the bottom; they meet where the remainder is least.
    down, s = np.zeros(n - 1), np.full(n, -value)
    for i in range(n - 1):
        pivot = d[i] + s[i] or tiny
        down[i] = d[i] * ratio[i] / pivot
        s[i + 1] = down[i] * ratio[i] * s[i] - value
    up, rest = np.zeros(n - 1), s + d
    p = d[-1] - value
    for i in range(n - 2, -1, -1):
        pivot = d[i] * ratio[i] ** 2 + p or tiny
        up[i] = d[i] * ratio[i] / pivot
        rest[i] = s[i] + d[i] / pivot * p
        p = d[i] / pivot * p - value
    k = int(np.abs(rest).argmin())
    z = np.zeros(n)
    z[k] = 1
    for i in range(k - 1, -1, -1):
        z[i] = -down[i] * z[i + 1]
    for i in range(k, n - 1):
        z[i + 1] = -up[i] * z[i]
    return z / np.linalg.norm(z)


def _close_vector(diagonal: np.ndarray, upper: np.ndarray, value: float, earlier: np.ndarray) -> np.ndarray:
    """Unit vector for a value that nearly equals those of ``earlier``, at right angles to them."""
    b = np.diag(diagonal) + np.diag(upper, 1)
    shifted = b.T @ b - value * (1 + 4 * _EPS) * np.eye(len(b))
    z = np.random.default_rng(len(earlier)).normal(size=len(b))
    for _ in range(4):
        z = np.linalg.lstsq(shifted, z, rcond=_EPS**2)[0]
        for _ in range(2):
            z -= earlier.T @ (earlier @ z)
        z /= np.linalg.norm(z)
    return z


def right_singular_vectors(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` largest squared singular values and their right vectors, one in each row.

    Values that are zero but for rounding are left out.
    """
    diagonal, upper, right = bidiagonalise(matrix)
    scale = max(np.abs(diagonal).max(initial=0), np.abs(upper).max(initial=0))
    if scale == 0:
        return np.zeros(0), np.zeros((0, len(diagonal)))
    # A zero on the diagonal has no ratios; moving it this little changes no digit.
    diagonal = np.where(np.abs(diagonal) < 1e-30 * scale, 1e-30 * scale, diagonal)
    edges = [0, *(np.flatnonzero(np.abs(upper) <= _EPS * 1e-3 * scale) + 1), len(diagonal)]
    pairs = []
    for a, b in zip(edges, edges[1:]):
        pairs += [(v, a, b) for v in squared_singular_values(diagonal[a:b], upper[a : b - 1])]
    pairs.sort(key=lambda p: (-p[0], p[1]))
    pairs = [p for p in pairs[:most] if p[0] > (len(diagonal) * _EPS * scale) ** 2]
    vectors = np.zeros((len(pairs), len(diagonal)))
    for i, (value, a, b) in enumerate(pairs):
        close = [j for j in range(i) if pairs[j][1] == a and pairs[j][0] - value < _CLOSE * value]
        if close:
            vectors[i, a:b] = _close_vector(diagonal[a:b], upper[a : b - 1], value, vectors[close, a:b])
        else:
            vectors[i, a:b] = _twisted_vector(diagonal[a:b], upper[a : b - 1], value)
    return np.array([p[0] for p in pairs]), vectors @ right.T
