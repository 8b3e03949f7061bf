"""Singular values and vectors of a small matrix by way of its bidiagonal form.

Householder reflections bring the matrix to upper bidiagonal form, the dqds
transform finds its singular values to high relative accuracy, and a twisted
factorisation gives the vector of each.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps
CLUSTER_GAP = 1e-3


def bidiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(a, b, v)``: diagonal and superdiagonal of ``u.T @ matrix @ v`` for orthogonal ``u`` and ``v``; ``matrix`` is square."""
    work, size = np.array(matrix, float), len(matrix)
    v = np.eye(size)

    def reflector(x: np.ndarray) -> np.ndarray:
        """Unit vector ``h`` so that ``x - 2 h (h @ x)`` has its first entry only (all zeros if ``x`` is)."""
        h = x.copy()
        h[0] += np.copysign(np.linalg.norm(x), x[0])
        norm = np.linalg.norm(h)
        return h / norm if norm else h

    for i in range(size):
        h = reflector(work[i:, i])
        work[i:, i:] -= 2 * np.outer(h, h @ work[i:, i:])
        if i + 2 < size:
            h = reflector(work[i, i + 1 :])
            work[i:, i + 1 :] -= 2 * np.outer(work[i:, i + 1 :] @ h, h)
            v[:, i + 1 :] -= 2 * np.outer(v[:, i + 1 :] @ h, h)
    return np.diag(work).copy(), np.diag(work, 1).copy(), v


def squared_singular_values(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squares of the singular values of the upper bidiagonal matrix with diagonal ``a`` and superdiagonal ``b``, largest first.

    Each dqds sweep is shifted by Newton's lower bound of the smallest value
    left, ``1 / sum(1 / d)``, so no shift goes too far.
    """
    found: list[float] = []
    blocks = [((a * a).tolist(), (b * b).tolist(), 0.0)]
    while blocks:
        q, e, shifted = blocks.pop()
        while q:
            split = next((i for i in range(len(e) - 1, -1, -1) if e[i] <= EPS * EPS * (shifted + q[i] + q[i + 1]) or not q[i] + e[i]), None)
            if split is not None:
                blocks.append((q[: split + 1], e[:split], shifted))
                q, e = q[split + 1 :], e[split + 1 :]
            if len(q) == 1:
                found.append(q[0] + shifted)
                break
            d = least = q[0]
            inverses = 1 / d if d else np.inf
            for i, x in enumerate(e):
                d *= q[i + 1] / (d + x)
                least = min(least, d)
                inverses += 1 / d if d else np.inf
            shift = (1 - 4 * len(q) * EPS) / inverses if least > EPS * shifted else 0.0
            while True:
                swept, between, d = [], [], q[0] - shift
                for i, x in enumerate(e):
                    swept.append(d + x)
                    ratio = q[i + 1] / swept[-1] if swept[-1] else 0.0
                    between.append(x * ratio)
                    d = d * ratio - shift
                    if d < 0:
                        break
                if d >= 0:
                    break
                shift = shift / 2 if shift > EPS * shifted else 0.0
            q, e, shifted = [*swept, d], between, shifted + shift
    return np.sort(np.array(found))[::-1]


def _twisted(a: np.ndarray, b: np.ndarray, value: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Multipliers from above and from below of ``B.T B - value``, and what each twist leaves on the diagonal."""
    size, tiny = len(a), np.finfo(float).tiny
    pivots, low = a * a, b / np.where(a[:-1] == 0, tiny, a[:-1])
    above, below, top, bottom = np.zeros(size - 1), np.zeros(size - 1), np.zeros(size), np.zeros(size)
    top[0] = -value
    for i in range(size - 1):
        above[i] = pivots[i] * low[i] / ((top[i] + pivots[i]) or tiny)
        top[i + 1] = above[i] * low[i] * top[i] - value
    bottom[-1] = pivots[-1] - value
    with np.errstate(over="ignore"):  # of two directions without variance
        for i in range(size - 2, -1, -1):
            ratio = pivots[i] / ((pivots[i] * low[i] * low[i] + bottom[i + 1]) or tiny)
            below[i] = low[i] * ratio
            bottom[i] = bottom[i + 1] * ratio - value
    return above, below, top + bottom + value


def right_vectors(a: np.ndarray, b: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Unit right singular vectors, as columns, of the bidiagonal matrix for its largest squared singular ``values``.

    The vectors of values that lie close together are made orthogonal, and
    taken from a further twist where two of them come out alike.
    """
    out = np.zeros((len(a), len(values)))
    for n, value in enumerate(values):
        near = out[:, :n][:, values[:n] - value <= CLUSTER_GAP * value]
        above, below, left = _twisted(a, b, value)
        for twist in np.argsort(np.abs(left), kind="stable"):
            z = np.zeros(len(a))
            z[twist] = 1.0
            for i in range(twist - 1, -1, -1):
                z[i] = -above[i] * z[i + 1]
            for i in range(twist, len(a) - 1):
                z[i + 1] = -below[i] * z[i]
            z /= np.linalg.norm(z)
            for _ in range(2):
                z -= near @ (near.T @ z)
            norm = np.linalg.norm(z)
            if norm > 0.1:
                break
        out[:, n] = z / norm
    return out
