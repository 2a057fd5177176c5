"""The leading eigenvalues and eigenvectors of a symmetric matrix, without computing the others.

The matrix is brought to tridiagonal form by reflections. There the number of eigenvalues below a value can
be counted in one pass, so bisection finds any chosen ones; inverse iteration gives their vectors.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps
CLUSTER = 1e-3  # of the matrix norm: vectors of eigenvalues closer than this are kept orthogonal explicitly


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal and side diagonal of a similar matrix, and the reflections that lead there."""
    a = np.array(matrix, float)
    reflections = []
    for k in range(len(a) - 2):
        v = a[k + 1:, k].copy()
        end = -np.copysign(np.linalg.norm(v), v[0])
        v[0] -= end
        length = np.linalg.norm(v)
        v = v / length if length else v
        rest = a[k + 1:, k + 1:]
        p = rest @ v
        p -= (v @ p) * v
        rest -= 2 * (np.outer(v, p) + np.outer(p, v))
        a[k + 1, k] = end
        reflections.append(v)
    return np.diagonal(a).copy(), np.diagonal(a, -1).copy(), reflections


def counts_below(diagonal: np.ndarray, side: np.ndarray, values: np.ndarray) -> np.ndarray:
    """How many eigenvalues of the tridiagonal matrix lie below each value."""
    least = np.finfo(float).tiny + EPS * np.abs(side).max(initial=0)
    below = np.zeros(len(values), np.int64)
    pivot = np.ones(len(values))
    for d, e in zip(diagonal, np.concatenate([[0.0], side])):
        pivot = d - values - e * (e / pivot)
        pivot = np.where(np.abs(pivot) < least, -least, pivot)
        below += pivot < 0
    return below


def largest_values(diagonal: np.ndarray, side: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest eigenvalues of the tridiagonal matrix, falling."""
    n = len(diagonal)
    reach = np.concatenate([[0.0], np.abs(side)]) + np.concatenate([np.abs(side), [0.0]])
    margin = EPS * n * (np.abs(diagonal) + reach).max() + np.finfo(float).tiny
    low = np.full(count, (diagonal - reach).min() - margin)
    high = np.full(count, (diagonal + reach).max() + margin)
    rank = n - np.arange(count)  # so many eigenvalues lie at or below the wanted one
    while True:
        middle = low + (high - low) / 2
        if ((middle <= low) | (middle >= high)).all():
            return middle
        under = counts_below(diagonal, side, middle) >= rank
        low, high = np.where(under, low, middle), np.where(under, middle, high)


def solve_shifted(diagonal: np.ndarray, side: np.ndarray, shifts: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Column j of the result solves (T - shifts[j]) x = right[:, j]: elimination with row exchanges, all columns at once."""
    n, least = len(diagonal), EPS * (np.abs(diagonal).max() + np.abs(side).max(initial=0)) + np.finfo(float).tiny
    rows, x = np.zeros((n, 3, len(shifts))), right.copy()
    own = np.stack([diagonal[0] - shifts, np.full(len(shifts), side[0] if n > 1 else 0.0), np.zeros(len(shifts))])
    for i in range(n - 1):
        after = side[i + 1] if i + 2 < n else 0.0
        below = np.stack([np.full(len(shifts), side[i]), diagonal[i + 1] - shifts, np.full(len(shifts), after)])
        swap = np.abs(below[0]) > np.abs(own[0])
        pivot, other = np.where(swap, below, own), np.where(swap, own, below)
        x[i], x[i + 1] = np.where(swap, x[i + 1], x[i]), np.where(swap, x[i], x[i + 1])
        pivot[0] = np.where(np.abs(pivot[0]) < least, least, pivot[0])
        factor = other[0] / pivot[0]
        x[i + 1] -= factor * x[i]
        rows[i] = pivot
        own = np.stack([other[1] - factor * pivot[1], other[2] - factor * pivot[2], np.zeros(len(shifts))])
    own[0] = np.where(np.abs(own[0]) < least, least, own[0])
    rows[-1] = own
    for i in range(n - 1, -1, -1):
        if i + 1 < n:
            x[i] -= rows[i, 1] * x[i + 1]
        if i + 2 < n:
            x[i] -= rows[i, 2] * x[i + 2]
        x[i] /= rows[i, 0]
    return x


def vectors(diagonal: np.ndarray, side: np.ndarray, values: np.ndarray, rounds: int = 5) -> np.ndarray:
    """Unit eigenvectors of the tridiagonal matrix, as columns, for eigenvalues in falling order."""
    norm = np.abs(diagonal).max() + 2 * np.abs(side).max(initial=0)
    first = np.maximum.accumulate(np.where(np.diff(values, prepend=np.inf) < -CLUSTER * norm, np.arange(len(values)), 0))
    x = np.random.default_rng(6).normal(size=(len(diagonal), len(values)))
    for _ in range(rounds):
        x = solve_shifted(diagonal, side, values, x / np.abs(x).max(axis=0))
        x /= np.abs(x).max(axis=0)
        for j, start in enumerate(first):
            for _ in range(2):  # once more for what rounding left
                x[:, j] -= x[:, start:j] @ (x[:, start:j].T @ x[:, j])
            x[:, j] /= np.linalg.norm(x[:, j])
    return x


def leading(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as rows."""
    count = min(count, len(matrix))
    scale = np.abs(matrix).max(initial=0) or 1.0
    diagonal, side, reflections = tridiagonal(matrix / scale)
    values = largest_values(diagonal, side, count)
    x = vectors(diagonal, side, values)
    for k in range(len(reflections) - 1, -1, -1):
        v = reflections[k]
        x[k + 1:] -= 2 * np.outer(v, v @ x[k + 1:])
    return values * scale, x.T
