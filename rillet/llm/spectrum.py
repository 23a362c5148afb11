"""Leading eigenpairs of a symmetric matrix by spectrum slicing.

The matrix is brought to tridiagonal form once.  The LDL^T factors of that form, shifted by s, have as many
positive pivots as the matrix has eigenvalues above s.  These counts halve an interval until it holds the
k-th eigenvalue alone; Rayleigh quotient iteration then finds it in a few steps, and two more counts prove
its number.
"""

from __future__ import annotations

import numpy as np


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a tridiagonal matrix with the same eigenvalues (Householder reflections)."""
    a = np.array(matrix, np.float64)
    size = len(a)
    for i in range(size - 2):
        x = a[i + 1:, i].copy()
        x[0] += np.copysign(np.linalg.norm(x), x[0])
        length = np.linalg.norm(x)
        if length > 0:
            x /= length
            a[i + 1:, :] -= 2 * np.outer(x, x @ a[i + 1:, :])
            a[:, i + 1:] -= 2 * np.outer(a[:, i + 1:] @ x, x)
    return np.diag(a).copy(), np.diag(a, -1).copy()


def count_above(diagonal: np.ndarray, off: np.ndarray, shift: float) -> int:
    """How many eigenvalues lie above `shift`: the positive pivots of the shifted matrix's LDL^T factors."""
    least = np.finfo(np.float64).eps * (np.abs(diagonal).max() + np.abs(off).max(initial=0) + abs(shift) + 1e-300)
    positive, pivot = 0, np.inf
    for d, below in zip(diagonal.tolist(), [0.0, *(off * off).tolist()], strict=True):
        pivot = d - shift - below / pivot
        if abs(pivot) < least:
            pivot = -least
        positive += pivot > 0
    return positive


def _refine(matrix: np.ndarray, shift: float, found: np.ndarray, tolerance: float) -> tuple[float, np.ndarray]:
    """Inverse iteration near `shift`, then Rayleigh quotient iteration, beside the vectors already found."""
    def settle(v):
        for _ in range(2):
            v = v - found @ (found.T @ v)
        return v / np.linalg.norm(v)

    size = len(matrix)
    v = settle(np.cos(np.arange(1, size + 1) * (1.0 + found.shape[1])))
    value, best = shift, (np.inf, shift, v)
    for turn in range(30):
        try:
            v = settle(np.linalg.solve(matrix - value * np.eye(size), v))
        except np.linalg.LinAlgError:
            value += tolerance / 8
            continue
        if turn >= 2:
            value = float(v @ matrix @ v)
            rest = float(np.linalg.norm(matrix @ v - value * v))
            if best[0] <= tolerance and rest >= best[0] / 2:
                break
            best = min(best, (rest, value, v), key=lambda step: step[0])
    return best[1:]


def leading_eigenpairs(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The `most` largest eigenvalues, falling, and their unit vectors as columns.

    Eigenvalues that are zero but for rounding are left out, so there may be fewer.  Equal eigenvalues get
    some orthonormal basis of their common space.
    """
    size = len(matrix)
    values, vectors = [], np.zeros((size, 0))
    radius = float(np.abs(matrix).sum(axis=1).max()) if size else 0.0
    if radius == 0:
        return np.zeros(0), vectors
    diagonal, off = tridiagonal(matrix)
    tolerance = 1e-13 * radius * np.sqrt(size)
    for number in range(1, min(most, size) + 1):
        low, high = -radius, values[-1] + 2 * tolerance if values else radius * 1.001
        wide = 1e-2 * radius
        while True:
            alone = count_above(diagonal, off, low) - count_above(diagonal, off, high) == 1
            if high - low <= wide and (alone or high - low <= tolerance):
                value, vector = _refine(matrix, (low + high) / 2, vectors, tolerance)
                if (count_above(diagonal, off, value - 2 * tolerance) >= number
                        and count_above(diagonal, off, value + 2 * tolerance) < number):
                    break
                if high - low <= tolerance:
                    raise ArithmeticError(f"eigenvalue {number} could not be told from its neighbours")
                wide = (high - low) / 8
            middle = (low + high) / 2
            low, high = (middle, high) if count_above(diagonal, off, middle) >= number else (low, middle)
        if value <= 10 * tolerance:
            break
        values.append(value)
        vectors = np.column_stack([vectors, vector])
    return np.array(values), vectors
