"""Largest eigenvalues of a symmetric matrix by contour integration.

Counts of eigenvalues above a number (the matrix's inertia) narrow an interval around the next one. Integrating the
resolvent along a circle through the interval's ends projects random vectors onto the eigenvectors inside, and a
Rayleigh-Ritz step extracts them. The counts also tell how many there must be, so none is missed.
"""

from __future__ import annotations

import numpy as np

NODES = 8
MOST_NEAR = 8
EPS = np.finfo(float).eps


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and subdiagonal of a tridiagonal matrix with the same eigenvalues, by Householder reflections."""
    a = matrix.copy()
    for i in range(len(a) - 2):
        v = a[i + 1:, i].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        if (length := np.linalg.norm(v)) > 0:
            v /= length
            a[i + 1:, i:] -= 2 * np.outer(v, v @ a[i + 1:, i:])
            a[i:, i + 1:] -= 2 * np.outer(a[i:, i + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, -1).copy()


def count_above(diagonal: np.ndarray, below: np.ndarray, shift: float) -> int:
    """How many eigenvalues exceed ``shift``: as many as the shifted matrix's factorisation has positive pivots."""
    squares = [0.0, *(below ** 2).tolist()]
    least = EPS * (1 + max(squares)) * EPS
    count, pivot = 0, 1.0
    for entry, square in zip(diagonal.tolist(), squares, strict=True):
        pivot = entry - shift - square / pivot
        if abs(pivot) < least:
            pivot = -least
        count += pivot > 0
    return count


def project(matrix: np.ndarray, low: float, high: float, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues in ``(low, high]``, falling, and their unit eigenvectors in columns.

    ``size`` is the number of vectors to project; it must not be less than the number of eigenvalues near the interval.
    """
    d, scale = len(matrix), np.abs(matrix).sum(1).max()
    centre, radius = (low + high) / 2, (high - low) / 2
    nodes, weights = np.polynomial.legendre.leggauss(NODES)
    vectors = np.random.default_rng(1).standard_normal((d, size))
    for _ in range(20):
        filtered = np.zeros_like(vectors)
        for node, weight in zip(nodes, weights, strict=True):
            # The lower half of the circle gives the conjugates, so the upper half's real part is enough.
            turn = radius * np.exp(0.5j * np.pi * (node + 1))
            solved = np.linalg.solve((centre + turn) * np.eye(d) - matrix, vectors.astype(complex))
            filtered += weight / 2 * (turn * solved).real
        basis = np.linalg.qr(filtered)[0]
        values, mix = np.linalg.eigh(basis.T @ matrix @ basis)
        vectors = basis @ mix
        inside = np.flatnonzero((values > low) & (values <= high))[::-1]
        rest = matrix @ vectors[:, inside] - vectors[:, inside] * values[inside]
        if len(inside) and np.abs(rest).max() <= 8 * d * EPS * scale:
            break
    return values[inside], vectors[:, inside]


def largest(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and unit eigenvectors in columns, of a matrix without negative ones.

    Eigenvalues that can't be told from 0 are left out, so there may be fewer.
    """
    d, scale = len(matrix), np.abs(matrix).sum(1).max(initial=0)
    values, vectors = np.zeros(0), np.zeros((d, 0))
    if scale == 0:
        return values, vectors
    lines = tridiagonal(matrix)
    least = d * EPS * scale
    top = scale * 1.01
    wanted = min(count, count_above(*lines, least))
    while len(values) < wanted:
        low, high = least, top
        while True:
            # Other eigenvalues must lie at least three radii from the centre, but for a few that are projected too.
            near = (count_above(*lines, 2 * low - high) - count_above(*lines, 2 * high - low))
            if near <= MOST_NEAR or high - low <= 64 * least:
                break
            split = low + 0.47 * (high - low)
            if count_above(*lines, split) > len(values):
                low = split
            else:
                high = split
        expected = count_above(*lines, low) - count_above(*lines, high)
        found, columns = project(matrix, low, high, min(d, near + 2))
        if len(found) != expected:
            raise ArithmeticError(f"{len(found)} eigenvalues in ({low}, {high}], where {expected} must be")
        values, vectors, top = np.concatenate([values, found]), np.hstack([vectors, columns]), low
    # Vectors from different intervals are made exactly orthogonal by one more such step over all of them.
    basis = np.linalg.qr(vectors)[0]
    values, mix = np.linalg.eigh(basis.T @ matrix @ basis)
    return values[::-1][:wanted], (basis @ mix)[:, ::-1][:, :wanted]
