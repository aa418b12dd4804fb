"""The eigendecomposition of a growing covariance, updated by one vector at a time."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

EPS = np.finfo(float).eps


def secular_roots(poles: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The roots of 1 + sum(weights / (poles - x)), one above each of the ascending, distinct poles.

    Returns, for each root, the index of its nearest pole and its distance
    from there, which keeps the digits that subtracting the pole would lose.
    """
    k = len(poles)
    ends = np.append(poles[1:], poles[-1] + weights.sum())
    middle = (poles + ends) / 2
    low_half = 1 + (weights / (poles - middle[:, None])).sum(1) >= 0
    nearest = np.where(low_half, np.arange(k), np.minimum(np.arange(1, k + 1), k - 1))
    shifted = poles - poles[nearest][:, None]
    left = shifted[np.arange(k), np.arange(k)]
    right = ends - poles[nearest]
    low, high = np.where(low_half, left, middle - poles[nearest]), np.where(low_half, middle - poles[nearest], right)
    below = np.tri(k, dtype=bool)
    x = (low + high) / 2
    for _ in range(100):
        terms = weights / (shifted - x[:, None])
        slopes = terms / (shifted - x[:, None])
        value = 1 + terms.sum(1)
        low, high = np.where(value < 0, x, low), np.where(value < 0, high, x)
        # The terms of the poles on either side become one term each, with the same value and slope at x.
        slope_left, slope_right = np.where(below, slopes, 0).sum(1), np.where(below, 0, slopes).sum(1)
        a, b = slope_left * (left - x) ** 2, slope_right * (right - x) ** 2
        c = value - slope_left * (left - x) - slope_right * (right - x)
        half, rest = c * (left + right) + a + b, c * left * right + a * right + b * left
        root = np.sqrt(np.maximum(half**2 - 4 * c * rest, 0))
        with np.errstate(divide="ignore", invalid="ignore"):
            new = np.where(half > 0, 2 * rest / (half + root), (half - root) / (2 * c))
        new = np.where((new >= low) & (new <= high), new, (low + high) / 2)
        exact = np.abs(value) <= 8 * EPS * (1 + np.abs(terms).sum(1))
        done = exact | (np.abs(new - x) <= 4 * EPS * np.abs(new))
        x = np.where(exact, x, new)
        if done.all():
            break
    return nearest, x


def rank_one_update(values: np.ndarray, vectors: np.ndarray, added: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The eigenvalues, ascending, and eigenvectors of V diag(values) V' + added added'."""
    z = vectors.T @ added
    tiny = 8 * EPS * max(values[-1], z @ z)
    if tiny == 0:
        return values, vectors
    # Deflation: of eigenvectors with one eigenvalue, a reflection leaves only one that the new vector changes.
    runs = np.split(np.arange(len(values)), np.flatnonzero(np.diff(values) > tiny) + 1)
    for run in runs:
        if len(run) > 1 and np.any(z[run[:-1]]):
            mirror = z[run].copy()
            length = np.copysign(np.linalg.norm(mirror), mirror[-1])
            mirror[-1] += length
            mirror /= np.linalg.norm(mirror)
            vectors = vectors.copy()
            vectors[:, run] -= 2 * np.outer(vectors[:, run] @ mirror, mirror)
            z[run[:-1]], z[run[-1]] = 0, -length
    changed = np.abs(z) * np.linalg.norm(z) > tiny
    if not changed.any():
        return values, vectors
    poles, z = values[changed], z[changed]
    nearest, offset = secular_roots(poles, z**2)
    gaps = (poles[nearest] - poles[:, None]) + offset  # of each root (column) from each pole (row)
    # The vector for which these roots are exact makes the new eigenvectors orthogonal.
    between = poles - poles[:, None]
    np.fill_diagonal(between, 1)
    exact = np.sqrt(np.abs(np.prod(gaps / between, axis=1))) * np.sign(z)
    mixed = exact[:, None] / gaps
    mixed /= np.linalg.norm(mixed, axis=0)
    values, fresh = values.copy(), vectors.copy()
    values[changed] = poles[nearest] + offset
    fresh[:, changed] = vectors[:, changed] @ mixed
    order = np.argsort(values, kind="stable")
    return values[order], fresh[:, order]


@dataclass
class Spectrum:
    """Count, exact sums and scatter (covariance times count, as eigenvalues and -vectors) of integer vectors."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def empty(cls, width: int) -> Spectrum:
        return cls(0, np.zeros(width, np.int64), np.zeros(width), np.eye(width))

    def _add(self, n: int, sums: np.ndarray, spread: np.ndarray) -> None:
        """Take in n vectors with these sums, whose scatter is spread' spread."""
        if self.n and n:  # both groups are centred at their own means, which are apart
            apart = sums / n - self.sums / self.n
            spread = np.vstack([spread, apart * np.sqrt(self.n / (self.n + n) * n)])
        for row in spread:
            self.values, self.vectors = rank_one_update(self.values, self.vectors, row)
        self.n, self.sums = self.n + n, self.sums + sums

    def add_rows(self, rows: np.ndarray) -> None:
        """Take in integer vectors. Many are first reduced to as few as they have entries, with the same scatter."""
        if len(rows):
            sums = rows.sum(0)
            centred = rows - sums / len(rows)
            self._add(len(rows), sums, np.linalg.qr(centred, mode="r") if len(rows) > rows.shape[1] else centred)

    def merge(self, other: Spectrum) -> None:
        self._add(other.n, other.sums, np.sqrt(np.maximum(other.values, 0))[:, None] * other.vectors.T)
