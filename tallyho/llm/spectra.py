"""Eigendecompositions that take in one vector at a time.

Adding a multiple of v v' to a symmetric matrix with known eigenvectors moves its eigenvalues to the
roots of a secular equation, one between each pair of neighbours. Components that v hardly touches, and
all but one of several equal eigenvalues, stay as they are and leave the equation (deflation).
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps


def secular_roots(poles: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The roots of 1 + sum(weights / (poles - root)) = 0, and the matrix of poles[j] - root[i].

    ``poles`` rise strictly and ``weights`` are positive. Each root is sought from the pole nearer to it,
    so that small differences keep their digits.
    """
    m = len(poles)
    at, upper = np.arange(m), np.r_[poles[1:], poles[-1] + weights.sum()]
    gaps = poles[:, None] - poles
    half = (upper - poles) / 2
    right = 1 + (weights[:, None] / (gaps - half)).sum(axis=0) < 0
    nearer = np.where(right & (at < m - 1), at + 1, at)
    from_pole = poles[:, None] - poles[nearer]
    low, high = np.where(right, half, 0.0), np.where(right, 2 * half, half)
    shift = np.where(nearer > at, 2 * half, 0.0)
    low, high = low - shift, high - shift
    step = (low + high) / 2
    left_weights = np.triu(np.broadcast_to(weights[:, None], (m, m)))
    for _ in range(100):
        delta = from_pole - step
        term = 1 / delta
        value = 1 + weights @ term
        busy = (np.abs(value) > 8 * EPS * (1 + weights @ np.abs(term))) & (high - low > 2 * EPS * np.abs(step))
        if not busy.any():
            break
        low, high = np.where(value < 0, step, low), np.where(value < 0, high, step)
        # Two simple poles that match the value and both slopes give the next guess; halving is the way out.
        slope = term * term
        left, both = np.einsum("ji,ji->i", left_weights, slope), weights @ slope
        near, far = delta[at, at], np.r_[delta[at[1:], at[:-1]], upper[-1] - poles[nearer[-1]] - step[-1]]
        a = (near + far) * value - near * far * both
        b = near * far * value
        c = value - near * left - far * (both - left)
        with np.errstate(all="ignore"):
            root = np.sqrt(np.maximum(a * a - 4 * b * c, 0))
            guess = step + np.where(a <= 0, (a - root) / (2 * c), 2 * b / (a + root))
        inside = (guess > low) & (guess < high)
        step = np.where(busy, np.where(inside, guess, (low + high) / 2), step)
    return poles[nearer] + step, from_pole - step


def add_outer(values: np.ndarray, axes: np.ndarray, v: np.ndarray, weight: float) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, rising, and eigenvectors of ``axes diag(values) axes' + weight v v'``."""
    z = np.sqrt(weight) * (v @ axes)
    length = np.sqrt(z @ z)
    slight = 8 * EPS * max(values[-1], length * length)
    if length * length <= slight / 8:
        return values, axes
    values, axes = values.copy(), axes.copy()
    active = np.flatnonzero(np.abs(z) * length > slight)
    alike = lambda i, j: (values[i] - values[j]) * np.abs(z[i] * z[j]) <= slight * (z[i] ** 2 + z[j] ** 2)
    kept = active.tolist() if not alike(active[1:], active[:-1]).any() else []
    for i in active.tolist() if not kept else []:
        if kept and alike(i, kept[-1]):
            j = kept.pop()  # a turn in their plane leaves one of them untouched by v
            r = np.hypot(z[i], z[j])
            c, s = z[i] / r, z[j] / r
            axes[:, i], axes[:, j] = c * axes[:, i] + s * axes[:, j], c * axes[:, j] - s * axes[:, i]
            values[i], values[j] = c * c * values[i] + s * s * values[j], s * s * values[i] + c * c * values[j]
            z[i] = r
        kept.append(i)
    if not kept:
        return values, axes
    poles, z = values[kept], z[kept]
    roots, delta = secular_roots(poles, z * z)
    # Components for which the roots found are exact keep the new eigenvectors at right angles.
    ratio = delta / (poles[:, None] - poles + np.eye(len(kept)))
    ratio[np.diag_indices(len(kept))] = -np.diag(delta)
    turned = np.copysign(np.sqrt(np.maximum(ratio.prod(axis=1), 0)), z)[:, None] / delta
    axes[:, kept] = axes[:, kept] @ (turned / np.linalg.norm(turned, axis=0))
    values[kept] = roots
    order = np.argsort(values, kind="stable")
    return values[order], axes[:, order]


class Spectrum:
    """Number, mean and eigendecomposition of the scatter around the mean, of the vectors added so far."""

    def __init__(self, n: int, mean: np.ndarray, values: np.ndarray, axes: np.ndarray):
        self.n, self.mean, self.values, self.axes = n, mean, values, axes

    @classmethod
    def empty(cls, size: int) -> Spectrum:
        return cls(0, np.zeros(size), np.zeros(size), np.eye(size))

    def _shift(self, gap: np.ndarray, n: int) -> None:
        """Take in ``n`` vectors without scatter of their own, whose mean lies ``gap`` away."""
        if self.n:
            self.values, self.axes = add_outer(self.values, self.axes, gap, self.n * n / (self.n + n))
        self.mean = self.mean + gap * (n / (self.n + n))
        self.n += n

    def add(self, x: np.ndarray) -> None:
        self._shift(x - self.mean, 1)

    def merge(self, other: Spectrum) -> None:
        if other.n:
            self._shift(other.mean - self.mean, other.n)
            for value, axis in zip(other.values, other.axes.T):
                if value > 0:
                    self.values, self.axes = add_outer(self.values, self.axes, axis, value)
