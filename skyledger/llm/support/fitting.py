"""Utilities for fitting linear models with binary features to a bounded sample."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class IndicatorMatrix:
    """A sparse matrix in coordinate (COO) format whose stored values are all one."""

    rows: np.ndarray
    columns: np.ndarray
    n_rows: int
    n_columns: int

    def transposed(self) -> IndicatorMatrix:
        """Return the transpose of the matrix."""
        return IndicatorMatrix(self.columns, self.rows, self.n_columns, self.n_rows)

    def __matmul__(self, dense: np.ndarray) -> np.ndarray:
        if dense.ndim == 1:
            return np.bincount(self.rows, dense[self.columns], self.n_rows).astype(
                float
            )
        return np.stack([self @ column for column in dense.T], axis=1)


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    n_weights: int,
    tolerance: float = 1e-4,
) -> np.ndarray:
    """Minimize a convex ``objective`` that returns ``(loss, gradient)`` using L-BFGS.

    Starts from zero weights and stops once the relative loss improvement is at most ``tolerance``.
    """
    weights = np.zeros(n_weights)
    history = deque(maxlen=10)
    loss, gradient = objective(weights)
    while True:
        step = -_apply_inverse_hessian(gradient, history)
        while (trial := objective(weights + step))[0] > loss + 1e-4 * (gradient @ step):
            step /= 2
        if loss - trial[0] <= tolerance * loss:
            return weights + step
        history.append((step, trial[1] - gradient))
        weights, (loss, gradient) = weights + step, trial


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        direction += (alpha - grad_delta @ direction / (step @ grad_delta)) * step
    return direction
