"""Logistic regression on a bounded sample of sparse rows."""

from collections import deque
from typing import NamedTuple

import numpy as np

_MAX_STEPS = 200
_LBFGS_HISTORY_SIZE = 10


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format: the ``rows``, ``columns`` and ``values`` of its entries."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product with ``weights``, which has one value per column."""
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def with_column(self, values: np.ndarray) -> "SparseRows":
        """Append a dense column."""
        n_rows, n_columns = self.shape
        rows = np.append(self.rows, np.arange(n_rows))
        columns = np.append(self.columns, np.full(n_rows, n_columns))
        return SparseRows(
            rows, columns, np.append(self.values, values), (n_rows, n_columns + 1)
        )

    def restricted(self, row_mask: np.ndarray, column_mask: np.ndarray) -> "SparseRows":
        """Select the rows in ``row_mask`` and zero out the columns not in ``column_mask``."""
        entry_mask = row_mask[self.rows] & column_mask[self.columns]
        new_rows = np.cumsum(row_mask)[self.rows[entry_mask]] - 1
        return SparseRows(
            new_rows,
            self.columns[entry_mask],
            self.values[entry_mask],
            (int(row_mask.sum()), self.shape[1]),
        )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def fit_logistic(
    features: SparseRows, labels: np.ndarray, penalty: float
) -> np.ndarray:
    """Minimise log loss plus the L2 term ``penalty * ||w||^2 / 2``, using L-BFGS with backtracking line search."""

    def compute_loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = features.times(weights)
        loss = (
            np.logaddexp(0, logits).sum()
            - labels @ logits
            + penalty * (weights @ weights) / 2
        )
        gradient_terms = features.values * (sigmoid(logits) - labels)[features.rows]
        return (
            loss,
            np.bincount(features.columns, gradient_terms, len(weights))
            + penalty * weights,
        )

    weights, history = np.zeros(features.shape[1]), deque(maxlen=_LBFGS_HISTORY_SIZE)
    loss, gradient = compute_loss_and_gradient(weights)
    for _ in range(_MAX_STEPS):
        step = -_apply_inverse_hessian(gradient, history)
        if -(gradient @ step) <= 1e-6 * (1 + loss):
            break
        while (trial := compute_loss_and_gradient(weights + step))[0] > loss + 1e-4 * (
            gradient @ step
        ):
            step /= 2
        history.append((step, trial[1] - gradient))
        weights, (loss, gradient) = weights + step, trial
    return weights


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Apply the inverse Hessian approximated from past steps and gradient differences (L-BFGS two-loop recursion)."""
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    last_step, last_grad_diff = history[-1]
    direction *= last_step @ last_grad_diff / (last_grad_diff @ last_grad_diff)
    for step, grad_diff in history:
        direction += (alphas.pop() - grad_diff @ direction / (step @ grad_diff)) * step
    return direction
