"""The cumulative-link (proportional odds) model. With two grades it reduces to logistic regression."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

_HISTORY = 8


class SparseRows(NamedTuple):
    """A sparse matrix in CSR format. Every row must have at least one entry."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product with ``weights``."""
        return np.add.reduceat(weights[self.columns] * self.values, self.offsets[:-1])


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function. Safe for infinite inputs."""
    return np.exp(-np.logaddexp(0, -values))


def _minimize(
    objective: Callable, params: np.ndarray, max_steps: int, tolerance: float
) -> np.ndarray:
    """Minimize ``objective``, which returns (loss, gradient), using L-BFGS with a backtracking line search."""
    loss, gradient = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray, float]] = deque(maxlen=_HISTORY)
    scale = 1 / max(np.linalg.norm(gradient), 1)
    for _ in range(max_steps):
        direction, alphas = -gradient, []
        for step, grad_delta, curvature in reversed(history):
            alphas.append(step @ direction / curvature)
            direction -= alphas[-1] * grad_delta
        direction *= scale
        for step, grad_delta, curvature in history:
            direction += (alphas.pop() - grad_delta @ direction / curvature) * step

        while (trial := objective(params + direction))[0] > loss + 1e-4 * (
            gradient @ direction
        ):
            direction /= 2
        improvement = loss - trial[0]
        grad_delta = trial[1] - gradient
        params, (loss, gradient) = params + direction, trial
        if improvement <= tolerance * abs(loss):
            break
        if (curvature := direction @ grad_delta) > 0:
            history.append((direction, grad_delta, curvature))
            scale = curvature / (grad_delta @ grad_delta)
    return params


def fit_cumulative_link(
    features: SparseRows,
    num_features: int,
    ranks: np.ndarray,
    penalty: float,
    max_steps: int = 200,
    tolerance: float = 1e-5,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the thresholds and ``num_features`` weights by L2-penalized maximum likelihood.

    Every rank from 0 to the maximum must occur. The loss is convex where the thresholds are increasing and infinite
    elsewhere, so the line search keeps them ordered.
    """
    num_thresholds = ranks.max()
    row_lengths = np.diff(features.offsets)

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        thresholds = params[:num_thresholds]
        weights = params[num_thresholds:]
        edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
        if (np.diff(edges) <= 0).any():
            return np.inf, params
        latent = features.times(weights)
        gaps = np.diff(edges)[ranks]
        logit_below = edges[ranks] - latent
        logit_above = latent - edges[ranks + 1]
        loss = (
            np.logaddexp(0, logit_below)
            + np.logaddexp(0, logit_above)
            - np.log(-np.expm1(-gaps))
        )
        gap_term = np.exp(-gaps) / -np.expm1(-gaps)
        edge_grad = np.bincount(
            ranks, sigmoid(logit_below) + gap_term, num_thresholds + 2
        )
        edge_grad -= np.bincount(
            ranks + 1, sigmoid(logit_above) + gap_term, num_thresholds + 2
        )
        entry_grad = (
            np.repeat(sigmoid(logit_above) - sigmoid(logit_below), row_lengths)
            * features.values
        )
        weight_grad = (
            np.bincount(features.columns, entry_grad, num_features) + penalty * weights
        )
        return loss.sum() + penalty / 2 * (weights @ weights), np.concatenate(
            [edge_grad[1:-1], weight_grad]
        )

    cdf = np.cumsum(np.bincount(ranks))[:-1] / len(ranks)
    solution = _minimize(
        objective,
        np.append(np.log(cdf / (1 - cdf)), np.zeros(num_features)),
        max_steps,
        tolerance,
    )
    return solution[:num_thresholds], solution[num_thresholds:]
