"""Logistic regression on a bounded sample, with soft labels and a Gaussian prior."""

from collections import deque
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

MAX_ITERATIONS = 150
LBFGS_HISTORY_SIZE = 10


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


class Examples(NamedTuple):
    """A block of sparse training rows: each row's positive-class probability and entry count, and
    each entry's feature index and value."""

    labels: np.ndarray
    sizes: np.ndarray
    features: np.ndarray
    values: np.ndarray

    @classmethod
    def dense(cls, matrix: np.ndarray, labels: np.ndarray) -> "Examples":
        is_nonzero = matrix != 0
        return cls(
            labels,
            is_nonzero.sum(axis=1),
            np.nonzero(is_nonzero)[1],
            matrix[is_nonzero],
        )


def fit_logistic(
    blocks: Sequence[Examples], prior: np.ndarray, penalty: float | np.ndarray
) -> np.ndarray:
    """Fit weights that minimise cross-entropy plus ``penalty / 2 * (weights - prior)**2``.

    Working memory is bounded by one block. Returns the prior if there are no examples.
    """

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        gradient = penalty * (weights - prior)
        loss = gradient @ (weights - prior) / 2
        for labels, sizes, features, values in blocks:
            rows = np.repeat(np.arange(len(sizes)), sizes)
            margins = np.bincount(rows, values * weights.take(features), len(sizes))
            loss += (np.logaddexp(0, margins) - labels * margins).sum()
            errors = sigmoid(margins) - labels
            gradient += np.bincount(features, values * errors[rows], len(prior))
        return loss, gradient

    return _minimise_lbfgs(objective, prior.astype(float))


def _minimise_lbfgs(objective: Callable, point: np.ndarray) -> np.ndarray:
    """Minimise a strictly convex objective using L-BFGS with backtracking line search."""
    loss, gradient = objective(point)
    history = deque(maxlen=LBFGS_HISTORY_SIZE)
    for _ in range(MAX_ITERATIONS):
        step = -_newton_direction(gradient, history)
        while (trial := objective(point + step))[0] > loss + 1e-4 * (gradient @ step):
            step /= 2
        if loss - trial[0] <= 1e-7 * loss:
            break
        history.append((step, trial[1] - gradient))
        point, (loss, gradient) = point + step, trial
    return point


def _newton_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(1.0, np.linalg.norm(gradient))
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step
    return direction
