"""In-memory logistic regression on a sparse training set of bounded size.

Out-of-fold predictions require many small fits. Each would launch dozens of jobs in Spark MLlib,
so Spark only prepares the examples and the models are fitted in memory.
"""

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

_MAX_ITERATIONS = 150
_LBFGS_HISTORY_SIZE = 10
_TOLERANCE = 1e-5


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, matrix: np.ndarray) -> np.ndarray:
        """Multiply by a dense matrix."""
        products = (self.values * column[self.columns] for column in matrix.T)
        return np.stack(
            [np.bincount(self.rows, x, self.shape[0]) for x in products], axis=1
        )

    def transposed(self) -> "SparseRows":
        """Return the transpose."""
        return SparseRows(self.columns, self.rows, self.values, self.shape[::-1])

    def with_column(self, values: np.ndarray) -> "SparseRows":
        """Return a copy with a dense column appended."""
        n_rows, n_cols = self.shape
        return SparseRows(
            np.concatenate([self.rows, np.arange(n_rows)]),
            np.concatenate([self.columns, np.full(n_rows, n_cols)]),
            np.concatenate([self.values, values]),
            (n_rows, n_cols + 1),
        )


class LogisticModel(NamedTuple):
    """A logistic model with one ``weights`` column per class, except reference class 0."""

    weights: np.ndarray
    intercepts: np.ndarray

    def log_odds(self, features: SparseRows) -> np.ndarray:
        """Return log-odds against class 0: one row per example, one column per other class."""
        return features.times(self.weights) + self.intercepts


def log_probabilities(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds against class 0 to log-probabilities of all classes, class 0 first."""
    shift = np.maximum(log_odds.max(axis=1, keepdims=True), 0)
    log_total = shift + np.log(
        np.exp(-shift) + np.exp(log_odds - shift).sum(axis=1, keepdims=True)
    )
    return np.hstack([-log_total, log_odds - log_total])


def fit(
    features: SparseRows, labels: np.ndarray, n_classes: int, penalty: float
) -> LogisticModel:
    """Fit a model by minimising the summed log-loss plus ``penalty`` / 2 times the squared L2 norm.

    Examples with a label below zero are ignored. If none remain, all classes are equally likely.
    """
    labelled = np.flatnonzero(labels >= 0)
    transposed = features.transposed()

    def unpack(params: np.ndarray) -> LogisticModel:
        coefficients = params.reshape(-1, n_classes - 1)
        return LogisticModel(coefficients[:-1], coefficients[-1])

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        log_probs = log_probabilities(unpack(params).log_odds(features))
        errors = np.exp(log_probs) * (labels >= 0)[:, None]
        errors[labelled, labels[labelled]] -= 1
        grad = np.vstack(
            [transposed.times(errors[:, 1:]), errors[:, 1:].sum(axis=0)]
        ).ravel()
        return (
            penalty / 2 * params @ params - log_probs[labelled, labels[labelled]].sum(),
            grad + penalty * params,
        )

    return unpack(
        _minimise(objective, np.zeros((features.shape[1] + 1) * (n_classes - 1)))
    )


def out_of_fold_log_odds(
    features: SparseRows,
    labels: np.ndarray,
    n_classes: int,
    penalty: float,
    folds: np.ndarray,
) -> np.ndarray:
    """Return each example's log-odds from a model fitted with its fold held out."""
    log_odds = np.zeros((len(labels), n_classes - 1))
    for fold in np.unique(folds):
        held_out = folds == fold
        model = fit(features, np.where(held_out, -1, labels), n_classes, penalty)
        log_odds[held_out] = model.log_odds(features)[held_out]
    return log_odds


def _minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimise a strictly convex objective using L-BFGS with a backtracking line search."""
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    loss, grad = objective(params)
    for _ in range(_MAX_ITERATIONS):
        step = _quasi_newton_step(grad, history)
        if -grad @ step <= _TOLERANCE * max(loss, 1):
            break
        while (trial := objective(params + step))[0] > loss + 1e-4 * grad @ step:
            step /= 2
        history.append((step, trial[1] - grad))
        params, (loss, grad) = params + step, trial
    return params


def _quasi_newton_step(
    grad: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Compute the search direction with the L-BFGS two-loop recursion."""
    if not history:
        return -grad / max(np.linalg.norm(grad), 1)
    step, alphas = -grad, []
    for param_delta, grad_delta in reversed(history):
        alphas.append(param_delta @ step / (param_delta @ grad_delta))
        step = step - alphas[-1] * grad_delta
    param_delta, grad_delta = history[-1]
    step = step * (param_delta @ grad_delta) / (grad_delta @ grad_delta)
    for param_delta, grad_delta in history:
        step = (
            step
            + (alphas.pop() - grad_delta @ step / (param_delta @ grad_delta))
            * param_delta
        )
    return step
