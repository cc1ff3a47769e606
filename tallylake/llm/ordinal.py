"""Cumulative-link ordinal regression (McCullagh, 1980) on a sample with sparse features.

A single weight vector scores each example, and P(grade > g) = sigmoid(score - thresholds[g]) for
increasing thresholds. All grades share the weights, so their cumulative probabilities never cross.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_NUM_ITERATIONS = 400
_LEARNING_RATE = 0.3


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix in coordinate (COO) format."""

    shape: tuple[int, int]
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Compute the matrix-vector product `A @ weights`."""
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def transposed_times(self, weights: np.ndarray) -> np.ndarray:
        """Compute the transposed matrix-vector product `A.T @ weights`."""
        return np.bincount(
            self.columns, self.values * weights[self.rows], self.shape[1]
        )


def fit_cumulative_link(
    features: SparseMatrix, labels: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds by maximum likelihood, with an L1 `penalty` on the weights.

    `labels` encodes the grades as consecutive integers from 0. Weights are non-negative, and the
    penalty drives most to zero. Thresholds are parameterized as the first threshold and the logs of
    the gaps between them, which keeps them ordered. The optimizer is Adam (Kingma and Ba, 2015).
    """
    n_weights = features.shape[1]
    n_thresholds = int(labels.max(initial=0))
    if not n_thresholds:
        return np.zeros(n_weights), np.zeros(0)
    label_cdf = np.cumsum(np.bincount(labels))[:-1] / len(labels)
    logits = np.log(label_cdf / (1 - label_cdf))
    params = np.concatenate([np.zeros(n_weights), logits[:1], np.log(np.diff(logits))])
    weights = params[:n_weights]
    threshold_params = params[n_weights:]
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    for step in range(1, _NUM_ITERATIONS + 1):
        grad = _gradient(features, labels, weights, threshold_params)
        grad[:n_weights] += penalty
        first_moment += 0.1 * (grad - first_moment)
        second_moment += 0.05 * (grad**2 - second_moment)
        update = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.95**step)) + 1e-6)
        )
        params -= _LEARNING_RATE * (1 - step / _NUM_ITERATIONS) * update
        np.maximum(weights, 0, out=weights)
    return weights, _thresholds(threshold_params)


def _thresholds(threshold_params: np.ndarray) -> np.ndarray:
    return np.cumsum(np.append(threshold_params[0], np.exp(threshold_params[1:])))


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def _gradient(
    features: SparseMatrix,
    labels: np.ndarray,
    weights: np.ndarray,
    threshold_params: np.ndarray,
) -> np.ndarray:
    """Compute the negative log-likelihood gradient for the weights and threshold parameters."""
    cutpoints = np.concatenate([[-np.inf], _thresholds(threshold_params), [np.inf]])
    scores = features.times(weights)
    p_below = _sigmoid(cutpoints[labels] - scores)
    p_above = _sigmoid(scores - cutpoints[labels + 1])
    gap_term = (np.exp(-np.diff(cutpoints)) / -np.expm1(-np.diff(cutpoints)))[labels]
    cutpoint_grad = np.bincount(labels, p_below + gap_term, len(cutpoints))
    cutpoint_grad -= np.bincount(labels + 1, p_above + gap_term, len(cutpoints))
    threshold_param_grad = np.cumsum(cutpoint_grad[-2:0:-1])[::-1] * np.append(
        1, np.exp(threshold_params[1:])
    )
    return np.concatenate(
        [features.transposed_times(p_above - p_below), threshold_param_grad]
    )
