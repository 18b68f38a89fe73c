"""Cumulative-link (proportional odds) regression on sparse features (McCullagh, 1980).

A linear model gives each example a latent score, and ordered thresholds map that score to grades: the probability of a
grade above ``k`` is the logistic function of ``score - thresholds[k]``.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_NUM_ITERATIONS = 400
_LEARNING_RATE = 0.2
# Decay rates of Adam's first and second moment estimates (Kingma and Ba, 2015).
_MOMENTUM, _SCALE_MOMENTUM = 0.9, 0.99


@dataclass(frozen=True)
class CooMatrix:
    """A sparse matrix in coordinate format: the ``row``, ``column`` and ``value`` of each nonzero entry."""

    row: np.ndarray
    column: np.ndarray
    value: np.ndarray

    def times(self, weights: np.ndarray, num_rows: int) -> np.ndarray:
        """Return the matrix-vector product with ``weights``, one value for each of the ``num_rows`` rows."""
        return np.bincount(self.row, self.value * weights[self.column], num_rows)


def exceedance_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return the probability of exceeding each grade except the highest (columns) for each score (rows)."""
    return _sigmoid(scores[:, None] - thresholds)


def fit_cumulative_link(
    features: CooMatrix,
    grades: np.ndarray,
    prior_weights: np.ndarray,
    penalty: float,
    sample_weights: np.ndarray | float = 1,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the weights and increasing thresholds to zero-based ``grades`` by penalized maximum likelihood.

    Args:
        prior_weights: The weights that the model is regularized towards.
        penalty: L2 regularization strength. ``penalty / 2`` times the squared distance from the prior weights is
            subtracted from the log-likelihood.
        sample_weights: The weight of each example in the loss.
    """
    num_features = len(prior_weights)
    num_thresholds = int(grades.max())
    # Parameterize the thresholds as the first threshold and the log gaps, which keeps them ordered.
    parameters = np.concatenate([prior_weights, np.zeros(num_thresholds)])

    def unpack_parameters() -> tuple[np.ndarray, np.ndarray]:
        return parameters[:num_features], np.cumsum(
            np.append(parameters[num_features], np.exp(parameters[num_features + 1 :]))
        )

    def compute_gradient() -> np.ndarray:
        weights, thresholds = unpack_parameters()
        scores = features.times(weights, len(grades))
        edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
        cdf_lower = _sigmoid(edges[grades] - scores)
        cdf_upper = _sigmoid(edges[grades + 1] - scores)
        gap_term = 1 / np.expm1(np.diff(edges))[grades]
        grad_scores = sample_weights * (1 - cdf_lower - cdf_upper)
        grad_weights = np.bincount(
            features.column, features.value * grad_scores[features.row], num_features
        )
        grad_edges = np.bincount(
            grades, sample_weights * (cdf_lower + gap_term), num_thresholds + 2
        )
        grad_edges += np.bincount(
            grades + 1, sample_weights * (cdf_upper - 1 - gap_term), num_thresholds + 2
        )
        grad_gaps = np.cumsum(grad_edges[-2:0:-1])[::-1] * np.append(
            1, np.diff(thresholds)
        )
        return np.concatenate(
            [grad_weights + penalty * (weights - prior_weights), grad_gaps]
        )

    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    for step in range(1, _NUM_ITERATIONS + 1):
        gradient = compute_gradient()
        first_moment += (1 - _MOMENTUM) * (gradient - first_moment)
        second_moment += (1 - _SCALE_MOMENTUM) * (gradient**2 - second_moment)
        direction = (
            first_moment
            / (1 - _MOMENTUM**step)
            / (np.sqrt(second_moment / (1 - _SCALE_MOMENTUM**step)) + 1e-9)
        )
        parameters -= _LEARNING_RATE * (1 - step / (_NUM_ITERATIONS + 1)) * direction
    return unpack_parameters()


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
