"""Positive-unlabelled (PU) learning for a linear classifier.

Based on Kiryo, Niu, du Plessis and Sugiyama, "Positive-unlabeled learning with non-negative risk
estimator" (NeurIPS 2017). A fraction `prior` of the unlabelled examples is positive, so the
negative-class risk is their risk when treated as negatives, minus `prior` times the same risk for
the known positives. A flexible model can drive this estimate below zero by overfitting the
positives. When that happens, the step performs gradient ascent on this term instead.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_STEPS = 400
_LEARNING_RATE = 0.6
_WEIGHT_DECAY = 0.003
_MOMENTUM, _SCALE_MEMORY = 0.9, 0.99
_BOUND_FAILURE_PROBABILITY = 0.1


class SparseRows(NamedTuple):
    """A sparse matrix in COO format, with `count` rows and `values` at (`rows`, `columns`)."""

    count: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.columns], self.count)

    def transposed_times(self, vector: np.ndarray, n_columns: int) -> np.ndarray:
        return np.bincount(
            self.columns, self.values * vector[self.rows], n_columns
        ).astype(float)


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def negative_risk(
    margins: np.ndarray, positive: np.ndarray, unlabelled: np.ndarray, prior: float
) -> float:
    """Return an unbiased estimate of the negative class's contribution to the logistic loss."""
    losses = np.logaddexp(0, margins)
    return losses[unlabelled].mean() - prior * losses[positive].mean()


def estimate_prior(
    scores: np.ndarray, positive: np.ndarray, unlabelled: np.ndarray
) -> float:
    """Estimate the fraction of positives among the unlabelled rows from out-of-sample `scores`.

    At a threshold that no negative reaches, the tail probability of the unlabelled scores is
    `prior` times that of the positive scores. The threshold is chosen to minimise an upper
    confidence bound on this ratio, following the best bin estimator of Garg, Wu, Smola,
    Balakrishnan and Lipton (NeurIPS 2021). Returns 0 if the ratio is never below 1.
    """
    if not (positive.any() and unlabelled.any()):
        return 0.0
    thresholds = np.unique(scores[positive])
    samples = (scores[positive], scores[unlabelled])
    positive_tail, unlabelled_tail = (
        1 - np.sort(s).searchsorted(thresholds) / len(s) for s in samples
    )
    error_bound = sum(
        np.sqrt(np.log(4 / _BOUND_FAILURE_PROBABILITY) / (2 * len(s))) for s in samples
    )
    bounds = np.where(
        unlabelled_tail < positive_tail,
        (unlabelled_tail + error_bound) / positive_tail,
        np.inf,
    )
    best = bounds.argmin()
    return (
        float(unlabelled_tail[best] / positive_tail[best])
        if bounds[best] < np.inf
        else 0.0
    )


def risk_gradient(
    margins: np.ndarray, positive: np.ndarray, unlabelled: np.ndarray, prior: float
) -> np.ndarray:
    """Return the gradient of the risk with respect to the margins.

    If the negative-class risk is below zero, return the negated gradient of that term instead.
    """
    positive_weights = prior * positive / positive.sum()
    unlabelled_weights = unlabelled / unlabelled.sum()
    probabilities = sigmoid(margins)
    negative_risk_grad = (unlabelled_weights - positive_weights) * probabilities
    if negative_risk(margins, positive, unlabelled, prior) < 0:
        return -negative_risk_grad
    return negative_risk_grad - positive_weights * (1 - probabilities)


def fit_non_negative_pu(
    features: SparseRows,
    n_features: int,
    positive: np.ndarray,
    unlabelled: np.ndarray,
    prior: float,
) -> tuple[np.ndarray, float]:
    """Fit non-negative weights and a bias by minimising the non-negative PU risk with Adam.

    The `positive` and `unlabelled` masks select the known positives and the unlabelled sample, and
    may overlap. A small weight decay is applied, which decreases as the number of positives grows.
    """
    params = np.append(np.zeros(n_features), np.log(prior / (1 - prior)))
    decay = _WEIGHT_DECAY * prior / positive.sum()
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    for step in range(1, _STEPS + 1):
        margin_grad = risk_gradient(
            features.times(params[:-1]) + params[-1], positive, unlabelled, prior
        )
        weight_grad = (
            features.transposed_times(margin_grad, n_features) + decay * params[:-1]
        )
        gradient = np.append(weight_grad, margin_grad.sum())
        first_moment += (1 - _MOMENTUM) * (gradient - first_moment)
        second_moment += (1 - _SCALE_MEMORY) * (gradient**2 - second_moment)
        direction = first_moment / (
            np.sqrt(second_moment / (1 - _SCALE_MEMORY**step)) + 1e-9
        )
        params -= _LEARNING_RATE * (1 - step / _STEPS) * direction
        params[:-1] = np.maximum(params[:-1], 0)
    return params[:-1], float(params[-1])


def calibrated_bias(bias: float, prior: float) -> float:
    """Cap `bias` at the log-odds of `prior` to correct for fitting with an overestimated prior.

    An overestimated prior raises every row's margin equally. Features can only increase the
    predicted probability, and probabilities average to the prior, so the probability of a row with
    no features cannot exceed the prior.
    """
    return min(bias, float(np.log(prior / (1 - prior))))
