"""Weak supervision: fit models from labeling function votes without ground-truth labels.

Both models are fitted on the distinct vote and feature patterns, weighted by corpus frequency.
This covers every span while keeping the input size independent of the corpus size.
"""

from __future__ import annotations

import numpy as np

_PRIOR_ACCURACY, _PRIOR_VOTES = 0.85, 20
_PRIOR_SHARE, _PRIOR_SPANS = 0.3, 10
_TOLERANCE = 1e-7
_MAX_STEPS = 1000


def fit_label_model(
    votes: np.ndarray, groups: np.ndarray, known_labels: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate each labeling function's accuracy and each pattern's positive-class probability.

    ``votes`` holds 1, -1 or 0 (abstain) per pattern and labeling function. ``known_labels`` holds
    1 or -1 for patterns with a known label, and 0 otherwise. Expectation-maximisation (Dawid and
    Skene, 1979) alternates between estimating the label posteriors and updating the accuracies and
    per-group class priors. Smoothing and clipping prevent a small or imbalanced corpus from
    inverting a labeling function's votes or letting a class prior dominate.
    """
    accuracies = np.full(votes.shape[1], _PRIOR_ACCURACY)
    priors = np.full(len(groups), _PRIOR_SHARE)
    posteriors = np.zeros(len(groups))
    for _ in range(_MAX_STEPS):
        estimate = _sigmoid(_logit(priors) + votes @ _logit(accuracies))
        previous = posteriors
        posteriors = np.where(known_labels == 0, estimate, known_labels > 0)
        if np.allclose(previous, posteriors, rtol=0, atol=_TOLERANCE):
            break
        correct = (counts * posteriors) @ (votes > 0) + (counts * (1 - posteriors)) @ (
            votes < 0
        )
        accuracies = _smoothed_rate(
            correct, counts @ (votes != 0), _PRIOR_ACCURACY, _PRIOR_VOTES
        )
        accuracies = accuracies.clip(0.6, 0.99)
        positives = np.bincount(groups, counts * posteriors)
        totals = np.bincount(groups, counts)
        priors = _smoothed_rate(positives, totals, _PRIOR_SHARE, _PRIOR_SPANS).clip(
            0.2, 0.8
        )[groups]
    return accuracies, posteriors


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, counts: np.ndarray, ridge: float = 0.01
) -> np.ndarray:
    """Fit logistic regression weights to probabilistic ``targets`` using Newton's method."""
    weights = np.zeros(features.shape[1])
    targets = targets.clip(0.01, 0.99)
    for _ in range(_MAX_STEPS):
        predicted = _sigmoid(features @ weights)
        gradient = (counts * (predicted - targets)) @ features + ridge * weights
        hessian = (features.T * (counts * predicted * (1 - predicted))) @ features
        step = np.linalg.solve(hessian + ridge * np.eye(len(weights)), gradient)
        weights -= step / max(1, abs(step).max())
        if abs(step).max() < _TOLERANCE:
            break
    return weights


def _smoothed_rate(
    successes: np.ndarray, trials: np.ndarray, prior: float, strength: float
) -> np.ndarray:
    return (successes + prior * strength) / (trials + strength)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _logit(probability: np.ndarray) -> np.ndarray:
    return np.log(probability / (1 - probability))
