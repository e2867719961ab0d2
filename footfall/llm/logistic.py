"""In-memory logistic regression on a small table, used as the final stage of the corpus classifiers."""

from __future__ import annotations

import numpy as np


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, sample_weights: np.ndarray, ridge: float
) -> np.ndarray:
    """Fit weighted, L2-regularised coefficients to ``targets`` in [0, 1] using Newton's method."""

    def loss(candidate: np.ndarray) -> float:
        log_odds = features @ candidate
        return (
            sample_weights @ (np.logaddexp(0, log_odds) - targets * log_odds)
            + ridge * candidate @ candidate / 2
        )

    coefficients = np.zeros(features.shape[1])
    while True:
        probs = sigmoid(features @ coefficients)
        gradient = (
            features.T @ (sample_weights * (probs - targets)) + ridge * coefficients
        )
        hessian = (
            features.T * (sample_weights * probs * (1 - probs))
        ) @ features + ridge * np.eye(len(coefficients))
        step = np.linalg.solve(hessian, gradient)
        while not loss(coefficients - step) < loss(coefficients):
            step /= 2
            if not np.abs(step).max() > 1e-8:
                return coefficients
        coefficients -= step
