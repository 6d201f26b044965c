"""Low-dimensional logistic regression for calibrating scores on a bounded sample."""

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return np.exp(-np.logaddexp(0, -logits))


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit MAP weights under a unit-variance Gaussian prior centred on ``prior``.

    Empty input returns ``prior``, and the weights stay finite even for separable classes.
    """

    def loss(weights: np.ndarray) -> float:
        margins = np.where(labels, 1, -1) * (features @ weights)
        return np.logaddexp(0, -margins).sum() + np.square(weights - prior).sum() / 2

    weights = prior.astype(float)
    for _ in range(100):
        probs = sigmoid(features @ weights)
        gradient = features.T @ (probs - labels) + weights - prior
        hessian = (features.T * (probs * (1 - probs))) @ features + np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
        if np.abs(step).max() < 1e-9:
            break
    return weights
