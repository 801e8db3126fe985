"""Logistic regression helpers shared by the classifiers."""

import numpy as np

from leafmill.runtime.matrices import solve


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def with_intercept(features: np.ndarray) -> np.ndarray:
    """Append an intercept column of ones to the features."""
    return np.column_stack([features, np.ones(len(features), features.dtype)])


def fit_logistic(features: np.ndarray, labels: np.ndarray, ridge: float) -> np.ndarray:
    """Fit L2-regularised logistic regression weights using Newton's method with step halving."""

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return (
            np.sum(np.logaddexp(0, logits) - labels * logits)
            + ridge * weights @ weights / 2
        )

    weights = np.zeros(features.shape[1])
    while True:
        probs = sigmoid(features @ weights)
        gradient = features.T @ (probs - labels) + ridge * weights
        hessian = features.T * (probs * (1 - probs)) @ features + ridge * np.eye(
            len(weights)
        )
        step = solve(hessian, gradient)
        prev_loss = loss(weights)
        while (new_loss := loss(weights - step)) > prev_loss:
            step /= 2
        weights -= step
        if not prev_loss - new_loss > 1e-8 * (1 + prev_loss):
            return weights
