"""Logistic regression for converting a small set of features into calibrated probabilities."""

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def fit_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    counts: np.ndarray,
    l2_penalty: float = 0.1,
) -> np.ndarray:
    """Fit a logistic regression and return its weights. Each row represents `counts` samples with the same label.

    L2 regularisation keeps the weights finite when the classes are perfectly separable.
    """

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return (
            counts @ (np.logaddexp(0, logits) - labels * logits)
            + l2_penalty * weights @ weights / 2
        )

    weights = np.zeros(features.shape[1])
    for _ in range(100):
        probs = sigmoid(features @ weights)
        hessian = (
            features.T * counts * probs * (1 - probs)
        ) @ features + l2_penalty * np.eye(len(weights))
        step = np.linalg.solve(
            hessian, features.T @ (counts * (probs - labels)) + l2_penalty * weights
        )
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
        if np.abs(step).max() < 1e-9:
            break
    return weights
