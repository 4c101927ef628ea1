"""Logistic regression on samples of bounded size."""

from __future__ import annotations

import numpy as np


def chance(logit: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))


def fit_logistic(features: np.ndarray, target: np.ndarray, ridge: float = 1e-2, steps: int = 30) -> np.ndarray:
    """Weights of a logistic regression, the constant last, by Newton's method."""
    x = np.hstack([features, np.ones((len(features), 1))])
    weights, penalty = np.zeros(x.shape[1]), ridge * np.eye(x.shape[1])
    for _ in range(steps):
        p = chance(x @ weights)
        weights = weights - np.linalg.solve((x.T * (p * (1 - p))) @ x + penalty, x.T @ (p - target) + penalty @ weights)
    return weights
