"""Logistic regression on a bounded sample of rows held in memory."""

from __future__ import annotations

import numpy as np


def fit(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, steps: int = 30) -> np.ndarray:
    """Weights for the columns of ``x`` and, last, the intercept, by Newton's method; ``y`` holds labels or chances.

    Columns are scaled to unit deviation for the ``ridge`` penalty. With no
    rows, or columns that never vary, the weights are zero.
    """
    if not len(y):
        return np.zeros(x.shape[1] + 1)
    mean, deviation = x.mean(0), x.std(0)
    scale = np.where(deviation > 1e-12, 1 / np.maximum(deviation, 1e-12), 0.0)
    z = np.c_[(x - mean) * scale, np.ones(len(x))]
    penalty = np.r_[np.full(x.shape[1], ridge), 1e-3]
    w = np.zeros(z.shape[1])
    for _ in range(steps):
        p = sigmoid(z @ w)
        slope = z.T @ (y - p) - penalty * w
        change = np.linalg.solve((z * (p * (1 - p) + 1e-6)[:, None]).T @ z + np.diag(penalty), slope)
        w += change * min(1.0, 5 / max(np.abs(change).max(), 1e-12))
        if np.abs(change).max() < 1e-6:
            break
    weights = w[:-1] * scale
    return np.r_[weights, w[-1] - weights @ mean]


def logit(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The log-odds that ``weights`` give each row of ``x``."""
    return x @ weights[:-1] + weights[-1]


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -35, 35)))
