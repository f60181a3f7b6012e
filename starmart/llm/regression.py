"""Logistic regression on small tables of features."""

from __future__ import annotations

import numpy as np


def fit_logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray | None = None, penalty: float = 1.0, steps: int = 30) -> np.ndarray:
    """Coefficients, the constant first, by Newton's method with a quadratic penalty.

    ``y`` holds probabilities from 0 to 1 and ``weight`` how many observations each row stands for.
    """
    x = np.column_stack([np.ones(len(x)), x])
    weight = np.ones(len(x)) if weight is None else weight
    beta = np.zeros(x.shape[1])
    for _ in range(steps):
        p = probability(x[:, 1:], beta)
        slope = x.T @ (weight * (y - p)) - penalty * beta
        beta = beta + np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + penalty * np.eye(len(beta)), slope)
    return beta


def probability(x: np.ndarray, beta: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(beta[0] + x @ beta[1:], -30, 30)))
