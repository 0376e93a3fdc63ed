"""Logistic regression by Newton's method, for samples that fit one machine."""

from __future__ import annotations

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -60, 60)))


def fit_logistic(features: np.ndarray, labels: np.ndarray, penalty: float, steps: int = 12) -> np.ndarray:
    """Weights that minimise the mean log loss plus ``penalty / 2`` times their squared length.

    Without rows, all weights are 0.
    """
    weights = np.zeros(features.shape[1])
    if not len(features):
        return weights
    for _ in range(steps):
        p = sigmoid(features @ weights)
        slope = features.T @ (p - labels) / len(labels) + penalty * weights
        curve = (features * (p * (1 - p))[:, None]).T @ features / len(labels)
        step = np.linalg.solve(curve + penalty * np.eye(len(weights)), slope)
        weights = weights - step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def standard(features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mean and spread of each column; 1 for the spread of a constant one."""
    if not len(features):
        return np.zeros(features.shape[1]), np.ones(features.shape[1])
    spread = features.std(axis=0)
    return features.mean(axis=0), np.where(spread > 1e-9, spread, 1.0)
