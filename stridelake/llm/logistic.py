"""Logistic regression on one number, used to calibrate scores to probabilities."""

from __future__ import annotations

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_line(x: np.ndarray, y: np.ndarray, weight: np.ndarray | float = 1.0) -> tuple[float, float]:
    """Slope and offset that give the probability of ``y``, by Newton's method with a weak pull to zero.

    Targets are drawn in slightly from 0 and 1, so cleanly parted kinds keep a finite slope.
    """
    scale = x.std() or 1.0
    design, w = np.stack((x / scale, np.ones(len(x))), 1), np.zeros(2)
    target = np.where(y, (y.sum() + 1) / (y.sum() + 2), 1 / ((~y).sum() + 2))
    for _ in range(30):
        p = sigmoid(design @ w)
        curve = (design * (weight * p * (1 - p))[:, None]).T @ design + 1e-3 * np.eye(2)
        w += np.linalg.solve(curve, design.T @ (weight * (target - p)) - 1e-3 * w)
    return float(w[0] / scale), float(w[1])
