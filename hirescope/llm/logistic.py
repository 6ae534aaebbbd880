"""Logistic regression on hashed features and the calibration of its scores."""

from __future__ import annotations

import numpy as np


def sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def fit_sparse(
    starts: np.ndarray, columns: np.ndarray, values: np.ndarray, target: np.ndarray, size: int,
    epochs: int = 12, batch: int = 32, rate: float = 0.5, seed: int = 1,
) -> tuple[np.ndarray, float]:
    """Weights and bias by mini-batches with per-weight step sizes. The features are given as columns
    and values, row after row, with the place where each row starts; both classes weigh the same."""
    weights, bias = np.zeros(size), 0.0
    seen, seen_bias = np.full(size, 1e-8), 1e-8
    balance = np.where(target == 1, 0.5 / max(target.mean(), 1e-9), 0.5 / max(1 - target.mean(), 1e-9))
    order = np.random.default_rng(seed)
    for _ in range(epochs):
        shuffled = order.permutation(len(target))
        for i in range(0, len(shuffled), batch):
            some = shuffled[i : i + batch]
            spans = [slice(starts[r], starts[r + 1]) for r in some]
            own = np.repeat(np.arange(len(some)), [s.stop - s.start for s in spans])
            cols = np.concatenate([columns[s] for s in spans])
            vals = np.concatenate([values[s] for s in spans])
            score = np.bincount(own, weights[cols] * vals, len(some)) + bias
            error = (sigmoid(score) - target[some]) * balance[some]
            touched, inverse = np.unique(cols, return_inverse=True)
            slope = np.bincount(inverse, error[own] * vals, len(touched)) / len(some)
            seen[touched] += slope**2
            weights[touched] -= rate * slope / np.sqrt(seen[touched])
            seen_bias += error.mean() ** 2
            bias -= rate * error.mean() / np.sqrt(seen_bias)
    return weights, bias


def calibrate(scores: np.ndarray, target: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and shift that turn scores into probabilities of ``target``, fitted by Newton steps on
    rows the model has not seen. Smoothed targets keep the slope finite when all scores are right."""
    positive = target.sum()
    soft = np.where(target == 1, (positive + 1) / (positive + 2), 1 / (len(target) - positive + 2))
    scale = max(float(np.std(scores)), 1e-9)
    x = np.stack([scores / scale, np.ones(len(scores))])
    fit = np.zeros(2)
    for _ in range(steps):
        p = sigmoid(fit @ x)
        curve = (x * (p * (1 - p) + 1e-6)) @ x.T + 1e-3 * np.eye(2)
        fit -= np.linalg.solve(curve, x @ (p - soft) + 1e-3 * fit)
    return float(fit[0] / scale), float(fit[1])
