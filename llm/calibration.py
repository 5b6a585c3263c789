"""A small logistic model that turns a few measured values into a probability."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np


@dataclass(frozen=True)
class Calibration:
    """Weights over standardised values, their squares and products.  Values beyond those
    it was fitted on count as the outermost of them: a curve says nothing out there."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    lowest: np.ndarray
    highest: np.ndarray

    def _terms(self, values: np.ndarray) -> np.ndarray:
        x = (np.clip(np.atleast_2d(values), self.lowest, self.highest) - self.centre) / self.scale
        i, j = np.triu_indices(x.shape[1])
        return np.column_stack([np.ones(len(x)), x, x[:, i] * x[:, j]])

    def __call__(self, values: np.ndarray) -> np.ndarray:
        """Probability (0 to 1) of the positive class per row of values."""
        return 1 / (1 + np.exp(-np.clip(self._terms(values) @ self.weights, -30, 30)))


def calibrate(values: np.ndarray, positive: np.ndarray, ridge: float = 1.0,
              share: float | None = None) -> Calibration:
    """Fit by Newton steps on the penalised likelihood, halved while they don't
    lower it.  Without rows of both classes the score is the positive share.

    ``share`` is the positive share where the scores will be used; rows are weighted
    to it when they were sampled at another one."""
    values, positive = np.atleast_2d(values).astype(float), np.asarray(positive, dtype=float)
    known = values if len(values) else np.zeros((1, values.shape[1]))
    spread = known.std(axis=0)
    model = Calibration(known.mean(axis=0), np.where(spread > 1e-9, spread, 1.0), np.zeros(0),
                        known.min(axis=0), known.max(axis=0))
    terms = model._terms(values)
    both = 0 < positive.sum() < len(positive)
    weight = np.ones(len(positive))
    if both and share is not None and 0 < share < 1:
        sampled = positive.mean()
        weight = np.where(positive > 0, share / sampled, (1 - share) / (1 - sampled))
    start = (weight @ positive + 0.5) / (len(positive) + 1)
    weights = np.zeros(terms.shape[1])
    weights[0] = np.log(start / (1 - start))
    penalty = np.full(len(weights), ridge)
    penalty[0] = 1e-6

    def loss(w: np.ndarray) -> float:
        z = terms @ w
        return float(weight @ (np.logaddexp(0, z) - positive * z) + 0.5 * penalty @ (w * w))

    if both:
        now = loss(weights)
        while True:
            p = 1 / (1 + np.exp(-np.clip(terms @ weights, -30, 30)))
            slope = terms.T @ (weight * (p - positive)) + penalty * weights
            step = np.linalg.solve((terms * (weight * p * (1 - p))[:, None]).T @ terms + np.diag(penalty), slope)
            size = 1.0
            while size > 1e-6 and loss(weights - size * step) >= now:
                size /= 2
            after = loss(weights - size * step)
            if now - after < 1e-7 * (1 + abs(now)):
                break
            weights, now = weights - size * step, after
    return replace(model, weights=weights)
