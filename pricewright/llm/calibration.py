"""Platt scaling: map raw scores to probabilities with a fitted logistic curve."""

from dataclasses import dataclass

import numpy as np

_NEWTON_STEPS = 100
_L2_PENALTY = 1e-3


def sigmoid(logits):
    return np.exp(-np.logaddexp(0.0, -logits))


@dataclass(frozen=True)
class Calibration:
    slope: float
    intercept: float

    @classmethod
    def fit(cls, scores: np.ndarray, labels: np.ndarray) -> "Calibration":
        """Fit on held-out scores. If there are none, every score maps to a probability of 0.5."""
        if not len(scores):
            return cls(0.0, 0.0)
        # Label smoothing keeps the slope finite when the classes are perfectly separable.
        n_pos = np.sum(labels == 1)
        n_neg = np.sum(labels != 1)
        targets = np.where(labels == 1, (n_pos + 1) / (n_pos + 2), 1 / (n_neg + 2))
        mean, std = scores.mean(), max(scores.std(), 1e-9)
        design = np.stack([(scores - mean) / std, np.ones(len(scores))], axis=1)
        weights = np.zeros(2)
        for _ in range(_NEWTON_STEPS):
            probs = sigmoid(design @ weights)
            gradient = design.T @ (probs - targets) + _L2_PENALTY * weights
            hessian = design.T * (probs * (1 - probs)) @ design + _L2_PENALTY * np.eye(
                2
            )
            step = np.linalg.solve(hessian, gradient)
            weights -= step / max(1.0, np.abs(step).max())
        slope = weights[0] / std
        return cls(float(slope), float(weights[1] - slope * mean))

    def logit(self, scores):
        return self.slope * scores + self.intercept
