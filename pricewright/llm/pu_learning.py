"""Train a linear classifier from positive and unlabelled examples (PU learning).

The unlabelled set mixes both classes with a known class prior, so the loss on negatives can be
estimated as the loss on unlabelled examples minus the positives' contribution. A flexible model
can push that estimate below zero by overfitting the positives; the non-negative risk estimator of
Kiryo et al. (NeurIPS 2017) clamps it at zero.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from pricewright.llm.calibration import sigmoid

_TRAINING_STEPS = 500
_INITIAL_STEP_SIZE = 0.15
_MOMENTUM, _SCALE_MEMORY = 0.9, 0.99
# Regularization strengths, in units of the loss on one positive example.
_L1, _L2 = 0.05, 0.01
_MAX_LOGIT = 10.0


def soft_clip_logits(margins):
    """Bound the logits smoothly with tanh. With an unbounded loss, a feature overrepresented in the
    positive sample could contribute unlimited negative risk and offset errors elsewhere.
    """
    return _MAX_LOGIT * np.tanh(margins / _MAX_LOGIT)


@dataclass(frozen=True)
class Examples:
    """A sparse feature matrix in coordinate (COO) format, with one row per example."""

    count: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, feature_maps: pa.MapArray) -> "Examples":
        """Build the matrix from index-to-value feature maps, without per-example Python objects."""
        lengths = np.diff(feature_maps.offsets.to_numpy())
        rows = np.repeat(np.arange(len(feature_maps)), lengths)
        return cls(
            len(feature_maps),
            rows,
            feature_maps.keys.to_numpy(),
            feature_maps.items.to_numpy(),
        )

    def logits(self, weights: np.ndarray) -> np.ndarray:
        """Return the soft-clipped logit of each example. The last weight is the bias."""
        weighted_sums = np.bincount(
            self.rows, weights[self.columns] * self.values, self.count
        )
        return soft_clip_logits(weighted_sums + weights[-1])

    def loss(self, weights: np.ndarray, label: int) -> tuple[float, np.ndarray]:
        """Return the mean logistic loss and its gradient, assigning ``label`` to every example."""
        logits = self.logits(weights)
        margin_grads = (sigmoid(logits) - label) * (1 - (logits / _MAX_LOGIT) ** 2)
        gradient = np.bincount(
            self.columns, margin_grads[self.rows] * self.values, len(weights) - 1
        )
        loss = np.mean(np.logaddexp(0.0, logits) - label * logits)
        return loss, np.append(gradient, margin_grads.sum()) / self.count


def non_negative_risk(
    weights: np.ndarray, positive: Examples, unlabelled: Examples, prior: float
) -> tuple[float, np.ndarray]:
    """Return the non-negative PU risk estimate over both classes, and its gradient."""
    risk, gradient = (prior * term for term in positive.loss(weights, 1))
    unlabelled_risk, unlabelled_gradient = unlabelled.loss(weights, 0)
    correction, correction_gradient = (
        prior * term for term in positive.loss(weights, 0)
    )
    if unlabelled_risk <= correction:
        return risk, gradient
    return (
        risk + unlabelled_risk - correction,
        gradient + unlabelled_gradient - correction_gradient,
    )


def fit(
    positive: Examples, unlabelled: Examples, n_features: int, prior: float
) -> np.ndarray:
    """Fit non-negative weights and a trailing bias by projected Adam with learning rate decay."""
    weights = np.append(np.zeros(n_features), np.log(prior / (1 - prior)))
    if not positive.count or not unlabelled.count:
        return weights
    first_moment, second_moment = np.zeros((2, n_features + 1))
    for step in range(1, _TRAINING_STEPS + 1):
        _, gradient = non_negative_risk(weights, positive, unlabelled, prior)
        gradient[:-1] += (_L1 + _L2 * weights[:-1]) * prior / positive.count
        first_moment = _MOMENTUM * first_moment + (1 - _MOMENTUM) * gradient
        second_moment = (
            _SCALE_MEMORY * second_moment + (1 - _SCALE_MEMORY) * gradient**2
        )
        denom = np.sqrt(second_moment / (1 - _SCALE_MEMORY**step)) + 1e-9
        weights -= (
            _INITIAL_STEP_SIZE
            * (1 - step / _TRAINING_STEPS)
            * first_moment
            / (1 - _MOMENTUM**step)
            / denom
        )
        weights[:-1] = np.maximum(weights[:-1], 0.0)
    return weights
