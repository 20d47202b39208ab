"""Gradient-boosted trees on small integer features, fitted to a bounded sample and run as SQL."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from pricewright.functions.expressions import double
from pricewright.llm.calibration import sigmoid

_LEARNING_RATE = 0.5
_LEAF_L2_PENALTY = 1.0
_MIN_GAIN = 0.1


@dataclass(frozen=True)
class Split:
    feature: int
    at_most: int
    low: "Tree"
    high: "Tree"


Tree = Split | float


def fit_trees(
    features: np.ndarray, labels: np.ndarray, count: int, depth: int
) -> list[Tree]:
    """Fit ``count`` trees by Newton boosting on the logistic loss. Features must be non-negative."""
    trees, margins = [], np.zeros(len(labels))
    for _ in range(count):
        probs = sigmoid(margins)
        trees.append(_grow_tree(features, labels - probs, probs * (1 - probs), depth))
        margins += _predict(trees[-1], features)
    return trees


def predict_margins(trees: Sequence[Tree], features: np.ndarray) -> np.ndarray:
    return sum((_predict(tree, features) for tree in trees), np.zeros(len(features)))


def tree_to_sql(tree: Tree, columns: Sequence[str]) -> str:
    if not isinstance(tree, Split):
        return double(tree)
    left_sql = tree_to_sql(tree.low, columns)
    right_sql = tree_to_sql(tree.high, columns)
    return f"IF({columns[tree.feature]} <= {tree.at_most}, {left_sql}, {right_sql})"


def _predict(tree: Tree, features: np.ndarray) -> np.ndarray | float:
    if not isinstance(tree, Split):
        return tree
    left_mask = features[:, tree.feature] <= tree.at_most
    return np.where(
        left_mask, _predict(tree.low, features), _predict(tree.high, features)
    )


def _grow_tree(
    features: np.ndarray, residuals: np.ndarray, hessians: np.ndarray, depth: int
) -> Tree:
    def leaf_score(residual_sum, hessian_sum):
        return residual_sum**2 / (hessian_sum + _LEAF_L2_PENALTY)

    total_resid = residuals.sum()
    total_hess = hessians.sum()
    best_gain = _MIN_GAIN + leaf_score(total_resid, total_hess)
    best_split = None
    for feature, values in enumerate(features.T if depth else ()):
        left_resid, left_hess = (
            np.bincount(values, stat, 1).cumsum() for stat in (residuals, hessians)
        )
        gains = leaf_score(left_resid, left_hess) + leaf_score(
            total_resid - left_resid, total_hess - left_hess
        )
        if gains.max() > best_gain:
            best_gain = gains.max()
            best_split = (feature, int(gains.argmax()))
    if best_split is None:
        return float(_LEARNING_RATE * total_resid / (total_hess + _LEAF_L2_PENALTY))
    left_mask = features[:, best_split[0]] <= best_split[1]
    children = (
        _grow_tree(features[mask], residuals[mask], hessians[mask], depth - 1)
        for mask in (left_mask, ~left_mask)
    )
    return Split(*best_split, *children)
