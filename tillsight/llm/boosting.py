"""Gradient-boosted trees trained on a small table and compiled to a SQL expression.

MLlib would run several Spark jobs per tree, and its models only score whole rows. A SQL expression
can score array elements, so a document's candidates do not have to be exploded into rows.
"""

from dataclasses import dataclass

import numpy as np

_L2_REGULARIZATION = 1.0
_MIN_SPLIT_GAIN = 0.5


@dataclass(frozen=True)
class Tree:
    """A tree node: a leaf predicting ``value``, or a split sending ``x[feature] <= value`` left."""

    value: float
    feature: int | None = None
    left: "Tree | None" = None
    right: "Tree | None" = None

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return the leaf value for each row of ``features``."""
        if self.feature is None:
            return np.full(len(features), self.value)
        goes_left = features[:, self.feature] <= self.value
        return np.where(
            goes_left, self.left.predict(features), self.right.predict(features)
        )

    def sql(self, features_expr: str) -> str:
        """Return a SQL expression that evaluates the tree on an array of integer features."""
        if self.feature is None:
            return f"{self.value!r}D"
        branches = f"{self.left.sql(features_expr)}, {self.right.sql(features_expr)}"
        return f"IF({features_expr}[{self.feature}] <= {int(self.value)}, {branches})"


def fit_boosted_trees(
    features: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 20,
    max_depth: int = 5,
    lr: float = 0.6,
) -> list[Tree]:
    """Fit boosted trees (Friedman, 2001) by Newton steps; outputs sum to log-odds of label 1."""
    splits = [
        (i, value) for i, column in enumerate(features.T) for value in np.unique(column)
    ]
    goes_left = np.array([features[:, i] <= value for i, value in splits], np.float32).T

    def grow(indices: np.ndarray, depth: int) -> Tree:
        total = grad_hess[:, indices].sum(axis=1, keepdims=True)
        if depth:
            left = grad_hess[:, indices] @ goes_left[indices]
            gains = _leaf_score(left) + _leaf_score(total - left) - _leaf_score(total)
            best = gains.argmax()
            if gains[best] > _MIN_SPLIT_GAIN:
                is_left = goes_left[indices, best] > 0
                children = grow(indices[is_left], depth - 1), grow(
                    indices[~is_left], depth - 1
                )
                return Tree(float(splits[best][1]), splits[best][0], *children)
        return Tree(
            round(float(lr * total[0, 0] / (total[1, 0] + _L2_REGULARIZATION)), 4)
        )

    trees, logits = [], np.zeros(len(features))
    for _ in range(n_trees):
        probs = 1 / (1 + np.exp(-logits))
        grad_hess = np.array([labels - probs, probs * (1 - probs)], np.float32)
        trees.append(grow(np.arange(len(features)), max_depth))
        logits += trees[-1].predict(features)
    return trees


def threshold_for_precision(
    precision: float, logits: np.ndarray, labels: np.ndarray
) -> float:
    """Return the lowest non-negative logit threshold that achieves ``precision`` on this data."""
    for threshold in np.unique([0.0, *logits[(logits > 0) & (labels == 0)]]):
        predicted_positive = logits > threshold
        if labels[predicted_positive].sum() >= precision * predicted_positive.sum():
            break
    return float(threshold)


def _leaf_score(grad_hess_sums: np.ndarray) -> np.ndarray:
    return grad_hess_sums[0] ** 2 / (grad_hess_sums[1] + _L2_REGULARIZATION)
