"""Gradient-boosted trees with monotonic constraints, which Spark ML does not support.

A split on a constrained feature is only allowed if its child values satisfy the constraint, and
their midpoint bounds all descendant leaves. This makes every tree, and so the ensemble, monotonic.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from roamlens.llm.linear import sigmoid

MAX_BINS = 128
LEAF_L2_PENALTY = 1.0
MIN_GAIN = 1.0
MAX_LEAF_VALUE = 4.0


@dataclass(frozen=True)
class Forest:
    """A tree ensemble stored as parallel node arrays. A leaf is its own left and right child."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int

    @classmethod
    def of(cls, nodes: Sequence[tuple], roots: Sequence[int], depth: int) -> Forest:
        return cls(*map(np.array, zip(*nodes)), np.array(roots), depth)

    @classmethod
    def constant(cls, margin: float) -> Forest:
        return cls.of([_make_leaf(0, margin)], [0], 0)

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Predict probabilities with a level-wise traversal, vectorized over rows and trees."""
        node = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            values = np.take_along_axis(features, self.feature[node], axis=1)
            node = np.where(
                values <= self.threshold[node], self.left[node], self.right[node]
            )
        return sigmoid(self.value[node].sum(axis=1))


def fit_forest(
    features: np.ndarray,
    labels: np.ndarray,
    directions: Sequence[int],
    num_trees: int = 40,
    max_depth: int = 3,
    learning_rate: float = 0.3,
) -> Forest:
    """Fit gradient-boosted trees with logistic loss. `labels` must contain both 0 and 1.

    `directions` gives each feature's monotonic constraint on the predicted probability: 1 for
    non-decreasing, -1 for non-increasing and 0 for unconstrained.
    """
    edges = [_compute_bin_edges(column) for column in features.T]
    binned = np.array(
        [np.searchsorted(edge, column) for edge, column in zip(edges, features.T)]
    )
    base_margin = float(np.log(labels.mean() / (1 - labels.mean())))
    margin = np.full(len(labels), base_margin)
    nodes = [_make_leaf(0, base_margin)]
    roots = [0]

    def grow_tree(samples: np.ndarray, depth: int, lower: float, upper: float) -> int:
        """Append a subtree for `samples` within the leaf value bounds and return its root index."""
        predicted = sigmoid(margin[samples])
        grad = predicted - labels[samples]
        hess = predicted * (1 - predicted)
        value = (
            learning_rate * _compute_leaf_value(grad.sum(), hess.sum(), lower, upper)[0]
        )
        node_id = len(nodes)
        nodes.append(_make_leaf(node_id, value))
        split = depth and _find_best_split(
            binned[:, samples], grad, hess, directions, lower, upper
        )
        if not split:
            margin[samples] += value
            return node_id
        feature, split_bin, midpoint = split
        below = (lower, midpoint)
        above = (midpoint, upper)
        full = (lower, upper)
        bounds = {1: (below, above), -1: (above, below), 0: (full, full)}[
            directions[feature]
        ]
        left_mask = binned[feature, samples] <= split_bin
        left = grow_tree(samples[left_mask], depth - 1, *bounds[0])
        right = grow_tree(samples[~left_mask], depth - 1, *bounds[1])
        nodes[node_id] = (feature, edges[feature][split_bin], left, right, 0.0)
        return node_id

    for _ in range(num_trees):
        roots.append(
            grow_tree(
                np.arange(len(labels)), max_depth, -MAX_LEAF_VALUE, MAX_LEAF_VALUE
            )
        )
    return Forest.of(nodes, roots, max_depth)


def _make_leaf(node_id: int, value: float) -> tuple:
    return 0, 0.0, node_id, node_id, value


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return midpoint bin edges at quantiles, plus evenly spaced ones to cover wide gaps."""
    uniques = np.unique(values)
    q = np.linspace(0, 1, MAX_BINS // 2, endpoint=False)
    cuts = np.concatenate(
        [np.quantile(uniques, q), uniques[0] + q * (uniques[-1] - uniques[0])]
    )
    upper_indices = np.unique(np.searchsorted(uniques, cuts, side="right"))
    upper_indices = upper_indices[upper_indices < len(uniques)]
    return (uniques[upper_indices - 1] + uniques[upper_indices]) / 2


def _compute_leaf_value(
    grad, hess, lower: float, upper: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the clipped Newton step and its loss reduction, given gradient and Hessian sums."""
    value = np.clip(-grad / (hess + LEAF_L2_PENALTY), lower, upper)
    return value, -grad * value - (hess + LEAF_L2_PENALTY) * value**2 / 2


def _find_best_split(
    binned: np.ndarray,
    grad: np.ndarray,
    hess: np.ndarray,
    directions: Sequence[int],
    lower: float,
    upper: float,
) -> tuple[int, int, float] | None:
    """Return the best split as (feature, last bin of the left child, midpoint of child values).

    Returns None if no split reaches `MIN_GAIN`.
    """
    left_grad, left_hess = (
        np.cumsum([np.bincount(bins, weights, MAX_BINS) for bins in binned], axis=1)
        for weights in (grad, hess)
    )
    left, left_gain = _compute_leaf_value(left_grad, left_hess, lower, upper)
    right, right_gain = _compute_leaf_value(
        grad.sum() - left_grad, hess.sum() - left_hess, lower, upper
    )
    gain = (
        left_gain
        + right_gain
        - _compute_leaf_value(grad.sum(), hess.sum(), lower, upper)[1]
    )
    gain[np.array(directions)[:, None] * (right - left) < 0] = 0
    if gain.max() < MIN_GAIN:
        return None
    feature = int(gain.max(axis=1).argmax())
    # Empty bins between the children tie on gain. Pick the middle to leave room for unseen data.
    tied_bins = np.flatnonzero(gain[feature] == gain.max())
    split_bin = int(tied_bins[len(tied_bins) // 2])
    return (
        feature,
        split_bin,
        float(left[feature, split_bin] + right[feature, split_bin]) / 2,
    )
