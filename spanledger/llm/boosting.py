"""Histogram-based gradient-boosted decision trees for binary classification, stored as flat arrays."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters. ``penalty`` is the L2 penalty on leaf values and ``min_leaf_rows`` the minimum leaf size."""

    trees: int = 100
    depth: int = 4
    bins: int = 128
    learning_rate: float = 0.1
    penalty: float = 1.0
    min_leaf_rows: int = 3


class Forest(NamedTuple):
    """Complete binary trees in heap order, one array row per tree: the children of node i are 2i + 1 and 2i + 2.

    A sample goes right if its value for the node's ``feature`` exceeds the ``threshold``. Nodes that do not split
    have an infinite threshold. The log-odds are ``base`` plus the ``leaf`` value the sample reaches in each tree.
    """

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    base: float


def predict(forest: Forest, samples: np.ndarray) -> np.ndarray:
    """Return each sample's probability of class 1. Traversal is level by level, vectorized over samples and trees."""
    tree_count, inner_node_count = forest.feature.shape
    tree_ids = np.arange(tree_count)
    node_ids = np.zeros((len(samples), tree_count), np.intp)
    for _ in range(inner_node_count.bit_length()):
        values = np.take_along_axis(samples, forest.feature[tree_ids, node_ids], axis=1)
        node_ids = 2 * node_ids + 1 + (values > forest.threshold[tree_ids, node_ids])
    return _sigmoid(
        forest.base + forest.leaf[tree_ids, node_ids - inner_node_count].sum(axis=1)
    )


def fit_forest(
    samples: np.ndarray, labels: np.ndarray, params: BoostingParams = BoostingParams()
) -> Forest:
    """Fit a forest by minimizing log loss with Newton boosting. With no training data, it predicts 0.5."""
    inner_node_count = 2**params.depth - 1
    forest = Forest(
        feature=np.zeros((params.trees, inner_node_count), np.intp),
        threshold=np.full((params.trees, inner_node_count), np.inf),
        leaf=np.zeros((params.trees, inner_node_count + 1)),
        base=float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))),
    )
    edges = np.array([_bin_edges(column, params.bins) for column in samples.T])
    binned = np.array(
        [
            np.searchsorted(column_edges, column)
            for column_edges, column in zip(edges, samples.T)
        ],
        np.uint16,
    )
    log_odds = np.full(len(samples), forest.base)
    for tree in range(params.trees):
        probability = _sigmoid(log_odds)
        gradient, hessian = probability - labels, probability * (1 - probability)
        node_ids = np.zeros(len(samples), np.intp)
        for width in 2 ** np.arange(params.depth):
            feature, split_bin = _best_splits(
                binned, node_ids, width, gradient, hessian, params
            )
            forest.feature[tree, width - 1 : 2 * width - 1] = feature
            forest.threshold[tree, width - 1 : 2 * width - 1] = edges[
                feature, split_bin
            ]
            node_ids = 2 * node_ids + (
                binned[feature[node_ids], np.arange(len(samples))] > split_bin[node_ids]
            )
        gradient_sums, hessian_sums = (
            np.bincount(node_ids, weights, inner_node_count + 1)
            for weights in (gradient, hessian)
        )
        forest.leaf[tree] = (
            -params.learning_rate * gradient_sums / (hessian_sums + params.penalty)
        )
        log_odds += forest.leaf[tree, node_ids]
    return forest


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _bin_edges(column: np.ndarray, bins: int) -> np.ndarray:
    """Return the upper edges of approximate quantile bins, each midway between two values. The last is infinite."""
    values, counts = np.unique(column, return_counts=True)
    boundaries = np.flatnonzero(
        np.diff((counts.cumsum() - counts / 2) * bins // max(len(column), 1))
    )
    return np.concatenate(
        [
            (values[boundaries] + values[boundaries + 1]) / 2,
            np.full(bins - len(boundaries), np.inf),
        ]
    )


def _best_splits(
    binned: np.ndarray,
    node_ids: np.ndarray,
    width: int,
    gradient: np.ndarray,
    hessian: np.ndarray,
    params: BoostingParams,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the split feature and last left bin for each node in a level. If no split has a gain, all bins go left."""
    node_offsets = node_ids * params.bins
    histogram_size = width * params.bins
    histograms = [
        [
            np.bincount(node_offsets + bin_ids, weights, histogram_size)
            for bin_ids in binned
        ]
        for weights in (gradient, hessian, None)
    ]
    left = (
        np.reshape(histograms, (3, len(binned), width, params.bins))
        .swapaxes(1, 2)
        .cumsum(axis=-1)
    )
    parent = left[..., -1:]
    right = parent - left

    left_score, right_score, parent_score = (
        sums[0] ** 2 / (sums[1] + params.penalty) for sums in (left, right, parent)
    )
    gain = np.where(
        np.minimum(left[2], right[2]) >= params.min_leaf_rows,
        left_score + right_score - parent_score,
        0,
    )
    gain = gain.reshape(width, -1)
    feature, split_bin = np.divmod(gain.argmax(axis=1), params.bins)
    return feature, np.where(gain.max(axis=1) > 1e-9, split_bin, params.bins - 1)
