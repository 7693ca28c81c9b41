"""Histogram-based gradient boosting for binary classification, with trees stored in three arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters. ``prior`` is the prior probability of class 1, weighted as one sample."""

    trees: int = 80
    depth: int = 4
    bins: int = 64
    learning_rate: float = 0.15
    l2_penalty: float = 5.0
    min_leaf_weight: float = 1.0
    prior: float = 0.9


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of complete binary trees, stored one per array row in heap order.

    Node ``n`` has children ``2n+1`` and ``2n+2``. Values above a node's threshold go right. Nodes
    without a split have an infinite threshold.
    """

    bias: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """Predict each row's probability of class 1, traversing all trees one level at a time."""
        trees = np.arange(len(self.leaves))
        num_internal = self.features.shape[1]
        nodes = np.zeros((len(rows), len(trees)), np.intp)
        for _ in range(num_internal.bit_length()):
            values = np.take_along_axis(rows, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[trees, nodes])
        return _sigmoid(
            self.bias + self.leaves[trees, nodes - num_internal].sum(axis=1)
        )


def fit_trees(
    rows: np.ndarray, labels: np.ndarray, settings: TreeSettings
) -> BoostedTrees:
    """Fit trees by Newton boosting on log loss. The model is constant if no split is possible."""
    base_rate = (labels.sum() + settings.prior) / (len(labels) + 1)
    num_trees = settings.trees if len(labels) else 0
    num_leaves = 2**settings.depth
    model = BoostedTrees(
        bias=float(np.log(base_rate / (1 - base_rate))),
        features=np.zeros((num_trees, num_leaves - 1), np.intp),
        thresholds=np.full((num_trees, num_leaves - 1), np.inf),
        leaves=np.zeros((num_trees, num_leaves)),
    )
    if not num_trees:
        return model
    bin_edges = np.array(
        [_compute_bin_edges(column, settings.bins) for column in rows.T]
    )
    binned = np.array(
        [np.searchsorted(edges, column) for edges, column in zip(bin_edges, rows.T)]
    )
    margins = np.full(len(labels), model.bias)
    for tree in range(num_trees):
        predicted = _sigmoid(margins)
        gradients = labels - predicted
        hessians = predicted * (1 - predicted)
        nodes = np.zeros(len(labels), np.intp)
        for level in range(settings.depth):
            features, split_bins = _find_best_splits(
                binned, nodes, 2**level, gradients, hessians, settings
            )
            level_slice = slice(2**level - 1, 2 ** (level + 1) - 1)
            model.features[tree, level_slice] = features
            model.thresholds[tree, level_slice] = bin_edges[features, split_bins]
            nodes = 2 * nodes + (
                binned[features[nodes], np.arange(len(nodes))] > split_bins[nodes]
            )
        leaf_hessians = np.bincount(nodes, hessians, num_leaves) + settings.l2_penalty
        newton_steps = np.bincount(nodes, gradients, num_leaves) / leaf_hessians
        model.leaves[tree] = settings.learning_rate * newton_steps
        margins += model.leaves[tree, nodes]
    return model


def _compute_bin_edges(column: np.ndarray, num_bins: int) -> np.ndarray:
    """Return upper bin edges, each midway between a quantile and the next distinct value.

    The last edge is infinite.
    """
    values = np.append(np.unique(column).astype(float), np.inf)
    quantiles = np.quantile(
        column, np.arange(1, num_bins + 1) / num_bins, method="lower"
    )
    indices = np.searchsorted(values, quantiles)
    return (values[indices] + values[indices + 1]) / 2


def _find_best_splits(
    binned: np.ndarray,
    nodes: np.ndarray,
    num_nodes: int,
    gradients: np.ndarray,
    hessians: np.ndarray,
    settings: TreeSettings,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the last bin that goes left, for each node in a level."""
    num_bins = settings.bins
    histogram_indices = nodes * num_bins + binned

    def compute_split_sums(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        histograms = np.array(
            [
                np.bincount(idx, values, num_nodes * num_bins)
                for idx in histogram_indices
            ]
        )
        left = histograms.reshape(-1, num_nodes, num_bins).swapaxes(0, 1).cumsum(axis=2)
        return left, left[:, :, -1:] - left

    grad_sums = compute_split_sums(gradients)
    hess_sums = compute_split_sums(hessians)
    scores = sum(
        grad**2 / (hess + settings.l2_penalty)
        for grad, hess in zip(grad_sums, hess_sums)
    )
    gains = np.where(
        np.minimum(*hess_sums) >= settings.min_leaf_weight,
        scores - scores[:, :, -1:],
        0,
    )
    gains = gains.reshape(num_nodes, -1)
    features, split_bins = np.divmod(gains.argmax(axis=1), num_bins)
    return features, np.where(gains.max(axis=1) > 0, split_bins, num_bins - 1)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)
