"""Histogram-based gradient-boosted trees for binary classification, using second-order split gains.

The model is stored as a few small arrays, so a task can score candidates in the same pass that extracts them.
"""

from dataclasses import dataclass

import numpy as np

from roadledger.llm.calibration import sigmoid

_NUM_BINS = 32
_L2_PENALTY = 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees, one per row, in heap order: node 1 is the root, and node n has children 2n and 2n + 1."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def log_odds(self, samples: np.ndarray) -> np.ndarray:
        num_trees, num_leaves = self.leaves.shape
        trees = np.arange(num_trees)
        nodes = np.ones((len(samples), num_trees), int)
        for _ in range(num_leaves.bit_length() - 1):
            values = np.take_along_axis(samples, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + (values > self.thresholds[trees, nodes])
        return self.leaves[trees, nodes - num_leaves].sum(axis=1)


def fit_trees(
    samples: np.ndarray,
    labels: np.ndarray,
    num_trees: int = 60,
    depth: int = 5,
    learning_rate: float = 0.3,
) -> BoostedTrees:
    """Fit trees sequentially, each to the negative gradient of the current ensemble's logistic loss."""
    edges = np.array([_bin_edges(column) for column in samples.T])
    bins = np.array(
        [
            np.searchsorted(feature_edges, column)
            for feature_edges, column in zip(edges, samples.T)
        ]
    )
    model = BoostedTrees(
        *(np.zeros((num_trees, 2**depth), dtype) for dtype in (int, float, float))
    )
    log_odds = np.zeros(len(samples))
    for tree in range(num_trees):
        probabilities = sigmoid(log_odds)
        gradient, hessian = labels - probabilities, probabilities * (1 - probabilities)
        nodes = np.zeros(len(samples), int)
        for num_nodes in 2 ** np.arange(depth):
            feature, last_left_bin = _best_splits(
                bins + nodes * _NUM_BINS, num_nodes, gradient, hessian
            )
            model.features[tree, num_nodes : 2 * num_nodes] = feature
            model.thresholds[tree, num_nodes : 2 * num_nodes] = edges[
                feature, last_left_bin
            ]
            nodes = 2 * nodes + (
                bins[feature[nodes], np.arange(len(samples))] > last_left_bin[nodes]
            )
        leaf_sums = [
            np.bincount(nodes, values, 2**depth) for values in (gradient, hessian)
        ]
        model.leaves[tree] = learning_rate * leaf_sums[0] / (leaf_sums[1] + _L2_PENALTY)
        log_odds += model.leaves[tree, nodes]
    return model


def _bin_edges(values: np.ndarray) -> np.ndarray:
    edges = np.unique(values)
    if len(edges) >= _NUM_BINS:
        edges = np.unique(
            np.quantile(values, np.linspace(0, 1, _NUM_BINS - 1), method="lower")
        )
    return np.pad(edges, (0, _NUM_BINS - len(edges)), constant_values=np.inf)


def _best_splits(
    node_bins: np.ndarray, num_nodes: int, gradient: np.ndarray, hessian: np.ndarray
) -> tuple:
    """Return the feature and last left bin of the highest-gain split for each node in a level."""

    def cumulative_sums(values: np.ndarray) -> np.ndarray:
        histograms = [
            np.bincount(bins, values, num_nodes * _NUM_BINS).reshape(
                num_nodes, _NUM_BINS
            )
            for bins in node_bins
        ]
        return np.stack(histograms, axis=1).cumsum(axis=2)

    left_gradient = cumulative_sums(gradient)
    left_hessian = cumulative_sums(hessian)
    right_gradient = left_gradient[..., -1:] - left_gradient
    right_hessian = left_hessian[..., -1:] - left_hessian
    gain = left_gradient**2 / (left_hessian + _L2_PENALTY) + right_gradient**2 / (
        right_hessian + _L2_PENALTY
    )
    return np.divmod(gain.reshape(num_nodes, -1).argmax(axis=1), _NUM_BINS)
