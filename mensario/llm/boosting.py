"""Histogram-based gradient-boosted decision trees for binary classification, stored as arrays."""

from dataclasses import dataclass

import numpy as np

_NUM_BINS = 128
_L2_REGULARIZATION = 1.0
_FEATURE_FRACTION = 0.5


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees of equal depth, one per row; node i has children 2i + 1 and 2i + 2.

    A sample goes to the right child when its value for the node's split feature exceeds the
    node's threshold. A node that doesn't split has an infinite threshold.
    """

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    prior: float

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """Predict the probability of class 1, vectorized over rows and trees at each level."""
        tree_ids = np.arange(len(self.leaves))
        num_internal_nodes = self.features.shape[1]
        nodes = np.zeros((len(rows), len(tree_ids)), np.int64)
        for _ in range(num_internal_nodes.bit_length()):
            values = np.take_along_axis(rows, self.features[tree_ids, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[tree_ids, nodes])
        return _sigmoid(
            self.prior + self.leaves[tree_ids, nodes - num_internal_nodes].sum(axis=1)
        )


def fit_trees(
    rows: np.ndarray,
    labels: np.ndarray,
    *,
    trees: int = 100,
    depth: int = 4,
    rate: float = 0.15
) -> BoostedTrees:
    """Fit trees by minimizing logistic loss with Newton steps. With no rows, the model predicts 0.5.

    Training is deterministic: each tree samples half of the features using a fixed seed, and ties
    in split gain are broken by taking the first candidate.
    """
    edges = np.stack([_compute_bin_edges(column) for column in rows.T])
    binned = np.stack(
        [np.searchsorted(col_edges, column) for col_edges, column in zip(edges, rows.T)]
    )
    prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    features = np.zeros((trees, 2**depth - 1), np.int64)
    thresholds = np.full(features.shape, np.inf)
    leaves = np.zeros((trees, 2**depth))

    margins = np.full(len(labels), prior)
    row_indices = np.arange(len(labels))
    rng = np.random.default_rng(0)
    for tree in range(trees):
        probs = _sigmoid(margins)
        gradients, hessians = probs - labels, probs * (1 - probs)
        feature_subset = rng.permutation(len(edges))[
            : int(np.ceil(len(edges) * _FEATURE_FRACTION))
        ]
        nodes = np.zeros(len(labels), np.int64)
        for num_nodes in (2**level for level in range(depth)):
            gains = [
                _compute_split_gains(binned[f], nodes, num_nodes, gradients, hessians)
                for f in feature_subset
            ]
            gains = np.stack(gains, axis=1)
            best_idx, split_bin = np.divmod(
                gains.reshape(num_nodes, -1).argmax(axis=1), _NUM_BINS
            )
            split_bin[gains.max(axis=(1, 2)) <= 0] = _NUM_BINS - 1
            features[tree, num_nodes - 1 : 2 * num_nodes - 1] = feature = (
                feature_subset[best_idx]
            )
            thresholds[tree, num_nodes - 1 : 2 * num_nodes - 1] = edges[
                feature, split_bin
            ]
            nodes = 2 * nodes + (binned[feature[nodes], row_indices] > split_bin[nodes])
        grad_sum, hess_sum = (
            np.bincount(nodes, values, 2**depth) for values in (gradients, hessians)
        )
        leaves[tree] = -rate * grad_sum / (hess_sum + _L2_REGULARIZATION)
        margins += leaves[tree, nodes]
    return BoostedTrees(features, thresholds, leaves, prior)


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return the upper edges of quantile bins, midway between values. The last edge is infinite."""
    sorted_values = np.append(np.sort(values).astype(np.float64), np.inf)
    quantiles = np.unique(
        sorted_values[np.arange(1, _NUM_BINS) * len(values) // _NUM_BINS]
    )
    next_values = sorted_values[
        np.searchsorted(sorted_values[:-1], quantiles, side="right")
    ]
    return np.pad(
        (quantiles + next_values) / 2,
        (0, _NUM_BINS - len(quantiles)),
        constant_values=np.inf,
    )


def _compute_split_gains(
    bins, nodes, num_nodes: int, gradients, hessians
) -> np.ndarray:
    """Return the loss reduction from splitting each node after each bin, indexed ``[node, bin]``."""
    histogram_indices = nodes * _NUM_BINS + bins
    cum_grad, cum_hess = (
        np.bincount(histogram_indices, values, num_nodes * _NUM_BINS)
        .reshape(num_nodes, _NUM_BINS)
        .cumsum(axis=1)
        for values in (gradients, hessians)
    )
    left = cum_grad**2 / (cum_hess + _L2_REGULARIZATION)
    right = (cum_grad[:, -1:] - cum_grad) ** 2 / (
        cum_hess[:, -1:] - cum_hess + _L2_REGULARIZATION
    )
    return left + right - left[:, -1:]


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)
