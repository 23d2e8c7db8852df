"""Histogram-based gradient-boosted trees for binary classification.

Gains and leaf values follow Chen and Guestrin, "XGBoost: A Scalable Tree Boosting System"
(KDD 2016), with the logistic loss.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_BINS = 256
_L2 = 1.0
_MIN_LEAF_EXAMPLES = 2


@dataclass(frozen=True)
class BoostedTrees:
    """Ensemble of complete binary trees, one per array row. Node n has children 2n+1 and 2n+2.

    Values above a node's threshold go right. Nodes that do not split have an infinite threshold.
    """

    prior: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probability(self, samples: np.ndarray) -> np.ndarray:
        """Predict the positive-class probability of each row, vectorized over rows and trees."""
        trees, num_internal_nodes = self.features.shape
        tree_ids = np.arange(trees)
        nodes = np.zeros((len(samples), trees), np.int64)
        for _ in range(num_internal_nodes.bit_length()):
            feature_values = np.take_along_axis(
                samples, self.features[tree_ids, nodes], axis=1
            )
            nodes = 2 * nodes + 1 + (feature_values > self.thresholds[tree_ids, nodes])
        return _logistic(
            self.prior + self.leaves[tree_ids, nodes - num_internal_nodes].sum(axis=1)
        )


def fit_boosted_trees(
    samples: np.ndarray,
    labels: np.ndarray,
    trees: int,
    depth: int,
    learning_rate: float,
) -> BoostedTrees:
    """Fit an ensemble to a matrix with one row per sample. With no samples, it predicts 0.5."""
    edges = np.array([_bin_edges(column) for column in samples.T])
    bins = np.column_stack([np.searchsorted(*pair) for pair in zip(edges, samples.T)])
    prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    split_shape = (trees, 2**depth - 1)
    model = BoostedTrees(
        prior,
        np.zeros(split_shape, int),
        np.zeros(split_shape),
        np.zeros((trees, 2**depth)),
    )
    margins = np.full(len(labels), prior)
    row_ids = np.arange(len(labels))
    for tree_id in range(trees):
        probabilities = _logistic(margins)
        residuals, hessians = labels - probabilities, probabilities * (
            1 - probabilities
        )
        nodes = np.zeros(len(labels), np.int64)
        for level in range(depth):
            features, split_bins = _find_best_splits(
                bins, nodes, 2**level, residuals, hessians
            )
            level_slice = slice(2**level - 1, 2 ** (level + 1) - 1)
            model.features[tree_id, level_slice] = features
            model.thresholds[tree_id, level_slice] = edges[features, split_bins]
            nodes = 2 * nodes + (bins[row_ids, features[nodes]] > split_bins[nodes])
        residual_sums, hessian_sums = (
            np.bincount(nodes, weights, 2**depth) for weights in (residuals, hessians)
        )
        model.leaves[tree_id] = learning_rate * residual_sums / (hessian_sums + _L2)
        margins += model.leaves[tree_id, nodes]
    return model


def _bin_edges(column: np.ndarray) -> np.ndarray:
    """Return upper bin edges that divide the distinct values evenly, splitting at midpoints."""
    distinct = np.unique(column)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(midpoints) >= _BINS:
        midpoints = midpoints[np.linspace(0, len(midpoints) - 1, _BINS - 1).astype(int)]
    return np.pad(midpoints, (0, _BINS - len(midpoints)), constant_values=np.inf)


def _find_best_splits(
    bins: np.ndarray,
    nodes: np.ndarray,
    num_nodes: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the left child's last bin for each node in a level."""
    num_features = bins.shape[1]
    flat_indices = (
        (nodes[:, None] * num_features + np.arange(num_features)) * _BINS + bins
    ).ravel()
    histograms = [
        np.bincount(
            flat_indices,
            np.repeat(weights, num_features),
            num_nodes * num_features * _BINS,
        )
        for weights in (residuals, hessians, np.ones(len(nodes)))
    ]
    left = np.reshape(histograms, (3, num_nodes, num_features, _BINS)).cumsum(axis=-1)
    parent = left[..., -1:]
    right = parent - left
    gains = _structure_score(left) + _structure_score(right) - _structure_score(parent)
    gains = np.where(np.minimum(left[2], right[2]) < _MIN_LEAF_EXAMPLES, 0, gains)
    gains = gains.reshape(num_nodes, -1)
    features, split_bins = np.divmod(gains.argmax(axis=1), _BINS)
    return features, np.where(gains.max(axis=1) > 0, split_bins, _BINS - 1)


def _structure_score(sums: np.ndarray) -> np.ndarray:
    return sums[0] ** 2 / (sums[1] + _L2)


def _logistic(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)
