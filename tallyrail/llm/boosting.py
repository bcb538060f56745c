"""Gradient-boosted decision trees for binary classification, fitted on binned features with Newton steps."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

NUM_BINS = 32


class Forest(NamedTuple):
    """An ensemble of complete binary trees, stored one per array row in heap order.

    A sample goes to the right child when its value for the split feature exceeds the threshold.
    """

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        values = rows.ravel()
        row_offsets = np.arange(len(rows)) * rows.shape[1]
        num_internal_nodes = self.features.shape[1]
        margins = np.zeros(len(rows))
        for features, thresholds, leaves in zip(*self):
            node_ids = np.zeros(len(rows), np.intp)
            for _ in range(num_internal_nodes.bit_length()):
                node_ids = (
                    2 * node_ids
                    + 1
                    + (values[row_offsets + features[node_ids]] > thresholds[node_ids])
                )
            margins += leaves[node_ids - num_internal_nodes]
        return margins


def fit_forest(
    rows: np.ndarray,
    labels: np.ndarray,
    trees: int = 80,
    depth: int = 5,
    learning_rate: float = 0.25,
    feature_share: float = 0.5,
    l2: float = 5.0,
    seed: int = 0,
) -> Forest:
    """Fit with logistic loss. Each tree samples ``feature_share`` of the features to avoid relying on any one."""
    rng = np.random.default_rng(seed)
    bin_edges = np.array([_compute_bin_edges(column) for column in rows.T])
    binned = np.array(
        [edges.searchsorted(column) for edges, column in zip(bin_edges, rows.T)]
    )
    num_internal_nodes = 2**depth - 1
    splits = (
        np.zeros((trees, num_internal_nodes), dtype) for dtype in (np.intp, rows.dtype)
    )
    forest = Forest(*splits, np.zeros((trees, num_internal_nodes + 1)))
    margins = np.zeros(len(rows))
    row_indices = np.arange(len(rows))
    for features, thresholds, leaves in zip(*forest):
        probabilities = (1 + np.tanh(margins / 2)) / 2
        derivatives = (probabilities - labels, probabilities * (1 - probabilities))
        sampled_features = rng.permutation(len(binned))[
            : max(1, round(feature_share * len(binned)))
        ]
        node_ids = np.zeros(len(rows), np.intp)
        for width in (2**level for level in range(depth)):
            split_features, split_bins = _find_best_splits(
                binned, sampled_features, node_ids, width, derivatives, l2
            )
            (
                features[width - 1 : 2 * width - 1],
                thresholds[width - 1 : 2 * width - 1],
            ) = (split_features, bin_edges[split_features, split_bins])
            node_ids = 2 * node_ids + (
                binned[split_features[node_ids], row_indices] > split_bins[node_ids]
            )
        gradient, hessian = (
            np.bincount(node_ids, weights, num_internal_nodes + 1)
            for weights in derivatives
        )
        leaves[:] = -learning_rate * gradient / (hessian + l2)
        margins += leaves[node_ids]
    return forest


def _compute_bin_edges(column: np.ndarray) -> np.ndarray:
    """Return ``NUM_BINS`` upper bin edges: distinct values if few enough, else quantiles, padded with infinity."""
    edges = np.unique(column)
    if len(edges) >= NUM_BINS:
        edges = np.unique(
            np.quantile(column, np.arange(1, NUM_BINS) / NUM_BINS, method="lower")
        )
    return np.pad(edges, (0, NUM_BINS - len(edges)), constant_values=np.inf)


def _find_best_splits(
    binned: np.ndarray,
    sampled_features: np.ndarray,
    node_ids: np.ndarray,
    width: int,
    derivatives: tuple,
    l2: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the highest-gain split for each node of a level, as its feature and the left child's last bin."""
    histograms = np.empty((2, width, len(sampled_features), NUM_BINS))
    node_offsets = node_ids * NUM_BINS
    for index, feature in enumerate(sampled_features):
        flat_bins = node_offsets + binned[feature]
        histograms[:, :, index] = [
            np.bincount(flat_bins, weights, width * NUM_BINS).reshape(width, NUM_BINS)
            for weights in derivatives
        ]
    left_sums = histograms.cumsum(axis=-1)
    gains = sum(
        np.square(gradient) / (hessian + l2)
        for gradient, hessian in (left_sums, left_sums[..., -1:] - left_sums)
    )
    index, split_bins = np.divmod(gains.reshape(width, -1).argmax(axis=1), NUM_BINS)
    return sampled_features[index], split_bins
