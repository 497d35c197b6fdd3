"""Gradient-boosted oblivious trees with logistic loss.

All nodes at a level share the same split, so evaluating a tree takes a few comparisons and a table
lookup.
"""

from dataclasses import dataclass

import numpy as np

_NUM_BINS = 16


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble. Each tree holds one (feature, threshold) split per level and leaf values."""

    trees: tuple[tuple[list[tuple[int, float]], np.ndarray], ...]

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        columns = np.ascontiguousarray(features.T)
        total = np.zeros(len(features))
        for splits, leaf_values in self.trees:
            leaf_ids = np.zeros(len(features), np.int64)
            for feature, threshold in splits:
                leaf_ids = 2 * leaf_ids + (columns[feature] > threshold)
            total += leaf_values[leaf_ids]
        return total


def fit_trees(
    features: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 80,
    depth: int = 5,
    lr: float = 0.3,
) -> BoostedTrees:
    """Fit the ensemble with Newton boosting, choosing splits from histograms over quantile bins."""
    quantiles = np.arange(_NUM_BINS - 1) / (_NUM_BINS - 1)
    bin_edges = [
        np.unique(np.quantile(column, quantiles, method="lower"))
        for column in features.T
    ]
    bins = [
        np.searchsorted(edges, column) for edges, column in zip(bin_edges, features.T)
    ]
    log_odds, trees = np.zeros(len(labels)), []
    for _ in range(n_trees):
        probs = 1 / (1 + np.exp(-log_odds))
        residuals, hessians = labels - probs, probs * (1 - probs)
        leaf_ids, splits = np.zeros(len(labels), np.int64), []
        for level in range(depth):
            gains = [
                _split_gains(
                    leaf_ids * _NUM_BINS + column, residuals, hessians, 1 << level
                )[: len(edges)]
                for column, edges in zip(bins, bin_edges)
            ]
            feature = int(np.argmax([gain.max() for gain in gains]))
            split_bin = int(gains[feature].argmax())
            splits.append((feature, float(bin_edges[feature][split_bin])))
            leaf_ids = 2 * leaf_ids + (bins[feature] > split_bin)
        residual_sums, hessian_sums = (
            np.bincount(leaf_ids, x, 1 << depth) for x in (residuals, hessians)
        )
        leaf_values = lr * residual_sums / (hessian_sums + 1)
        log_odds += leaf_values[leaf_ids]
        trees.append((splits, leaf_values))
    return BoostedTrees(tuple(trees))


def _split_gains(
    bin_ids: np.ndarray, residuals: np.ndarray, hessians: np.ndarray, n_leaves: int
):
    cum_residuals, cum_hessians = (
        np.bincount(bin_ids, x, n_leaves * _NUM_BINS)
        .reshape(n_leaves, _NUM_BINS)
        .cumsum(axis=1)
        for x in (residuals, hessians)
    )
    right_gain = (cum_residuals[:, -1:] - cum_residuals) ** 2 / (
        cum_hessians[:, -1:] - cum_hessians + 1
    )
    return (cum_residuals**2 / (cum_hessians + 1) + right_gain).sum(axis=0)
