"""Gradient-boosted trees for binary classification, trained on a bounded sample.

A model can be evaluated with NumPy inside a task or compiled to a single SQL expression.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_NUM_BINS = 32
_L2_REGULARIZATION = 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of complete binary trees, stored one per row in heap order.

    ``cuts`` holds the split thresholds. Values above a threshold go to the right child.
    """

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    def log_odds(self, samples: np.ndarray) -> np.ndarray:
        """Return the predicted log-odds for each row of a feature matrix."""
        scores = np.zeros(len(samples))
        num_splits = self.cuts.shape[1]
        values = samples.ravel()
        row_offsets = np.arange(len(samples)) * samples.shape[-1]
        for features, thresholds, leaves in zip(self.features, self.cuts, self.leaves):
            node = np.zeros(len(samples), np.intp)
            for _ in range(num_splits.bit_length()):
                node = (
                    2 * node
                    + 1
                    + (values[row_offsets + features[node]] > thresholds[node])
                )
            scores += leaves[node - num_splits]
        return scores

    def sql(self, features_col: str) -> str:
        """Return a SQL expression that computes the log-odds from an array of features."""
        num_splits = self.cuts.shape[1]

        def compile_node(tree: int, node: int) -> str:
            if node >= num_splits:
                return f"{float(self.leaves[tree, node - num_splits])!r}D"
            threshold = float(self.cuts[tree, node])
            left = compile_node(tree, 2 * node + 1)
            if threshold == np.inf:
                return left
            condition = f"{features_col}[{self.features[tree, node]}] > {threshold!r}D"
            return f"if({condition}, {compile_node(tree, 2 * node + 2)}, {left})"

        return " + ".join(compile_node(tree, 0) for tree in range(len(self.cuts)))


def fit_trees(
    samples: np.ndarray,
    labels: np.ndarray,
    trees: int = 60,
    depth: int = 5,
    learning_rate: float = 0.3,
    feature_share: float = 0.6,
) -> BoostedTrees:
    """Minimize logistic loss using Newton boosting with histogram-based split finding.

    Each tree uses a random ``feature_share`` fraction of the features, so the model does not rely
    on any single one. Training is deterministic for a given input.
    """
    if not len(samples):
        raise ValueError("There are no labelled rows to learn from")
    edges = np.array([_compute_bin_edges(column) for column in samples.T])
    binned = np.array(
        [
            np.searchsorted(column_edges, column)
            for column_edges, column in zip(edges, samples.T)
        ]
    )
    rng = np.random.default_rng(0)
    scores = np.zeros(len(samples))
    ensemble = []
    for _ in range(trees):
        probabilities = 1 / (1 + np.exp(-scores))
        gradients, hessians = probabilities - labels, probabilities * (
            1 - probabilities
        )
        sampled_features = rng.permutation(len(edges))[
            : max(1, round(feature_share * len(edges)))
        ]
        node, features, thresholds = np.zeros(len(samples), np.intp), [], []
        for level in range(depth):
            best_index, split_bin = _find_best_splits(
                binned[sampled_features], node, 1 << level, gradients, hessians
            )
            feature = sampled_features[best_index]
            features += feature.tolist()
            thresholds += edges[feature, split_bin].tolist()
            node = 2 * node + (
                binned[feature[node], np.arange(len(samples))] > split_bin[node]
            )
        grad_sum, hess_sum = (
            np.bincount(node, weights, 1 << depth) for weights in (gradients, hessians)
        )
        leaves = -learning_rate * grad_sum / (hess_sum + _L2_REGULARIZATION)
        scores += leaves[node]
        ensemble.append((features, thresholds, leaves))
    return BoostedTrees(*map(np.array, zip(*ensemble)))


def _compute_bin_edges(column: np.ndarray) -> np.ndarray:
    """Return the midpoints between quantiles, padded with infinity, which sends every row left."""
    values = np.unique(column)
    if len(values) > _NUM_BINS:
        values = np.unique(
            np.quantile(column, np.linspace(0, 1, _NUM_BINS), method="nearest")
        )
    midpoints = (values[1:] + values[:-1]) / 2
    return np.concatenate([midpoints, np.full(_NUM_BINS - len(midpoints), np.inf)])


def _find_best_splits(
    binned: np.ndarray,
    node: np.ndarray,
    num_nodes: int,
    gradients: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the highest-gain feature and bin per node in a level; the last bin if gain is negligible."""
    histogram_indices = binned + node * _NUM_BINS
    cum_grad, cum_hess = (
        np.array(
            [
                np.bincount(indices, weights, num_nodes * _NUM_BINS)
                for indices in histogram_indices
            ]
        )
        .reshape(-1, num_nodes, _NUM_BINS)
        .cumsum(axis=2)
        for weights in (gradients, hessians)
    )
    left_score = cum_grad**2 / (cum_hess + _L2_REGULARIZATION)
    right_score = (cum_grad[..., -1:] - cum_grad) ** 2 / (
        cum_hess[..., -1:] - cum_hess + _L2_REGULARIZATION
    )
    gains = (
        (left_score + right_score - left_score[..., -1:])
        .transpose(1, 0, 2)
        .reshape(num_nodes, -1)
    )
    feature, split_bin = np.divmod(gains.argmax(axis=1), _NUM_BINS)
    return feature, np.where(gains.max(axis=1) > 1e-3, split_bin, _NUM_BINS - 1)
