"""Gradient-boosted decision trees for small integer features, compact enough to serialize in a task closure.

The trees are symmetric (oblivious): all nodes at a level share one split, so finding a leaf takes few comparisons.
"""

from dataclasses import dataclass

import numpy as np

from payrisk.llm.training import sigmoid

_NUM_BINS = 48
_L2_PENALTY = 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """Split features (``columns``) and thresholds (``cuts``) per tree level, and each leaf's log-odds contribution."""

    columns: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Predict each row's log-odds by summing its leaf values across all trees."""
        bit_weights = 2 ** np.arange(self.cuts.shape[1])[::-1]
        trees = zip(self.columns, self.cuts, self.leaves)
        return sum(
            leaves[(features[:, columns] > thresholds) @ bit_weights]
            for columns, thresholds, leaves in trees
        )


def fit_boosted_trees(
    features: np.ndarray,
    labels: np.ndarray,
    trees: int = 50,
    depth: int = 6,
    learning_rate: float = 0.5,
) -> BoostedTrees:
    """Minimize logistic loss with one Newton step per tree. Feature values of 47 and above share one bin."""
    # Deduplicate the training examples and use their counts as sample weights.
    examples, weights = np.unique(
        np.column_stack([features.clip(0, _NUM_BINS - 1), labels]),
        axis=0,
        return_counts=True,
    )
    feature_values = np.ascontiguousarray(examples[:, :-1].T)
    labels = examples[:, -1]
    columns, thresholds = np.zeros((2, trees, depth), np.int64)
    leaves = np.zeros((trees, 2**depth))
    log_odds = np.zeros(len(examples))
    for tree in range(trees):
        probability = sigmoid(log_odds)
        neg_gradient, hessian = weights * (
            labels - probability
        ), weights * probability * (1 - probability)
        node = np.zeros(len(examples), np.int64)
        for level in range(depth):
            gains = np.array(
                [
                    _split_gains(
                        node * _NUM_BINS + values, neg_gradient, hessian, 2**level
                    )
                    for values in feature_values
                ]
            )
            columns[tree, level], thresholds[tree, level] = np.unravel_index(
                gains.argmax(), gains.shape
            )
            node = 2 * node + (
                feature_values[columns[tree, level]] > thresholds[tree, level]
            )
        leaves[tree] = (
            learning_rate
            * np.bincount(node, neg_gradient, 2**depth)
            / (np.bincount(node, hessian, 2**depth) + _L2_PENALTY)
        )
        log_odds += leaves[tree, node]
    return BoostedTrees(columns, thresholds, leaves)


def _split_gains(
    bin_idx: np.ndarray, neg_gradient: np.ndarray, hessian: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Return the loss reduction for each threshold of one feature, summed over all nodes, up to a constant."""
    grad_sums, hess_sums = (
        np.bincount(bin_idx, values, num_nodes * _NUM_BINS)
        .reshape(num_nodes, _NUM_BINS)
        .cumsum(axis=1)
        for values in (neg_gradient, hessian)
    )
    right_gain = (grad_sums[:, -1:] - grad_sums) ** 2 / (
        hess_sums[:, -1:] - hess_sums + _L2_PENALTY
    )
    return (grad_sums**2 / (hess_sums + _L2_PENALTY) + right_gain).sum(axis=0)
