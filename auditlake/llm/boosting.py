"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def sigmoid(margin: np.ndarray) -> np.ndarray:
    """Convert a log-odds `margin` to a probability."""
    return np.exp(-np.logaddexp(0.0, -margin))


@dataclass(frozen=True)
class Forest:
    """Complete binary trees, one per row, in which node n has the children 2n + 1 and 2n + 2.

    A sample goes right if its value for the node's feature exceeds the node's threshold. Nodes
    with too little gain to split have an infinite threshold.
    """

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    prior: float

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict positive-class probabilities, traversing all trees together level by level."""
        tree_indices = np.arange(len(self.leaves))
        num_internal = self.features.shape[1]
        node = np.zeros((len(samples), len(tree_indices)), np.intp)
        for _ in range(num_internal.bit_length()):
            value = np.take_along_axis(
                samples, self.features[tree_indices, node], axis=1
            )
            node = 2 * node + 1 + (value > self.thresholds[tree_indices, node])
        return sigmoid(
            self.prior + self.leaves[tree_indices, node - num_internal].sum(axis=1)
        )


@dataclass(frozen=True)
class Booster:
    """Trains trees on the logistic loss, finding splits in histograms of binned features."""

    trees: int = 80
    depth: int = 4
    bins: int = 128
    learning_rate: float = 0.15
    penalty: float = 1.0
    """L2 regularization added to each leaf's Hessian sum, shrinking leaves with little support."""
    min_gain: float = 1e-3

    def fit(self, samples: np.ndarray, labels: np.ndarray) -> Forest:
        """Fit a forest to 0/1 `labels`. With no samples, it always predicts 0.5."""
        num_internal = 2**self.depth - 1
        forest = Forest(
            features=np.zeros((self.trees, num_internal), np.intp),
            thresholds=np.full((self.trees, num_internal), np.inf),
            leaves=np.zeros((self.trees, num_internal + 1)),
            prior=float(
                np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))
            ),
        )
        if not len(labels):
            return forest
        edges = np.array([self._bin_edges(values) for values in samples.T])
        binned = np.array([np.searchsorted(*pair) for pair in zip(edges, samples.T)])
        margin = np.full(len(labels), forest.prior)
        sample_indices = np.arange(len(labels))
        for tree in range(self.trees):
            probability = sigmoid(margin)
            grad, hess = probability - labels, probability * (1 - probability)
            node = np.zeros(len(labels), np.intp)
            for width in (2**level for level in range(self.depth)):
                feature, split_bin = self._best_splits(binned, node, width, grad, hess)
                forest.features[tree, width - 1 : 2 * width - 1] = feature
                forest.thresholds[tree, width - 1 : 2 * width - 1] = edges[
                    feature, split_bin
                ]
                node = 2 * node + (
                    binned[feature[node], sample_indices] > split_bin[node]
                )
            grad_sum, hess_sum = (
                np.bincount(node, weights, num_internal + 1) for weights in (grad, hess)
            )
            forest.leaves[tree] = (
                -self.learning_rate * grad_sum / (hess_sum + self.penalty)
            )
            margin += forest.leaves[tree, node]
        return forest

    def _bin_edges(self, values: np.ndarray) -> np.ndarray:
        """Return each bin's upper edge: midway from a quantile to the next value, or infinity."""
        quantiles = np.quantile(
            values, np.arange(1, self.bins + 1) / self.bins, method="lower"
        )
        distinct = np.append(np.unique(values), np.inf)
        return (quantiles + distinct[np.searchsorted(distinct, quantiles, "right")]) / 2

    def _best_splits(
        self,
        binned: np.ndarray,
        node: np.ndarray,
        width: int,
        grad: np.ndarray,
        hess: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the split feature and the last bin that goes left for each node of a level."""
        flat_bins = node * self.bins + binned

        def build_cumulative_histograms(weights: np.ndarray) -> np.ndarray:
            histograms = [
                np.bincount(indices, weights, width * self.bins)
                for indices in flat_bins
            ]
            return (
                np.reshape(histograms, (-1, width, self.bins))
                .cumsum(axis=2)
                .swapaxes(0, 1)
            )

        def score_leaf(grad_sum: np.ndarray, hess_sum: np.ndarray) -> np.ndarray:
            return grad_sum**2 / (hess_sum + self.penalty)

        left = np.array(
            [build_cumulative_histograms(grad), build_cumulative_histograms(hess)]
        )
        parent = left[..., -1:]
        gains = (
            score_leaf(*left) + score_leaf(*(parent - left)) - score_leaf(*parent)
        ).reshape(width, -1)
        feature, split_bin = np.divmod(gains.argmax(axis=1), self.bins)
        return feature, np.where(
            gains.max(axis=1) > self.min_gain, split_bin, self.bins - 1
        )
