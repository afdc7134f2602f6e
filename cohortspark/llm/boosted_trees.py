"""Small gradient-boosted trees in numpy, for a few thousand rows of features."""

from __future__ import annotations

import numpy as np

DEPTH, BINS = 3, 32


class BoostedTrees:
    """Trees of fixed depth for the logistic loss; each split compares a feature with a threshold."""

    def __init__(self, x: np.ndarray, y: np.ndarray, rounds: int = 80, rate: float = 0.2) -> None:
        self.features = np.zeros((rounds, 2**DEPTH - 1), np.int64)
        self.thresholds = np.full((rounds, 2**DEPTH - 1), np.inf)
        self.leaves = np.zeros((rounds, 2**DEPTH))
        share = np.clip(y.mean() if len(y) else 0.0, 1e-3, 1 - 1e-3)
        self.base = float(np.log(share / (1 - share)))
        edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS)[1:-1])) if len(column) else np.zeros(1) for column in x.T]
        binned = np.stack([np.searchsorted(e, c, "left") for e, c in zip(edges, x.T)]) if len(y) else np.zeros((0, 0), np.int64)
        raw = np.full(len(y), self.base)
        for tree in range(rounds if len(y) else 0):
            p = 1 / (1 + np.exp(-raw))
            slope, weight, node = y - p, p * (1 - p), np.zeros(len(y), np.int64)
            for level in range(DEPTH):
                first = 2**level - 1
                self.split(tree, first, edges, binned, slope, weight, node)
                at = first + node
                node = 2 * node + (x[np.arange(len(y)), self.features[tree, at]] > self.thresholds[tree, at])
            sums, weights = np.bincount(node, slope, 2**DEPTH), np.bincount(node, weight, 2**DEPTH)
            self.leaves[tree] = rate * sums / (weights + 1.0)
            raw += self.leaves[tree][node]

    def split(self, tree: int, first: int, edges: list, binned: np.ndarray, slope: np.ndarray, weight: np.ndarray, node: np.ndarray) -> None:
        """Sets the best feature and threshold of each node of a level; nodes without a gain send all rows to the left."""
        best = np.full(first + 1, 1e-6)
        for feature, column in enumerate(binned):
            key, shape = node * BINS + column, (first + 1, BINS)
            g, h = (np.bincount(key, v, shape[0] * BINS).reshape(shape).cumsum(1) for v in (slope, weight))
            whole_g, whole_h = g[:, -1:], h[:, -1:]
            gain = g**2 / (h + 1) + (whole_g - g) ** 2 / (whole_h - h + 1) - whole_g**2 / (whole_h + 1)
            gain = gain[:, : len(edges[feature])]
            at = gain.argmax(1)
            for n in np.flatnonzero(gain.max(1) > best):
                best[n] = gain[n, at[n]]
                self.features[tree, first + n], self.thresholds[tree, first + n] = feature, edges[feature][at[n]]

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        raw, rows = np.full(len(x), self.base), np.arange(len(x))
        for features, thresholds, leaves in zip(self.features, self.thresholds, self.leaves):
            node = np.zeros(len(x), np.int64)
            for level in range(DEPTH):
                at = 2**level - 1 + node
                node = 2 * node + (x[rows, features[at]] > thresholds[at])
            raw += leaves[node]
        return 1 / (1 + np.exp(-raw))
