"""Histogram gradient-boosted trees for two classes, trained and applied with numpy.

Every tree is complete and has the same depth, so a forest is three arrays: the
feature and threshold of each inner node and the value of each leaf. Node i has
the children 2i+1 and 2i+2. All rows go down one level of a tree at a time.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Forest:
    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        total, each = np.full(len(rows), self.base), np.arange(len(rows))
        inner = self.features.shape[1]
        for features, thresholds, leaves in zip(self.features, self.thresholds, self.leaves, strict=True):
            node = np.zeros(len(rows), np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (rows[each, features[node]] > thresholds[node])
            total += leaves[node - inner] if len(node) else 0
        return total

    def probability(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.log_odds(rows), -30, 30)))


def train(rows: np.ndarray, labels: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.2, bins: int = 64, penalty: float = 5.0) -> Forest:
    """A forest for 0/1 ``labels``. Without rows it gives 0.5; with one class only, close to that class."""
    n, width, inner = *rows.shape, 2**depth - 1
    mean = (labels.sum() + 0.5) / (n + 1)
    base = float(np.log(mean / (1 - mean)))
    features, thresholds, leaves = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1))
    forest = Forest(base, features, thresholds, leaves)
    if n == 0 or labels.min() == labels.max():
        return forest
    edges = [np.unique(np.quantile(rows[:, k], np.linspace(0, 1, bins + 1)[1:-1])) for k in range(width)]
    binned = np.stack([np.searchsorted(edges[k], rows[:, k], "left") for k in range(width)])
    odds = np.full(n, base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-odds))
        slope, weight = labels - p, p * (1 - p)
        node = np.zeros(n, np.int64)
        for level in range(depth):
            first, here = 2**level - 1, 2**level
            local = (node - first) * bins
            gains = np.full((width, here, bins), -np.inf)
            for k in range(width):
                at = local + binned[k]
                g = np.bincount(at, slope, here * bins).reshape(here, bins).cumsum(1)
                h = np.bincount(at, weight, here * bins).reshape(here, bins).cumsum(1)
                g_all, h_all = g[:, -1:], h[:, -1:]
                gain = g**2 / (h + penalty) + (g_all - g) ** 2 / (h_all - h + penalty) - g_all**2 / (h_all + penalty)
                gains[k, :, : len(edges[k])] = gain[:, : len(edges[k])]
            best = gains.transpose(1, 0, 2).reshape(here, -1)
            choice = best.argmax(1)
            for i in range(here):
                k, cut = divmod(int(choice[i]), bins)
                if best[i, choice[i]] > 1e-6:
                    features[t, first + i], thresholds[t, first + i] = k, edges[k][cut]
            node = 2 * node + 1 + (rows[np.arange(n), features[t, node]] > thresholds[t, node])
        leaf = node - inner
        leaves[t] = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, weight, inner + 1) + penalty)
        odds += leaves[t, leaf]
    return forest
