"""Histogram gradient-boosted trees for a yes/no label, kept as flat arrays.

Every tree is a complete binary tree of the same depth, so node i has the
children 2i + 1 and 2i + 2 and a batch of rows walks all trees at once with
array indexing.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostedTrees:
    base: float
    feature: np.ndarray    # trees x inner nodes
    threshold: np.ndarray  # trees x inner nodes: a row goes right if its value is greater
    leaf: np.ndarray       # trees x leaves

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """Probability of the label 1 for each row of statistics."""
        trees, inner = self.feature.shape
        if not trees or not len(rows):
            return np.full(len(rows), 1 / (1 + np.exp(-self.base)))
        tree = np.arange(trees)[None, :]
        at = np.zeros((len(rows), trees), dtype=np.int64)
        row = np.arange(len(rows))[:, None]
        while at[0, 0] < inner:
            at = 2 * at + 1 + (rows[row, self.feature[tree, at]] > self.threshold[tree, at])
        margin = self.base + self.leaf[tree, at - inner].sum(axis=1)
        return 1 / (1 + np.exp(-margin))


def fit(rows: np.ndarray, labels: np.ndarray, *, trees: int = 80, depth: int = 4, bins: int = 64,
        rate: float = 0.15, ridge: float = 2.0, least: float = 1.0) -> BoostedTrees:
    """Fit to rows of finite numbers. Without both labels the model is the (smoothed) share of label 1."""
    share = (labels.sum() + 1) / (len(labels) + 2)
    base = float(np.log(share / (1 - share)))
    inner, width = 2 ** depth - 1, rows.shape[1]
    empty = np.zeros((0, inner))
    if len(labels) == 0 or labels.min() == labels.max():
        return BoostedTrees(base, empty.astype(np.int64), empty, np.zeros((0, inner + 1)))
    edges = [np.unique(np.quantile(rows[:, j], np.linspace(0, 1, bins + 1)[1:-1])) for j in range(width)]
    binned = np.stack([np.searchsorted(edges[j], rows[:, j], side="left") for j in range(width)], axis=1)
    features = np.zeros((trees, inner), dtype=np.int64)
    thresholds = np.full((trees, inner), np.inf)
    leaves = np.zeros((trees, inner + 1))
    margin = np.full(len(labels), base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-margin))
        slope, curve = labels - p, p * (1 - p)
        node = np.zeros(len(labels), dtype=np.int64)  # position within its level
        for level in range(depth):
            count, first = 2 ** level, 2 ** level - 1
            best = np.zeros(count)
            where = np.zeros((count, 2), dtype=np.int64) - 1
            for j in range(width):
                cell = node * bins + binned[:, j]
                g = np.bincount(cell, slope, count * bins).reshape(count, bins).cumsum(axis=1)
                h = np.bincount(cell, curve, count * bins).reshape(count, bins).cumsum(axis=1)
                all_g, all_h = g[:, -1:], h[:, -1:]
                gain = (g ** 2 / (h + ridge) + (all_g - g) ** 2 / (all_h - h + ridge)
                        - all_g ** 2 / (all_h + ridge))
                gain[(h < least) | (all_h - h < least)] = 0
                cut = gain[:, :-1].argmax(axis=1)
                value = gain[np.arange(count), cut]
                better = value > best + 1e-9
                best[better], where[better] = value[better], np.stack([np.full(count, j), cut], axis=1)[better]
            for i, (j, cut) in enumerate(where):
                if j >= 0 and cut < len(edges[j]):
                    features[t, first + i], thresholds[t, first + i] = j, edges[j][cut]
            right = rows[np.arange(len(rows)), features[t, first + node]] > thresholds[t, first + node]
            node = 2 * node + right
        g, h = np.bincount(node, slope, inner + 1), np.bincount(node, curve, inner + 1)
        leaves[t] = rate * g / (h + ridge)
        margin += leaves[t][node]
    return BoostedTrees(base, features, thresholds, leaves)
