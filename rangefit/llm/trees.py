"""Small gradient-boosted trees for yes/no labels, in numpy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_BINS = 32


@dataclass
class BoostedTrees:
    """Complete binary trees of one depth: feature and threshold per inner node, value per leaf."""

    prior: float
    features: np.ndarray
    thresholds: np.ndarray
    values: np.ndarray

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        out = np.full(len(x), self.prior)
        rows = np.arange(len(x))
        inner = self.features.shape[1]
        for feature, threshold, value in zip(
            self.features, self.thresholds, self.values, strict=True
        ):
            node = np.zeros(len(x), np.int64)
            while len(x) and node[0] < inner:  # all rows are on one level
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            out += value[node - inner]
        return out


def fit_trees(
    x: np.ndarray, y: np.ndarray, trees: int = 40, depth: int = 3, rate: float = 0.3
) -> BoostedTrees:
    """Fit on rows of features and 0/1 labels, by Newton boosting over quantile bins."""
    share = (y.sum() + 1) / (len(y) + 2)
    prior = float(np.log(share / (1 - share)))
    cuts = [np.unique(np.quantile(c, np.linspace(0, 1, _BINS + 1)[1:-1])) for c in x.T]
    bins = np.column_stack([np.searchsorted(c, v) for c, v in zip(cuts, x.T, strict=True)])
    margin = np.full(len(y), prior)
    inner = 2**depth - 1
    features = np.zeros((trees, inner), np.int64)
    thresholds = np.full((trees, inner), np.inf)
    values = np.zeros((trees, inner + 1))
    for t in range(trees):
        p = 1 / (1 + np.exp(-margin))
        slope, curve = y - p, p * (1 - p) + 1e-6
        node = np.zeros(len(y), np.int64)
        for level in range(depth):
            start, width = 2**level - 1, 2**level
            best = np.full(width, 1e-9)
            local = node - start
            for f in range(x.shape[1]):
                at = local * _BINS + bins[:, f]
                g = np.bincount(at, slope, width * _BINS).reshape(width, _BINS).cumsum(1)
                h = np.bincount(at, curve, width * _BINS).reshape(width, _BINS).cumsum(1)
                g_all, h_all = g[:, -1:], h[:, -1:]
                gain = g**2 / (h + 1) + (g_all - g) ** 2 / (h_all - h + 1) - g_all**2 / (h_all + 1)
                gain = gain[:, : len(cuts[f])]
                if not gain.size:
                    continue
                top = gain.argmax(1)
                for k in np.flatnonzero(gain[np.arange(width), top] > best):
                    best[k] = gain[k, top[k]]
                    features[t, start + k] = f
                    thresholds[t, start + k] = cuts[f][top[k]]
            go = x[np.arange(len(y)), features[t, node]] > thresholds[t, node]
            node = 2 * node + 1 + go
        leaf = node - inner
        g = np.bincount(leaf, slope, inner + 1)
        h = np.bincount(leaf, curve, inner + 1)
        values[t] = rate * g / (h + 1)
        margin += values[t][leaf]
    return BoostedTrees(prior, features, thresholds, values)
