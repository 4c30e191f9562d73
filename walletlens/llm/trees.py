"""Gradient-boosted trees for binary labels, in numpy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class BoostedTrees:
    """Complete trees of one depth: a split feature and threshold per inner node, a value per leaf."""

    bias: float
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.bias)
        rows, inner = np.arange(len(x)), self.feature.shape[1]
        for feature, threshold, value in zip(self.feature, self.threshold, self.value, strict=True):
            node = np.zeros(len(x), np.int64)
            while inner and node[:1].max(initial=0) < inner and len(x):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += value[node - inner] if len(x) else 0
        return total


def fit_trees(
    x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.2, bins: int = 32, least: float = 5.0
) -> BoostedTrees:
    """Fit to labels 0 and 1 by logistic loss; splits lie at quantiles, and ``least`` damps small leaves."""
    cuts = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) for c in x.T]
    binned = np.stack([np.searchsorted(cut, c, side="left") for cut, c in zip(cuts, x.T, strict=True)], axis=1)
    mean = np.clip(y.mean(), 0.01, 0.99)
    total = np.full(len(y), np.log(mean / (1 - mean)))
    inner, columns = 2**depth - 1, x.shape[1]
    out = BoostedTrees(float(total[0]), np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)))
    flat = binned + np.arange(columns) * bins
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        slope, curve = y - p, p * (1 - p)
        node = np.zeros(len(y), np.int64)
        for level in range(depth):
            first = 2**level - 1
            size = 2**level * columns * bins
            key = ((node - first)[:, None] * (columns * bins) + flat).ravel()
            sums = [np.bincount(key, np.repeat(v, columns), size).reshape(-1, columns, bins) for v in (slope, curve)]
            left = [np.cumsum(v, axis=2) for v in sums]
            whole = [v[:, :, -1:] for v in left]
            worth = lambda g, h: g**2 / (h + least)
            gain = worth(*left) + worth(whole[0] - left[0], whole[1] - left[1]) - worth(*whole)
            best = gain.reshape(len(gain), -1).argmax(1)
            for i, b in enumerate(best):
                column, at = divmod(int(b), bins)
                if gain[i, column, at] > 1e-6 and at < len(cuts[column]):
                    out.feature[t, first + i], out.threshold[t, first + i] = column, cuts[column][at]
            node = 2 * node + 1 + (x[np.arange(len(y)), out.feature[t, node]] > out.threshold[t, node])
        leaf = node - inner
        out.value[t] = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, curve, inner + 1) + least)
        total += out.value[t, leaf]
    return out
