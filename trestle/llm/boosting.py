"""Gradient-boosted regression trees for two classes, in numpy, for small tables."""

from __future__ import annotations

import numpy as np


class BoostedTrees:
    """Trees of fixed depth on the logistic loss, with cuts at quantiles of each feature."""

    def __init__(self, trees: int = 60, depth: int = 4, rate: float = 0.2):
        self.size, self.depth, self.rate = trees, depth, rate

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        """Learn from a row of features and a 0 or 1 for each example."""
        self.cuts = [np.unique(np.quantile(column, np.linspace(0, 1, 17)[:-1])) for column in x.T]
        self.start = float(np.log((y.mean() + 1e-6) / (1 - y.mean() + 1e-6)))
        self.trees, score = [], np.full(len(x), self.start)
        for _ in range(self.size):
            p = 1 / (1 + np.exp(-score))
            tree = self._grow(x, y - p, p * (1 - p), self.depth)
            self.trees.append(tree)
            score += self._values(tree, x)
        return self

    def _grow(self, x: np.ndarray, slope: np.ndarray, bend: np.ndarray, depth: int) -> tuple:
        best = (1e-6, None)
        total = slope.sum() ** 2 / (bend.sum() + 1)
        for column, cuts in enumerate(self.cuts if depth else ()):
            for cut in cuts:
                left = x[:, column] <= cut
                if left.any() and not left.all():
                    a, b = slope[left].sum(), bend[left].sum()
                    gain = a * a / (b + 1) + (slope.sum() - a) ** 2 / (bend.sum() - b + 1) - total
                    best = max(best, (gain, (column, cut)), key=lambda g: g[0])
        if best[1] is None:
            return (self.rate * slope.sum() / (bend.sum() + 1),)
        column, cut = best[1]
        left = x[:, column] <= cut
        return column, cut, self._grow(x[left], slope[left], bend[left], depth - 1), self._grow(x[~left], slope[~left], bend[~left], depth - 1)

    def _values(self, tree: tuple, x: np.ndarray) -> np.ndarray:
        if len(tree) == 1:
            return np.full(len(x), tree[0])
        column, cut, low, high = tree
        left = x[:, column] <= cut
        out = np.empty(len(x))
        out[left], out[~left] = self._values(low, x[left]), self._values(high, x[~left])
        return out

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row."""
        return 1 / (1 + np.exp(-(self.start + sum(self._values(t, x) for t in self.trees))))
