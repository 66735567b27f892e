"""Small gradient-boosted trees for a few numeric features, fitted on a bounded sample."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

TREES = 24
RATE = 0.4
CUTS = 12
MIN_ROWS = 5


def _best_cut(x: np.ndarray, g: np.ndarray, h: np.ndarray) -> tuple[float, int, float]:
    """Gain, feature and value of the best split ``x[:, feature] <= value``."""
    score = lambda a, b: a * a / (b + 1.0)
    best = (1e-6, -1, 0.0)
    for k in range(x.shape[1]):
        for value in np.unique(np.quantile(x[:, k], np.linspace(0, 1, CUTS + 1)[:-1], method="lower")):
            low = x[:, k] <= value
            if MIN_ROWS <= low.sum() <= len(x) - MIN_ROWS:
                gain = score(g[low].sum(), h[low].sum()) + score(g[~low].sum(), h[~low].sum()) - score(g.sum(), h.sum())
                best = max(best, (gain, k, float(value)))
    return best


@dataclass
class BoostedTrees:
    """A sum of trees with up to four leaves; ``threshold`` is the probability from which a row is selected."""

    base: float = -20.0
    trees: list[tuple] = field(default_factory=list)
    threshold: float = 1.0

    def probability(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.base)
        for tree in self.trees:
            total += self._leaf(tree, x)
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))

    def _leaf(self, tree: tuple, x: np.ndarray) -> np.ndarray:
        if len(tree) == 1:
            return np.full(len(x), tree[0])
        feature, value, low, high = tree
        return np.where(x[:, feature] <= value, self._leaf(low, x), self._leaf(high, x))

    def _grow(self, x: np.ndarray, g: np.ndarray, h: np.ndarray, depth: int) -> tuple:
        _, feature, value = _best_cut(x, g, h) if depth and len(x) else (0, -1, 0)
        if feature < 0:
            return (float(-RATE * g.sum() / (h.sum() + 1.0)),)
        low = x[:, feature] <= value
        return feature, value, self._grow(x[low], g[low], h[low], depth - 1), self._grow(x[~low], g[~low], h[~low], depth - 1)

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, precision: float) -> BoostedTrees:
        """Fit on three quarters of the rows; on the rest, choose the lowest threshold that reaches ``precision``."""
        part = np.random.default_rng(0).permutation(len(x))
        rest, own = part[: len(x) // 4], part[len(x) // 4 :]
        if not y[own].any() or y[own].all() or not y[rest].any():
            return cls()
        model = cls(base=float(np.log(y[own].mean() / (1 - y[own].mean()))))
        for _ in range(TREES):
            p = model.probability(x[own])
            model.trees.append(model._grow(x[own], p - y[own], p * (1 - p), 2))
        p = model.probability(x[rest])
        order = np.argsort(-p, kind="stable")
        right = np.cumsum(y[rest][order]) / np.arange(1, len(rest) + 1)
        last_of_score = np.append(p[order][1:] != p[order][:-1], True)
        good = np.flatnonzero((right >= precision) & last_of_score)
        model.threshold = max(0.5, float(p[order][good[-1]])) if len(good) else 1.1
        return model
