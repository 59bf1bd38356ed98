"""Small gradient-boosted trees for two classes, fitted on a bounded sample and applied in tasks."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostedTrees:
    """Complete trees of equal depth: a feature and a limit for each inner node, a value for each leaf."""

    base: float
    features: np.ndarray
    limits: np.ndarray
    leaves: np.ndarray

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        total = np.full(len(rows), self.base)
        every, depth = np.arange(len(rows)), int(np.log2(self.leaves.shape[1]))
        for features, limits, leaves in zip(self.features, self.limits, self.leaves, strict=True):
            node = np.zeros(len(rows), dtype=np.int64)
            for _ in range(depth):
                node = 2 * node + 1 + (rows[every, features[node]] > limits[node])
            total += leaves[node - len(features)]
        return total


def fit_trees(rows: np.ndarray, wanted: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.2, bins: int = 32) -> BoostedTrees:
    """Fit trees to 0/1 labels: each adds a Newton step of the logistic loss, splitting at quantiles."""
    size = rows.shape[1]
    edges = [np.unique(np.quantile(rows[:, f], np.linspace(0, 1, bins + 1)[1:-1], method="lower")) for f in range(size)]
    codes = np.column_stack([np.searchsorted(e, rows[:, f], "left") for f, e in enumerate(edges)])
    share = np.clip(wanted.mean(), 1e-3, 1 - 1e-3)
    base = float(np.log(share / (1 - share)))
    total, inner = np.full(len(rows), base), 2**depth - 1
    made: tuple[list, list, list] = ([], [], [])
    for _ in range(trees):
        chance = 1 / (1 + np.exp(-total))
        slope, bend = wanted - chance, chance * (1 - chance)
        features, limits = np.zeros(inner, np.int64), np.full(inner, np.inf)
        node = np.zeros(len(rows), np.int64)
        for level in range(depth):
            first = 2**level - 1
            place = (node - first) * (bins + 1)
            best = np.full(2**level, 1e-6)
            for f in range(size):
                shape = (2**level, bins + 1)
                g = np.bincount(place + codes[:, f], slope, shape[0] * shape[1]).reshape(shape).cumsum(axis=1)
                h = np.bincount(place + codes[:, f], bend, shape[0] * shape[1]).reshape(shape).cumsum(axis=1)
                gain = g**2 / (h + 1) + (g[:, -1:] - g) ** 2 / (h[:, -1:] - h + 1) - g[:, -1:] ** 2 / (h[:, -1:] + 1)
                gain = gain[:, : len(edges[f])]
                if gain.shape[1]:
                    at, top = gain.argmax(axis=1), gain.max(axis=1)
                    better = top > best
                    best[better] = top[better]
                    features[first : 2 * first + 1][better] = f
                    limits[first : 2 * first + 1][better] = edges[f][at[better]]
            node = 2 * node + 1 + (rows[np.arange(len(rows)), features[node]] > limits[node])
        leaf = node - inner
        values = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, bend, inner + 1) + 1)
        total += values[leaf]
        for kept, new in zip(made, (features, limits, values), strict=True):
            kept.append(new)
    return BoostedTrees(base, *map(np.array, made))
