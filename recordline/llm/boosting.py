"""Small gradient-boosted trees for binary decisions, with calibrated probabilities."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Trees:
    """Complete trees of equal depth as arrays [tree, node]; ``scale`` and ``shift`` calibrate the sum."""

    features: np.ndarray
    limits: np.ndarray
    leaves: np.ndarray
    scale: float = 1.0
    shift: float = 0.0

    def margin(self, rows: np.ndarray) -> np.ndarray:
        total = np.zeros(len(rows))
        every = np.arange(len(rows))
        for features, limits, leaves in zip(self.features, self.limits, self.leaves, strict=True):
            node = np.zeros(len(rows), np.int64)
            while node.size and node[0] < len(features):
                node = 2 * node + 1 + (rows[every, features[node]] > limits[node])
            total += leaves[node - len(features)]
        return total

    def probability(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.scale * self.margin(rows) + self.shift)))


def _split(rows: np.ndarray, gradient: np.ndarray, weight: np.ndarray) -> tuple[int, float]:
    """The (feature, limit) that lowers the loss most; limits are midpoints between distinct values."""
    best, choice = 1e-6, (0, np.inf)
    for feature in range(rows.shape[1]):
        order = np.argsort(rows[:, feature], kind="stable")
        values = rows[order, feature]
        borders = np.flatnonzero(values[1:] > values[:-1])
        if borders.size:
            g, w = np.cumsum(gradient[order]), np.cumsum(weight[order])
            left, right = (g[borders], w[borders] + 1), (g[-1] - g[borders], w[-1] - w[borders] + 1)
            gain = left[0] ** 2 / left[1] + right[0] ** 2 / right[1] - g[-1] ** 2 / (w[-1] + 1)
            if (top := int(np.argmax(gain))) >= 0 and gain[top] > best:
                best = gain[top]
                choice = (feature, (values[borders[top]] + values[borders[top] + 1]) / 2)
    return choice


def fit_trees(rows: np.ndarray, labels: np.ndarray, trees: int = 40, depth: int = 3, rate: float = 0.3) -> Trees:
    """Newton boosting on the logistic loss; every fourth row is kept apart to calibrate the result."""
    apart = np.arange(len(rows)) % 4 == 3
    x, y = rows[~apart], labels[~apart].astype(float)
    inner, margin, grown = 2**depth - 1, np.zeros(len(x)), []
    for _ in range(trees):
        chance = 1 / (1 + np.exp(-margin))
        gradient, weight = y - chance, chance * (1 - chance)
        features, limits = np.zeros(inner, np.int64), np.full(inner, np.inf)
        node = np.zeros(len(x), np.int64)
        for k in range(inner):
            if (at := np.flatnonzero(node == k)).size > 1:
                features[k], limits[k] = _split(x[at], gradient[at], weight[at])
            node[at] = 2 * k + 1 + (x[at, features[k]] > limits[k])
        leaf = node - inner
        sums = np.bincount(leaf, gradient, inner + 1), np.bincount(leaf, weight, inner + 1)
        leaves = rate * sums[0] / (sums[1] + 1)
        margin += leaves[leaf]
        grown.append((features, limits, leaves))
    model = Trees(*(np.array(part) for part in zip(*grown, strict=True)))
    return Trees(model.features, model.limits, model.leaves, *_calibrated(model.margin(rows[apart]), labels[apart]))


def _calibrated(margin: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Logistic scale and shift by Newton steps; smoothed targets keep separable data finite."""
    hits = labels.sum()
    target = np.where(labels > 0, (hits + 1) / (hits + 2), 1 / (len(labels) - hits + 2))
    x, weights = np.column_stack([margin, np.ones(len(margin))]), np.array([1.0, 0.0])
    for _ in range(20):
        chance = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        curve = x.T @ (x * (chance * (1 - chance))[:, None]) + 1e-6 * np.eye(2)
        weights = weights + np.linalg.solve(curve, x.T @ (target - chance))
    return float(weights[0]), float(weights[1])
