"""Small gradient-boosted trees for binary labels, on numpy arrays."""

from __future__ import annotations

import numpy as np

DEPTH, TREES, RATE, BINS = 4, 60, 0.2, 32


class BoostedTrees:
    """Full trees of fixed depth: a feature and a threshold per inner node, a value per leaf."""

    def __init__(self) -> None:
        self.features = np.zeros((TREES, 2 ** DEPTH - 1), np.int64)
        self.limits = np.full((TREES, 2 ** DEPTH - 1), np.inf)
        self.leaves = np.zeros((TREES, 2 ** DEPTH))

    def fit(self, rows: np.ndarray, labels: np.ndarray) -> BoostedTrees:
        edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS)[1:-1])) for column in rows.T]
        binned = np.stack([np.searchsorted(e, column, "left") for e, column in zip(edges, rows.T)], 1)
        margin = np.zeros(len(rows))
        for tree in range(TREES):
            share = 1 / (1 + np.exp(-margin))
            slope, curve = labels - share, share * (1 - share)
            place = np.zeros(len(rows), np.int64)
            for level in range(DEPTH):
                width = 2 ** level
                best = np.full(width, 1e-6)
                cut = np.full(width, BINS)
                for f, edge in enumerate(edges):
                    cell = place * BINS + binned[:, f]
                    g = np.bincount(cell, slope, width * BINS).reshape(width, BINS).cumsum(1)
                    h = np.bincount(cell, curve, width * BINS).reshape(width, BINS).cumsum(1)
                    gain = (g ** 2 / (h + 1) + (g[:, -1:] - g) ** 2 / (h[:, -1:] - h + 1) - g[:, -1:] ** 2 / (h[:, -1:] + 1))
                    gain = gain[:, :len(edge)]
                    if not gain.shape[1]:
                        continue
                    top = gain.argmax(1)
                    for node in np.flatnonzero(gain[np.arange(width), top] > best):
                        best[node], cut[node] = gain[node, top[node]], top[node]
                        self.features[tree, width - 1 + node], self.limits[tree, width - 1 + node] = f, edge[top[node]]
                place = 2 * place + (binned[np.arange(len(rows)), self.features[tree, width - 1 + place]] > cut[place])
            g, h = (np.bincount(place, x, 2 ** DEPTH) for x in (slope, curve))
            self.leaves[tree] = RATE * g / (h + 1)
            margin += self.leaves[tree, place]
        return self

    def margins(self, rows: np.ndarray) -> np.ndarray:
        """Log-odds of label one."""
        total, at = np.zeros(len(rows)), np.arange(len(rows))
        for features, limits, leaves in zip(self.features, self.limits, self.leaves):
            node = np.zeros(len(rows), np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (rows[at, features[node]] > limits[node])
            total += leaves[node - (2 ** DEPTH - 1)]
        return total
