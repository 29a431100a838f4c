"""A generalised additive model with pairwise interactions.

Every feature is cut into bins and gets a lookup table of log-odds.  Boosting
goes round the features: each turn fits a tree of at most four leaves to what
the others leave unexplained and adds a fraction of it to that feature's
table.  The pairs of features with the strongest joint effect then get
two-dimensional tables in the same way.  A score is the sum of one table cell
per feature and pair, so scoring only looks up and adds.
"""

from __future__ import annotations

from itertools import combinations
from typing import NamedTuple

import numpy as np


class Boosting(NamedTuple):
    rounds: int = 150
    pair_rounds: int = 50
    rate: float = 0.15
    bins: int = 32
    pairs: int = 5
    smoothing: float = 1.0  # added to each leaf's weight


class AdditiveModel(NamedTuple):
    intercept: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pairs: list[tuple[int, int]]
    pair_tables: list[np.ndarray]

    def bin(self, features: np.ndarray) -> list[np.ndarray]:
        return [np.searchsorted(e, features[:, k], "right") for k, e in enumerate(self.edges)]

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        binned = self.bin(features)
        total = np.full(len(features), self.intercept)
        for table, at in zip(self.tables, binned):
            total += table[at]
        for (i, j), table in zip(self.pairs, self.pair_tables):
            total += table[binned[i], binned[j]]
        return total

    def probability(self, features: np.ndarray) -> np.ndarray:
        return _logistic(self.log_odds(features))


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _cut_gain(g: np.ndarray, h: np.ndarray, smoothing: float) -> np.ndarray:
    """Gain of a cut behind each bin but the last, along the last axis."""
    left_g, left_h = np.cumsum(g, -1), np.cumsum(h, -1)
    all_g, all_h = left_g[..., -1:], left_h[..., -1:]
    gain = left_g**2 / (left_h + smoothing) + (all_g - left_g) ** 2 / (all_h - left_h + smoothing)
    return gain[..., :-1]


def _tree(g: np.ndarray, h: np.ndarray, smoothing: float) -> np.ndarray:
    """Value of each bin under a tree of depth two."""
    value = np.zeros(len(g))
    parts = [(0, len(g))]
    for _ in range(2):
        finer = []
        for a, b in parts:
            cut = a + 1 + int(np.argmax(_cut_gain(g[a:b], h[a:b], smoothing))) if b - a > 1 else b
            finer += [(a, cut), (cut, b)] if cut < b else [(a, b)]
        parts = finer
    for a, b in parts:
        value[a:b] = g[a:b].sum() / (h[a:b].sum() + smoothing)
    return value


def _pair_tree(g: np.ndarray, h: np.ndarray, smoothing: float) -> tuple[np.ndarray, float]:
    """Cell values and gain of the best tree that cuts the first axis, then each side along the second."""
    best, gain = np.zeros_like(g), -np.inf
    if min(g.shape) < 2:
        return best, gain
    above_g, above_h = np.cumsum(g, 0)[:-1], np.cumsum(h, 0)[:-1]
    sides = [(above_g, above_h), (g.sum(0) - above_g, h.sum(0) - above_h)]
    gains = [_cut_gain(*s, smoothing) for s in sides]
    row = int(np.argmax(gains[0].max(1) + gains[1].max(1)))
    for side, rows in zip((0, 1), (slice(None, row + 1), slice(row + 1, None))):
        column = int(np.argmax(gains[side][row])) + 1
        for columns in (slice(None, column), slice(column, None)):
            best[rows, columns] = g[rows, columns].sum() / (h[rows, columns].sum() + smoothing)
    return best, float(gains[0][row].max() + gains[1][row].max())


def fit(features: np.ndarray, labels: np.ndarray, how: Boosting = Boosting()) -> AdditiveModel:
    """Learn the log-odds of label 1.  With one label only, or no rows, every score is near that label or one half."""
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    intercept = float(np.log(share / (1 - share)))
    width = features.shape[1]
    steps = np.linspace(0, 1, how.bins + 1)[1:-1]
    edges = [np.unique(np.quantile(features[:, k], steps)) if len(features) else np.empty(0) for k in range(width)]
    model = AdditiveModel(intercept, edges, [np.zeros(len(e) + 1) for e in edges], [], [])
    if len(np.unique(labels)) < 2:
        return model
    binned = model.bin(features)
    total = np.full(len(labels), intercept)

    def unexplained() -> tuple[np.ndarray, np.ndarray]:
        p = _logistic(total)
        return labels - p, p * (1 - p)

    for _ in range(how.rounds):
        for table, at in zip(model.tables, binned):
            g, h = unexplained()
            step = how.rate * _tree(np.bincount(at, g, len(table)), np.bincount(at, h, len(table)), how.smoothing)
            table += step
            total += step[at]

    def joint(i: int, j: int) -> tuple[np.ndarray, np.ndarray]:
        shape = len(model.tables[i]), len(model.tables[j])
        cell = binned[i] * shape[1] + binned[j]
        return tuple(np.bincount(cell, x, shape[0] * shape[1]).reshape(shape) for x in unexplained())

    def grow(i: int, j: int) -> tuple[np.ndarray, float]:
        g, h = joint(i, j)
        down, across = _pair_tree(g, h, how.smoothing), _pair_tree(g.T, h.T, how.smoothing)
        return down if down[1] >= across[1] else (across[0].T, across[1])

    strongest = sorted(combinations(range(width), 2), key=lambda p: -grow(*p)[1])[: how.pairs]
    model.pairs.extend(strongest)
    model.pair_tables.extend(np.zeros((len(model.tables[i]), len(model.tables[j]))) for i, j in strongest)
    for _ in range(how.pair_rounds):
        for (i, j), table in zip(model.pairs, model.pair_tables):
            step = how.rate * grow(i, j)[0]
            table += step
            total += step[binned[i], binned[j]]
    return model
