"""Generalised additive model with pairwise interactions, in numpy.

Training goes round the features: each gets a shallow tree on what the others leave
unexplained, and the trees of one feature add up to a lookup table over its bins.
Then the most useful pairs of features get tables of their own in the same way.
Scoring a row adds up one entry of each table.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np

BINS = 32
RATE = 0.15


@dataclass
class AdditiveModel:
    edges: list[np.ndarray] = field(default_factory=list)
    base: float = 0.0
    tables: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, x[:, i], side="right") for i, e in enumerate(self.edges)], axis=1)

    def margin(self, bins: np.ndarray) -> np.ndarray:
        total = np.full(len(bins), self.base)
        for i, table in enumerate(self.tables):
            total += table[bins[:, i]]
        for (i, j), table in self.pairs.items():
            total += table[bins[:, i], bins[:, j]]
        return total

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        return _sigmoid(self.margin(self.bins(x))) if self.edges else np.full(len(x), _sigmoid(self.base))


def _sigmoid(m: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(m, -30, 30)))


def _gain(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    return g * g / (h + 1)


def _tree(g: np.ndarray, h: np.ndarray, depth: int) -> np.ndarray:
    """Step for each bin: the best cut, then the best cut on either side."""
    left, weight = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
    if depth and len(g) > 1:
        gain = _gain(left, weight) + _gain(g.sum() - left, h.sum() - weight) - _gain(g.sum(), h.sum())
        cut = int(np.argmax(gain)) + 1
        if gain[cut - 1] > 1e-6:
            return np.concatenate([_tree(g[:cut], h[:cut], depth - 1), _tree(g[cut:], h[cut:], depth - 1)])
    return np.full(len(g), g.sum() / (h.sum() + 1))


def _quadrants(g: np.ndarray, h: np.ndarray) -> tuple[float, np.ndarray]:
    """Gain and steps of the best pair of cuts through a table."""
    sums = [np.pad(a.cumsum(0).cumsum(1), ((1, 0), (1, 0))) for a in (g, h)]
    parts = [(s[1:-1, 1:-1], s[1:-1, -1:] - s[1:-1, 1:-1], s[-1:, 1:-1] - s[1:-1, 1:-1], s[-1, -1] - s[1:-1, -1:] - s[-1:, 1:-1] + s[1:-1, 1:-1]) for s in sums]
    gain = sum(_gain(a, b) for a, b in zip(*parts))
    i, j = np.unravel_index(np.argmax(gain), gain.shape)
    out = np.empty_like(g)
    for k, (rows, columns) in enumerate([(slice(0, i + 1), slice(0, j + 1)), (slice(0, i + 1), slice(j + 1, None)), (slice(i + 1, None), slice(0, j + 1)), (slice(i + 1, None), slice(j + 1, None))]):
        out[rows, columns] = parts[0][k][i, j] / (parts[1][k][i, j] + 1)
    return float(gain[i, j]), out


def fit(x: np.ndarray, label: np.ndarray, rounds: int = 60, pairs: int = 6, pair_rounds: int = 20) -> AdditiveModel:
    """Train on features and 0/1 labels.  Without rows of both labels, scores are constant."""
    label = np.asarray(label, float)
    mean = (label.sum() + 0.5) / (len(label) + 1)
    model = AdditiveModel(base=float(np.log(mean / (1 - mean))))
    if not len(label) or label.min() == label.max():
        return model
    model.edges = [np.unique(np.quantile(c, np.linspace(0, 1, BINS + 1)[1:-1])) for c in x.T]
    model.tables = [np.zeros(BINS) for _ in model.edges]
    bins = model.bins(x)
    margin = model.margin(bins)

    def sums(place: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        p = _sigmoid(margin)
        return np.bincount(place, label - p, size), np.bincount(place, p * (1 - p), size)

    for _ in range(rounds):
        for i, table in enumerate(model.tables):
            step = RATE * _tree(*sums(bins[:, i], BINS), depth=2)
            table += step
            margin += step[bins[:, i]]
    cell = {(i, j): bins[:, i] * BINS + bins[:, j] for i, j in combinations(range(x.shape[1]), 2)}
    square = lambda key: tuple(a.reshape(BINS, BINS) for a in sums(cell[key], BINS * BINS))
    for key in sorted(cell, key=lambda k: -_quadrants(*square(k))[0])[:pairs]:
        model.pairs[key] = np.zeros((BINS, BINS))
    for _ in range(pair_rounds):
        for key, table in model.pairs.items():
            step = RATE * _quadrants(*square(key))[1]
            table += step
            margin += step.ravel()[cell[key]]
    return model
