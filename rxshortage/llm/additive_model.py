"""Generalised additive model with pairwise interactions, for two classes.

Features are cut into bins. Boosting visits the features in turn, each time fitting a
shallow tree on one feature's bins and adding its steps to that feature's lookup table;
the strongest pairs of features then get two-dimensional tables the same way. A score is
the sum of one table entry per feature and pair.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np

_SHRINK = 1.0  # added to the curvature of a leaf, so that few rows move it little


def _split(g: np.ndarray, h: np.ndarray) -> tuple[int, float]:
    """Best cut of neighbouring bins from their gradient and curvature sums: (cut, gain)."""
    left_g, left_h = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
    all_g, all_h = g.sum(), h.sum()
    gain = (left_g ** 2 / (left_h + _SHRINK) + (all_g - left_g) ** 2 / (all_h - left_h + _SHRINK)
            - all_g ** 2 / (all_h + _SHRINK))
    return (int(gain.argmax()) + 1, float(gain.max())) if len(gain) else (0, 0.0)


def _steps(g: np.ndarray, h: np.ndarray, depth: int = 2) -> np.ndarray:
    """Values per bin of a shallow tree over one feature's bins."""
    cut, gain = _split(g, h) if depth and len(g) > 1 else (0, 0.0)
    if gain <= 1e-12:
        return np.full(len(g), g.sum() / (h.sum() + _SHRINK))
    return np.concatenate([_steps(g[:cut], h[:cut], depth - 1), _steps(g[cut:], h[cut:], depth - 1)])


def _pair_steps(g: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, float]:
    """Values per cell of the best tree that cuts one feature and then each side by the
    other, and how much it explains."""
    best = None
    for turned in (False, True):
        a, b = (g.T, h.T) if turned else (g, h)
        fit_ = lambda u, v: u ** 2 / (v + _SHRINK)
        above = np.cumsum(a, axis=0), np.cumsum(b, axis=0)  # rows up to each cut
        below = above[0][-1] - above[0], above[1][-1] - above[1]
        worth = 0
        for u, v in (above, below):
            left, weight = np.cumsum(u, axis=1), np.cumsum(v, axis=1)
            worth = worth + (fit_(left, weight) + fit_(left[:, -1:] - left, weight[:, -1:] - weight)).max(axis=1)
        cut = int(worth.argmax()) + 1
        if best is None or worth[cut - 1] > best[1]:
            sides = [np.tile(_steps(a[rows].sum(axis=0), b[rows].sum(axis=0), 1), (len(a[rows]), 1))
                     for rows in (slice(0, cut), slice(cut, len(a)))]
            best = (np.concatenate(sides), float(worth[cut - 1]), turned)
    return (best[0].T if best[2] else best[0]), best[1]


@dataclass
class AdditiveModel:
    """Lookup tables of single features (``tables``) and of pairs (``pair_tables``)."""

    base: float = 0.0
    edges: list = field(default_factory=list)
    tables: list = field(default_factory=list)
    pair_tables: dict = field(default_factory=dict)

    def bins(self, features: np.ndarray) -> list[np.ndarray]:
        return [np.searchsorted(e, features[:, j], side="right") for j, e in enumerate(self.edges)]

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Probability of class 1 for every row of ``features``."""
        total, bins = np.full(len(features), self.base), self.bins(features)
        for table, b in zip(self.tables, bins):
            total += table[b]
        for (i, j), table in self.pair_tables.items():
            total += table[bins[i], bins[j]]
        return 1 / (1 + np.exp(-total))


def fit(features: np.ndarray, labels: np.ndarray, bins: int = 32, rounds: int = 60, rate: float = 0.2,
        pairs: int = 6, pair_rounds: int = 30) -> AdditiveModel:
    """Fits the model; without rows of both classes it gives their smoothed share to every text."""
    y = labels.astype(float)
    share = (y.sum() + 0.5) / (len(y) + 1)
    model = AdditiveModel(base=float(np.log(share / (1 - share))))
    if not 0 < y.sum() < len(y):
        return model
    quantiles = np.linspace(0, 1, bins + 1)[1:-1]
    model.edges = [np.unique(np.quantile(f, quantiles, method="higher")) for f in features.T]
    model.tables = [np.zeros(len(e) + 1) for e in model.edges]
    rows, total = model.bins(features), np.full(len(y), model.base)

    def slopes():
        p = 1 / (1 + np.exp(-total))
        return y - p, p * (1 - p)
    for _ in range(rounds):
        for table, b in zip(model.tables, rows):
            g, h = (np.bincount(b, v, len(table)) for v in slopes())
            step = rate * _steps(g, h)
            table += step
            total += step[b]

    def pair_sums(i, j):
        shape = len(model.tables[i]), len(model.tables[j])
        cell = rows[i] * shape[1] + rows[j]
        return [np.bincount(cell, v, shape[0] * shape[1]).reshape(shape) for v in slopes()]
    gains = {ij: _pair_steps(*pair_sums(*ij))[1] for ij in combinations(range(len(rows)), 2)}
    chosen = sorted(gains, key=gains.get, reverse=True)[:pairs]
    model.pair_tables = {(i, j): np.zeros((len(model.tables[i]), len(model.tables[j]))) for i, j in chosen}
    for _ in range(pair_rounds):
        for (i, j), table in model.pair_tables.items():
            step = rate * _pair_steps(*pair_sums(i, j))[0]
            table += step
            total += step[rows[i], rows[j]]
    return model
