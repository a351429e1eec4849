"""Generalised additive model with pairwise interactions, boosted feature by feature.

Each feature has a look-up table over its bins, and so has each chosen pair of features.  Training goes
round the features again and again; each visit fits a shallow tree to the current errors and adds its
leaves to that feature's table.  A score is the sum of the looked-up values, through the logistic curve.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np

BINS = 64
PAIR_BINS = 12
PAIRS = 6
ROUNDS = 120
RATE = 0.15
LEAVES = 4
LEAST_ROWS = 8
# Added to a leaf's weight, so that leaves of few rows stay near zero.
PRIOR = 1.0


@dataclass
class AdditiveModel:
    intercept: float
    edges: list[np.ndarray]
    tables: np.ndarray
    pair_edges: list[np.ndarray]
    pairs: list[tuple[int, int]]
    pair_tables: np.ndarray

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row."""
        margin = np.full(len(features), self.intercept)
        for table, edges, values in zip(self.tables, self.edges, features.T):
            margin += table[np.searchsorted(edges, values, side="right")]
        if self.pairs:
            coarse = _binned(features, self.pair_edges)
            for (a, b), table in zip(self.pairs, self.pair_tables):
                margin += table[coarse[a], coarse[b]]
        return 1 / (1 + np.exp(-margin))


def _edges(values: np.ndarray, bins: int) -> np.ndarray:
    return np.unique(np.quantile(values, np.linspace(0, 1, bins + 1)[1:-1])) if len(values) else np.empty(0)


def _binned(features: np.ndarray, edges: list[np.ndarray]) -> list[np.ndarray]:
    return [np.searchsorted(e, v, side="right") for e, v in zip(edges, features.T)]


def _gain(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    return g * g / (h + PRIOR)


def _tree(g: np.ndarray, h: np.ndarray, n: np.ndarray, leaves: int) -> np.ndarray:
    """Leaf values over bins, from sums of errors, weights and rows: the best split first."""
    cuts = [0, len(g)]
    sums = [np.concatenate([[0], np.cumsum(x)]) for x in (g, h, n)]
    while len(cuts) <= leaves:
        best, at = 1e-9, None
        for lo, hi in zip(cuts, cuts[1:]):
            left = [s[lo + 1 : hi] - s[lo] for s in sums]
            right = [s[hi] - s[lo + 1 : hi] for s in sums]
            if not len(left[0]):
                continue
            whole = _gain(sums[0][hi] - sums[0][lo], sums[1][hi] - sums[1][lo])
            gain = np.where(np.minimum(left[2], right[2]) >= LEAST_ROWS, _gain(left[0], left[1]) + _gain(right[0], right[1]) - whole, 0)
            if gain.max() > best:
                best, at = gain.max(), lo + 1 + int(gain.argmax())
        if at is None:
            break
        cuts = sorted([*cuts, at])
    out = np.zeros(len(g))
    for lo, hi in zip(cuts, cuts[1:]):
        out[lo:hi] = (sums[0][hi] - sums[0][lo]) / (sums[1][hi] - sums[1][lo] + PRIOR)
    return out


def _pair_tree(g: np.ndarray, h: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, float]:
    """Four leaves over two features' bins: one split of the first, then one of the second on each side."""
    best, out = 0.0, np.zeros(g.shape)
    for cut in range(1, g.shape[0]):
        sides = [(slice(0, cut), [x[:cut].sum(axis=0) for x in (g, h, n)]), (slice(cut, None), [x[cut:].sum(axis=0) for x in (g, h, n)])]
        leaves = [_tree(*side, 2) for _, side in sides]
        gain = sum(float((2 * leaf * s[0] - leaf * leaf * (s[1] + PRIOR / len(leaf))).sum()) for leaf, (_, s) in zip(leaves, sides))
        if gain > best:
            best, out = gain, np.zeros(g.shape)
            for leaf, (rows, _) in zip(leaves, sides):
                out[rows] = leaf
    return out, best


def fit(features: np.ndarray, labels: np.ndarray, rounds: int = ROUNDS, pairs: int = PAIRS) -> AdditiveModel:
    """A model of ``labels`` (0 or 1).  Without rows of both classes it scores their smoothed share."""
    width = features.shape[1]
    share = (labels.sum() + 1) / (len(labels) + 2)
    edges, coarse_edges = ([_edges(v, b) for v in features.T] for b in (BINS, PAIR_BINS))
    tables, margin = np.zeros((width, BINS + 1)), np.full(len(labels), np.log(share / (1 - share)))
    model = AdditiveModel(float(np.log(share / (1 - share))), edges, tables, coarse_edges, [], np.zeros((0, PAIR_BINS + 1, PAIR_BINS + 1)))
    if len(np.unique(labels)) < 2:
        return model
    bins, coarse = _binned(features, edges), _binned(features, coarse_edges)

    def errors() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-margin))
        return labels - p, p * (1 - p)

    def sums(place: np.ndarray, size: int) -> list[np.ndarray]:
        g, h = errors()
        return [np.bincount(place, x, size) for x in (g, h, np.ones(len(g)))]

    for _ in range(rounds):
        for f in range(width):
            step = RATE * _tree(*sums(bins[f], BINS + 1), LEAVES)
            tables[f] += step
            margin += step[bins[f]]

    side = PAIR_BINS + 1
    places = {(a, b): coarse[a] * side + coarse[b] for a, b in combinations(range(width), 2)}
    gains = {pair: _pair_tree(*(x.reshape(side, side) for x in sums(place, side * side)))[1] for pair, place in places.items()}
    model.pairs = sorted(gains, key=gains.get, reverse=True)[:pairs]
    model.pair_tables = np.zeros((len(model.pairs), side, side))
    for _ in range(rounds // 4):
        for table, pair in zip(model.pair_tables, model.pairs):
            step = RATE * _pair_tree(*(x.reshape(side, side) for x in sums(places[pair], side * side)))[0]
            table += step
            margin += step.ravel()[places[pair]]
    return model
