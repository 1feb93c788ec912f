"""Gradient-boosted trees for a yes-or-no label, flattened into node arrays, with monotonic inputs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class TreeSettings:
    """``least_weight`` is the least sum of p * (1 - p) in a leaf, ``ridge`` draws leaves to zero."""

    trees: int = 40
    depth: int = 4
    rate: float = 0.2
    bins: int = 64
    least_weight: float = 2.0
    ridge: float = 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """All nodes of all trees in four arrays; a leaf is its own child and has an infinite threshold."""

    feature: np.ndarray
    threshold: np.ndarray
    child: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    start: float

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        """The log odds that each row's label is 1: one array step per tree and level."""
        total = np.full(len(rows), self.start)
        at = np.arange(len(rows))
        for root in self.roots:
            node = np.full(len(rows), root)
            for _ in range(self.depth):
                node = self.child[node] + (rows[at, self.feature[node]] > self.threshold[node])
            total += self.value[node]
        return total

    def probability(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.log_odds(rows)))


def _best_split(g: np.ndarray, h: np.ndarray, low: float, high: float, signs: np.ndarray, s: TreeSettings):
    """(gain, feature, bin, left value, right value) from the sums per feature and bin, or None.

    Leaf values are held between ``low`` and ``high``; a feature with a sign may only raise (1) or
    lower (-1) them.
    """

    def leaf(gs, hs):
        value = np.clip(-gs / (hs + s.ridge), low, high)
        return value, -(gs * value + 0.5 * (hs + s.ridge) * value**2)

    left_g, left_h = np.cumsum(g, axis=1)[:, :-1], np.cumsum(h, axis=1)[:, :-1]
    all_g, all_h = g[0].sum(), h[0].sum()
    left, left_gain = leaf(left_g, left_h)
    right, right_gain = leaf(all_g - left_g, all_h - left_h)
    gain = left_gain + right_gain - leaf(all_g, all_h)[1]
    allowed = (left_h >= s.least_weight) & (all_h - left_h >= s.least_weight) & (signs[:, None] * (right - left) >= 0)
    gain = np.where(allowed, gain, 0)
    k = np.unravel_index(np.argmax(gain), gain.shape)
    return (*k, left[k], right[k]) if gain[k] > 1e-9 else None


def fit(rows: np.ndarray, labels: np.ndarray, signs: Sequence[int], settings: TreeSettings) -> BoostedTrees:
    """Fit trees to labels 0 and 1, of which both must occur.

    ``signs`` has one entry per column: the probability never falls (1) or never rises (-1) when that
    column alone grows; 0 leaves it free.
    """
    s, signs = settings, np.asarray(signs)
    columns = rows.shape[1]
    cuts = [np.unique(np.quantile(rows[:, c], np.linspace(0, 1, s.bins)[1:-1])) for c in range(columns)]
    binned = np.stack([np.searchsorted(cuts[c], rows[:, c], side="left") for c in range(columns)])
    start = float(np.log(labels.mean() / (1 - labels.mean())))
    total = np.full(len(rows), start)
    feature, threshold, child, value, roots = [], [], [], [], []

    def leaf(weight: float) -> int:
        feature.append(0)
        threshold.append(np.inf)
        child.append(len(child))
        value.append(weight)
        return len(child) - 1

    for _ in range(s.trees):
        p = 1 / (1 + np.exp(-total))
        g, h = p - labels, p * (1 - p)
        root = leaf(0.0)
        roots.append(root)
        level = [(root, np.arange(len(rows)), -np.inf, np.inf)]
        for _ in range(s.depth):
            deeper = []
            for node, members, low, high in level:
                sums = [
                    np.stack([np.bincount(binned[c, members], w[members], s.bins) for c in range(columns)]) for w in (g, h)
                ]
                split = _best_split(*sums, low, high, signs, s)
                if split is None:
                    continue
                c, cut, left, right = split
                first, second = leaf(s.rate * left), leaf(s.rate * right)
                feature[node], threshold[node], child[node] = c, cuts[c][cut], first
                above = binned[c, members] > cut
                middle = (left + right) / 2
                bounds = [(low, high), (low, high)]
                if signs[c]:
                    bounds = [(low, middle), (middle, high)][:: signs[c]]
                deeper += [(first, members[~above], *bounds[0]), (second, members[above], *bounds[1])]
            level = deeper
        tree = BoostedTrees(*map(np.array, (feature, threshold, child, value, [root])), s.depth, 0.0)
        total += tree.log_odds(rows)
    return BoostedTrees(*map(np.array, (feature, threshold, child, value, roots)), s.depth, start)

