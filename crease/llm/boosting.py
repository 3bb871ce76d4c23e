"""Gradient-boosted trees in numpy with monotonic constraints, kept as flat node arrays.

Trees are complete binary trees of one depth: the children of node i are
2i + 1 and 2i + 2, so that scoring is ``depth`` vectorised steps for all rows
and all trees together.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 32


@dataclass
class Forest:
    """``feature`` and ``threshold`` of each tree's inner nodes, and ``value`` of its leaves; ``base`` is added."""

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features; a value above the threshold goes right."""
        trees, inner = self.feature.shape
        at = np.zeros((len(rows), trees), dtype=np.int64)
        tree, row = np.arange(trees), np.arange(len(rows))[:, None]
        while inner:
            at = 2 * at + 1 + (rows[row, self.feature[tree, at]] > self.threshold[tree, at])
            inner //= 2
        total = self.base + self.value[tree, at - self.feature.shape[1]].sum(axis=1)
        return 1 / (1 + np.exp(-total))


def fit(rows: np.ndarray, labels: np.ndarray, directions: tuple[int, ...], trees: int = 60, depth: int = 3,
        rate: float = 0.2, penalty: float = 1.0) -> Forest:
    """Fit to labels 0 and 1 by logistic loss.

    ``directions`` has for each feature +1 (the score may only rise with it),
    -1 (only fall) or 0 (free).  A constrained split also bounds all values
    below it by the middle of its two sides, so the whole model is monotonic.
    """
    inner, columns = 2 ** depth - 1, rows.shape[1]
    edges = [np.unique(np.quantile(rows[:, f], np.linspace(0, 1, BINS + 1)[1:-1])) if len(rows) else np.zeros(1)
             for f in range(columns)]
    bins = np.stack([np.searchsorted(edges[f], rows[:, f]) for f in range(columns)], axis=1)
    share = (labels.sum() + 1) / (len(labels) + 2)
    forest = Forest(float(np.log(share / (1 - share))), np.zeros((trees, inner), dtype=np.int64),
                    np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)))
    total = np.full(len(rows), forest.base)

    def grow(tree: int, node: int, own: np.ndarray, low: float, high: float) -> None:
        g, h = slope[own], bend[own]
        here = float(np.clip(-g.sum() / (h.sum() + penalty), low, high))
        if node >= inner:
            forest.value[tree, node - inner] = rate * here
            total[own] += rate * here
            return
        best = (1e-6, 0, -1, 0.0, 0.0)
        for f in range(columns):
            left_g = np.cumsum(np.bincount(bins[own, f], g, len(edges[f]) + 1))[:-1]
            left_h = np.cumsum(np.bincount(bins[own, f], h, len(edges[f]) + 1))[:-1]
            left = np.clip(-left_g / (left_h + penalty), low, high)
            right = np.clip(-(g.sum() - left_g) / (h.sum() - left_h + penalty), low, high)
            loss = lambda a, b, v: a * v + 0.5 * (b + penalty) * v * v
            gain = loss(g.sum(), h.sum(), here) - loss(left_g, left_h, left) \
                - loss(g.sum() - left_g, h.sum() - left_h, right)
            gain[(left_h < 1) | (h.sum() - left_h < 1) | (directions[f] * (right - left) < 0)] = 0
            if len(gain) and gain.max() > best[0]:
                k = int(gain.argmax())
                best = (float(gain[k]), f, k, float(left[k]), float(right[k]))
        _, f, k, left, right = best
        right_side = np.zeros(len(own), dtype=bool)
        bounds = (low, high), (low, high)
        if k >= 0:
            forest.feature[tree, node], forest.threshold[tree, node] = f, edges[f][k]
            right_side = bins[own, f] > k
            middle = (left + right) / 2
            if directions[f]:
                bounds = ((low, middle), (middle, high))[::directions[f]]
        grow(tree, 2 * node + 1, own[~right_side], *bounds[0])
        grow(tree, 2 * node + 2, own[right_side], *bounds[1])

    for tree in range(trees):
        chance = 1 / (1 + np.exp(-total))
        slope, bend = chance - labels, chance * (1 - chance)
        grow(tree, 0, np.arange(len(rows)), -4.0, 4.0)
    return forest
