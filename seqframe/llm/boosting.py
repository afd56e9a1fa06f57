"""Boosted decision trees for a few thousand rows, trained where they lie."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Trees:
    """Trees of one depth.  Node i's children are 2 i + 1 and 2 i + 2; a row goes
    to the second if its feature exceeds the threshold."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    start: float

    def chance(self, rows: np.ndarray) -> np.ndarray:
        odds = np.full(len(rows), self.start)
        here = np.arange(len(rows))
        inner = self.feature.shape[1]
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(rows), dtype=np.int64)
            while len(node) and node[0] < inner:  # all rows are equally deep
                node = 2 * node + 1 + (rows[here, feature[node]] > threshold[node])
            odds += leaf[node - inner]
        return 1 / (1 + np.exp(-odds))


def boost(rows: np.ndarray, labels: np.ndarray, trees: int = 60, depth: int = 3, rate: float = 0.2) -> Trees:
    """Fit trees to the log loss, each by Newton steps on the ones before.

    rows: small whole numbers.  Every value of a feature is tried as a threshold.
    """
    share = np.clip(labels.mean(), 0.01, 0.99)
    start = float(np.log(share / (1 - share)))
    odds = np.full(len(rows), start)
    values = [np.unique(column, return_inverse=True) for column in rows.T]
    inner = 2**depth - 1
    feature, threshold, leaf = np.zeros((trees, inner), int), np.zeros((trees, inner)), np.zeros((trees, inner + 1))
    for t in range(trees):
        chance = 1 / (1 + np.exp(-odds))
        slope, bend = labels - chance, chance * (1 - chance)
        node = np.zeros(len(rows), dtype=np.int64)
        for i in range(inner):
            inside = np.flatnonzero(node == i)
            feature[t, i], threshold[t, i] = _split(values, slope, bend, inside)
            node[inside] = 2 * i + 1 + (rows[inside, feature[t, i]] > threshold[t, i])
        end = node - inner
        leaf[t] = rate * np.bincount(end, slope, inner + 1) / (np.bincount(end, bend, inner + 1) + 1)
        odds += leaf[t][end]
    return Trees(feature, threshold, leaf, start)


def _split(values, slope, bend, inside) -> tuple[int, float]:
    """The feature and threshold that part the rows `inside` best; nothing moves if none helps."""
    best, found = 1e-6, (0, np.inf)
    slope, bend = slope[inside], bend[inside]
    total, weight = slope.sum(), bend.sum()
    for k, (known, code) in enumerate(values):
        own = code[inside]
        left = np.cumsum(np.bincount(own, slope, len(known)))[:-1]
        size = np.cumsum(np.bincount(own, bend, len(known)))[:-1]
        gain = left**2 / (size + 1) + (total - left) ** 2 / (weight - size + 1) - total**2 / (weight + 1)
        if len(gain) and gain.max() > best:
            best, found = gain.max(), (k, float(known[gain.argmax()]))
    return found
