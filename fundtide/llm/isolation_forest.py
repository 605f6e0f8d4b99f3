"""Isolation forest (Liu, Ting and Zhou, 2008): anomalies take fewer random splits to isolate."""

from __future__ import annotations

import math

import numpy as np


def _average_path_length(rows: int) -> float:
    """Return the expected path length to isolate one row in a sample of size `rows`."""
    if rows <= 2:
        return max(0.0, rows - 1.0)
    return 2 * (math.log(rows - 1) + np.euler_gamma) - 2 * (rows - 1) / rows


class IsolationForest:
    """An ensemble of fixed-depth trees, stored as arrays where node i has children 2i and 2i + 1.

    A node that does not split has an infinite threshold (`cut`), so all rows go to its left child.

    Split features are sampled with probability proportional to their range (Guha et al., "Robust
    Random Cut Forest", 2016), so features must be on the same scale. Without this weighting, a
    rare but tiny deviation, such as one repeated line, would score as high as a page of symbols.
    """

    def __init__(self, rows: np.ndarray, trees: int, tree_rows: int, seed: int = 0):
        """Fit each tree on `tree_rows` rows sampled from `rows`, which has a column per feature."""
        rng = np.random.default_rng(seed)
        self.tree_rows = min(tree_rows, len(rows))
        self.depth = math.ceil(math.log2(max(2, self.tree_rows)))
        self.feature = np.zeros((trees, 2**self.depth), np.intp)
        self.cut = np.full((trees, 2**self.depth), np.inf)
        self.path = np.zeros((trees, 2 ** (self.depth + 1)))
        for tree in range(trees):
            sample_indices = rng.choice(len(rows), self.tree_rows, replace=False)
            self._grow(tree, 1, rows[sample_indices], rng)

    def _grow(
        self, tree: int, node: int, rows: np.ndarray, rng: np.random.Generator
    ) -> None:
        level = node.bit_length() - 1
        if level == self.depth or (rows == rows[:1]).all():
            self.path[tree, node << (self.depth - level)] = (
                level + _average_path_length(len(rows))
            )
            return
        ranges = np.ptp(rows, axis=0)
        feature = self.feature[tree, node] = rng.choice(
            len(ranges), p=ranges / ranges.sum()
        )
        values = rows[:, feature]
        threshold = self.cut[tree, node] = rng.uniform(values.min(), values.max())
        self._grow(tree, 2 * node, rows[values <= threshold], rng)
        self._grow(tree, 2 * node + 1, rows[values > threshold], rng)

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Return anomaly scores from 0 to 1: about 0.5 or less for inliers, near 1 for outliers."""
        row_indices = np.arange(len(rows))
        total_length = np.zeros(len(rows))
        for features, thresholds, path_lengths in zip(
            self.feature, self.cut, self.path
        ):
            node = np.ones(len(rows), np.intp)
            for _ in range(self.depth):
                node = 2 * node + (rows[row_indices, features[node]] > thresholds[node])
            total_length += path_lengths[node]
        expected_length = _average_path_length(self.tree_rows)
        return (
            2 ** (-total_length / len(self.path) / expected_length)
            if expected_length
            else np.full(len(rows), 0.5)
        )
