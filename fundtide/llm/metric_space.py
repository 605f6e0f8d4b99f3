"""Pivot selection, Voronoi partitioning and similarity search by Jaccard distance within one task.

Each set is represented as a sorted, non-empty array of distinct hashes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

NUM_PIVOTS = 8
# A split is only worthwhile if at most this fraction of the work remains.
MIN_PROGRESS_RATIO = 0.8
# Tolerance that keeps distance bounds conservative under floating-point rounding.
DISTANCE_EPSILON = 1e-9

# Sets farther than this from every pivot go to an outer cell, where the pivots are uninformative.
_CELL_RADIUS = 0.5
_LEAF_PAIRS = 1024
_BLOCK_SETS = 256
_BLOCK_COLUMNS = 8192


class SetBlock:
    """A block of sets, indexed by shingle."""

    def __init__(self, sets: Sequence[np.ndarray]):
        self.sizes = np.array([len(shingle_set) for shingle_set in sets])
        self.shingles, self._column = np.unique(
            np.concatenate(sets), return_inverse=True
        )
        self._row = np.repeat(np.arange(len(sets)), self.sizes)

    def _incidence(self, columns: np.ndarray) -> np.ndarray:
        column_map = np.full(len(self.shingles), len(columns))
        column_map[columns] = np.arange(len(columns))
        matrix = np.zeros((len(self.sizes), len(columns) + 1), np.float32)
        matrix[self._row, column_map[self._column]] = 1
        return matrix[:, :-1]

    def compare(self, other: SetBlock) -> tuple[np.ndarray, np.ndarray]:
        """Return the pairwise intersection and union sizes between this block and `other`."""
        _, self_columns, other_columns = np.intersect1d(
            self.shingles, other.shingles, assume_unique=True, return_indices=True
        )
        intersection = np.zeros((len(self.sizes), len(other.sizes)), np.int64)
        for start in range(0, len(self_columns), _BLOCK_COLUMNS):
            chunk = slice(start, start + _BLOCK_COLUMNS)
            product = (
                self._incidence(self_columns[chunk])
                @ other._incidence(other_columns[chunk]).T
            )
            intersection += product.astype(np.int64)
        return intersection, self.sizes[:, None] + other.sizes - intersection


def _split_into_chunks(items: Sequence) -> list[Sequence]:
    return [
        items[start : start + _BLOCK_SETS]
        for start in range(0, len(items), _BLOCK_SETS)
    ]


def jaccard_distances(
    sets: Sequence[np.ndarray], pivots: Sequence[np.ndarray]
) -> np.ndarray:
    """Return the Jaccard distance from each set to each of a small number of pivots."""
    pivot_block = SetBlock(pivots)
    comparisons = (
        SetBlock(chunk).compare(pivot_block) for chunk in _split_into_chunks(sets)
    )
    return np.concatenate(
        [1 - intersection / union for intersection, union in comparisons]
    )


def choose_pivots(candidates: Sequence[np.ndarray], radius: float) -> list[np.ndarray]:
    """Choose pivots from a small random sample of sets.

    Candidates too close for their windows to separate are merged into one pivot, made of the
    shingles that a majority of them contain. For edited copies of a text, this is the original.
    """
    is_near = jaccard_distances(candidates, candidates) <= min(4 * radius, _CELL_RADIUS)
    pivots = []
    unassigned = np.ones(len(candidates), bool)
    while unassigned.any():
        cluster = np.flatnonzero(unassigned & is_near[unassigned.argmax()])
        unassigned[cluster] = False
        shingles, counts = np.unique(
            np.concatenate([candidates[i] for i in cluster]), return_counts=True
        )
        centroid = shingles[2 * counts > len(cluster)]
        pivots.append(centroid if len(centroid) else candidates[cluster[0]])
    return pivots


def compute_cell_membership(
    distances: np.ndarray, radius: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return set-by-cell masks for cell and window membership. The outer cell is the last column.

    A cell's window contains every set within `radius` of any member. By the triangle inequality,
    such a set is at most `2 * radius` farther from the cell's pivot than from its nearest pivot.
    """
    min_distance = distances.min(axis=1, keepdims=True)
    outer_cell = distances.shape[1]
    assigned_cell = np.where(
        min_distance <= _CELL_RADIUS,
        distances.argmin(axis=1, keepdims=True),
        outer_cell,
    )
    window_bound = (
        np.minimum(min_distance + 2 * radius, _CELL_RADIUS + radius) + DISTANCE_EPSILON
    )
    in_window = np.hstack(
        [
            distances <= window_bound,
            min_distance + radius + DISTANCE_EPSILON > _CELL_RADIUS,
        ]
    )
    return assigned_cell == np.arange(outer_cell + 1), in_window


def find_similar_pairs(
    sets: Sequence[np.ndarray],
    probes: np.ndarray,
    targets: np.ndarray,
    threshold_percent: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each matching probe-target pair exactly once, as batches of indices into `sets`.

    Regions are split recursively into each cell's probes and its window's targets while that saves
    enough comparisons. The remaining regions are compared block by block with integer arithmetic.
    """
    radius = 1 - threshold_percent / 100
    rng = np.random.default_rng(0)
    regions = [(probes, targets)] if len(probes) and len(targets) else []
    while regions:
        probes, targets = regions.pop()
        num_pairs = len(probes) * len(targets)
        if num_pairs > _LEAF_PAIRS:
            members = np.union1d(probes, targets)
            pivots = choose_pivots(
                [sets[i] for i in rng.permutation(probes)[:NUM_PIVOTS]], radius
            )
            in_cell, in_window = compute_cell_membership(
                jaccard_distances([sets[i] for i in members], pivots), radius
            )
            in_cell &= np.isin(members, probes)[:, None]
            in_window &= np.isin(members, targets)[:, None]
            pairs_per_cell = in_cell.sum(axis=0) * in_window.sum(axis=0)
            if pairs_per_cell.sum() <= MIN_PROGRESS_RATIO * num_pairs:
                for cell in np.flatnonzero(pairs_per_cell):
                    regions.append(
                        (members[in_cell[:, cell]], members[in_window[:, cell]])
                    )
                continue
        target_blocks = [
            (chunk, SetBlock([sets[i] for i in chunk]))
            for chunk in _split_into_chunks(targets)
        ]
        for probe_chunk in _split_into_chunks(probes):
            probe_block = SetBlock([sets[i] for i in probe_chunk])
            for target_chunk, target_block in target_blocks:
                intersection, union = probe_block.compare(target_block)
                row, column = np.nonzero(
                    100 * intersection >= threshold_percent * union
                )
                yield probe_chunk[row], target_chunk[column]
