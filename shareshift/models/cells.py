"""Balanced k-d tree partitioning, used to distribute points across tasks and index them within a task."""

from __future__ import annotations

import copy
import sys
from collections.abc import Iterator

import numpy as np
from pyspark import cloudpickle

PAIRS_PER_CHUNK = 2**14

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class KDTreePartitioner:
    """Partition ``points`` into ``2 ** depth`` equally populated cells by median splits along the widest axis.

    Points that lie exactly on a split are assigned to a side by their ``tiebreakers``, so a value
    shared by many points does not skew the cell sizes.
    """

    def __init__(self, points: np.ndarray, tiebreakers: np.ndarray, depth: int) -> None:
        self.levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        n = len(points)
        for level in range(depth):
            boundaries = np.arange(2 ** (level + 1) + 1) * n // 2 ** (level + 1)
            starts = boundaries[:-1:2]
            midpoints = boundaries[1::2]
            sizes = np.diff(boundaries[::2])
            cell = np.repeat(np.arange(2**level), sizes)
            centroids = np.add.reduceat(points, starts) / sizes[:, None]
            axis = np.add.reduceat(np.abs(points - centroids[cell]), starts).argmax(
                axis=1
            )
            order = np.lexsort((tiebreakers, points[np.arange(n), axis[cell]], cell))
            points = points[order]
            tiebreakers = tiebreakers[order]
            self.levels.append((axis, points[midpoints, axis], tiebreakers[midpoints]))

    def halved(
        self,
        cells: np.ndarray,
        axes: np.ndarray,
        thresholds: np.ndarray,
        tiebreakers: np.ndarray,
    ) -> KDTreePartitioner:
        """Return a copy with one more level that splits the given ``cells``. Other cells get an empty upper child."""
        n_cells = 2 ** len(self.levels)
        level = (
            np.zeros(n_cells, np.int64),
            np.full(n_cells, np.inf),
            np.zeros(n_cells, np.int64),
        )
        for values, overrides in zip(level, (axes, thresholds, tiebreakers)):
            values[cells] = overrides
        partitioner = copy.copy(self)
        partitioner.levels = [*self.levels, level]
        return partitioner

    def locate(self, points: np.ndarray, tiebreakers: np.ndarray) -> np.ndarray:
        """Return the cell index of each point."""
        rows = np.arange(len(points))
        cell = np.zeros(len(points), dtype=np.int64)
        for axis, threshold, split_tiebreaker in self.levels:
            value = points[rows, axis[cell]]
            cell = 2 * cell + (
                (value > threshold[cell])
                | ((value == threshold[cell]) & (tiebreakers >= split_tiebreaker[cell]))
            )
        return cell

    def within(
        self, points: np.ndarray, radii: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield all (row index, cell) pairs where the cell's bounding box is within that point's radius.

        Pairs are yielded in chunks of bounded size regardless of the radii, with all pairs for a row in one chunk.
        """
        stack = [
            (
                0,
                np.arange(len(points)),
                np.zeros(len(points), dtype=np.int64),
                np.zeros_like(points),
            )
        ]
        while stack:
            level, rows, cell, box_offsets = stack.pop()
            if len(rows) > PAIRS_PER_CHUNK and rows.min() < rows.max():
                in_lower_half = rows <= (rows.min() + rows.max()) // 2
                stack += [
                    (level, rows[mask], cell[mask], box_offsets[mask])
                    for mask in (~in_lower_half, in_lower_half)
                ]
            elif level == len(self.levels):
                yield rows, cell
            else:
                axis, threshold, _ = self.levels[level]
                split_offset = points[rows, axis[cell]] - threshold[cell]
                far_offsets = box_offsets.copy()
                far_offsets[np.arange(len(rows)), axis[cell]] = split_offset
                visit_far = np.linalg.norm(far_offsets, axis=1) <= radii[rows]
                near_child = 2 * cell + (split_offset >= 0)
                children = (
                    [rows, rows[visit_far]],
                    [near_child, near_child[visit_far] ^ 1],
                    [box_offsets, far_offsets[visit_far]],
                )
                stack.append((level + 1, *map(np.concatenate, children)))
