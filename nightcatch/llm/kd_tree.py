"""A k-d tree over count vectors (Bentley, 1975), with vectorised breadth-first construction and search."""

from __future__ import annotations

import numpy as np

from nightcatch.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)


class KdTree:
    """A k-d tree that splits each node at the mean of its highest-variance axis. The leaves cover all count vectors.

    A range search looks for vectors that the query exceeds by at most ``max_surplus`` and falls short of by at most
    ``max_deficit``, each summed over all axes. The sum of the two limits is the L1 search radius.
    """

    def __init__(self, points: np.ndarray, leaf_size: int):
        self._points = points
        self._order = np.arange(len(points))
        starts, sizes = np.zeros(1, np.int64), np.array([len(points)])
        low, high = (
            np.full((1, points.shape[1]), bound)
            for bound in (0, np.iinfo(np.int32).max)
        )
        levels, node_count = [], 0
        while len(sizes):
            nodes = np.arange(len(sizes))
            positions = concat_ranges(starts, sizes)
            point_nodes = lengths_to_segment_ids(sizes)
            level_points, offsets = (
                points[self._order[positions]].astype(float),
                lengths_to_offsets(sizes)[:-1],
            )
            means, mean_squares = (
                np.add.reduceat(values, offsets) / sizes[:, None]
                for values in (level_points, level_points**2)
            )
            axis = (mean_squares - means**2).argmax(axis=1)
            split_values = means[nodes, axis].astype(np.int64)
            is_right = (
                level_points[np.arange(len(level_points)), axis[point_nodes]]
                > split_values[point_nodes]
            )
            self._order[positions] = self._order[
                positions[np.argsort(2 * point_nodes + is_right, kind="stable")]
            ]
            left_sizes = np.bincount(point_nodes[~is_right], minlength=len(sizes))
            should_split = (sizes > leaf_size) & (left_sizes < sizes)
            node_count += len(sizes)
            left_child = np.where(
                should_split, node_count + 2 * (np.cumsum(should_split) - 1), 0
            )
            levels.append(
                (
                    starts,
                    sizes,
                    axis,
                    split_values,
                    low[nodes, axis],
                    high[nodes, axis],
                    left_child,
                )
            )

            starts = np.stack([starts, starts + left_sizes], axis=1)[
                should_split
            ].ravel()
            sizes = np.stack([left_sizes, sizes - left_sizes], axis=1)[
                should_split
            ].ravel()
            low, high = (
                np.repeat(bounds[should_split], 2, axis=0) for bounds in (low, high)
            )
            left_indices = np.arange(0, len(sizes), 2)
            (
                high[left_indices, axis[should_split]],
                low[left_indices + 1, axis[should_split]],
            ) = (split_values[should_split], split_values[should_split] + 1)
        # ``_lower`` is the index of a node's left child, or 0 for a leaf. The right child is at ``_lower + 1``.
        (
            self._start,
            self._size,
            self._axis,
            self._cut,
            self._low,
            self._high,
            self._lower,
        ) = map(np.concatenate, zip(*levels))

    def leaves_in_reach(
        self, queries: np.ndarray, max_surplus: int, max_deficit: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (query, leaf) index pairs whose leaf bounding box is in range. Out-of-range subtrees are pruned."""
        # Each frontier column holds a query, its current node, and the surplus and deficit budgets left at that node.
        frontier = np.stack(
            np.broadcast_arrays(np.arange(len(queries)), 0, max_surplus, max_deficit)
        )
        leaf_pairs = []
        while True:
            at_leaf = self._lower[frontier[1]] == 0
            leaf_pairs.append(frontier[:2, at_leaf])
            if at_leaf.all():
                return tuple(np.concatenate(leaf_pairs, axis=1))
            query_ids, node_ids, surplus_budget, deficit_budget = frontier[:, ~at_leaf]
            clamped = np.clip(
                queries[query_ids, self._axis[node_ids]],
                self._low[node_ids],
                self._high[node_ids],
            )
            split_offset = clamped - self._cut[node_ids]
            left_child = self._lower[node_ids]
            left_frontier = np.stack(
                [
                    query_ids,
                    left_child,
                    surplus_budget - np.maximum(split_offset, 0),
                    deficit_budget,
                ]
            )
            right_frontier = np.stack(
                [
                    query_ids,
                    left_child + 1,
                    surplus_budget,
                    deficit_budget - np.maximum(1 - split_offset, 0),
                ]
            )
            frontier = np.concatenate(
                [
                    left_frontier[:, left_frontier[2] >= 0],
                    right_frontier[:, right_frontier[3] >= 0],
                ],
                axis=1,
            )

    def leaves_of(self, queries: np.ndarray) -> np.ndarray:
        """Return the leaf whose bounding box contains each query."""
        query_ids, leaf_ids = self.leaves_in_reach(queries, 0, 0)
        return leaf_ids[np.argsort(query_ids)]

    def points_in_reach(
        self, queries: np.ndarray, max_surplus: int, max_deficit: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (query, point) index pairs whose point is in an in-range leaf and within the L1 search radius."""
        query_ids, leaf_ids = self.leaves_in_reach(queries, max_surplus, max_deficit)
        query_ids = np.repeat(query_ids, self._size[leaf_ids])
        point_ids = self._order[
            concat_ranges(self._start[leaf_ids], self._size[leaf_ids])
        ]
        within_radius = (
            np.abs(queries[query_ids] - self._points[point_ids]).sum(
                axis=1, dtype=np.int32
            )
            <= max_surplus + max_deficit
        )
        return query_ids[within_radius], point_ids[within_radius]
