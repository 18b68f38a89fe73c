"""A vantage-point tree over unit vectors (Yianilos, SODA 1993) with batched query traversal."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np

_VANTAGE_CANDIDATES = 8


class VantageTree:
    """A binary tree in which each node splits its points into inner and outer halves by distance to a vantage point.

    By the triangle inequality, a query's distance to a node's sphere is a lower bound on its distance to every point on
    the other side. The largest such bound over a leaf's ancestors is the query's *separation* from that leaf.

    Attributes:
        leaves: The row indices of the points in each leaf.
    """

    def __init__(self, points: np.ndarray, leaf_size: int):
        self._depth = math.ceil(math.log2(max(1, len(points) / max(leaf_size, 2))))
        # Binary heap layout: the root is node 1, and node n has inner child 2n and outer child 2n + 1.
        self._first_leaf = 1 << self._depth
        self._vantages, self._radii = np.zeros(
            (self._first_leaf, points.shape[1])
        ), np.zeros(self._first_leaf)
        indices_by_node = {1: np.arange(len(points))}
        for node in range(1, self._first_leaf):
            indices = indices_by_node.pop(node)
            candidates = points[
                indices[:: math.ceil(len(indices) / _VANTAGE_CANDIDATES)]
            ]
            distances = chord_distance(candidates @ points[indices].T)
            best_idx = distances.var(axis=1).argmax()
            inner, outer = np.array_split(
                np.argsort(distances[best_idx], kind="stable"), 2
            )
            self._vantages[node], self._radii[node] = (
                candidates[best_idx],
                distances[best_idx, inner[-1]],
            )
            indices_by_node[2 * node], indices_by_node[2 * node + 1] = (
                indices[inner],
                indices[outer],
            )
        self.leaves = list(indices_by_node.values())

    def spheres(self) -> np.ndarray:
        """Return one row per node, containing its vantage point followed by its radius."""
        return np.column_stack([self._vantages, self._radii])

    @classmethod
    def of_spheres(cls, spheres: np.ndarray) -> VantageTree:
        """Reconstruct a tree with empty leaves from the output of :meth:`spheres`."""
        tree = cls(spheres[:0, :-1], 2)
        tree._depth, tree._first_leaf = len(spheres).bit_length() - 1, len(spheres)
        tree._vantages, tree._radii = spheres[:, :-1], spheres[:, -1]
        tree.leaves *= len(spheres)
        return tree

    def leaves_of(self, queries: np.ndarray) -> np.ndarray:
        """Return the index of the leaf whose region contains each query."""
        nodes = np.ones(len(queries), np.int64)
        for _ in range(self._depth):
            nodes = 2 * nodes + (self._outside(queries, nodes) > 0)
        return nodes - self._first_leaf

    def separations(self, queries: np.ndarray, leaves: np.ndarray) -> np.ndarray:
        """Return the separation (distance lower bound) between each query and its corresponding leaf."""
        nodes = leaves + self._first_leaf
        lower_bounds = np.zeros(len(queries))
        for _ in range(self._depth):
            nodes, is_outer = np.divmod(nodes, 2)
            lower_bounds = np.maximum(
                lower_bounds, (1 - 2 * is_outer) * self._outside(queries, nodes)
            )
        return lower_bounds

    def visits(
        self, queries: np.ndarray, search_radii: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each leaf with the indices of the queries whose separation from it is within their search radius.

        The caller may shrink ``search_radii`` in place as it finds neighbours; subtrees out of range are pruned.
        """
        stack = [(1, np.arange(len(queries)), np.zeros(len(queries)))]
        while stack:
            node, query_idx, lower_bounds = stack.pop()
            in_range = lower_bounds <= search_radii[query_idx]
            query_idx = query_idx[in_range]
            lower_bounds = lower_bounds[in_range]
            if len(query_idx) and node >= self._first_leaf:
                yield node - self._first_leaf, query_idx
            elif len(query_idx):
                signed_distances = (
                    chord_distance(queries[query_idx] @ self._vantages[node])
                    - self._radii[node]
                )
                stack.append(
                    (
                        2 * node + 1,
                        query_idx,
                        np.maximum(lower_bounds, -signed_distances),
                    )
                )
                stack.append(
                    (2 * node, query_idx, np.maximum(lower_bounds, signed_distances))
                )

    def _outside(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        return (
            chord_distance(np.einsum("ij,ij->i", queries, self._vantages[nodes]))
            - self._radii[nodes]
        )


def chord_distance(cosines: np.ndarray) -> np.ndarray:
    """Convert inner products of unit vectors to Euclidean distances."""
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))
