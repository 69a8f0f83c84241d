"""A balanced k-d tree stored in flat arrays (Friedman, Bentley and Finkel 1977).

When built on a sample, it is a spatial partitioner that routes rows to tasks. When built on one task's rows, it is a
local index that avoids an all-pairs comparison.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import Self

import numpy as np

LEAF_SIZE = 16
PAIRS_PER_CHUNK = 1 << 17


@dataclass(frozen=True)
class KdTree:
    """A k-d tree in heap layout: node 1 is the root and node ``v`` has children ``2v`` and ``2v + 1``.

    All leaves are at ``depth``.
    """

    depth: int
    axis: np.ndarray
    pivot: np.ndarray
    lower: np.ndarray
    upper: np.ndarray
    members: np.ndarray | None
    coordinates: np.ndarray | None

    @classmethod
    def index(cls, points: np.ndarray, leaf_size: int = LEAF_SIZE) -> Self:
        """Build a tree with at least ``leaf_size`` points per leaf."""
        return cls.build(points, max(0, math.floor(math.log2(len(points) / leaf_size))))

    @classmethod
    def build(cls, points: np.ndarray, depth: int) -> Self:
        """Build a tree of the given ``depth``, splitting each node at the median of its widest axis."""
        n_points, n_features = points.shape
        n_leaves = 1 << depth
        # Pad with duplicate points so that all leaves have the same size. The padding is masked with NaN below.
        padded_idx = np.concatenate(
            [
                np.arange(n_points),
                np.linspace(0, n_points - 1, -n_points % n_leaves).astype(int),
            ]
        )
        coords = np.ascontiguousarray(points[padded_idx].T)
        tie_key = _tie_break(points)[padded_idx]
        tie_rank = np.unique_inverse(tie_key).inverse_indices
        ranks = np.array(
            [
                np.unique_inverse(values).inverse_indices * len(tie_key) + tie_rank
                for values in coords
            ]
        )

        axis = np.zeros(n_leaves, int)
        pivot = np.zeros((2, n_leaves))
        lower, upper = np.zeros((2, n_features, 2 * n_leaves))
        order = np.arange(len(padded_idx))
        for n_nodes in (1 << level for level in range(depth + 1)):
            level, order = slice(n_nodes, 2 * n_nodes), order.reshape(n_nodes, -1)
            node_coords = coords.take(order, axis=1)
            lower[:, level], upper[:, level] = node_coords.min(axis=2), node_coords.max(
                axis=2
            )
            if n_nodes < n_leaves:
                axis[level] = split_axis = (
                    upper[:, level] / 2 - lower[:, level] / 2
                ).argmax(axis=0)
                mid = order.shape[1] // 2
                order = np.take_along_axis(
                    order,
                    ranks[split_axis[:, None], order].argpartition(mid, axis=1),
                    axis=1,
                )
                pivot[:, level] = (
                    coords[split_axis, order[:, mid]],
                    tie_key[order[:, mid]],
                )
        return cls(
            depth,
            axis,
            pivot,
            lower,
            upper,
            padded_idx[order],
            np.where(order < n_points, node_coords, np.nan),
        )

    def as_partition(self) -> Self:
        """Return a tree with the same splits, no stored points, and bounding boxes that cover the whole space."""
        lower = np.full_like(self.lower, -np.inf)
        upper = np.full_like(self.upper, np.inf)
        for level in range(self.depth):
            nodes = np.arange(1 << level, 2 << level)
            for child in (2 * nodes, 2 * nodes + 1):
                lower[:, child], upper[:, child] = lower[:, nodes], upper[:, nodes]
            upper[self.axis[nodes], 2 * nodes] = lower[
                self.axis[nodes], 2 * nodes + 1
            ] = self.pivot[0, nodes]
        return replace(self, lower=lower, upper=upper, members=None, coordinates=None)

    @property
    def n_leaves(self) -> int:
        return 1 << self.depth

    def locate(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the leaf containing each point."""
        point_idx = np.arange(len(points))
        tie_key = _tie_break(points)
        node = np.ones(len(points), int)
        for _ in range(self.depth):
            value, (pivot, pivot_tie_key) = (
                points[point_idx, self.axis[node]],
                self.pivot[:, node],
            )
            node = 2 * node + (
                (value > pivot) | ((value == pivot) & (tie_key >= pivot_tie_key))
            )
        return node - self.n_leaves

    def clearance(self, points: np.ndarray, leaf: int) -> np.ndarray:
        """Return the distance from each point inside a leaf's bounding box to the nearest boundary."""
        node = leaf + self.n_leaves
        return np.minimum(
            points - self.lower[:, node], self.upper[:, node] - points
        ).min(axis=1)

    def gaps_from(self, leaf: int) -> np.ndarray:
        """Return the minimum distance from the bounding box of ``leaf`` to that of every leaf."""
        lower = self.lower[:, self.n_leaves :]
        upper = self.upper[:, self.n_leaves :]
        return np.linalg.norm(
            np.maximum(lower - upper[:, [leaf]], lower[:, [leaf]] - upper).clip(min=0),
            axis=0,
        )

    def leaves_within(
        self, points: np.ndarray, squared_radius: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (point index, leaf) pairs for bounding boxes within each point's radius, sorted by point index."""
        point_idx = np.arange(len(points))
        nodes = np.ones(len(points), int)
        for _ in range(self.depth):
            point_idx = np.repeat(point_idx, 2)
            nodes = np.repeat(2 * nodes, 2)
            sq_dist = 0
            nodes[1::2] += 1
            for coords, lower, upper in zip(points.T, self.lower, self.upper):
                value = coords[point_idx]
                sq_dist += np.square(
                    value - np.minimum(np.maximum(value, lower[nodes]), upper[nodes])
                )
            in_radius = np.flatnonzero(sq_dist <= squared_radius[point_idx])
            point_idx = point_idx[in_radius]
            nodes = nodes[in_radius]
        return point_idx, nodes - self.n_leaves

    def points_by_leaf(
        self, points: np.ndarray, squared_radius: float
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (leaf, point indices) for each leaf that has points within a fixed radius of its bounding box."""
        stack = [(1, np.arange(len(points)))]
        while stack:
            node, point_idx = stack.pop()
            offsets = points[point_idx] - points[point_idx].clip(
                self.lower[:, node], self.upper[:, node]
            )
            point_idx = point_idx[
                np.einsum("ij,ij->i", offsets, offsets) <= squared_radius
            ]
            if len(point_idx) and node >= self.n_leaves:
                yield node - self.n_leaves, point_idx
            elif len(point_idx):
                stack += [(2 * node + 1, point_idx), (2 * node, point_idx)]

    def leaf_distances(
        self, points: np.ndarray, leaves: np.ndarray, levels_up: int = 0
    ) -> np.ndarray:
        """Return squared distances from each point to the members of its given leaf, or of that leaf's ancestor.

        Distances to padding entries are NaN.
        """
        nodes, sq_dist = leaves >> levels_up, 0
        for coords, member_coords in zip(points.T, self.coordinates):
            difference = member_coords.reshape(self.n_leaves >> levels_up, -1).take(
                nodes, axis=0
            )
            difference -= coords[:, None]
            sq_dist += np.square(difference, out=difference)
        return sq_dist

    def pairs_within(
        self, points: np.ndarray, squared_radius: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield (point index, member, squared distance) arrays for all members within each point's radius.

        Results are yielded in bounded chunks, ordered by point index. All pairs for a point are in the same chunk.
        """
        start = 0
        chunk_size = 64
        leaf_size = self.members.shape[1]
        while start < len(points):
            chunk = slice(start, start + chunk_size)
            point_idx, leaves = self.leaves_within(points[chunk], squared_radius[chunk])
            n_pairs = max(chunk_size, len(point_idx)) * leaf_size
            if n_pairs <= 8 * PAIRS_PER_CHUNK or chunk_size == 1:
                sq_dist = self.leaf_distances(points[chunk][point_idx], leaves)
                in_radius = np.flatnonzero(
                    sq_dist <= squared_radius[chunk][point_idx, None]
                )
                pair_idx, member_pos = np.divmod(in_radius, leaf_size)
                yield start + point_idx[pair_idx], self.members[
                    leaves[pair_idx], member_pos
                ], sq_dist.take(in_radius)
                start += chunk_size
            chunk_size = max(1, chunk_size * PAIRS_PER_CHUNK // n_pairs)


def _tie_break(points: np.ndarray) -> np.ndarray:
    """Project points to a secondary sort key, so that many points with the same coordinate can still be split."""
    return sum(coords / (math.pi + axis) for axis, coords in enumerate(points.T))
