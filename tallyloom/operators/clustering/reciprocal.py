"""Ward linkage by reciprocal nearest neighbours, for the clusters local to one task.

Merging two clusters never brings them closer to a third. Reciprocal nearest neighbours can therefore be merged
immediately, in any order, and give the same dendrogram as always merging the closest pair (Murtagh 1983).
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from tallyloom.operators.neighbors.kdtree import KdTree

# Up to this many pairs, or this many query clusters, brute-force search is cheaper than building a k-d tree.
DIRECT_PAIRS = 50_000
DIRECT_CLUSTERS = 16

OutsideBound = Callable[[np.ndarray, np.ndarray], np.ndarray]
"""Maps cluster sizes and means to a lower bound on the squared merge height with any cluster outside this task."""


class Clusters(NamedTuple):
    """Clusters in tie-breaking order. ``total`` holds their feature sums and ``height`` their latest merge heights."""

    size: np.ndarray
    total: np.ndarray
    height: np.ndarray


def ward_size_factor(a: np.ndarray, b: float) -> np.ndarray:
    """Return the ratio of squared merge height to squared distance between means. It increases with both sizes."""
    return 2 * a * b / (a + b)


def merge_reciprocal_neighbors(
    clusters: Clusters,
    outside_bound: OutsideBound | None = None,
    names: np.ndarray | None = None,
) -> np.ndarray:
    """Merge reciprocal nearest neighbours in place until none remain.

    Returns the index that each cluster was merged into, or -1. An absorbed cluster keeps the size and height of its
    merge. In each pair, the cluster with the lower value in ``names`` (by default, the lower index) stays active.
    """
    size, total, height = clusters
    names = np.arange(len(size)) if names is None else names
    merged_into, nearest = np.full((2, len(size)), -1)
    squared_heights = np.zeros(len(size))
    can_merge = np.ones(len(size), bool)
    live = stale = np.arange(len(size))
    while len(live) > 1:
        nearest[stale], squared_heights[stale] = find_nearest_clusters(
            clusters, stale, live
        )
        if outside_bound:
            can_merge[stale] = squared_heights[stale] < outside_bound(
                size[stale], total[stale] / size[stale, None]
            )
        neighbor = nearest[live]
        left = live[
            (nearest[neighbor] == live)
            & (names[live] < names[neighbor])
            & can_merge[live]
            & can_merge[neighbor]
        ]
        if not len(left):
            if len(stale) == len(live):
                break
            # Rounding can leave a cached nearest neighbour stale, so recompute them all before stopping.
            stale = live
            continue
        right = nearest[left]
        merged_into[right] = left
        total[left] += total[right]
        size[left] = size[right] = size[left] + size[right]
        height[left] = height[right] = np.max(
            [np.sqrt(squared_heights[left]), height[left], height[right]], axis=0
        )
        live = live[merged_into[live] < 0]
        stale = live[np.isin(nearest[live], [left, right])]
    return merged_into


def find_nearest_clusters(
    clusters: Clusters, queries: np.ndarray, live: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nearest other live cluster by Ward distance, and the squared merge height, for each of ``queries``."""
    size, total, _ = clusters

    def compute_squared_height(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        # Cross-multiplied sums are exact where means would be rounded, so exact ties are preserved.
        scaled_distance = sum(
            np.square(size[b] * axis_sums[a] - size[a] * axis_sums[b])
            for axis_sums in total.T
        )
        squared_heights = (
            2 * scaled_distance / (size[a] * size[b] * (size[a] + size[b]))
        )
        return np.where(a == b, np.inf, np.fmin(squared_heights, np.finfo(float).max))

    if len(queries) * len(live) <= DIRECT_PAIRS or len(queries) <= DIRECT_CLUSTERS:
        squared_heights = compute_squared_height(queries[:, None], live)
        return live[squared_heights.argmin(axis=1)], squared_heights.min(axis=1)

    tree = KdTree.index(total[live] / size[live, None], 8)
    means = total[queries] / size[queries, None]
    upper_bound = compute_squared_height(
        queries[:, None], live[tree.members[tree.locate(means)]]
    ).min(axis=1)
    rounding_margin = 1e-14 * np.abs(means).sum(axis=1)
    radius = (
        np.sqrt(upper_bound / ward_size_factor(size[queries], size[live].min()))
        * (1 + 1e-9)
        + rounding_margin
    )
    results = []
    for query_indices, candidates, _ in tree.pairs_within(means, np.square(radius)):
        squared_heights = compute_squared_height(
            queries[query_indices], live[candidates]
        )
        best = np.lexsort((candidates, squared_heights, query_indices))[
            np.flatnonzero(np.diff(query_indices, prepend=-1))
        ]
        results.append((live[candidates[best]], squared_heights[best]))
    return tuple(map(np.concatenate, zip(*results)))
