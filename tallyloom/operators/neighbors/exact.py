"""Exact nearest-neighbour search using k-d trees."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import ClassVar

import numpy as np

from tallyloom.functions.arrays import chunk_rows
from tallyloom.operators.neighbors.cells import Searcher
from tallyloom.operators.neighbors.kdtree import KdTree

# Rows scanned per requested neighbour to get a probe's initial search radius.
FIRST_LOOK = 10


@dataclass(frozen=True)
class Exact:
    """K-d tree search. Pruning works well up to about ten features; beyond that it stays exact but gets slower.

    Cells hold ``cell_rows`` rows until their count reaches ``max_cells``, at about 25 billion rows. After that the
    cells grow instead, to 4 million rows each at a trillion rows.
    """

    is_exact: ClassVar[bool] = True
    cell_rows: int = 100_000
    max_cells: int = 1 << 18

    def partition(self, sample: np.ndarray, n_cells: float) -> KdTree:
        """Recursively bisect the sample into at least ``n_cells`` axis-aligned boxes."""
        return KdTree.build(sample, math.ceil(math.log2(n_cells))).as_partition()

    def searcher(self, stored: np.ndarray, k: int) -> Searcher:
        """Build a searcher backed by a k-d tree over one task's stored rows."""
        return partial(_search_tree, KdTree.index(stored), k)


def _search_tree(
    tree: KdTree, k: int, points: np.ndarray, reach: np.ndarray
) -> Iterator[tuple]:
    """Bound each point's search radius by the k-th nearest row in its enclosing subtree, then run a radius query."""
    reach = reach.copy()
    leaf_size = tree.members.shape[1]
    levels_up = min(
        tree.depth, max(0, math.ceil(math.log2(FIRST_LOOK * k / leaf_size)))
    )
    if leaf_size << levels_up >= k:
        for chunk in chunk_rows(np.arange(len(points)), leaf_size << levels_up):
            sq_dists = tree.leaf_distances(
                points[chunk], tree.locate(points[chunk]), levels_up
            )
            reach[chunk] = np.fmin(reach[chunk], np.sort(sq_dists, axis=1)[:, k - 1])
    return tree.pairs_within(points, reach)


EXACT = Exact()
