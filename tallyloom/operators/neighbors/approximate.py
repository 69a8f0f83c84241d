"""Approximate nearest-neighbour search over Voronoi cells, for high-dimensional vectors such as images."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import ClassVar

import numpy as np

from tallyloom.functions.arrays import (
    chunk_rows,
    find_nearest_centres,
    make_squared_distance_fn,
    group_indices_by_key,
    sum_by_group,
)
from tallyloom.operators.neighbors.cells import SpatialPartitioning, Searcher

CENTRE_REFINEMENTS = 3
BRANCHING = 64
SAMPLE_PER_LIST = 64


@dataclass(frozen=True)
class VoronoiCells:
    """Partitioning that assigns each point to its nearest centre. Search radii are scaled by ``thoroughness``."""

    centres: np.ndarray
    thoroughness: float

    @property
    def n_leaves(self) -> int:
        return len(self.centres)

    def locate(self, points: np.ndarray) -> np.ndarray:
        return find_nearest_centres(points, self.centres)[0]

    def leaves_within(
        self, points: np.ndarray, squared_radius: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (point index, cell) pairs for the cells in range of each point.

        A cell is in range if the bisector between its centre and the point's nearest centre is within the scaled radius.
        """
        distance_fn = make_squared_distance_fn(self.centres)
        matches = []
        for chunk in chunk_rows(np.arange(len(points)), len(self.centres)):
            sq_dists = distance_fn(points[chunk])
            home_cells, inverse = np.unique(
                sq_dists.argmin(axis=1), return_inverse=True
            )
            centre_dists = np.sqrt(
                distance_fn(self.centres[home_cells]).clip(min=np.finfo(float).tiny)
            )[inverse]
            radius = self.thoroughness * np.sqrt(squared_radius[chunk, None])
            excess = sq_dists - sq_dists.min(axis=1, keepdims=True)
            rows, cells = np.nonzero(excess <= 2 * centre_dists * radius)
            matches.append((chunk[rows], cells))
        return tuple(map(np.concatenate, zip(*matches)))


@dataclass(frozen=True)
class NestedCells:
    """Hierarchical partitioning that compares a point with a few dozen centres per level instead of all centres."""

    regions: VoronoiCells
    parts: list[SpatialPartitioning]
    first_leaf: np.ndarray

    @property
    def n_leaves(self) -> int:
        return int(self.first_leaf[-1])

    def locate(self, points: np.ndarray) -> np.ndarray:
        regions = self.regions.locate(points)
        leaves = self.first_leaf[regions]
        for indices in group_indices_by_key(regions):
            leaves[indices] += self.parts[regions[indices[0]]].locate(points[indices])
        return leaves

    def leaves_within(
        self, points: np.ndarray, squared_radius: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (point index, cell) pairs where both the cell and its parent region are in range."""
        (rows, regions), matches = (
            self.regions.leaves_within(points, squared_radius),
            [],
        )
        for indices in group_indices_by_key(regions):
            region = regions[indices[0]]
            probe_idx = rows[indices]
            local_idx, leaves = self.parts[region].leaves_within(
                points[probe_idx], squared_radius[probe_idx]
            )
            matches.append((probe_idx[local_idx], self.first_leaf[region] + leaves))
        rows, leaves = map(np.concatenate, zip(*matches))
        order = np.argsort(rows, kind="stable")
        return rows[order], leaves[order]


@dataclass(frozen=True)
class Approximate:
    """Search that prunes cells whose boundary is beyond ``thoroughness`` times a probe's k-th neighbour distance.

    A value of 1 gives full recall. In high dimensions the direction to a neighbour is rarely perpendicular to a
    boundary, so much lower values lose little recall and scan far fewer cells. Reported distances are always exact.

    Pruning happens at two levels. Large cells limit probe replication in the shuffle, and each task splits its cell
    into inverted lists of ``list_rows`` rows to limit comparisons. Both depend only on the data, so the result is
    the same on any cluster and for any partitioning.
    """

    is_exact: ClassVar[bool] = False
    thoroughness: float = 0.45
    cell_rows: int = 20_000
    list_rows: int = 500
    max_cells: int = 1 << 15

    def partition(self, sample: np.ndarray, n_cells: float) -> SpatialPartitioning:
        """Build Voronoi cells, nested in enough levels to keep the fan-out within ``BRANCHING``."""
        levels = max(1, math.ceil(math.log(n_cells, BRANCHING)))
        regions = self._around_centres(sample, n_cells ** (1 / levels))
        if levels == 1 or regions.n_leaves == 1:
            return regions
        assignments = regions.locate(sample)
        members = group_indices_by_key(assignments)
        children = [
            self.partition(sample[idx], max(1, n_cells * len(idx) / len(sample)))
            for idx in members
        ]
        non_empty = VoronoiCells(
            regions.centres[np.unique(assignments)], self.thoroughness
        )
        return NestedCells(
            non_empty, children, np.cumsum([0, *(child.n_leaves for child in children)])
        )

    def _around_centres(self, sample: np.ndarray, n_cells: float) -> VoronoiCells:
        """Run a few k-means iterations on a shuffled sample, using its first rows as the initial centres."""
        centres = sample[: math.ceil(n_cells)]
        for _ in range(CENTRE_REFINEMENTS):
            _, cell, sizes = np.unique(
                find_nearest_centres(sample, centres)[0],
                return_inverse=True,
                return_counts=True,
            )
            centres = sum_by_group(sample, cell, len(sizes)) / sizes[:, None]
        return VoronoiCells(centres, self.thoroughness)

    def searcher(self, stored: np.ndarray, k: int) -> Searcher:
        """Build a searcher backed by an inverted file (IVF) index over one task's stored rows."""
        n_lists = math.ceil(len(stored) / self.list_rows)
        sample_idx = np.random.default_rng(0).permutation(len(stored))[
            : SAMPLE_PER_LIST * n_lists
        ]
        lists = self.partition(stored[sample_idx], n_lists)
        list_ids = lists.locate(stored)
        members_by_list = {
            list_ids[members[0]]: members for members in group_indices_by_key(list_ids)
        }
        return partial(_search_lists, lists, members_by_list, stored, k)


def _search_lists(
    lists: SpatialPartitioning,
    contents: dict,
    stored: np.ndarray,
    k: int,
    points: np.ndarray,
    reach: np.ndarray,
) -> Iterator[tuple]:
    """Scan each point's own inverted list first, then the other lists within its tightened search radius."""
    reach, home_lists, matches = reach.copy(), lists.locate(points), []

    def scan_lists(rows: np.ndarray, list_ids: np.ndarray) -> None:
        for indices in group_indices_by_key(list_ids):
            if (members := contents.get(list_ids[indices[0]])) is not None:
                matches.extend(
                    _shortlist_and_rerank(
                        points, reach, rows[indices], stored, members, k
                    )
                )

    scan_lists(np.arange(len(points)), home_lists)
    rows, list_ids = lists.leaves_within(points, reach)
    is_other_list = list_ids != home_lists[rows]
    scan_lists(rows[is_other_list], list_ids[is_other_list])
    if matches:
        rows, members, sq_dists = map(np.concatenate, zip(*matches))
        order = np.argsort(rows, kind="stable")
        yield rows[order], members[order], sq_dists[order]


def _shortlist_and_rerank(
    points: np.ndarray,
    reach: np.ndarray,
    rows: np.ndarray,
    stored: np.ndarray,
    members: np.ndarray,
    k: int,
) -> Iterator[tuple]:
    """Select candidate members for each row with a matrix product, then compute their exact squared distances.

    Tightens the squared search radii in ``reach`` in place. The filter allows for the product's rounding error.
    """
    distance_fn = make_squared_distance_fn(stored[members])
    atol = 1e-9 * np.median(np.square(stored[members] - stored[members[0]]).sum(axis=1))
    for chunk in chunk_rows(rows, len(members)):
        approx_sq_dists = distance_fn(points[chunk])
        if len(members) >= k:
            reach[chunk] = np.minimum(
                reach[chunk],
                np.abs(np.partition(approx_sq_dists, k - 1, axis=1)[:, k - 1]),
            )
        candidates = np.flatnonzero(
            approx_sq_dists <= reach[chunk, None] * (1 + 1e-9) + atol
        )
        for pairs in chunk_rows(candidates, points.shape[1]):
            probe_idx = chunk[pairs // len(members)]
            stored_idx = members[pairs % len(members)]
            yield probe_idx, stored_idx, np.square(
                points[probe_idx] - stored[stored_idx]
            ).sum(axis=1)
