"""Distributed k-nearest-neighbour join between two large tables.

1. Among stored rows with identical features, only the ``k`` lowest ids can be selected, so the rest are dropped. This
   prevents heavily duplicated points from overloading one task.
2. Feature space is partitioned into cells with balanced row counts, and each probe searches its home cell.
3. A probe is resolved if its k-th neighbour is closer than any other cell. The remaining probes search only the cells
   that could contain a closer row, and their results are merged.

A small stored table is broadcast instead, which avoids shuffling the probes. A saved index is partitioned by cell, so
a small batch of probes reads only the cells it needs and shuffles none of them.

A ``SearchMethod`` defines how space is partitioned and how a cell is searched: see ``exact`` and ``approximate``.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, field, replace
from functools import cache
from itertools import chain
from typing import Protocol, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    flatten,
    inline,
    lit,
    posexplode,
    size,
    sort_array,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    StructField,
    StructType,
)

from tallyloom.functions.arrays import (
    build_list_array,
    indices_within_runs,
    to_matrix,
    to_numpy,
)
from tallyloom.operators.features import get_num_features
from tallyloom.operators.neighbors.cells import (
    SpatialPartitioning,
    Route,
    Searcher,
    SpaceCells,
    cell_count,
    listed_cells,
    meet_in_cells,
    meet_in_packed_cells,
    pack_cells,
    split_by_group,
    count_probes_per_cell,
)
from tallyloom.operators.neighbors.exact import EXACT
from tallyloom.parallel.passes import fold
from tallyloom.parallel.skew import top_per_group
from tallyloom.parallel.workspace import checkpoint, checkpoint_with_metrics

MAX_BROADCAST_VALUES = 200_000
# Minimum cell count for a saved index, unless each cell would then hold fewer than this many rows.
MIN_PACKED_CELLS = 32
ROUTING_COLUMNS = ("search_group", "features", "cell", "task")


class SearchMethod(Protocol):
    """Strategy for partitioning space into at most ``max_cells`` cells of about ``cell_rows`` rows and searching them.

    If ``is_exact`` is false, results depend on the cell layout, so the layout is derived from the data alone.
    """

    is_exact: bool
    cell_rows: int
    max_cells: int

    def partition(self, sample: np.ndarray, n_cells: float) -> SpatialPartitioning:
        """Partition space into about ``n_cells`` regions that split the sample evenly."""

    def searcher(self, stored: np.ndarray, k: int) -> Searcher:
        """Build a searcher for the ``k`` nearest neighbours among one task's stored rows."""


@dataclass(frozen=True)
class NeighborIndex:
    """An index over a feature table for queries of up to ``k`` neighbours. A small index needs no ``cells``.

    ``stored`` holds the indexed rows, or one row per cell if ``is_packed`` is true.
    """

    stored: DataFrame = field(metadata={"partition_by": ("cell",)})
    cells: SpaceCells | None
    method: SearchMethod
    k: int
    by: str | None
    is_packed: bool = False

    @classmethod
    def build(
        cls,
        rows: DataFrame,
        k: int,
        payload_cols: Sequence[str] = (),
        by: str | None = None,
        method: SearchMethod = EXACT,
    ) -> Self:
        """Build an index over ``rows``. The ``payload_cols`` are returned with each matching neighbour.

        ``by`` names a low-cardinality integer column, such as a fold. Probes then match only rows with the same value.
        """
        if k < 1:
            raise ValueError(f"k must be at least 1, not {k}")
        n_features = get_num_features(rows)
        keyed_df = rows.select(_search_group(by), "features", "id", *payload_cols)
        # Identify duplicate points by a 128-bit fingerprint, since sorting by whole arrays is many times slower.
        fingerprint = [
            xxhash64(lit(seed), "search_group", "features") for seed in range(2)
        ]
        eligible_df = top_per_group(keyed_df, fingerprint, ["id"], k, rank="copy").drop(
            "copy"
        )
        stored, metrics = checkpoint_with_metrics(
            eligible_df, rows=count("*"), groups=collect_set("search_group")
        )
        n_cells = min(method.max_cells, math.ceil(metrics["rows"] / method.cell_rows))
        if metrics["rows"] * (
            n_features + len(payload_cols) + 1
        ) <= MAX_BROADCAST_VALUES and (method.is_exact or n_cells <= 1):
            return cls(stored, None, method, k, by)
        if method.is_exact:
            n_cells = cell_count(
                rows.sparkSession, metrics["rows"], method.cell_rows, method.max_cells
            )
        cells = SpaceCells.fit(
            stored,
            metrics["rows"],
            metrics["groups"],
            n_features,
            n_cells,
            method.partition,
        )
        return cls(stored, cells, method, k, by)

    def packed_by_cell(self) -> Self:
        """Return this index in its storage layout, with one row per cell."""
        if self.is_packed:
            return self
        cells = self.cells
        if cells is None or (self.method.is_exact and cells.count < MIN_PACKED_CELLS):
            n_rows, groups = self.stored.agg(
                count("*"), collect_set("search_group")
            ).first()
            n_cells = (
                min(MIN_PACKED_CELLS, n_rows // MIN_PACKED_CELLS)
                if self.method.is_exact
                else 1
            )
            cells = SpaceCells.fit(
                self.stored,
                n_rows,
                groups,
                get_num_features(self.stored),
                n_cells,
                self.method.partition,
            )
        return replace(
            self, stored=pack_cells(cells, self.stored), cells=cells, is_packed=True
        )

    def search(self, probes: DataFrame) -> DataFrame:
        """Add ``neighbors``: an array of ``squared_distance``, ``id`` and the payload columns, sorted in that order.

        The array is shorter than ``k`` if there are fewer stored rows. Probes with no rows to search are dropped.
        """
        columns = [*probes.columns, "neighbors"]
        probes = probes.select("*", _search_group(self.by))
        if self.cells is None:
            return self._search_by_broadcast(probes).select(columns)

        first_pass_df = checkpoint(self._search_home_cells(probes))
        pending_df = first_pass_df.where(size("cells") > 0)
        candidates_df = self._search_other_cells(
            pending_df.select("id", "features", "reach", "cells")
        )
        matches_df = candidates_df.groupBy("id").agg(
            flatten(collect_list("neighbors")).alias("found")
        )
        top_k = F.slice(sort_array(concat("neighbors", "found")), 1, self.k)
        resolved_df = pending_df.join(matches_df, "id", "left").withColumn(
            "neighbors", coalesce(top_k, "neighbors")
        )
        return (
            first_pass_df.where(size("cells") == 0)
            .select(columns)
            .unionByName(resolved_df.select(columns))
        )

    def _search_by_broadcast(self, probes: DataFrame) -> DataFrame:
        """Broadcast and search the stored rows. ``build`` has checked that they fit in ``MAX_BROADCAST_VALUES``."""
        method, k = self.method, self.k
        stored_bc = probes.sparkSession.sparkContext.broadcast(
            dict(split_by_group(self.stored.toArrow()))
        )

        def search_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            get_index = cache(
                lambda group: _LocalIndex(stored_bc.value[group], method, k)
            )
            for group, group_probes in chain.from_iterable(
                map(split_by_group, batches)
            ):
                if group in stored_bc.value:
                    neighbors, _ = get_index(group).nearest(
                        to_matrix(group_probes["features"])
                    )
                    yield group_probes.append_column("neighbors", neighbors)

        return probes.mapInArrow(
            search_partition, StructType([*probes.schema, self._neighbors_field()])
        )

    def _search_home_cells(self, probes: DataFrame) -> DataFrame:
        """Search each probe's home cell.

        Adds ``neighbors``, ``reach`` (the k-th neighbour's squared distance) and ``cells`` (the other cells in range).
        """
        cells, method, k = self.cells, self.method, self.k
        schema = StructType([*probes.schema, self._neighbors_field()])
        schema.add("reach", DoubleType()).add("cells", ArrayType(IntegerType()))
        empty = to_arrow_schema(schema).empty_table()

        def search_cell(cell_probes: pa.Table, stored_rows: pa.Table) -> pa.Table:
            if not cell_probes.num_rows:
                return empty
            points = to_matrix(cell_probes["features"])
            neighbors, sq_radii = _LocalIndex(stored_rows, method, k).nearest(points)
            group, home_cell = (
                cell_probes[name][0].as_py() for name in ("search_group", "cell")
            )
            rows, other_cells = cells.others_within(group, home_cell, points, sq_radii)
            pending = build_list_array(
                pa.array(other_cells, pa.int32()),
                np.bincount(rows, minlength=len(points)),
            )
            return pa.table(
                [
                    *cell_probes.drop(["cell", "task"]).columns,
                    neighbors,
                    sq_radii,
                    pending,
                ],
                empty.column_names,
            )

        def count_probes(groups: np.ndarray, points: np.ndarray) -> np.ndarray:
            return np.bincount(cells.locate(groups, points)[1], minlength=cells.count)

        probe_counts = fold(probes.select("search_group", "features"), count_probes)
        probe_counts = (
            np.zeros(cells.count, int) if probe_counts is None else probe_counts
        )
        return self._meet(probes, cells.home, probe_counts, search_cell, schema)

    def _search_other_cells(self, probes: DataFrame) -> DataFrame:
        """Return ``id, neighbors`` for each (probe, other cell) pair with matches within the probe's search radius."""
        method, k = self.method, self.k
        schema = StructType([probes.schema["id"], self._neighbors_field()])
        empty = to_arrow_schema(schema).empty_table()

        def search_cell(cell_probes: pa.Table, stored_rows: pa.Table) -> pa.Table:
            if not cell_probes.num_rows:
                return empty
            points = to_matrix(cell_probes["features"])
            sq_radii = to_numpy(cell_probes["reach"])
            neighbors, _ = _LocalIndex(stored_rows, method, k).nearest(points, sq_radii)
            matches = pa.table({"id": cell_probes["id"], "neighbors": neighbors})
            return matches.filter(to_numpy(neighbors.value_lengths()) > 0)

        probe_counts = count_probes_per_cell(probes, self.cells.count)
        return self._meet(probes, listed_cells, probe_counts, search_cell, schema)

    def _meet(
        self,
        probes: DataFrame,
        route: Route,
        probe_counts: np.ndarray,
        search: Callable[..., pa.Table],
        schema: StructType,
    ) -> DataFrame:
        join_fn = meet_in_packed_cells if self.is_packed else meet_in_cells
        return join_fn(
            self.cells, self.stored, probes, route, probe_counts, search, schema
        )

    def _neighbors_field(self) -> StructField:
        rows = self.stored.select(inline("rows")) if self.is_packed else self.stored
        element_type = StructType().add("squared_distance", DoubleType())
        for payload_field in rows.drop(*ROUTING_COLUMNS).schema:
            element_type.add(payload_field.name, payload_field.dataType)
        return StructField("neighbors", ArrayType(element_type))


def knn_join(
    probes: DataFrame, rows: DataFrame, k: int, method: SearchMethod = EXACT
) -> DataFrame:
    """Return ``id, rank, neighbor_id, distance`` for each probe's ``k`` nearest rows, breaking ties by lowest id."""
    return _explode_neighbors(
        NeighborIndex.build(rows, k, method=method).search(
            probes.select("id", "features")
        )
    )


def knn_self_join(rows: DataFrame, k: int, method: SearchMethod = EXACT) -> DataFrame:
    """Return the ``knn_join`` of a table with itself, excluding self-matches."""
    neighbors_df = NeighborIndex.build(rows, k + 1, method=method).search(
        rows.select("id", "features")
    )
    without_self = F.filter("neighbors", lambda neighbor: neighbor.id != col("id"))
    return _explode_neighbors(
        neighbors_df.withColumn("neighbors", F.slice(without_self, 1, k))
    )


def _explode_neighbors(neighbors_df: DataFrame) -> DataFrame:
    exploded_df = neighbors_df.select("id", posexplode("neighbors"))
    return exploded_df.selectExpr(
        "id",
        "pos + 1 rank",
        "col.id neighbor_id",
        "sqrt(col.squared_distance) distance",
    )


def _search_group(by: str | None) -> Column:
    return (col(by) if by else lit(0)).alias("search_group")


class _LocalIndex:
    """In-memory index over one task's stored rows. Rows are sorted by id so that row indices break ties."""

    def __init__(self, rows: pa.Table, method: SearchMethod, k: int):
        rows = rows.sort_by("id")
        self._carried = rows.select(
            [name for name in rows.column_names if name not in ROUTING_COLUMNS]
        )
        self._search = (
            method.searcher(to_matrix(rows["features"]), k)
            if rows.num_rows
            else lambda *_: ()
        )
        self._k = k

    def nearest(
        self, points: np.ndarray, reach: np.ndarray | float = np.inf
    ) -> tuple[pa.ListArray, np.ndarray]:
        """Return each point's ``k`` nearest rows within squared radius ``reach``, and its tightened squared radius."""
        sq_radii = np.full(len(points), reach)
        chunks = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
        for probe_idx, stored_idx, sq_dists in self._search(points, sq_radii.copy()):
            order = np.lexsort((stored_idx, sq_dists, probe_idx))
            rank = indices_within_runs(np.unique_counts(probe_idx).counts)
            kth = order[rank == self._k - 1]
            top_k = order[rank < self._k]
            sq_radii[probe_idx[kth]] = sq_dists[kth]
            chunks.append((probe_idx[top_k], stored_idx[top_k], sq_dists[top_k]))

        probe_idx, stored_idx, sq_dists = map(np.concatenate, zip(*chunks))
        fields = [
            pa.array(sq_dists),
            *(
                column.combine_chunks()
                for column in self._carried.take(stored_idx).columns
            ),
        ]
        entries = pa.StructArray.from_arrays(
            fields, ["squared_distance", *self._carried.column_names]
        )
        return (
            build_list_array(entries, np.bincount(probe_idx, minlength=len(points))),
            sq_radii,
        )
