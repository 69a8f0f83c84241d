"""Partition feature space into cells and co-locate probes with stored rows in tasks of bounded size."""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import Protocol, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import arrow_udf, collect_list, explode, inline, struct
from pyspark.sql.types import StructType

from tallyloom.functions.arrays import (
    build_list_array,
    indices_within_runs,
    group_indices_by_key,
    to_matrix,
    to_numpy,
    uniform_hash,
)
from tallyloom.operators.sampling import layout_sample
from tallyloom.parallel.small import MAX_BROADCAST_ROWS, join_side

MIN_CELL_ROWS = 1_000
PROBE_VALUES_PER_TASK = 2_000_000
SAMPLE_PER_CELL = 128
MAX_SAMPLE_VALUES = 1 << 24

Pairs = tuple[np.ndarray, np.ndarray]

Route = Callable[[pa.RecordBatch], Pairs]
"""Maps a batch to (row index, destination cell) pairs."""

Searcher = Callable[
    [np.ndarray, np.ndarray], Iterable[tuple[np.ndarray, np.ndarray, np.ndarray]]
]
"""Maps points and squared search radii to (point index, stored row index, squared distance) triples. These cover at
least each point's k nearest rows within its radius, plus ties with the k-th. Triples are ordered by point index and
returned in chunks that never split a point's results."""


class SpatialPartitioning(Protocol):
    """A partitioning of the entire feature space into numbered regions."""

    @property
    def n_leaves(self) -> int: ...

    def locate(self, points: np.ndarray) -> np.ndarray:
        """Return the region that contains each point."""

    def leaves_within(self, points: np.ndarray, squared_radius: np.ndarray) -> Pairs:
        """Return (point index, region) pairs for the regions within each point's radius, ordered by point index."""


def cell_count(spark: SparkSession, n_rows: int, cell_rows: int, max_cells: int) -> int:
    """Choose a cell count that targets ``cell_rows`` rows per cell and uses all cores unless cells get too small."""
    parallelism = min(spark.sparkContext.defaultParallelism, n_rows // MIN_CELL_ROWS)
    return min(max_cells, max(1, parallelism, math.ceil(n_rows / cell_rows)))


def sample_size(n_cells: int, width: int) -> int:
    """Return the number of rows to sample when fitting cells with balanced row counts."""
    return min(n_cells * SAMPLE_PER_CELL, MAX_SAMPLE_VALUES // width)


@dataclass(frozen=True)
class SpaceCells:
    """One spatial partitioning per ``search_group``, with cells numbered consecutively across groups.

    Cells are fitted to a sample, so dense regions get smaller cells. The cell count is capped, which bounds the size
    of this object when it is serialized to tasks, regardless of table size.
    """

    partitions: dict[int, SpatialPartitioning]
    first_cell: dict[int, int]
    count: int
    probes_per_task: int

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        n_rows: int,
        groups: Iterable[int],
        width: int,
        n_cells: int,
        partition_fn: Callable[[np.ndarray, float], SpatialPartitioning],
    ) -> Self:
        """Allocate about ``n_cells`` across the groups and partition each with ``partition_fn(sample, n_group_cells)``."""
        partitions = {
            group: partition_fn(np.zeros((1, width)), 1) for group in sorted(groups)
        }
        if n_cells > 1:
            sample = layout_sample(
                rows.select("search_group", "id", "features"),
                n_rows,
                sample_size(n_cells, width),
            )
            for group, group_sample in split_by_group(sample):
                n_group_cells = max(
                    1, n_cells * group_sample.num_rows / sample.num_rows
                )
                partitions[group] = partition_fn(
                    to_matrix(group_sample["features"]), n_group_cells
                )
        offsets = np.cumsum(
            [0, *(part.n_leaves for part in partitions.values())]
        ).tolist()
        # If a task had fewer probes than stored rows, replicating those rows would cost more than shuffling the probes.
        probes_per_task = max(
            PROBE_VALUES_PER_TASK // width, 2 * n_rows // max(1, offsets[-1])
        )
        return cls(
            partitions, dict(zip(partitions, offsets)), offsets[-1], probes_per_task
        )

    def locate(self, groups: np.ndarray, points: np.ndarray) -> Pairs:
        """Return (point index, cell) pairs, omitting points whose group has no cells."""
        cells = np.full(len(groups), -1)
        for indices in group_indices_by_key(groups):
            if (group := groups[indices[0]]) in self.partitions:
                cells[indices] = self.first_cell[group] + self.partitions[group].locate(
                    points[indices]
                )
        return np.flatnonzero(cells >= 0), cells[cells >= 0]

    def home(self, batch: pa.RecordBatch) -> Pairs:
        """Route each row to its home cell, the cell that contains it."""
        return self.locate(
            to_numpy(batch["search_group"]), to_matrix(batch["features"])
        )

    def home_cell(self) -> Column:
        """Return a column with each row's home cell. Every row must belong to a fitted group."""

        @arrow_udf("int")
        def locate_cell(groups: pa.Array, features: pa.Array) -> pa.Array:
            return pa.array(
                self.locate(to_numpy(groups), to_matrix(features))[1], pa.int32()
            )

        return locate_cell("search_group", "features")

    def cells_within(self, groups: Column, squared_radius: Column) -> Column:
        """Return an array column of the cells within a radius of a row's ``features``, across its ``groups`` array."""

        @arrow_udf("array<int>")
        def find_cells(
            group_lists: pa.Array, features: pa.Array, sq_radii: pa.Array
        ) -> pa.Array:
            points = to_matrix(features)
            sq_radii = to_numpy(sq_radii)
            groups = to_numpy(group_lists.flatten())
            parent_idx = np.repeat(
                np.arange(len(points)), to_numpy(group_lists.value_lengths())
            )
            matches = [(parent_idx[:0], parent_idx[:0])]
            for indices in group_indices_by_key(groups):
                if (group := groups[indices[0]]) in self.partitions:
                    probe_idx = parent_idx[indices]
                    rows, leaves = self.partitions[group].leaves_within(
                        points[probe_idx], sq_radii[probe_idx]
                    )
                    matches.append((probe_idx[rows], self.first_cell[group] + leaves))
            rows, cells = map(np.concatenate, zip(*matches))
            return build_list_array(
                pa.array(np.int32(cells[rows.argsort(stable=True)])),
                np.bincount(rows, minlength=len(points)),
            )

        return find_cells(groups, "features", squared_radius)

    def others_within(
        self, group: int, home_cell: int, points: np.ndarray, squared_radius: np.ndarray
    ) -> Pairs:
        """For points in ``home_cell``, return (point index, cell) pairs for the other cells within their radius."""
        rows, leaves = self.partitions[group].leaves_within(points, squared_radius)
        cells = self.first_cell[group] + leaves
        return rows[cells != home_cell], cells[cells != home_cell]


def split_by_group(
    rows: pa.Table | pa.RecordBatch,
) -> Iterator[tuple[int, pa.Table | pa.RecordBatch]]:
    """Yield each ``search_group`` value with its rows."""
    groups = to_numpy(rows["search_group"])
    return (
        (int(groups[indices[0]]), rows.take(indices))
        for indices in group_indices_by_key(groups)
    )


def listed_cells(batch: pa.RecordBatch) -> Pairs:
    """Route each row to the cells in its ``cells`` array."""
    cell_lists = batch["cells"]
    return np.repeat(
        np.arange(len(cell_lists)), to_numpy(cell_lists.value_lengths())
    ), to_numpy(cell_lists.flatten())


def count_probes_per_cell(probes: DataFrame, n_cells: int) -> np.ndarray:
    """Count the probes that list each cell in their ``cells`` array."""
    probe_counts = np.zeros(n_cells, int)
    counts = (
        probes.select(explode("cells").alias("cell")).groupBy("cell").count().toArrow()
    )
    probe_counts[to_numpy(counts["cell"])] = to_numpy(counts["count"])
    return probe_counts


def meet_in_cells(
    space: SpaceCells,
    stored: DataFrame,
    probes: DataFrame,
    route: Route,
    visits: np.ndarray,
    search: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType,
) -> DataFrame:
    """Cogroup probes and stored rows by cell and call ``search(probes, stored)``. Both gain ``cell`` and ``task``.

    ``visits`` is the probe count per cell. A skewed cell is salted into several tasks, each with a subset of the probes
    and a replica of the stored rows. Stored rows in cells without probes are not shuffled.
    """
    cores = probes.sparkSession.sparkContext.defaultParallelism
    n_routed = int(visits.sum())
    probes_per_task = min(
        space.probes_per_task, max(2 * MIN_CELL_ROWS, 2 * n_routed // cores)
    )
    n_salts = -(-visits // probes_per_task)
    task_offsets = np.cumsum(n_salts) - n_salts
    n_partitions = max(
        1, min(int(n_salts.sum()), max(2 * cores, 2 * n_routed // probes_per_task))
    )

    def salt_probes(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        rows, cells = route(batch)
        return (
            rows,
            cells,
            (uniform_hash(to_numpy(batch["id"])[rows]) * n_salts[cells]).astype(int),
        )

    def replicate_stored(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        rows, cells = space.home(batch)
        return (
            rows.repeat(n_salts[cells]),
            cells.repeat(n_salts[cells]),
            indices_within_runs(n_salts[cells]),
        )

    def group_by_task(
        df: DataFrame, assign_fn: Callable[[pa.RecordBatch], tuple[np.ndarray, ...]]
    ) -> GroupedData:
        def route_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows, cells, salts = assign_fn(batch)
                routing_keys = pa.record_batch(
                    {
                        "cell": np.int32(cells),
                        "task": np.int32(task_offsets[cells] + salts),
                    }
                )
                for start in range(0, len(rows), batch.num_rows):
                    chunk = slice(start, start + batch.num_rows)
                    columns = [
                        *batch.take(rows[chunk]).columns,
                        *routing_keys[chunk].columns,
                    ]
                    yield pa.record_batch(
                        columns, names=[*batch.column_names, "cell", "task"]
                    )

        routed_df = df.mapInArrow(
            route_batches,
            StructType(list(df.schema)).add("cell", "integer").add("task", "integer"),
        )
        return routed_df.repartitionById(n_partitions, "task").groupBy("task")

    return (
        group_by_task(probes, salt_probes)
        .cogroup(group_by_task(stored, replicate_stored))
        .applyInArrow(search, schema)
    )


def pack_cells(space: SpaceCells, stored: DataFrame) -> DataFrame:
    """Aggregate each non-empty cell into one ``cell, rows`` record, so a scan never splits a cell across tasks."""
    assigned_df = stored.select(
        space.home_cell().alias("cell"), struct("*").alias("row")
    )
    return assigned_df.groupBy("cell").agg(collect_list("row").alias("rows"))


def meet_in_packed_cells(
    space: SpaceCells,
    packed: DataFrame,
    probes: DataFrame,
    route: Route,
    visits: np.ndarray,
    search: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType,
) -> DataFrame:
    """Like ``meet_in_cells``, for ``pack_cells`` output. Partition pruning applies if it is partitioned by cell.

    A small probe set is broadcast to the tasks that read its cells, which avoids shuffling the stored rows.
    """
    pruned_df = packed.filter(
        f"cell IN ({', '.join(map(str, np.flatnonzero(visits))) or 'NULL'})"
    )
    probes, is_small = (
        join_side(probes) if visits.sum() <= MAX_BROADCAST_ROWS else (probes, False)
    )
    if not is_small:
        return meet_in_cells(
            space,
            pruned_df.select(inline("rows")),
            probes,
            route,
            visits,
            search,
            schema,
        )

    probe_table = probes.toArrow().combine_chunks()
    by_cell = {}
    if probe_table.num_rows:
        rows, cells = route(probe_table.to_batches()[0])
        by_cell = {
            int(cells[indices[0]]): rows[indices]
            for indices in group_indices_by_key(cells)
        }
    probes_bc = probes.sparkSession.sparkContext.broadcast((probe_table, by_cell))

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        all_probes, indices_by_cell = probes_bc.value
        for batch in batches:
            for cell, stored_rows in zip(batch["cell"], batch["rows"]):
                cell_probes = all_probes.take(indices_by_cell[cell.as_py()])
                for name in ("cell", "task"):
                    cell_probes = cell_probes.append_column(
                        name, pa.repeat(cell, cell_probes.num_rows)
                    )
                yield from search(
                    cell_probes, pa.Table.from_struct_array(stored_rows.values)
                ).to_batches()

    return pruned_df.mapInArrow(search_partition, schema)
