"""Exact Gaussian kernel density estimation, on a grid in one pass or at any number of query points using a join."""

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_set, count, expr, ln, xxhash64
from pyspark.sql.types import StructType

from tallyloom.functions.arrays import (
    chunk_rows,
    group_indices_by_key,
    to_matrix,
    to_numpy,
)
from tallyloom.operators.evaluation.grids import Grid
from tallyloom.operators.features import get_num_features
from tallyloom.operators.neighbors.cells import (
    SpaceCells,
    cell_count,
    listed_cells,
    meet_in_cells,
    count_probes_per_cell,
)
from tallyloom.operators.neighbors.exact import EXACT
from tallyloom.operators.neighbors.kdtree import KdTree
from tallyloom.parallel.passes import fold
from tallyloom.parallel.workspace import checkpoint, checkpoint_with_metrics

BANDWIDTH = 0.5

# Kernel values of exp(-50) times the maximum do not affect a double-precision sum, even over a full batch.
NEGLIGIBLE_EXPONENT = 50
GRID_VALUES_PER_TASK = 1 << 23


def grid_log_density(
    rows: DataFrame, grid: Grid, bandwidth: float = BANDWIDTH
) -> DataFrame:
    """Return ``i, j, x, y, log_density`` for every grid point. Values stay finite at any distance from the data.

    The kernel is separable by axis, so one matrix multiplication gives a batch's contribution to the whole grid.
    """
    i, j, coords = _grid_points(grid)

    def aggregate_batch(points: np.ndarray) -> tuple[int, np.ndarray]:
        return len(points), _grid_log_sums(grid, points, bandwidth)

    n_rows, log_sums = fold(
        rows.select("features"), aggregate_batch, _merge_log_sums
    ) or (1, np.full(len(coords), -np.inf))
    log_density = log_sums - log_normaliser(n_rows, bandwidth)
    table = pa.table(
        {
            "i": i,
            "j": j,
            "x": coords[:, 0],
            "y": coords[:, 1],
            "log_density": log_density,
        }
    )
    return rows.sparkSession.createDataFrame(table)


def grid_log_density_by_label(
    rows: DataFrame, grid: Grid, bandwidth: float = BANDWIDTH, min_size: int = 2
) -> DataFrame:
    """Compute ``grid_log_density`` per ``label`` with at least ``min_size`` rows. Only partial sums are shuffled."""
    i, j, coords = _grid_points(grid)

    def to_record_batch(
        label: pa.Scalar, n_rows: int, log_sums: np.ndarray
    ) -> pa.RecordBatch:
        columns = [
            pa.repeat(label, len(i)),
            i,
            j,
            *coords.T,
            np.full(len(i), n_rows),
            log_sums,
        ]
        return pa.record_batch(
            columns, ["label", "i", "j", "x", "y", "n_rows", "log_sum"]
        )

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            points = to_matrix(batch["features"])
            for indices in group_indices_by_key(to_numpy(batch["label"])):
                label = batch["label"][indices[0]]
                partial = len(indices), _grid_log_sums(grid, points[indices], bandwidth)
                sums[label] = (
                    _merge_log_sums(sums[label], partial) if label in sums else partial
                )
                if len(sums) * len(i) > GRID_VALUES_PER_TASK:
                    yield to_record_batch(label, *sums.pop(label))
        yield from (to_record_batch(label, *partial) for label, partial in sums.items())

    grid_schema = StructType.fromDDL(
        "i int, j int, x double, y double, n_rows bigint, log_sum double"
    )
    partial_sums = rows.select("label", "features").mapInArrow(
        aggregate_partition, StructType([rows.schema["label"], *grid_schema])
    )
    key = ["label", "i", "j", "x", "y"]
    totals = _logsumexp_by_key(partial_sums, key, F.sum("n_rows").alias("size")).filter(
        col("size") >= min_size
    )
    return totals.select(
        *key,
        (col("log_sum") - ln("size") - log_normaliser(1, bandwidth)).alias(
            "log_density"
        ),
    )


class WeightedPoints(NamedTuple):
    """Deduplicated points and their ``weight`` per ``search_group``, partitioned into cells with equal point counts."""

    table: DataFrame
    space: SpaceCells

    @classmethod
    def of(cls, rows: DataFrame, group: Column, weight: Column) -> Self:
        """Sum the weights of duplicate points within each ``group``, a low-cardinality integer column."""
        distinct_points = rows.groupBy(group.alias("search_group"), "features").agg(
            F.sum(weight).alias("weight")
        )
        points_with_id = distinct_points.withColumn(
            "id", xxhash64("search_group", "features")
        )
        table, metrics = checkpoint_with_metrics(
            points_with_id, rows=count("*"), groups=collect_set("search_group")
        )
        n_cells = cell_count(
            rows.sparkSession, metrics["rows"], EXACT.cell_rows, EXACT.max_cells
        )
        return cls(
            table,
            SpaceCells.fit(
                table,
                metrics["rows"],
                metrics["groups"],
                get_num_features(rows),
                n_cells,
                EXACT.partition,
            ),
        )

    def log_kernel_sums(self, probes: DataFrame, bandwidth: float) -> DataFrame:
        """Return ``id, search_group, log_sum`` with the log of each probe's kernel sum, computed without underflow.

        The sum covers at least the points in the probe's group within its squared radius ``reach``. Both inputs may be large.
        """

        def sum_cell_kernels(cell_probes: pa.Table, cell_points: pa.Table) -> pa.Table:
            probe_keys = cell_probes.select(["id", "search_group"])
            if not (cell_probes.num_rows and cell_points.num_rows):
                return probe_keys[:0].append_column(
                    "log_sum", pa.array([], pa.float64())
                )
            points = to_matrix(cell_points["features"])
            log_weights = np.log(to_numpy(cell_points["weight"]))
            log_sums = []
            for chunk in chunk_rows(to_matrix(cell_probes["features"]), len(points)):
                sq_distances = sum(
                    np.square(probe_coords[:, None] - point_coords)
                    for probe_coords, point_coords in zip(chunk.T, points.T)
                )
                exponents = log_weights - sq_distances / (2 * bandwidth**2)
                max_exponents = exponents.max(axis=1)
                log_sums.append(
                    max_exponents
                    + np.log(
                        np.exp(
                            np.maximum(exponents - max_exponents[:, None], -100)
                        ).sum(axis=1)
                    )
                )
            return probe_keys.append_column(
                "log_sum", pa.array(np.concatenate(log_sums))
            )

        cells = self.space.cells_within(array("search_group"), col("reach"))
        routed_probes = checkpoint(
            probes.select("id", "search_group", "features", cells.alias("cells"))
        )
        probe_counts = count_probes_per_cell(routed_probes, self.space.count)
        schema = StructType(
            [
                *routed_probes.select("id", "search_group").schema,
                *StructType.fromDDL("log_sum double"),
            ]
        )
        partial_sums = meet_in_cells(
            self.space,
            self.table,
            routed_probes,
            listed_cells,
            probe_counts,
            sum_cell_kernels,
            schema,
        )
        return _logsumexp_by_key(partial_sums, ["id", "search_group"])


def log_normaliser(n_rows: int, bandwidth: float, width: int = 2) -> float:
    """Return the log normalisation constant to subtract from a log kernel sum to get the log-density."""
    return math.log(n_rows) + width / 2 * math.log(2 * math.pi * bandwidth**2)


def _grid_points(grid: Grid) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    i, j = np.divmod(np.arange(grid.size**2, dtype=np.int32), max(1, grid.size))
    return i, j, np.stack([grid.axes[0][i], grid.axes[1][j]], axis=1)


def _grid_log_sums(grid: Grid, points: np.ndarray, bandwidth: float) -> np.ndarray:
    i, j, coords = _grid_points(grid)
    exponents = [
        -0.5 * np.square((point_coords[:, None] - axis) / bandwidth)
        for point_coords, axis in zip(points.T, grid.axes)
    ]
    max_exponents = [exponent.max(axis=0) for exponent in exponents]
    x_kernels, y_kernels = (
        np.exp(np.maximum(exponent - max_exponent, -350))
        for exponent, max_exponent in zip(exponents, max_exponents)
    )
    sums = (x_kernels.T @ y_kernels).ravel()
    log_sums = np.log(sums) + max_exponents[0][i] + max_exponents[1][j]
    if (underflowed := sums < math.exp(-300)).any():
        log_sums[underflowed] = _log_kernel_sums(coords[underflowed], points, bandwidth)
    return log_sums


def _logsumexp_by_key(
    partial_sums: DataFrame, key: list[str], *extra_aggs: Column
) -> DataFrame:
    """Aggregate ``log_sum`` by key with log-sum-exp, subtracting each key's maximum to avoid underflow."""
    sums_with_max = partial_sums.withColumn(
        "peak", F.max("log_sum").over(Window.partitionBy(*key))
    )
    return sums_with_max.groupBy(*key).agg(
        expr("max(peak) + ln(sum(exp(log_sum - peak))) log_sum"), *extra_aggs
    )


def _log_kernel_sums(
    probes: np.ndarray, points: np.ndarray, bandwidth: float
) -> np.ndarray:
    """Return each probe's log kernel sum, scaling terms by its nearest point's kernel and skipping negligible ones."""
    tree = KdTree.index(points)
    twice_variance = 2 * bandwidth**2
    log_sums = []
    upper_bounds = np.nanmin(tree.leaf_distances(probes, tree.locate(probes)), axis=1)
    for probe_indices, _, sq_distances in tree.pairs_within(
        probes, upper_bounds + NEGLIGIBLE_EXPONENT * twice_variance
    ):
        starts = np.flatnonzero(np.diff(probe_indices, prepend=-1))
        min_sq_distances = np.minimum.reduceat(sq_distances, starts)
        scaled_kernels = np.exp(
            np.maximum(
                min_sq_distances[probe_indices - probe_indices[0]] - sq_distances,
                -100 * twice_variance,
            )
            / twice_variance
        )
        log_sums.append(
            np.log(np.add.reduceat(scaled_kernels, starts))
            - min_sq_distances / twice_variance
        )
    return np.concatenate(log_sums)


def _merge_log_sums(
    left: tuple[int, np.ndarray], right: tuple[int, np.ndarray]
) -> tuple[int, np.ndarray]:
    return left[0] + right[0], np.logaddexp(left[1], right[1])
