"""Weighted sums of a narrow-bandwidth Gaussian kernel, skipping pairs of rows beyond a cutoff radius."""

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_repeat, coalesce, lit
from pyspark.sql.types import StructType

from tallyloom.functions.arrays import (
    chunk_rows,
    make_squared_distance_fn,
    group_indices_by_key,
    matrix_to_list_array,
    to_matrix,
)
from tallyloom.functions.vectors import array_from_exprs
from tallyloom.operators.features import get_num_features
from tallyloom.operators.neighbors.cells import (
    SpaceCells,
    cell_count,
    listed_cells,
    meet_in_cells,
    count_probes_per_cell,
)
from tallyloom.operators.neighbors.exact import EXACT
from tallyloom.parallel.workspace import checkpoint

# Smaller kernel values are lost to rounding when added to 1 in single precision.
NEGLIGIBLE_KERNEL = 1e-7
# Above this exponent between a point and the sources' center, a matrix product loses the smallest distances to rounding.
REMOTE_EXPONENT = 1e8
# Up to this exponent between points and their center, single-precision kernel values are accurate to 4 or 5 digits.
COMPACT_EXPONENT = 100
BULK_ROWS = 4_096
TILE_ROWS = 128


def squared_cutoff_radius(gamma: float) -> float:
    """Return the squared distance beyond which ``exp(-gamma * squared distance)`` is negligible."""
    return -math.log(NEGLIGIBLE_KERNEL) / gamma


def gaussian_kernel(
    squared_distance: np.ndarray, gamma: float, dtype: type = np.float64
) -> np.ndarray:
    """Evaluate the Gaussian kernel, clipping the exponent to avoid denormals, which slow down matrix products."""
    exponent = np.multiply(squared_distance, -gamma, dtype=dtype)
    return np.exp(exponent.clip(-30, 0, out=exponent), out=exponent)


def make_kernel_fn(
    sources: np.ndarray, gamma: float, dtype: type
) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that computes the kernel matrix between its input points and ``sources``."""
    sq_dist_fn = make_squared_distance_fn(sources)
    center = np.median(sources[:: len(sources) // 16 + 1], axis=0)

    def kernel_fn(points: np.ndarray) -> np.ndarray:
        sq_dist = sq_dist_fn(points)
        for outlier_idx in np.flatnonzero(
            gamma * np.square(points - center).sum(axis=1) > REMOTE_EXPONENT
        ):
            sq_dist[outlier_idx] = np.square(sources - points[outlier_idx]).sum(axis=1)
        return gaussian_kernel(sq_dist, gamma, dtype)

    return kernel_fn


def iter_kernel_chunks(
    points: np.ndarray, references: np.ndarray, gamma: float, dtype: type
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield (slice, kernel matrix) for cache-sized chunks of ``points`` against a small set of ``references``.

    For large single-precision inputs, one matrix product computes the exponents if the references are tightly clustered.
    """
    chunks = [
        slice(indices.start, indices.stop)
        for indices in chunk_rows(range(len(points)), len(references))
    ]
    center = references.mean(axis=0)
    scale = math.sqrt(gamma)
    sq_norms = np.square(scale * (references - center)).sum(axis=1)
    if (
        dtype != np.float32
        or len(points) < BULK_ROWS
        or not sq_norms.max() <= COMPACT_EXPONENT
    ):
        kernel_fn = make_kernel_fn(references, gamma, dtype)
        yield from ((chunk, kernel_fn(points[chunk])) for chunk in chunks)
        return
    right = np.float32(
        np.vstack(
            [2 * scale * (references - center).T, -np.ones(len(references)), -sq_norms]
        )
        / math.log(2)
    )
    left = np.ones((len(right), len(points)), np.float32)
    # Clip distant points so that their squares cannot overflow. Their kernel values remain negligible.
    left[:-2] = (scale * np.subtract(points.T, center[:, None], order="C")).clip(
        -1e3, 1e3
    )
    left[-2] = np.einsum("ij,ij->j", left[:-2], left[:-2])
    for chunk in chunks:
        exponent = left[:, chunk].T @ right
        yield chunk, np.exp2(exponent.clip(-43, 0, out=exponent), out=exponent)


def local_kernel_sums(
    points: np.ndarray, sources: np.ndarray, weights: np.ndarray, gamma: float
) -> np.ndarray:
    """Compute the weighted kernel sum over ``sources`` for each point and each column of ``weights``."""
    kernel_fn = make_kernel_fn(sources, gamma, weights.dtype)
    return np.concatenate(
        [kernel_fn(chunk) @ weights for chunk in chunk_rows(points, len(sources) // 4)]
    )


def truncated_kernel_sums(
    points: np.ndarray,
    sources: np.ndarray,
    weights: np.ndarray,
    gamma: float,
    tile_rows: int = TILE_ROWS,
) -> np.ndarray:
    """Approximate ``local_kernel_sums`` by skipping most negligible terms. Requires at least one point.

    Points are partitioned into compact tiles. Each tile uses only sources within the cutoff radius of its bounding box.
    """
    sums = np.zeros((len(points), weights.shape[1]), weights.dtype)
    n_tiles = math.ceil(len(points) / tile_rows)
    source_coords = np.ascontiguousarray(sources.T)
    for tile in group_indices_by_key(EXACT.partition(points, n_tiles).locate(points)):
        tile_points = points[tile]
        offsets = source_coords - source_coords.clip(
            tile_points.min(axis=0)[:, None], tile_points.max(axis=0)[:, None]
        )
        in_radius = np.flatnonzero(
            np.einsum("ij,ij->j", offsets, offsets) <= squared_cutoff_radius(gamma)
        )
        chunks = iter_kernel_chunks(
            sources.take(in_radius, axis=0), tile_points, gamma, weights.dtype
        )
        sums[tile] = sum(
            kernel.T @ weights.take(in_radius[chunk], axis=0)
            for chunk, kernel in chunks
        )
    return sums


class BandedKernel(NamedTuple):
    """A single-precision kernel matrix for points sorted along their widest axis by the permutation ``order``.

    Sorting makes the matrix banded. ``strips`` holds the (row slice, column slice) blocks that cover the band.
    """

    order: np.ndarray
    matrix: np.ndarray
    strips: list[tuple[slice, slice]]

    @classmethod
    def of(cls, points: np.ndarray, gamma: float) -> Self:
        low, high = np.quantile(points, [0.1, 0.9], axis=0)
        axis = np.argmax(high - low)
        cutoff = math.sqrt(squared_cutoff_radius(gamma))
        order = np.argsort(points[:, axis], stable=True)
        points, coords = points[order], points[order, axis]
        matrix = np.zeros((len(points), len(points)), np.float32)
        strips = []
        for start in range(0, len(points), TILE_ROWS):
            rows = slice(start, start + TILE_ROWS)
            cols = slice(
                coords.searchsorted(coords[start] - cutoff),
                coords.searchsorted(coords[rows][-1] + cutoff, "right"),
            )
            matrix[rows, cols] = make_kernel_fn(points[cols], gamma, np.float32)(
                points[rows]
            )
            strips.append((rows, cols))
        return cls(order, matrix, strips)

    def times(self, vectors: np.ndarray) -> np.ndarray:
        """Multiply the kernel matrix by each row of ``vectors``."""
        return np.hstack(
            [vectors[:, cols] @ self.matrix[rows, cols].T for rows, cols in self.strips]
        )


def kernel_sums(
    probes: DataFrame, sources: DataFrame, gamma: float, n_weights: int
) -> DataFrame:
    """Add a ``sums`` column to ``probes``: ``local_kernel_sums`` over ``sources``, which has a ``weights`` array.

    Both DataFrames may be large. Sources are partitioned into cells, and each probe is replicated to the cells within
    the cutoff radius.
    """
    sources, n_sources = sources.withColumn("search_group", lit(0)), sources.count()
    n_cells = cell_count(
        sources.sparkSession, n_sources, EXACT.cell_rows // 16, EXACT.max_cells
    )
    partitioner = SpaceCells.fit(
        sources, n_sources, [0], get_num_features(probes), n_cells, EXACT.partition
    )

    def compute_cell_sums(cell_probes: pa.Table, cell_sources: pa.Table) -> pa.Table:
        if not (cell_probes.num_rows and cell_sources.num_rows):
            return pa.table(
                {
                    "id": cell_probes["id"][:0],
                    "sums": matrix_to_list_array(np.zeros((0, n_weights))),
                }
            )
        cell_sources = cell_sources.sort_by("id")
        matrices = map(
            to_matrix,
            (
                cell_probes["features"],
                cell_sources["features"],
                cell_sources["weights"],
            ),
        )
        return pa.table(
            {
                "id": cell_probes["id"],
                "sums": matrix_to_list_array(truncated_kernel_sums(*matrices, gamma)),
            }
        )

    routed_df = checkpoint(
        probes.withColumn(
            "cells",
            partitioner.cells_within(lit([0]), lit(squared_cutoff_radius(gamma))),
        )
    )
    probe_counts = count_probes_per_cell(routed_df, partitioner.count)
    schema = StructType.fromDDL("id bigint, sums array<double>")
    probe_cells_df = routed_df.select("id", "features", "cells")
    partial_sums_df = meet_in_cells(
        partitioner,
        sources,
        probe_cells_df,
        listed_cells,
        probe_counts,
        compute_cell_sums,
        schema,
    )
    total = array_from_exprs(f"sum(sums[{pos}])" for pos in range(n_weights)).cast(
        "array<double>"
    )
    summed_df = routed_df.drop("cells").join(
        partial_sums_df.groupBy("id").agg(total.alias("sums")), "id", "left"
    )
    return summed_df.select(
        *probes.columns,
        coalesce("sums", array_repeat(lit(0.0), n_weights)).alias("sums"),
    )
