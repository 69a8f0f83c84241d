"""Gaussian kernel density estimation that scores a table of query points, with log-density error within 0.01.

Space is partitioned into grid boxes, and each query is joined only to the boxes within a cutoff radius, beyond which
the combined contribution of all rows is negligible. Sparse boxes are evaluated directly from their rows. Dense boxes
use a fixed-size lattice: a Gaussian is the convolution of two narrower ones (half kernels), so one spreads the row
weights onto the lattice nodes and the other interpolates them at the query points. All terms are positive, so the error
bound is relative and holds far into the tails. The cost per query is therefore bounded regardless of data density, and
the total work is linear in the size of both tables.

A lattice is practical for up to ``LATTICE_AXES`` features. With more, the grid covers only the first ``LATTICE_AXES``
features, and dense boxes are split into parts that are evaluated directly.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode_outer,
    expr,
    lit,
    ln,
    pmod,
    when,
    xxhash64,
)

from tallyloom.functions.arrays import (
    chunk_rows,
    build_list_array,
    group_indices_by_key,
    matrix_to_list_array,
    to_matrix,
    to_numpy,
)
from tallyloom.functions.vectors import map_matrix
from tallyloom.operators.clustering.density import (
    BANDWIDTH,
    WeightedPoints,
    log_normaliser,
)
from tallyloom.operators.features import get_num_features
from tallyloom.operators.neighbors.index import NeighborIndex
from tallyloom.operators.neighbors.kernel_sums import local_kernel_sums
from tallyloom.parallel.skew import HotKeys, lookup_join
from tallyloom.parallel.workspace import (
    checkpoint,
    checkpoint_with_metrics,
    get_shuffle_partitions,
)

# Lattice node spacing in bandwidths (kernel error under 0.001 per axis), and the number of nodes per box side.
SPACING = 0.8
BOX_NODES = 16
LATTICE_AXES = 4
# Only 0.0002 of the mass of a product of two half kernels lies more than this many bandwidths past its peak.
PEAK_WIDTH = 1.8

# For boxes with up to this many distinct points, direct summation is cheaper than lattice interpolation.
DIRECT_PLACES = 8_192
PLACES_PER_LATTICE_PART = 200_000
LATTICES_PER_SUM = 8
# A box's source is replicated to each salt bucket of its queries, so a bucket should be about as large as a lattice.
PROBES_PER_TASK = 100_000

# Rows beyond the cutoff add at most this fraction to a trusted kernel sum. Smaller sums are computed exactly.
OMITTED_SHARE = 0.002
LEAST_TRUSTED_SUM = 0.05

KEY = ["box", "part"]
SOURCE_SCHEMA = (
    "box array<double>, part bigint, is_lattice boolean, values array<double>"
)


@dataclass(frozen=True)
class KernelDensity:
    """A fitted kernel density model.

    ``places`` holds the distinct ``features`` with their ``weight``. ``sources`` holds each box's lattice or points.
    """

    bandwidth: float
    n_rows: int
    places: DataFrame
    sources: DataFrame

    def transform(self, queries: DataFrame) -> DataFrame:
        """Add ``log_density`` to a feature table. It is finite at any distance, or null if the model has no rows."""
        if not self.n_rows:
            return queries.withColumn("log_density", lit(None).cast("double"))
        boxes = _Boxes(self.bandwidth, self.n_rows, get_num_features(self.places))
        is_far = col("total") < LEAST_TRUSTED_SUM
        with_sums = queries.join(
            self._sums_in_reach(queries, boxes), "id", "left"
        ).fillna(0, ["total"])
        with_sums, metrics = checkpoint_with_metrics(with_sums, far=count_if(is_far))
        scored = with_sums.filter(~is_far).withColumn("log_sum", ln("total"))
        if metrics["far"]:
            scored = scored.unionByName(
                with_sums.filter(is_far).join(
                    self._exact_log_sums(with_sums.filter(is_far)), "id"
                )
            )
        log_density = col("log_sum") - log_normaliser(
            self.n_rows, self.bandwidth, boxes.width
        )
        return scored.select(*queries.columns, log_density.alias("log_density"))

    def _sums_in_reach(self, queries: DataFrame, boxes: "_Boxes") -> DataFrame:
        def compute_partial_sums(query_group: pa.Table, source: pa.Table) -> pa.Table:
            sums = (
                boxes.answer(source, to_matrix(query_group["features"]))
                if query_group.num_rows
                else np.zeros(0)
            )
            return pa.table({"id": query_group["id"], "total": sums})

        query_boxes = queries.select(
            "id", "features", explode_outer(boxes.in_reach()).alias("box")
        )
        query_boxes = checkpoint(
            lookup_join(query_boxes, self.sources.select(KEY), ["box"])
        )
        hot_keys = HotKeys.of(query_boxes, KEY, PROBES_PER_TASK)
        n_partitions = 2 * get_shuffle_partitions(queries.sparkSession)
        # Exploding a source would hold all its replicas in memory at once. A sort-merge join emits them one at a time.
        replicas = hot_keys.copy(self.sources.select(KEY)).join(
            self.sources.hint("merge"), KEY, "left"
        )
        sides = (hot_keys.deal(query_boxes), replicas.toDF(*replicas.columns))
        query_groups, source_groups = (
            side.repartition(n_partitions, *KEY, "salt").groupBy(*KEY, "salt")
            for side in sides
        )
        partial_sums = query_groups.cogroup(source_groups).applyInArrow(
            compute_partial_sums, "id bigint, total double"
        )
        return partial_sums.groupBy("id").agg(F.sum("total").alias("total"))

    def _exact_log_sums(self, queries: DataFrame) -> DataFrame:
        """Compute log kernel sums for queries far from all rows, with a cutoff based on nearest-neighbour distance."""
        weighted_points = WeightedPoints.of(self.places, lit(0), col("weight"))
        with_neighbors = NeighborIndex.build(weighted_points.table, 1).search(
            queries.select("id", "features")
        )
        squared_margin = 2 * self.bandwidth**2 * math.log(self.n_rows / OMITTED_SHARE)
        squared_cutoff = (
            col("neighbors")[0].squared_distance * (1 + 1e-9) + squared_margin
        )
        range_queries = with_neighbors.withColumns(
            {"search_group": lit(0), "reach": squared_cutoff}
        )
        return weighted_points.log_kernel_sums(range_queries, self.bandwidth).select(
            "id", "log_sum"
        )


def fit_density(rows: DataFrame, bandwidth: float = BANDWIDTH) -> KernelDensity:
    """Fit a Gaussian kernel density estimate to a feature table. Every row counts equally, including duplicates."""
    if bandwidth <= 0:
        raise ValueError(f"the bandwidth must be positive, not {bandwidth}")
    points, metrics = checkpoint_with_metrics(
        rows.groupBy("features").agg(count("*").alias("weight")), rows=F.sum("weight")
    )
    boxes = _Boxes(bandwidth, metrics["rows"] or 0, get_num_features(rows))
    with_box = points.withColumn("box", map_matrix("features", boxes.holding))

    supports_lattice = lit(boxes.width <= LATTICE_AXES)
    n_parts = ceil(
        col("count")
        / when(supports_lattice, PLACES_PER_LATTICE_PART).otherwise(DIRECT_PLACES)
    )
    dense_boxes = (
        with_box.groupBy("box")
        .count()
        .filter(col("count") > DIRECT_PLACES)
        .select("box", n_parts.alias("n_parts"))
    )
    part = pmod(xxhash64("features"), coalesce("n_parts", lit(1)))
    bucketed = lookup_join(with_box, dense_boxes, ["box"], "left")
    bucketed = bucketed.withColumns(
        {"part": part, "is_lattice": supports_lattice & col("n_parts").isNotNull()}
    )
    by_part = bucketed.repartition(
        get_shuffle_partitions(rows.sparkSession), *KEY
    ).groupBy(*KEY)
    sources = by_part.applyInArrow(lambda table: boxes.source(table), SOURCE_SCHEMA)
    while True:
        sources, metrics = checkpoint_with_metrics(
            sources, unmerged=expr("count_if(is_lattice AND part > 0)")
        )
        if not metrics["unmerged"]:
            return KernelDensity(bandwidth, boxes.n_rows, points, sources)
        merge_groups = (
            sources.filter("is_lattice")
            .withColumn("part", expr(f"part DIV {LATTICES_PER_SUM}"))
            .groupBy(*KEY)
        )
        sources = merge_groups.applyInArrow(_sum_lattices, SOURCE_SCHEMA).union(
            sources.filter("NOT is_lattice")
        )


class _Boxes(NamedTuple):
    """Grid geometry shared by fitting and scoring. A box is keyed by its lowest corner, in units of its side length."""

    bandwidth: float
    n_rows: int
    width: int

    @property
    def side(self) -> float:
        return BOX_NODES * SPACING * self.bandwidth

    @property
    def reach(self) -> float:
        """The cutoff radius in bandwidths. It is shorter than a box side for any feasible row count."""
        return math.sqrt(2 * math.log(self.n_rows / OMITTED_SHARE / LEAST_TRUSTED_SUM))

    @property
    def margin(self) -> int:
        """The half-kernel radius in nodes. The product of two half kernels peaks midway between their points."""
        return math.ceil((self.reach / 2 + PEAK_WIDTH) / SPACING)

    @property
    def lattice_shape(self) -> tuple[int, ...]:
        return (BOX_NODES + 2 * self.margin + 1,) * self.width

    def holding(self, points: np.ndarray) -> np.ndarray:
        """Return the key of the box containing each point."""
        return np.floor(points[:, :LATTICE_AXES] / self.side) + 0.0

    def in_reach(self) -> Column:
        """Return an array column of the boxes within the cutoff radius of each row's features."""
        offsets = np.array(
            list(product((-1, 0, 1), repeat=min(self.width, LATTICE_AXES)))
        )

        @arrow_udf("array<array<double>>")
        def find_nearby_boxes(features: pa.Array) -> pa.Array:
            points = to_matrix(features)
            box_keys = self.holding(points)
            squared_distances = 0
            for coords, corner, offset in zip(points.T, box_keys.T, offsets.T):
                # Where adjacent box keys are indistinguishable in floating point, match only the point's own box.
                fraction = np.where(
                    np.abs(corner) < 2**52, coords / self.side - corner, np.inf
                )
                squared_distances += np.square(
                    [fraction, np.zeros_like(fraction), 1 - fraction]
                )[offset + 1].T
            is_near = (
                squared_distances <= (self.reach * self.bandwidth / self.side) ** 2
            )
            row_indices, offset_indices = np.nonzero(is_near)
            return build_list_array(
                matrix_to_list_array(box_keys[row_indices] + offsets[offset_indices]),
                is_near.sum(axis=1),
            )

        return find_nearby_boxes("features")

    def source(self, places: pa.Table) -> pa.Table:
        """Build the source row for one part of a box, holding either its lattice or its weighted points."""
        first_row = places[:1]
        points = to_matrix(places["features"])
        weights = to_numpy(places["weight"])
        if first_row["is_lattice"][0].as_py():
            values = np.zeros(self.lattice_shape)
            for indices, window, left, right in self._half_kernels(first_row, points):
                values[window] += (left.T * weights[indices] @ right).reshape(
                    values[window].shape
                )
        else:
            values = np.column_stack([points, weights])
        return first_row.select([*KEY, "is_lattice"]).append_column(
            "values", matrix_to_list_array(values.reshape(1, -1))
        )

    def answer(self, source: pa.Table, queries: np.ndarray) -> np.ndarray:
        """Compute each query point's kernel sum over one source."""
        values = to_matrix(source["values"])
        if not source["is_lattice"][0].as_py():
            points, weights = np.hsplit(
                values.reshape(-1, self.width + 1), [self.width]
            )
            return local_kernel_sums(
                queries, points, weights, 0.5 / self.bandwidth**2
            ).ravel()
        lattice = values.reshape(self.lattice_shape)
        sums = np.zeros(len(queries))
        for indices, window, left, right in self._half_kernels(source, queries):
            sums[indices] = np.vecdot(
                left @ lattice[window].reshape(len(left.T), -1), right
            )
        return sums

    def _half_kernels(self, source: pa.Table, points: np.ndarray) -> Iterator[tuple]:
        """Yield the indices, surrounding lattice window and half-kernel values for each chunk of nearby points.

        The values are split into two factors, each covering half of the axes, so a matrix product can combine them.
        """
        positions = (
            points / self.side - to_matrix(source["box"])
        ) * BOX_NODES + self.margin
        nodes = np.arange(self.lattice_shape[0])
        scale = math.sqrt(SPACING * math.sqrt(2 / math.pi))
        for tile in group_indices_by_key(
            *((positions - self.margin) // (BOX_NODES // 2)).T
        ):
            for indices in chunk_rows(tile, BOX_NODES**2):
                bounds = zip(
                    np.floor(positions[indices].min(axis=0)),
                    np.ceil(positions[indices].max(axis=0)),
                )
                window = tuple(
                    slice(max(0, int(low) - self.margin), int(high) + self.margin + 1)
                    for low, high in bounds
                )
                deltas = (
                    SPACING * (coords[:, None] - nodes[span])
                    for coords, span in zip(positions[indices].T, window)
                )
                axis_kernels, ones = [
                    scale * np.exp(-np.minimum(delta * delta, 80)) for delta in deltas
                ], np.ones((len(indices), 1))
                halves = (
                    axis_kernels[: self.width // 2],
                    axis_kernels[self.width // 2 :],
                )
                yield indices, window, *(
                    reduce(_rowwise_outer_product, kernels, ones) for kernels in halves
                )


def _rowwise_outer_product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left[:, :, None] * right[:, None]).reshape(len(left), -1)


def _sum_lattices(parts: pa.Table) -> pa.Table:
    total = to_matrix(parts["values"]).sum(axis=0, keepdims=True)
    return (
        parts[:1].drop(["values"]).append_column("values", matrix_to_list_array(total))
    )
