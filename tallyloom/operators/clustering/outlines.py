"""Compute the density contour level that separates each 2D cluster from the others.

This requires every cluster's density at every row. A Gaussian is the convolution of two narrower ones (half kernels),
so instead of comparing rows pairwise, one half kernel spreads each row's weight onto nearby lattice nodes and the other
interpolates the summed weights. The cost is linear in the row count regardless of data density. Kernel sums are
additive, so a union of clusters costs no more than its parts.

A single row affects hundreds of nodes, so rows are shuffled to every nearby tile while each tile's nodes stay local to
its task. The nodes of skewed tiles are aggregated in one pass and broadcast, or aggregated in a DataFrame if there are
many such tiles.

Remote clusters, which are beyond the lattice's range from all other rows, are handled in one plan keyed by cluster.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache, partial
from itertools import batched, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    desc,
    explode,
    explode_outer,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    rint,
    sqrt,
)

from tallyloom.functions.arrays import (
    chunk_rows,
    build_list_array,
    group_indices_by_key,
    to_matrix,
    to_numpy,
)
from tallyloom.functions.vectors import array_from_exprs, literal
from tallyloom.operators.clustering.density import (
    BANDWIDTH,
    WeightedPoints,
    log_normaliser,
)
from tallyloom.operators.features import MAX_CLASSES
from tallyloom.operators.neighbors.index import NeighborIndex
from tallyloom.parallel.passes import Block, columns_of, fold
from tallyloom.parallel.skew import HotKeys, lookup_join, top_per_group
from tallyloom.parallel.small import collect_bounded, local_table
from tallyloom.parallel.workspace import (
    checkpoint,
    checkpoint_with_count,
    get_shuffle_partitions,
)

# Weight of a cluster's lowest inside density in its contour level. The highest outside density gets the remainder.
INSIDE_WEIGHT = 0.8

# Lattice geometry: node spacing in bandwidths, then node counts per tile side, margin and patch (tile plus margins).
SPACING = 0.75
TILE = 44
MARGIN = 10
PATCH = TILE + 2 * MARGIN
# Rows within this many nodes of a tile are replicated to it. Any other row's kernel is below exp(-72) in the tile.
HALO = 16
NODE_AREA = 2 * SPACING**2 / math.pi
TILES_PER_BATCH = 1_000

# The margin covers kernel values down to about exp(-60). Mean kernels below exp(-54) are computed directly instead.
LOWEST_TRUSTED = -54.0

# Remote cluster search: grid cell side in bandwidths, number of top candidates evaluated first, and error tolerance.
FAR_SPACING = 0.125
FAVOURITES = 256
FAR_TOLERANCE = 0.008

NODE_SCHEMA = "tile_x double, tile_y double, label bigint, node_x bigint, node_y bigint, weight double"
EXTREMES = ["label", "size", "lowest", "highest"]
EXTREMES_SCHEMA = "label bigint, size bigint, lowest double, highest double"


class _ClusterSet(NamedTuple):
    """The clusters to outline: ``unions`` of labels identified by index, or one cluster per label if that is None."""

    unions: Sequence[Sequence[int]] | None

    def touching(self, labels: np.ndarray) -> np.ndarray:
        """Return the ids of the clusters that contain any of the given distinct labels."""
        return (
            labels
            if self.unions is None
            else np.flatnonzero([np.isin(union, labels).any() for union in self.unions])
        )

    def hold(self, clusters: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Return a boolean membership matrix with one row per cluster and one column per label."""
        if self.unions is None or not len(clusters):
            return clusters[:, None] == labels
        return np.array(
            [np.isin(labels, self.unions[cluster_id]) for cluster_id in clusters]
        )

    def among(self, *labels: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and membership matrix of the clusters that contain any of the given distinct labels."""
        cluster_ids = self.touching(np.array(labels, np.int64))
        return cluster_ids, self.hold(cluster_ids, np.array(labels, np.int64))


def density_levels(
    rows: DataFrame,
    bandwidth: float = BANDWIDTH,
    unions: Sequence[Sequence[int]] | None = None,
) -> DataFrame:
    """Return the ``size`` and log-density contour ``level`` of each ``label`` with at least two rows.

    The level lies between ``lowest_inside``, the label's minimum log-density at its own rows, and
    ``highest_outside``, its maximum at any other row. Both are accurate to about 0.01. If ``unions`` lists sets of
    labels, which may overlap, those are outlined instead, each labelled by its index.
    """
    clusters = _ClusterSet(unions)
    extremes = collect_bounded(
        _lattice_extremes(rows, clusters, bandwidth).filter("size > 1"),
        MAX_CLASSES,
        "clusters",
    )
    remote_sizes = {
        label: size
        for label, size, _, highest in extremes
        if highest < size * math.exp(LOWEST_TRUSTED)
    }
    remote_log_sums = (
        _max_remote_log_sums(rows, clusters, remote_sizes, bandwidth)
        if remote_sizes
        else {}
    )
    levels = []
    for label, size, lowest, highest in extremes:
        normaliser = log_normaliser(size, bandwidth)
        log_sum = (
            remote_log_sums.get(label) if label in remote_sizes else math.log(highest)
        )
        inside = math.log(lowest) - normaliser
        outside = None
        level = None
        if log_sum is not None:
            outside = log_sum - normaliser
            level = INSIDE_WEIGHT * inside + (1 - INSIDE_WEIGHT) * outside
        levels.append((label, size, inside, outside, level))
    label_type = rows.schema["label"].dataType.simpleString()
    schema = f"label {label_type}, size bigint, lowest_inside double, highest_outside double, level double"
    return local_table(rows.sparkSession, levels, schema)


def _lattice_extremes(
    rows: DataFrame, clusters: _ClusterSet, bandwidth: float
) -> DataFrame:
    """Compute each cluster's size, minimum kernel sum at its own rows and maximum kernel sum at other rows."""
    tile_key = ["tile_x", "tile_y"]
    step = col("step")
    tiled = rows.select(
        "id", col("label").cast("bigint"), "features", lit(True).alias("is_own")
    )
    for pos, axis in enumerate("xy"):
        scaled = col("features")[pos] / (SPACING * bandwidth)
        offset = pmod(scaled, lit(TILE))
        shifted_cols = {
            tile_key[pos]: rint((scaled - offset) / TILE) + step,
            axis: offset - TILE * step,
        }
        tiled = tiled.withColumn("step", explode(lit([-1, 0, 1]))).withColumns(
            shifted_cols
        )
        tiled = tiled.withColumn("is_own", col("is_own") & (step == 0))
        tiled = tiled.filter(col(axis).between(-HALO, TILE + HALO))
    tiled = tiled.select(
        "id", *tile_key, "label", array("x", "y").alias("place"), "is_own"
    )

    hot_keys = HotKeys.of(tiled, tile_key)
    is_skewed = hot_keys.is_hot() if hot_keys.complete else lit(True)
    non_skewed = (
        tiled.filter(~is_skewed)
        .drop("id")
        .repartition(get_shuffle_partitions(rows.sparkSession), *tile_key)
    )
    extremes = non_skewed.sortWithinPartitions(*tile_key).mapInArrow(
        partial(_complete_tile_extremes, clusters), EXTREMES_SCHEMA
    )
    if hot_keys.complete:
        patches = fold(
            tiled.select(is_skewed, *tile_key, "label", "place"),
            _skewed_tile_patches,
            _merge_patches,
        )
        interpolate = partial(
            _skewed_tile_extremes,
            clusters,
            rows.sparkSession.sparkContext.broadcast(patches),
        )
        owned_rows = tiled.filter(is_skewed & col("is_own")).select(
            *tile_key, "label", "place"
        )
        extremes = extremes.union(owned_rows.mapInArrow(interpolate, EXTREMES_SCHEMA))
    else:
        salted = hot_keys.deal(tiled.filter(is_skewed))
        partial_weights = salted.groupBy(*tile_key, "salt").applyInArrow(
            _spread, NODE_SCHEMA
        )
        nodes = partial_weights.groupBy(*tile_key, "label", "node_x", "node_y").agg(
            F.sum("weight").alias("weight")
        )
        cogrouped = (
            salted.filter("is_own")
            .groupBy(*tile_key, "salt")
            .cogroup(hot_keys.copy(nodes).groupBy(*tile_key, "salt"))
        )
        extremes = extremes.union(
            cogrouped.applyInArrow(
                lambda tile_rows, tile_nodes: _tile_split_extremes(
                    clusters, tile_rows, tile_nodes
                ),
                EXTREMES_SCHEMA,
            )
        )
    return extremes.groupBy("label").agg(
        F.sum("size").alias("size"), F.min("lowest"), F.max("highest")
    )


def _complete_tile_extremes(
    clusters: _ClusterSet, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute the kernel sum extremes in each tile. Input rows must be sorted by tile."""
    get_membership = lru_cache(clusters.among)

    def iter_tile_chunks() -> Iterator[tuple]:
        for tile_x, tile_y, *columns in map(columns_of, batches):
            for indices in group_indices_by_key(tile_x, tile_y):
                yield (tile_x[indices[0]], tile_y[indices[0]]), [
                    column[indices] for column in columns
                ]

    def iter_tile_extremes() -> Iterator[Block]:
        for _, chunks in groupby(iter_tile_chunks(), itemgetter(0)):
            labels, points, is_own = map(
                np.concatenate, zip(*(columns for _, columns in chunks))
            )
            if is_own.any():
                distinct_labels, label_indices = np.unique_inverse(labels)
                patches = [
                    _build_patch(points[label_indices == i])
                    for i in range(len(distinct_labels))
                ]
                yield _interpolate_extremes(
                    *get_membership(*distinct_labels),
                    patches,
                    points[is_own],
                    label_indices[is_own],
                )

    for results in batched(iter_tile_extremes(), TILES_PER_BATCH):
        yield pa.record_batch(list(map(np.concatenate, zip(*results))), EXTREMES)


def _skewed_tile_patches(
    is_crowded: np.ndarray, *columns: np.ndarray
) -> dict[tuple, np.ndarray]:
    """Build the patches for a batch's skewed tiles, keyed by tile and label."""
    *keys, points = (column[is_crowded] for column in columns)
    return {
        tuple(key[indices[0]] for key in keys): _build_patch(points[indices])
        for indices in group_indices_by_key(*keys)
    }


def _merge_patches(left: dict, right: dict) -> dict:
    return (
        left
        | right
        | {key: left[key] + right[key] for key in left.keys() & right.keys()}
    )


def _skewed_tile_extremes(
    clusters: _ClusterSet, patches: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute the extremes for rows in skewed tiles from broadcast patches, without shuffling the rows."""
    for tile_x, tile_y, labels, points in map(columns_of, batches):
        for indices in group_indices_by_key(tile_x, tile_y):
            keys = sorted(
                key
                for key in patches.value
                if key[:2] == (tile_x[indices[0]], tile_y[indices[0]])
            )
            tile_labels = [key[2] for key in keys]
            tile_patches = [patches.value[key] for key in keys]
            extremes = _interpolate_extremes(
                *clusters.among(*tile_labels),
                tile_patches,
                points[indices],
                np.searchsorted(tile_labels, labels[indices]),
            )
            yield pa.record_batch(list(extremes), EXTREMES)


def _tile_split_extremes(
    clusters: _ClusterSet, rows: pa.Table, nodes: pa.Table
) -> pa.Table:
    """Compute the extremes for one salt bucket of a skewed tile, using all of the tile's nodes."""
    labels, label_indices = np.unique_inverse(to_numpy(nodes["label"]))
    patches = np.zeros((len(labels), PATCH, PATCH))
    patches[label_indices, to_numpy(nodes["node_x"]), to_numpy(nodes["node_y"])] = (
        to_numpy(nodes["weight"])
    )
    points = to_matrix(rows["place"]) if rows.num_rows else np.zeros((0, 2))
    patch_indices = np.searchsorted(labels, to_numpy(rows["label"]))
    return pa.table(
        list(
            _interpolate_extremes(
                *clusters.among(*labels), patches, points, patch_indices
            )
        ),
        EXTREMES,
    )


def _spread(rows: pa.Table) -> pa.Table:
    labels = to_numpy(rows["label"])
    points = to_matrix(rows["place"])
    tables = []
    for indices in group_indices_by_key(labels):
        patch = _build_patch(points[indices])
        x, y = np.nonzero(patch > NODE_AREA * math.exp(-((MARGIN * SPACING) ** 2)))
        keys = rows.select(["tile_x", "tile_y", "label"]).take(
            np.full(len(x), indices[0])
        )
        tables.append(
            pa.table(
                [*keys.columns, x, y, patch[x, y]],
                [*keys.column_names, "node_x", "node_y", "weight"],
            )
        )
    return pa.concat_tables(tables)


def _build_patch(places: np.ndarray) -> np.ndarray:
    """Accumulate the given points' weights on the lattice nodes of a tile and its margin."""
    return NODE_AREA * sum(
        kernel_x.T @ kernel_y
        for kernel_x, kernel_y in map(_half_kernels, chunk_rows(places, PATCH))
    )


def _interpolate_extremes(
    cluster_ids: np.ndarray,
    membership: np.ndarray,
    patches: Sequence[np.ndarray],
    places: np.ndarray,
    patch_indices: np.ndarray,
) -> Block:
    """Compute each cluster's ``EXTREMES`` at the given points. ``membership`` maps clusters to their patches."""
    size = np.zeros(len(cluster_ids), np.int64)
    lowest = np.full(len(cluster_ids), np.inf)
    highest = np.zeros(len(cluster_ids))
    for point_chunk, index_chunk in zip(
        chunk_rows(places, PATCH), chunk_rows(patch_indices, PATCH)
    ):
        kernel_x, kernel_y = _half_kernels(point_chunk)
        sums = membership @ [
            np.einsum("ij,ij->i", kernel_x @ patch, kernel_y) for patch in patches
        ]
        is_member = membership[:, index_chunk]
        size += is_member.sum(axis=1)
        lowest = np.minimum(lowest, sums.min(axis=1, where=is_member, initial=np.inf))
        highest = np.maximum(highest, sums.max(axis=1, where=~is_member, initial=0))
    return cluster_ids, size, lowest, highest


def _half_kernels(places: np.ndarray) -> list[np.ndarray]:
    """Evaluate the half kernel along each axis between a tile's points and the nodes of its patch."""
    nodes = np.arange(PATCH) - MARGIN
    return [
        np.exp(-np.minimum(np.square((coords[:, None] - nodes) * SPACING), 150))
        for coords in places.T
    ]


def _max_remote_log_sums(
    rows: DataFrame, clusters: _ClusterSet, sizes: dict[int, int], bandwidth: float
) -> dict[int, float]:
    """Return each remote cluster's maximum log kernel sum over non-member rows, if there are any.

    The points with the highest upper bounds are evaluated exactly first. A single join then evaluates all points whose
    upper bound could still beat that result, so the job count is independent of the number of rows and clusters.
    """
    remote_ids = np.array(list(sizes))
    kernel_scale = 2 * bandwidth**2
    members = _explode_search_groups(
        rows, remote_ids, lambda _, labels: clusters.hold(remote_ids, labels).T
    )
    members = WeightedPoints.of(members, col("search_group"), lit(1))
    # A kernel sum lies between the nearest member's kernel value and ``size`` times that value.
    slack = {label: kernel_scale * math.log(size) for label, size in sizes.items()}
    non_members = _nearby_non_members(rows, members.table, clusters, slack)

    with_nearest = NeighborIndex.build(
        members.table.withColumnRenamed("search_group", "label"), 1, by="label"
    ).search(non_members)
    columns = (
        "id",
        "label search_group",
        "features",
        "neighbors[0].squared_distance nearest",
    )
    with_nearest = checkpoint(with_nearest.selectExpr(*columns))
    min_distances = with_nearest.groupBy("search_group").agg(F.min("nearest")).collect()
    if not min_distances:
        return {}
    candidates = with_nearest.filter(
        col("nearest")
        <= _lookup_by_group(
            {label: nearest + slack[label] for label, nearest in min_distances}
        )
    )
    squared_cutoff = (
        F.pow(sqrt("nearest") * (1 + 1e-9) + 2 * FAR_SPACING * bandwidth, 2)
        + _lookup_by_group(slack)
        + 12 * kernel_scale
    )
    candidates, n_candidates = checkpoint_with_count(
        candidates.withColumn("reach", squared_cutoff)
    )

    def compute_max_log_sums(places: DataFrame) -> dict[int, float]:
        return dict(
            members.log_kernel_sums(places, bandwidth)
            .groupBy("search_group")
            .max("log_sum")
            .collect()
        )

    if n_candidates <= FAVOURITES * len(min_distances):
        return compute_max_log_sums(candidates)
    candidates = checkpoint(_with_upper_bounds(candidates, members, bandwidth))
    initial_maxima = compute_max_log_sums(
        top_per_group(candidates, ["search_group"], [desc("ceiling"), "id"], FAVOURITES)
    )
    refined_maxima = compute_max_log_sums(
        candidates.filter(
            col("ceiling") > _lookup_by_group(initial_maxima) + FAR_TOLERANCE
        )
    )
    return {
        label: max(log_sum, refined_maxima.get(label, log_sum))
        for label, log_sum in initial_maxima.items()
    }


def _nearby_non_members(
    rows: DataFrame, members: DataFrame, clusters: _ClusterSet, slack: dict[int, float]
) -> DataFrame:
    """Return ``id, label, features`` for each cluster's distinct nearby non-member points.

    A point is kept if its squared distance to the cluster may be within ``slack`` of the nearest non-member's. The
    cluster's outermost members give an upper bound on that minimum, and its bounding box gives a lower bound per point.
    """
    extreme_exprs = (
        f"{agg}_by(features, features[{pos}])"
        for agg in ("min", "max")
        for pos in range(2)
    )
    outermost = dict(
        members.groupBy("search_group").agg(array_from_exprs(extreme_exprs)).collect()
    )
    remote_ids, outermost = np.array(list(slack)), np.array(
        [outermost[label] for label in slack]
    )
    box_min = outermost.min(axis=1)
    box_max = outermost.max(axis=1)

    def compute_min_distances(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
        minima = np.full(len(remote_ids), np.inf)
        for indices in chunk_rows(np.arange(len(points)), outermost.size):
            squared_distances = (
                np.square(points[indices, None, None] - outermost)
                .sum(axis=3)
                .min(axis=2)
            )
            minima = np.minimum(
                minima,
                squared_distances.min(
                    axis=0,
                    where=~clusters.hold(remote_ids, labels[indices]).T,
                    initial=np.inf,
                ),
            )
        return minima

    thresholds = fold(
        rows.select("features", "label"), compute_min_distances, np.minimum
    ) * (1 + 1e-9) + list(slack.values())

    def is_nearby_non_member(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
        lower_bounds = np.square(
            points[:, None] - points[:, None].clip(box_min, box_max)
        ).sum(axis=2)
        return (lower_bounds <= thresholds) & ~clusters.hold(remote_ids, labels).T

    candidates = (
        _explode_search_groups(rows, remote_ids, is_nearby_non_member)
        .selectExpr("search_group label", "features")
        .distinct()
    )
    return checkpoint(candidates.withColumn("id", monotonically_increasing_id()))


def _explode_search_groups(
    rows: DataFrame, groups: np.ndarray, predicate: Callable[..., np.ndarray]
) -> DataFrame:
    """Emit each row once per ``search_group`` for which the matrix ``predicate(points, labels)`` is true."""

    @arrow_udf("array<bigint>")
    def find_matching_groups(features: pa.Array, labels: pa.Array) -> pa.Array:
        chunks = zip(
            chunk_rows(to_matrix(features), len(groups)),
            chunk_rows(to_numpy(labels), len(groups)),
        )
        mask = np.concatenate([predicate(*chunk) for chunk in chunks])
        return build_list_array(pa.array(groups[np.nonzero(mask)[1]]), mask.sum(axis=1))

    exploded = rows.select(
        "features",
        explode_outer(find_matching_groups("features", "label")).alias("search_group"),
    )
    return exploded.filter(col("search_group").isNotNull())


def _lookup_by_group(values: dict[int, float]) -> Column:
    return expr(
        f"map({', '.join(f'{label}L, {literal(value)}' for label, value in values.items())})[search_group]"
    )


def _with_upper_bounds(
    places: DataFrame, members: WeightedPoints, bandwidth: float
) -> DataFrame:
    """Add ``ceiling``, an upper bound on each point's log kernel sum, from exact values at its grid cell's corners.

    The log sum plus a single kernel's quadratic term is convex, so the log sum exceeds the bilinear interpolation of
    the corners by at most that term's interpolation error. The number of corners scales with area, not row count.
    """
    cell_size = FAR_SPACING * bandwidth
    cell_key = ["square_x", "square_y", "search_group"]
    for pos, axis in enumerate("xy"):
        scaled = col("features")[pos] / cell_size
        places = places.withColumn(axis, pmod(scaled, lit(1)))
        places = places.withColumn(f"square_{axis}", rint(scaled - col(axis)) + 0.0)
    corners = places.groupBy(*cell_key).agg(F.min("reach").alias("reach"))
    corners = corners.withColumn("corner", explode(lit([0, 1, 2, 3])))
    corner_coords = array(
        expr("square_x + corner % 2") * cell_size,
        expr("square_y + corner DIV 2") * cell_size,
    )
    corners = checkpoint(
        corners.withColumns(
            {"features": corner_coords, "id": monotonically_increasing_id()}
        )
    )
    corner_values = corners.join(
        members.log_kernel_sums(corners, bandwidth), ["id", "search_group"]
    ).groupBy(*cell_key)
    corner_values = corner_values.agg(
        expr("sort_array(collect_list(struct(corner, log_sum))).log_sum at")
    )
    bilinear_expr = (
        "(1 - y) * ((1 - x) * at[0] + x * at[1]) + y * ((1 - x) * at[2] + x * at[3])"
    )
    upper_bound = expr(
        f"{bilinear_expr} + {FAR_SPACING**2 / 2}D * (x * (1 - x) + y * (1 - y))"
    )
    joined = lookup_join(places, corner_values, cell_key)
    return joined.select(
        "id", "search_group", "features", "reach", upper_bound.alias("ceiling")
    )
