"""Agglomerative clustering with Ward linkage: the exact merge tree, its cuts, and approximate cuts in any dimension.

The exact tree is built in a few passes. Each partitions the space into cells, and every cell performs the merges that
no outside cluster can affect. The remaining clusters, mostly near cell boundaries, are a small fraction of the input,
and the next pass repartitions them along different axes. If a pass stalls, the next one searches for nearest neighbours
across cells. That always merges at least the closest pair, so the tree completes without exceeding the cell size limit.

On a regular lattice, each tie depends on the one with the next lower id, and only one cell at a time can resolve that
dependency chain. Once a pass detects this, cells grow to their size limit so that the chain crosses few boundaries.
Random tie-breaking produces only short chains (Blelloch, Fineman and Shun 2012), so it is also supported.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    greatest,
    least,
    lit,
    posexplode,
    struct,
    xxhash64,
)

from tallyloom.functions.arrays import (
    find_nearest_centres,
    random_rotation,
    sum_by_group,
    matrix_to_list_array,
    to_matrix,
    to_numpy,
)
from tallyloom.functions.vectors import array_from_exprs
from tallyloom.operators.clustering.components import (
    connected_components,
    local_connected_components,
)
from tallyloom.operators.clustering.kmeans import (
    fit_micro_clusters,
    refine_weighted_centres,
)
from tallyloom.operators.clustering.reciprocal import (
    Clusters,
    OutsideBound,
    merge_reciprocal_neighbors,
    find_nearest_clusters,
    ward_size_factor,
)
from tallyloom.operators.features import get_num_features
from tallyloom.operators.neighbors.cells import cell_count, sample_size
from tallyloom.operators.neighbors.exact import EXACT
from tallyloom.operators.neighbors.kdtree import KdTree
from tallyloom.operators.sampling import layout_sample
from tallyloom.parallel.ranks import with_range_buckets, with_rank
from tallyloom.parallel.skew import HotKeys, lookup_join
from tallyloom.parallel.small import collect_bounded, local_table
from tallyloom.parallel.workspace import (
    cached,
    checkpoint,
    checkpoint_with_count,
    checkpoint_with_metrics,
    get_shuffle_partitions,
)

CELL_CLUSTERS = 30_000
# A single task performs the final merges once at most this many clusters remain and the cells have done most of the work.
LAST_PASS_CLUSTERS = 5_000
LAST_PASS_SHARE = 0.35
TINY_TABLE_PLACES = 256
MIN_CELLS = 4
EMPTY_CELL_SIZE = 2.0**63
CHAINED_SHARE = 0.6
STALLED_SHARE = 0.9
PASSES_PER_CHECKPOINT = 16
MICRO_CLUSTERS = 1_500

CLUSTER_SCHEMA = "id bigint, size bigint, total array<double>, height double"
VISIT_SCHEMA = f"{CLUSTER_SCHEMA}, precedence bigint, cell int"


def ward_merge_tree(rows: DataFrame, tie_seed: int | None = None) -> DataFrame:
    """Return one row of ``right_id, left_id, height, size`` per merge for a low-dimensional feature table.

    A cluster is identified by its lowest id, so ``right_id`` is merged into ``left_id``. The merge height for clusters
    of sizes a and b is sqrt(2ab / (a + b)) times the distance between their means. Ties are broken by lowest id.

    With a ``tie_seed``, ties are broken by a hash of the ids instead. Every merge still joins a closest pair, and
    gridded data, such as rounded coordinates, needs no more passes than other data.
    """
    n_features = get_num_features(rows)
    precedence = col("id") if tie_seed is None else xxhash64(lit(tie_seed), "id")
    distinct_points = rows.groupBy("features").agg(
        F.min("id").alias("id"), F.count("*").alias("size")
    )
    distinct_points, metrics = checkpoint_with_metrics(
        distinct_points, live=F.count("*")
    )
    merges = _merge_duplicates(rows, distinct_points)
    total = array_from_exprs(f"features[{pos}] * size" for pos in range(n_features))
    active = distinct_points.select(
        "id", "size", total.alias("total"), lit(0.0).alias("height")
    )

    last_pass_limit = min(
        LAST_PASS_CLUSTERS,
        CELL_CLUSTERS,
        max(TINY_TABLE_PLACES, LAST_PASS_SHARE * metrics["live"]),
    )
    is_stalled = False
    is_chained = False
    is_active = col("merged_into").isNull()
    for pass_num in count(1):
        if (n_active := metrics["live"]) <= 1:
            return merges
        n_cells = max(
            MIN_CELLS,
            cell_count(rows.sparkSession, n_active, CELL_CLUSTERS, EXACT.max_cells),
        )
        if is_chained:
            n_cells = min(EXACT.max_cells, math.ceil(n_active / CELL_CLUSTERS))
        layout = _Layout.of(
            active,
            n_active,
            n_cells if n_active > last_pass_limit else 1,
            random_rotation(n_features, pass_num),
        )
        is_stalled = is_stalled and layout.cells.n_leaves > 1
        merge_fn = _merge_across_walls if is_stalled else _merge_in_cells
        merged = merge_fn(active.withColumn("precedence", precedence), layout)
        result, metrics = checkpoint_with_metrics(merged, live=count_if(is_active))
        active = result.filter(is_active).drop("merged_into")
        absorbed = result.filter(~is_active)
        is_stalled = not is_stalled and metrics["live"] > STALLED_SHARE * n_active
        is_chained = is_chained or metrics["live"] > CHAINED_SHARE * n_active
        merges = merges.unionByName(
            absorbed.selectExpr("id right_id", "merged_into left_id", "height", "size")
        )
        if pass_num % PASSES_PER_CHECKPOINT == 0:
            merges = checkpoint(
                merges.coalesce(get_shuffle_partitions(rows.sparkSession))
            )


def cut_tree(rows: DataFrame, tree: DataFrame, n_clusters: int = 3) -> DataFrame:
    """Return ``id, cluster`` after undoing the last ``n_clusters - 1`` merges. A cluster's label is its lowest id."""
    last_merges = tree.orderBy(desc("height"), desc("left_id"), desc("right_id")).limit(
        n_clusters - 1
    )
    edges = tree.join(last_merges.select("right_id"), "right_id", "left_anti")
    components = connected_components(
        edges.selectExpr("0 graph", "left_id place", "left_id a", "right_id b")
    )
    labelled = rows.select("id").join(
        components.withColumnRenamed("node", "id"), "id", "left"
    )
    return labelled.select("id", coalesce("component", "id").alias("cluster"))


def approximate_ward_cuts(
    rows: DataFrame,
    cuts: Sequence[int],
    resolution: int = MICRO_CLUSTERS,
    seed: int = 0,
) -> DataFrame:
    """Return ``n_clusters, id, cluster`` for nested cuts of a micro-cluster hierarchy, for any number of features.

    ``resolution`` controls accuracy: it is the number of micro-clusters that summarise the rows, at least ten per
    cluster. Cuts never split a micro-cluster, so a higher value follows the exact boundaries more closely, at a
    proportionally higher cost per row. The rows are scanned a fixed number of times and never shuffled. A cluster's
    label is its lowest id.
    """
    n_micro = max(resolution, 10 * max(cuts))
    with cached(rows.select("id", "features")) as cached_rows:
        micro = fit_micro_clusters(cached_rows, n_micro, seed)
        assigned = checkpoint(
            micro.before.transform(cached_rows).selectExpr("id", "cluster micro")
        )

    micro_stats = assigned.groupBy("micro").agg(
        F.min("id").alias("name"), F.count("*").alias("size")
    )
    sorted_stats = sorted(
        collect_bounded(
            micro_stats.select("name", "micro", "size"), n_micro, "micro-clusters"
        )
    )
    min_ids, micro_ids, sizes = np.array(sorted_stats, np.int64).reshape(-1, 3).T
    roots = _nested_cuts(micro.after.centres[micro_ids], sizes, cuts)
    lookup = local_table(
        rows.sparkSession,
        zip(micro_ids, min_ids[roots].T.tolist()),
        "micro int, clusters array<bigint>",
    )
    labelled = lookup_join(assigned, lookup, ["micro"]).select(
        "id", posexplode("clusters").alias("cut", "cluster")
    )
    return labelled.select(
        lit(list(cuts))[col("cut")].alias("n_clusters"), "id", "cluster"
    )


@dataclass(frozen=True)
class _Layout:
    """Spatial partitioning for one pass: boxes in rotated coordinates, with the ``smallest`` cluster size in each."""

    cells: KdTree
    rotation: np.ndarray
    smallest: np.ndarray

    @classmethod
    def of(
        cls, live: DataFrame, n_active: int, n_cells: int, rotation: np.ndarray
    ) -> Self:
        if n_cells == 1:
            return cls(
                EXACT.partition(np.zeros((1, len(rotation))), 1), rotation, np.ones(1)
            )
        sample = layout_sample(live, n_active, sample_size(n_cells, len(rotation)))
        cells = EXACT.partition(
            to_matrix(sample["total"]) / to_numpy(sample["size"])[:, None] @ rotation,
            n_cells,
        )
        layout = cls(cells, rotation, np.full(cells.n_leaves, EMPTY_CELL_SIZE))
        nonempty_cells, min_sizes = (
            layout.located(live).groupBy("cell").min("size").toArrow().columns
        )
        layout.smallest[to_numpy(nonempty_cells)] = to_numpy(min_sizes)
        return layout

    def outside(self, cell: int) -> OutsideBound:
        """Return a lower bound on merge cost outside ``cell``. Small clusters loosen it less in more distant cells."""
        other_cells = np.delete(np.arange(self.cells.n_leaves), cell)
        gaps = self.cells.gaps_from(cell)[other_cells]
        order = np.lexsort((self.smallest[other_cells], gaps))
        sizes, first_idx = np.unique(
            np.minimum.accumulate(self.smallest[other_cells][order]), return_index=True
        )
        gaps = gaps[order][first_idx]

        def lower_bound(cluster_sizes: np.ndarray, means: np.ndarray) -> np.ndarray:
            clearance = self.cells.clearance(
                means @ self.rotation, cell
            ) - _rotation_error_bound(means)
            distances = np.maximum(clearance[:, None] + gaps * (1 - 1e-9), 0)
            return (
                ward_size_factor(cluster_sizes[:, None], sizes) * np.square(distances)
            ).min(axis=1)

        return lower_bound

    def located(self, live: DataFrame) -> DataFrame:
        """Add a ``cell`` column with the cell that contains each cluster's mean."""

        @arrow_udf("int")
        def assign_cell(totals: pa.Array, sizes: pa.Array) -> pa.Array:
            return pa.array(
                self.cells.locate(
                    to_matrix(totals) / to_numpy(sizes)[:, None] @ self.rotation
                ),
                pa.int32(),
            )

        return live.withColumn("cell", assign_cell("total", "size"))

    def by_cell(self, live: DataFrame) -> GroupedData:
        """Group the clusters by cell, with one partition per cell."""
        return (
            self.located(live)
            .repartitionById(self.cells.n_leaves, "cell")
            .groupBy("cell")
        )


def _merge_in_cells(live: DataFrame, layout: _Layout) -> DataFrame:
    """Run one merge pass within each cell. Return every cluster, with a null ``merged_into`` if it is still active."""

    def merge_cell(table: pa.Table) -> pa.Table:
        table, cell = table.sort_by("precedence"), table["cell"][0].as_py()
        clusters = _to_clusters(table)
        outside_bound = layout.outside(cell) if layout.cells.n_leaves > 1 else None
        parent_idx = merge_reciprocal_neighbors(
            clusters, outside_bound, to_numpy(table["id"])
        )
        columns = [
            clusters.size.astype(np.int64),
            matrix_to_list_array(clusters.total),
            clusters.height,
        ]
        parent_ids = table["id"].take(pa.array(parent_idx, mask=parent_idx < 0))
        return pa.table(
            [table["id"], *columns, parent_ids],
            ["id", *Clusters._fields, "merged_into"],
        )

    return layout.by_cell(live).applyInArrow(
        merge_cell, f"{CLUSTER_SCHEMA}, merged_into bigint"
    )


def _merge_across_walls(live: DataFrame, layout: _Layout) -> DataFrame:
    """Run one pass that finds each cluster's nearest neighbour across all cells and merges the reciprocal pairs."""
    match_schema = pa.schema(
        {
            "id": pa.int64(),
            "squared": pa.float64(),
            "turn": pa.int64(),
            "partner": pa.int64(),
        }
    )

    def route_queries(table: pa.Table) -> pa.Table:
        """Replicate each cluster to every cell that could hold a neighbour as close as its nearest in-cell one."""
        clusters = _to_clusters(table)
        indices = np.arange(table.num_rows)
        means, (_, sq_dists) = clusters.total / clusters.size[
            :, None
        ], find_nearest_clusters(clusters, indices, indices)
        radius = np.sqrt(
            sq_dists / ward_size_factor(clusters.size, layout.smallest.min())
        ) * (1 + 1e-9) + _rotation_error_bound(means)
        query_idx, cells = layout.cells.leaves_within(
            means @ layout.rotation, np.square(radius)
        )
        return (
            table.drop(["cell"])
            .take(query_idx)
            .append_column("cell", pa.array(cells, pa.int32()))
        )

    def search_cell(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        if not (queries.num_rows and candidates.num_rows):
            return match_schema.empty_table()
        combined = pa.concat_tables([queries, candidates], promote_options="default")
        precedences, first_idx, inverse = np.unique(
            to_numpy(combined["precedence"]), return_index=True, return_inverse=True
        )
        (query_idx, candidate_idx), ids = (
            np.split(inverse, [queries.num_rows]),
            to_numpy(combined["id"])[first_idx],
        )
        nearest, sq_dists = find_nearest_clusters(
            _to_clusters(combined.take(first_idx)), query_idx, np.sort(candidate_idx)
        )
        return pa.table(
            [ids[query_idx], sq_dists, precedences[nearest], ids[nearest]],
            schema=match_schema,
        )

    routed = checkpoint(layout.by_cell(live).applyInArrow(route_queries, VISIT_SCHEMA))
    hot_keys = HotKeys.of(routed, ["cell"], 2 * CELL_CLUSTERS)
    n_tasks = layout.cells.n_leaves
    salted = (hot_keys.deal(routed), hot_keys.copy(layout.located(live)))
    query_groups, candidate_groups = (
        df.repartition(2 * n_tasks, "cell", "salt").groupBy("cell", "salt")
        for df in salted
    )
    matches = query_groups.cogroup(candidate_groups).applyInArrow(
        search_cell, "id bigint, squared double, turn bigint, partner bigint"
    )
    best = F.min(struct("squared", "turn", "partner")).alias("best")
    best_matches = matches.groupBy("id").agg(best).select("id", "best.*")

    pair_window = Window.partitionBy(least("id", "partner"), greatest("id", "partner"))
    paired = live.join(best_matches, "id").withColumn(
        "pair", collect_list(struct(*Clusters._fields)).over(pair_window)
    )
    return paired.selectExpr(
        "id",
        "IF(size(pair) = 2, pair[0].size + pair[1].size, size) size",
        "IF(size(pair) = 2, zip_with(pair[0].total, pair[1].total, (a, b) -> a + b), total) total",
        "IF(size(pair) = 2, greatest(sqrt(squared), array_max(pair.height)), height) height",
        "IF(size(pair) = 2 AND partner < id, partner, NULL) merged_into",
    )


def _to_clusters(table: pa.Table) -> Clusters:
    return Clusters(*(to_numpy(table[name]).astype(float) for name in Clusters._fields))


def _rotation_error_bound(means: np.ndarray) -> np.ndarray:
    """Return an upper bound on the floating-point error from rotating each mean."""
    return 1e-12 * np.abs(means).sum(axis=1)


def _merge_duplicates(rows: DataFrame, places: DataFrame) -> DataFrame:
    """Return the height-0 merges, where rows with identical features merge into their lowest id in ascending order."""
    duplicate_points = places.filter("size > 1").selectExpr("features", "id left_id")
    duplicates = lookup_join(
        rows.selectExpr("features", "id right_id"), duplicate_points, ["features"]
    ).drop("features")
    duplicates, n_duplicates = checkpoint_with_count(duplicates)
    ranked = with_rank(
        with_range_buckets(duplicates, "right_id", n_duplicates),
        ["right_id"],
        ["left_id"],
    )
    return ranked.filter("rank > 0").selectExpr(
        "right_id", "left_id", "0D height", "rank + 1 size"
    )


def _nested_cuts(
    means: np.ndarray, sizes: np.ndarray, cuts: Sequence[int]
) -> np.ndarray:
    """For each cut, label every micro-cluster with the lowest micro-cluster index in its cluster.

    Ward's early merges are greedy and leave irregular boundaries, so the finest cut is refined with k-means first and
    the coarser cuts are merged from the result.
    """
    totals = means * sizes[:, None]
    if len(means) <= max(cuts):
        return _ward_cuts(totals, sizes, cuts)
    _, ward_labels = np.unique(
        _ward_cuts(totals, sizes, [max(cuts)])[0], return_inverse=True
    )
    centres = (
        sum_by_group(totals, ward_labels, max(cuts))
        / np.bincount(ward_labels, sizes)[:, None]
    )
    refined_labels = find_nearest_centres(
        means, refine_weighted_centres(means, sizes, centres)
    )[0]
    # Renumber the refined clusters by their first micro-cluster so that merging preserves the lowest id.
    _, first_idx, refined_labels = np.unique(
        refined_labels, return_index=True, return_inverse=True
    )
    first_idx, labels = np.unique(first_idx[refined_labels], return_inverse=True)
    return first_idx[
        _ward_cuts(
            sum_by_group(totals, labels, len(first_idx)),
            np.bincount(labels, sizes),
            cuts,
        )[:, labels]
    ]


def _ward_cuts(
    totals: np.ndarray, sizes: np.ndarray, cuts: Sequence[int]
) -> np.ndarray:
    clusters = Clusters(sizes.astype(float), totals.copy(), np.zeros(len(sizes)))
    parent_idx = merge_reciprocal_neighbors(clusters)
    merge_order = 1 + np.lexsort((parent_idx[1:], clusters.height[1:]))
    merges_per_cut = (merge_order[: max(0, len(sizes) - cut)] for cut in cuts)
    return np.array(
        [
            local_connected_components(len(sizes), merges, parent_idx[merges])
            for merges in merges_per_cut
        ]
    )
