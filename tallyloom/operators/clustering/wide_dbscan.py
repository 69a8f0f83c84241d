"""Exact DBSCAN for high-dimensional data, such as images.

The radius search runs twice, and its pairs are reduced within each task. The first search stops for a row once it has
enough neighbours to be a core point. The second compares core points until they are connected, and each task reduces
their pairs to star graphs. Only a few pairs per row are ever materialised, however many neighbours it has.

A large group of near-duplicates would still produce quadratically many pairs. A sample is therefore used to find pivots
with many rows within half of ``eps``. By the triangle inequality those rows are all core points and connected, so such
a dense region is never compared with itself, and only rows within 1.5 times ``eps`` of a pivot are compared with it.
"""

from functools import partial
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    expr,
    flatten,
    lit,
)

from tallyloom.functions.arrays import (
    chunk_rows,
    build_list_array,
    indices_within_runs,
    to_matrix,
)
from tallyloom.operators.clustering.components import (
    connected_components,
    local_connected_components,
)
from tallyloom.operators.clustering.dbscan import NOISE
from tallyloom.operators.neighbors.meetings import FirstNeighbors, SpanningPairs, stars
from tallyloom.operators.neighbors.wide_radius import (
    SketchedRows,
    Sketcher,
    candidate_pairs,
    sample_points,
)
from tallyloom.parallel.workspace import checkpoint

DENSE_REGION_ROWS = 2_000
MIN_SAMPLE_HITS = 8
# Radius of a dense region in units of eps. It stays below 0.5 even with rounding error.
DENSE_REGION_RADIUS = 0.499


class _DenseRegions(NamedTuple):
    """Pivot ``ids`` and ``points``, with their 1-based ``groups``. Pivots within ``eps`` share a group."""

    eps: float
    ids: np.ndarray
    points: np.ndarray
    groups: np.ndarray

    @classmethod
    def find(
        cls, ids: np.ndarray, sample: np.ndarray, eps: float, min_hits: float
    ) -> Self:
        """Greedily select pivots that each cover at least ``min_hits`` sample rows not covered by an earlier pivot."""
        radius = DENSE_REGION_RADIUS * eps
        candidate_counts = np.zeros(len(sample))
        sketches = Sketcher.fit(sample, radius).sketches(np.arange(len(sample)), sample)
        for row_idx, _ in candidate_pairs(sketches, sketches, radius):
            candidate_counts += np.bincount(row_idx, minlength=len(sample))
        pivots, uncovered = [], np.ones(len(sample), bool)
        for pivot in np.argsort(-candidate_counts, stable=True)[
            : np.count_nonzero(candidate_counts >= min_hits)
        ]:
            if (
                uncovered[pivot]
                and (
                    hits := uncovered & (_distances(sample, sample[pivot]) <= radius)
                ).sum()
                >= min_hits
            ):
                pivots.append(pivot)
                uncovered &= ~hits
        points = sample[pivots]
        distances = np.array([_distances(points, point) for point in points]).reshape(
            len(pivots), len(pivots)
        )
        return cls(
            eps,
            ids[pivots],
            points,
            1
            + local_connected_components(
                len(pivots), *np.nonzero(distances <= 2 * radius)
            ),
        )

    def grouping(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's group (0 outside the dense regions) and a mask of the groups it must search."""
        group_ids = np.zeros(len(points), np.int32)
        search_mask = np.zeros((len(points), 1 + len(self.groups)), bool)
        for pivot, group in zip(self.points, self.groups):
            distances = _distances(points, pivot)
            group_ids[distances <= DENSE_REGION_RADIUS * self.eps] = group
            search_mask[:, group] |= distances <= 1.5 * self.eps
        search_mask[np.arange(len(group_ids)), group_ids] = group_ids == 0
        return group_ids, search_mask

    def of_rows(self) -> Column:
        """Return a column expression for each row's group."""

        @arrow_udf("int")
        def assign_group(features: pa.Array) -> pa.Array:
            return pa.array(self.grouping(to_matrix(features))[0])

        return assign_group("features") if len(self.groups) else lit(0)

    def stars(self, rows: DataFrame) -> DataFrame:
        """Return an edge ``a, b`` from each row in a dense region to its group's first pivot."""
        pivot = lit(self.ids.tolist()).cast("array<bigint>")[col("search_group") - 1]
        return rows.filter("search_group > 0").select(
            col("id").alias("a"), pivot.alias("b")
        )


def wide_dbscan(rows: DataFrame, min_samples: int = 5, eps: float = 0.5) -> DataFrame:
    """Return the same ``id, cluster, is_core`` result as ``dbscan``, for any number of features."""
    if min_samples < 1 or eps <= 0:
        raise ValueError(
            f"min_samples and eps must be positive, not {min_samples} and {eps}"
        )
    n_rows, ids, sample = sample_points(rows)
    regions = _DenseRegions.find(
        ids,
        sample,
        eps,
        max(
            min_samples, MIN_SAMPLE_HITS, DENSE_REGION_ROWS * len(ids) / max(1, n_rows)
        ),
    )
    sketched = SketchedRows.of(
        rows, n_rows, sample, eps, regions.grouping, 1 + len(regions.groups)
    )

    min_neighbors = min_samples - 1
    schema = "id bigint, n bigint, some array<bigint>"
    counts = sketched.report_pairs(
        partial(_summarize_neighbors, min_neighbors),
        schema,
        partial(FirstNeighbors, min_neighbors),
    )
    totals = counts.groupBy("id").agg(
        F.sum("n").alias("n"), flatten(collect_list("some")).alias("some")
    )
    flagged = rows.select("id", regions.of_rows().alias("search_group")).join(
        totals, "id", "left"
    )
    flagged = flagged.withColumn(
        "is_core", expr(f"search_group > 0 OR nvl(n, 0) >= {min_neighbors}")
    )
    flagged = checkpoint(
        flagged.selectExpr(
            "id", "search_group", "is_core", "IF(is_core, NULL, some) neighbors"
        )
    )

    cores = flagged.filter("is_core")
    non_core_ids = flagged.filter("NOT is_core").select("id")
    # Use a shuffle hash join to avoid sorting the wide rows, which would spill to disk.
    sketched_cores = sketched._replace(
        rows=sketched.rows.join(non_core_ids.hint("shuffle_hash"), "id", "anti")
    )
    edges = sketched_cores.report_pairs(
        stars, "a bigint, b bigint", SpanningPairs
    ).union(regions.stars(cores))
    components = connected_components(
        edges.selectExpr("0 graph", "b place", "a", "b")
    ).withColumnRenamed("node", "id")
    clusters = checkpoint(
        cores.join(components, "id", "left").selectExpr(
            "id", "nvl(component, id) cluster"
        )
    )

    neighbors = flagged.filter("NOT is_core").selectExpr(
        "id", "explode(array_append(nvl(neighbors, array()), id)) other"
    )
    candidates = neighbors.join(
        clusters.withColumnRenamed("id", "other"), "other", "left"
    )
    non_core_labels = candidates.groupBy("id").agg(
        coalesce(F.min("cluster"), lit(NOISE)).alias("cluster")
    )
    return clusters.withColumn("is_core", lit(True)).unionByName(
        non_core_labels.withColumn("is_core", lit(False))
    )


def _summarize_neighbors(
    enough: int, left: np.ndarray, right: np.ndarray, _: np.ndarray
) -> tuple:
    """Return each id with its local neighbour count and list. The list is empty if the count reaches ``enough``."""
    src, dst = np.r_[left, right], np.r_[right, left]
    ids, counts = np.unique_counts(src)
    list_lengths = np.where(counts < enough, counts, 0)
    indices = np.repeat(counts.cumsum() - counts, list_lengths) + indices_within_runs(
        list_lengths
    )
    return (
        ids,
        counts,
        build_list_array(pa.array(dst[src.argsort()[indices]]), list_lengths),
    )


def _distances(points: np.ndarray, pivot: np.ndarray) -> np.ndarray:
    differences = (chunk - pivot for chunk in chunk_rows(points, len(pivot)))
    return np.sqrt(
        np.concatenate([np.einsum("ij,ij->i", chunk, chunk) for chunk in differences])
    )
