"""Dendrogram leaf ordering, in which every cluster of every cut is a contiguous range.

Each merge places its right cluster after its left one, so a row's position is its parent's position plus the size of
the left cluster at merge time. These offsets are summed up to the root by pointer jumping, which takes O(log depth)
joins. A cut is then just a few range boundaries, so rows can be assigned to clusters without a join.
"""

from collections.abc import Sequence
from typing import NamedTuple, Self

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, desc_nulls_first

from tallyloom.parallel.skew import lookup_join, skew_join
from tallyloom.parallel.small import collect_bounded, local_table
from tallyloom.parallel.workspace import checkpoint, checkpoint_with_metrics

MAX_CLUSTERS = 100_000


class NestedCuts(NamedTuple):
    """Cluster assignments for several cuts. ``part`` in ``rows`` is each row's cluster index in the finest cut.

    ``names`` has one row per entry of ``n_clusters``, mapping each part to its cluster id (the minimum member id).
    """

    rows: DataFrame
    n_clusters: list[int]
    names: np.ndarray

    def labels(self) -> DataFrame:
        """Return ``n_clusters, id, cluster`` for every row and cut."""
        records = (
            (self.n_clusters[cut], part, cluster_id)
            for (cut, part), cluster_id in np.ndenumerate(self.names)
        )
        lookup_df = local_table(
            self.rows.sparkSession, records, "n_clusters int, part int, cluster bigint"
        )
        return lookup_join(self.rows.select("id", "part"), lookup_df, ["part"]).select(
            "n_clusters", "id", "cluster"
        )

    def parts(self) -> dict[tuple[int, int], tuple[int, ...]]:
        """Return the ``part`` indices of each cluster, keyed by ``(n_clusters, cluster_id)``."""
        return {
            (n_clusters, int(cluster_id)): tuple(
                np.flatnonzero(cluster_ids == cluster_id).tolist()
            )
            for n_clusters, cluster_ids in zip(self.n_clusters, self.names)
            for cluster_id in np.unique(cluster_ids)
        }


class Dendrogram(NamedTuple):
    """Rows with a zero-based ``position`` and the ``left_id`` and ``height`` of the merge where they are ``right_id``.

    Only the root, at position 0, has no such merge.
    """

    rows: DataFrame

    @classmethod
    def of(cls, rows: DataFrame, tree: DataFrame) -> Self:
        """Compute the leaf order of ``rows`` from a merge tree with columns ``right_id, left_id, height, size``."""
        tree = checkpoint(tree.withColumnRenamed("right_id", "id"))
        subtree_sizes = tree.groupBy(col("left_id").alias("id")).agg(
            F.max("size").alias("own_size")
        )
        links = tree.join(subtree_sizes, "id", "left").selectExpr(
            "id", "left_id", "height", "left_id up", "size - nvl(own_size, 1) position"
        )
        while True:
            links, metrics = checkpoint_with_metrics(links, climbing=count("up"))
            if not metrics["climbing"]:
                break
            ancestors = links.selectExpr("id up", "up next", "position offset")
            updated_links = skew_join(
                links.filter("up IS NOT NULL"), ancestors, ["up"], "left"
            ).selectExpr(
                "id",
                "left_id",
                "height",
                "next up",
                "position + nvl(offset, 0) position",
            )
            links = links.filter("up IS NULL").union(updated_links)
        return cls(
            checkpoint(
                rows.join(links.drop("up"), "id", "left").fillna(0, ["position"])
            )
        )

    def cut(self, n_clusters: Sequence[int]) -> NestedCuts:
        """Cut the dendrogram at each count in ``n_clusters``, skipping counts that exceed the number of rows."""
        reverse_merge_order = (desc_nulls_first("height"), desc("left_id"), desc("id"))
        cluster_roots = (
            self.rows.orderBy(*reverse_merge_order)
            .select("id", "position")
            .limit(max(n_clusters))
        )
        cluster_ids, starts = (
            np.array(collect_bounded(cluster_roots, MAX_CLUSTERS, "clusters"), np.int64)
            .reshape(-1, 2)
            .T
        )
        leaf_order = np.argsort(starts)
        valid_counts = [n for n in n_clusters if 1 <= n <= len(cluster_ids)]
        # A part belongs to the last cluster that starts at or before it.
        indices_by_cut = (
            np.maximum.accumulate(
                np.where(leaf_order < n, np.arange(len(cluster_ids)), 0)
            )
            for n in valid_counts
        )
        ids_by_cut = np.array(
            [cluster_ids[leaf_order][indices] for indices in indices_by_cut], np.int64
        ).reshape(len(valid_counts), len(cluster_ids))

        splits = [-np.inf, -0.5, *(starts[leaf_order][1:] - 0.5).tolist(), np.inf]
        bucketed_df = Bucketizer(
            splits=splits, inputCol="position", outputCol="part"
        ).transform(self.rows)
        bucketed_df = bucketed_df.withColumn("part", col("part").cast("int") - 1).drop(
            "left_id", "height", "position"
        )
        return NestedCuts(bucketed_df, valid_counts, ids_by_cut)
