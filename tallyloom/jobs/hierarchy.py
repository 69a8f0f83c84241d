"""The job that follows a bottom-up clustering of places in a plane through several cuts, and outlines every cluster."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyloom.operators.clustering.dendrogram import Dendrogram
from tallyloom.operators.clustering.density import BANDWIDTH
from tallyloom.operators.clustering.outlines import density_levels
from tallyloom.operators.clustering.ward import ward_merge_tree
from tallyloom.parallel.small import local_table


class ClusterContours(NamedTuple):
    """``labels`` has ``n_clusters, id, cluster``; ``levels`` has the density levels by ``n_clusters, cluster``."""

    labels: DataFrame
    levels: DataFrame


def compute_cluster_contours(
    rows: DataFrame, n_clusters: Sequence[int], bandwidth: float = BANDWIDTH
) -> ClusterContours:
    """Cut the exact Ward tree at each number of clusters, and find the outline level of each cluster of two or more.

    Densities are estimated once, for the clusters of the finest cut, and added up for the coarser ones. A cluster that
    outlasts several cuts is judged once, so further cuts cost no further job.
    """
    cuts = Dendrogram.of(rows.select("id", "features"), ward_merge_tree(rows)).cut(
        n_clusters
    )
    parts_of = cuts.parts()
    numbers = {
        parts: number for number, parts in enumerate(dict.fromkeys(parts_of.values()))
    }
    levels = density_levels(
        cuts.rows.withColumn("label", col("part")), bandwidth, unions=list(numbers)
    )
    listed = ((*cluster, numbers[parts]) for cluster, parts in parts_of.items())
    clusters = local_table(
        rows.sparkSession, listed, "n_clusters int, cluster bigint, label int"
    )
    return ClusterContours(cuts.labels(), clusters.join(levels, "label").drop("label"))
