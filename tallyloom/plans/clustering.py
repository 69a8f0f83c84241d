"""Clustering and density estimation queries for specimens, images and points."""

from itertools import islice, product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyloom.jobs.hierarchy import compute_cluster_contours
from tallyloom.model_store import load_model, save_model
from tallyloom.operators.clustering import dbscan as density_clusters
from tallyloom.operators.clustering import density, kmeans, outlines, ward
from tallyloom.operators.clustering.dendrogram import Dendrogram
from tallyloom.operators.clustering.density_model import fit_density
from tallyloom.operators.clustering.wide_dbscan import wide_dbscan
from tallyloom.operators.decomposition.pca import PcaModel, fit_pca
from tallyloom.operators.evaluation.grids import Grid, region_runs
from tallyloom.operators.features import feature_table, named_features
from tallyloom.parallel.small import local_table
from tallyloom.parallel.workspace import checkpoint, new_scratch_path
from tallyloom.plans.inputs import (
    SPECIMEN_FEATURES,
    read_images,
    select_first_two_features,
    kept,
    points,
    read_specimens,
)
from tallyloom.sources.tables import SCHEMAS, table_path
from tallyloom.streaming.arrivals import read_file_stream
from tallyloom.streaming.maintained import maintain_assignments

# Parameter grid for the DBSCAN sweep: minimum neighbour counts and radii.
SWEPT_MIN_SAMPLES = (2, 3, 5)
SWEPT_EPS = (1, 1.5, 2, 3)


def kmeans_fit_predict(spark: SparkSession, folder: str) -> DataFrame:
    """Fit k-means with k=3 and return each specimen's cluster, centroid and distance to the centroid."""
    df = read_specimens(spark, folder)
    model = kept(spark, "kmeans", kmeans.fit_kmeans(df, 3).after)
    assignments_df = model.transform(df).withColumn(
        "centre", model.centre_of(col("cluster"))
    )
    return assignments_df.selectExpr(
        "id specimen_id", "cluster", "centre", "sqrt(squared_distance) distance"
    )


def nearest_centroid(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each specimen to its nearest centroid, using the first three specimens as centroids."""
    df = read_specimens(spark, folder)
    assignments_df = kmeans.init_centres_from_first_rows(df, 3).transform(df)
    return assignments_df.selectExpr(
        "id specimen_id", "cluster", "sqrt(squared_distance) distance"
    )


def kmeans_trace(spark: SparkSession, folder: str) -> DataFrame:
    """Return cluster sizes and centroids for three k-means iterations, initialised from the first three specimens."""
    history_df = kmeans.centre_history(
        spark, _run_kmeans_from_first_rows(read_specimens(spark, folder), 3)
    )
    return history_df.select(
        "round",
        "cluster",
        "size",
        *named_features(SPECIMEN_FEATURES, prefix="c", vector="centre"),
    )


def kmeans_trace_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return each specimen's cluster assignment at every iteration of ``kmeans_trace``."""
    df = read_specimens(spark, folder)
    return kmeans.assignment_history(
        df, _run_kmeans_from_first_rows(df, 3)
    ).withColumnRenamed("id", "specimen_id")


def kmeans_region_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Return the three k-means regions after two iterations, run-length encoded on a 1000 by 1000 grid."""
    df = select_first_two_features(read_specimens(spark, folder))
    model = _run_kmeans_from_first_rows(df, 2)[-1].after
    return region_runs(model.transform(Grid.around(df, 1_000).points(spark)), "cluster")


def stream_nearest_centroid(spark: SparkSession, folder: str) -> DataFrame:
    """Assign streaming specimens to the nearest of three saved centroids."""
    output_path = new_scratch_path(spark, "live-assignments")
    save_model(
        spark,
        kmeans.init_centres_from_first_rows(read_specimens(spark, folder), 3),
        f"{output_path}/centres.json",
    )
    stream_df = read_file_stream(
        spark, table_path(folder, "specimens"), SCHEMAS["specimens"]
    )
    features_df = feature_table(stream_df, "specimen_id", "features", SPECIMEN_FEATURES)
    assignments_df = maintain_assignments(
        features_df, load_model(spark, f"{output_path}/centres.json"), output_path
    ).wait()
    return assignments_df.withColumnRenamed("id", "specimen_id")


def image_cluster_exemplars(spark: SparkSession, folder: str) -> DataFrame:
    """Fit ten image clusters and identify the five members nearest to and five farthest from each centroid."""
    _, scores_df, kmeans_result = _fit_image_clusters(spark, folder)
    exemplars_df = kmeans.cluster_exemplars(scores_df, kmeans_result)
    return exemplars_df.selectExpr(
        "id image_id",
        "subject_id",
        "cluster",
        "squared_distance",
        "near_rank",
        "far_rank",
    )


def image_cluster_centres(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten image cluster centroids, mapped from PCA space back to pixel space."""
    pca, _, kmeans_result = _fit_image_clusters(spark, folder)
    centroids_df = local_table(
        spark,
        enumerate(kmeans_result.after.centres),
        "cluster int, features array<double>",
    )
    return pca.inverse_transform(centroids_df).selectExpr("cluster", "features pixels")


def dbscan(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster the points with DBSCAN, identifying core, border and noise points."""
    return density_clusters.dbscan(points(spark, folder)).withColumnRenamed(
        "id", "point_id"
    )


def dbscan_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Run DBSCAN on the points for twelve combinations of ``min_samples`` and ``eps``."""
    param_grid = [
        density_clusters.DbscanParams(*params)
        for params in product(SWEPT_MIN_SAMPLES, SWEPT_EPS)
    ]
    return density_clusters.dbscan_sweep(
        points(spark, folder), param_grid
    ).withColumnRenamed("id", "point_id")


def similar_image_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster the images with DBSCAN over all pixels, labelling outliers as noise."""
    return wide_dbscan(read_images(spark, folder)).withColumnRenamed("id", "image_id")


def ward_merge_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Build the full agglomerative merge tree of the points using Ward linkage."""
    return ward.ward_merge_tree(points(spark, folder))


def ward_cut(spark: SparkSession, folder: str) -> DataFrame:
    """Cut the Ward tree into three clusters and return each point's assignment."""
    return ward.cut_tree(
        points(spark, folder), ward_merge_tree(spark, folder)
    ).withColumnRenamed("id", "point_id")


def ward_dendrogram_order(spark: SparkSession, folder: str) -> DataFrame:
    """Return each point's position in the Ward dendrogram's leaf order, where clusters are contiguous at any cut."""
    dendrogram = Dendrogram.of(points(spark, folder), ward_merge_tree(spark, folder))
    return dendrogram.rows.selectExpr("id point_id", "position", "height")


def ward_outline_job(spark: SparkSession, folder: str) -> DataFrame:
    """Cut the Ward tree into 2 to 12 clusters, write the assignments, and return each cluster's contour level."""
    labels_df, levels_df = compute_cluster_contours(points(spark, folder), range(2, 13))
    labels_df.write.parquet(new_scratch_path(spark, "nested-clusters"))
    return levels_df


def approx_ward_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Return each specimen's assignments for nested cuts of an approximate Ward tree into 2 to 12 clusters."""
    return ward.approximate_ward_cuts(
        read_specimens(spark, folder), range(2, 13)
    ).withColumnRenamed("id", "specimen_id")


def kernel_density(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the log-density of the specimens on a 100 by 100 grid."""
    df = select_first_two_features(read_specimens(spark, folder))
    return density.grid_log_density(df, Grid.around(df, 100))


def specimen_density_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a density model on all four features and return each specimen's log-density for outlier detection."""
    df = read_specimens(spark, folder)
    return fit_density(df).transform(df).selectExpr("id specimen_id", "log_density")


def cluster_density_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate per-class log-density on a shared 100 by 100 grid for contour plotting."""
    df = select_first_two_features(read_specimens(spark, folder, "label"))
    return density.grid_log_density_by_label(df, Grid.around(df, 100))


def cluster_density_level(spark: SparkSession, folder: str) -> DataFrame:
    """Return the log-density contour level that separates each specimen class from the others."""
    return outlines.density_levels(
        select_first_two_features(read_specimens(spark, folder, "label"))
    )


def _run_kmeans_from_first_rows(
    rows: DataFrame, n_iterations: int
) -> list[kmeans.LloydIteration]:
    return list(
        islice(
            kmeans.iterate_lloyd(rows, kmeans.init_centres_from_first_rows(rows, 3)),
            n_iterations,
        )
    )


def _fit_image_clusters(
    spark: SparkSession, folder: str
) -> tuple[PcaModel, DataFrame, kmeans.LloydIteration]:
    df = read_images(spark, folder, keep=("subject_id",))
    pca = fit_pca(df).leading(50)
    scores_df = checkpoint(pca.transform(df))
    return pca, scores_df, kmeans.fit_kmeans(scores_df, 10)
