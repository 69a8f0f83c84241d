import numpy as np
from numpy.testing import assert_allclose, assert_array_equal

from tallyloom.jobs.hierarchy import compute_cluster_contours
from tallyloom.operators.clustering.dendrogram import Dendrogram
from tallyloom.operators.clustering.outlines import density_levels
from tallyloom.parallel import skew
from tests import brute_force
from tests.support import (
    features,
    to_sorted_pandas,
    collect_sorted_rows,
    table,
    run_with_job_count,
)

MERGES_SCHEMA = "right_id bigint, left_id bigint, height double, size bigint"


def test_clusters_are_contiguous_in_leaf_order_for_every_cut(
    spark, monkeypatch, random
):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 30)
    points = random.permutation(
        np.vstack([random.integers(0, 12, (80, 2)), np.full((40, 2), 5)])
    )
    merges = brute_force.ward_merges(points)
    dendrogram = Dendrogram.of(
        features(spark, points), table(spark, merges, MERGES_SCHEMA)
    )
    ordered_leaves = to_sorted_pandas(dendrogram.rows, "position")
    assert_array_equal(ordered_leaves.position, range(120))
    cuts = (
        to_sorted_pandas(dendrogram.cut(range(1, 125)).labels(), "n_clusters", "id")
        .groupby("n_clusters")
        .cluster
    )
    assert list(cuts.groups) == list(range(1, 121))
    for n_clusters, labels in cuts:
        assert_array_equal(labels, brute_force.ward_cut(merges, n_clusters))
        assert (
            np.count_nonzero(np.diff(labels.values[ordered_leaves.id]))
            == n_clusters - 1
        )


def test_dendrogram_of_depth_1000_runs_few_jobs(spark):
    merges_df = table(
        spark,
        [
            (right, right - 1, 1_000.0 - right, 1_001 - right)
            for right in range(1, 1_000)
        ],
        MERGES_SCHEMA,
    )
    dendrogram, n_jobs = run_with_job_count(
        spark, lambda: Dendrogram.of(spark.range(1_000), merges_df)
    )
    assert dendrogram.rows.where("position = id").count() == 1_000 and n_jobs < 100


def test_density_levels_job_count_is_stable_with_more_distant_clusters(spark, random):
    job_counts = []
    for n_clusters in (2, 20):
        labels = np.arange(40 * n_clusters) % n_clusters
        points = (
            random.normal(size=(len(labels), 2)) + 30 * np.c_[labels % 5, labels // 5]
        )
        df = features(spark, points, labels)
        actual, n_jobs = run_with_job_count(
            spark, lambda: collect_sorted_rows(density_levels(df))
        )
        assert_allclose(actual, brute_force.outline_levels(points, labels), atol=0.01)
        job_counts.append(n_jobs)
    assert job_counts[1] <= job_counts[0] + 2


def test_contours_with_fewer_points_than_clusters(spark):
    points = np.array([[0, 0], [0, 0], [1, 0], [40, 30]])
    df = features(spark, points)
    merges = brute_force.ward_merges(points)
    cuts = {
        n_clusters: brute_force.ward_cut(merges, n_clusters) for n_clusters in (2, 3)
    }
    expected = [
        (n, *row)
        for n, labels in cuts.items()
        for row in brute_force.outline_levels(points, labels)
    ]
    assert_allclose(
        collect_sorted_rows(compute_cluster_contours(df, range(2, 13)).levels),
        expected,
        atol=0.01,
    )
    assert all(
        result.isEmpty()
        for result in compute_cluster_contours(df.limit(0), range(2, 13))
    )
