"""End-to-end tests of queries with no SQL equivalent, against brute-force NumPy reference implementations."""

import numpy as np
import pytest
from numpy.testing import assert_allclose, assert_array_equal
from tallyloom.plans import articles, clustering, decomposition, preparation, trips
from tallyloom.plans.inputs import read_images
from tests import brute_force
from tests.support import to_sorted_pandas


def test_group_folds_are_balanced_and_never_split_a_site(spark, folder):
    actual = to_sorted_pandas(preparation.group_kfold(spark, folder), "specimen_id")
    by_site = actual.groupby("site_id", dropna=False)
    assert actual.specimen_id.is_unique
    assert (by_site.fold.nunique() == 1).all()
    assert (by_site.fold.transform("size") == actual.group_size).all()
    assert sorted(by_site.first().nlargest(3, "group_size").fold) == [0, 1, 2]
    assert np.ptp(actual.fold.value_counts()) <= actual.group_size.max()


def test_approx_quartiles_have_bounded_rank_error(spark, folder, load):
    _, points, _ = load("dwellings")
    actual = to_sorted_pandas(
        preparation.approx_feature_quartiles(spark, folder), "pos"
    )
    assert (actual.n_values == len(points)).all()
    for name, quantile in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
        assert (
            (points < actual[name].values).sum(axis=0)
            <= (quantile + 0.001) * len(points) + 1
        ).all()
        assert (
            (points <= actual[name].values).sum(axis=0)
            >= (quantile - 0.001) * len(points) - 1
        ).all()


def test_trips_are_cast_to_inferred_schema_without_new_nulls(spark, folder):
    typed_df = trips.trips_as_inferred(spark, folder)
    arrow_table = typed_df.toArrow()
    for column in trips.infer_trip_schema(spark, folder).collect():
        assert dict(typed_df.dtypes)[column.column_name].startswith(
            column.inferred_type
        )
        assert arrow_table[column.column_name].null_count == column.n_empty


def test_topics_are_distinct_lists_of_twenty_words(spark, folder):
    topics = to_sorted_pandas(
        articles.article_topics(spark, folder), "topic", "rank"
    ).groupby("topic")
    assert topics["rank"].apply(list).tolist() == [list(range(1, 21))] * 10
    assert topics.weight.apply(
        lambda weights: weights.is_monotonic_decreasing and weights.min() > 0
    ).all()
    assert topics.word.apply(tuple).is_unique


def test_pca_components(spark, folder, load):
    _, points, _ = load("images")
    actual = to_sorted_pandas(
        decomposition.pca_components(spark, folder), "component", "pixel"
    )
    axes = brute_force.principal_axes(points)[:10]
    assert_allclose(actual.loading, axes.ravel(), atol=1e-9)
    assert_allclose(actual.pixel_mean[:120], points.mean(axis=0))
    assert_allclose(actual.score_std[::120], (points @ axes.T).std(axis=0))
    assert_allclose(
        actual.variance_share[::120],
        (points @ axes.T).var(axis=0) / points.var(axis=0).sum(),
    )


def test_pca_projection_and_whitening(spark, folder, load):
    _, points, _ = load("specimens")
    actual = to_sorted_pandas(
        decomposition.pca_project_whiten(spark, folder), "specimen_id", "component"
    )
    scores = (points - points.mean(axis=0)) @ brute_force.principal_axes(points).T
    assert_allclose(actual.score, scores.ravel(), atol=1e-9)
    assert_allclose(
        actual.whitened, (scores / scores.std(axis=0, ddof=1)).ravel(), atol=1e-9
    )


@pytest.mark.parametrize(
    "query", [decomposition.pca_reconstruct, decomposition.pca_reconstructed_images]
)
def test_pca_reconstructs_held_out_images(spark, folder, load, query):
    ids, points, _ = load("images")
    train, test = (
        points[np.sort(split)] for split in brute_force.train_test_indices(ids)
    )
    actual = to_sorted_pandas(query(spark, folder), "image_id").groupby("n_components")
    assert list(actual.groups) == [10, 50, 100]
    for n_components, images in actual:
        axes = brute_force.principal_axes(train)[:n_components]
        reconstructed = (test - train.mean(axis=0)) @ axes.T @ axes + train.mean(axis=0)
        assert_allclose(
            images.squared_error, np.square(reconstructed - test).sum(axis=1), rtol=1e-6
        )
        if "reconstruction" in images:
            assert_allclose(np.stack(images.reconstruction), reconstructed, atol=1e-7)


def test_nmf_error_is_close_to_truncated_svd_error(spark, folder, load):
    _, points, _ = load("images")
    points = points[points.min(axis=1) >= 0]
    actual = to_sorted_pandas(
        decomposition.nmf_factorize(spark, folder), "item", "component"
    )
    weights, components = (
        actual.value[actual.factor == name].values.reshape(-1, 10) for name in "WH"
    )
    assert actual.value.min() >= 0
    assert (
        np.square(weights @ components.T - points).sum()
        <= 1.4 * np.square(np.linalg.svdvals(points)[10:]).sum()
    )


def test_nmf_reconstructs_held_out_images(spark, folder, load):
    ids, points, _ = load("images")
    ids, points = ids[points.min(axis=1) >= 0], points[points.min(axis=1) >= 0]
    train, test = (
        points[np.sort(split)] for split in brute_force.train_test_indices(ids)
    )
    axes = np.linalg.svd(train, full_matrices=False).Vh[:10]
    baseline_error = np.square(test - test @ axes.T @ axes).sum()
    actual = to_sorted_pandas(
        decomposition.nmf_reconstruct(spark, folder), "image_id"
    ).groupby("n_components")
    for n_components, max_error_ratio in ((10, 1.4), (50, 0.4), (100, 0.4)):
        reconstructed = np.stack(actual.get_group(n_components).reconstruction)
        assert (
            reconstructed.min() >= 0
            and np.linalg.matrix_rank(reconstructed) <= n_components
        )
        assert_allclose(
            actual.get_group(n_components).squared_error,
            np.square(reconstructed - test).sum(axis=1),
        )
        assert np.square(reconstructed - test).sum() <= max_error_ratio * baseline_error


def test_kmeans_cost_is_near_optimal(spark, folder, load):
    _, points, _ = load("specimens")
    actual = to_sorted_pandas(
        clustering.kmeans_fit_predict(spark, folder), "specimen_id"
    )
    sq_distances = brute_force.squared_distances(
        points, np.stack(actual.groupby("cluster").centre.first())
    )
    assert_array_equal(actual.cluster, sq_distances.argmin(axis=1))
    assert_allclose(actual.distance**2, sq_distances.min(axis=1))
    assert sq_distances.shape[1] == 3
    assert sq_distances.min(axis=1).sum() <= 1.01 * brute_force.best_kmeans_cost(
        points, 3
    )


def test_image_cluster_exemplars_and_centroids(spark, folder, load):
    _, points, _ = load("images")
    axes = brute_force.principal_axes(points)[:50]
    scores = (points - points.mean(axis=0)) @ axes.T
    actual = to_sorted_pandas(
        clustering.image_cluster_exemplars(spark, folder), "image_id"
    )
    means = np.array(
        [scores[actual.cluster == cluster].mean(axis=0) for cluster in range(10)]
    )
    sq_distances = brute_force.squared_distances(scores, means)
    assert_allclose(
        actual.squared_distance, sq_distances[actual.index, actual.cluster], rtol=1e-6
    )
    assert (sq_distances.argmin(axis=1) == actual.cluster).mean() >= 0.97
    assert actual.squared_distance.sum() <= 1.1 * brute_force.best_kmeans_cost(
        scores, 10
    )
    for _, members in actual.groupby("cluster"):
        for rank_col, ascending in (("near_rank", True), ("far_rank", False)):
            expected = members.squared_distance.rank(
                method="first", ascending=ascending
            )
            assert_array_equal(members[rank_col], expected.where(expected <= 5))
    centroids = to_sorted_pandas(
        clustering.image_cluster_centres(spark, folder), "cluster"
    )
    assert_allclose(
        np.stack(centroids.pixels), means @ axes + points.mean(axis=0), atol=1e-7
    )


def test_ward_merge_tree_and_cut_match_reference(spark, folder, load):
    ids, points, _ = load("points")
    merges = brute_force.ward_merges(points)
    right, left, height, size = map(list, zip(*sorted(merges)))
    actual = to_sorted_pandas(clustering.ward_merge_tree(spark, folder), "right_id")
    assert_array_equal(
        actual[["right_id", "left_id", "size"]].T, [ids[right], ids[left], size]
    )
    assert_allclose(actual.height, height)
    cut = to_sorted_pandas(clustering.ward_cut(spark, folder), "point_id")
    assert_array_equal(cut.cluster, ids[brute_force.ward_cut(merges, 3)])


def test_approx_ward_clusters_are_nested_with_near_reference_sse(spark, folder, load):
    ids, points, _ = load("specimens")
    merges = brute_force.ward_merges(points)
    actual = to_sorted_pandas(
        clustering.approx_ward_clusters(spark, folder), "specimen_id"
    )
    cuts = actual.pivot(index="specimen_id", columns="n_clusters", values="cluster")
    assert list(cuts.columns) == list(range(2, 13))
    for n_clusters, assignments in cuts.items():
        cluster_ids, first_idx = np.unique(assignments, return_index=True)
        assert len(cluster_ids) == n_clusters
        assert_array_equal(cluster_ids, ids[first_idx])
        assert (
            len(cuts[[n_clusters, max(2, n_clusters - 1)]].drop_duplicates())
            == n_clusters
        )
        reference_sse = brute_force.within_cluster_sse(
            points, brute_force.ward_cut(merges, n_clusters)
        )
        assert (
            brute_force.within_cluster_sse(points, assignments.values)
            <= 1.15 * reference_sse
        )


def test_cluster_density_contour_levels(spark, folder, load):
    _, points, labels = load("specimens", "label")
    actual = to_sorted_pandas(clustering.cluster_density_level(spark, folder), "label")
    assert_array_equal(
        actual[["label", "size"]],
        [pair for pair in zip(*np.unique_counts(labels)) if pair[1] > 1],
    )
    for row in actual.itertuples():
        log_density = brute_force.log_density(
            points[:, :2], points[labels == row.label, :2]
        )
        min_inside = log_density[labels == row.label].min()
        max_outside = log_density[labels != row.label].max()
        expected = [min_inside, max_outside, 0.8 * min_inside + 0.2 * max_outside]
        assert_allclose(
            [row.lowest_inside, row.highest_outside, row.level], expected, atol=0.002
        )


def test_ward_contour_levels_match_reference_for_each_cut(spark, folder, load):
    ids, points, _ = load("points")
    merges = brute_force.ward_merges(points)
    expected = [
        (n_clusters, ids[cluster_idx], *rest)
        for n_clusters in range(2, 13)
        for cluster_idx, *rest in brute_force.outline_levels(
            points, brute_force.ward_cut(merges, n_clusters)
        )
    ]
    actual = to_sorted_pandas(
        clustering.ward_outline_job(spark, folder), "n_clusters", "cluster"
    )
    assert_allclose(actual, expected, rtol=0, atol=0.01)


def test_dendrogram_order_places_highest_merges_at_cluster_boundaries(
    spark, folder, load
):
    ids, points, _ = load("points")
    actual = to_sorted_pandas(
        clustering.ward_dendrogram_order(spark, folder), "position"
    )
    assignments = brute_force.ward_cut(brute_force.ward_merges(points), 50)[
        np.searchsorted(ids, actual.point_id)
    ]
    assert_array_equal(actual.position, range(len(ids)))
    assert_array_equal(
        1 + np.flatnonzero(np.diff(assignments)),
        sorted(actual.nlargest(49, "height").position),
    )


def test_specimen_log_density_matches_reference(spark, folder, load):
    ids, points, _ = load("specimens")
    actual = to_sorted_pandas(
        clustering.specimen_density_scores(spark, folder), "specimen_id"
    )
    assert_array_equal(actual.specimen_id, ids)
    assert_allclose(
        actual.log_density, brute_force.log_density(points, points), rtol=0, atol=0.01
    )
