from itertools import islice

import numpy as np
import pytest
from numpy.testing import assert_allclose, assert_array_equal

from tallyloom.operators.clustering import (
    components,
    dbscan,
    density,
    kmeans,
    outlines,
    reciprocal,
    ward,
)
from tallyloom.operators.evaluation.grids import Grid
from tallyloom.parallel import skew
from tests import brute_force
from tests.support import (
    features,
    to_sorted_pandas,
    collect_sorted_rows,
    table,
    run_with_job_count,
)


def test_kmeans_breaks_ties_by_lowest_index_and_keeps_empty_cluster_centre(spark):
    df = features(spark, [[0], [0], [4], [2], [9]])
    first, second = islice(
        kmeans.iterate_lloyd(df, kmeans.init_centres_from_first_rows(df, 3)), 2
    )
    assert (first.sizes.tolist(), second.sizes.tolist()) == ([3, 0, 2], [1, 2, 2])
    assert_allclose(first.after.centres.ravel(), [2 / 3, 0, 6.5])
    assert second.cost <= first.cost - first.gain


def test_assignment_history_records_cluster_reassignment(spark):
    df = features(spark, [[0], [1], [10]])
    history_df = kmeans.assignment_history(
        df,
        list(
            islice(
                kmeans.iterate_lloyd(df, kmeans.init_centres_from_first_rows(df, 2)), 2
            )
        ),
    )
    assert collect_sorted_rows(history_df) == [
        (1, 0, 0),
        (1, 1, 1),
        (1, 2, 1),
        (2, 0, 0),
        (2, 1, 0),
        (2, 2, 1),
    ]


def test_kmeans_init_finds_small_distant_cluster_among_many_duplicates(spark, random):
    points = np.vstack(
        [np.zeros((2_000, 2)), random.normal(10, 1, (2_000, 2)), [[1e5, 0], [1e5, 2]]]
    )
    df = features(spark, points)
    result = kmeans.fit_kmeans(df, 3)
    assert result.converged and sorted(result.sizes) == [2, 2_000, 2_000]
    assert not kmeans.fit_kmeans(df, 9, tolerance=0, max_iterations=1).converged
    assert_allclose(
        kmeans.fit_kmeans(df.repartition(3), 3).after.centres,
        result.after.centres,
        atol=1e-9,
    )


def test_fewer_distinct_rows_than_clusters(spark):
    df = features(spark, [[1, 1], [5, 5], [1, 1]], ids=[7, 8, 9])
    assert kmeans.fit_kmeans(df, 3).sizes.tolist() == [2, 1]
    assert to_sorted_pandas(
        ward.approximate_ward_cuts(df, [1, 3]), "n_clusters", "id"
    ).cluster.tolist() == [7, 7, 7, 7, 8, 7]


def test_connected_components_of_path_and_star_graphs_across_tasks(
    spark, monkeypatch, random
):
    monkeypatch.setattr(components, "EDGES_PER_TASK", 60)
    path_nodes = (random.permutation(300) + 10).tolist()
    edges = [
        (0, position, a, b)
        for position, (a, b) in enumerate(zip(path_nodes, path_nodes[1:]))
    ]
    edges += [(1, leaf, 200, leaf) for leaf in range(50, 200)] + [
        (1, 0, 1, 2),
        (1, 0, 3, 3),
    ]
    components_df = components.connected_components(
        table(spark, edges, "graph int, place int, a bigint, b bigint")
    )
    expected = (
        [(0, node, 10) for node in path_nodes]
        + [(1, node, 50) for node in range(50, 201)]
        + [(1, 1, 1), (1, 2, 1)]
    )
    assert collect_sorted_rows(components_df) == sorted(expected)


@pytest.mark.parametrize("width", [2, 3])
def test_dbscan_matches_brute_force_across_tiles_and_dense_cells(
    spark, monkeypatch, random, width
):
    for name, value in {
        "CELLS_PER_TILE": 64,
        "CELLS_PER_TASK": 200,
        "CROWDED_CELL_POINTS": 40,
    }.items():
        monkeypatch.setattr(dbscan, name, value)
    line_points = np.outer(np.arange(-60, 60) * 0.5, np.eye(width)[0]) + 6
    random_points = (
        np.round(random.uniform(-16, 16, (500, width)) / width**1.5 * 16) / 16
    )
    points = np.vstack(
        [
            line_points,
            random_points,
            np.full((300, width), -3.0),
            random.normal(3, 0.1, (150, width)),
        ]
    )
    ids = random.permutation(len(points)) + 2**40
    param_grid = [
        dbscan.DbscanParams(1, 0.3),
        dbscan.DbscanParams(3, 0.5),
        dbscan.DbscanParams(6, 0.75),
    ]
    actual = to_sorted_pandas(
        dbscan.dbscan_sweep(features(spark, points, ids=ids), param_grid), "id"
    )
    for params in param_grid:
        cluster, is_core = brute_force.dbscan(
            points[np.argsort(ids)], np.sort(ids), *params
        )
        assert_array_equal(actual.cluster[actual.eps == params.eps], cluster)
        assert_array_equal(actual.is_core[actual.eps == params.eps], is_core)


def test_dbscan_on_dense_diagonal_lines_with_overlapping_bounding_boxes(
    spark, monkeypatch
):
    monkeypatch.setattr(dbscan, "CROWDED_CELL_POINTS", 20)
    coords = np.arange(128) / 64
    points = np.vstack([np.c_[coords, coords], np.c_[coords + 0.75, coords - 0.75]])
    clustered_df = dbscan.dbscan_sweep(
        features(spark, points),
        [dbscan.DbscanParams(3, 1.06), dbscan.DbscanParams(3, 1.061)],
    )
    assert collect_sorted_rows(clustered_df.groupBy("eps", "cluster").count()) == [
        (1.06, 0, 128),
        (1.06, 128, 128),
        (1.061, 0, 256),
    ]


def test_dbscan_border_point_gets_lowest_cluster_id_without_merging_clusters(spark):
    coords = [2, 2.1, 2.2, 2.3, 1, 0, -0.1, -0.2, -0.3, 50]
    actual = to_sorted_pandas(
        dbscan.dbscan(features(spark, np.c_[coords]), min_samples=4, eps=1), "id"
    )
    assert actual.cluster.tolist() == [0, 0, 0, 0, 0, 5, 5, 5, 5, -1]
    assert actual.id[~actual.is_core].tolist() == [4, 9]


def test_ward_tree_is_exact_across_cells_with_ties_and_duplicates(
    spark, monkeypatch, random
):
    monkeypatch.setattr(ward, "CELL_CLUSTERS", 150)
    monkeypatch.setattr(reciprocal, "DIRECT_PAIRS", 500)
    lattice_points = random.integers(0, 16, (350, 2)) / 2
    random_points = np.round(random.normal(20, 5, (450, 2)) * 256) / 256
    points = random.permutation(
        np.vstack(
            [lattice_points, random_points, np.full((400, 2), 21.0), [[1e6, -1e6]]]
        )
    )
    expected_merges = brute_force.ward_merges(points)
    df = features(spark, points)
    tree = ward.ward_merge_tree(df)
    assert_allclose(collect_sorted_rows(tree), sorted(expected_merges))
    assert_array_equal(
        to_sorted_pandas(ward.cut_tree(df, tree, 7), "id").cluster,
        brute_force.ward_cut(expected_merges, 7),
    )


def test_log_density_is_finite_and_exact_far_from_data(spark, random):
    points = np.vstack([random.normal(size=(60, 2)), [[400, 300]]])
    df = features(spark, points)
    actual = to_sorted_pandas(
        density.grid_log_density(df.coalesce(2), Grid.around(df, 15)), "i", "j"
    )
    assert actual.log_density.min() < -1e5
    assert_allclose(
        actual.log_density, brute_force.log_density(actual[["x", "y"]].values, points)
    )


def test_density_levels_across_tiles_and_for_distant_cluster(
    spark, monkeypatch, random
):
    monkeypatch.setattr(outlines, "FAVOURITES", 2)
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 50)
    blobs = [
        random.normal(0, 6, (200, 2)),
        np.zeros((150, 2)),
        random.normal((-60, 33), 1, (30, 2)),
        [[5, 5]],
    ]
    points = np.vstack(blobs)
    labels = np.repeat([0, 1, 2, 3], [len(blob) for blob in blobs])
    df = features(spark, points, labels)
    actual = to_sorted_pandas(outlines.density_levels(df), "label")
    assert actual["size"].tolist() == [200, 150, 30]
    for row in actual.itertuples():
        expected = brute_force.log_density(points, points[labels == row.label])
        in_cluster = labels == row.label
        assert_allclose(row.lowest_inside, expected[in_cluster].min(), atol=0.01)
        assert_allclose(row.highest_outside, expected[~in_cluster].max(), atol=0.01)
    assert collect_sorted_rows(
        outlines.density_levels(df.where("label = 1")), "highest_outside", "level"
    ) == [(None, None)]


def test_density_levels_job_count_is_stable_at_10x_rows_for_distant_classes(
    spark, random
):
    job_counts = []
    for class_size in (1_000, 10_000):
        points = random.random((2 * class_size, 2))
        labels = np.arange(2 * class_size) % 2
        points[:, 0] += 6 * labels
        df = features(spark, points, labels)
        actual, n_jobs = run_with_job_count(
            spark, lambda: to_sorted_pandas(outlines.density_levels(df), "label")
        )
        boundary_points = points[np.abs(points[:, 0] - 6) < 0.05]
        assert_allclose(
            actual.highest_outside[0],
            brute_force.log_density(boundary_points, points[::2]).max(),
            atol=0.01,
        )
        job_counts.append(n_jobs)
    assert job_counts[1] <= 1.1 * job_counts[0]


def test_density_levels_find_true_maximum_despite_loose_upper_bounds(
    spark, monkeypatch
):
    monkeypatch.setattr(outlines, "FAVOURITES", 1)
    # The density has a sharp minimum midway between two members, so a bound from the cell corners overestimates it.
    members = [[-20, 0], [20.0625, 0]]
    non_members = [[0.03125, 0], [0.03125, 0.01], [-40.01, 0]]
    actual = to_sorted_pandas(
        outlines.density_levels(
            features(spark, members + non_members, [0, 0, 1, 2, 3])
        ),
        "label",
    )
    assert_allclose(
        actual.highest_outside,
        brute_force.log_density(np.array(non_members[2:]), np.array(members)),
        atol=0.01,
    )


def test_grid_log_density_is_computed_per_label(spark, monkeypatch, random):
    monkeypatch.setattr(density, "GRID_VALUES_PER_TASK", 100)
    points = np.vstack([random.normal(size=(40, 2)), [[400, 300]] * 3])
    labels = np.repeat([5, 6, 7, 8], [30, 10, 2, 1])
    df = features(spark, points, labels).repartition(3)
    grids_by_label = to_sorted_pandas(
        density.grid_log_density_by_label(df, Grid.around(df, 9)), "label", "i", "j"
    ).groupby("label")
    assert grids_by_label.size().to_dict() == {5: 81, 6: 81, 7: 81}
    for label, grid in grids_by_label:
        assert_allclose(
            grid.log_density,
            brute_force.log_density(grid[["x", "y"]].values, points[labels == label]),
        )


def test_ward_tree_is_exact_with_lattice_ties_and_respects_cell_size_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(ward, "CELL_CLUSTERS", 64)
    cell_sizes = []

    def spy(merge_fn):
        return lambda active_df, layout: cell_sizes.extend(
            collect_sorted_rows(layout.by_cell(active_df).count(), "count")
        ) or merge_fn(active_df, layout)

    for name in ("_merge_in_cells", "_merge_across_walls"):
        monkeypatch.setattr(ward, name, spy(getattr(ward, name)))
    points = np.indices((15, 15)).reshape(2, -1).T
    assert_allclose(
        collect_sorted_rows(ward.ward_merge_tree(features(spark, points))),
        sorted(brute_force.ward_merges(points)),
    )
    assert max(cell_sizes) <= (64,)


def test_ward_partitions_small_lattice_into_cells_and_finishes_in_few_passes(
    spark, monkeypatch
):
    cell_counts = []
    original_merge = ward._merge_in_cells

    def merge_spy(active_df, layout):
        cell_counts.append(layout.cells.n_leaves)
        return original_merge(active_df, layout)

    monkeypatch.setattr(ward, "_merge_in_cells", merge_spy)
    points = np.indices((40, 40)).reshape(2, -1).T
    assert_allclose(
        collect_sorted_rows(ward.ward_merge_tree(features(spark, points))),
        sorted(brute_force.ward_merges(points)),
    )
    assert cell_counts[0] >= ward.MIN_CELLS and len(cell_counts) <= 4


def test_ward_random_tie_breaking_merges_closest_pairs_regardless_of_partitioning(
    spark, monkeypatch
):
    points = np.indices((13, 13)).reshape(2, -1).T
    merges = collect_sorted_rows(
        ward.ward_merge_tree(features(spark, points), tie_seed=7)
    )
    assert merges != collect_sorted_rows(ward.ward_merge_tree(features(spark, points)))
    members = {point_id: [point_id] for point_id in range(len(points))}
    for right, left, height, size in sorted(merges, key=lambda merge: merge[2:]):
        cluster_ids = list(members)
        sizes = np.array([len(group) for group in members.values()])
        centroids = np.array([points[group].mean(axis=0) for group in members.values()])
        sq_distances = (
            2
            / np.add.outer(1 / sizes, 1 / sizes)
            * brute_force.squared_distances(centroids, centroids)
        )
        np.fill_diagonal(sq_distances, np.inf)
        assert_allclose(
            [
                sq_distances.min(),
                sq_distances[cluster_ids.index(left), cluster_ids.index(right)],
            ],
            height**2,
        )
        members[left] += members.pop(right)
        assert (left, size) == (min(members[left]), len(members[left]))
    assert list(members) == [0]

    monkeypatch.setattr(ward, "CELL_CLUSTERS", 32)
    monkeypatch.setattr(ward, "STALLED_SHARE", 0)
    assert_allclose(
        collect_sorted_rows(ward.ward_merge_tree(features(spark, points), tie_seed=7)),
        merges,
    )


def test_approximate_ward_cuts_have_lower_sse_at_higher_resolution(spark, random):
    groups = np.arange(2_000) % 100
    df = features(spark, np.c_[groups] + random.normal(0, 1e-3, (2_000, 1)))
    coarse, fine = (
        to_sorted_pandas(ward.approximate_ward_cuts(df, [2], resolution), "id")
        for resolution in (20, 600)
    )
    assert coarse.cluster.nunique() == fine.cluster.nunique() == 2
    costs = [
        brute_force.within_cluster_sse(np.c_[groups], cut.cluster)
        for cut in (fine, coarse)
    ]
    assert costs[0] < costs[1]
