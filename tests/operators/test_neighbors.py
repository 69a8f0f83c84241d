import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from numpy.testing import assert_allclose, assert_array_equal
from pyspark import SparkContext
from pyspark.sql.functions import expr

from tallyloom.operators.evaluation import neighbor_curves
from tallyloom.operators.models.knn import KnnClassifier, KnnRegressor
from tallyloom.operators.neighbors import approximate, cells, index, radius
from tallyloom.operators.neighbors.approximate import Approximate
from tallyloom.operators.neighbors.exact import Exact
from tallyloom.operators.neighbors.kdtree import KdTree
from tallyloom.parallel import skew
from tests import brute_force
from tests.support import features, to_sorted_pandas, collect_sorted_rows

COORDINATES = st.integers(-3, 3).map(float) | st.floats(-1e6, 1e6)
POINT_CLOUDS = arrays(
    float, st.tuples(st.integers(1, 70), st.integers(1, 3)), elements=COORDINATES
)


def make_edge_case_points(n_dims, seed=0):
    """Generate shuffled points: one third duplicates, plus a lattice with tied distances, a dense cluster and outliers."""
    rng = np.random.default_rng(seed)
    lattice = rng.integers(-4, 5, (200, n_dims))
    cluster = rng.normal(2, 0.01, (190, n_dims))
    return rng.permutation(
        np.vstack(
            [np.ones((200, n_dims)), lattice, cluster, rng.normal(0, 1e4, (10, n_dims))]
        )
    )


@pytest.fixture
def shuffled_search(monkeypatch):
    """Force the shuffle-based search on small tables, with skewed cells split across several tasks."""
    monkeypatch.setattr(index, "MAX_BROADCAST_VALUES", 0)
    monkeypatch.setattr(cells, "PROBE_VALUES_PER_TASK", 200)


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(POINT_CLOUDS, st.sampled_from([0.0, 1.0, 1e9, np.inf]))
def test_kdtree_pairs_within_radius_match_brute_force(points, squared_radius):
    batches = KdTree.index(points, leaf_size=3).pairs_within(
        points, np.full(len(points), squared_radius)
    )
    actual = sorted(
        pair
        for query_ids, neighbor_ids, _ in batches
        for pair in zip(query_ids, neighbor_ids)
    )
    assert actual == list(
        zip(
            *np.nonzero(brute_force.squared_distances(points, points) <= squared_radius)
        )
    )


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(POINT_CLOUDS, st.integers(0, 5))
def test_partition_assigns_each_point_to_enclosing_box(points, depth):
    partition = KdTree.build(points[::2], depth).as_partition()
    assert all(
        partition.clearance(point[None], leaf) >= 0
        for point, leaf in zip(points, partition.locate(points))
    )


def test_partition_splits_rows_tied_on_widest_dimension():
    points = np.column_stack([[0] * 1_023 + [1e9], np.arange(1_024)])
    assert (
        np.bincount(KdTree.build(points, 3).as_partition().locate(points)).tolist()
        == [128] * 8
    )


@pytest.mark.usefixtures("shuffled_search")
@pytest.mark.parametrize(
    ("width", "k", "method"),
    [
        (1, 3, Exact(cell_rows=40)),
        (4, 12, Exact(cell_rows=10)),
        (6, 4, Approximate(thoroughness=1.001, cell_rows=40)),
    ],
    ids=["line", "cells smaller than k", "thorough approximation"],
)
def test_shuffled_knn_join_matches_brute_force(spark, width, k, method):
    points = make_edge_case_points(width)
    queries = make_edge_case_points(width, seed=1)
    actual = to_sorted_pandas(
        index.knn_join(features(spark, queries), features(spark, points), k, method),
        "id",
        "rank",
    )
    assert_array_equal(
        actual.neighbor_id, brute_force.nearest(queries, points, k).ravel()
    )
    assert_allclose(
        actual.distance,
        np.linalg.norm(queries[actual.id] - points[actual.neighbor_id], axis=1),
    )


@pytest.mark.usefixtures("shuffled_search")
def test_default_approximate_search_has_high_recall(spark):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(800, 12)) @ rng.normal(size=(12, 20))
    actual = to_sorted_pandas(
        index.knn_self_join(features(spark, points), 3, Approximate(cell_rows=100)),
        "id",
        "rank",
    )
    expected = brute_force.nearest(points, points, 4)[:, 1:]
    assert (actual.neighbor_id.values.reshape(-1, 3, 1) == expected[:, None]).any(
        axis=2
    ).mean() >= 0.95


@pytest.mark.parametrize("broadcast_values", [0, 10_000], ids=["shuffled", "broadcast"])
def test_search_is_restricted_to_query_group(spark, monkeypatch, broadcast_values):
    monkeypatch.setattr(index, "MAX_BROADCAST_VALUES", broadcast_values)
    reference_df = features(spark, np.arange(41)[:, None]).withColumn(
        "fit", expr("int(IF(id = 40, -1, id % 2))")
    )
    query_df = features(spark, [[10.2]] * 4).withColumn("fit", expr("int(id) - 1"))
    result_df = index.NeighborIndex.build(
        reference_df, 2, by="fit", method=Exact(cell_rows=5)
    ).search(query_df)
    assert collect_sorted_rows(result_df, "fit", "neighbors.id") == [
        (-1, [40]),
        (0, [10, 12]),
        (1, [11, 9]),
    ]


def test_knn_self_join_excludes_self_matches_with_duplicate_points(spark):
    actual = to_sorted_pandas(
        index.knn_self_join(features(spark, [[0.0], [-0.0], [0.0], [0.0], [5]]), 2),
        "id",
        "rank",
    )
    assert actual.neighbor_id.tolist() == [1, 2, 0, 2, 0, 1, 0, 1, 0, 1]


def test_knn_models_use_all_rows_when_k_exceeds_training_size(spark):
    train_df = features(spark, [[1], [2], [3], [4]], [7, 5, 7, 5])
    query_df = features(spark, [[0]])
    votes_df = KnnClassifier.fit(train_df, [1, 2, 3, 9]).transform(query_df)
    assert collect_sorted_rows(votes_df, "k", "predicted", "votes") == [
        (1, 7, 1),
        (2, 5, 1),
        (3, 7, 2),
        (9, 5, 2),
    ]
    assert collect_sorted_rows(
        KnnRegressor.fit(train_df, [1, 9]).transform(query_df), "k", "predicted"
    ) == [(1, 7), (9, 6)]
    assert KnnClassifier.fit(train_df.limit(0), [1]).transform(query_df).isEmpty()


@pytest.mark.parametrize("width", [2, 4])
def test_radius_join_finds_all_pairs_with_skewed_cells_and_outliers(
    spark, monkeypatch, width
):
    monkeypatch.setattr(radius, "CROWDED_CELL_ROWS", 50)
    points = np.vstack(
        [
            make_edge_case_points(width),
            np.full((2, width), 1e100),
            np.full((1, width), -1e100),
        ]
    )
    actual = to_sorted_pandas(
        radius.radius_join(features(spark, points), 1.0), "left_id", "right_id"
    )
    expected = np.nonzero(
        np.triu(brute_force.squared_distances(points, points) <= 1, k=1)
    )
    assert_array_equal(actual[["left_id", "right_id"]].T, expected)


def test_radius_join_splits_every_skewed_cell_into_bounded_tiles(spark, monkeypatch):
    monkeypatch.setattr(radius, "CROWDED_CELL_ROWS", 5)
    n_cells = skew.MAX_HOT_KEYS + 100
    captured_joins = []
    original_tiled_join = radius._tiled_join
    monkeypatch.setattr(
        radius,
        "_tiled_join",
        lambda *args: captured_joins.append(original_tiled_join(*args))
        or captured_joins[0],
    )
    pairs_df = radius.radius_join(
        features(spark, np.c_[np.arange(n_cells).repeat(30) * 10.0]), 1.0
    )
    assert pairs_df.count() == n_cells * 30 * 29 // 2
    tiles = to_sorted_pandas(
        captured_joins[0].groupBy("cell_0", "residents_part", "visitors_part").count(),
        "count",
    )
    assert tiles.cell_0.nunique() == n_cells and tiles["count"].max() < 30 * 30 / 3


def test_approximate_search_with_nested_cells_is_independent_of_parallelism(
    spark, monkeypatch, random
):
    monkeypatch.setattr(approximate, "BRANCHING", 4)
    points = random.normal(size=(4_000, 8)) @ random.normal(size=(8, 20))
    results = []
    for n_cores, n_partitions in ((2, 1), (15, 7)):
        monkeypatch.setattr(SparkContext, "defaultParallelism", n_cores)
        neighbors_df = index.knn_self_join(
            features(spark, points).repartition(n_partitions),
            3,
            Approximate(cell_rows=80),
        )
        results.append(to_sorted_pandas(neighbors_df, "id", "rank").neighbor_id.values)
    assert_array_equal(*results)
    expected = brute_force.nearest(points[:500], points, 4)[:, 1:]
    assert (
        0.9
        <= (results[0][:1_500].reshape(-1, 3, 1) == expected[:, None])
        .any(axis=2)
        .mean()
        < 1
    )


def test_approximate_index_cell_count_is_independent_of_parallelism(
    spark, monkeypatch, random
):
    monkeypatch.setattr(SparkContext, "defaultParallelism", 15)
    df = features(spark, random.normal(size=(6_000, 2)))
    assert (
        index.NeighborIndex.build(
            df, 1, method=Approximate(cell_rows=3_000)
        ).cells.count
        == 2
    )


def test_distances_to_fixed_query_points(spark):
    distances_df = radius.probe_distances(
        features(spark, [[3, 4], [-9, -1]]), [[0, 0], [3, 4]]
    )
    assert_allclose(
        collect_sorted_rows(distances_df),
        [(0, 0, 5), (0, 1, 0), (1, 0, np.sqrt(82)), (1, 1, 13)],
    )


def test_validation_curve_includes_self_matches_for_training_rows(spark):
    df = features(spark, [[0], [1], [3], [1.1], [2.9]], [0, 1, 0, 0, 0])
    curve_df = neighbor_curves.validation_curve(
        df.withColumn("role", expr("IF(id < 3, 'train', 'test')")), [1, 3]
    )
    assert_allclose(
        collect_sorted_rows(curve_df), [(1, 1, 0.5, 3, 2), (3, 2 / 3, 1, 3, 2)]
    )


def test_cross_validation_fits_scaler_on_training_folds_only(spark, random):
    points = random.normal(size=(80, 2)) * [1, 1_000]
    labels = random.integers(2, size=80)
    points[0, 0], fold_ids = 1e4, np.where(
        np.arange(80) < 60, np.arange(80) % 2, neighbor_curves.TEST_FOLD
    )
    df = features(spark, points, labels)
    folds_df = df.where("id < 60").withColumn("fold", expr("int(id % 2)"))
    fold_scores = neighbor_curves.scaled_cross_validation(
        folds_df, df.where("id >= 60"), 2, k=1
    ).collect()
    assert len(fold_scores) == 3
    for row in fold_scores:
        eval_mask = fold_ids == row.fold
        train_mask = (fold_ids != row.fold) & (fold_ids >= 0)
        scaled = points / points[train_mask].std(axis=0)
        predicted = labels[train_mask][
            brute_force.nearest(scaled[eval_mask], scaled[train_mask], 1).ravel()
        ]
        assert (row.n_rows, row.n_correct) == (
            eval_mask.sum(),
            (predicted == labels[eval_mask]).sum(),
        )
