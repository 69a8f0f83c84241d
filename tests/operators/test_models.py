from fractions import Fraction

import numpy as np
import pytest
from numpy.testing import assert_allclose, assert_array_equal
from pyspark.sql.functions import expr

from tallyloom.model_store import load_model, save_model
from tallyloom.operators.evaluation import grids, selection
from tallyloom.operators.evaluation.learning_curve import learning_curve
from tallyloom.operators.evaluation.ridge_search import ridge_scores
from tallyloom.operators.models import crown, full_trees, linear, svm
from tallyloom.operators.models.knn import KnnClassifier
from tallyloom.operators.models.logistic import fit_logistic
from tallyloom.operators.models.trees import fit_tree
from tallyloom.operators.scaling import fit_minmax
from tallyloom.parallel import skew
from tests import brute_force
from tests.support import (
    features,
    to_sorted_pandas,
    collect_sorted_rows,
    setting,
    table,
)


@pytest.mark.parametrize("n_rows", [1, 3, 60])
def test_least_squares_returns_minimum_norm_solution_when_rank_deficient(
    spark, random, n_rows
):
    base = random.normal(100, 1, (n_rows, 3))
    points = np.column_stack([base, 2 * base[:, 0], np.full(n_rows, 0.3)])
    labels = random.normal(size=n_rows)
    df = features(spark, points, labels)
    model, (weights, intercept) = linear.fit_linear(df), brute_force.fit_ridge(
        points - points[0], labels
    )
    assert_allclose(model.weights, weights, atol=1e-9)
    assert_allclose(
        to_sorted_pandas(model.transform(df), "id").predicted,
        (points - points[0]) @ weights + intercept,
    )


def test_ridge_cross_validation_fits_scaler_on_training_folds_only(spark, random):
    points = random.normal(size=(60, 3))
    labels = random.normal(size=60)
    points[:, 2], points[0, 1:] = 5, (-1e4, 6)
    df = features(spark, points, labels).withColumn("fold", expr("int(id % 3)"))
    actual = ridge_scores(df, 3, [0.01, 10.0]).collect()
    assert len(actual) == 12
    for alpha, degree, fold, score in actual:
        test_mask = np.arange(60) % 3 == fold
        terms = brute_force.scaled_polynomial_features(
            points, points[~test_mask], degree
        )
        model = brute_force.fit_ridge(terms[~test_mask], labels[~test_mask], alpha)
        assert_allclose(
            score, brute_force.r2(model, terms[test_mask], labels[test_mask])
        )


@pytest.mark.parametrize("fan_in", [32, 2], ids=["merged at once", "merged in a tree"])
def test_learning_curve_with_uneven_folds_and_fewer_rows_than_terms(
    spark, monkeypatch, random, fan_in
):
    monkeypatch.setattr("tallyloom.operators.evaluation.learning_curve.FAN_IN", fan_in)
    points = random.normal(size=(70, 3))
    labels = random.normal(size=70)
    fold_ids = np.arange(70) // 30
    df = features(spark, points, labels).withColumn("fold", expr("int(id DIV 30)"))
    train_fractions = [Fraction(1, 8), Fraction(1, 2), Fraction(1)]
    penalties = {"plain": 0, "ridge": 2}
    actual = collect_sorted_rows(
        learning_curve(
            df, 3, linear.Terms(fit_minmax(df), 2), penalties, train_fractions
        )
    )
    assert [row[2] for row in actual] == [5, 20, 40] * 2
    terms = brute_force.scaled_polynomial_features(points, points)
    for name, _, train_size, *scores in actual:
        splits = [
            (np.flatnonzero(fold_ids != fold)[:train_size], fold_ids == fold)
            for fold in range(3)
        ]
        models = [
            brute_force.fit_ridge(terms[train], labels[train], penalties[name])
            for train, _ in splits
        ]
        expected = [
            [brute_force.r2(model, terms[subset], labels[subset]) for subset in split]
            for model, split in zip(models, splits)
        ]
        assert_allclose(scores, np.mean(expected, axis=0))


def test_logistic_regression_penalises_weights_of_unscaled_features(spark, random):
    points = random.normal(size=(80, 3)) * [0.1, 50, 0] + [0, 1_000, 4]
    labels = (10 * points[:, 0] + random.normal(size=80) > 0).astype(int)
    model = fit_logistic(features(spark, points, labels), c=5)
    weights, intercept = brute_force.logistic(points, labels, 5)
    assert_allclose(
        points @ model.weights + model.intercept,
        points @ weights + intercept,
        atol=2e-3,
    )


@pytest.mark.parametrize("gap", [0.5, 6], ids=["overlapping", "separable"])
def test_linear_svms_are_near_optimal_far_from_origin(spark, random, gap):
    labels = (np.arange(120) < 30).astype(int)
    c_values = [0.01, 1, 100]
    points = 1e4 + random.normal(size=(120, 2)) + gap * labels[:, None]
    df = features(spark, points, labels)
    for hyperplane in svm.evaluate_hyperplanes(
        df, svm.fit_linear_svms(df, c_values), c_values
    ).collect():
        assert hyperplane.objective <= 1.005 * brute_force.hinge_objective_lower_bound(
            points, labels, hyperplane.c
        )


def test_classifiers_trained_on_single_class_predict_that_class(spark):
    df = features(spark, [[0, 1], [2, 3], [4, 4]], [1, 1, 1])
    models = (
        fit_logistic(df),
        svm.fit_linear_svms(df, [1])[0],
        svm.fit_kernel_svm(df, 1, 0.1),
        fit_tree(df, 3),
    )
    for model in models:
        assert collect_sorted_rows(model.transform(df), "predicted") == [(1,)] * 3


def test_tree_allows_zero_gain_splits_and_stops_at_duplicates_with_conflicting_labels(
    spark,
):
    corners = [[0, 0], [0, 1], [1, 0], [1, 1], [1, 1]]
    labels = [-5, 9, 9, -5, 9]
    xor_df = features(spark, corners[:4], labels[:4])
    assert (
        to_sorted_pandas(fit_tree(xor_df, 2).transform(xor_df), "id").predicted.tolist()
        == labels[:4]
    )
    df = features(spark, corners, labels)
    assert to_sorted_pandas(fit_tree(df, 9).transform(df), "id").predicted.tolist() == [
        -5,
        9,
        9,
        -5,
        -5,
    ]


def test_full_tree_removes_all_reducible_impurity(spark, random):
    points = np.vstack([random.normal(size=(400, 3)) * [1, 1, 0], np.zeros((200, 3))])
    labels = (
        points[:, 0] + 0.3 * points[:, 1] + random.normal(0, 0.3, 600) > 0
    ).astype(int)
    nodes_df = full_trees.fit_full_tree(
        features(spark, points, labels), branch_rows=130
    ).nodes()
    splits = to_sorted_pandas(nodes_df.where("feature IS NOT NULL"), "feature")
    gains = np.bincount(splits.feature, splits.gain, 3)
    expected = brute_force.gini_tree(points, labels)[1]
    assert_allclose(gains.sum(), expected.sum())
    assert_allclose(gains / gains.sum(), expected / expected.sum(), atol=0.04)
    assert (
        nodes_df.count()
        <= 1.1
        * full_trees.fit_full_tree(features(spark, points, labels)).nodes().count()
    )


def test_full_tree_is_partition_invariant_and_predictions_match_node_traversal(
    spark, monkeypatch, random
):
    points, query_points = random.normal(size=(2, 500, 2)).round(2)
    df = features(
        spark,
        points,
        (points.prod(axis=1) + random.normal(0, 0.2, 500) > 0).astype(int),
    )
    nodes = {
        node.path: node
        for node in full_trees.fit_full_tree(df, branch_rows=200).nodes().collect()
    }

    monkeypatch.setattr(crown, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 50)
    with setting(spark, "spark.sql.shuffle.partitions", "7"):
        tree = full_trees.fit_full_tree(df.repartition(3), branch_rows=200)
        assert {node.path: node for node in tree.nodes().collect()} == nodes
        predictions = tree.transform(features(spark, query_points)).collect()
    assert len(predictions) == len(query_points)
    for row in predictions:
        node = nodes[""]
        while node.feature is not None:
            node = nodes[node.path + "LR"[row.features[node.feature] > node.threshold]]
        assert (row.leaf_path, row.predicted) == (
            node.path,
            int(node.class_counts[1] > node.class_counts[0]),
        )


def test_full_tree_supports_depth_beyond_64_bit_node_ids(spark):
    df = features(spark, np.c_[np.arange(90.0)], np.arange(90) % 2)
    predictions = to_sorted_pandas(
        full_trees.fit_full_tree(df, branch_rows=88).transform(df), "id"
    )
    assert_array_equal(predictions.predicted, predictions.label)
    assert (
        predictions.leaf_path.is_unique and predictions.leaf_path.str.len().max() > 64
    )
    assert full_trees.fit_full_tree(df.limit(0)).transform(df).isEmpty()


def test_tree_splits_adjacent_floating_point_values(spark):
    df = features(
        spark, [[0, -1e300], [0, 1e300], [9, 1], [9, np.nextafter(1, 2)]], [0, 0, 1, 2]
    )
    assert to_sorted_pandas(fit_tree(df, 2).transform(df), "id").predicted.tolist() == [
        0,
        0,
        1,
        2,
    ]


@pytest.mark.parametrize(
    "fit",
    [
        lambda df: fit_tree(df, 2),
        lambda df: svm.fit_kernel_svm(df, c=1, gamma=0.5),
        lambda df: linear.fit_linear(df, 1.0, linear.Terms(fit_minmax(df), 2)),
        lambda df: selection.fit_chain(
            df, fit_minmax, lambda scaled_df: KnnClassifier.fit(scaled_df, [3])
        ),
    ],
    ids=["tree", "kernel", "ridge", "neighbours"],
)
def test_save_and_load_preserves_predictions(spark, random, tmp_path, fit):
    df = features(spark, random.normal(size=(30, 2)), random.integers(3, size=30))
    model = fit(df)
    save_model(spark, model, f"{tmp_path}/model.json")
    assert collect_sorted_rows(
        load_model(spark, f"{tmp_path}/model.json").transform(df)
    ) == collect_sorted_rows(model.transform(df))


def test_borders_and_runs_of_corner_region(spark):
    grid_df = grids.Grid(np.array([0, 10]), np.array([3, 13]), 4).points(spark)
    regions_df = grid_df.withColumn("region", expr("int(x > 1.5 AND y > 12.5)"))
    borders = to_sorted_pandas(grids.region_borders(regions_df, "region"), "i", "j")
    assert_array_equal(borders[["i", "j"]], [(1, 3), (2, 2), (2, 3), (3, 2), (3, 3)])
    assert collect_sorted_rows(grids.region_runs(regions_df, "region"))[-3:] == [
        (2, 0, 0, 3, 4),
        (3, 0, 0, 1, 2),
        (3, 1, 2, 3, 2),
    ]


def test_evenly_spaced_query_points_include_both_endpoints(spark):
    assert collect_sorted_rows(
        grids.linspace_over_feature(features(spark, [[7], [1], [2]]), 4)
    ) == [(0, [1]), (1, [3]), (2, [5]), (3, [7])]
    assert collect_sorted_rows(grids.points_between(spark, (0, 4), (1, -4), 3)) == [
        (0, [0, 4]),
        (1, [0.5, 0]),
        (2, [1, -4]),
    ]


def test_depth_limited_exact_tree_matches_top_levels_of_full_tree(
    spark, monkeypatch, random
):
    monkeypatch.setattr("tallyloom.operators.models.crown.BINS", 4)
    points = random.normal(size=(150, 2))
    labels = (np.square(points).sum(axis=1) + random.normal(0, 0.5, 150) > 1.5).astype(
        int
    )
    tree = fit_tree(features(spark, points, labels), 2, exact=True)
    bits_to_path = str.maketrans("01", "LR")
    splits = {
        f"{node.number:b}"[1:].translate(bits_to_path): (node.feature, node.threshold)
        for node in tree.nodes
    }
    expected = {
        path: node[:2]
        for path, node in brute_force.exact_tree(points, labels).items()
        if len(path) < 2
    }
    assert {path: split for path, split in splits.items() if len(path) < 2} == expected
