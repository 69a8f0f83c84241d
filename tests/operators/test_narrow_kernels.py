import numpy as np
import pytest
from numpy.testing import assert_allclose
from pyspark.sql.functions import expr

from tallyloom.model_store import load_model, save_model
from tallyloom.operators.models import kernel_cells
from tallyloom.operators.models.duels import Duels
from tallyloom.operators.models.kernel_cells import SvmProblem, solve_in_cells
from tallyloom.operators.models.kernel_map import KernelAccuracy
from tallyloom.operators.models.svm import (
    KernelSvm,
    NarrowKernelSvm,
    fit_kernel_svm,
    fit_kernel_svms,
)
from tallyloom.operators.neighbors import cells
from tallyloom.operators.neighbors.kernel_sums import (
    BandedKernel,
    kernel_sums,
    truncated_kernel_sums,
)
from tests import brute_force
from tests.support import features, to_sorted_pandas, collect_sorted_rows

FEW_LANDMARKS = KernelAccuracy(max_landmarks=20)


def test_partitioned_svm_matches_exact_margins_with_near_duplicates_and_outliers(
    spark, monkeypatch, random, tmp_path
):
    monkeypatch.setattr(kernel_cells, "CELL_ROWS", 200)
    monkeypatch.setattr(kernel_cells, "BLOCK_ROWS", 100)
    near_duplicates = random.normal(0.5, 1e-5, (300, 2))
    points = np.vstack(
        [
            random.normal(size=(600, 2)),
            near_duplicates,
            [[1e9, -1e9], [1e9, 0.25 - 1e9]],
        ]
    )
    labels = (
        np.sin(3 * points[:, 0]) + random.normal(0, 0.5, len(points)) > 0.3
    ).astype(int)
    models = fit_kernel_svms(
        features(spark, points, labels), 2, [0.001, 10], FEW_LANDMARKS
    )
    assert [type(model) for model in models.values()] == [KernelSvm, NarrowKernelSvm]
    assert models[10].converged and models[10].support.count() <= 604

    save_model(spark, models[10], f"{tmp_path}/model.json")
    query_points = np.vstack([random.normal(size=(200, 2)), points[-3:], [[50, 50]]])
    actual = to_sorted_pandas(
        load_model(spark, f"{tmp_path}/model.json").with_margin(
            features(spark, query_points)
        ),
        "id",
    )
    assert_allclose(
        actual.margin,
        brute_force.kernel_margins(query_points, points, 2 * labels - 1, 2, 10),
        atol=0.03,
    )


def test_class_present_only_in_held_out_fold_is_never_predicted(spark, random):
    points = random.normal(size=(90, 2))
    labels = np.r_[[9] * 5, [4] * 40, [7] * 45]
    points[labels == 7] += 20
    folds_df = features(spark, points, labels).withColumn("fold", expr("int(id < 10)"))
    solution = solve_in_cells(
        folds_df, Duels([4, 7, 9]), [SvmProblem(1, 1, held_out=1)], lambda _: 0.02
    )[1, 1, 1]
    assert (solution.converged, solution.n_correct) == (True, 5)
    assert solution.support().where("id < 10").isEmpty()


def test_solver_skips_empty_cells(spark, monkeypatch):
    monkeypatch.setattr(kernel_cells, "CELL_ROWS", 1)
    points = np.array([[0.0], [0], [0], [0], [1]])
    labels = np.array([0, 0, 1, 1, 1])
    folds_df = features(spark, points, labels).withColumn("fold", expr("int(id)"))
    (solution,) = solve_in_cells(folds_df, Duels([0, 1]), [SvmProblem(5, 1)]).values()
    support_vectors = to_sorted_pandas(
        solution.support().selectExpr("id", "features[0] x", "weights[0] weight"), "id"
    )
    margins = (
        np.exp(-np.square(points - support_vectors.x.values)) @ support_vectors.weight
        + solution.intercepts
    )
    assert_allclose(
        margins,
        brute_force.kernel_margins(points, points, 2 * labels - 1, 5, 1),
        atol=0.05,
    )


def test_single_class_model_has_no_support_vectors(spark, random):
    df = features(spark, random.normal(size=(60, 2)), [3] * 60)
    model = fit_kernel_svm(df, 1, 100, FEW_LANDMARKS)
    assert model.support.isEmpty()
    assert collect_sorted_rows(model.transform(df), "predicted") == [(3,)] * 60


@pytest.mark.parametrize("gamma", [0.1, 30])
def test_kernel_sums_across_cells_match_brute_force(spark, monkeypatch, random, gamma):
    monkeypatch.setattr(cells, "MIN_CELL_ROWS", 20)
    sources = random.normal(size=(300, 3))
    query_points = np.vstack([random.normal(size=(100, 3)), [[1e6, 0, 0]]])
    weighted_df = features(spark, sources).withColumn(
        "weights", expr("array(1D, features[0])")
    )
    actual = to_sorted_pandas(
        kernel_sums(features(spark, query_points), weighted_df, gamma, 2), "id"
    )
    kernel = np.exp(-gamma * brute_force.squared_distances(query_points, sources))
    assert_allclose(
        np.stack(actual.sums), kernel @ np.c_[np.ones(300), sources[:, 0]], atol=1e-5
    )


@pytest.mark.parametrize("gamma, most_of_matrix", [(0.1, 1), (100, 0.4)])
def test_truncated_and_banded_kernels_drop_only_negligible_terms(
    random, gamma, most_of_matrix
):
    points = np.vstack(
        [
            random.normal(size=(1_200, 3)) * [1, 3, 1],
            np.ones((200, 3)),
            [[1e9, 0, 0], [1e9, 0.1, 0]],
        ]
    )
    weights = random.normal(size=(len(points), 4)).astype(np.float32)
    banded_kernel = BandedKernel.of(points, gamma)
    expected = (
        np.exp(-gamma * np.square(points[:, None] - points).sum(axis=2)) @ weights
    )
    assert_allclose(
        truncated_kernel_sums(points, points, weights, gamma), expected, atol=1e-3
    )
    assert_allclose(
        banded_kernel.times(weights[banded_kernel.order].T).T,
        expected[banded_kernel.order],
        atol=1e-3,
    )
    assert (
        sum(banded_kernel.matrix[strip].size for strip in banded_kernel.strips)
        <= most_of_matrix * banded_kernel.matrix.size
    )
