"""Tests for narrow-bandwidth kernels on dense data, where each row has many neighbors within kernel range."""

import time
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from numpy.testing import assert_allclose
from pyspark.sql.functions import expr, lit
from tallyloom.operators.models import kernel_cells, pair_descent, working_sets
from tallyloom.operators.models.duels import Duels
from tallyloom.operators.models.kernel_cells import SvmProblem, solve_in_cells
from tallyloom.operators.models.kernel_map import KernelAccuracy
from tallyloom.operators.models.svm import fit_kernel_svm
from tallyloom.operators.neighbors.kernel_sums import (
    truncated_kernel_sums,
    local_kernel_sums,
)
from tallyloom.parallel.workspace import get_checkpoint_dir
from tests import brute_force
from tests.support import features, to_sorted_pandas, collect_sorted_rows

FEW_LANDMARKS = KernelAccuracy(max_landmarks=20)


@pytest.fixture
def small_sets(monkeypatch):
    monkeypatch.setattr(working_sets, "SET_ROWS", 300)
    monkeypatch.setattr(pair_descent, "BLOCK_ROWS", 64)
    monkeypatch.setattr(
        kernel_cells,
        "_solve_apart",
        lambda *_: pytest.fail("the kernel was not taken for crowded"),
    )


def test_solver_closes_duality_gap_on_dense_data_in_few_passes(
    spark, monkeypatch, random
):
    monkeypatch.setattr(kernel_cells, "MAX_PASSES", 6)
    points = random.normal(size=(20_000, 3))
    labels = np.where(
        np.sin(2 * points[:, 0]) + random.normal(0, 0.2, len(points)) > points[:, 1],
        1,
        -1,
    )
    folds_df = features(spark, points, labels).withColumn("fold", lit(0))
    (solution,) = solve_in_cells(folds_df, Duels([-1, 1]), [SvmProblem(3, 1)]).values()
    assert solution.converged

    support_vectors = to_sorted_pandas(
        solution.support().selectExpr("id", "weights[0] weight"), "id"
    )
    ids = support_vectors.id.values
    weights = support_vectors.weight.values
    kernel_sums = local_kernel_sums(points, points[ids], weights[:, None], 1)[:, 0]
    primal = (
        weights @ kernel_sums[ids] / 2
        + 3 * np.maximum(1 - labels * (kernel_sums + solution.intercepts), 0).sum()
    )
    assert abs(weights.sum()) < 1e-3 and (weights * labels[ids] > 0).all()
    assert np.abs(weights).sum() - weights @ kernel_sums[ids] / 2 == pytest.approx(
        primal, rel=1e-3
    )


def test_working_sets_match_exact_margins_with_duplicates_and_outliers(
    spark, small_sets, random
):
    points = np.vstack(
        [
            random.normal(size=(600, 2)),
            np.full((300, 2), 0.5),
            [[1e9, -1e9], [1e9, 0.25 - 1e9]],
        ]
    )
    labels = (
        np.sin(3 * points[:, 0]) + random.normal(0, 0.5, len(points)) > 0.3
    ).astype(int)
    model = fit_kernel_svm(features(spark, points, labels), 2, 4, FEW_LANDMARKS)
    queries = np.vstack([random.normal(size=(200, 2)), points[-3:], [[50, 50]]])
    actual = to_sorted_pandas(model.with_margin(features(spark, queries)), "id")
    assert model.converged
    assert_allclose(
        actual.margin,
        brute_force.kernel_margins(queries, points, 2 * labels - 1, 2, 4),
        atol=0.03,
    )


def test_dense_single_class_data_has_no_support_vectors(spark, small_sets, random):
    df = features(spark, random.normal(size=(400, 2)), [3] * 400)
    model = fit_kernel_svm(df, 1, 4, FEW_LANDMARKS)
    assert model.converged and model.support.isEmpty()
    assert collect_sorted_rows(model.transform(df), "predicted") == [(3,)] * 400


def test_truncated_kernel_sums_preserve_precision_far_from_origin(random):
    sources = np.vstack(
        [random.normal(1e6, 1, (6_000, 3)), [[1e9, 0, 0], [1e9, 0.5, 0]]]
    )
    points = sources[-600:]
    weights = random.normal(size=(len(sources), 2)).astype(np.float32)
    expected = np.exp(-np.square(points[:, None] - sources).sum(axis=2)) @ weights
    assert_allclose(
        truncated_kernel_sums(points, sources, weights, 1), expected, atol=1e-4
    )


def test_multi_cell_solver_cleans_up_intermediate_checkpoints(
    spark, monkeypatch, random
):
    monkeypatch.setattr(kernel_cells, "CELL_ROWS", 200)
    monkeypatch.setattr(kernel_cells, "MAX_PASSES", 8)
    folds_df = features(
        spark, random.normal(size=(400, 2)), np.arange(400) % 3
    ).withColumn("fold", expr("int(id % 2)"))
    get_checkpoint_dir(spark)
    checkpoint_dir = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    preexisting = set(checkpoint_dir.iterdir())
    (solution,) = solve_in_cells(
        folds_df, Duels([0, 1, 2]), [SvmProblem(1, 10, 0)], lambda _: 0, False
    ).values()
    deadline = time.monotonic() + 10
    while (
        len(remaining := set(checkpoint_dir.iterdir()) - preexisting) > 6
        and time.monotonic() < deadline
    ):
        time.sleep(0.1)
    assert len(remaining) <= 6 and solution.cells is None and not solution.converged
