"""Tests of supervised training and evaluation on small synthetic datasets."""

import numpy as np
from numpy.testing import assert_allclose, assert_array_equal
from pyspark.sql.functions import expr
from tallyloom.operators.decomposition.pca import fit_pca
from tallyloom.operators.evaluation.families import LogisticCandidate, KnnCandidate
from tallyloom.operators.evaluation.pair_search import search_pairs
from tallyloom.operators.models import hinge
from tallyloom.operators.models.kernel_map import KernelAccuracy, fit_kernel_maps
from tallyloom.operators.models.svm import fit_kernel_svm
from tallyloom.operators.scaling import fit_minmax
from tallyloom.parallel.passes import CachedBlocks
from tests import brute_force
from tests.support import features, to_sorted_pandas


def noisy_waves(spark):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(600, 2))
    labels = np.digitize(
        np.sin(3 * points[:, 0]) + points[:, 1] + rng.normal(0, 0.3, 600), [-0.5, 0.7]
    )
    return (
        features(spark, points, labels).withColumn("fold", expr("int(id % 2)")),
        points,
        labels,
    )


def test_lbfgs_converges_at_optimum_when_rounding_error_rejects_every_step():
    optimizer = hinge.LbfgsOptimizer(np.ones(1), np.ones(2), max_gaps=np.full(1, 0.02))
    for loss in [5.0, *[5.0 + 1e-12] * hinge.MIN_STABLE_PASSES]:
        optimizer.advance(
            np.array([loss]), np.full((1, 2), 1e-9), np.ones(1), np.zeros(1)
        )
    assert optimizer.result().converged.all()


def test_lbfgs_reduces_hinge_smoothing_until_optimality_gap_is_within_tolerance():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(300, 2))
    labels = (points[:, 0] + rng.normal(0, 0.3, 300) > 1).astype(int)
    design_matrix = np.c_[np.ones(300), points]
    signed_labels = 2 * labels[:, None] - 1
    optimizer = hinge.LbfgsOptimizer(
        np.full(2, 0.02), np.ones(3), np.array([np.inf, 0.005])
    )
    while len(optimizer.running):
        slack, loss, slope, curvature = hinge.smoothed_hinge(
            design_matrix @ optimizer.trial.T, signed_labels, optimizer.softness
        )
        gap = (((slack > 0) - slope) * slack).sum(axis=0)
        optimizer.advance(
            loss.sum(axis=0),
            (-signed_labels * slope).T @ design_matrix,
            curvature.sum(axis=0),
            gap,
        )
    weights = optimizer.result().weights
    losses = np.maximum(1 - signed_labels * (design_matrix @ weights.T), 0).sum(axis=0)
    loose_objective, tight_objective = (
        np.square(weights[:, 1:]).sum(axis=1) / 2 + 0.02 * losses
    )
    assert (
        tight_objective
        <= 1.005 * brute_force.hinge_objective_lower_bound(points, labels, 0.02)
        < loose_objective
    )


def test_kernel_map_grows_until_mean_error_is_within_tolerance(spark):
    df, points, _ = noisy_waves(spark)
    coarse, fine = (
        fit_kernel_svm(df, 1, 10, KernelAccuracy(max_error)).kernel_map
        for max_error in (0.2, 1e-4)
    )
    assert coarse.width < fine.width and fine.error <= 1e-4 < coarse.error <= 0.2
    embedding = fine.design(points) - fine.offset
    assert_allclose(1 - np.square(embedding).sum(axis=1).mean(), fine.error, atol=1e-8)
    assert_allclose(
        embedding @ embedding.T,
        np.exp(-10 * brute_force.squared_distances(points, points)),
        atol=0.01,
    )


def test_capped_kernel_map_reports_true_error_and_float32_requires_distant_landmarks(
    spark,
):
    points = np.random.default_rng(0).normal(size=(400, 3))
    with CachedBlocks(features(spark, points).select("id", "features")) as blocks:
        narrow_map, wide_map = fit_kernel_maps(
            blocks, [5.0, 0.001], KernelAccuracy(max_error=1, max_landmarks=100)
        ).values()
        assert list(
            fit_kernel_maps(blocks, [5.0, 0.001], KernelAccuracy(max_landmarks=100))
        ) == [0.001]
    kernel = np.exp(-5 * np.square(points[:, None] - narrow_map.landmarks).sum(axis=2))
    landmark_kernel = np.exp(
        -5 * np.square(narrow_map.landmarks[:, None] - narrow_map.landmarks).sum(axis=2)
    )
    assert len(narrow_map.landmarks) == 100
    assert np.isclose(
        narrow_map.error,
        1 - (kernel * np.linalg.solve(landmark_kernel, kernel.T).T).sum(axis=1).mean(),
    )

    assert (narrow_map.least_precision, wide_map.least_precision) == (
        np.float32,
        np.float64,
    )
    weights = np.random.default_rng(1).normal(size=(3, narrow_map.width))
    margins = narrow_map.on_landmarks(weights, narrow_map.least_precision).design(
        points
    )
    assert_allclose(margins, narrow_map.design(points) @ weights.T, atol=1e-5)


def test_batched_scores_match_individual_fits_for_any_scaler_output_dimension(spark):
    folds_df = noisy_waves(spark)[0].withColumn("label", expr("int(label > 0)"))
    scalers = {"minmax": fit_minmax, "one axis": lambda df: fit_pca(df).leading(1)}
    candidates = {"vote": KnnCandidate(3), "logistic": LogisticCandidate(0.1)}
    classifiers = candidates | {
        f"{name} alone": candidate.__call__ for name, candidate in candidates.items()
    }
    scores = (
        to_sorted_pandas(
            search_pairs(folds_df, 2, scalers, classifiers).scores, "scaler", "fold"
        )
        .groupby("model")
        .score
    )
    for name in candidates:
        assert_array_equal(scores.get_group(name), scores.get_group(f"{name} alone"))
