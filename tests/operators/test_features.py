import numpy as np
import pytest
from numpy.testing import assert_allclose, assert_array_equal
from pyspark.sql.functions import col

from tallyloom.operators import profile, scaling
from tallyloom.operators.decomposition.nmf import fit_nmf, nonnegative_least_squares
from tallyloom.operators.decomposition.pca import fit_pca
from tallyloom.operators.features import (
    decode_label,
    feature_table,
    head_rows,
    named_features,
    get_num_features,
)
from tests.support import features, to_sorted_pandas, collect_sorted_rows, table

# One feature far from the origin, one constant, and one that is nearly always 0 but has outliers.
POINTS = np.column_stack(
    [1e6 + 3 * np.sin(np.arange(50)), np.full(50, 0.1), [0] * 45 + [-9, 1, 2, 3, 500]]
)


def matrix(df):
    return np.stack(to_sorted_pandas(df, "id").features)


def test_feature_table_drops_rows_with_invalid_arrays_or_labels(spark):
    nan, inf = float("nan"), float("inf")
    arrays = [[1, -2], None, [1], [1, 2, 3], [1, None], [nan, 1], [1, inf], [-inf, 1]]
    rows = [
        *((n, array, 1) for n, array in enumerate(arrays)),
        *((9, [0, 0], label) for label in (None, nan, inf)),
    ]
    raw_df = table(spark, rows, "key int, values array<float>, price double")
    valid_df = feature_table(raw_df, "key", "values", 2, "price")
    assert valid_df.dtypes == [
        ("id", "bigint"),
        ("features", "array<double>"),
        ("label", "double"),
    ]
    assert collect_sorted_rows(valid_df) == [(0, [1, -2], 1)]
    assert (
        get_num_features(valid_df.limit(0))
        == get_num_features(table(spark, [([1, 2],)], "features array<double>"))
        == 2
    )
    assert collect_sorted_rows(
        raw_df.where("key IN (1, 2)").select(named_features(2, vector="values"))
    ) == [(None, None), (1, None)]


def test_decode_label_returns_null_for_out_of_range_index(spark):
    decoded_df = spark.range(-1, 3).select(
        "id", decode_label(col("id").cast("int"), ["a", "b"])
    )
    assert collect_sorted_rows(decoded_df) == [
        (-1, None),
        (0, "a"),
        (1, "b"),
        (2, None),
    ]


@pytest.mark.parametrize(
    ("fit", "centre", "spread"),
    [
        (scaling.fit_standard, POINTS.mean(axis=0), POINTS.std(axis=0)),
        (scaling.fit_minmax, POINTS.min(axis=0), np.ptp(POINTS, axis=0)),
        (
            scaling.fit_robust,
            np.median(POINTS, axis=0),
            np.subtract(*np.quantile(POINTS, [0.75, 0.25], axis=0)),
        ),
    ],
    ids=["standard", "minmax", "robust"],
)
def test_scalers_map_constant_feature_to_zero_and_do_not_clip_unseen_rows(
    spark, fit, centre, spread
):
    test_points = np.vstack([POINTS, [2e6, 0.1, -1e3]])
    scaled = matrix(
        fit(features(spark, POINTS)).transform(features(spark, test_points))
    )
    assert_allclose(
        scaled, (test_points - centre) / np.where(spread < 1e-12, 1, spread), atol=1e-9
    )
    assert not scaled[:, 1].any()


def test_robust_scaler_with_approximate_quartiles_is_close_to_exact(spark, random):
    df = features(spark, random.normal(size=(3_000, 2)))
    exact = scaling.fit_robust(df)
    approximate = scaling.fit_robust(df, rank_error=0.01)
    assert_allclose(
        [approximate.centre, approximate.spread],
        [exact.centre, exact.spread],
        atol=0.06,
    )


def test_nonnegative_scaler_applies_same_offset_to_all_features(spark):
    df = features(spark, POINTS)
    scaled = matrix(scaling.fit_nonnegative_scaler(df).transform(df))
    assert scaled.min() == 0 < scaled[:, 0].min()
    assert_allclose(scaled.std(axis=0), [1, 0, 1], atol=1e-9)


def test_normalize_l2_handles_zero_and_extreme_magnitudes(spark):
    df = features(spark, [[0, 0], [3e-200, -4e-200], [-3e200, 4e200]])
    assert_allclose(
        matrix(scaling.normalize_l2(df)), [[0, 0], [0.6, -0.8], [-0.6, 0.8]]
    )


def test_polynomial_terms_are_ordered_by_degree_then_feature_index(spark):
    expanded_df = scaling.polynomial_features(features(spark, [[2, 3, 5]]))
    assert_array_equal(matrix(expanded_df), [[2, 3, 5, 4, 6, 10, 9, 15, 25]])
    assert scaling.term_names(2) == ["f0", "f1", "f0*f0", "f0*f1", "f1*f1"]


def test_histogram_pads_constant_feature_range_and_includes_maximum(spark):
    assert collect_sorted_rows(
        profile.feature_histogram(features(spark, [[0, 7], [1, 7], [4, 7]]), bins=2)
    ) == [
        (0, 0, 0, 2, 2),
        (0, 1, 2, 4, 1),
        (1, 0, 6.5, 7, 0),
        (1, 1, 7, 7.5, 3),
    ]


@pytest.mark.parametrize("width", [4, 16], ids=["compiled", "batched"])
def test_pca_whitened_scores_are_uncorrelated_and_unwhitened_scores_round_trip(
    spark, random, width
):
    points = 1e5 + random.normal(size=(80, 3)) @ random.normal(size=(3, width))
    df = features(spark, points)
    model = fit_pca(df)
    whitened = matrix(model.transform(df, whiten=True))
    assert_allclose(
        np.cov(whitened.T), np.diag([1, 1, 1] + [0] * (width - 3)), atol=1e-8
    )
    assert_allclose(
        matrix(model.leading(3).inverse_transform(model.leading(3).transform(df))),
        points,
        rtol=1e-12,
    )


def test_nonnegative_least_squares_satisfies_kkt_conditions(random):
    components = random.random((6, 20))
    points = random.normal(size=(40, 20))
    weights = nonnegative_least_squares(
        components @ components.T, points @ components.T, steps=200
    )
    gradient = (weights @ components - points) @ components.T
    assert weights.min() == 0 and gradient.min() > -1e-8
    assert_allclose(weights * gradient, 0, atol=1e-8)


def test_nmf_reconstructs_low_rank_data_regardless_of_partitioning(spark, random):
    points = np.vstack(
        [random.random((200, 3)) @ random.random((3, 15)) ** 4, np.zeros((5, 15))]
    )
    df = features(spark, points)
    model = fit_nmf(df, [3], max_passes=15)[3]
    assert (
        np.square(matrix(model.transform(df)) @ model.patterns - points).sum()
        < 1e-3 * np.square(points).sum()
    )
    assert_allclose(
        fit_nmf(df.repartition(3), [3], max_passes=15)[3].patterns,
        model.patterns,
        atol=1e-8,
    )


def test_nmf_reports_convergence_status(spark, random):
    df = features(spark, random.random((200, 6)))
    capped_model = fit_nmf(df, [2], max_passes=2)[2]
    converged_model = fit_nmf(df, [2])[2]
    assert (capped_model.passes, capped_model.converged) == (2, False)
    assert converged_model.passes > 2 and converged_model.converged


def test_feature_profile_reports_per_feature_and_overall_statistics(spark):
    actual = collect_sorted_rows(profile.feature_profile(features(spark, POINTS)))
    for row, (feature_index, values) in zip(
        actual, enumerate([POINTS.ravel(), *POINTS.T], start=-1), strict=True
    ):
        expected = (
            feature_index,
            len(values),
            values.min(),
            values.max(),
            np.abs(values).max(),
            values.mean(),
            values.std(),
        )
        assert_allclose(row, expected, atol=1e-9)


def test_head_rows_orders_by_id(spark):
    df = features(spark, [[1], [2], [3]], ids=[9, 2**40, 4])
    assert collect_sorted_rows(head_rows(df, 2), "position", "id", "features") == [
        (1, 4, [3]),
        (2, 9, [1]),
    ]


def test_feature_pairs_are_counted_by_label_and_bin(spark):
    counts_df = profile.feature_pair_counts(
        features(spark, [[0, 7], [1, 7], [4, 7], [2, 7]], [0, 0, 0, 1]), bins=2
    )
    assert collect_sorted_rows(counts_df) == [
        (0, 1, 0, 0, 1, 1, 7.25, 2),
        (0, 1, 0, 1, 1, 3, 7.25, 1),
        (0, 1, 1, 1, 1, 3, 7.25, 1),
    ]
