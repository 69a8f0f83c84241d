import numpy as np
import pytest
from numpy.testing import assert_allclose

from tallyloom.model_store import load_model, save_model
from tallyloom.operators.clustering import density_model
from tallyloom.operators.clustering.density_model import fit_density
from tallyloom.parallel.skew import HotKeys
from tests import brute_force
from tests.support import features, to_sorted_pandas, collect_sorted_rows


@pytest.mark.parametrize("width", [1, 4, 6])
def test_log_density_is_accurate_for_dense_regions_tails_and_outliers(
    spark, monkeypatch, random, tmp_path, width
):
    for name, value in {
        "DIRECT_PLACES": 150,
        "PLACES_PER_LATTICE_PART": 300,
        "LATTICES_PER_SUM": 2,
    }.items():
        monkeypatch.setattr(density_model, name, value)
    monkeypatch.setattr(density_model, "PROBES_PER_TASK", 200)
    blobs = [
        random.normal(0.6, 0.4, (1_200, width)),
        np.full((2_000, width), 0.01),
        random.normal(0, 9, (50, width)),
    ]
    points = np.vstack([*blobs, np.full((1, width), 1e30)])
    tail_points = np.outer(np.linspace(0, -6, 40), np.eye(width)[0])
    query_points = np.vstack(
        [points[::10], points[-51:], tail_points, random.normal(0, 300, (5, width))]
    )
    save_model(spark, fit_density(features(spark, points)), f"{tmp_path}/density.json")
    model = load_model(spark, f"{tmp_path}/density.json")
    actual = to_sorted_pandas(model.transform(features(spark, query_points)), "id")
    assert_allclose(
        actual.log_density,
        brute_force.log_density(query_points, points),
        rtol=0,
        atol=0.01,
    )
    assert model.sources.where("is_lattice").isEmpty() == (width > 4)


def test_dense_box_source_size_is_independent_of_row_count(spark, random):
    models = (
        fit_density(features(spark, random.uniform(1, 5, (n_rows, 3))))
        for n_rows in (9_000, 40_000)
    )
    small, large = (
        collect_sorted_rows(model.sources.selectExpr("box", "size(values)"))
        for model in models
    )
    assert small == large and len(small) == 1


def test_lattice_replication_excludes_values_and_is_skipped_for_few_queries(
    spark, monkeypatch, random
):
    replicated_dfs, original_copy = [], HotKeys.copy
    monkeypatch.setattr(
        HotKeys,
        "copy",
        lambda *args: replicated_dfs.append(original_copy(*args)) or replicated_dfs[-1],
    )
    points = random.uniform(1, 5, (20_000, 2))
    df = features(spark, points)
    actual = to_sorted_pandas(fit_density(df).transform(df), "id")
    assert_allclose(
        actual.log_density[:20],
        brute_force.log_density(points[:20], points),
        rtol=0,
        atol=0.01,
    )
    assert [
        (replicated_df.count(), "values" in replicated_df.columns)
        for replicated_df in replicated_dfs
    ] == [(1, False)]


def test_density_model_handles_empty_training_and_query_data(spark):
    df = features(spark, [[1, 2, 3]])
    assert collect_sorted_rows(
        fit_density(df.limit(0)).transform(df), "id", "log_density"
    ) == [(0, None)]
    assert fit_density(df).transform(df.limit(0)).collect() == []
