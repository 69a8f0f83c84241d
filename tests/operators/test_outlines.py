import numpy as np
import pytest
from numpy.testing import assert_allclose

from tallyloom.operators.clustering import outlines
from tallyloom.parallel import skew
from tests import brute_force
from tests.support import features, to_sorted_pandas


def assert_exact_levels(spark, points, labels):
    actual = to_sorted_pandas(
        outlines.density_levels(features(spark, points, labels)), "label"
    )
    assert actual["size"].tolist() == np.bincount(labels).tolist()
    for row in actual.itertuples():
        in_cluster = labels == row.label
        log_density = brute_force.log_density(points, points[in_cluster])
        expected = log_density[in_cluster].min(), log_density[~in_cluster].max()
        assert_allclose(
            [row.lowest_inside, row.highest_outside], expected, rtol=0, atol=0.01
        )


def test_density_levels_do_not_materialize_grid_nodes_for_sparse_points(
    spark, monkeypatch, random
):
    node_count = spark.sparkContext.accumulator(0)
    original_spread = outlines._spread
    monkeypatch.setattr(
        outlines,
        "_spread",
        lambda batch: node_count.add(original_spread(batch).num_rows)
        or original_spread(batch),
    )
    points = random.uniform(-100, 100, (600, 2))
    assert_exact_levels(spark, points, random.integers(0, 3, 600))
    assert node_count.value == 0


@pytest.mark.parametrize(
    "max_hot_keys", [1_000, 1], ids=["some tiles crowded", "too many to list"]
)
def test_density_levels_combine_contributions_from_dense_and_sparse_tiles(
    spark, monkeypatch, random, max_hot_keys
):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 100)
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", max_hot_keys)
    points = np.vstack(
        [
            random.normal([-2, 2], 0.6, (400, 2)),
            random.uniform([1, -20], [30, 20], (120, 2)),
        ]
    )
    assert_exact_levels(spark, points, np.digitize(points[:, 0], [0.9, 16.5]))
