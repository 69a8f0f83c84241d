import numpy as np
import pytest
from numpy.testing import assert_array_equal

from tallyloom.jobs.stored_classifiers import (
    predict_with_saved_classifiers,
    train_and_save_classifiers,
)
from tallyloom.model_store import load_model, save_model
from tallyloom.operators.models import crown, full_trees
from tallyloom.operators.models.gini import gain_upper_bounds, gini_gains
from tallyloom.operators.neighbors import cells
from tallyloom.operators.neighbors.approximate import Approximate
from tallyloom.operators.neighbors.index import NeighborIndex
from tests import brute_force
from tests.support import features, to_sorted_pandas, collect_sorted_rows, setting


def test_split_gains_within_bin_do_not_exceed_upper_bound(random):
    for _ in range(200):
        weights = np.eye(3)[
            random.choice(3, 40, p=random.dirichlet([1, 1, 1]))
        ] * random.integers(1, 4, (40, 1))
        start, stop = np.sort(random.choice(41, 2, replace=False))
        left_counts, bin_counts, total_counts = (
            part.sum(axis=0) for part in (weights[:start], weights[start:stop], weights)
        )
        gains = gini_gains(weights.cumsum(axis=0)[start : stop - 1], total_counts)
        assert (gains <= gain_upper_bounds(left_counts, bin_counts, total_counts)).all()


def test_saved_tree_matches_exact_tree_with_coarse_bins_and_shallow_pages(
    spark, monkeypatch, random, tmp_path
):
    monkeypatch.setattr(crown, "BINS", 4)
    monkeypatch.setattr(full_trees, "PAGE_DEPTH", 2)
    points, queries = random.normal(size=(2, 400, 2)).round(1)[..., [0, 1, 0]]
    labels = np.digitize(
        points[:, 0] + points[:, 1] + random.normal(0, 0.5, 400), [-0.5, 0.5]
    )
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "7"):
        tree = full_trees.fit_full_tree(features(spark, points, labels), branch_rows=70)
    expected_tree = brute_force.exact_tree(points, labels)
    assert {node.path: node[1:3] for node in tree.nodes().collect()} == {
        path: node[:2] for path, node in expected_tree.items()
    }

    save_model(spark, tree, f"{tmp_path}/tree.json")
    new_session = spark.newSession()
    loaded = load_model(new_session, f"{tmp_path}/tree.json")
    assert loaded.n_tiers > 1 and all(
        str(tmp_path) in file for file in loaded.table.inputFiles()
    )
    actual = collect_sorted_rows(
        loaded.transform(features(new_session, queries)), "id", "leaf_path", "predicted"
    )
    assert actual == [
        (i, *brute_force.find_leaf(expected_tree, query))
        for i, query in enumerate(queries)
    ]


@pytest.mark.parametrize(
    "few", [20_000, 0], ids=["probes broadcast", "probes shuffled"]
)
def test_saved_index_search_prunes_unneeded_cell_partitions(
    spark, monkeypatch, random, tmp_path, few
):
    monkeypatch.setattr(cells, "MAX_BROADCAST_ROWS", few)
    points = np.vstack(
        [random.uniform(0, 100, (2_000, 2)).round(), np.full((1_000, 2), 10.0)]
    )
    queries = random.uniform(0, 30, (200, 2)).round()
    save_model(
        spark, NeighborIndex.build(features(spark, points), 3), f"{tmp_path}/index.json"
    )
    index = load_model(spark, f"{tmp_path}/index.json")

    # Corrupt the Parquet files of distant cells so that the search fails if it reads any of them.
    distant_cells = np.unique(
        index.cells.partitions[0].locate(points[points.max(axis=1) > 80])
    )
    corrupted_files = [
        file
        for cell in distant_cells
        for file in tmp_path.glob(f"index.json.*/cell={cell}/*.parquet")
    ]
    for file in corrupted_files:
        file.write_bytes(b"?" * file.stat().st_size)
    actual = to_sorted_pandas(
        index.search(features(spark, queries)).selectExpr("id", "neighbors.id nearest"),
        "id",
    )
    assert len(corrupted_files) == len(distant_cells) >= 8
    assert_array_equal(
        np.stack(actual.nearest), brute_force.nearest(queries, points, 3)
    )


def test_approximate_index_returns_same_neighbors_after_save_and_load(
    spark, random, tmp_path
):
    df = features(spark, random.normal(size=(400, 12)))
    index = NeighborIndex.build(df, 2, method=Approximate(cell_rows=100, list_rows=30))
    save_model(spark, index, f"{tmp_path}/index.json")
    assert collect_sorted_rows(
        load_model(spark, f"{tmp_path}/index.json").search(df)
    ) == collect_sorted_rows(index.search(df))


def test_classifiers_trained_on_empty_input_return_no_predictions(spark, tmp_path):
    df = features(spark, [[1, 2], [3, 4]], [0, 1])
    train_and_save_classifiers(df.limit(0), str(tmp_path))
    assert predict_with_saved_classifiers(df, str(tmp_path)).collect() == []
