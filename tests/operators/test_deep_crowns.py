"""Tests for decision trees with a deep upper tree, where split thresholds at each level fall inside histogram bins."""

import numpy as np
import pytest

from tallyloom.operators.models import crown, full_trees
from tests import brute_force
from tests.support import features, run_with_job_count

POINTS = np.random.default_rng(0).normal(size=(200, 2))
LABELS = np.random.default_rng(1).integers(0, 2, 200)


@pytest.fixture(scope="module")
def tree(spark):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(crown, "BINS", 4)
        return full_trees.fit_full_tree(
            features(spark, POINTS, LABELS), branch_rows=120
        )


def size_estimate_bit_length(df):
    """Return the bit length of the optimiser's sizeInBytes estimate for the DataFrame."""
    return int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    ).bit_length()


def test_size_estimates_do_not_compound_across_levels(spark, monkeypatch):
    monkeypatch.setattr(crown, "BINS", 4)
    upper_tree = crown.grow_upper_tree(
        features(spark, POINTS, LABELS), max_depth=5, exact=True
    )
    assert (
        len(upper_tree.levels) > 5 and size_estimate_bit_length(upper_tree.rows) < 200
    )


def test_deep_upper_tree_matches_brute_force(tree):
    expected = brute_force.exact_tree(POINTS, LABELS)
    assert {node.path: node[1:3] for node in tree.nodes().collect()} == {
        path: node[:2] for path, node in expected.items()
    }
    assert size_estimate_bit_length(tree.nodes()) < 1_000


def test_gains_sum_to_total_impurity_with_deep_upper_tree(tree):
    gains = [
        sum(
            node.gain
            for node in tree.nodes().collect()
            if node.feature == feature_index
        )
        for feature_index in range(2)
    ]
    assert sum(gains) == pytest.approx(2 * len(LABELS) * LABELS.var())
    assert [row.importance for row in tree.importances().collect()] == pytest.approx(
        np.divide(gains, sum(gains))
    )


def test_narrow_levels_run_few_jobs_and_keep_size_estimate_stable(spark, monkeypatch):
    monkeypatch.setattr(crown, "BINS", 4)
    df = features(spark, POINTS, LABELS)
    shallow_tree, n_jobs_shallow = run_with_job_count(
        spark, lambda: crown.grow_upper_tree(df, max_depth=1, exact=True)
    )
    deep_tree, n_jobs_deep = run_with_job_count(
        spark, lambda: crown.grow_upper_tree(df, max_depth=6, exact=True)
    )
    assert n_jobs_deep - n_jobs_shallow <= 5 * 5
    assert size_estimate_bit_length(deep_tree.rows) == size_estimate_bit_length(
        shallow_tree.rows
    )


def test_upper_tree_falls_back_to_level_tables_at_max_top_splits_and_stays_exact(
    spark, monkeypatch
):
    monkeypatch.setattr(crown, "BINS", 4)
    monkeypatch.setattr(crown, "MAX_TOP_SPLITS", 1)
    upper_tree = crown.grow_upper_tree(
        features(spark, POINTS, LABELS), max_depth=6, exact=True
    )
    expected = {
        path: node[:2]
        for path, node in brute_force.exact_tree(POINTS, LABELS).items()
        if len(path) < 6
    }
    assert {
        node.path: node[2:4]
        for node in upper_tree.nodes().filter("length(path) < 6").collect()
    } == expected
    assert [isinstance(level, crown.Level) for level in upper_tree.levels[:7]] == [
        False
    ] + [True] * 6
    assert (
        upper_tree.rows.count() == len(POINTS)
        and size_estimate_bit_length(upper_tree.rows) < 200
    )


def test_importances_of_degenerate_tree_do_not_checkpoint_every_level(
    spark, monkeypatch
):
    # With alternating labels, every split isolates a single row at the end of the range.
    train_df = features(spark, np.c_[np.zeros(30), np.arange(30)], np.arange(30) % 2)
    checkpointed_dfs = []
    original_checkpoint = type(train_df).checkpoint
    monkeypatch.setattr(
        type(train_df),
        "checkpoint",
        lambda df: checkpointed_dfs.append(df) or original_checkpoint(df),
    )
    degenerate_tree = full_trees.fit_full_tree(train_df, branch_rows=18)
    assert [tuple(row) for row in degenerate_tree.importances().collect()] == [
        (0, 0),
        (1, 1),
    ]
    assert max(len(node.path) for node in degenerate_tree.nodes().collect()) == 29
    assert len(checkpointed_dfs) <= 4


def test_importances_of_narrow_upper_tree_require_no_join(spark, monkeypatch, tree):
    df = features(spark, POINTS, LABELS)
    expected = [row.importance for row in tree.importances().collect()]
    monkeypatch.setattr(type(df), "join", lambda *_: pytest.fail("a join was planned"))
    importances_df = full_trees.fit_full_tree(df, branch_rows=190).importances()
    assert [row.importance for row in importances_df.collect()] == pytest.approx(
        expected
    )


def test_subtrees_are_found_in_both_top_levels_and_level_tables(spark, monkeypatch):
    monkeypatch.setattr(crown, "MAX_TOP_SPLITS", 1)
    nodes = (
        full_trees.fit_full_tree(features(spark, POINTS, LABELS), branch_rows=120)
        .nodes()
        .collect()
    )
    expected = brute_force.exact_tree(POINTS, LABELS)
    assert {node.path: node[1:3] for node in nodes} == {
        path: node[:2] for path, node in expected.items()
    }
