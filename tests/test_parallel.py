"""Tests for the parallel utilities behind the operators, with thresholds lowered to exercise large-table code paths."""

import re
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, lit, repeat

from tallyloom.errors import ModelTooLargeError
from tallyloom.parallel import passes, skew, small, workspace
from tallyloom.parallel.ranks import values_at_ranks, with_range_buckets, with_rank
from tests.support import get_physical_plan, collect_sorted_rows, table


def make_fake_session(master, checkpoint_dir=None):
    recorded_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=recorded_dirs.append,
    )
    return (
        SimpleNamespace(
            sparkContext=context, conf={workspace.CHECKPOINT_DIR_KEY: checkpoint_dir}
        ),
        recorded_dirs,
    )


def test_checkpoint_dir_is_read_from_session_config():
    session, recorded_dirs = make_fake_session("yarn", "hdfs:///shared")
    assert (
        [workspace.get_checkpoint_dir(session)] == recorded_dirs == ["hdfs:///shared"]
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match=re.escape(workspace.CHECKPOINT_DIR_KEY)):
        workspace.get_checkpoint_dir(make_fake_session(master)[0])


def test_only_small_tables_are_collected_or_broadcast(spark, monkeypatch):
    monkeypatch.setattr(small, "MAX_BROADCAST_ROWS", 5)
    monkeypatch.setattr(small, "MAX_BROADCAST_BYTES", 500)
    join_sides = map(
        small.join_side,
        [spark.range(5), spark.range(6), spark.range(1).select(repeat(lit("x"), 501))],
    )
    assert [(df.count(), is_small) for df, is_small in join_sides] == [
        (5, True),
        (6, False),
        (1, False),
    ]
    with pytest.raises(ModelTooLargeError, match="more than 5 classes"):
        small.collect_bounded(spark.range(6), 5, "classes")


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("broadcast_rows", [1, 1_000])
def test_skew_join_matches_regular_join(spark, monkeypatch, how, broadcast_rows):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 20)
    monkeypatch.setattr(small, "MAX_BROADCAST_ROWS", broadcast_rows)
    left = [
        (key, n % 7)
        for key, count in {1: 90, 2: 3, 3: 30, 4: 2, 5: 25, None: 25}.items()
        for n in range(count)
    ]
    right = [
        (key, n)
        for key, count in {1: 2, 2: 60, 3: 25, 4: 1, 6: 1, None: 2}.items()
        for n in range(count)
    ]
    join_sides = table(spark, left, "key int, a int"), table(
        spark, right, "key int, b int"
    )
    assert sorted(skew.HotKeys.of(join_sides[0], ["key"]).rows.values()) == [
        25,
        25,
        30,
        90,
    ]
    actual_df = skew.skew_join(*join_sides, ["key"], how)
    expected_df = join_sides[0].join(join_sides[1], "key", how)
    assert Counter(actual_df.collect()) == Counter(expected_df.collect())


def test_salt_count_is_proportional_to_key_row_count(spark):
    df = spark.range(700).selectExpr(
        "id", "CASE WHEN id < 500 THEN 'a' WHEN id < 690 THEN 'b' ELSE 'c' END key"
    )
    hot_keys = skew.HotKeys.of(df, ["key"], min_rows=100)
    salt_counts_df = hot_keys.deal(df).groupBy("key", "salt").count()
    expected = [
        (key, salt)
        for key, num_salts in {"a": 5, "b": 2, "c": 1}.items()
        for salt in range(num_salts)
    ]
    assert (
        collect_sorted_rows(salt_counts_df, "key", "salt")
        == collect_sorted_rows(hot_keys.copy(df.select("key").distinct()))
        == expected
    )
    assert salt_counts_df.filter("count > 130").isEmpty()


def test_numbered_duplicates_are_distributed_across_salts(spark):
    df = spark.range(500).selectExpr("'a' key")
    salt_counts_df = (
        skew.HotKeys.of(df, ["key"], min_rows=100)
        .deal(skew._number_duplicates(df))
        .groupBy("salt")
        .count()
    )
    sizes = [size for _, size in collect_sorted_rows(salt_counts_df)]
    assert len(sizes) == 5 and sum(sizes) == 500 and max(sizes) <= 130


def test_group_limit_is_applied_before_shuffle(spark):
    top_df = skew.top_per_group(
        spark.range(100).withColumn("key", col("id") % 2), ["key"], [desc("id")], 2
    )
    assert re.search(
        r"Exchange.*\n.*WindowGroupLimit.*Partial", get_physical_plan(top_df)
    )
    assert collect_sorted_rows(top_df, "id", "rank") == [
        (96, 2),
        (97, 2),
        (98, 1),
        (99, 1),
    ]


def test_ranks_are_exact_within_groups_for_ids_beyond_double_precision(spark):
    rng = np.random.default_rng(0)
    ids = np.sort(
        np.concatenate(
            [2**62 + np.arange(100), rng.choice(10**6, 400, replace=False) - 500_000]
        )
    )
    rows = [
        (row_id, ["hot", "hot", None, "rare"][rng.integers(4)], rng.integers(1, 4))
        for row_id in ids
    ]
    expected, cumulative_weights = [], Counter()
    for row_id, group, weight in rows:
        expected.append((row_id, cumulative_weights[group]))
        cumulative_weights[group] += weight
    bucketed_df = with_range_buckets(
        table(spark, rows[::-1], "id bigint, kind string, copies bigint"), "id"
    )
    ranked_df = with_rank(bucketed_df, ["id"], ["kind"], weight="copies")
    assert collect_sorted_rows(ranked_df, "id", "rank", "total") == [
        (*pair, cumulative_weights[row[1]]) for pair, row in zip(expected, rows)
    ]


def test_values_at_ranks_handles_skewed_values(spark):
    values = [-3.0, -0.0, 0.0, *[1.0] * 50, 2.0, 7.5]
    bucketed_df = with_range_buckets(table(spark, zip(values), "x double"), "x")
    result_df = values_at_ranks(
        bucketed_df,
        "x",
        lambda group_df: group_df.withColumn("ranks", lit([0, 2, 3, 52, 53, 54, 55])),
    )
    assert collect_sorted_rows(result_df, "number", "value") == list(
        enumerate([-3, 0, 1, 1, 2, 7.5])
    )


def test_fold_tree_reduces_partial_aggregates(spark, monkeypatch):
    monkeypatch.setattr(passes, "FAN_IN", 3)
    df = spark.range(1_000, numPartitions=11).filter("id NOT BETWEEN 300 AND 499")
    assert passes.fold(df, lambda ids: (len(ids), ids.sum())) == (
        800,
        sum(range(300)) + sum(range(500, 1_000)),
    )
    assert passes.fold(df.filter("id < 0"), len) is None


def test_cached_blocks_are_distributed_across_cores_and_survive_cache_eviction(spark):
    with passes.CachedBlocks(
        spark.range(200, numPartitions=1), block_rows=30
    ) as blocks:
        assert (blocks.rows, blocks.fold(np.sum), blocks.fold(len, max)) == (
            200,
            19_900,
            30,
        )
        spark.catalog.clearCache()
        assert blocks.fold(np.sum) == 19_900
