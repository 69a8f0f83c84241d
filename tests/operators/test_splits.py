from collections import Counter

import pytest
from pyspark.sql.functions import col

from tallyloom.operators import sampling, splits
from tallyloom.parallel import skew, small
from tests import brute_force
from tests.support import (
    to_sorted_pandas,
    get_physical_plan,
    collect_sorted_rows,
    table,
)


def labelled(spark, class_sizes):
    labels = [label for label, size in class_sizes.items() for _ in range(size)]
    return table(
        spark,
        [(7 * i - 50, label) for i, label in enumerate(labels)],
        "id bigint, label int",
    )


@pytest.mark.parametrize("n", [0, 1, 301])
def test_train_test_split_holds_out_first_quarter_in_hash_order(spark, n):
    split_df = splits.train_test_split(spark.range(n), seed=3)
    assert "Exchange" not in get_physical_plan(split_df)
    test_ids = set(brute_force.train_test_indices(range(n), seed=3)[1])
    assert collect_sorted_rows(split_df) == [
        (row_id, "test" if row_id in test_ids else "train") for row_id in range(n)
    ]


def test_split_sizes_are_not_inflated_by_floating_point_error(spark):
    split_df = splits.three_way_split(
        spark.range(100), test_share=0.07, validation_share=1 / 3
    )
    assert collect_sorted_rows(split_df.groupBy("role").count()) == [
        ("test", 7),
        ("train", 62),
        ("validation", 31),
    ]
    with pytest.raises(ValueError, match="share"):
        splits.train_test_split(spark.range(5), test_share=1.5)


@pytest.mark.parametrize(
    "broadcast_rows", [1_000, 1], ids=["few classes", "many classes"]
)
def test_stratified_split_allocates_test_rows_by_largest_remainder(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(small, "MAX_BROADCAST_ROWS", broadcast_rows)
    actual = to_sorted_pandas(
        splits.stratified_split(labelled(spark, {None: 7, 0: 21, 1: 6, 2: 6})), "id"
    ).fillna(-1)
    assert len(actual) == 40
    assert Counter(actual.label[actual.role == "test"]) == {-1: 2, 0: 5, 1: 2, 2: 1}


def test_stratified_kfold_assigns_classes_smaller_than_k_to_first_folds(spark):
    folds_df = splits.stratified_kfold(
        labelled(spark, {None: 2, 0: 7, 1: 1}).repartition(3), 3
    )
    assert to_sorted_pandas(folds_df, "id").fold.tolist() == [
        0,
        1,
        0,
        0,
        0,
        1,
        1,
        2,
        2,
        0,
    ]


def test_shuffle_splits_have_exact_sizes_and_are_independent(spark):
    actual = to_sorted_pandas(
        splits.shuffle_split(spark.range(1_001), 3, train_share=0.5, test_share=0.2),
        "split",
        "id",
    )
    assert all(
        Counter(group.role) == {"train": 500, "test": 201, "unused": 300}
        for _, group in actual.groupby("split")
    )
    train_masks = (actual.role == "train").values.reshape(3, -1)
    assert (
        abs((train_masks[0] & train_masks[1]).mean() - 0.25) < 0.04
        and abs(train_masks[2, :500].mean() - 0.5) < 0.06
    )


def test_group_kfold_is_unchanged_when_groups_exceed_broadcast_limit(
    spark, monkeypatch
):
    df = labelled(
        spark,
        {None: 30, 0: 60, 1: 40}
        | {group_id: 1 + group_id % 3 for group_id in range(2, 40)},
    )
    expected = collect_sorted_rows(
        splits.group_kfold(df, "label", 3), "id", "label", "group_size", "fold"
    )
    assert {row[1:] for row in expected if row[2] > 3} == {
        (0, 60, 0),
        (1, 40, 1),
        (None, 30, 2),
    }
    monkeypatch.setattr(small, "MAX_BROADCAST_ROWS", 5)
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 25)
    assert (
        collect_sorted_rows(
            splits.group_kfold(df.repartition(3), "label", 3),
            "id",
            "label",
            "group_size",
            "fold",
        )
        == expected
    )


def test_samples_are_exact_and_independent_of_partitioning(spark):
    df = spark.range(200).withColumn("key", (col("id") > 1).cast("int")).repartition(5)
    shuffled_ids = brute_force.shuffled_indices(range(200), seed=9).tolist()
    assert collect_sorted_rows(
        sampling.sample_exact(df, 4, seed=9), "draw", "id"
    ) == list(enumerate(shuffled_ids[:4], start=1))
    per_key = to_sorted_pandas(
        sampling.sample_per_key(df, "key", 3, seed=9), "key", "draw"
    )
    assert (
        per_key.id.tolist()
        == [i for i in shuffled_ids if i <= 1] + [i for i in shuffled_ids if i > 1][:3]
    )
