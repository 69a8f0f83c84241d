import random

import numpy as np
import pyarrow as pa
import pytest
from numpy.testing import assert_allclose

from tallyloom.llm import stripes
from tallyloom.llm.cross_entropy import cross_entropy_difference
from tests.llm import plain
from tests.llm.samples import (
    DOCS_SCHEMA,
    make_docs_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import (
    to_sorted_pandas,
    get_physical_plan,
    collect_sorted_rows,
    table,
)


def ids(spark, values):
    return table(spark, zip(values), "doc_id bigint")


@pytest.mark.parametrize("order", [1, 2, 3])
def test_entropies_match_reference_implementation(spark, monkeypatch, order):
    monkeypatch.setattr(stripes, "STRIPE_BYTES", 500)
    rng = random.Random(0)
    texts = [
        " ".join(rng.choices("abcdefgHÉé", range(1, 11), k=rng.randint(1, 25)))
        for _ in range(40)
    ]
    texts += [None, " ", "a", "never seen", "b c " * 3_000]
    target_ids = [*range(0, len(texts), 4)]
    scores = cross_entropy_difference(
        make_docs_df(spark, texts),
        ids(spark, [*target_ids, 0, None, 999]),
        order,
        4,
        2.5,
    )
    actual = to_sorted_pandas(scores, "doc_id")
    expected = np.array(
        list(
            plain.cross_entropies(texts, actual.doc_id.isin(target_ids), order, 4, 2.5)
        )
    )
    assert actual.doc_id[actual.in_target].tolist() == target_ids
    assert_allclose(actual[["target_entropy", "background_entropy"]], expected)
    assert_allclose(actual.score, expected[:, 0] - expected[:, 1], atol=1e-12)
    assert actual[["n_tokens", "n_unknown"]].values[[40, 41, 43]].tolist() == [
        [0, 0],
        [0, 0],
        [3, 2],
    ]


def test_unlabelled_in_domain_texts_score_lowest(spark):
    texts = [
        generate_text(seed, 150, "fr" if seed % 3 == 0 else "en") for seed in range(300)
    ]
    scores = cross_entropy_difference(
        make_docs_df(spark, texts), ids(spark, range(0, 150, 3))
    )
    unlabelled = to_sorted_pandas(scores, "doc_id")[150:]
    assert (
        unlabelled.score[unlabelled.doc_id % 3 == 0].max()
        < 0
        < unlabelled.score[unlabelled.doc_id % 3 > 0].min()
    )


def test_texts_are_shuffled_once_across_all_three_passes(spark):
    scores = cross_entropy_difference(
        make_docs_df(spark, ["a b", "b c"]), ids(spark, [0])
    )
    scores.collect()
    final_plan = get_physical_plan(scores).partition("Initial Plan")[0]
    assert (
        final_plan.count(
            "+- Exchange shufflepartitionidpassthrough(direct_shuffle_partition_id(stripe"
        )
        == 1
    )


def test_null_and_duplicate_ids_and_conflicting_columns(spark):
    rows = [
        (None, "a b"),
        (1, "a b"),
        (1, "a b"),
        (1, "c"),
        (2, generate_text(0, 300_000)),
    ]
    docs = with_conflicting_columns(
        table(spark, rows, DOCS_SCHEMA), "stripe", "score", "in_target"
    )
    actual = collect_sorted_rows(
        cross_entropy_difference(
            docs,
            with_conflicting_columns(ids(spark, [1, None]), "text"),
            min_documents=1,
        )
    )
    assert [row[:3] for row in actual] == [
        (None, False, 3),
        (1, True, 2),
        *[(1, True, 3)] * 2,
        (2, False, 300_001),
    ]
    assert actual[2] == actual[3] and np.isfinite([row[-1] for row in actual]).all()


def test_empty_tables(spark):
    assert (
        cross_entropy_difference(make_docs_df(spark, []), ids(spark, [1])).collect()
        == []
    )
    empty_target_scores = cross_entropy_difference(
        make_docs_df(spark, ["a b"]), ids(spark, [])
    )
    assert collect_sorted_rows(empty_target_scores, "n_unknown", "score") == [(2, None)]


def test_relay_stage_preserves_scores_and_bounds_task_fan_in(spark, monkeypatch):
    docs = make_docs_df(
        spark, [f"common {generate_text(seed, 60)}" for seed in range(200)]
    )
    target = spark.range(50).toDF("doc_id")
    expected = collect_sorted_rows(cross_entropy_difference(docs, target))
    max_shard_rows = []
    original_repartition = stripes._deal

    def repartition_spy(df, partition_col):
        if partition_col == "shard":
            max_shard_rows.append(
                max(collect_sorted_rows(df.groupBy(partition_col).count(), "count"))
            )
        return original_repartition(df, partition_col)

    for name, value in {
        "STRIPE_BYTES": 3_000,
        "MAX_DIRECT_STRIPES": 6,
        "_deal": repartition_spy,
    }.items():
        monkeypatch.setattr(stripes, name, value)
    assert 25 < stripes.Stripes.of(docs, "doc_id").count <= 36
    assert_allclose(
        collect_sorted_rows(cross_entropy_difference(docs, target)), expected
    )
    assert max(max_shard_rows) <= (6,)


def test_hashes_differing_only_in_high_bytes_are_aggregated_separately(spark):
    keys = np.array([5, 5 + (1 << 48), 5 + (300 << 48), 5 + (0xFFFF << 48)], np.uint64)
    striped_docs = stripes.Stripes.of(make_docs_df(spark, ["a"] * 20), "doc_id")
    totals = striped_docs.totals(
        lambda rows: (keys, rows.num_rows * np.arange(1, 5)[:, None])
    )
    actual = striped_docs.apply(
        lambda _, sums: pa.table({"sums": [sums]}), "sums array<bigint>", totals
    )
    assert collect_sorted_rows(actual.distinct()) == [([20, 40, 60, 80],)]
