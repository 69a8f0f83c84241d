import numpy as np
import pytest
from numpy.testing import assert_allclose

from tallyloom.jobs.word_weights import fit_word_weights
from tallyloom.model_store import load_model, save_model
from tallyloom.operators.models import sparse_ridge
from tallyloom.operators.models.sparse_ridge import fit_sparse_ridge
from tallyloom.parallel import skew
from tests import brute_force
from tests.support import to_sorted_pandas, collect_sorted_rows, table

ROWS_SCHEMA = "id bigint, features map<string, double>, label double"


def test_sparse_ridge_matches_dense_solution_without_broadcasting_weights(
    spark, monkeypatch, random, tmp_path
):
    monkeypatch.setattr(sparse_ridge, "MAX_BROADCAST_TERMS", 0)
    monkeypatch.setattr(sparse_ridge, "STRIPE_ENTRIES", 20)
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 3)
    shared_features = [
        {str(term): random.normal(3) for term in random.choice(list("abcde"), 3)}
        for _ in range(40)
    ]
    rows = [
        *({**row, f"only {i}": i % 4 / 2} for i, row in enumerate(shared_features)),
        {},
        shared_features[0],
        shared_features[0],
    ]
    labels = random.normal(50, 1, len(rows))
    train_df = table(spark, zip(range(len(rows)), rows, labels), ROWS_SCHEMA)
    save_model(
        spark,
        fit_sparse_ridge(train_df, alpha=2.5, tolerance=1e-7),
        f"{tmp_path}/model.json",
    )

    model = load_model(spark, f"{tmp_path}/model.json")
    terms, matrix, weights, intercept = brute_force.sparse_ridge(rows, labels, 2.5)
    actual = to_sorted_pandas(model.weights, "term")
    assert model.converged and actual.term.tolist() == terms
    assert_allclose([*actual.weight, model.intercept], [*weights, intercept], atol=1e-6)
    unseen_df = table(spark, [(99, {"new": 5.0}, 0.0)], ROWS_SCHEMA)
    assert_allclose(
        to_sorted_pandas(model.transform(train_df.union(unseen_df)), "id").predicted,
        np.r_[matrix @ weights, 0] + intercept,
    )


def test_sparse_ridge_handles_large_vocabulary(spark, random):
    rows = [
        dict.fromkeys(map("w{}".format, random.choice(51_000, 2_000)), 1.0)
        for _ in range(120)
    ]
    labels = random.integers(2, size=120).astype(float)
    actual = to_sorted_pandas(
        fit_sparse_ridge(
            table(spark, zip(range(120), rows, labels), ROWS_SCHEMA)
        ).weights,
        "term",
    )
    weights = brute_force.sparse_ridge(rows, labels, 1)[2]
    assert len(actual) > 50_000 and np.linalg.norm(
        actual.weight - weights
    ) <= 0.01 * np.linalg.norm(weights)


def test_packing_bounds_block_size_and_preserves_weights(spark, monkeypatch, random):
    oversized_count = spark.sparkContext.accumulator(0)
    original_pack = sparse_ridge._pack
    monkeypatch.setattr(sparse_ridge, "BLOCK_ENTRIES", 100)
    monkeypatch.setattr(
        sparse_ridge,
        "_pack",
        lambda *args: oversized_count.add(len(args[1]) > 200) or original_pack(*args),
    )
    rows = [{f"w{i % 3}": random.normal(3), f"only {i}": 1.0} for i in range(1_000)]
    labels = random.normal(size=1_000)
    model = fit_sparse_ridge(
        table(spark, zip(range(1_000), rows, labels), ROWS_SCHEMA), tolerance=1e-7
    )
    _, _, weights, intercept = brute_force.sparse_ridge(rows, labels, 1)
    assert_allclose(
        [*to_sorted_pandas(model.weights, "term").weight, model.intercept],
        [*weights, intercept],
        atol=1e-6,
    )
    assert oversized_count.value == 0


@pytest.mark.parametrize(
    "texts, intercept, weights",
    [
        ([None], 0, []),
        (["", "Java  Java"], 0.5, []),
        (["Java java", "Java,"], 0.5, [("Java,", -0.25), ("java", 0.25)]),
    ],
)
def test_fit_word_weights_handles_articles_with_no_shared_words(
    spark, texts, intercept, weights
):
    result = fit_word_weights(
        table(spark, [("title", text) for text in texts], "articles"), "Java"
    )
    assert (
        result.model.intercept,
        collect_sorted_rows(result.weights, "word", "weight"),
    ) == (intercept, weights)
