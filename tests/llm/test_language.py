import numpy as np
import pytest
from numpy.testing import assert_allclose, assert_array_equal

from tallyloom.llm import language
from tests.llm.samples import (
    DOCS_SCHEMA,
    SYLLABLES,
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

LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def training(spark):
    rows = [
        (generate_text(seed, 20 + seed, lang), lang)
        for lang in SYLLABLES
        for seed in range(60)
    ]
    noise_rows = [
        (None, "xx"),
        ("123 ...", "xx"),
        (generate_text(0, 50), None),
        *[rows[0]] * 200,
    ]
    return with_conflicting_columns(
        table(spark, rows + noise_rows, LABELLED_SCHEMA), "draw", "rank", "cut"
    )


@pytest.fixture(scope="module")
def model(training):
    return language.fit_language_model(training, rows_per_language=40, n_landmarks=48)


def test_predicts_language_of_unseen_texts(spark, model):
    langs = list(SYLLABLES) * 25
    texts = [
        generate_text(1_000 + seed, 8 + seed, lang) for seed, lang in enumerate(langs)
    ]
    predictions = to_sorted_pandas(
        model.transform(make_docs_df(spark, texts)), "doc_id"
    )
    assert model.languages == sorted(SYLLABLES)
    assert predictions.lang_pred.tolist() == langs
    assert predictions.score.between(0.3, 1).all()


def test_fit_is_independent_of_partitioning(training, model):
    refitted = language.fit_language_model(
        training.repartition(7), rows_per_language=40, n_landmarks=48
    )
    assert_array_equal(refitted.grams, model.grams)
    assert_allclose(refitted.weights, model.weights, atol=1e-6)


def test_matches_exact_kernel_ridge_regression_when_all_texts_are_landmarks(spark):
    rows = [
        (generate_text(seed, 12, lang), lang)
        for lang in ("de", "en", "fr")
        for seed in range(5)
    ]
    queries = [
        generate_text(50, 6, "en") + " " + generate_text(51, size, "fr")
        for size in (1, 6, 20)
    ]

    def kernel(a, b):
        ngrams = [
            {
                f" {text} "[start : start + n]
                for n in (1, 2, 3)
                for start in range(len(text) + 2)
            }
            for text in (a, b)
        ]
        return len(ngrams[0] & ngrams[1]) / np.sqrt(len(ngrams[0]) * len(ngrams[1]))

    gram_matrix = np.array([[kernel(a, b) for a, _ in rows] for b, _ in rows])
    dual_coefs = np.linalg.solve(
        gram_matrix + 0.5 * np.eye(15), np.eye(3).repeat(5, axis=0)
    )
    expected = (
        np.array([[kernel(query, text) for text, _ in rows] for query in queries])
        @ dual_coefs
    )
    fitted = language.fit_language_model(
        table(spark, rows, LABELLED_SCHEMA), n_landmarks=15, max_length=3, ridge=0.5
    )
    predictions = to_sorted_pandas(
        fitted.transform(make_docs_df(spark, queries)), "doc_id"
    )
    assert_array_equal(
        predictions.lang_pred, np.array(["de", "en", "fr"])[expected.argmax(axis=1)]
    )
    assert_allclose(predictions.score, expected.max(axis=1), atol=1e-5)


def test_spectrum_is_independent_of_window_size(monkeypatch):
    expected = language.spectrum(generate_text(0, 300), 4)
    monkeypatch.setattr(language, "WINDOW_CHARS", 7)
    assert_array_equal(language.spectrum(generate_text(0, 300), 4), expected)


def test_edge_case_rows(spark, model):
    digit_prefixed_text = "1 " * 600_000 + generate_text(0, 80, "ru")
    rows = [
        (None, generate_text(7, 30)),
        (0, None),
        (1, ""),
        (2, "12 + 3 😀"),
        (3, digit_prefixed_text),
        *[(4, generate_text(7, 30, "de"))] * 2,
    ]
    predictions = model.transform(
        with_conflicting_columns(table(spark, rows, DOCS_SCHEMA), "score", "lang")
    )
    assert "Exchange" not in get_physical_plan(predictions)
    assert [
        lang for _, lang in collect_sorted_rows(predictions, "doc_id", "lang_pred")
    ] == ["en", "und", "und", "und", "ru", "de", "de"]
    assert (
        collect_sorted_rows(predictions.where("lang_pred = 'und'"), "score", "lang")
        == [(0, "clash")] * 3
    )
    assert model.transform(make_docs_df(spark, [])).collect() == []


def test_unknown_script_predicts_known_language_with_low_score(spark, model):
    (row,) = model.transform(
        make_docs_df(spark, ["これは日本語のテキストです"])
    ).collect()
    assert row.lang_pred in SYLLABLES and row.score < 0.05


def test_empty_training_set_predicts_undetermined(spark):
    empty_model = language.fit_language_model(table(spark, [], LABELLED_SCHEMA))
    assert collect_sorted_rows(
        empty_model.transform(make_docs_df(spark, ["word"])), "lang_pred", "score"
    ) == [("und", 0)]
