import base64
import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from numpy.testing import assert_allclose

from tallyloom.llm import quality
from tests.llm import plain
from tests.llm.samples import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_docs_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, collect_sorted_rows, table

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)

small_vocabulary_texts = st.lists(
    st.sampled_from(["a ", "a ", "b ", "é#", "\n", "\r", " "]), max_size=60
).map("".join)


def random_base64(n_bytes):
    return base64.b64encode(random.Random(0).randbytes(n_bytes)).decode()


@settings(max_examples=300, deadline=None)
@given(st.lists(small_vocabulary_texts | st.text(), min_size=1, max_size=5))
def test_counts_match_python_reference(texts):
    metrics = quality._compute_metrics(pa.array(texts), quality.QualityRules())
    assert list(zip(*metrics[: len(COUNT_COLUMNS)])) == list(
        map(plain.quality_counts, texts)
    )


def test_computes_metrics_for_edge_case_long_and_duplicate_rows(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(0, 300_000)]),
        (None, "no id"),
        (99, "twice"),
        (99, "twice"),
    ]
    result_df = quality.evaluate_quality(
        with_conflicting_columns(
            table(spark, rows, DOCS_SCHEMA), "kept", "n_words", "other"
        )
    )
    assert (
        "Exchange" not in get_physical_plan(result_df)
        and get_physical_plan(result_df).count("ArrowEvalPython") == 1
    )
    result_rows = result_df.collect()
    assert len(result_rows) == len(rows)
    for row in result_rows:
        assert tuple(row[name] for name in COUNT_COLUMNS) == plain.quality_counts(
            row.text
        )
        assert (row.kept, row.ratio is None, row.other) == (
            row.n_words > 1_000,
            not row.text,
            "clash",
        )
    assert quality.evaluate_quality(make_docs_df(spark, [])).collect() == []


def test_base_thresholds_are_inclusive(spark):
    repetitive_text = "a b c d e " + " ".join(f"w{i}" for i in range(40)) + " a b c d e"
    texts = [
        generate_text(1, 9),
        generate_text(1, 10),
        repetitive_text,
        repetitive_text.replace("w0 ", ""),
    ]
    assert collect_sorted_rows(
        quality.evaluate_quality(make_docs_df(spark, texts)), "doc_id", "base_failed"
    ) == list(enumerate([True, False, False, True]))


def test_compression_bounds_reject_low_quality_text_and_keep_prose_of_any_length(spark):
    # Synthetic low-quality texts that would pass the word-count rules alone.
    expected = {
        " ".join(
            f"a-very-long-cookie-banner-that-never-changes-{i}" for i in range(300)
        ): "repetitive",
        f"{generate_text(0, 10)} {random_base64(6_000)}": "incompressible",
        f"{generate_text(0, 1_500)} {random_base64(5_000)}": "odd_chunks",
        f"{generate_text(0, 2_000)} {'=' * 8_000}": "odd_chunks",
        **{
            generate_text(size, size, lang): None
            for size in (10, 40, 300, 20_000)
            for lang in ("en", "fr", "ru")
        },
    }
    result_df = quality.evaluate_quality(make_docs_df(spark, expected))
    assert collect_sorted_rows(result_df, "doc_id", "reason", "kept") == [
        (doc_id, reason, not reason) for doc_id, reason in enumerate(expected.values())
    ]


def test_fitted_bounds_keep_similar_text_and_reject_outliers_missed_by_defaults(spark):
    train_df = make_docs_df(
        spark, [generate_text(seed, 300 + 3 * seed) for seed in range(400)]
    )
    rules = quality.fit_quality_rules(train_df)
    duplicates_df = make_docs_df(
        spark, [generate_text(0, 300)] * 400 + [None, "too short"]
    )
    assert_allclose(
        quality.fit_quality_rules(train_df.union(duplicates_df)).bands, rules.bands
    )
    lengths = 2 ** np.arange(25)
    assert_allclose(
        quality.fit_quality_rules(duplicates_df).band(lengths),
        quality.QualityRules().band(lengths),
    )
    assert lengths[
        rules.band(lengths)[0] > quality.QualityRules().band(lengths)[0]
    ].tolist() == [2_048, 4_096, 8_192]
    held_out_df = make_docs_df(
        spark, [generate_text(-1, 700), generate_text(-2, 400).replace(" ", "%%%% ")]
    )
    assert collect_sorted_rows(
        quality.evaluate_quality(held_out_df), "doc_id", "kept"
    ) == [(0, True), (1, True)]
    result_df = quality.evaluate_quality(held_out_df, rules)
    assert collect_sorted_rows(result_df, "doc_id", "kept") == [(0, True), (1, False)]
