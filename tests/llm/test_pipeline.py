from functools import partial

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tallyloom.llm import frames
from tallyloom.llm.queries import ENCODING_TOKENIZER, tokenizer_path
from tests.llm.samples import (
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows, setting, table

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
QUESTION = generate_text(500, 25)
CLEAN_DOCS = [
    (seed, generate_text(seed, 30 + 9 * seed, lang), lang)
    for seed, lang in enumerate(["en", "fr", "de"] * 12)
]
CLEAN_DOCS += [
    (40, generate_text(40, 100_000), "en"),
    (41, generate_text(41, 80, "fr"), None),
    (None, generate_text(42, 80), "en"),
]

# Synthetic documents, keyed by the stage expected to drop them.
BAD_DOCS_BY_STAGE = {
    "quality_rules": [
        (100, None, None),
        (101, "", "en"),
        (102, "buy now " * 200, "en"),
    ],
    "language_id": [
        (200, " ".join(str(7**power) for power in range(30)), "en"),
        (201, generate_text(0, 60, "ru"), None),
    ],
    "near_duplicates": [
        CLEAN_DOCS[3],
        (300, *CLEAN_DOCS[4][1:]),
        (301, replace_random_words(CLEAN_DOCS[30][1], 0, 3), "en"),
    ],
    "decontamination": [
        (
            400,
            f"{generate_text(400, 90)} {QUESTION.upper()} {generate_text(401, 20)}",
            "en",
        )
    ],
}


def documents(spark, rows):
    return table(
        spark, [(*row, None, len(row[1] or "")) for row in rows], DOCUMENTS_SCHEMA
    )


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("tables")
    documents(spark, sum(BAD_DOCS_BY_STAGE.values(), CLEAN_DOCS)).write.parquet(
        f"{path}/documents.parquet"
    )
    table(spark, [(1, QUESTION)], "item_id bigint, text string").write.parquet(
        f"{path}/benchmark.parquet"
    )
    return str(path)


@pytest.mark.parametrize("name", BAD_DOCS_BY_STAGE)
def test_stage_drops_only_expected_documents(spark, tables, name):
    conflicting_columns = ("kept", "score", "lang_pred", "component_id", "row")
    docs_df = with_conflicting_columns(
        documents(spark, BAD_DOCS_BY_STAGE[name] + CLEAN_DOCS), *conflicting_columns
    )
    filtered_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, tables)
    assert filtered_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(filtered_df) == collect_sorted_rows(
        with_conflicting_columns(documents(spark, CLEAN_DOCS), *conflicting_columns)
    )


def test_stages_drop_same_documents_without_broadcast_joins(spark, tables, monkeypatch):
    monkeypatch.setattr(frames, "MAX_BROADCAST_KEYS", 0)
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        for name in ("near_duplicates", "decontamination"):
            filtered_df = dict(corpus_pipeline.STAGES)[name](
                spark, documents(spark, BAD_DOCS_BY_STAGE[name] + CLEAN_DOCS), tables
            )
            assert collect_sorted_rows(filtered_df) == collect_sorted_rows(
                documents(spark, CLEAN_DOCS)
            )


def test_all_stages_handle_empty_input(spark, tables):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, documents(spark, []), tables).collect() == []


def test_pipeline_encodes_clean_documents_end_to_end(spark, tables):
    tokenizer = Tokenizer.from_file(tokenizer_path(ENCODING_TOKENIZER))
    expected = {
        doc_id: tokenizer.encode(text, add_special_tokens=False).ids
        for doc_id, text, _ in CLEAN_DOCS
    }
    actual = collect_sorted_rows(
        corpus_pipeline.run(spark, tables), "doc_id", "token_ids"
    )
    assert dict(actual) == expected and len(actual) == len(expected)


def test_failed_run_resumes_after_last_completed_stage(
    spark, tables, tmp_path, monkeypatch
):
    applied_conditions = []

    def run_pipeline(*conditions, input_dir=tables):
        def filter_docs(condition, spark, docs_df, sf_dir):
            applied_conditions.append(condition)
            return docs_df.filter(condition)

        stages = [
            (f"stage{i}", partial(filter_docs, condition))
            for i, condition in enumerate(conditions)
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        applied_conditions.clear()
        return collect_sorted_rows(
            corpus_pipeline.run_or_resume(spark, input_dir, f"{tmp_path}/stages"),
            "doc_id",
        )

    with pytest.raises(Exception, match="stopped"):
        run_pipeline("doc_id < 3", "assert_true(doc_id != 2, 'stopped') IS NULL")
    assert run_pipeline("doc_id < 3", "doc_id > 0") == [(1,), (2,)]
    assert applied_conditions == ["doc_id > 0"]

    documents(spark, CLEAN_DOCS[:2]).write.parquet(
        f"{tmp_path}/other/documents.parquet"
    )
    assert run_pipeline("doc_id < 3", "doc_id > 0", input_dir=f"{tmp_path}/other") == [
        (1,)
    ]
