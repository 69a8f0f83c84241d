"""All texts, pages and conversations in these tests are synthetic."""

import uuid

import pytest
from pyspark.errors import AnalysisException

from tallyloom.llm import warc
from tallyloom.llm.__main__ import main
from tallyloom.llm.archive import read_archive
from tallyloom.llm.queries import COUNTING_TOKENIZER, tokenizer_path
from tests.llm.samples import generate_text
from tests.support import collect_sorted_rows, table

TEXTS = [
    generate_text(0, 40),
    generate_text(0, 40),
    generate_text(1, 40, "ru"),
    "Released under the MIT License.",
]


@pytest.fixture
def stored(spark, tmp_path):
    def write_parquet(rows, schema):
        table(spark, rows, schema).write.parquet(
            path := f"{tmp_path}/{uuid.uuid4().hex}"
        )
        return path

    return write_parquet


@pytest.fixture
def docs(stored):
    return stored(
        zip(range(4), TEXTS, ["en", "en", "ru", None]),
        "doc_id bigint, text string, lang string",
    )


@pytest.fixture
def run(spark, tmp_path):
    def run_command(command, source, *options):
        main([command, source, f"{tmp_path}/{command}", *options], spark)
        return f"{tmp_path}/{command}"

    return run_command


def column(spark, path, name):
    return [
        value
        for _, value in collect_sorted_rows(spark.read.parquet(path), "doc_id", name)
    ]


def test_commands_annotate_documents_without_overwriting_output(
    spark, run, docs, stored
):
    benchmark = stored([(1, TEXTS[2])], "item_id bigint, text string")
    target = stored([(2,)], "doc_id bigint")
    assert column(spark, run("quality", docs), "kept") == [True, True, True, False]
    assert column(spark, run("languages", docs), "lang_pred") == [
        "en",
        "en",
        "ru",
        "en",
    ]
    assert column(spark, run("near-duplicates", docs, "--count-links"), "n_links") == [
        1,
        1,
        0,
        0,
    ]
    assert column(
        spark, run("contamination", docs, "--benchmark", benchmark), "n_hit"
    ) == [0, 0, 40, 0]
    assert column(
        spark, run("cross-entropy", docs, "--target", target), "in_target"
    ) == [False, False, True, False]
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        run("quality", docs)


def test_encoded_texts_round_trip_and_match_token_counts(spark, run, docs, tmp_path):
    tokenizer_args = ("--tokenizer", tokenizer_path(COUNTING_TOKENIZER))
    encoded_path = run("encode", docs, *tokenizer_args)
    assert (
        column(spark, run("decode", encoded_path, *tokenizer_args), "decoded") == TEXTS
    )
    counts_path = run(
        "count-tokens", docs, *tokenizer_args, "--cache", f"{tmp_path}/cache"
    )
    assert column(spark, counts_path, "n_tokens") == list(
        map(len, column(spark, encoded_path, "token_ids"))
    )


def test_pages_round_trip_through_archive_and_warc_files(spark, run, stored):
    pages = stored(
        [(1, "https://example.org/", "<p>é</p>")],
        "page_id bigint, url string, html string",
    )
    warc_dir = run(
        "restore-warc", run("archive-pages", pages, "--date", "2025-01-31T12:00:00Z")
    )
    records = read_archive(spark, run("archive-warc", warc_dir))
    actual = records.select(warc.field(records["head"], "WARC-Date"), "payload")
    assert collect_sorted_rows(actual) == [
        ("2025-01-31T12:00:00Z", "<p>é</p>".encode())
    ]


def test_loss_mask_covers_selected_role(spark, run, stored):
    records = stored(
        [(1, "Q", "A")], "conv_id bigint, prompt string, completion string"
    )
    (row,) = spark.read.parquet(
        run("format-chats", records, "--loss-role", "user")
    ).collect()
    assert [row.formatted[start:end] for start, end in row.loss_spans] == ["Q"]


def test_shards_tries_and_whitened_vectors_are_written(spark, run, docs, stored):
    assert column(spark, f"{run('shard', docs, '--shards', '2')}/shards", "shard") == [
        0,
        0,
        1,
        1,
    ]
    turns = stored(
        [(1, 0, "user", "Hi"), (2, 0, "user", "Hi")],
        "conv_id bigint, turn int, role string, text string",
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{run('prefix-trie', turns)}/endings")
    ) == [(1, 1, [1, 2])]
    vectors = stored(
        [(1, [0.0, 3.0]), (2, [4.0, 3.0])], "doc_id bigint, embedding array<float>"
    )
    assert column(spark, run("whiten", vectors, "--components", "2"), "whitened") == [
        [-1],
        [1],
    ]
