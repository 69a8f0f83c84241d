import pytest
import sentencepiece
from pyspark.sql.functions import expr, lit, sha2, unhex
from tokenizers import Tokenizer

from tallyloom.llm.queries import tokenizer_path
from tallyloom.llm.token_counts import TokenizerFile, count_tokens
from tests.llm.samples import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_docs_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows, table


def make_reference_token_counter(path):
    if path.endswith(".model"):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        return lambda text: len(model.encode(text))
    tokenizer = Tokenizer.from_file(path)
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_counts_match_reference_tokenizer_for_edge_case_long_and_duplicate_rows(
    spark, tmp_path, name
):
    rows = [
        (None, "no id"),
        *enumerate([*EDGE_CASE_TEXTS, generate_text(0, 180_000)]),
        (99, "again"),
        (99, "again"),
        (99, "other"),
    ]
    docs_df = with_conflicting_columns(
        table(spark, rows, DOCS_SCHEMA), "n_tokens", "content", "content_digest", "salt"
    )
    reference_counter = make_reference_token_counter(tokenizer_path(name))
    expected = [
        (doc_id, len((text or "").encode()), reference_counter(text or ""))
        for doc_id, text in rows
    ]
    assert (
        collect_sorted_rows(count_tokens(docs_df, tokenizer_path(name), str(tmp_path)))
        == expected
    )


def test_cache_appends_only_distinct_misses_per_tokenizer(spark, tmp_path):
    def run_and_count_cache_entries(name, *texts):
        count_tokens(make_docs_df(spark, texts), tokenizer_path(name), str(tmp_path))
        return spark.read.parquet(str(tmp_path)).count()

    assert (
        run_and_count_cache_entries(
            "byte_bpe_50k.json", *["a b"] * 50, "a  b", None, ""
        )
        == 3
    )
    assert run_and_count_cache_entries("byte_bpe_50k.json", "a b", "new", "new") == 4
    assert run_and_count_cache_entries("byte_bpe_50k.json", "a b") == 4
    # This tokenizer collapses whitespace, so both texts share a cache entry.
    assert run_and_count_cache_entries("word_bpe_49k.json", "a b", "a \n b") == 5


def test_warm_cache_avoids_shuffling_cached_texts(spark, tmp_path):
    def measure_shuffle_bytes(texts):
        status_store = spark.sparkContext._jsc.sc().statusStore()
        listener_bus = spark.sparkContext._jsc.sc().listenerBus()
        listener_bus.waitUntilEmpty()
        bytes_before = status_store.executorList(True).head().totalShuffleWrite()
        count_tokens(
            make_docs_df(spark, texts),
            tokenizer_path("byte_bpe_50k.json"),
            str(tmp_path),
        )
        listener_bus.waitUntilEmpty()
        return status_store.executorList(True).head().totalShuffleWrite() - bytes_before

    texts = [generate_text(seed, 2_000) for seed in range(100)]
    assert measure_shuffle_bytes(texts) > 10 * measure_shuffle_bytes(
        [*texts, "one new text"]
    )


def test_cache_hit_returns_cached_count(spark, tmp_path):
    path = tokenizer_path("byte_bpe_50k.json")
    # Seed the cache with a sentinel count that no tokenizer would produce for this text.
    cache_entry_df = spark.range(1).select(
        unhex(sha2(lit("a"), 256)).alias("content_digest"), expr("77L n_tokens")
    )
    cache_entry_df.union(cache_entry_df).write.parquet(
        f"{tmp_path}/tokenizer_digest={TokenizerFile.read(path).version_digest()}"
    )
    assert collect_sorted_rows(
        count_tokens(make_docs_df(spark, ["a", "b"]), path, str(tmp_path))
    ) == [(0, 1, 77), (1, 1, 1)]


def test_empty_input_returns_no_counts(spark, tmp_path):
    assert (
        count_tokens(
            make_docs_df(spark, []), tokenizer_path("byte_bpe_50k.json"), str(tmp_path)
        ).collect()
        == []
    )
