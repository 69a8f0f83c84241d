import json
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyloom.llm import bpe, pieces
from tallyloom.llm.queries import tokenizer_path
from tests.llm.samples import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_docs_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, collect_sorted_rows, table

FRAGMENTS = [
    *" \n\t  .,!'aAsté1Σ́日",
    "  ",
    "'ll",
    "the",
    "<|endoftext|>",
    "<|",
    "\u0085",
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def path(request):
    return tokenizer_path(request.param)


@pytest.fixture(scope="module")
def codecs(path):
    spec = json.loads(Path(path).read_text())
    return bpe.Encoder(spec), bpe.Decoder(spec), Tokenizer.from_file(path)


@settings(max_examples=400, deadline=None)
@given(
    texts=st.lists(
        st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_encode_and_decode_match_reference_tokenizer(codecs, texts):
    encoder, decoder, reference = codecs
    ids = encoder.encode(pa.array(texts))
    assert ids.to_pylist() == [
        reference.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert decoder.decode(ids).to_pylist() == reference.decode_batch(
        ids.to_pylist(), skip_special_tokens=False
    )


def test_all_latin_letter_pairs_match_reference_tokenizer(codecs):
    encoder, _, reference = codecs
    texts = [
        "".join(f" {first}{second}" for second in bpe.LATIN_LETTERS)
        for first in bpe.LATIN_LETTERS
    ]
    assert encoder.encode(pa.array(texts)).to_pylist() == [
        encoding.ids for encoding in reference.encode_batch_fast(texts)
    ]


def test_merges_apply_lowest_rank_first_and_leftmost_on_ties():
    vocab = {
        token: token_id
        for token_id, token in enumerate(["a", "b", "c", "bc", "ab", "aa", "aaaa"])
    }
    merges = bpe.MergeTable({"vocab": vocab, "merges": ["b c", "a b", "a a", "aa aa"]})
    for word, tokens in {
        "abc": ["a", "bc"],
        "aaa": ["aa", "a"],
        "aaaaab": ["aaaa", "ab"],
        "a?b": ["ab"],
    }.items():
        assert memoryview(merges.apply(word)).cast("i").tolist() == [
            vocab[token] for token in tokens
        ]


def test_cache_is_cleared_when_full(monkeypatch):
    monkeypatch.setattr(pieces, "MEMO_ENTRIES", 3)
    cache = pieces.BoundedCache(len)
    assert [cache["x" * size] for size in range(60)] == list(range(60))
    assert len(cache) <= 3 and max(map(len, cache)) <= pieces.MEMO_KEY_LENGTH


def test_edge_case_long_and_duplicate_rows_round_trip(spark, path):
    reference = Tokenizer.from_file(path)
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(0, 200_000)]),
        (None, "no id"),
        (99, "twice"),
        (99, "twice"),
    ]
    docs = with_conflicting_columns(
        table(spark, rows, DOCS_SCHEMA), "token_ids", "decoded", "other"
    )
    actual = bpe.round_trip(docs, path)
    assert actual.columns == docs.columns and "Exchange" not in get_physical_plan(
        actual
    )
    assert collect_sorted_rows(
        actual, "doc_id", "text", "other"
    ) == collect_sorted_rows(docs, "doc_id", "text", "other")
    for row in actual.collect():
        assert (
            row.token_ids
            == reference.encode(row.text or "", add_special_tokens=False).ids
        )
        assert row.decoded == reference.decode(row.token_ids, skip_special_tokens=False)
    assert collect_sorted_rows(
        bpe.decode(bpe.encode(docs, path), path)
    ) == collect_sorted_rows(actual)
    assert bpe.round_trip(make_docs_df(spark, []), path).collect() == []


def test_decode_skips_out_of_vocabulary_ids(spark, path):
    rows = [(0, None), (1, []), (2, [None, 320, -1, 127, 99_999]), (3, [1_000, 158])]
    actual = collect_sorted_rows(
        bpe.decode(table(spark, rows, "doc_id int, token_ids array<int>"), path),
        "doc_id",
        "decoded",
    )
    assert [text for _, text in actual] == Tokenizer.from_file(path).decode_batch(
        [[], [], [320, 127], [1_000, 158]]
    )


def test_encodes_whole_texts_when_piecewise_encoding_is_unsupported(tmp_path):
    spec = json.loads(Path(tokenizer_path("byte_bpe_50k.json")).read_text())
    spec["pre_tokenizer"] |= {"use_regex": False, "add_prefix_space": True}
    assert not pieces.supports_piecewise_encoding(spec)
    texts = ["One.\nTwo  three", ""]
    reference = Tokenizer.from_str(json.dumps(spec))
    assert bpe.Encoder(spec).encode(pa.array(texts)).to_pylist() == [
        reference.encode(text).ids for text in texts
    ]


def test_unsupported_tokenizer_option_raises(spark, tmp_path):
    spec = json.loads(Path(tokenizer_path("byte_bpe_50k.json")).read_text())
    spec["model"]["dropout"] = 0.1
    (tmp_path / "random.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="dropout"):
        bpe.encode(make_docs_df(spark, []), str(tmp_path / "random.json"))
