"""Byte-pair encoding and decoding with the vocabulary and merges of a ``tokenizers`` JSON file.

This module implements merging and decoding. Only normalisation and pre-tokenization are delegated to the file's own
pipeline, because the Unicode tables they use are part of the tokenizer's definition.

Each operator is a single scan with no shuffle. A null text or id list is treated as empty, and texts are never
truncated. Rows are processed independently, so duplicates are preserved. Other columns pass through unless an output
column has the same name. Empty input produces no rows.
"""

import json
import re
from array import array
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col
from tokenizers import Tokenizer

from tallyloom.functions.arrays import build_list_array
from tallyloom.llm.batches import (
    SliceFunction,
    to_byte_buffers,
    map_text_batches,
    slice_by_bytes,
    with_struct_fields,
)
from tallyloom.llm.pieces import (
    BoundedCache,
    Pieces,
    supports_piecewise_encoding,
    is_plain_token,
)

ENCODED_SCHEMA = "token_ids array<int>"
ROUND_TRIP_SCHEMA = f"{ENCODED_SCHEMA}, decoded string"
UNSUPPORTED_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x250))))

# Sentinel for both ends of a word and for symbols removed by a merge. It never appears in a merge rule.
NO_SYMBOL = -1


def encode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Encode ``text`` into a ``token_ids`` column. Special tokens in the text are recognised, but none are added."""
    tokenizer_bc = _broadcast_tokenizer(docs, tokenizer_path)

    def make_slice_fn() -> SliceFunction:
        encoder = Encoder(json.loads(tokenizer_bc.value))
        return lambda texts: [encoder.encode(texts)]

    return with_struct_fields(
        docs,
        map_text_batches(col("text"), ENCODED_SCHEMA, make_slice_fn),
        ENCODED_SCHEMA,
    )


def decode(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column, keeping special tokens and skipping null or unknown ids."""
    tokenizer_bc = _broadcast_tokenizer(encoded, tokenizer_path)

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = Decoder(json.loads(tokenizer_bc.value))
        for batch in batches:
            yield from map(
                decoder.decode,
                slice_by_bytes(batch, 4 * batch.value_lengths().to_numpy()),
            )

    ids = coalesce(col("token_ids"), F.array().cast("array<int>"))
    return encoded.withColumn("decoded", arrow_udf(decode_batches, "string")(ids))


def round_trip(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Encode and then decode each text in a single Python UDF."""
    tokenizer_bc = _broadcast_tokenizer(docs, tokenizer_path)

    def make_slice_fn() -> SliceFunction:
        spec = json.loads(tokenizer_bc.value)
        encoder, decoder = Encoder(spec), Decoder(spec)
        return lambda texts: [ids := encoder.encode(texts), decoder.decode(ids)]

    return with_struct_fields(
        docs,
        map_text_batches(col("text"), ROUND_TRIP_SCHEMA, make_slice_fn),
        ROUND_TRIP_SCHEMA,
    )


class MergeTable:
    """The ranked BPE merge rules of a vocabulary."""

    def __init__(self, model: dict):
        self.ids = model["vocab"]
        self.word_end = model.get("end_of_word_suffix") or ""
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self.merged = [self.ids[left + right] for left, right in pairs]
        # Indexed as ranks[left][right]. The extra last entry handles lookups of NO_SYMBOL (index -1).
        self.ranks = [{} for _ in range(max(self.ids.values()) + 2)]
        for rank, (left, right) in enumerate(pairs):
            self.ranks[self.ids[left]][self.ids[right]] = rank

    def apply(self, word: str) -> bytes:
        """Encode a word as packed 32-bit token ids. Merges apply lowest rank first, with ties broken left to right.

        Symbols form a doubly linked list, and candidate merges are kept in a heap. A merge invalidates its neighbours'
        heap entries. These stale entries are skipped when popped, so a word of n symbols takes O(n log n).
        """
        ranks, merged_ids = self.ranks, self.merged
        char_ids = map(self.ids.get, [*word[:-1], word[-1:] + self.word_end])
        symbols = [
            NO_SYMBOL,
            *[symbol for symbol in char_ids if symbol is not None],
            NO_SYMBOL,
        ]
        size = len(symbols)
        prev_pos = list(range(-1, size - 1))
        next_pos = list(range(1, size + 1))
        heap = [
            (rank, pos)
            for pos in range(1, size - 2)
            if (rank := ranks[symbols[pos]].get(symbols[pos + 1])) is not None
        ]
        heapify(heap)
        while heap:
            rank, pos = heappop(heap)
            successor = next_pos[pos]
            if ranks[symbols[pos]].get(symbols[successor]) != rank:
                continue
            symbol = symbols[pos] = merged_ids[rank]
            symbols[successor] = NO_SYMBOL
            left, right = prev_pos[pos], next_pos[successor]
            next_pos[pos], prev_pos[right] = right, pos
            if (rank := ranks[symbols[left]].get(symbol)) is not None:
                heappush(heap, (rank, left))
            if (rank := ranks[symbol].get(symbols[right])) is not None:
                heappush(heap, (rank, pos))
        return array(
            "i", [symbol for symbol in symbols if symbol != NO_SYMBOL]
        ).tobytes()


class Encoder:
    """Encodes slices of texts, caching the token ids of pieces and words."""

    def __init__(self, spec: dict):
        pipeline = Tokenizer.from_str(
            json.dumps(
                {**spec, "added_tokens": [], "model": {"vocab": {}, "merges": []}}
            )
        )
        normalize = (
            pipeline.normalizer.normalize_str
            if pipeline.normalizer is not None
            else str
        )
        pre_tokenize = pipeline.pre_tokenizer.pre_tokenize_str
        added_tokens = {
            token["content"]: array("i", [token["id"]]).tobytes()
            for token in spec["added_tokens"]
        }
        added_token_pattern = "|".join(
            map(re.escape, sorted(added_tokens, key=len, reverse=True))
        )
        split_on_added_tokens = re.compile(
            f"({added_token_pattern})" if added_tokens else "(?!)"
        ).split
        word_cache = BoundedCache(MergeTable(spec["model"]).apply)
        self.cut = supports_piecewise_encoding(spec)

        def encode_fallback(piece: str) -> bytes:
            ids = []
            for part in split_on_added_tokens(piece):
                ids += (
                    [added_tokens[part]]
                    if part in added_tokens
                    else [word_cache[word] for word, _ in pre_tokenize(normalize(part))]
                )
            return b"".join(ids)

        # Fast path: most pieces are a space plus Latin letters, forming one word whose letters map independently.
        words_by_letter = {
            letter: pre_tokenize(normalize(letter)) for letter in LATIN_LETTERS
        }
        char_map = {
            ord(letter): words[0][0]
            for letter, words in words_by_letter.items()
            if len(words) == 1
        }
        use_fast_path = self.cut and not any(map(str.isalpha, added_tokens))
        is_one_word = re.compile(
            f" [{''.join(map(chr, char_map))}]+" if use_fast_path else "(?!)"
        ).fullmatch
        char_map[ord(" ")] = pre_tokenize(normalize(" a"))[0][0].removesuffix("a")
        fallback_cache = BoundedCache(encode_fallback)
        self.encode_piece = lambda piece: (
            word_cache[piece.translate(char_map)]
            if is_one_word(piece)
            else fallback_cache[piece]
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        pieces = Pieces.of(texts, self.cut)
        packed_ids = pa.array(
            list(map(self.encode_piece, pieces.distinct)), pa.large_binary()
        )
        data, offsets = to_byte_buffers(packed_ids.take(pieces.codes))
        return build_list_array(
            pa.array(data.view(np.int32)), np.diff(offsets[pieces.offsets]) // 4
        )


class Decoder:
    """Decodes ids by joining their tokens: as bytes for a byte-level decoder, or with spaces if no decoder is set."""

    def __init__(self, spec: dict):
        id_to_token = {
            token_id: token for token, token_id in spec["model"]["vocab"].items()
        }
        id_to_token |= {token["id"]: token["content"] for token in spec["added_tokens"]}
        self.byte_level = spec["decoder"] is not None
        alphabet = _byte_alphabet() if self.byte_level else {}
        token_bytes = [None] * (max(id_to_token) + 1)
        for token_id, token in id_to_token.items():
            token_bytes[token_id] = (
                bytes(map(alphabet.get, token))
                if alphabet.keys() >= set(token)
                else token.encode()
            )
        self.strings = pa.array(token_bytes, pa.binary())

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Return the decoded text for each list of token ids."""
        ids = id_lists.flatten().fill_null(NO_SYMBOL).to_numpy()
        tokens = self.strings.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self.strings)))
        )
        ends = np.cumsum(id_lists.value_lengths().to_numpy())
        ends -= np.searchsorted(pc.indices_nonzero(tokens.is_null()).to_numpy(), ends)
        joined = pc.binary_join(
            build_list_array(tokens.drop_null(), np.diff(ends, prepend=0)),
            b"" if self.byte_level else b" ",
        )
        if self.byte_level:
            return pa.array(
                [data.decode(errors="replace") for data in joined.to_pylist()],
                pa.string(),
            )
        return joined.cast(pa.string())


def _byte_alphabet() -> dict[str, int]:
    """Map byte-level vocabulary characters to bytes. Printable bytes represent themselves; the rest start at U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = sorted(set(range(0x100)) - set(printable))
    return {chr(byte): byte for byte in printable} | {
        chr(0x100 + i): byte for i, byte in enumerate(non_printable)
    }


def _broadcast_tokenizer(df: DataFrame, tokenizer_path: str) -> Broadcast:
    """Validate and broadcast the tokenizer so executors need no local file. Its size is independent of the data."""
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    spec = json.loads(tokenizer_json)
    checks = {
        "a model other than BPE": spec["model"].get("type", "BPE") != "BPE",
        **{option: spec["model"].get(option) for option in UNSUPPORTED_OPTIONS},
        "no pre-tokenizer": spec["pre_tokenizer"] is None,
        "a decoder other than ByteLevel": spec["decoder"]
        and spec["decoder"]["type"] != "ByteLevel",
        "added tokens with matching options": not all(
            map(is_plain_token, spec["added_tokens"])
        ),
    }
    if unsupported := [name for name, present in checks.items() if present]:
        raise ValueError(
            f"{tokenizer_path} is not supported, as it has {', '.join(unsupported)}"
        )
    return df.sparkSession.sparkContext.broadcast(tokenizer_json)
