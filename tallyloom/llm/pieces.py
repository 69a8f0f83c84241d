"""Split texts at guaranteed token boundaries, so that repeated pieces are tokenized only once."""

from collections.abc import Callable
from string import ascii_letters
from typing import Any, NamedTuple, Self

import numpy as np
import pyarrow as pa

from tallyloom.llm.batches import (
    WHITE_SPACE,
    byte_lookup_table,
    to_byte_buffers,
    from_byte_buffers,
)

MEMO_ENTRIES = 500_000
MEMO_KEY_LENGTH = 40
STOPS = b".,;:!?"

# Tokenizer steps under which no token spans a word and the whitespace or punctuation that follows it.
COLLAPSE_SPACE = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "NFD"},
    {"type": "Lowercase"},
    COLLAPSE_SPACE,
)
WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}


def get_stage_steps(spec: dict, stage: str) -> list[dict]:
    """Return the steps of a tokenizer spec's ``normalizer`` or ``pre_tokenizer`` stage."""
    stage_spec = spec.get(stage)
    return (
        stage_spec.get("normalizers", stage_spec.get("pretokenizers", [stage_spec]))
        if stage_spec
        else []
    )


def is_plain_token(token: dict) -> bool:
    """Return whether an added token is matched literally against the raw text."""
    return not any(
        token[option] for option in ("single_word", "lstrip", "rstrip", "normalized")
    )


def supports_piecewise_encoding(spec: dict) -> bool:
    """Return whether a tokenizer is known to produce the same ids for a text's pieces as for the whole text."""
    pre_tokenizers = get_stage_steps(spec, "pre_tokenizer")
    byte_levels = [
        step
        for step in pre_tokenizers
        if step["type"] == "ByteLevel" and not step["add_prefix_space"]
    ]
    return (
        all(step in LOCAL_NORMALIZERS for step in get_stage_steps(spec, "normalizer"))
        and all(map(is_plain_token, spec["added_tokens"]))
        and all(
            set(token["content"].encode()).isdisjoint(WHITE_SPACE + STOPS)
            for token in spec["added_tokens"]
        )
        and len(byte_levels) == 1
        and pre_tokenizers
        == (
            byte_levels
            if byte_levels[0].get("use_regex", True)
            else [WORD_SPLIT, *byte_levels]
        )
    )


class Pieces(NamedTuple):
    """The flattened, dictionary-encoded pieces of a batch of texts.

    A piece is a word with its leading whitespace, or the punctuation that follows a word.
    """

    distinct: np.ndarray
    codes: pa.Array  # each piece's index into ``distinct``
    offsets: (
        np.ndarray
    )  # each text's start offset into ``codes``, followed by the total piece count

    @classmethod
    def of(cls, texts: pa.Array, split: bool) -> Self:
        """Build a batch from non-null texts. If ``split`` is false, each text is a single piece."""
        data, text_offsets = to_byte_buffers(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        if split:
            positions = np.flatnonzero(byte_lookup_table(WHITE_SPACE)[data])
            prev1, prev2, prev3 = (
                data.take(positions - lag, mode="clip") for lag in (1, 2, 3)
            )
            # All non-ASCII whitespace starts with the byte C2, E1, E2 or E3. Skipping a split is always safe.
            is_boundary[
                positions[
                    (prev1 > 0x20) & (prev2 != 0xC2) & ((prev3 < 0xE1) | (prev3 > 0xE3))
                ]
            ] = True
            positions = np.flatnonzero(byte_lookup_table(STOPS)[data])
            is_boundary[
                positions[
                    byte_lookup_table(ascii_letters.encode())[
                        data.take(positions - 1, mode="clip")
                    ]
                ]
            ] = True
        boundaries = np.flatnonzero(is_boundary)
        encoded = from_byte_buffers(data, boundaries).dictionary_encode()
        distinct = encoded.dictionary.cast(pa.string()).to_numpy(zero_copy_only=False)
        return cls(distinct, encoded.indices, np.searchsorted(boundaries, text_offsets))


class BoundedCache(dict):
    """Memoize a function for short string keys. The cache is cleared when full to bound memory use."""

    def __init__(self, compute: Callable[[str], Any]):
        self.compute = compute

    def __missing__(self, key: str) -> Any:
        value = self.compute(key)
        if len(key) <= MEMO_KEY_LENGTH:
            if len(self) >= MEMO_ENTRIES:
                self.clear()
            self[key] = value
        return value
