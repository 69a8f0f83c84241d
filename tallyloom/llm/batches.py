"""Helpers for processing a task's texts as Arrow and NumPy arrays in size-bounded slices."""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tallyloom.llm.frames import sanitize_text

SLICE_BYTES = 1 << 20
WHITE_SPACE = b" \t\n\v\f\r"

SliceFunction = Callable[[pa.Array], Sequence]


def map_text_batches(
    text: Column, schema: str, make_slice_fn: Callable[[], SliceFunction]
) -> Column:
    """Compute a struct from each full text with an Arrow UDF. Nulls count as empty; no other column leaves the JVM.

    ``make_slice_fn`` runs once per task and returns a function that maps a slice of texts to one array per field.
    """
    struct_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(struct_type))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        slice_fn = make_slice_fn()
        for batch in batches:
            for texts in slice_by_bytes(batch, pc.binary_length(batch).to_numpy()):
                columns = [
                    pa.array(values, field.type)
                    for values, field in zip(slice_fn(texts), fields, strict=True)
                ]
                yield pa.StructArray.from_arrays(columns, fields=fields)

    return arrow_udf(process_batches, struct_type)(sanitize_text(text))


def with_struct_fields(df: DataFrame, struct: Column, schema: str) -> DataFrame:
    """Add each struct field as a top-level column, replacing any existing column with the same name."""
    return df.withColumns(
        {name: struct[name] for name in StructType.fromDDL(schema).names}
    )


def slice_by_bytes(values: pa.Array, sizes: np.ndarray) -> Iterator[pa.Array]:
    """Yield consecutive slices of at most ``SLICE_BYTES``. An oversized value gets its own slice."""
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    start = 0
    while start < len(values):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + SLICE_BYTES, "right")) - 1,
        )
        yield values[start:stop]
        start = stop
    # Workers are reused across tasks, and Arrow's pool would otherwise retain the memory freed by these slices.
    pa.default_memory_pool().release_unused()


def to_byte_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and their start offsets, with the total size as the last offset."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from data and offset buffers. Inverse of ``to_byte_buffers``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def byte_lookup_table(members: bytes) -> np.ndarray:
    """Return a 256-entry boolean lookup table that is true for the byte values in ``members``."""
    return np.isin(np.arange(256), list(members))


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Deduplicate with a plain sort. Equivalent to ``np.unique``, but several times faster for integers."""
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return values[is_first]


def chain_hash(prefix_hash: np.ndarray, word_hash: np.ndarray) -> np.ndarray:
    """Extend each 64-bit prefix hash with the hash of the next word."""
    return (prefix_hash ^ (prefix_hash >> np.uint64(29))) * np.uint64(
        0x9E3779B97F4A7C15
    ) + word_hash


class WordBatch(NamedTuple):
    """The flattened, dictionary-encoded words of a batch of texts. Words are delimited by ASCII whitespace."""

    codes: np.ndarray  # index of each word in ``distinct``
    owners: np.ndarray  # index of the text that contains each word
    lengths: np.ndarray  # word count of each text
    distinct: pa.Array

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Split texts into words. The input must not contain nulls."""
        word_lists = pc.ascii_split_whitespace(texts)
        encoded = word_lists.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        is_word = codes != encoded.dictionary.index("").as_py()
        text_indices = np.repeat(
            np.arange(len(texts), dtype=np.int32), word_lists.value_lengths().to_numpy()
        )[is_word]
        return cls(
            codes[is_word],
            text_indices,
            np.bincount(text_indices, minlength=len(texts)),
            encoded.dictionary,
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, deterministic across tasks."""
        word_bytes = self.distinct.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )[self.codes]

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word (inclusive) to the end of its text."""
        return np.cumsum(self.lengths)[self.owners] - np.arange(len(self.codes))
