"""DataFrame expressions and joins shared by the text operators. None of them run Python on executors."""

import json
import string
from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_remove,
    broadcast,
    coalesce,
    col,
    explode,
    from_json,
    get,
    greatest,
    lit,
    make_valid_utf8,
    sequence,
    sha2,
    size,
    split,
    struct,
    translate,
    unhex,
    when,
    xxhash64,
)

from tallyloom.parallel.workspace import checkpoint_with_count

MAX_BROADCAST_KEYS = 500_000


def sanitize_text(text: Column) -> Column:
    """Normalize input text for all operators: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(text.cast("string"), lit("")))


def split_words(text: Column, separators: str, lower_ascii: bool = False) -> Column:
    """Split text into non-empty words on spaces and ``separators``, optionally lowercasing ASCII letters.

    Translating separators to spaces and then splitting is about ten times as fast as matching a negated character
    class.
    """
    upper = string.ascii_uppercase if lower_ascii else ""
    normalized = translate(
        text, upper + separators, upper.lower() + " " * len(separators)
    )
    return array_remove(split(normalized, " "), "")


def row_key() -> Column:
    """Build a document join key that distinguishes different texts with a duplicate or null ``doc_id``."""
    return struct(col("doc_id"), xxhash64("text").alias("text_hash"))


def sha256(value: Column) -> Column:
    """Return the SHA-256 digest as 32 bytes."""
    return unhex(sha2(value, 256))


def nested_literal(value: Any, schema: str) -> Column:
    """Build a single literal column from nested lists and dictionaries."""
    return from_json(lit(json.dumps(value)), schema)


def materialize_keys(keys: DataFrame) -> DataFrame:
    """Checkpoint a table of short fixed-width keys and add a broadcast hint if it is small enough."""
    keys, n_rows = checkpoint_with_count(keys)
    return broadcast(keys) if n_rows <= MAX_BROADCAST_KEYS else keys


def shingle_hash(words: Column, start: Column, width: Column, max_width: int) -> Column:
    """Compute a 64-bit hash of ``width`` words from position ``start`` without copying them."""
    return xxhash64(
        *(
            when(width > offset, get(words, start + offset))
            for offset in range(max_width)
        )
    )


def explode_shingles(df: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Explode ``words`` into one row per shingle of each given width, adding its ``position`` and ``shingle`` hash.

    A width of 0 produces one row per input row, at position 0.
    """
    n_words = size("words")
    last_start = when(col("width") > 0, n_words - col("width"))
    return (
        df.withColumn("width", explode(lit(list(widths))))
        .withColumn("position", explode(sequence(lit(0), greatest(last_start, lit(0)))))
        .filter(col("position") + col("width") <= n_words)
        .withColumn(
            "shingle",
            shingle_hash(col("words"), col("position"), col("width"), max(1, *widths)),
        )
    )
