"""Whole-word matching.

Text is tokenized on the space character only, and tokens are compared exactly. Unlike regex word boundaries, this
keeps names such as ``C++`` and ``C#`` intact. The trade-off is that ``Java,`` does not match ``Java``.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    array_intersect,
    array_remove,
    lit,
    split,
)


def split_tokens(text: Column) -> Column:
    """Split text on spaces, keeping empty tokens."""
    return split(text, " ")


def words(text: Column) -> Column:
    """Return the non-empty tokens in the text."""
    return array_remove(split_tokens(text), "")


def mentions(text: Column, term: str) -> Column:
    """Check whether the text contains ``term`` as a token. The substring prefilter avoids tokenizing most rows."""
    return text.contains(term) & array_contains(split_tokens(text), term)


def find_matching_terms(text: Column, terms: Sequence[str]) -> Column:
    """Return the distinct ``terms`` that appear as tokens in the text."""
    return array_intersect(split_tokens(text), lit(list(terms)).cast("array<string>"))
