"""Match paragraphs against license notice templates using only Spark SQL expressions.

There are two kinds of template. A statement is a grant phrase followed by a few filler words and one or more license
names. A wording is a sentence from a license text, whose ordered shingles must appear close together in the paragraph.
"""

import re
from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    coalesce,
    concat,
    concat_ws,
    greatest,
    lit,
    lower,
    regexp_extract_all,
    replace,
    size,
    transform,
    when,
)

from tallyloom.llm.frames import nested_literal, split_words
from tallyloom.llm.license_notices import SPELLING_REPLACEMENTS, LicenseFamily

SEPARATORS = (
    "".join(character for character in map(chr, range(128)) if not character.isalpha())
    + "©“”‘’«»–— "
)
SHINGLE_WORDS = 3

# Regex fragments for the parts of a statement. They expect each word to be followed by a single space.
NEGATION_PATTERN = "(?:not|never|no longer|t|formerly|previously) (?:(?:be|been|being|currently|yet) )?"
GRANT_PATTERN = (
    "(?:(?:(?:re)?licensed|released|(?:re)?distributed|available|provided|published|offered) (?:to you )?under"
    "|under the terms|to you under|governed by|covered by|subject to|license identifier"
    r"|licenses?(?: (?:of|for) \w+ \w+)?(?: is)?) "
)
FILLER_PATTERN = (
    "(?:the|a|an|terms|and|conditions|of|either|both|version|v|gnu|new|modified|revised|simplified|two|three|clause"
    "|open|source|permissive|standard|software|international|universal|style|or|later|only|licenses?) "
)


def tokenize_text(text: Column) -> Column:
    """Split text into lowercase words with normalized spelling, dropping numbers and punctuation."""
    text = lower(text)
    for variant, canonical in SPELLING_REPLACEMENTS.items():
        text = replace(text, lit(variant), lit(canonical))
    return split_words(text, SEPARATORS)


def tokenize_template(text: str) -> list[str]:
    """Tokenize a template string using the same rules as ``tokenize_text``."""
    text = text.lower()
    for variant, canonical in SPELLING_REPLACEMENTS.items():
        text = text.replace(variant, canonical)
    return re.findall(f"[^{re.escape(SEPARATORS)}]+", text)


def word_shingles(words: Column, width: int) -> Column:
    """Return all shingles of ``width`` consecutive words as space-separated strings."""
    starts = F.slice(words, 1, greatest(size(words) - (width - 1), lit(0)))
    return transform(
        starts,
        lambda _, i: concat_ws(" ", *(words[i + offset] for offset in range(width))),
    )


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Spark does not eliminate common subexpressions in lambdas."""
    return transform(array(value), lambda x: func(x))[0]


def find_declared_families(
    words: Column, families: Mapping[str, LicenseFamily]
) -> Column:
    """Return the license families a paragraph declares by name, in order of appearance, ignoring negated statements."""
    family_by_name = {
        " ".join(tokenize_template(name)) + " ": family
        for family, spec in families.items()
        for name in spec.names
    }
    name_pattern = (
        f"(?:{'|'.join(sorted(family_by_name, key=len, reverse=True)) or '(?!)'})"
    )
    name_list_pattern = f"(?:{FILLER_PATTERN}){{0,8}}?{name_pattern}(?:{name_pattern}|{FILLER_PATTERN}){{0,24}}"
    patterns = (
        f"(?:{NEGATION_PATTERN})?{GRANT_PATTERN}{name_list_pattern}",
        f"(?:{NEGATION_PATTERN})?under {name_list_pattern}(?<=license )",
        f"(?:{NEGATION_PATTERN})?{name_pattern}(?:{FILLER_PATTERN}){{0,2}}licensed (?!under )",
        # Title: the name is the whole paragraph, or is followed by a version or a copyright line.
        f"^{name_list_pattern}(?:$|(?<=version )|(?=copyright ))",
    )
    statements = regexp_extract_all(
        _join_words(words), lit(rf"(?<![^ ])(?:{'|'.join(patterns)})"), 0
    )
    non_negated = array_join(
        F.filter(
            statements, lambda statement: ~statement.rlike(f"^{NEGATION_PATTERN}")
        ),
        "",
    )
    matches = regexp_extract_all(non_negated, lit(f"(?<![^ ]){name_pattern}"), 0)
    return array_distinct(
        transform(
            matches,
            lambda name: nested_literal(family_by_name, "map<string, string>")[name],
        )
    )


def wording_similarity(
    words: Column, family: Column, families: Mapping[str, LicenseFamily]
) -> Column:
    """Return the maximum shingle containment over a family's wordings.

    Containment is the fraction of a wording's shingles found within a sliding window of twice its length.
    """
    shingles_by_family = {
        name: list(map(_template_shingles, spec.wordings))
        for name, spec in families.items()
    }

    def compute_containment(shingles: Column, wording: Column) -> Column:
        window_size = 2 * size(wording)

        def count_window_matches(shingle: Column, index: Column) -> Column:
            n_matches = size(
                array_intersect(wording, F.slice(shingles, index + 1, window_size))
            )
            return when(array_contains(wording, shingle), n_matches)

        return array_max(transform(shingles, count_window_matches)) / size(wording)

    wordings = nested_literal(shingles_by_family, "map<string, array<array<string>>>")[
        family
    ]
    scores = evaluate_once(
        word_shingles(words, SHINGLE_WORDS),
        lambda shingles: transform(
            wordings, lambda wording: compute_containment(shingles, wording)
        ),
    )
    return coalesce(array_max(scores), lit(0.0))


def _join_words(words: Column) -> Column:
    return concat(array_join(words, " "), lit(" "))


def _template_shingles(wording: str) -> list[str]:
    words = tokenize_template(wording)
    if len(words) < SHINGLE_WORDS:
        raise ValueError(f"a wording needs {SHINGLE_WORDS} words or more: {wording!r}")
    return sorted(
        {
            " ".join(words[i : i + SHINGLE_WORDS])
            for i in range(len(words) - SHINGLE_WORDS + 1)
        }
    )
