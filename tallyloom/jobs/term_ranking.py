"""Rank vocabulary terms by document frequency in an article dump."""

from pyspark.sql import DataFrame

from tallyloom.errors import DataQualityError
from tallyloom.operators.terms import (
    TermMatcher,
    count_indexed_terms,
    count_terms,
    index_mentions,
    rank_vocabulary,
)
from tallyloom.sources.articles import parse_articles
from tallyloom.sources.index import write_index
from tallyloom.sources.lines import load, filter_valid_records


def run_term_ranking(
    lines: DataFrame,
    vocabulary: DataFrame,
    output_dir: str,
    strict: bool = False,
    verify: bool = False,
) -> DataFrame:
    """Write an inverted index to ``<output_dir>/index`` and return ``term, n_articles, rank`` computed from it.

    ``verify`` recounts directly from the articles in an extra scan, and fails if the counts differ from the index.
    """
    parsed = parse_articles(lines)
    matcher = TermMatcher.of(vocabulary)
    scanned = load(
        matcher.scan(parsed).drop("text"), f"{output_dir}/lines", strict
    ).records
    counts = count_indexed_terms(
        write_index(index_mentions(matcher.mentions(scanned)), f"{output_dir}/index")
    )
    if verify:
        comparison = (
            counts.unionByName(count_terms(filter_valid_records(parsed), vocabulary))
            .groupBy("term", "n_articles")
            .count()
        )
        if mismatch := comparison.filter("count != 2").first():
            raise DataQualityError(
                f"the index and the articles disagree on {mismatch.term!r}"
            )
    return rank_vocabulary(counts, vocabulary)
