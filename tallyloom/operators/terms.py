"""Match, index and rank vocabulary terms in articles.

Articles have ``title`` and ``text`` columns. A vocabulary has a unique ``name`` and a position, ``pos``, for each term.
Counts are document frequencies: an article counts once per term, regardless of how often it mentions that term.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    desc,
    explode,
    explode_outer,
    lit,
    row_number,
)

from tallyloom.functions.text import find_matching_terms, mentions, split_tokens, words
from tallyloom.parallel.skew import lookup_join, top_per_group
from tallyloom.parallel.small import collect_if_small

MAX_INLINE_TERMS = 256


def filter_mentions(articles: DataFrame, term: str) -> DataFrame:
    """Return the articles that mention ``term``."""
    return articles.filter(mentions(col("text"), term))


def count_mentions(articles: DataFrame, term: str) -> DataFrame:
    """Return a single row with the number of articles that mention ``term``."""
    return filter_mentions(articles, term).agg(
        lit(term).alias("term"), count("*").alias("n_articles")
    )


@dataclass(frozen=True)
class TermMatcher:
    """Finds all terms of a vocabulary in a single scan of the texts.

    A small vocabulary is matched ``inline`` during the scan. A large one is joined to each text's distinct tokens.
    """

    terms: DataFrame
    inline: list[str] | None

    @classmethod
    def of(cls, vocabulary: DataFrame) -> Self:
        """Create a matcher, choosing the matching strategy based on vocabulary size."""
        terms_df = vocabulary.select(col("name").alias("term"))
        term_rows = collect_if_small(terms_df, MAX_INLINE_TERMS)
        return cls(terms_df, term_rows and [row.term for row in term_rows])

    def scan(self, articles: DataFrame) -> DataFrame:
        """Add a ``candidates`` column of tokens that may match a term. ``text`` is not needed after this step."""
        text = col("text")
        candidates = (
            array_distinct(split_tokens(text))
            if self.inline is None
            else find_matching_terms(text, self.inline)
        )
        return articles.withColumn("candidates", candidates)

    def mentions(self, scanned_df: DataFrame) -> DataFrame:
        """Return one row per scanned article and matching ``term``."""
        # With a plain explode, Spark would add an empty-array filter that tokenizes every text a second time.
        exploded_df = (
            scanned_df.withColumn("term", explode_outer("candidates"))
            .filter("term IS NOT NULL")
            .drop("candidates")
        )
        return (
            lookup_join(exploded_df, self.terms, ["term"])
            if self.inline is None
            else exploded_df
        )


def term_mentions(articles: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return one row per article and matching ``term``."""
    matcher = TermMatcher.of(vocabulary)
    return matcher.mentions(matcher.scan(articles))


def count_terms(articles: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return ``term, n_articles`` for each mentioned term. Only partial counts are shuffled."""
    return (
        term_mentions(articles, vocabulary)
        .groupBy("term")
        .agg(count("*").alias("n_articles"))
    )


def build_index(articles: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Build an inverted index with columns ``term, title, n_articles``.

    The index is in long format because a common term's posting list would not fit in one record.
    """
    return index_mentions(term_mentions(articles, vocabulary))


def index_mentions(mentions_df: DataFrame) -> DataFrame:
    """Build the inverted index from articles that have already been matched."""
    return mentions_df.groupBy("term", "title").agg(count("*").alias("n_articles"))


def count_indexed_terms(index: DataFrame) -> DataFrame:
    """Compute the same counts as ``count_terms`` from an inverted index instead of the texts."""
    return index.groupBy("term").agg(F.sum("n_articles").alias("n_articles"))


def rank_mentioned(counts: DataFrame) -> DataFrame:
    """Add a ``rank`` column to per-term counts, ordered by descending count. Tied terms get the same rank."""
    return counts.withColumn("rank", F.rank().over(Window.orderBy(desc("n_articles"))))


def rank_vocabulary(counts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return ``term, n_articles, rank`` for every term, even if unmentioned. Ties are broken by vocabulary order."""
    terms_df = (
        vocabulary.select(col("name").alias("term"), "pos")
        .join(counts, "term", "left")
        .fillna(0, ["n_articles"])
    )
    rank = row_number().over(Window.orderBy(desc("n_articles"), "pos", "term"))
    return terms_df.select("term", "n_articles", rank.alias("rank"))


def words_by_topic(articles: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return ``topic, word, weight``: the word frequencies across the articles that mention each term."""
    mentions_df = term_mentions(articles, vocabulary)
    occurrences_df = mentions_df.select(
        col("term").alias("topic"), explode(words(col("text"))).alias("word")
    )
    return occurrences_df.groupBy("topic", "word").agg(count("*").alias("weight"))


def top_words(weights: DataFrame, n: int = 20) -> DataFrame:
    """Return each topic's top ``n`` words by weight from a ``topic, word, weight`` table. Ties are broken by word."""
    return top_per_group(weights, ["topic"], [desc("weight"), "word"], n).select(
        "topic", "rank", "word", "weight"
    )
