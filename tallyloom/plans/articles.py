"""Queries on articles and the vocabulary of programming languages."""

from pyspark.sql import DataFrame, SparkSession

from tallyloom.jobs.term_ranking import run_term_ranking
from tallyloom.jobs.word_weights import fit_word_weights
from tallyloom.operators import terms
from tallyloom.operators.decomposition.topics import fit_topics
from tallyloom.parallel.workspace import new_scratch_path
from tallyloom.plans.inputs import kept
from tallyloom.sources import lines as text_files
from tallyloom.sources.articles import parse_articles
from tallyloom.sources.files import escape_glob
from tallyloom.sources.index import write_index
from tallyloom.sources.tables import SCHEMAS, read_table, table_path
from tallyloom.streaming.arrivals import read_file_stream
from tallyloom.streaming.maintained import maintain_term_ranking


def term_ranking_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rank languages by the number of articles in the raw dump that mention them."""
    lines = read_table(spark, folder, "article_lines")
    languages = read_table(spark, folder, "languages")
    return run_term_ranking(lines, languages, new_scratch_path(spark, "term-ranking"))


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Export the raw dump as plain text files and read them back with line numbers."""
    dump_path = new_scratch_path(spark, "dump")
    text_files.write_lines(read_table(spark, folder, "article_lines"), dump_path)
    return text_files.add_line_numbers(
        text_files.read_lines(spark, escape_glob(dump_path))
    )


def ingest_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Load the raw dump into a table and return the result for each input line."""
    parsed = parse_articles(read_table(spark, folder, "article_lines"))
    return text_files.load(parsed, new_scratch_path(spark, "articles")).by_line()


def filter_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the articles that mention Java."""
    return terms.filter_mentions(read_table(spark, folder, "articles"), "Java")


def term_doc_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count the articles that mention Java."""
    return terms.count_mentions(read_table(spark, folder, "articles"), "Java")


def inverted_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write an inverted index mapping each language to the titles of articles that mention it."""
    return write_index(
        terms.build_index(*_read_articles_and_languages(spark, folder)),
        new_scratch_path(spark, "index"),
    )


def rank_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all languages by article count, including those with no mentions."""
    articles, languages = _read_articles_and_languages(spark, folder)
    return terms.rank_vocabulary(terms.count_terms(articles, languages), languages)


def rank_terms_from_index(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the mentioned languages using only a stored inverted index."""
    return terms.rank_mentioned(
        terms.count_indexed_terms(inverted_index(spark, folder))
    )


def rank_terms_one_pass(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the mentioned languages in one scan, without an index."""
    return terms.rank_mentioned(
        terms.count_terms(*_read_articles_and_languages(spark, folder))
    )


def top_terms_per_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 most frequent words in the articles that mention each language."""
    return terms.top_words(
        terms.words_by_topic(*_read_articles_and_languages(spark, folder))
    )


def article_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a ten-topic model on article word counts and return the 20 highest-weighted words per topic."""
    return terms.top_words(fit_topics(read_table(spark, folder, "articles")).weights)


def word_weights_job(spark: SparkSession, folder: str) -> DataFrame:
    """Train a model to predict Java mentions from all other words, and flag the 25 lowest and 25 highest weights."""
    model, weights = fit_word_weights(read_table(spark, folder, "articles"), "Java")
    kept(spark, "word-weights", model)
    return weights


def stream_term_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update the ranking of all languages from a stream of articles."""
    articles = read_file_stream(
        spark, table_path(folder, "articles"), SCHEMAS["articles"]
    )
    languages = read_table(spark, folder, "languages")
    return maintain_term_ranking(
        articles, languages, new_scratch_path(spark, "live-ranking")
    ).wait()


def _read_articles_and_languages(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "articles"), read_table(spark, folder, "languages")
