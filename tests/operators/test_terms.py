import numpy as np
import pytest

from tallyloom.operators import terms
from tallyloom.operators.decomposition.topics import fit_topics
from tallyloom.parallel import small
from tallyloom.sources.index import read_index, write_index
from tallyloom.sources.vocabulary import vocabulary
from tests.support import (
    to_sorted_pandas,
    get_physical_plan,
    collect_sorted_rows,
    table,
)

ARTICLES = [
    ("both", "Java and C++ and Java"),
    ("both", "Java and C++ and Java"),
    ("last", "spaced  out C++"),
    ("long", "filler " * 50_000 + "Java"),
    ("Java", "JavaScript java Java, (C++) x\tJava x\nJava x Java"),
    ("only", "Perl"),
    ("empty", ""),
    ("null", None),
]


@pytest.fixture
def articles(spark):
    return table(spark, ARTICLES, "articles")


@pytest.fixture
def languages(spark):
    return vocabulary(spark, ["Ruby", "Perl", "Java", "C++", "and Java"])


def test_mentions_match_whole_tokens_anywhere_in_text(articles):
    assert collect_sorted_rows(terms.filter_mentions(articles, "Java"), "title") == [
        ("both",),
        ("both",),
        ("long",),
    ]
    assert collect_sorted_rows(terms.count_mentions(articles, "Ruby")) == [("Ruby", 0)]


@pytest.mark.parametrize(
    ("inline", "broadcast"),
    [(10, 10), (2, 10), (2, 2)],
    ids=["inline", "broadcast", "shuffled"],
)
def test_term_counts_match_across_vocabulary_lookup_strategies(
    articles, languages, monkeypatch, inline, broadcast
):
    monkeypatch.setattr(terms, "MAX_INLINE_TERMS", inline)
    monkeypatch.setattr(small, "MAX_BROADCAST_ROWS", broadcast)
    assert collect_sorted_rows(terms.count_terms(articles, languages)) == [
        ("C++", 3),
        ("Java", 3),
        ("Perl", 1),
    ]


def test_count_terms_tokenizes_each_text_once(spark, articles, languages, tmp_path):
    articles.write.parquet(f"{tmp_path}/articles")
    plan = get_physical_plan(
        terms.count_terms(spark.read.parquet(f"{tmp_path}/articles"), languages)
    )
    assert (
        plan.count("split(") == plan.count("Exchange") == 1
        and "struct<text:string>" in plan
    )


def test_rank_mentioned_and_rank_vocabulary_differ_on_ties_and_zero_counts(
    articles, languages
):
    counts_df = terms.count_terms(articles, languages)
    assert collect_sorted_rows(terms.rank_mentioned(counts_df), "rank", "term") == [
        (1, "C++"),
        (1, "Java"),
        (3, "Perl"),
    ]
    ranked = collect_sorted_rows(
        terms.rank_vocabulary(counts_df, languages), "rank", "term", "n_articles"
    )
    assert ranked == [
        (1, "Java", 3),
        (2, "C++", 3),
        (3, "Perl", 1),
        (4, "Ruby", 0),
        (5, "and Java", 0),
    ]


def test_saved_index_prunes_shards_and_matches_direct_term_counts(
    spark, articles, languages, tmp_path
):
    index_df = write_index(terms.build_index(articles, languages), f"{tmp_path}/index")
    assert collect_sorted_rows(
        terms.count_indexed_terms(index_df)
    ) == collect_sorted_rows(terms.count_terms(articles, languages))
    entries_df = read_index(spark, f"{tmp_path}/index", "C++")
    assert collect_sorted_rows(entries_df) == [("C++", "both", 2), ("C++", "last", 1)]
    assert "PartitionFilters: [isnotnull(shard" in get_physical_plan(entries_df)


def test_top_words_break_ties_by_code_point(articles, languages):
    top_words_df = terms.top_words(
        terms.words_by_topic(articles, languages), n=3
    ).where("topic != 'Java'")
    assert collect_sorted_rows(top_words_df) == [
        ("C++", 1, "Java", 4),
        ("C++", 2, "and", 4),
        ("C++", 3, "C++", 3),
        ("Perl", 1, "Perl", 1),
    ]


def test_fit_topics_recovers_synthetic_topics(spark):
    rng = np.random.default_rng(0)
    topic_words = [
        [f"{prefix}{i}" for i in range(8)] for prefix in ("sea", "sky", "soil")
    ]
    texts = [
        " ".join(rng.choice(topic_words[i % 3], 5_000 if i == 0 else 30))
        for i in range(90)
    ]
    articles_df = table(
        spark, [("title", text) for text in [*texts, None, "", "   "]], "articles"
    )
    top_words = to_sorted_pandas(
        terms.top_words(fit_topics(articles_df, n_topics=3).weights, n=8), "word"
    )
    assert sorted(top_words.groupby("topic").word.apply(list)) == topic_words


def test_fit_topics_assigns_every_word_to_correct_topic_with_large_vocabulary(spark):
    prefixes = ("sea", "sky", "soil")
    common_ids = [*range(10)] * 9
    rare_ids_by_doc = np.arange(10, 20_010).reshape(50, -1)
    texts = [
        " ".join(f"{prefix}-{i}" for i in [*common_ids, *rare_ids])
        for prefix in prefixes
        for rare_ids in rare_ids_by_doc
    ]
    topics = fit_topics(
        table(spark, [("title", text) for text in texts], "articles"), n_topics=3
    )
    dominant_topics = (
        to_sorted_pandas(topics.weights, "weight").groupby("word").topic.last()
    )
    assert topics.converged and len(dominant_topics) == 3 * 20_010
    assert sorted(
        dominant_topics.groupby(
            dominant_topics.index.str.partition("-").get_level_values(0)
        ).unique()
    ) == [[0], [1], [2]]


def test_fit_topics_reports_non_convergence_and_handles_empty_input(spark):
    articles_df = table(spark, [("title", "a b"), ("title", "b c")], "articles")
    assert fit_topics(articles_df, n_topics=1, max_passes=1)[1:] == (1, False)
    assert fit_topics(articles_df.limit(0)).weights.isEmpty()
