"""Find the words most positively and negatively associated with a term."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_repeat,
    col,
    lit,
    map_from_arrays,
    size,
)

from tallyloom.functions.text import mentions, words
from tallyloom.operators.models.linear import extreme_coefficients
from tallyloom.operators.models.sparse_ridge import SparseRidge, fit_sparse_ridge


class WordWeights(NamedTuple):
    """A fitted model and its ``weights``, with columns ``word, n_articles, weight, low_rank, high_rank``.

    Ranks are 1-based and set only for the lowest and highest weights.
    """

    model: SparseRidge
    weights: DataFrame


def fit_word_weights(
    articles: DataFrame, term: str, alpha: float = 1.0, top_n: int = 25
) -> WordWeights:
    """Fit a ridge regression that predicts whether ``text`` contains ``term`` from the presence of all other words.

    Articles with null text are excluded. Empty texts and duplicates each count as a training row.
    """
    text = col("text")
    other_words = array_except(words(text), array(lit(term))).alias("others")
    train = articles.filter(text.isNotNull()).select(
        other_words, mentions(text, term).cast("double").alias("label")
    )
    binary_features = map_from_arrays("others", array_repeat(lit(1.0), size("others")))
    model = fit_sparse_ridge(train.withColumn("features", binary_features), alpha)

    ranks = (
        extreme_coefficients(model.weights, top_n)
        .groupBy("term")
        .pivot("side", ["lowest", "highest"])
    )
    ranked_weights = model.weights.join(ranks.min("rank"), "term", "left")
    columns = (
        "term word",
        "n_rows n_articles",
        "weight",
        "lowest low_rank",
        "highest high_rank",
    )
    return WordWeights(model, ranked_weights.selectExpr(*columns))
