"""Topic modelling by non-negative factorisation of article word counts, using alternating least squares (ALS).

The vocabulary is unbounded, so the word factor is a table keyed by word. Articles are hash-partitioned into blocks
once. In each pass, a block receives the weights of only its own words, solves for its article weights, and emits one
partial sum per word to update that word's weights. Only two topic-by-topic matrices are ever collected to the driver.
"""

import logging
import math
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    lit,
    octet_length,
    pmod,
    posexplode_outer,
    sort_array,
    struct,
    trim,
    when,
    xxhash64,
)

from tallyloom.functions.arrays import (
    build_list_array,
    matrix_to_list_array,
    to_matrix,
    to_numpy,
)
from tallyloom.functions.text import words
from tallyloom.functions.vectors import array_from_exprs, literal, map_matrix
from tallyloom.operators.decomposition.nmf import (
    ENCODING_STEPS,
    nonnegative_least_squares,
)
from tallyloom.parallel.passes import fold
from tallyloom.parallel.workspace import (
    cached,
    checkpoint_with_metrics,
    get_shuffle_partitions,
)

log = logging.getLogger(__name__)

BLOCK_BYTES = 16 << 20
COUNTS_SCHEMA = "block int, word string, articles array<bigint>, values array<double>"
SUMS_SCHEMA = "word string, topic bigint, overlap array<double>"


class TopicModel(NamedTuple):
    """Topic model. ``weights`` has ``word, topic, weight`` for every positive weight, L2-normalised per topic."""

    weights: DataFrame
    passes: int
    converged: bool


def fit_topics(
    articles: DataFrame,
    n_topics: int = 10,
    seed: int = 0,
    tolerance: float = 1e-4,
    max_passes: int = 300,
) -> TopicModel:
    """Fit topics by iterating over all articles until the relative change in squared error is within ``tolerance``.

    Each article's counts are L2-normalised; otherwise a few very long articles would each dominate a topic.
    """
    texts = articles.filter(trim("text") != "").select("text")
    n_partitions = get_shuffle_partitions(articles.sparkSession)
    n_articles, n_bytes = texts.agg(count("*"), F.sum(octet_length("text"))).first()
    block = pmod(
        xxhash64("text"),
        lit(max(n_partitions, math.ceil((n_bytes or 0) / BLOCK_BYTES))),
    ).cast("int")
    deduped = (
        texts.groupBy("text")
        .count()
        .select(block.alias("block"), words(col("text")).alias("words"), "count")
    )
    word_counts = (
        deduped.groupBy("block")
        .applyInArrow(_count_block, COUNTS_SCHEMA)
        .repartition(n_partitions, "block")
    )

    with cached(word_counts) as counts, cached(
        counts.selectExpr("word", "block asker").repartition(n_partitions, "word")
    ) as routing:
        # The high exponent makes the random initial weights sparse, so the topics start out dissimilar.
        initial = array_from_exprs(
            f"pow(xxhash64(word, {seed}, {topic}) / {2.0**63}, 8)"
            for topic in range(n_topics)
        )
        factor = (
            routing.select("word")
            .distinct()
            .select("word", initial.alias("weights"), initial.alias("overlap"))
        )
        word_gram, _ = _word_products(factor, n_topics)
        passes, error, converged = 0, np.inf, not n_articles
        while not converged and passes < max_passes:
            block_weights = (
                routing.join(factor, "word")
                .selectExpr("asker", "word asked", "weights")
                .groupBy("asker")
            )
            sums = (
                counts.groupBy("block")
                .cogroup(block_weights)
                .applyInArrow(_make_block_solver(word_gram), SUMS_SCHEMA)
            )
            factor, article_gram = _solve_words(sums, n_topics)
            word_gram, cross_term = _word_products(factor, n_topics)
            prev_error, error = error, n_articles - 2 * cross_term + np.vdot(
                word_gram, article_gram
            )
            passes, converged = passes + 1, bool(
                abs(prev_error - error) <= tolerance * error + 1e-12 * n_articles
            )
    if not converged:
        log.warning("the topics had not converged after %d passes", passes)
    norms = np.sqrt(np.where(word_gram.diagonal() > 0, word_gram.diagonal(), 1))
    exploded = factor.select(
        "word", posexplode_outer("weights").alias("topic", "weight")
    ).filter("weight > 0")
    weights = exploded.withColumn(
        "weight", col("weight") / array_from_exprs(map(literal, norms))[col("topic")]
    )
    return TopicModel(weights, passes, converged)


def _count_block(texts: pa.Table) -> pa.Table:
    """Build a block's inverted index, with one row per word. Each article is weighted by its duplicate count."""
    tokens = texts["words"].combine_chunks()
    encoded = tokens.flatten().dictionary_encode()
    token_article = np.repeat(np.arange(len(tokens)), to_numpy(tokens.value_lengths()))
    pair_keys, counts = np.unique_counts(
        to_numpy(encoded.indices).astype(np.int64) * len(tokens) + token_article
    )
    word, article = np.divmod(pair_keys, len(tokens))
    scale = np.sqrt(
        to_numpy(texts["count"]) / np.bincount(article, np.square(counts, dtype=float))
    )
    articles, values = (
        build_list_array(pa.array(flat), np.bincount(word))
        for flat in (article, counts * scale[article])
    )
    block = np.full(len(articles), texts["block"][0].as_py(), np.int32)
    return pa.table(
        {
            "block": block,
            "word": encoded.dictionary,
            "articles": articles,
            "values": values,
        }
    )


def _make_block_solver(
    word_gram: np.ndarray,
) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def solve_block(counts: pa.Table, word_weights: pa.Table) -> pa.Table:
        """Solve for the article weights W, then return one row of X'W per word and one row of W'W per topic."""
        factor = to_matrix(
            word_weights["weights"].take(
                pc.index_in(counts["word"], word_weights["asked"])
            )
        )
        word = np.repeat(
            np.arange(counts.num_rows),
            to_numpy(pc.list_value_length(counts["articles"])),
        )
        article, value = (
            to_numpy(pc.list_flatten(counts[name])) for name in ("articles", "values")
        )
        weights = nonnegative_least_squares(
            word_gram, _sparse_product(article, word, value, factor), ENCODING_STEPS
        )
        by_word = {
            "word": counts["word"],
            "overlap": matrix_to_list_array(
                _sparse_product(word, article, value, weights)
            ),
        }
        by_topic = {
            "topic": np.arange(len(word_gram)),
            "overlap": matrix_to_list_array(weights.T @ weights),
        }
        return pa.concat_tables(
            [pa.table(by_word), pa.table(by_topic)], promote_options="default"
        )

    return solve_block


def _solve_words(sums: DataFrame, n_topics: int) -> tuple[DataFrame, np.ndarray]:
    """Return each word's updated ``weights`` and summed ``overlap`` (X'W), along with the article Gram matrix."""
    overlap = array_from_exprs(
        f"sum(overlap[{topic}])" for topic in range(n_topics)
    ).alias("overlap")
    gram_rows = collect_list(when(col("word").isNull(), struct("topic", "overlap")))
    totals, metrics = checkpoint_with_metrics(
        sums.groupBy("word", "topic").agg(overlap),
        gram=sort_array(gram_rows)["overlap"],
    )
    gram = np.array(metrics["gram"])
    weights = map_matrix(
        "overlap", partial(nonnegative_least_squares, gram, steps=ENCODING_STEPS)
    )
    return (
        totals.filter(col("word").isNotNull()).select(
            "word", weights.alias("weights"), "overlap"
        ),
        gram,
    )


def _word_products(factor: DataFrame, n_topics: int) -> tuple[np.ndarray, float]:
    """Return the word Gram matrix and the inner product of ``weights`` and ``overlap``."""
    products = fold(
        factor.select("weights", "overlap"),
        lambda weights, overlap: (weights.T @ weights, np.vdot(weights, overlap)),
    )
    return products or (np.eye(n_topics), 0.0)


def _sparse_product(
    row: np.ndarray, column: np.ndarray, value: np.ndarray, dense: np.ndarray
) -> np.ndarray:
    """Multiply a sparse matrix in COO format by a dense matrix. The sparse matrix must have no empty rows."""
    return np.column_stack(
        [np.bincount(row, dense_col[column] * value) for dense_col in dense.T]
    )
