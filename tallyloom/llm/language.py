"""Language identification by kernel ridge regression with a string kernel.

The blended spectrum of a text is the set of its character n-grams up to a maximum length. The kernel of two texts
is the number of shared n-grams divided by the geometric mean of the two set sizes. Following the Nyström
method, each language's one-vs-rest function is a weighted sum of kernel values against a few landmark texts.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    broadcast,
    col,
    collect_list,
    greatest,
    length,
    lit,
    sort_array,
    struct,
    xxhash64,
)

from tallyloom.errors import ModelTooLargeError
from tallyloom.llm.batches import map_text_batches, sorted_distinct, with_struct_fields
from tallyloom.llm.frames import sanitize_text
from tallyloom.llm.incidence import IncidenceMatrix
from tallyloom.parallel.passes import add, fold
from tallyloom.parallel.small import collect_bounded, local_table
from tallyloom.parallel.workspace import checkpoint

UNDETERMINED = "und"
PREDICTION = "lang_pred string, score double"
MAX_LANGUAGES = 256
MAX_WEIGHTS = 1 << 26
HASH_BITS = 22
WINDOW_CHARS = 1 << 18
TRAINING_BATCH = 128


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier with the landmarks' dual coefficients collapsed into one row of ``weights`` per n-gram.

    The kernel is an inner product of presence vectors, so (texts x landmarks) x coefficients equals
    texts x (landmarks x coefficients). Scoring a batch takes one sparse product regardless of the landmark count.
    """

    languages: Sequence[str]
    max_length: int
    grams: np.ndarray
    weights: np.ndarray

    def prediction(self, spark: SparkSession, text: Column) -> Column:
        """Return a struct column of ``lang_pred`` and ``score`` for ``text``; see ``transform``."""
        broadcast_model = spark.sparkContext.broadcast((self.grams, self.weights))
        languages = self.languages
        max_length = self.max_length

        def make_predictor() -> partial:
            ngrams, weights = broadcast_model.value
            ngram_index = np.full(1 << HASH_BITS, len(ngrams), np.int32)
            ngram_index[ngrams] = np.arange(len(ngrams))
            lang_weights = np.pad(weights.T, [(0, 0), (0, 1)]).copy()
            return partial(
                _predict,
                languages=languages,
                max_length=max_length,
                places=ngram_index,
                weights=lang_weights,
            )

        return map_text_batches(text, PREDICTION, make_predictor)

    def transform(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred`` and ``score`` for each row's full ``text``, in one scan without a shuffle.

        ``score`` is the predicted language's regression value, clipped to [0, 1]: near 1 for a typical text, and near 0
        for one that resembles no known language. Ties are broken alphabetically. Null texts, texts without letters, and
        all texts scored by an empty model get ``und`` with score 0. Duplicate rows are preserved, and other columns
        pass through unless they share a name with an output column.
        """
        return with_struct_fields(
            docs, self.prediction(docs.sparkSession, col("text")), PREDICTION
        )


def fit_language_model(
    docs: DataFrame,
    rows_per_language: int = 1_000,
    n_landmarks: int = 512,
    max_length: int = 4,
    ridge: float = 0.1,
    landmark_chars: int = 20_000,
) -> LanguageModel:
    """Fit a model on the rows with a non-null ``lang`` and at least one letter in ``text``.

    Training samples at most ``rows_per_language`` distinct texts per language by text hash, so neither duplicates nor
    partitioning affect it. Each language contributes an equal share of the landmarks. Texts longer than
    ``landmark_chars`` are used in full for training, but become landmarks only if there are too few shorter texts,
    since they would enlarge the model and be similar to every text. Empty input returns an empty model.
    """
    labelled = docs.select(
        col("lang").cast("string"), sanitize_text(col("text")).alias("text")
    )
    labelled = labelled.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    sample, languages = _sample_per_language(labelled, rows_per_language)
    if not languages:
        return LanguageModel(
            [], max_length, np.zeros(0, np.int32), np.zeros((0, 0), np.float32)
        )

    sort_key = struct(
        greatest(length("text"), lit(landmark_chars)).alias("length"), "draw"
    )
    landmark_docs = _filter_to_nth_key(
        sample, sample, sort_key, max(1, n_landmarks // len(languages))
    )
    ngrams = map_text_batches(
        col("text"),
        "grams array<int>",
        lambda: lambda texts: [_ngram_spectra(texts.to_pylist(), max_length)],
    )
    collected = landmark_docs.select(
        "lang", "draw", ngrams["grams"].alias("grams")
    ).toArrow()
    ngram_sets = [
        row.values.to_numpy()
        for row in collected.sort_by([("lang", "ascending"), ("draw", "ascending")])[
            "grams"
        ]
    ]
    landmarks = IncidenceMatrix.of(ngram_sets)
    scale = _inverse_norms(ngram_sets)
    if len(landmarks.columns) * len(languages) > MAX_WEIGHTS:
        raise ModelTooLargeError(
            f"more than {MAX_WEIGHTS} weights; use fewer landmarks or shorter n-grams"
        )

    def compute_normal_equations(
        langs: np.ndarray, texts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        sums = 0.0, 0.0
        for start in range(0, len(texts), TRAINING_BATCH):
            batch = slice(start, start + TRAINING_BATCH)
            spectra = _ngram_spectra(texts[batch], max_length)
            kernel = IncidenceMatrix.of(spectra).overlaps(landmarks) * np.outer(
                _inverse_norms(spectra), scale
            )
            sums = add(
                sums,
                (
                    kernel.T @ kernel,
                    kernel.T @ (langs[batch, None] == np.array(languages, object)),
                ),
            )
        return sums

    gram_matrix, moments = fold(sample.select("lang", "text"), compute_normal_equations)
    penalty = ridge * landmarks.overlaps(landmarks) * np.outer(scale, scale)
    coefficients = (
        np.linalg.pinv(gram_matrix + penalty, rcond=1e-12, hermitian=True) @ moments
    )
    weights = landmarks.weigh_columns(coefficients * scale[:, None])
    return LanguageModel(
        languages, max_length, landmarks.columns, weights.astype(np.float32)
    )


def spectrum(text: str, max_length: int) -> np.ndarray:
    """Return the sorted distinct n-gram hashes of a text, lowercased and padded with a space on each side."""
    padded = f" {text.lower()} "
    unique_hashes = np.zeros(0, np.uint32)
    for start in range(0, len(padded), WINDOW_CHARS):
        window = padded[start : start + WINDOW_CHARS + max_length - 1]
        chars = np.frombuffer(window.encode("utf-32-le"), np.uint32)
        hashes = np.ones(len(chars) + 1, np.uint32)
        ngrams = [unique_hashes]
        for offset in range(min(max_length, len(chars))):
            hashes = ((hashes ^ (hashes >> 15))[:-1] + chars[offset:]) * np.uint32(
                0x9E3779B1
            )
            ngrams.append(hashes >> (32 - HASH_BITS))
        unique_hashes = sorted_distinct(np.concatenate(ngrams))
    return unique_hashes.view(np.int32)


def _ngram_spectra(texts: Sequence[str], max_length: int) -> list[np.ndarray]:
    return [spectrum(text, max_length) for text in texts]


def _inverse_norms(spectra: Sequence[np.ndarray]) -> np.ndarray:
    return np.array(list(map(len, spectra))) ** -0.5


def _sample_per_language(labelled: DataFrame, size: int) -> tuple[DataFrame, list[str]]:
    """Return up to ``size`` distinct texts with the lowest hashes per language, and the sorted languages.

    The hash cutoff is computed first, so texts outside the sample are never shuffled.
    """
    labelled = labelled.withColumn("draw", xxhash64("text"))
    hashes = checkpoint(labelled.select("lang", "draw").distinct())
    counts = dict(
        collect_bounded(hashes.groupBy("lang").count(), MAX_LANGUAGES, "languages")
    )
    # Hashes are uniformly distributed, so the counts predict what fraction of the range contains the lowest ones.
    fractions = ((lang, (2 * size + 50) / count) for lang, count in counts.items())
    fractions = broadcast(
        local_table(labelled.sparkSession, fractions, "lang string, share double")
    )
    candidates = hashes.join(fractions, "lang").filter(
        col("draw") / 2.0**64 + 0.5 <= col("share")
    )
    sample = _filter_to_nth_key(labelled, candidates, col("draw"), size).dropDuplicates(
        ["lang", "draw"]
    )
    # Each training task emits a square matrix, so scale the partition count with the sample size, not the cluster size.
    n_partitions = 1 + sum(min(size, count) for count in counts.values()) // (
        2 * TRAINING_BATCH
    )
    return checkpoint(sample.repartition(n_partitions)), sorted(counts)


def _filter_to_nth_key(
    rows: DataFrame, candidates: DataFrame, key: Column, n: int
) -> DataFrame:
    """Keep rows whose key is at most the n-th smallest for their language in ``candidates``, which must be small."""
    cutoffs = candidates.groupBy("lang").agg(
        array_max(F.slice(sort_array(collect_list(key)), 1, n)).alias("cut")
    )
    return rows.join(broadcast(cutoffs), "lang").filter(key <= col("cut")).drop("cut")


def _predict(
    texts: pa.Array,
    languages: Sequence[str],
    max_length: int,
    places: np.ndarray,
    weights: np.ndarray,
) -> list[np.ndarray]:
    labels = np.full(len(texts), UNDETERMINED, object)
    scores = np.zeros(len(texts))
    has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
    if languages and has_letter.any():
        spectra = _ngram_spectra(texts.filter(has_letter).to_pylist(), max_length)
        columns = places[np.concatenate(spectra)].astype(np.intp)
        starts = np.cumsum([0, *map(len, spectra[:-1])])
        raw_scores = np.array(
            [np.add.reduceat(row[columns], starts, dtype=float) for row in weights]
        ) * _inverse_norms(spectra)
        labels[has_letter] = np.array(languages, object)[raw_scores.argmax(axis=0)]
        scores[has_letter] = raw_scores.max(axis=0).clip(0, 1)
    return [labels, scores]
