"""License detection: logistic regression predicts each paragraph's license families, and templates confirm them.

Each family has its own model over the paragraph's unigrams and bigrams, so a paragraph may have several labels; one
with no label is classified as unknown. The models share some of their weights, so grant or denial phrasing seen with
one license name generalizes to all. Training uses Spark ML's logistic regression, and a scan is a single SQL
expression without a shuffle. No Python runs on the executors.
"""

import json
import zlib
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import asdict, dataclass
from typing import Self

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_intersect,
    array_max,
    array_position,
    arrays_overlap,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    exp,
    expr,
    flatten,
    get,
    lit,
    pmod,
    posexplode,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tallyloom.llm.frames import nested_literal, sanitize_text
from tallyloom.llm.license_notices import (
    LICENSE_FAMILIES,
    PROPRIETARY,
    UNKNOWN,
    LicenseFamily,
    generate_examples,
)
from tallyloom.llm.license_templates import (
    evaluate_once,
    tokenize_template,
    word_shingles,
    find_declared_families,
    wording_similarity,
    tokenize_text,
)
from tallyloom.parallel.generators import with_column_computed_once
from tallyloom.parallel.small import local_table
from tallyloom.parallel.threads import run_concurrently
from tallyloom.parallel.workspace import checkpoint
from tallyloom.sources.files import read_text, write_text

# A paragraph ends at a line without a letter or digit, or at a line break after a full sentence, so hard-wrapped
# notices are not split.
PARAGRAPH_END_PATTERN = r"\n(?:[\s#*/;=-]*\n|(?<=[.!?]\r?\n))"

EXAMPLES_SCHEMA = "text string, families array<string>, held_out boolean"
MAX_FEATURES = 1 << 18
REG_PARAM = 2e-6
TOLERANCE = 1e-4
MAX_PASSES = 300
NEGATIVES_PER_PARAGRAPH = 3
MIN_CALIBRATION_CASES = 20


@dataclass(frozen=True)
class LicenseModel:
    """Multi-label license classifier. Per-family ``intercepts`` and n-gram ``weights`` sum to calibrated log-odds."""

    families: Mapping[str, LicenseFamily]
    intercepts: list[float]
    weights: dict[str, list[float]]

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new JSON file."""
        write_text(spark, path, json.dumps(asdict(self)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by ``save``."""
        payload = json.loads(read_text(spark, path))
        families = {
            name: LicenseFamily(*map(tuple, fields))
            for name, fields in payload.pop("families").items()
        }
        return cls(families, **payload)

    def log_odds(self, words: Column) -> Column:
        """Return the log-odds of each license family for a tokenized paragraph."""
        # Spark map lookups are linear scans, so hash the weights into many small buckets.
        buckets = [{} for _ in range(len(self.weights) + 1)]
        for ngram, family_weights in self.weights.items():
            buckets[zlib.crc32(ngram.encode()) % len(buckets)][ngram] = family_weights
        bucket_keys = nested_literal(list(map(list, buckets)), "array<array<string>>")
        weight_table = nested_literal(buckets, "array<map<string, array<double>>>")

        def in_vocabulary(ngram: Column) -> Column:
            return array_contains(bucket_keys[crc32(ngram) % len(buckets)], ngram)

        def get_ngrams_at(word: Column, index: Column) -> Column:
            """Return the in-vocabulary unigram and bigram that start at ``index``.

            A bigram is never more frequent than its first word, so out-of-vocabulary words can be skipped.
            """
            bigram = concat_ws(" ", word, get(words, index + 1))
            return when(
                in_vocabulary(word), F.filter(array(word, bigram), in_vocabulary)
            )

        def add_weights(acc: Column, ngram: Column) -> Column:
            return zip_with(
                acc,
                weight_table[crc32(ngram) % len(buckets)][ngram],
                lambda a, b: a + b,
            )

        ngrams = array_distinct(flatten(array_compact(transform(words, get_ngrams_at))))
        return aggregate(
            ngrams, nested_literal(self.intercepts, "array<double>"), add_weights
        )

    def scan(
        self, docs: DataFrame, min_probability: float = 0.5, min_similarity: float = 0.7
    ) -> DataFrame:
        """Return ``doc_id, license, licenses, unknown_probability, findings`` for each ``doc_id, text`` row.

        ``findings`` lists each family that reaches ``min_probability`` in a paragraph, with the zero-based paragraph
        index. Its ``similarity`` is 1 if the paragraph declares the family by name, and otherwise the similarity to its
        closest template; it is ``confirmed`` at ``min_similarity`` or above. ``licenses`` holds the confirmed families,
        including proprietary only if there is no other. ``license`` is the first of them in the text, or ``unknown``.
        ``unknown_probability`` is 1 minus the highest family probability across all paragraphs.

        All paragraphs are scored regardless of text length, and null or empty text has no findings. Rows are scored
        independently, even if their ids are null or duplicated. Other columns are ignored, and empty input returns no
        rows.
        """

        def score_paragraph(words: Column, index: Column) -> Column:
            def build_result(probs: Column) -> Column:
                findings = self._findings(
                    words, index, probs, min_probability, min_similarity
                )
                max_prob = array_max(probs)
                return struct(
                    max_prob.alias("highest"),
                    when(max_prob >= min_probability, findings).alias("found"),
                )

            return evaluate_once(
                transform(self.log_odds(words), lambda logit: 1 / (1 + exp(-logit))),
                build_result,
            )

        paragraphs = split(sanitize_text(col("text")), PARAGRAPH_END_PATTERN)
        scores = transform(
            paragraphs,
            lambda text, i: evaluate_once(
                tokenize_text(text), lambda words: score_paragraph(words, i)
            ),
        )
        scored = with_column_computed_once(
            docs.select("doc_id", "text"), "judged", scores
        ).selectExpr(
            "doc_id",
            "1 - array_max(judged.highest) unknown_probability",
            "flatten(array_compact(judged.found)) findings",
        )
        scored = with_column_computed_once(
            scored,
            "confirmed",
            expr("array_distinct(filter(findings, one -> one.confirmed).family)"),
        )
        licenses = expr(
            f"IF(size(confirmed) > 1, array_remove(confirmed, '{PROPRIETARY}'), confirmed)"
        )
        primary = coalesce(get(licenses, 0), lit(UNKNOWN)).alias("license")
        return scored.select(
            "doc_id",
            primary,
            sort_array(licenses).alias("licenses"),
            "unknown_probability",
            "findings",
        )

    def _findings(
        self,
        words: Column,
        paragraph_index: Column,
        probs: Column,
        min_probability: float,
        min_similarity: float,
    ) -> Column:
        """Return one paragraph's findings. Families declared by name come last, in order of appearance."""
        names = lit(list(self.families))
        predicted = F.filter(names, lambda _, i: probs[i] >= min_probability)

        def build_finding(family: Column, similarity: Column) -> Column:
            fields = {
                "paragraph": paragraph_index,
                "family": family,
                "probability": probs[array_position(names, family) - 1],
                "similarity": similarity,
                "confirmed": similarity >= min_similarity,
            }
            return struct(*(value.alias(name) for name, value in fields.items()))

        def match_templates(declared: Column) -> Column:
            def get_similarity(family: Column) -> Column:
                return when(array_contains(declared, family), 1.0).otherwise(
                    wording_similarity(words, family, self.families)
                )

            ordered = concat(
                array_except(predicted, declared), array_intersect(declared, predicted)
            )
            return evaluate_once(
                ordered,
                lambda families: zip_with(
                    families, transform(families, get_similarity), build_finding
                ),
            )

        return evaluate_once(
            find_declared_families(words, self.families), match_templates
        )


def fit_license_model(
    spark: SparkSession,
    families: Mapping[str, LicenseFamily] = LICENSE_FAMILIES,
    labelled: DataFrame | None = None,
) -> LicenseModel:
    """Train a model on the output of ``generate_examples`` and any additional ``labelled`` examples.

    ``labelled`` has a paragraph's ``text`` and its array of ``families``. A preliminary fit holds out a fifth of the
    phrases and labelled texts. Its log-odds on the holdout set calibrate the full model by Platt scaling (Platt 1999).
    Calibration is skipped if either class has fewer than ``MIN_CALIBRATION_CASES`` holdout cases.
    """
    paragraphs = local_table(
        spark, generate_examples(families), EXAMPLES_SCHEMA
    ).coalesce(1)
    if labelled is not None:
        paragraphs = paragraphs.union(
            labelled.selectExpr("text", "families", "crc32(text) % 5 = 0").dropna()
        )
    paragraphs = checkpoint(
        with_column_computed_once(paragraphs, "words", tokenize_text(col("text")))
    )
    fit_jobs = (
        lambda: _fit_regression(paragraphs.filter("NOT held_out"), families),
        lambda: _fit_regression(paragraphs, families),
    )
    preliminary_model, model = run_concurrently(spark, fit_jobs)

    scored = paragraphs.filter("held_out").select(
        "families", posexplode(preliminary_model.log_odds(col("words")))
    )
    label = (
        array_contains("families", lit(list(families))[col("pos")])
        .cast("double")
        .alias("label")
    )
    scored = checkpoint(
        scored.select(label, array_to_vector(array("col")).alias("features"))
    )
    if (
        scored.groupBy("label")
        .count()
        .filter(col("count") >= MIN_CALIBRATION_CASES)
        .count()
        < 2
    ):
        return model
    calibration = LogisticRegression(regParam=REG_PARAM).fit(scored)
    slope = float(calibration.coefficients[0])
    bias = calibration.intercept
    weights = {
        ngram: [round(slope * weight, 3) for weight in row]
        for ngram, row in model.weights.items()
    }
    return LicenseModel(
        families, [slope * intercept + bias for intercept in model.intercepts], weights
    )


def _unigrams_and_bigrams(words: Column) -> Column:
    return concat(words, word_shingles(words, 2))


def _fit_regression(
    paragraphs: DataFrame, families: Mapping[str, LicenseFamily]
) -> LicenseModel:
    """Fit one regression over (paragraph, family) pairs, with a shared and a family-specific feature per n-gram."""
    names = list(families)
    keywords = [
        [tokenize_template(name.removesuffix(" License"))[-1] for name in family.names]
        for family in families.values()
    ]
    pairs = with_column_computed_once(
        paragraphs, "grams", array_distinct(_unigrams_and_bigrams(col("words")))
    )
    pairs = pairs.select("*", posexplode(lit(names)).alias("number", "family"))
    # Most pairs are easy negatives. Downsample them to a few per paragraph and upweight the sample to compensate.
    stride = max(1, len(names) // NEGATIVES_PER_PARAGRAPH)
    is_positive = array_contains("families", col("family"))
    is_informative = is_positive | arrays_overlap(
        "words", nested_literal(keywords, "array<array<string>>")[col("number")]
    )
    pairs = pairs.filter(
        is_informative | (pmod(xxhash64("text", "family"), lit(stride)) == 0)
    )
    terms = expr(
        "concat(transform(grams, gram -> ':' || gram), transform(grams, gram -> number || ':' || gram))"
    )
    weight = when(is_informative, 1).otherwise(stride)
    pairs = checkpoint(
        pairs.select(is_positive.cast("double"), weight, terms).toDF(
            "label", "weight", "terms"
        )
    )

    # An n-gram gets a family-specific weight only if it occurs in a positive example of that family.
    vectorizer = CountVectorizer(
        inputCol="terms", outputCol="features", binary=True, vocabSize=MAX_FEATURES
    )
    vectorizer_model = vectorizer.fit(
        pairs.selectExpr(
            "filter(terms, term -> label = 1 OR startswith(term, ':')) terms"
        )
    )
    lr = LogisticRegression(
        regParam=REG_PARAM,
        standardization=False,
        maxIter=MAX_PASSES,
        weightCol="weight",
    )
    lr_model = lr.setTol(TOLERANCE).fit(
        checkpoint(vectorizer_model.transform(pairs).withMetadata("features", {}))
    )

    weights = defaultdict(lambda: [0.0] * len(names))
    for term, weight in sorted(
        zip(vectorizer_model.vocabulary, lr_model.coefficients.toArray().tolist())
    ):
        family_index, _, ngram = term.partition(":")
        for i in [int(family_index)] if family_index else range(len(names)):
            weights[ngram][i] += weight
    return LicenseModel(families, [lr_model.intercept] * len(names), dict(weights))
