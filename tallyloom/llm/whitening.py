"""PCA whitening: project embeddings onto the leading principal components to get uncorrelated, unit-variance scores.

Vectors are deduplicated before fitting so that heavily duplicated ones do not bias the components. Deduplication starts
map-side, before the shuffle. Three passes over the distinct vectors then compute their sums, their centred covariance,
and the covariance of their whitened scores, which validates the fit against the data.
"""

import json
from dataclasses import asdict, dataclass, replace
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_max,
    col,
    floor,
    lit,
    mode,
    size,
    try_add,
    try_multiply,
    try_subtract,
    zip_with,
)

from tallyloom.errors import ModelTooLargeError
from tallyloom.functions.vectors import map_matrix
from tallyloom.llm.frames import nested_literal
from tallyloom.llm.spectrum import leading_eigenpairs
from tallyloom.parallel.generators import with_column_computed_once
from tallyloom.parallel.passes import fold
from tallyloom.parallel.workspace import checkpoint
from tallyloom.sources.files import read_text, write_text

# Each task emits a square matrix of the vector dimension, which takes 32 MB at this limit.
MAX_WIDTH = 2_048


@dataclass(frozen=True)
class WhiteningModel:
    """A whitening model fitted on ``n_vectors`` distinct vectors. Per-dimension ``sums`` are exact for integer input.

    ``components`` has one unit-length row per entry of ``variances``, which is in descending order. ``identity_error``
    is the maximum absolute difference between the covariance of the whitened training vectors and the identity matrix.
    """

    n_vectors: int
    sums: list[int] | list[float]
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float = 0.0

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new JSON file so that later vectors, such as search queries, are whitened identically."""
        write_text(spark, path, json.dumps(asdict(self), default=np.ndarray.tolist))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by ``save``."""
        model = cls(**json.loads(read_text(spark, path)))
        components = np.reshape(
            model.components, (len(model.variances), len(model.sums))
        )
        return replace(
            model, components=components, variances=np.array(model.variances)
        )

    def whiten(self, vectors: np.ndarray) -> np.ndarray:
        """Return the whitened scores for a matrix of row vectors."""
        return _subtract_mean(vectors, self.sums, self.n_vectors) @ (
            self.components.T / np.sqrt(self.variances)
        )

    def transform(self, df: DataFrame, column: str = "embedding") -> DataFrame:
        """Filter to rows with a valid vector of the fitted dimension and add its scores as ``whitened``.

        Duplicate rows and all other columns are preserved. An existing ``whitened`` column is overwritten.
        """
        valid_df = df.filter(
            _is_valid_vector(col(column)) & (size(column) == len(self.sums))
        )
        return valid_df.withColumn("whitened", map_matrix(column, self.whiten))

    def deviation(self, vector: Column) -> Column:
        """Return an integer vector's exact squared distance to the mean, multiplied by ``n_vectors`` squared.

        The result is null on 64-bit overflow.
        """
        n_vectors = lit(self.n_vectors).cast("bigint")
        sums = nested_literal(
            [total if abs(total) < 2**63 else None for total in self.sums],
            "array<bigint>",
        )
        diffs = zip_with(
            vector,
            sums,
            lambda value, total: try_subtract(try_multiply(n_vectors, value), total),
        )
        return aggregate(
            diffs,
            lit(0).cast("bigint"),
            lambda acc, x: try_add(acc, try_multiply(x, x)),
        )


def quantize(df: DataFrame, steps: int, column: str = "embedding") -> DataFrame:
    """Filter to valid vectors and quantize each element to the 64-bit integer ``floor(value * steps)``."""
    quantized = F.transform(column, lambda value: floor(value.cast("double") * steps))
    return with_column_computed_once(
        df.filter(_is_valid_vector(col(column))), column, quantized
    )


def fit_whitening(
    df: DataFrame, n_components: int, column: str = "embedding"
) -> WhiteningModel:
    """Fit up to ``n_components`` leading components on the distinct vectors in an array column of any numeric type.

    Vectors that are null, empty, or contain a null or non-finite element are ignored. If dimensions differ, only
    vectors of the most common dimension are used, with ties going to the smaller. Zero-variance directions cannot be
    whitened and are dropped, so empty input or a single vector produces no components. Components with equal variance
    are still orthogonal.
    """
    distinct_df = checkpoint(
        df.filter(_is_valid_vector(col(column)))
        .select(col(column).alias("vector"))
        .distinct()
    )
    dim = distinct_df.agg(mode(size("vector"), deterministic=True)).first()[0]
    if dim is None:
        return WhiteningModel(0, [], np.zeros((0, 0)), np.zeros(0), 0.0)
    if dim > MAX_WIDTH:
        raise ModelTooLargeError(f"vectors of {dim} entries are wider than {MAX_WIDTH}")
    train_df = distinct_df.filter(size("vector") == dim)

    n_vectors, sums = fold(
        train_df, lambda vectors: (len(vectors), _column_sums(vectors))
    )
    sums = sums.tolist()
    covariance = (
        fold(
            train_df,
            lambda vectors: _gram_matrix(_subtract_mean(vectors, sums, n_vectors)),
        )
        / n_vectors
    )
    variances, components = leading_eigenpairs(covariance, n_components)
    model = WhiteningModel(
        n_vectors, sums, components, variances, float(covariance.trace())
    )

    def compute_moments(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        scores = model.whiten(vectors)
        return scores.sum(axis=0), _gram_matrix(scores)

    mean, second_moment = (
        total / n_vectors for total in fold(train_df, compute_moments)
    )
    error = np.abs(second_moment - np.outer(mean, mean) - np.eye(len(mean))).max(
        initial=0
    )
    return replace(model, identity_error=float(error))


def _is_valid_vector(vector: Column) -> Column:
    """Check that a vector is non-empty and has only finite, non-null elements.

    Spark orders NaN above infinity, and ``array_contains`` returns null if it finds no match in an array with a null.
    """
    values = vector.cast("array<double>")
    return (array_max(values) < np.inf) & ~array_contains(values, -np.inf)


def _column_sums(vectors: np.ndarray) -> np.ndarray:
    if vectors.dtype.kind == "f":
        return vectors.sum(axis=0, dtype=float)
    high_bits, low_bits = np.divmod(vectors.astype(np.int64), 1 << 32)
    return (high_bits.sum(axis=0).astype(object) << 32) + low_bits.sum(axis=0).astype(
        object
    )


def _subtract_mean(vectors: np.ndarray, sums: list, n_vectors: int) -> np.ndarray:
    """Centre the vectors, subtracting the mean's integer part first to avoid precision loss with a large offset."""
    int_parts = [round(total / n_vectors) for total in sums]
    frac_parts = [
        (total - int_part * n_vectors) / n_vectors
        for total, int_part in zip(sums, int_parts)
    ]
    return vectors - np.array(int_parts, float) - np.array(frac_parts)


def _gram_matrix(matrix: np.ndarray) -> np.ndarray:
    return matrix.T @ matrix
