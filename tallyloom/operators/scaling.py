"""Feature scaling and polynomial expansion.

Fitting and transforming are separate, so a scaler fitted on training data can be applied to other data. The similarly
named ``pyspark.ml`` classes are not used because they divide by the sample standard deviation, do not interpolate
quantiles, map a constant feature to 0.5 and order polynomial terms differently.
"""

from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallyloom.functions.vectors import array_from_exprs, literal
from tallyloom.operators.features import get_num_features, with_features
from tallyloom.operators.profile import (
    approximate_quartiles,
    exact_quantiles,
    feature_stats,
)


@dataclass(frozen=True)
class Scaler:
    """Maps each feature to ``(x - centre) / spread - shift``. A spread of 0 is treated as 1."""

    centre: np.ndarray
    spread: np.ndarray
    shift: float = 0.0

    @property
    def divisor(self) -> np.ndarray:
        return np.where(self.spread == 0, 1, self.spread)

    def transform(self, rows: DataFrame) -> DataFrame:
        """Replace the features with their scaled values. Values outside the fitted range are not clipped."""
        scaled = array_from_exprs(
            f"(features[{pos}] - {literal(centre)}) / {literal(divisor)} - {literal(self.shift)}"
            for pos, (centre, divisor) in enumerate(zip(self.centre, self.divisor))
        )
        return with_features(rows, scaled, len(self.centre))


def fit_standard(rows: DataFrame) -> Scaler:
    """Fit a scaler that gives each feature mean 0 and population standard deviation 1."""
    stats = feature_stats(rows)
    return Scaler(stats.mean, stats.std)


def fit_minmax(rows: DataFrame) -> Scaler:
    """Fit a scaler that maps each feature to the range [0, 1]."""
    stats = feature_stats(rows)
    return Scaler(stats.minimum, stats.maximum - stats.minimum)


def fit_robust(rows: DataFrame, rank_error: float = 0) -> Scaler:
    """Fit a scaler that gives each feature median 0 and interquartile range 1.

    A positive ``rank_error`` uses approximate quartiles, which take one pass instead of three.
    """
    if rank_error:
        estimates = sorted(approximate_quartiles(rows, rank_error).collect())
        quartiles = np.array(
            [[e.q1, e.median, e.q3] for e in estimates]
            or np.zeros((get_num_features(rows), 3))
        ).T
    else:
        quartiles = exact_quantiles(rows)
    q1, median, q3 = quartiles
    return Scaler(median, q3 - q1)


def fit_nonnegative_scaler(rows: DataFrame) -> Scaler:
    """Fit a scaler that gives each feature unit variance, then applies a common shift so the global minimum is 0."""
    stats = feature_stats(rows)
    unshifted = Scaler(np.zeros_like(stats.std), stats.std)
    return Scaler(
        unshifted.centre, unshifted.spread, (stats.minimum / unshifted.divisor).min()
    )


def normalize_l2(rows: DataFrame) -> DataFrame:
    """Scale each feature vector to unit L2 norm. Zero vectors are left unchanged."""
    n_features = get_num_features(rows)
    # Divide by the maximum absolute value first to avoid overflow or underflow when squaring.
    max_abs_df = rows.withColumn(
        "peak", expr("nullif(greatest(array_max(features), -array_min(features)), 0D)")
    )
    sum_of_squares = " + ".join(
        f"(features[{pos}] / peak) * (features[{pos}] / peak)"
        for pos in range(n_features)
    )
    norm_df = max_abs_df.withColumn("length", expr(f"sqrt({sum_of_squares})"))
    normalized = array_from_exprs(
        f"coalesce(features[{pos}] / peak / length, 0D)" for pos in range(n_features)
    )
    return with_features(norm_df, normalized, n_features).drop("peak", "length")


def polynomial_terms(n_features: int, degree: int = 2) -> list[tuple[int, ...]]:
    """Return each term's feature indices, ordered by degree and then lexicographically. Excludes the constant term."""
    return [
        term
        for d in range(1, degree + 1)
        for term in combinations_with_replacement(range(n_features), d)
    ]


def term_names(n_features: int, degree: int = 2) -> list[str]:
    """Return term names such as ``f2`` and ``f2*f12``, in the order of ``polynomial_terms``."""
    return [
        "*".join(f"f{pos}" for pos in term)
        for term in polynomial_terms(n_features, degree)
    ]


def polynomial_features(rows: DataFrame, degree: int = 2) -> DataFrame:
    """Replace the features with their polynomial expansion up to ``degree``."""
    terms = polynomial_terms(get_num_features(rows), degree)
    return with_features(
        rows,
        array_from_exprs(
            " * ".join(f"features[{pos}]" for pos in term) for term in terms
        ),
        len(terms),
    )
