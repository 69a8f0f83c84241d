"""Least squares and ridge regression on linear or polynomial terms.

The triangular QR factor R of the matrix [1, terms, label] is sufficient to fit or score a model on a set of rows.
Factors of two sets merge into that of their union (tall-skinny QR, Demmel et al. 2012), so one pass serves any number
of penalties and folds. Unlike the normal equations of ``pyspark.ml``, R does not square the condition number, which
matters for polynomial terms, and it yields the minimum-norm solution when terms are collinear.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import asc, desc, lit, row_number

from tallyloom.functions.arrays import chunk_rows, group_indices_by_key
from tallyloom.functions.vectors import affine_transform, map_matrix
from tallyloom.operators.features import get_num_features
from tallyloom.operators.scaling import Scaler, polynomial_terms, term_names
from tallyloom.parallel.passes import fold
from tallyloom.parallel.small import local_table

# Singular values below this threshold, relative to the norm of the terms, are treated as rounding noise.
NOISE_TOLERANCE = 1e-13


@dataclass(frozen=True)
class Terms:
    """Polynomial expansion, up to ``degree``, of the features scaled by ``scaler``."""

    scaler: Scaler
    degree: int = 1

    @classmethod
    def plain(cls, n_features: int) -> Self:
        """Return the identity expansion, which leaves the features unchanged."""
        return cls(Scaler(np.zeros(n_features), np.ones(n_features)))

    @property
    def names(self) -> list[str]:
        return term_names(len(self.scaler.centre), self.degree)

    def expand(self, points: np.ndarray) -> np.ndarray:
        """Expand the points into one column per term, in the order of ``names``."""
        scaled = np.ascontiguousarray(
            ((points - self.scaler.centre) / self.scaler.divisor - self.scaler.shift).T
        )
        return np.array(
            [
                scaled[list(term)].prod(axis=0)
                for term in polynomial_terms(len(scaled), self.degree)
            ]
        ).T

    def factor(self, points: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Compute the R factor of a batch of rows."""
        design = np.vstack([np.ones(len(points)), self.expand(points).T, labels]).T
        return combine(*map(combine, chunk_rows(design, design.shape[1])))


@dataclass(frozen=True)
class LinearModel:
    """Predicts the intercept plus the weighted sum of a row's terms."""

    terms: Terms
    weights: np.ndarray
    intercept: float

    @classmethod
    def solve(cls, terms: Terms, factor: np.ndarray | None, alpha: float = 0) -> Self:
        """Minimise the sum of squared errors plus ``alpha * ||weights||^2``. The intercept is not penalised."""
        if factor is None:
            return cls(terms, np.zeros(len(terms.names)), 0.0)
        # The first row of R gives the means, and the remaining rows are the R factor of the centred columns.
        means = factor[0, 1:] / factor[0, 0]
        centred = factor[1:, 1:]
        n_terms = factor.shape[1] - 2
        if alpha > 0:
            penalised = combine(centred, np.sqrt(alpha) * np.eye(n_terms, n_terms + 1))[
                :n_terms
            ]
            weights = np.linalg.solve(penalised[:, :-1], penalised[:, -1])
        else:
            u, singular_values, vt = np.linalg.svd(centred[:, :-1], full_matrices=False)
            nonzero = singular_values > NOISE_TOLERANCE * np.linalg.norm(
                factor[:, 1:-1]
            )
            weights = (centred[:, -1] @ u[:, nonzero] / singular_values[nonzero]) @ vt[
                nonzero
            ]
        return cls(terms, weights, means[-1] - means[:-1] @ weights)

    def r2(self, factor: np.ndarray | None) -> float | None:
        """Return R-squared on the rows summarised by ``factor``, or None for empty input or constant labels."""
        if factor is None or np.linalg.norm(factor[1:, -1]) <= NOISE_TOLERANCE * abs(
            factor[0, -1]
        ):
            return None
        residuals = factor @ np.concatenate([[self.intercept], self.weights, [-1]])
        return float(1 - residuals @ residuals / (factor[1:, -1] @ factor[1:, -1]))

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the ``predicted`` column."""
        scaler = self.terms.scaler
        if self.terms.degree == 1:
            offset = self.intercept - scaler.shift * self.weights.sum()
            predicted = affine_transform(
                "features",
                (self.weights / scaler.divisor)[:, None],
                scaler.centre,
                offset,
            )
        else:
            predicted = map_matrix(
                "features",
                lambda x: self.terms.expand(x) @ self.weights[:, None] + self.intercept,
            )
        return df.withColumn("predicted", predicted[0])

    def coefficients(self, spark: SparkSession) -> DataFrame:
        """Return a ``pos, term, weight`` row for each term, excluding the intercept."""
        rows = zip(range(len(self.weights)), self.terms.names, self.weights)
        return local_table(spark, rows, "pos int, term string, weight double")


def combine(*factors: np.ndarray) -> np.ndarray:
    """Merge the R factors of several sets of rows into the R factor of their union."""
    return np.linalg.qr(np.vstack(factors), mode="r")


def combine_present(*factors: np.ndarray | None) -> np.ndarray | None:
    """Merge R factors, where None represents an empty set of rows."""
    present = [factor for factor in factors if factor is not None]
    return combine(*present) if len(present) > 1 else next(iter(present), None)


def combine_by_key(left: dict, right: dict) -> dict:
    """Merge two dictionaries of R factors by key."""
    return left | {
        key: combine_present(left.get(key), factor) for key, factor in right.items()
    }


def compute_factor(df: DataFrame, terms: Terms) -> np.ndarray | None:
    """Return the R factor of a labelled feature table, or None if it is empty. Terms are expanded on the executors."""
    return fold(df.select("features", "label"), terms.factor, combine)


def compute_factors_by(df: DataFrame, key: Column, terms: Terms) -> dict:
    """Compute an R factor per value of a low-cardinality numeric or boolean key, such as a fold, in one pass."""

    def compute_batch_factors(
        points: np.ndarray, labels: np.ndarray, keys: np.ndarray
    ) -> dict:
        return {
            keys[idx[0]].item(): terms.factor(points[idx], labels[idx])
            for idx in group_indices_by_key(keys)
        }

    return (
        fold(
            df.select("features", "label", key.alias("key")),
            compute_batch_factors,
            combine_by_key,
        )
        or {}
    )


def fit_linear(
    df: DataFrame, alpha: float = 0, terms: Terms | None = None
) -> LinearModel:
    """Fit least squares, or ridge regression if ``alpha`` is positive, in one pass."""
    terms = terms or Terms.plain(get_num_features(df))
    return LinearModel.solve(terms, compute_factor(df, terms), alpha)


def extreme_coefficients(weights: DataFrame, n: int = 25) -> DataFrame:
    """Return the ``n`` 'lowest' and ``n`` 'highest' rows of a ``term, weight`` table, ranked from 1 per ``side``."""
    ranked_dfs = []
    for side, order in (
        ("lowest", [asc("weight"), "term"]),
        ("highest", [desc("weight"), "term"]),
    ):
        rank = row_number().over(Window.orderBy(*order)).alias("rank")
        ranked_dfs.append(
            weights.orderBy(*order)
            .limit(n)
            .select(lit(side).alias("side"), rank, "term", "weight")
        )
    return ranked_dfs[0].unionByName(ranked_dfs[1])
