"""Cross-validation of ridge models over penalties and polynomial degrees, using one matrix factor per fold."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col

from tallyloom.operators.models.linear import (
    LinearModel,
    Terms,
    combine,
    compute_factors_by,
)
from tallyloom.operators.profile import feature_stats_by
from tallyloom.operators.scaling import Scaler, polynomial_terms
from tallyloom.parallel.small import local_table

SCORE_SCHEMA = "alpha double, degree int, fold int, score double"


def ridge_scores(
    folds_df: DataFrame, n_folds: int, alphas: Sequence[float]
) -> DataFrame:
    """Return the held-out R-squared of ridge models of degree 1 and 2, as ``alpha, degree, fold, score``.

    Features are min-max scaled using the training rows only. Rescaling is linear in the terms, so it is applied to the
    per-fold factors without another pass over the data.
    """
    stats = feature_stats_by(folds_df, "fold", range(n_folds))
    nonempty_folds = [fold for fold in range(n_folds) if stats[fold].rows]
    if len(nonempty_folds) < 2:
        return local_table(folds_df.sparkSession, [], SCORE_SCHEMA)
    mins = np.array([s.minimum for s in stats])
    maxs = np.array([s.maximum for s in stats])
    centre = np.median(mins[nonempty_folds], axis=0)
    base_terms = Terms(
        Scaler(centre, np.median(maxs[nonempty_folds], axis=0) - centre), degree=2
    )
    factors = compute_factors_by(folds_df, col("fold"), base_terms)

    scores = []
    for held_out in nonempty_folds:
        train_folds = [fold for fold in nonempty_folds if fold != held_out]
        scaler = Scaler(
            mins[train_folds].min(axis=0),
            maxs[train_folds].max(axis=0) - mins[train_folds].min(axis=0),
        )
        for terms in (Terms(scaler, 1), Terms(scaler, 2)):
            rescaling = _rescaling_matrix(base_terms, terms)
            train, test = (
                combine(*(factors[fold] @ rescaling for fold in train_folds)),
                factors[held_out] @ rescaling,
            )
            scores += [
                (a, terms.degree, held_out, LinearModel.solve(terms, train, a).r2(test))
                for a in alphas
            ]
    return local_table(folds_df.sparkSession, scores, SCORE_SCHEMA)


def score_matrix(
    scores: DataFrame, index_col: str, pivot_col: str, values: Sequence
) -> DataFrame:
    """Pivot the mean ``score`` by two parameters, with one ``<pivot_col>_<value>`` column per value."""
    pivoted_df = (
        scores.groupBy(index_col).pivot(pivot_col, list(values)).agg(avg("score"))
    )
    return pivoted_df.toDF(index_col, *(f"{pivot_col}_{value}" for value in values))


def _rescaling_matrix(source: Terms, target: Terms) -> np.ndarray:
    """Build the matrix that maps the [1, terms, label] columns of the degree-2 ``source`` to those of ``target``."""
    n_features = len(source.scaler.centre)
    # Row i + 1 expresses target feature i as an affine function of the source features. Row 0 is the constant term.
    affine = np.diag([1, *(source.scaler.divisor / target.scaler.divisor)])
    affine[1:, 0] = (
        source.scaler.centre - target.scaler.centre
    ) / target.scaler.divisor
    affine[1:][target.scaler.spread == 0] = 0

    def get_index_pairs(degree: int) -> np.ndarray:
        """Return the indices of the two ``affine`` rows whose product gives each column, padded with the constant."""
        return (
            np.array(
                [
                    (-1, -1, *term)[-2:]
                    for term in [(), *polynomial_terms(n_features, degree)]
                ]
            ).T
            + 1
        )

    (a, b), (i, j) = get_index_pairs(2)[:, :, None], get_index_pairs(target.degree)
    rescaling = np.pad(
        affine[i, a] * affine[j, b] + (a != b) * affine[i, b] * affine[j, a], (0, 1)
    )
    rescaling[-1, -1] = 1
    return rescaling
