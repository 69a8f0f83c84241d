"""Binary logistic regression: fit a single model with ``pyspark.ml``, or many small models in shared passes."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp

from tallyloom.functions.arrays import group_indices_by_key
from tallyloom.functions.vectors import affine_transform
from tallyloom.operators.features import get_num_features
from tallyloom.parallel.passes import CachedBlocks

log = logging.getLogger(__name__)

# With a single class, the optimal intercept is infinite. This value gives the same probabilities to double precision.
SATURATION_MARGIN = 40.0
MAX_PASSES = 300
NEWTON_TOLERANCE = 1e-8


@dataclass(frozen=True)
class Hyperplane:
    """A linear classifier that predicts 1 for rows with a positive margin."""

    weights: np.ndarray
    intercept: float
    converged: bool = True

    def margin(self) -> Column:
        """Return the intercept plus the weighted sum of a row's features."""
        return affine_transform(
            "features", self.weights[:, None], offset=self.intercept
        )[0]

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the ``margin`` and ``predicted`` columns."""
        return df.withColumn("margin", self.margin()).withColumn(
            "predicted", (col("margin") > 0).cast("int")
        )


class LogisticModel(Hyperplane):
    """A hyperplane whose margin is the log-odds of label 1."""

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``margin``, ``predicted`` and the ``probability`` of label 1."""
        return (
            super()
            .transform(df)
            .withColumn("probability", 1 / (1 + exp(-col("margin"))))
        )


def fit_logistic(df: DataFrame, c: float = 1.0) -> LogisticModel:
    """Fit a model to 0/1 labels by minimising ``||weights||^2 / 2`` plus ``c`` times the total log loss."""
    n_rows = df.count()
    if n_rows == 0:
        return LogisticModel(np.zeros(get_num_features(df)), 0.0)
    # Spark averages the loss instead of summing it, and by default penalises the weights of standardised features.
    estimator = LogisticRegression(
        family="binomial",
        regParam=1 / (c * n_rows),
        standardization=False,
        tol=1e-9,
        maxIter=MAX_PASSES,
    )
    model = estimator.fit(
        df.select(array_to_vector("features").alias("features"), "label")
    )
    intercept = np.nan_to_num(
        model.intercept, posinf=SATURATION_MARGIN, neginf=-SATURATION_MARGIN
    )
    return LogisticModel(
        model.coefficients.toArray(),
        float(intercept),
        model.summary.totalIterations < MAX_PASSES,
    )


def fit_logistic_groups(
    df: DataFrame, n_features: int, n_groups: int, costs: Sequence[float]
) -> np.ndarray:
    """Return the intercept and weights that minimise the ``fit_logistic`` objective for each cost and group.

    ``df`` holds the features, label and group index. All models take a Newton step in each pass,
    and backtrack by halving it if the objective increased.
    """
    weights, step = np.zeros((2, len(costs), n_groups, n_features + 1))
    costs = np.reshape(costs, (-1, 1))
    l2_mask = np.arange(n_features + 1) > 0
    best_objective = np.full(step.shape[:2], np.inf)
    with CachedBlocks(df) as blocks:
        for _ in range(MAX_PASSES if blocks.rows else 0):
            trial = weights + step
            loss, loss_gradient, hessian = blocks.fold(partial(_newton_sums, trial))
            objective = costs * loss + np.square(trial[..., 1:]).sum(axis=2) / 2
            gradient = costs[..., None] * loss_gradient + l2_mask * trial
            newton_step = -np.linalg.solve(
                costs[..., None, None] * hessian + np.diag(l2_mask + 1e-12),
                gradient[..., None],
            )
            tolerance, newton_step = (
                NEWTON_TOLERANCE * (1 + objective),
                newton_step[..., 0],
            )
            accepted = objective <= best_objective + tolerance
            weights[accepted], best_objective[accepted] = (
                trial[accepted],
                objective[accepted],
            )
            step = np.where(accepted[..., None], newton_step, step / 2)
            if (
                accepted.all()
                and (-np.vecdot(gradient, newton_step) <= tolerance).all()
            ):
                return weights + step
    if blocks.rows:
        log.warning("logistic models did not converge in %d passes", MAX_PASSES)
    return weights


def _newton_sums(
    weights: np.ndarray, points: np.ndarray, labels: np.ndarray, groups: np.ndarray
) -> tuple:
    """Compute the total log loss, its gradient and its Hessian for each cost and group."""
    loss, gradient, hessian = (
        np.zeros(weights.shape[:2] + weights.shape[2:] * order) for order in range(3)
    )
    for indices in group_indices_by_key(groups):
        group = groups[indices[0]]
        design = np.insert(points[indices], 0, 1, axis=1)
        margins = weights[:, group] @ design.T
        probabilities = (1 + np.tanh(margins / 2)) / 2
        loss[:, group] = np.logaddexp(0, (1 - 2 * labels[indices]) * margins).sum(
            axis=1
        )
        gradient[:, group] = (probabilities - labels[indices]) @ design
        hessian[:, group] = (
            (probabilities * (1 - probabilities))[:, None] * design.T @ design
        )
    return loss, gradient, hessian
