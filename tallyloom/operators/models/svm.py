"""Soft-margin support vector classifiers with a linear kernel or a Gaussian kernel of any bandwidth.

A wide kernel matrix is approximately low-rank, so a linear classifier is fitted on ``KernelMap`` features. A narrow
kernel matrix is sparse instead, so its classifier is stored as a DataFrame of support vectors; see ``kernel_cells``.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    greatest,
    inline,
    lit,
    struct,
)

from tallyloom.operators.features import get_num_features
from tallyloom.operators.models.duels import Duels
from tallyloom.operators.models.hinge import fit_newton
from tallyloom.operators.models.kernel_cells import SvmProblem, solve_in_cells
from tallyloom.operators.models.kernel_map import (
    KernelAccuracy,
    KernelMap,
    fit_kernel_maps,
)
from tallyloom.operators.models.logistic import Hyperplane
from tallyloom.operators.neighbors.kernel_sums import kernel_sums
from tallyloom.parallel.passes import CachedBlocks
from tallyloom.parallel.threads import run_concurrently
from tallyloom.parallel.workspace import checkpoint

MARGIN_TOLERANCE = 1e-3


def fit_linear_svms(df: DataFrame, costs: Sequence[float]) -> list[Hyperplane]:
    """Fit one linear SVM per cost C on labels 0 and 1, sharing passes over the data.

    Each minimises half the squared norm of its weights plus C times the total hinge loss. The intercept is unpenalised.
    """
    n_features = get_num_features(df)
    with CachedBlocks(df.select("features", "label")) as blocks:
        feature_sums, n_positive = blocks.fold(
            lambda points, labels: (points.sum(axis=0), labels.sum())
        ) or (0, 0)
        if n_positive in (0, blocks.rows):
            return [
                Hyperplane(np.zeros(n_features), 1.0 if n_positive else -1.0)
                for _ in costs
            ]
        mean = feature_sums / blocks.rows
        n_models = len(costs)

        def build_problems(
            points: np.ndarray, labels: np.ndarray
        ) -> list[tuple[np.ndarray, np.ndarray]]:
            return [
                (
                    np.insert(points - mean, 0, 1, axis=1),
                    np.tile(2.0 * labels - 1, (n_models, 1)),
                )
            ]

        result = fit_newton(
            blocks, build_problems, np.array(costs, float), n_features + 1
        )
    return [
        Hyperplane(coef[1:], coef[0] - coef[1:] @ mean, bool(converged))
        for coef, converged in zip(*result)
    ]


def evaluate_hyperplanes(
    df: DataFrame, planes: Sequence[Hyperplane], costs: Sequence[float]
) -> DataFrame:
    """Return ``c, n_rows, weights, intercept, objective, accuracy`` for each hyperplane, computed in a single scan."""
    summaries = []
    for plane, cost in zip(planes, costs, strict=True):
        margin = plane.margin()
        loss = F.sum(greatest(lit(0.0), 1 - (2 * col("label") - 1) * margin))
        fields = {
            "c": lit(float(cost)),
            "n_rows": count("*"),
            "weights": lit(plane.weights),
            "intercept": lit(float(plane.intercept)),
            "objective": float(plane.weights @ plane.weights) / 2
            + cost * coalesce(loss, lit(0.0)),
            "accuracy": avg(((margin > 0) == (col("label") == 1)).cast("int")),
        }
        summaries.append(struct(*(field.alias(name) for name, field in fields.items())))
    return df.agg(array(*summaries).alias("planes")).select(inline("planes"))


class KernelClassifier:
    """Base class for fitted wide-kernel and narrow-kernel classifiers."""

    duels: Duels
    converged: bool

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the ``predicted`` label and a ``decision`` value: the mean margin of that label over the others."""
        raise NotImplementedError

    def with_margin(self, df: DataFrame) -> DataFrame:
        """Add a ``margin`` column that is positive for class 1. The model must be trained on labels 0 and 1."""
        decision = col("decision") if len(self.duels.classes) > 1 else lit(1.0)
        return (
            self.transform(df)
            .withColumn("margin", (2 * col("predicted") - 1) * decision)
            .drop("decision")
        )


@dataclass(frozen=True)
class KernelSvm(KernelClassifier):
    """A fitted kernel classifier. ``weights`` has one row per class pair, in the feature space of ``kernel_map``."""

    kernel_map: KernelMap
    duels: Duels
    weights: np.ndarray
    converged: bool = True

    @classmethod
    def fit(
        cls, blocks: CachedBlocks, kernel_map: KernelMap, ovo: Duels, c: float
    ) -> Self:
        """Fit on blocks whose first columns are ``id``, ``features`` and ``label``."""

        def build_problems(
            ids: np.ndarray, points: np.ndarray, labels: np.ndarray, *_: np.ndarray
        ) -> list[tuple]:
            return [(kernel_map.design(points), ovo.sides(labels))]

        result = fit_newton(
            blocks, build_problems, np.full(len(ovo.signs), float(c)), kernel_map.width
        )
        return cls(kernel_map, ovo, result.weights, bool(result.converged.all()))

    @classmethod
    def untrained(cls, n_features: int) -> Self:
        """Return the fallback model for empty training data, which always predicts 0."""
        constant_map = KernelMap(
            1.0,
            np.zeros((1, n_features)),
            np.zeros((1, 1)),
            np.ones(1),
            np.ones(1),
            0.0,
        )
        return cls(constant_map, Duels([0]), np.zeros((0, 1)))

    def transform(self, df: DataFrame) -> DataFrame:
        return self.duels.decide(
            df, "features", self.kernel_map.on_landmarks(self.weights).design
        )


@dataclass(frozen=True)
class NarrowKernelSvm(KernelClassifier):
    """A fitted kernel classifier. ``support`` holds support vectors as ``id, features`` and per-pair ``weights``."""

    gamma: float
    duels: Duels
    support: DataFrame
    intercepts: np.ndarray
    converged: bool

    @classmethod
    def fit_each(
        cls, df: DataFrame, ovo: Duels, c: float, gammas: Sequence[float]
    ) -> dict[float, Self]:
        """Fit one model per gamma, sharing passes over the data."""
        solutions = solve_in_cells(
            df.withColumn("fold", lit(0)),
            ovo,
            [SvmProblem(c, gamma) for gamma in gammas],
        )
        return {
            problem.gamma: cls(
                problem.gamma,
                ovo,
                checkpoint(result.support()),
                result.intercepts,
                result.converged,
            )
            for problem, result in solutions.items()
        }

    def transform(self, df: DataFrame) -> DataFrame:
        sums_df = kernel_sums(df, self.support, self.gamma, len(self.intercepts))
        return self.duels.decide(
            sums_df, "sums", partial(np.add, self.intercepts)
        ).drop("sums")


def fit_kernel_svm(
    df: DataFrame, c: float, gamma: float, accuracy: KernelAccuracy = KernelAccuracy()
) -> KernelClassifier:
    """Fit a classifier with the RBF kernel ``exp(-gamma * squared distance)`` on any small set of integer labels."""
    return fit_kernel_svms(df, c, [gamma], accuracy)[gamma]


def fit_kernel_svms(
    df: DataFrame,
    c: float,
    gammas: Sequence[float],
    accuracy: KernelAccuracy = KernelAccuracy(),
) -> dict[float, KernelClassifier]:
    """Fit one classifier per gamma as in ``fit_kernel_svm``, sharing passes over the data."""
    ovo = Duels.among(df)
    with CachedBlocks(df.select("id", "features", "label")) as blocks:
        if not blocks.rows:
            return dict.fromkeys(gammas, KernelSvm.untrained(get_num_features(df)))
        maps = fit_kernel_maps(blocks, gammas, accuracy)
        narrow_job = partial(
            NarrowKernelSvm.fit_each,
            df,
            ovo,
            c,
            [gamma for gamma in gammas if gamma not in maps],
        )
        wide_jobs = (
            partial(KernelSvm.fit, blocks, kernel_map, ovo, c)
            for kernel_map in maps.values()
        )
        narrow_models, *wide_models = run_concurrently(
            df.sparkSession, [narrow_job, *wide_jobs]
        )
    models = narrow_models | dict(zip(maps, wide_models))
    return {gamma: models[gamma] for gamma in gammas}


def support_vectors(scored_df: DataFrame) -> DataFrame:
    """Return ``id, side, signed_margin`` for rows on or inside the ``margin``. Labels must be 0 or 1."""
    signed_df = scored_df.selectExpr(
        "id", "2 * label - 1 side", "(2 * label - 1) * margin signed_margin"
    )
    return signed_df.filter(col("signed_margin") <= 1 + MARGIN_TOLERANCE)
