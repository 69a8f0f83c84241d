"""Principal component analysis (PCA) in a single pass over a feature table.

Unlike ``pyspark.ml``, this centres the scores, uses deterministic signs, and supports whitening and inverse transforms.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, posexplode

from tallyloom.functions.arrays import matrix_to_list_array
from tallyloom.functions.vectors import affine_transform
from tallyloom.operators.decomposition.reconstruction import reconstruct
from tallyloom.operators.features import get_num_features, with_features
from tallyloom.parallel.passes import fold
from tallyloom.parallel.small import local_table

Scatter = tuple[int, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class PcaModel:
    """PCA model. ``components`` holds one unit vector per row, by descending population ``variance`` of the scores."""

    n_rows: int
    mean: np.ndarray
    components: np.ndarray
    variance: np.ndarray
    total_variance: float

    @classmethod
    def from_axes(
        cls,
        n_rows: int,
        mean: np.ndarray,
        axes: np.ndarray,
        variance: np.ndarray,
        total_variance: float,
    ) -> Self:
        """Build a model, making each axis's largest loading positive and zeroing variances within rounding error."""
        variance = np.where(
            variance > 10 * len(mean) * np.finfo(float).eps * variance[0], variance, 0
        )
        signs = np.sign(axes[np.arange(len(axes)), np.abs(axes).argmax(axis=1)])
        return cls(n_rows, mean, axes * signs[:, None], variance, total_variance)

    def leading(self, n_components: int) -> Self:
        """Return a copy truncated to the top ``n_components``, so one fit can be reused for any component count."""
        return replace(
            self,
            components=self.components[:n_components],
            variance=self.variance[:n_components],
        )

    @property
    def whitening(self) -> np.ndarray:
        """Scale factors that give each score a sample standard deviation of 1, or 0 if it has no variance."""
        std = np.sqrt(self.variance * self.n_rows / max(1, self.n_rows - 1))
        return np.divide(1, std, out=np.zeros_like(std), where=std > 0)

    def transform(self, rows: DataFrame, whiten: bool = False) -> DataFrame:
        """Replace the features with their principal component scores."""
        weights = self.components.T * (self.whitening if whiten else 1)
        return with_features(
            rows,
            affine_transform("features", weights, origin=self.mean),
            len(self.components),
        )

    def inverse_transform(self, scores: DataFrame) -> DataFrame:
        """Map unwhitened scores, such as cluster centres, back to the original feature space."""
        return with_features(
            scores,
            affine_transform("features", self.components, offset=self.mean),
            len(self.mean),
        )

    def scores(self, rows: DataFrame) -> DataFrame:
        """Return ``id, component, score, whitened`` for every row and component."""
        exploded = self.transform(rows).select(
            "id", posexplode("features").alias("component", "score")
        )
        return exploded.withColumn(
            "whitened", col("score") * lit(self.whitening)[col("component")]
        )

    def restore(self, points: np.ndarray) -> np.ndarray:
        """Project each point onto the components and map it back to the original feature space."""
        return (points - self.mean) @ self.components.T @ self.components + self.mean

    def reconstruct(self, rows: DataFrame, ranks: Sequence[int]) -> DataFrame:
        """Reconstruct every row with each component count in ``ranks``."""
        return reconstruct(rows, {rank: self.leading(rank).restore for rank in ranks})

    def axes(self, spark: SparkSession) -> DataFrame:
        """Return ``component, loadings, score_std, variance_share`` per axis. The share is null for constant data."""
        columns = {
            "component": np.arange(len(self.variance), dtype=np.int32),
            "loadings": matrix_to_list_array(self.components),
            "score_std": np.sqrt(self.variance),
            "variance_share": pa.array(
                self.variance / (self.total_variance or np.nan), from_pandas=True
            ),
        }
        return spark.createDataFrame(pa.table(columns))

    def loadings(self, spark: SparkSession) -> DataFrame:
        """Return one row per ``component`` and feature ``pos``, with the score std and explained variance ratio."""
        variance_ratios = self.variance / (self.total_variance or 1)
        rows = (
            (
                component,
                pos,
                loading,
                self.mean[pos],
                np.sqrt(self.variance[component]),
                variance_ratios[component],
            )
            for (component, pos), loading in np.ndenumerate(
                self.components if self.n_rows else []
            )
        )
        schema = "component int, pos int, loading double, mean double, score_std double, variance_share double"
        return local_table(spark, rows, schema)


def fit_pca(rows: DataFrame) -> PcaModel:
    """Fit all principal axes of the centred, unscaled features. Each axis's largest-magnitude loading is positive."""
    n_features = get_num_features(rows)
    empty = (0, np.zeros(n_features), np.zeros((n_features, n_features)))
    n_rows, mean, scatter = (
        fold(rows.select("features"), _scatter, _merge_scatter) or empty
    )
    covariance = scatter / max(1, n_rows)
    variance, axes = np.linalg.eigh(covariance)
    return PcaModel.from_axes(
        n_rows, mean, axes.T[::-1], variance[::-1], covariance.trace()
    )


def _scatter(points: np.ndarray) -> Scatter:
    # Subtract the first row so that a constant feature centres to exactly 0.
    shifted = points - points[0]
    offset = shifted.mean(axis=0)
    shifted -= offset
    return len(points), points[0] + offset, shifted.T @ shifted


def _merge_scatter(left: Scatter, right: Scatter) -> Scatter:
    """Merge two centred summaries, avoiding the cancellation of raw sums of squares (Chan, Golub and LeVeque 1979)."""
    (n_left, left_mean, left_scatter), (n_right, right_mean, right_scatter) = (
        left,
        right,
    )
    n_rows = n_left + n_right
    delta = right_mean - left_mean
    between_scatter = np.outer(delta, delta) * (n_left * n_right / n_rows)
    return (
        n_rows,
        left_mean + delta * (n_right / n_rows),
        left_scatter + right_scatter + between_scatter,
    )
