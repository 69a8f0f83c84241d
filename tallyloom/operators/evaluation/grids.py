"""Evenly spaced grids over two features, for mapping a model's decision regions."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, greatest, lag, lead

from tallyloom.functions.vectors import literal
from tallyloom.operators.features import with_features
from tallyloom.operators.profile import feature_stats


@dataclass(frozen=True)
class Grid:
    """A 2D grid with ``size`` values per axis, from ``low`` to ``high`` inclusive."""

    low: np.ndarray
    high: np.ndarray
    size: int

    @classmethod
    def around(cls, df: DataFrame, size: int, padding: float | None = None) -> Self:
        """Build a grid over two features, padded by half their pooled std by default. Empty input gives an empty grid."""
        stats = feature_stats(df)
        padding = stats.pooled_std / 2 if padding is None else padding
        return cls(
            stats.minimum - padding, stats.maximum + padding, size if stats.rows else 0
        )

    @property
    def axes(self) -> list[np.ndarray]:
        """The coordinates along the x and y axes."""
        return [
            np.linspace(low, high, self.size) for low, high in zip(self.low, self.high)
        ]

    def points(self, spark: SparkSession) -> DataFrame:
        """Return the grid as a feature table with indices ``i`` and ``j`` and coordinates ``x`` and ``y``."""
        last = max(1, self.size - 1)
        index_df = spark.range(self.size**2).selectExpr(
            "id", f"int(id DIV {last + 1}) i", f"int(id % {last + 1}) j"
        )
        coordinates = (
            f"IF({index} = {last}, {literal(high)}, {index} * {literal((high - low) / last)} + {literal(low)}) {name}"
            for index, name, low, high in zip(
                "ij", "xy", self.low, self.high, strict=True
            )
        )
        return with_features(index_df.selectExpr("*", *coordinates), array("x", "y"), 2)


def linspace_over_feature(df: DataFrame, size: int) -> DataFrame:
    """Return a feature table of ``size`` evenly spaced points spanning the range of a single-feature table."""
    stats = feature_stats(df)
    return points_between(
        df.sparkSession, stats.minimum, stats.maximum, size if stats.rows else 0
    )


def points_between(
    spark: SparkSession, start: Sequence[float], end: Sequence[float], size: int
) -> DataFrame:
    """Return a feature table of evenly spaced points on a line, endpoints included, for scoring a cross-section."""
    coords = [
        float(low) + col("id") * float(high - low) / max(1, size - 1)
        for low, high in zip(start, end)
    ]
    return with_features(spark.range(size), array(*coords), len(coords))


def region_runs(grid_df: DataFrame, region_col: str) -> DataFrame:
    """Compute ``first_i``, ``last_i`` and ``n_cells`` for each grid row ``j`` and region."""
    aggs = (
        F.min("i").alias("first_i"),
        F.max("i").alias("last_i"),
        count("*").cast("int").alias("n_cells"),
    )
    return grid_df.groupBy("j", region_col).agg(*aggs)


def region_borders(grid_df: DataFrame, region_col: str) -> DataFrame:
    """Return the grid points whose region differs from at least one of their four neighbours."""
    windows = (
        Window.partitionBy("i").orderBy("j"),
        Window.partitionBy("j").orderBy("i"),
    )
    differs = [
        shift(region_col).over(window) != col(region_col)
        for window in windows
        for shift in (lag, lead)
    ]
    return (
        grid_df.withColumn("on_border", greatest(*differs))
        .filter("on_border")
        .drop("on_border")
    )
