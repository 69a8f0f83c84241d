"""Seeded, exact-size sampling without replacement from DataFrames with a unique ``id``."""

from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lit, pmod, row_number, xxhash64

from tallyloom.functions.arrays import uniform_hash
from tallyloom.functions.numbers import random_sort_key
from tallyloom.parallel.skew import top_per_group


def sample_exact(df: DataFrame, n: int, seed: int) -> DataFrame:
    """Sample ``n`` rows (all, if fewer), numbered from 1 in ``draw``. Each task emits only its local top ``n``."""
    sort_key = random_sort_key(col("id"), seed)
    return (
        df.orderBy(sort_key)
        .limit(n)
        .withColumn("draw", row_number().over(Window.orderBy(sort_key)))
    )


def sample_per_key(df: DataFrame, key: str, n: int, seed: int) -> DataFrame:
    """Sample ``n`` rows per key (all, if fewer), numbered from 1 in ``draw``. Handles skewed keys."""
    return top_per_group(df, [key], [random_sort_key(col("id"), seed)], n, rank="draw")


def layout_sample(df: DataFrame, n_rows: int, size: int, seed: int = 0) -> pa.Table:
    """Collect about ``size`` of a DataFrame's ``n_rows`` rows, at most ``2 * size``, in a seeded random order.

    Operators use this sample to plan their partitioning, for example to choose spatial cells with equal row counts.
    """
    hashed_df = df.withColumn("draw", xxhash64("id", lit(seed)))
    sample_df = hashed_df.filter(pmod("draw", lit(max(n_rows, 1))) < size).limit(
        2 * size
    )
    return sample_df.toArrow().sort_by("draw").drop("draw")


class WeightedReservoir(NamedTuple):
    """A mergeable weighted sample without replacement that keeps the ``size`` rows with the largest hash-based keys."""

    keys: np.ndarray
    points: np.ndarray
    size: int

    @classmethod
    def enter(
        cls,
        ids: np.ndarray,
        points: np.ndarray,
        weights: np.ndarray | float,
        size: int,
        seed: int,
    ) -> Self:
        """Build a reservoir from one batch. Rows with weight 0 are never selected."""
        return cls._leaders(weights / -np.log(uniform_hash(ids, seed)), points, size)

    def merge(self, other: Self) -> Self:
        """Merge two reservoirs, keeping the ``size`` rows with the largest keys."""
        return self._leaders(
            np.append(self.keys, other.keys),
            np.vstack([self.points, other.points]),
            self.size,
        )

    @classmethod
    def _leaders(cls, keys: np.ndarray, points: np.ndarray, size: int) -> Self:
        top_idx = np.argsort(-keys)[: min(size, np.count_nonzero(keys))]
        return cls(keys[top_idx], points[top_idx], size)
