"""Descriptive statistics of a feature table."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    col,
    concat,
    count,
    explode,
    floor,
    greatest,
    lit,
    percentile_approx,
    posexplode,
    posexplode_outer,
    sqrt,
    transform,
    var_pop,
)

from tallyloom.functions.vectors import array_from_exprs, literal
from tallyloom.operators.features import get_num_features
from tallyloom.parallel.ranks import values_at_ranks, with_range_buckets
from tallyloom.parallel.small import local_table

QUARTILES = (0.25, 0.5, 0.75)


@dataclass(frozen=True)
class FeatureStats:
    """Per-feature statistics. ``std`` is the population standard deviation. All are 0 for an empty table."""

    rows: int
    minimum: np.ndarray
    maximum: np.ndarray
    mean: np.ndarray
    std: np.ndarray

    @property
    def pooled_std(self) -> float:
        """The standard deviation of all values across all features."""
        return math.sqrt(np.mean(self.std**2) + np.var(self.mean))


def feature_stats(rows: DataFrame) -> FeatureStats:
    """Compute the statistics used to fit scalers and grids, in a single pass."""
    return _as_stats(_moments(rows).collect(), get_num_features(rows))


def feature_stats_by(
    rows: DataFrame, group_col: str, groups: Sequence[int]
) -> list[FeatureStats]:
    """Compute ``feature_stats`` for each listed value of ``group_col``, such as each fold, in a single pass."""
    moments = _moments(
        rows.filter(col(group_col).isin(list(groups))), group_col
    ).collect()
    n_features = get_num_features(rows)
    return [
        _as_stats([row for row in moments if row[group_col] == group], n_features)
        for group in groups
    ]


def feature_profile(rows: DataFrame) -> DataFrame:
    """Return the count, min, max, max absolute value, mean and std per feature ``pos``, and overall as ``pos`` -1."""
    moments_df = _moments(rows).withColumn("pos", explode(array("pos", lit(-1))))
    return moments_df.groupBy("pos").agg(
        F.sum("n_values").alias("n_values"),
        F.min("minimum").alias("min_value"),
        F.max("maximum").alias("max_value"),
        F.max(greatest(F.abs("minimum"), F.abs("maximum"))).alias("max_abs"),
        avg("mean").alias("mean_value"),
        sqrt(avg("variance") + var_pop("mean")).alias("std"),
    )


def feature_histogram(rows: DataFrame, bins: int = 20) -> DataFrame:
    """Compute an equal-width histogram of each feature, including empty bins. The last bin includes the maximum."""
    stats = feature_stats(rows)
    ranges = _ranges(stats)
    binned_df = rows.select(posexplode(_bin_numbers(ranges, bins)).alias("pos", "bin"))
    counts_df = binned_df.groupBy("pos", "bin").agg(count("*").alias("n_values"))
    edges = (
        (
            pos,
            bin_idx,
            start + bin_idx * span / bins,
            start + (bin_idx + 1) * span / bins,
        )
        for pos, (start, span) in enumerate(ranges if stats.rows else [])
        for bin_idx in range(bins)
    )
    spine_df = local_table(
        rows.sparkSession,
        edges,
        "pos int, bin int, lower_edge double, upper_edge double",
    )
    return spine_df.join(counts_df, ["pos", "bin"], "left").fillna(0, ["n_values"])


def feature_pair_counts(rows: DataFrame, bins: int = 20) -> DataFrame:
    """Compute 2D histograms for a scatter matrix: ``n_rows`` per feature pair, label and non-empty 2D bin.

    Each axis uses the same bins as ``feature_histogram``. ``x`` and ``y`` are the bin midpoints.
    """
    ranges = _ranges(feature_stats(rows))
    starts, spans = (array_from_exprs(map(literal, values)) for values in zip(*ranges))
    pairs_df = rows.select("label", _bin_numbers(ranges, bins).alias("bins"))
    for axis in "xy":
        pairs_df = pairs_df.select(
            "*", posexplode_outer("bins").alias(f"pos_{axis}", f"bin_{axis}")
        )
    group_cols = ["pos_x", "pos_y", "label", "bin_x", "bin_y"]
    counts_df = (
        pairs_df.filter("pos_x < pos_y")
        .groupBy(*group_cols)
        .agg(count("*").alias("n_rows"))
    )

    def get_midpoint(axis: str) -> Column:
        pos = col(f"pos_{axis}")
        return (starts[pos] + (col(f"bin_{axis}") + 0.5) * spans[pos] / bins).alias(
            axis
        )

    return counts_df.select(*group_cols, get_midpoint("x"), get_midpoint("y"), "n_rows")


def exact_quantiles(rows: DataFrame, shares: Sequence[float] = QUARTILES) -> np.ndarray:
    """Compute exact, linearly interpolated quantiles: one row per probability in ``shares``, one column per feature.

    Spark's ``percentile`` would hold every distinct value of a feature in one task. This selects the two values
    around each quantile instead.
    """

    def plan_ranks(counts_df: DataFrame) -> DataFrame:
        fractional_ranks = transform(
            array_from_exprs(map(literal, shares)), lambda q: (col("total") - 1) * q
        )
        rank_bounds = (
            transform(fractional_ranks, lambda rank: round_fn(rank))
            for round_fn in (floor, ceil)
        )
        return counts_df.withColumn("ranks", concat(*rank_bounds))

    order_stats = values_at_ranks(
        with_range_buckets(_explode_features(rows), "value"),
        "value",
        plan_ranks,
        by=["pos"],
    ).collect()
    values = np.zeros((2 * len(shares), get_num_features(rows)))
    for row in order_stats:
        values[row.number, row.pos] = row.value
    lower, upper = np.split(values, 2)
    fraction = (np.array(shares) * (order_stats[0].total - 1 if order_stats else 0)) % 1
    return lower + (upper - lower) * fraction[:, None]


def sketched_quantiles(rows: DataFrame, shares: Sequence[float]) -> np.ndarray:
    """Approximate ``exact_quantiles`` in a single pass.

    For evenly spaced probabilities, the rank error is about a tenth of their spacing.
    """
    sketch = percentile_approx(
        "value", array_from_exprs(map(literal, shares)), 10 * len(shares)
    )
    values = np.zeros((len(shares), get_num_features(rows)))
    for pos, quantiles in _explode_features(rows).groupBy("pos").agg(sketch).collect():
        values[:, pos] = quantiles
    return values


def approximate_quartiles(rows: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate ``q1, median, q3`` for each feature with a mergeable sketch, in a single pass."""
    sketch = percentile_approx("value", list(QUARTILES), math.ceil(2 / rank_error))
    estimates_df = (
        _explode_features(rows)
        .groupBy("pos")
        .agg(count("*").alias("n_values"), sketch.alias("quartiles"))
    )
    return estimates_df.selectExpr(
        "pos", "n_values", "quartiles[0] q1", "quartiles[1] median", "quartiles[2] q3"
    )


def _ranges(stats: FeatureStats) -> list[tuple[float, float]]:
    """Return (start, span) for each feature. A constant feature gets a range of width 1 centered on its value."""
    margin = np.where(stats.minimum == stats.maximum, 0.5, 0)
    lower = stats.minimum - margin
    return list(zip(lower, stats.maximum + margin - lower))


def _bin_numbers(ranges: Sequence[tuple[float, float]], bins: int) -> Column:
    return array_from_exprs(
        f"int(least(floor({bins} * (features[{pos}] - {literal(start)}) / nullif({literal(span)}, 0D)), {bins - 1}))"
        for pos, (start, span) in enumerate(ranges)
    )


def _explode_features(rows: DataFrame, *by: str) -> DataFrame:
    return rows.select(*by, posexplode("features").alias("pos", "value"))


def _moments(rows: DataFrame, *by: str) -> DataFrame:
    by_feature = _explode_features(rows, *by).groupBy(*by, "pos")
    return by_feature.agg(
        count("*").alias("n_values"),
        F.min("value").alias("minimum"),
        F.max("value").alias("maximum"),
        avg("value").alias("mean"),
        var_pop("value").alias("variance"),
    )


def _as_stats(moments: Sequence[Row], n_features: int) -> FeatureStats:
    if not moments:
        return FeatureStats(0, *np.zeros((4, n_features)))
    minimum, maximum, mean, variance = np.array([row[-4:] for row in sorted(moments)]).T
    # Merging partial means can give a constant feature a tiny nonzero variance, which scaling would amplify.
    is_constant = minimum == maximum
    mean = np.where(is_constant, minimum, mean)
    variance = np.where(is_constant, 0, variance)
    return FeatureStats(moments[0].n_values, minimum, maximum, mean, np.sqrt(variance))
