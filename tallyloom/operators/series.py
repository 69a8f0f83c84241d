"""Resample events into gap-filled time series of wall-clock buckets."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyloom.functions.clock import time_bucket_index, time_bucket_start
from tallyloom.parallel.generators import explode_range
from tallyloom.parallel.workspace import checkpoint

THREE_HOURS = 180

Totals = Mapping[str, Column]


def bucket_totals(
    events: DataFrame, time_col: str, aggs: Totals, minutes: int = THREE_HOURS
) -> DataFrame:
    """Compute the named aggregates per ``bucket_start``, omitting empty buckets. Supports streaming DataFrames."""
    return _aggregate(events, time_col, aggs, minutes, ()).select(
        _start(minutes), *aggs
    )


def resample(
    events: DataFrame,
    time_col: str,
    aggs: Totals,
    minutes: int = THREE_HOURS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the named sums or counts per bucket, zero-filling gaps between each series' first and last event."""
    aggregated_df = checkpoint(_aggregate(events, time_col, aggs, minutes, by))
    bounds_df = aggregated_df.groupBy(*by).agg(
        F.min("bucket").alias("first"), F.max("bucket").alias("last")
    )
    spine_df = explode_range(bounds_df, "bucket", col("first"), col("last"))
    return (
        spine_df.join(aggregated_df, [*by, "bucket"], "left")
        .fillna(0, list(aggs))
        .select(*by, _start(minutes), *aggs)
    )


def _aggregate(
    events: DataFrame, time_col: str, aggs: Totals, minutes: int, by: Sequence[str]
) -> DataFrame:
    by_bucket = events.groupBy(
        *by, time_bucket_index(col(time_col), minutes).alias("bucket")
    )
    return by_bucket.agg(*(expr.alias(name) for name, expr in aggs.items()))


def _start(minutes: int) -> Column:
    return time_bucket_start(col("bucket"), minutes).alias("bucket_start")
