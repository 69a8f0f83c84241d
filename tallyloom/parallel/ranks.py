"""Exact ranks and order statistics without a window over an entire DataFrame or group.

Rows have a ``bucket`` column that is monotonic in their sort order. Only the per-bucket row counts need a cumulative
sum; the rows themselves are sorted within each bucket, in parallel.
"""

import math
from collections.abc import Callable, Sequence

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    collect_list,
    inline,
    lit,
    posexplode,
    row_number,
    struct,
    substring,
)

from tallyloom.functions.arrays import to_numpy
from tallyloom.parallel.skew import lookup_join
from tallyloom.parallel.workspace import get_shuffle_partitions

BUCKETS_PER_TASK = 16
MAX_BUCKETS = 1 << 16
SAMPLE_PER_BUCKET = 16

RankPlan = Callable[[DataFrame], DataFrame]
"""Takes one row per group, with the group's row count in ``total``, and adds an array of target ``ranks``."""


def with_range_buckets(
    df: DataFrame, column: str, n_rows: int | None = None
) -> DataFrame:
    """Add a ``bucket`` column that splits a finite numeric column into ranges with roughly equal row counts.

    Boundaries come from a bounded sample and only affect bucket balance. Pass ``n_rows``, if known, to skip a count.
    """
    n_rows = max(1, df.count() if n_rows is None else n_rows)
    sample_size = SAMPLE_PER_BUCKET * min(_bucket_count(df), math.isqrt(n_rows))
    fraction = min(1.0, sample_size / n_rows)
    sample = (
        df.select(col(column) + lit(0.0))
        .sample(fraction=fraction, seed=0)
        .limit(2 * sample_size)
        .toArrow()
    )
    boundaries = np.union1d(np.sort(to_numpy(sample[0]))[::SAMPLE_PER_BUCKET], [0.0])
    splits = [-math.inf, *boundaries.tolist(), math.inf]
    bucketizer = Bucketizer(splits=splits, inputCol="bucket_input", outputCol="bucket")
    # Adding zero normalises -0.0 to 0.0, which Bucketizer would otherwise treat as distinct values.
    bucketed = bucketizer.transform(
        df.withColumn("bucket_input", col(column) + lit(0.0))
    )
    return bucketed.withColumn("bucket", col("bucket").cast("int")).drop("bucket_input")


def with_hash_buckets(df: DataFrame, column: str) -> DataFrame:
    """Add a ``bucket`` column from a hex digest's prefix. Digests are uniformly distributed, so no scan is needed."""
    return df.withColumn(
        "bucket", substring(column, 1, math.ceil(math.log2(_bucket_count(df)) / 4))
    )


def with_rank(
    df: DataFrame,
    order: Sequence[Column | str],
    by: Sequence[str] = (),
    weight: str = "",
) -> DataFrame:
    """Replace ``bucket`` with the row's zero-based ``rank`` within its group and the group's ``total`` row count.

    If ``weight`` names a column, each row represents that many duplicates and gets the ``rank`` of the first.
    """
    join_key = _bucket_join_key(by)
    offsets = _bucket_offsets(df, by, col(weight) if weight else lit(1)).select(
        join_key, "offset", "total"
    )
    window = (
        Window.partitionBy("slot")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    rank_in_bucket = (
        F.sum(weight).over(window) - col(weight)
        if weight
        else row_number().over(window) - 1
    )
    ranked = (
        df.select("*", join_key)
        .join(offsets, "slot")
        .withColumn("rank", col("offset") + rank_in_bucket)
    )
    return ranked.drop("slot", "bucket", "offset")


def values_at_ranks(
    df: DataFrame, column: str, plan: RankPlan, by: Sequence[str] = ()
) -> DataFrame:
    """Return the value at each target rank per group, with columns ``by``, ``total``, ``number`` and ``value``.

    ``number`` is the index into the plan's ``ranks`` array; out-of-range ranks produce no row. Duplicate values are
    aggregated before the shuffle, so a very frequent value does not cause skew.
    """
    counts = (
        _candidates(df, column, plan, by)
        .groupBy("slot", "total", "number", "rank", "value")
        .count()
    )
    cumulative = counts.withColumn(
        "passed",
        F.sum("count").over(Window.partitionBy("slot", "number").orderBy("value")),
    )
    matches = cumulative.filter("rank >= passed - count AND rank < passed")
    return matches.select(*(f"slot.{key}" for key in by), "total", "number", "value")


def with_segment(
    df: DataFrame, column: str, plan: RankPlan, by: Sequence[str] = ()
) -> DataFrame:
    """Replace ``bucket`` with ``run``, a per-group segment index that increments at each target rank.

    Groups are ordered by ``column``, which must be unique. Rows are assigned by comparison with the few boundary
    values, which avoids shuffling them.
    """
    index = row_number().over(Window.partitionBy("slot", "number").orderBy("value")) - 1
    bounds = (
        _candidates(df, column, plan, by)
        .withColumn("place", index)
        .filter("place = rank")
        .select("slot.*", "value")
    )
    if not by:
        indicators = (
            (col(column) >= bound.value).cast("int") for bound in bounds.collect()
        )
        return df.withColumn("run", sum(indicators, lit(0))).drop("bucket")
    bounds = bounds.groupBy(_group_key(by)).agg(collect_list("value").alias("cuts"))
    joined = lookup_join(df.select("*", _group_key(by)), bounds, ["rank_group"], "left")
    segment = coalesce(
        array_size(F.filter("cuts", lambda bound: col(column) >= bound)), lit(0)
    )
    return joined.withColumn("run", segment).drop("rank_group", "cuts", "bucket")


def _candidates(
    df: DataFrame, column: str, plan: RankPlan, by: Sequence[str]
) -> DataFrame:
    """Return every ``value`` in the bucket containing each target rank, with ``rank`` relative to that bucket.

    One scan counts rows per bucket and a second filters to the target buckets, so the full input is never shuffled.
    """
    buckets = collect_list(struct(_bucket_join_key(by), "offset", "rows")).alias(
        "buckets"
    )
    groups = _bucket_offsets(df, by, lit(1)).groupBy(*by, "total").agg(buckets)
    targets = plan(groups).select("total", "ranks", inline("buckets"))
    targets = targets.select("*", posexplode("ranks").alias("number", "rank"))
    targets = targets.withColumn("rank", col("rank") - col("offset")).filter(
        "rank >= 0 AND rank < rows"
    )
    targets = targets.select("slot", "total", "number", "rank")
    return lookup_join(
        df.select(_bucket_join_key(by), col(column).alias("value")), targets, ["slot"]
    )


def _bucket_count(df: DataFrame) -> int:
    return min(MAX_BUCKETS, BUCKETS_PER_TASK * get_shuffle_partitions(df.sparkSession))


def _bucket_offsets(df: DataFrame, by: Sequence[str], weight: Column) -> DataFrame:
    window = Window.partitionBy(*by)
    counts = df.groupBy(*by, "bucket").agg(F.sum(weight).alias("rows"))
    offset = F.sum("rows").over(window.orderBy("bucket")) - col("rows")
    return counts.withColumns({"offset": offset, "total": F.sum("rows").over(window)})


def _bucket_join_key(by: Sequence[str]) -> Column:
    """Build a composite join key from the group columns and bucket. Using a struct makes the join null-safe."""
    return struct(*by, "bucket").alias("slot")


def _group_key(by: Sequence[str]) -> Column:
    return struct(*by).alias("rank_group")
