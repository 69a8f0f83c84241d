"""Joins and top-N-per-group queries that handle skewed keys."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from functools import reduce
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    row_number,
    sequence,
    when,
    xxhash64,
)

from tallyloom.parallel.generators import explode_range
from tallyloom.parallel.small import join_side
from tallyloom.parallel.workspace import get_shuffle_partitions

HOT_KEY_ROWS = 20_000
MAX_HOT_KEYS = 1_000
MAX_ROWS_PER_SALT = 2_000_000
SIGHTINGS_OF_A_HOT_KEY = 100


@dataclass(frozen=True)
class HotKeys:
    """The most frequent keys in ``columns``, with estimated row counts (``rows``) and salt counts (``salts``) by hash.

    Estimates come from a sample. They only affect partitioning, never the result.
    Any key outside the top ``MAX_HOT_KEYS`` accounts for less than 0.1% of the rows.
    """

    columns: Sequence[str]
    rows: dict[int, int] = field(default_factory=dict)
    salts: dict[int, int] = field(default_factory=dict)

    @classmethod
    def of(
        cls, df: DataFrame, columns: Sequence[str], min_rows: int | None = None
    ) -> Self:
        """Detect keys with an estimated row count of at least ``min_rows`` (default ``HOT_KEY_ROWS``)."""
        min_rows = min_rows or HOT_KEY_ROWS
        fraction = min(1.0, SIGHTINGS_OF_A_HOT_KEY / min_rows)
        key_counts = (
            df.select(*columns)
            .sample(fraction=fraction, seed=0)
            .groupBy(xxhash64(*columns))
            .count()
        )
        top_keys = (
            key_counts.filter(col("count") >= min_rows * fraction)
            .orderBy(desc("count"))
            .take(MAX_HOT_KEYS)
        )
        rows = {key: round(count / fraction) for key, count in top_keys}
        # Each salt replicates the other side of the join, so limit the salt count to what can usefully run in parallel.
        salt_cap = 2 * get_shuffle_partitions(df.sparkSession)
        salts = {
            key: math.ceil(max(min(n / min_rows, salt_cap), n / MAX_ROWS_PER_SALT))
            for key, n in rows.items()
        }
        return cls(columns, rows, salts)

    def __bool__(self) -> bool:
        return bool(self.rows)

    @property
    def complete(self) -> bool:
        """Whether all hot keys are listed, meaning that no unlisted key is skewed."""
        return len(self.rows) < MAX_HOT_KEYS

    def only(self, keys: Sequence[int]) -> Self:
        """Return a copy restricted to the given key hashes."""
        return replace(
            self,
            rows={key: self.rows[key] for key in keys},
            salts={key: self.salts[key] for key in keys},
        )

    def is_hot(self) -> Column:
        """Return a predicate for rows with one of these hot keys."""
        return xxhash64(*self.columns).isin(list(self.rows)) if self else lit(False)

    def deal(self, df: DataFrame) -> DataFrame:
        """Add a ``salt`` to distribute hot-key rows. It is based on a row hash, so task retries are deterministic."""
        return df.withColumn("salt", pmod(F.hash(*df.columns), self._ways()))

    def copy(self, df: DataFrame) -> DataFrame:
        """Replicate each row once per ``salt`` value of its key."""
        return df.withColumn("salt", explode(sequence(lit(0), self._ways() - 1)))

    def _ways(self) -> Column:
        if not self:
            return lit(1)
        salts_by_key = expr(
            f"map({', '.join(f'{key}L, {n_salts}' for key, n_salts in self.salts.items())})"
        )
        # If the list was truncated, the smallest listed row count is an upper bound for any unlisted key.
        default_salts = (
            1
            if self.complete
            else math.ceil(min(self.rows.values()) / MAX_ROWS_PER_SALT)
        )
        return when(self.is_hot(), salts_by_key[xxhash64(*self.columns)]).otherwise(
            default_salts
        )


def salted_join(
    left: DataFrame, right: DataFrame, hot_keys: HotKeys, how: str = "inner"
) -> DataFrame:
    """Run an inner or left equi-join on ``hot_keys.columns``, salting the left side's hot keys."""
    if not hot_keys:
        return left.join(right, list(hot_keys.columns), how)
    return (
        hot_keys.deal(left)
        .join(hot_keys.copy(right), [*hot_keys.columns, "salt"], how)
        .drop("salt")
    )


def skew_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner or left equi-join without sending all rows of a hot key to one task.

    Hot-key rows avoid a shuffle because the matching rows from the other side are broadcast. If those are too large to
    broadcast, the key is salted instead. Both strategies also distribute exact duplicate rows across tasks.
    """
    if left.select(*on).dtypes != right.select(*on).dtypes:
        raise TypeError(
            f"the keys {on} must have the same types on both sides, or equal values would hash differently"
        )
    left_stats = HotKeys.of(left, on)
    right_stats = HotKeys.of(right, on) if how == "inner" else HotKeys(on)
    hot_left = left_stats.only(
        [
            key
            for key, count in left_stats.rows.items()
            if count >= right_stats.rows.get(key, 0)
        ]
    )
    hot_right = right_stats.only(
        [key for key in right_stats.rows if key not in hot_left.rows]
    )

    is_unskewed = ~hot_left.is_hot() & ~hot_right.is_hot()
    results = [left.filter(is_unskewed).join(right.filter(is_unskewed), list(on), how)]
    for skewed, other, hot_keys in ((left, right, hot_left), (right, left, hot_right)):
        if hot_keys:
            hot_rows, (matches, is_small) = skewed.filter(hot_keys.is_hot()), join_side(
                other.filter(hot_keys.is_hot())
            )
            if is_small:
                results.append(hot_rows.join(broadcast(matches), list(on), how))
            else:
                results.append(
                    salted_join(
                        _number_duplicates(hot_rows), matches, hot_keys, how
                    ).drop("copy_number")
                )
    return reduce(DataFrame.unionByName, results)


def lookup_join(
    df: DataFrame, table: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a lookup table, broadcasting it if it is small enough and falling back to ``skew_join`` otherwise."""
    table, is_small = join_side(table)
    return (
        df.join(broadcast(table), list(on), how)
        if is_small
        else skew_join(df, table, on, how)
    )


def top_per_group(
    df: DataFrame,
    by: Sequence[Column | str],
    order: Sequence[Column | str],
    n: int,
    rank: str = "rank",
) -> DataFrame:
    """Return the top ``n`` rows of each group, ranked from 1.

    For ``n`` up to 1,000 Spark applies the limit before the shuffle as well, so a group's task receives at most ``n``
    rows from each input partition, regardless of group size.
    """
    ranked = df.withColumn(
        rank, row_number().over(Window.partitionBy(*by).orderBy(*order))
    )
    return ranked.filter(col(rank) <= n)


def _number_duplicates(df: DataFrame) -> DataFrame:
    """Add a ``copy_number`` so that duplicate rows get different salts, deterministically across task retries."""
    counts = df.groupBy(*df.columns).agg(F.count("*").alias("n_copies"))
    return explode_range(counts, "copy_number", lit(1), col("n_copies")).drop(
        "n_copies"
    )
