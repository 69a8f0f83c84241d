"""Exact-size train/test splits and cross-validation folds for DataFrames with a unique ``id``.

``randomSplit`` gives only approximate sizes, and its result depends on the partitioning. These functions instead give
each row a seeded hash as its sort key, look up the keys at the split boundaries, and compare each row's key against
them. Only ``group_kfold`` shuffles the input rows themselves.
"""

from collections.abc import Callable, Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    desc,
    explode,
    expr,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
)

from tallyloom.functions.numbers import integer_divide, random_sort_key
from tallyloom.parallel.ranks import (
    RankPlan,
    with_hash_buckets,
    with_range_buckets,
    with_rank,
    with_segment,
)
from tallyloom.parallel.skew import lookup_join
from tallyloom.parallel.workspace import checkpoint_with_count


def train_test_split(
    df: DataFrame, seed: int = 0, test_share: float = 0.25
) -> DataFrame:
    """Add a ``role`` column: 'test' for the given fraction of rows, rounded up, and 'train' for the rest."""
    return _with_roles(
        df,
        seed,
        ["test", "train"],
        _plan_segments(lambda n: [_ceil_fraction(n, test_share)]),
    )


def get_train_and_test(split_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the train and test sets of a DataFrame with a ``role`` column."""
    return split_df.filter("role = 'train'").drop("role"), split_df.filter(
        "role = 'test'"
    ).drop("role")


def three_way_split(
    df: DataFrame,
    seed: int = 0,
    test_share: float = 0.25,
    validation_share: float = 0.2,
) -> DataFrame:
    """Split like ``train_test_split``, holding out ``validation_share`` of the non-test rows as 'validation'."""

    def get_split_sizes(n: Column) -> list[Column]:
        n_test = _ceil_fraction(n, test_share)
        return [n_test, _ceil_fraction(n - n_test, validation_share)]

    return _with_roles(
        df, seed, ["test", "validation", "train"], _plan_segments(get_split_sizes)
    )


def stratified_split(
    df: DataFrame, seed: int = 0, test_share: float = 0.25
) -> DataFrame:
    """Split like ``train_test_split``, preserving the class proportions of ``label``. Null labels form one class.

    Test rows are allocated by the largest remainder method: each class gets its quota rounded down, and the remaining
    rows go to the classes with the largest remainders. Ties go to the lowest label.
    """

    def plan_ranks(counts_df: DataFrame) -> DataFrame:
        totals_df = counts_df.withColumn("n", F.sum("total").over(Window.partitionBy()))
        totals_df = totals_df.withColumn("n_test", _ceil_fraction(col("n"), test_share))
        numerator = col("n_test").cast("decimal(19, 0)") * col("total")
        quotas_df = totals_df.withColumns(
            {
                "quota": integer_divide(numerator, col("n")),
                "remainder": numerator % col("n"),
            }
        )
        n_unallocated = col("n_test") - F.sum("quota").over(Window.partitionBy())
        gets_extra_row = (
            row_number().over(Window.orderBy(desc("remainder"), "label"))
            <= n_unallocated
        )
        return quotas_df.withColumn(
            "ranks", array(col("quota") + gets_extra_row.cast("int"))
        )

    return _with_roles(df, seed, ["test", "train"], plan_ranks, by=["label"])


def shuffle_split(
    df: DataFrame, n_splits: int, train_share: float, test_share: float, seed: int = 0
) -> DataFrame:
    """Generate independent random splits, returning each row once per ``split``.

    The ``role`` column is 'train' (size rounded down), 'test' (size rounded up) or 'unused'.
    """
    replicated_df = df.withColumn("split", explode(sequence(lit(0), lit(n_splits - 1))))
    rank_plan = _plan_segments(
        lambda n: [
            n - _ceil_fraction(n, 1 - train_share),
            _ceil_fraction(n, test_share),
        ]
    )
    split_seed = concat(lit(f"{seed}/"), col("split"))
    return _with_roles(
        replicated_df, split_seed, ["train", "test", "unused"], rank_plan, by=["split"]
    )


def kfold(
    df: DataFrame,
    k: int,
    seed: int | None = None,
    by: Sequence[str] = (),
    name: str = "fold",
) -> DataFrame:
    """Add a zero-based fold column that splits each ``by`` group into ``k`` contiguous folds of near-equal size.

    Larger folds come first. Rows are ordered by ascending id, or randomly if a ``seed`` is given.
    """

    def plan_ranks(counts_df: DataFrame) -> DataFrame:
        boundaries = f"transform(sequence(1, {k}), fold -> fold * (total DIV {k}) + least(fold, total % {k}))"
        return counts_df.withColumn("ranks", expr(boundaries))

    segmented_df = (
        with_segment(with_range_buckets(df, "id"), "id", plan_ranks, by)
        if seed is None
        else _with_shuffled_segment(df, seed, plan_ranks, by)
    )
    return segmented_df.withColumnRenamed("run", name)


def stratified_kfold(df: DataFrame, k: int, seed: int | None = None) -> DataFrame:
    """Apply ``kfold`` within each ``label`` to distribute every class evenly. Null labels form one class."""
    return kfold(df, k, seed, by=["label"])


def group_kfold(df: DataFrame, group_col: str, k: int) -> DataFrame:
    """Add ``group_size`` and ``fold`` columns, keeping each group in a single fold. Null keys form one group.

    Groups are sorted by descending size and assigned to folds in serpentine order. This needs no sequential pass, and
    fold sizes still differ by at most the size of the largest group.
    """
    keyed_df = df.withColumn("group_key", struct(group_col))
    sizes_df = keyed_df.groupBy("group_key").agg(count("*").alias("group_size"))
    # Add hash-based jitter to spread the many groups of equal size across several rank buckets.
    sort_key = pmod(F.hash("group_key"), lit(1 << 20)) / (1 << 20) - col("group_size")
    groups_df, n_groups = checkpoint_with_count(sizes_df.withColumn("turn", sort_key))
    ranked_df = with_rank(
        with_range_buckets(groups_df, "turn", n_groups), ["turn", "group_key"]
    )
    cycle_pos = col("rank") % (2 * k)
    folds_df = ranked_df.select(
        "group_key",
        "group_size",
        least(cycle_pos, 2 * k - 1 - cycle_pos).cast("int").alias("fold"),
    )
    return lookup_join(keyed_df, folds_df, ["group_key"], "left").drop("group_key")


def _with_shuffled_segment(
    df: DataFrame, seed: int | Column, rank_plan: RankPlan, by: Sequence[str]
) -> DataFrame:
    keyed_df = with_hash_buckets(
        df.withColumn("shuffle_key", random_sort_key(col("id"), seed)), "shuffle_key"
    )
    return with_segment(keyed_df, "shuffle_key", rank_plan, by).drop("shuffle_key")


def _with_roles(
    df: DataFrame,
    seed: int | Column,
    roles: Sequence[str],
    rank_plan: RankPlan,
    by: Sequence[str] = (),
) -> DataFrame:
    return (
        _with_shuffled_segment(df, seed, rank_plan, by)
        .withColumn("role", lit(list(roles))[col("run")])
        .drop("run")
    )


def _plan_segments(sizes_fn: Callable[[Column], list[Column]]) -> RankPlan:
    """Build a rank plan that derives segment sizes from each group's row count. A final segment holds the rest."""
    return lambda counts_df: counts_df.withColumn(
        "ranks", array(*accumulate(sizes_fn(col("total"))))
    )


def _ceil_fraction(n: Column, fraction: float) -> Column:
    """Compute ``ceil(n * fraction)`` in integer arithmetic, since 100 * 0.07 is slightly over 7 in floating point."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"a share must lie between 0 and 1, not {fraction}")
    ratio = Fraction(fraction).limit_denominator(100_000)
    return integer_divide(
        n * ratio.numerator + (ratio.denominator - 1), ratio.denominator
    )
