"""Distances to fixed probe points, and a radius self-join."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, inline, least, posexplode, sqrt

from tallyloom.functions.vectors import (
    array_from_exprs,
    literal,
    squared_distance,
    squared_distances,
)
from tallyloom.operators.features import get_num_features
from tallyloom.parallel.skew import lookup_join
from tallyloom.parallel.workspace import checkpoint_with_count

MAX_GRID_AXES = 3
CROWDED_CELL_ROWS = 500

# Cells are slightly wider than the radius and cell indices are clamped, so that rounding errors can never put two
# matching rows more than one cell apart.
CELL_SLACK = 1.001
OUTERMOST_CELL = 10**12


def probe_distances(rows: DataFrame, probes: Sequence[Sequence[float]]) -> DataFrame:
    """Return ``id, probe, distance`` for every row and each of a few fixed points, without a join."""
    exploded_df = rows.select(
        "id",
        posexplode(squared_distances("features", probes)).alias("probe", "squared"),
    )
    return exploded_df.select("id", "probe", sqrt("squared").alias("distance"))


def radius_join(rows: DataFrame, radius: float) -> DataFrame:
    """Return ``left_id, right_id, distance`` for each unordered pair of rows at most ``radius`` apart.

    Uses an equi-join on a grid over the first few features. Each row is joined to its own cell and half of the adjacent
    cells, so every pair is compared once. Skewed cells are salted to bound the number of pairs per join key.
    """
    if radius <= 0:
        raise ValueError(f"the radius must be positive, not {radius}")
    n_features = get_num_features(rows)
    axes = [f"cell_{pos}" for pos in range(min(n_features, MAX_GRID_AXES))]
    cell_width = literal(radius * CELL_SLACK)
    grid_df = rows.selectExpr(
        "id",
        "features",
        *(
            f"floor(least(greatest(features[{pos}] / {cell_width}, -{OUTERMOST_CELL}), {OUTERMOST_CELL})) {axis}"
            for pos, axis in enumerate(axes)
        ),
    )
    origin = (0,) * len(axes)
    offsets = [
        offset for offset in product((-1, 0, 1), repeat=len(axes)) if offset >= origin
    ]
    cell_exprs = (
        ", ".join(f"{axis} + {delta} AS {axis}" for axis, delta in zip(axes, offset))
        for offset in offsets
    )
    neighbor_cells = array_from_exprs(
        f"struct({offset == origin} AS at_home, {expr})"
        for offset, expr in zip(offsets, cell_exprs)
    )
    probe_df = grid_df.select(
        col("id").alias("other_id"),
        col("features").alias("other"),
        inline(neighbor_cells),
    )

    sq_dist = squared_distance("features", "other", n_features)
    pairs_df = _tiled_join(
        grid_df, probe_df, _find_skewed_cells(grid_df, axes, neighbor_cells), axes
    )
    return pairs_df.filter(
        F.expr("NOT at_home OR id < other_id") & (sq_dist <= radius * radius)
    ).select(
        least("id", "other_id").alias("left_id"),
        greatest("id", "other_id").alias("right_id"),
        sqrt(sq_dist).alias("distance"),
    )


def _find_skewed_cells(
    grid_df: DataFrame, axes: list[str], neighbor_cells: Column
) -> DataFrame:
    """Return the cells that exceed the candidate pair limit, with the number of salt buckets for each join side."""
    counts_df = grid_df.groupBy(*axes).count().select("count", inline(neighbor_cells))
    cells_df = counts_df.groupBy(*axes).agg(
        F.expr("sum(IF(at_home, count, 0)) residents"), F.expr("sum(count) visitors")
    )
    salt_counts = (
        f"ceil({side} / {CROWDED_CELL_ROWS}) {side}_parts"
        for side in ("residents", "visitors")
    )
    return cells_df.filter(
        f"double(residents) * visitors > {CROWDED_CELL_ROWS**2}"
    ).selectExpr(*axes, *salt_counts)


def _tiled_join(
    residents: DataFrame, visitors: DataFrame, crowded: DataFrame, axes: list[str]
) -> DataFrame:
    """Join on the grid cell, salting both sides for the skewed cells listed in ``crowded``.

    Each row in a skewed cell is hashed to one salt on its own side and replicated for every salt on the other side.
    """
    crowded, n_skewed = checkpoint_with_count(crowded)
    if not n_skewed:
        return residents.join(visitors, axes)

    def add_salt(rows: DataFrame, id_col: str, side: str, other_side: str) -> DataFrame:
        return lookup_join(rows, crowded, axes, "left").selectExpr(
            *rows.columns,
            f"pmod(xxhash64({id_col}), coalesce({side}_parts, 1)) {side}_part",
            f"explode(sequence(0L, coalesce({other_side}_parts, 1) - 1)) {other_side}_part",
        )

    salted_dfs = add_salt(residents, "id", "residents", "visitors"), add_salt(
        visitors, "other_id", "visitors", "residents"
    )
    return salted_dfs[0].join(salted_dfs[1], [*axes, "residents_part", "visitors_part"])
