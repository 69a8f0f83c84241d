"""Arithmetic on ``array<double>`` columns of a known width.

Spark interprets array lambdas, so short vectors are spelled out term by term and compiled with the rest of the stage.
Past ``MAX_COMPILED_TERMS`` the generated code outgrows the JIT compiler, and a matrix product per batch is faster.
"""

from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import array_min, arrow_udf, expr

from tallyloom.functions.arrays import (
    find_nearest_centres,
    matrix_to_list_array,
    to_matrix,
)

MAX_COMPILED_TERMS = 64


def literal(value: float) -> str:
    """Format a double as a SQL expression that round-trips exactly."""
    return f"double('{float(value)!r}')"


def array_from_exprs(exprs: Iterable[str]) -> Column:
    """Build an array column from SQL expressions."""
    return expr(f"array({', '.join(exprs)})")


def is_valid_vector(vector_col: str, n_dims: int) -> Column:
    """Check whether the array has exactly ``n_dims`` elements, all finite.

    Arrays containing nulls are also rejected, because ``array_contains`` returns null for them when nothing matches.
    """
    return expr(
        f"size({vector_col}) = {n_dims} AND array_max({vector_col}) < double('inf') "
        f"AND NOT array_contains({vector_col}, double('-inf'))"
    )


def squared_distance(left_col: str, right_col: str, n_dims: int) -> Column:
    """Compute the squared Euclidean distance between two array columns, summing in index order."""
    return expr(
        _sum_of_squares(f"{left_col}[{i}] - {right_col}[{i}]" for i in range(n_dims))
    )


def squared_distances(vector_col: str, points: Sequence[Sequence[float]]) -> Column:
    """Return an array of squared Euclidean distances to a small set of fixed points."""
    return array_from_exprs(
        _sum_of_squares(
            f"{vector_col}[{i}] - {literal(x)}" for i, x in enumerate(point)
        )
        for point in points
    )


def nearest_centre(vector_col: str, centres: np.ndarray) -> Column:
    """Return ``struct<squared_distance, cluster>`` for the nearest centre, breaking ties by lowest index."""
    if centres.size <= MAX_COMPILED_TERMS:
        distances = (
            _sum_of_squares(
                f"{vector_col}[{i}] - {literal(x)}" for i, x in enumerate(c)
            )
            for c in centres
        )
        candidates = [
            f"named_struct('squared_distance', {d}, 'cluster', {index})"
            for index, d in enumerate(distances)
        ]
        return array_min(
            array_from_exprs(candidates).cast(
                "array<struct<squared_distance: double, cluster: int>>"
            )
        )

    @arrow_udf("struct<squared_distance: double, cluster: int>")
    def nearest(column: pa.Array) -> pa.Array:
        labels, sq_distances = find_nearest_centres(to_matrix(column), centres)
        return pa.StructArray.from_arrays(
            [sq_distances, labels.astype(np.int32)], ["squared_distance", "cluster"]
        )

    return nearest(vector_col)


def affine_transform(
    vector_col: str,
    weights: np.ndarray,
    origin: np.ndarray | float = 0,
    offset: np.ndarray | float = 0,
) -> Column:
    """Compute ``(x - origin) @ weights + offset`` for each vector ``x`` in ``vector_col``."""
    if weights.size > MAX_COMPILED_TERMS:
        return map_matrix(vector_col, lambda batch: (batch - origin) @ weights + offset)
    inputs = [
        f"({vector_col}[{i}] - {literal(x)})"
        for i, x in enumerate(np.broadcast_to(origin, len(weights)))
    ]
    return array_from_exprs(
        " + ".join(
            [
                *(
                    f"{value} * {literal(weight)}"
                    for value, weight in zip(inputs, column)
                ),
                literal(bias),
            ]
        )
        for column, bias in zip(weights.T, np.broadcast_to(offset, weights.shape[1]))
    ).cast("array<double>")


def map_matrix(vector_col: str, func: Callable[[np.ndarray], np.ndarray]) -> Column:
    """Apply a row-wise NumPy function to an array column, one Arrow batch at a time."""

    @arrow_udf("array<double>")
    def apply(column: pa.Array) -> pa.Array:
        return matrix_to_list_array(func(to_matrix(column)))

    return apply(vector_col)


def _sum_of_squares(differences: Iterable[str]) -> str:
    return " + ".join(f"({difference}) * ({difference})" for difference in differences)
