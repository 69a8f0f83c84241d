"""DuckDB SQL fragments shared by the other ``*_sql`` modules."""

DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
INTEGER_PATTERN = "[+-]?[0-9]+"

SPECIMENS = """usable AS (
    SELECT specimen_id AS id, features AS f, label, flagged FROM specimens
    WHERE len(features) = 4 AND len(list_filter(features, lambda v: isfinite(v))) = 4)"""

DWELLINGS = """usable AS (
    SELECT dwelling_id AS id, features AS f, price FROM dwellings
    WHERE len(features) = 13 AND len(list_filter(features, lambda v: isfinite(v))) = 13)"""

IMAGES = """usable AS (
    SELECT image_id AS id, pixels AS f FROM images
    WHERE len(pixels) = 120 AND len(list_filter(pixels, lambda v: isfinite(v))) = 120)"""

POINTS = "usable AS (SELECT point_id AS id, [x, y] AS f FROM points WHERE isfinite(x) AND isfinite(y))"

CELLS = "cells AS (SELECT id, (generate_subscripts(f, 1) - 1)::INT AS pos, unnest(f) AS v FROM usable)"


def squared_distance_sql(n_features: int, left: str = "a.f", right: str = "b.f") -> str:
    """Build SQL for the squared Euclidean distance between the first ``n_features`` values of two lists."""
    differences = (f"({left}[{i}] - {right}[{i}])" for i in range(1, n_features + 1))
    return (
        "("
        + " + ".join(f"{difference} * {difference}" for difference in differences)
        + ")"
    )


def grid_cte(source_table: str, size: int, padding_expr: str) -> str:
    """Build a ``grid`` CTE with columns ``i, j, f`` spanning the first two features of ``source_table``.

    ``padding_expr`` may reference ``pooled``, the population standard deviation of both features' combined values.
    """
    return f"""spread AS (SELECT stddev_pop(v) AS pooled FROM (SELECT unnest(f[1:2]) AS v FROM {source_table})),
    box AS (
        SELECT min(f[1]) - p AS x0, max(f[1]) + p AS x1, min(f[2]) - p AS y0, max(f[2]) + p AS y1
        FROM {source_table}, (SELECT ({padding_expr})::DOUBLE AS p FROM spread) GROUP BY p),
    grid AS (
        SELECT i::INT AS i, j::INT AS j, [x0 + i * ((x1 - x0) / {size - 1}), y0 + j * ((y1 - y0) / {size - 1})] AS f
        FROM box, range({size}) AS across(i), range({size}) AS down(j))"""
