"""DuckDB reference SQL for the ``clustering`` queries that can be expressed in SQL."""

from tallyloom.plans.inputs_sql import (
    IMAGES,
    POINTS,
    SPECIMENS,
    grid_cte,
    squared_distance_sql,
)


def _nearest_centroid_sql(
    source_table: str, key_columns: str, centroids_table: str, n_features: int
) -> str:
    return f"""
        SELECT a.*, b.cluster, {squared_distance_sql(n_features)} AS d FROM {source_table} a, {centroids_table} b
        QUALIFY row_number() OVER (PARTITION BY {key_columns} ORDER BY d, b.cluster) = 1"""


def _kmeans_iteration_ctes(n_iterations: int, n_features: int) -> str:
    """Build ``members_n`` and ``centres_n`` CTEs per iteration (1-based), initialised from the first three specimens."""
    means_sql = ", ".join(f"avg(m.f[{i}])" for i in range(1, n_features + 1))
    initial_cte = """centres_0 AS (
        SELECT (row_number() OVER (ORDER BY id) - 1)::INT AS cluster, f FROM usable QUALIFY cluster < 3)"""
    iteration_ctes = (
        f"""members_{n} AS ({_nearest_centroid_sql('usable', 'id', f'centres_{n - 1}', n_features)}),
        centres_{n} AS MATERIALIZED (
            SELECT cluster, count(id) AS size, CASE WHEN size > 0 THEN [{means_sql}] ELSE any_value(c.f) END AS f
            FROM (SELECT cluster, f FROM centres_{n - 1}) c LEFT JOIN members_{n} m USING (cluster) GROUP BY cluster)"""
        for n in range(1, n_iterations + 1)
    )
    return ", ".join([SPECIMENS, initial_cte, *iteration_ctes])


def _dbscan_sql(
    min_samples: list[int],
    eps: list[float],
    input_cte: str = POINTS,
    sq_dist_expr: str = squared_distance_sql(2),
) -> str:
    return f"""
        WITH RECURSIVE {input_cte},
        settings AS (
            SELECT row_number() OVER (ORDER BY min_samples, eps) AS s, *
            FROM unnest({min_samples}) AS m(min_samples), unnest({eps}::DOUBLE[]) AS e(eps)),
        close AS MATERIALIZED (
            SELECT a.id AS p, b.id AS q, {sq_dist_expr} AS d FROM usable a, usable b WHERE d <= {max(eps) ** 2}),
        pairs AS MATERIALIZED (SELECT s, min_samples, p, q FROM close JOIN settings ON d <= eps * eps),
        cores AS MATERIALIZED (SELECT s, p AS q FROM pairs GROUP BY s, min_samples, p HAVING count(*) >= min_samples),
        links AS MATERIALIZED (SELECT s, p, q FROM pairs SEMI JOIN cores USING (s, q)),
        reach AS (
            SELECT c.s, c.q AS origin, c.q FROM cores c ANTI JOIN links l ON l.s = c.s AND l.p = c.q AND l.q < c.q
            UNION
            SELECT r.s, origin, l.q FROM reach r JOIN links l ON l.s = r.s AND l.p = r.q AND l.q > origin),
        named AS (SELECT s, q, min(origin) AS name FROM reach GROUP BY s, q)
        SELECT min_samples, eps, p AS point_id, coalesce(min(name), -1) AS cluster, count(*) >= min_samples AS is_core
        FROM pairs JOIN settings USING (s, min_samples) LEFT JOIN named USING (s, q) GROUP BY min_samples, eps, p"""


NEAREST_CENTROID = f"""
    WITH {_kmeans_iteration_ctes(1, 4)} SELECT id AS specimen_id, cluster, sqrt(d) AS distance FROM members_1"""

CENTRES_BY_ITERATION = f"WITH {_kmeans_iteration_ctes(3, 4)} " + " UNION ALL ".join(
    f"SELECT {n} AS round, cluster, size, f[1] AS c0, f[2] AS c1, f[3] AS c2, f[4] AS c3 FROM centres_{n}"
    for n in (1, 2, 3)
)

ASSIGNMENTS_BY_ITERATION = f"WITH {_kmeans_iteration_ctes(3, 4)} " + " UNION ALL ".join(
    f"SELECT {n} AS round, id AS specimen_id, cluster FROM members_{n}"
    for n in (1, 2, 3)
)

REGION_RUNS = f"""
    WITH {_kmeans_iteration_ctes(2, 2)}, {grid_cte('usable', 1000, 'pooled / 2')}
    SELECT j, cluster, min(i) AS first_i, max(i) AS last_i, count(*)::INT AS n_cells
    FROM ({_nearest_centroid_sql('grid', 'i, j', 'centres_2', 2)}) GROUP BY j, cluster"""

DBSCAN_CLUSTERS = f"SELECT point_id, cluster, is_core FROM ({_dbscan_sql([5], [0.5])})"

IMAGE_DBSCAN_CLUSTERS = f"""
    SELECT point_id AS image_id, cluster, is_core
    FROM ({_dbscan_sql([5], [0.5], IMAGES, 'list_distance(a.f, b.f) ** 2')})"""

DBSCAN_PARAMETER_SWEEP = _dbscan_sql([2, 3, 5], [1, 1.5, 2, 3])

GRID_LOG_DENSITY = f"""
    WITH {SPECIMENS}, {grid_cte('usable', 100, 'pooled / 2')},
    exponents AS NOT MATERIALIZED (SELECT i, j, a.f[1] AS x, a.f[2] AS y, -2 * {squared_distance_sql(2)} AS e FROM grid a, usable b),
    peaks AS (SELECT i, j, max(e) AS peak FROM exponents GROUP BY i, j)
    SELECT i, j, x, y, peak + ln(avg(exp(e - peak)) / (pi() / 2)) AS log_density
    FROM exponents JOIN peaks USING (i, j) GROUP BY i, j, x, y, peak"""

GRID_LOG_DENSITY_BY_LABEL = f"""
    WITH {SPECIMENS}, labelled AS (FROM usable WHERE label IS NOT NULL), {grid_cte('labelled', 100, 'pooled / 2')},
    exponents AS NOT MATERIALIZED (
        SELECT label, i, j, a.f[1] AS x, a.f[2] AS y, -2 * {squared_distance_sql(2)} AS e FROM grid a, labelled b),
    peaks AS (SELECT label, i, j, max(e) AS peak FROM exponents GROUP BY label, i, j HAVING count(*) > 1)
    SELECT label, i, j, x, y, peak + ln(avg(exp(e - peak)) / (pi() / 2)) AS log_density
    FROM exponents JOIN peaks USING (label, i, j) GROUP BY label, i, j, x, y, peak"""
