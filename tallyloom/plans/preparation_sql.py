"""DuckDB reference SQL for the queries in ``preparation``."""

from tallyloom.plans.inputs_sql import CELLS, DWELLINGS, SPECIMENS

_STATS = """stats AS (
    SELECT pos, min(v) AS low, max(v) AS high, avg(v) AS mean, coalesce(nullif(stddev_pop(v), 0), 1) AS std,
           quantile_cont(v, [0.25, 0.5, 0.75]) AS q
    FROM cells GROUP BY pos)"""

_MINMAX_EXPR = "coalesce((v - low) / nullif(high - low, 0), 0)"


def _scaled_specimens_sql(scaling_expr: str) -> str:
    columns = ", ".join(
        f"max(scaled) FILTER (pos = {pos}) AS f{pos}" for pos in range(4)
    )
    return f"""
        WITH {SPECIMENS}, {CELLS}, {_STATS}
        SELECT id AS specimen_id, {columns}
        FROM (SELECT id, pos, {scaling_expr} AS scaled FROM cells JOIN stats USING (pos)) GROUP BY id"""


REPEATED_SUBJECTS = """
    SELECT subject_id, count(*) AS n_images FROM images WHERE subject_id IS NOT NULL GROUP BY 1 HAVING n_images > 1"""

DOMINANT_LABELS = """
    SELECT site_id, label, count(*) AS n_label, (sum(count(*)) OVER (PARTITION BY site_id))::BIGINT AS size,
           100 * n_label / size AS percent
    FROM specimens WHERE site_id IS NOT NULL AND label IS NOT NULL GROUP BY site_id, label
    QUALIFY row_number() OVER (PARTITION BY site_id ORDER BY count(*) DESC, label) = 1"""

FEATURE_PROFILE = f"""
    WITH {DWELLINGS}, {CELLS}
    SELECT coalesce(cells.pos, -1) AS pos, count(*) AS n_values, min(v) AS min_value, max(v) AS max_value,
           max(abs(v)) AS max_abs, avg(v) AS mean_value, stddev_pop(v) AS std
    FROM cells GROUP BY ROLLUP (cells.pos) HAVING n_values > 0"""

FEATURE_HISTOGRAM = f"""
    WITH {SPECIMENS}, {CELLS}, {_STATS},
    ranges AS (SELECT pos, low - (low = high)::INT / 2 AS origin, high - low + (low = high)::INT AS span FROM stats),
    binned AS (SELECT pos, least(floor(20 * (v - origin) / span), 19) AS bin, v FROM cells JOIN ranges USING (pos))
    SELECT r.pos, n::INT AS bin, origin + n * span / 20 AS lower_edge, origin + (n + 1) * span / 20 AS upper_edge,
           count(v) AS n_values
    FROM (SELECT *, unnest(range(20)) AS n FROM ranges) r LEFT JOIN binned b ON b.pos = r.pos AND b.bin = n
    GROUP BY ALL"""

FEATURE_PAIR_COUNTS = f"""
    WITH {SPECIMENS}, {CELLS},
    labelled AS (
        SELECT id, label, pos, v, min(v) OVER (PARTITION BY pos) AS low, max(v) OVER (PARTITION BY pos) AS high,
               low - (low = high)::INT / 2 AS origin, high - low + (low = high)::INT AS span
        FROM cells JOIN usable USING (id) WHERE label IS NOT NULL),
    binned AS (
        SELECT *, least(floor(20 * (v - origin) / span), 19)::INT AS bin, origin + (bin + 0.5) * span / 20 AS middle
        FROM labelled)
    SELECT a.pos AS pos_x, b.pos AS pos_y, a.label, a.bin AS bin_x, b.bin AS bin_y, a.middle AS x, b.middle AS y,
           count(*) AS n_rows
    FROM binned a JOIN binned b ON a.id = b.id AND a.pos < b.pos GROUP BY ALL"""

FIRST_SPECIMENS = """
    SELECT (row_number() OVER (ORDER BY specimen_id))::INT AS position, specimen_id, features[1] AS f0,
           features[2] AS f1, features[3] AS f2, features[4] AS f3, label
    FROM specimens ORDER BY specimen_id LIMIT 5"""

TRAIN_TEST_SPLIT = """
    SELECT dwelling_id,
           CASE WHEN row_number() OVER (ORDER BY md5('0:' || dwelling_id)) <= ceil(count(*) OVER () / 4)
                THEN 'test' ELSE 'train' END AS role
    FROM dwellings"""


def stratified_split_cte(source: str, seed: int) -> str:
    """Build a ``split`` CTE that adds a train/test ``role`` to ``source``, which must have ``id`` and ``label``."""
    return f"""classes AS (
        SELECT label, count(*) AS m, sum(count(*)) OVER () AS n, (n + 3) // 4 AS t FROM {source} GROUP BY label),
    quotas AS (
        SELECT label, t * m // n + (row_number() OVER (ORDER BY t * m % n DESC, label NULLS FIRST)
                                    <= t - sum(t * m // n) OVER ())::INT AS quota
        FROM classes),
    split AS (
        SELECT s.*, CASE WHEN row_number() OVER (PARTITION BY s.label ORDER BY md5('{seed}:' || id)) <= quota
                         THEN 'test' ELSE 'train' END AS role
        FROM {source} s JOIN quotas q ON s.label IS NOT DISTINCT FROM q.label)"""


STRATIFIED_SPLIT = f"""
    WITH labels_by_id AS (SELECT specimen_id AS id, label FROM specimens), {stratified_split_cte('labels_by_id', 0)}
    SELECT id AS specimen_id, label, role FROM split"""

THREE_WAY_SPLIT = """
    SELECT specimen_id,
           CASE WHEN place <= t THEN 'test' WHEN place <= t + ceil((n - t) / 5) THEN 'validation' ELSE 'train' END
             AS role
    FROM (SELECT specimen_id, row_number() OVER (ORDER BY md5('0:' || specimen_id)) AS place, count(*) OVER () AS n,
                 ceil(n / 4) AS t
          FROM specimens)"""

FOLDS = """
    SELECT dwelling_id, (ntile(5) OVER (ORDER BY dwelling_id) - 1)::INT AS fold,
           (ntile(20) OVER (ORDER BY md5('1:' || dwelling_id)) - 1)::INT AS shuffled_fold
    FROM dwellings"""

STRATIFIED_FOLDS = """
    SELECT specimen_id, label, (ntile(3) OVER (PARTITION BY label ORDER BY specimen_id) - 1)::INT AS fold
    FROM specimens"""

SHUFFLE_SPLITS = """
    SELECT split::INT AS split, specimen_id,
           CASE WHEN place <= n // 2 THEN 'train' WHEN place <= n // 2 + ceil(n / 5) THEN 'test' ELSE 'unused' END
             AS role
    FROM (SELECT split, specimen_id, count(*) OVER (PARTITION BY split) AS n,
                 row_number() OVER (PARTITION BY split ORDER BY md5('0/' || split || ':' || specimen_id)) AS place
          FROM specimens, range(4) AS splits(split))"""

STANDARD_SCALED = _scaled_specimens_sql("(v - mean) / std")

ROBUST_SCALED = _scaled_specimens_sql(
    "(v - q[2]) / coalesce(nullif(q[3] - q[1], 0), 1)"
)

MINMAX_SCALED = _scaled_specimens_sql(_MINMAX_EXPR)

NONNEGATIVE_SCALED = _scaled_specimens_sql("v / std - min(v / std) OVER ()")

L2_NORMALIZED = _scaled_specimens_sql(
    "coalesce(v / nullif(sqrt(sum(v * v) OVER (PARTITION BY id)), 0), 0)"
)

POLYNOMIAL_TERMS = f"""
    WITH {DWELLINGS}, {CELLS}, {_STATS},
    scaled AS (SELECT id, pos, {_MINMAX_EXPR} AS s FROM cells JOIN stats USING (pos))
    SELECT id AS dwelling_id, pos AS term, s AS value FROM scaled
    UNION ALL
    SELECT a.id, (12 + row_number() OVER (PARTITION BY a.id ORDER BY a.pos, b.pos))::INT, a.s * b.s
    FROM scaled a JOIN scaled b ON a.id = b.id AND a.pos <= b.pos"""
