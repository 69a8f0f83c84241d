"""DuckDB reference SQL for the ``neighbors`` queries, using brute-force pairwise comparison."""

from tallyloom.plans.inputs_sql import (
    DWELLINGS,
    IMAGES,
    POINTS,
    SPECIMENS,
    grid_cte,
    squared_distance_sql,
)
from tallyloom.plans.preparation_sql import stratified_split_cte

_LABELLED = (
    f"{SPECIMENS}, known AS (SELECT id, f, label FROM usable WHERE label IS NOT NULL)"
)
_PRICED = f"{DWELLINGS}, known AS (SELECT id, f, price AS label FROM usable WHERE isfinite(price))"

_SPLIT = """split AS (
        SELECT *, row_number() OVER (ORDER BY md5('0:' || id)) <= ceil(count(*) OVER () / 4) AS held_out FROM known),
    train AS (SELECT id, f, label FROM split WHERE NOT held_out),
    test AS (SELECT id, f, label FROM split WHERE held_out)"""


def _knn_cte(
    query_table: str,
    reference_table: str,
    n_features: int,
    ks: list[int],
    join_condition: str = "true",
) -> str:
    """Build a ``near`` CTE with each query row's k nearest reference rows, for each k in ``ks``.

    ``other_id`` is the neighbour's ID and ``vote`` is its label.
    """
    return f"""ordered AS (
        SELECT a.*, b.id AS other_id, b.label AS vote, {squared_distance_sql(n_features)} AS d,
               row_number() OVER (PARTITION BY a.id ORDER BY {squared_distance_sql(n_features)}, b.id) AS place
        FROM {query_table} a JOIN {reference_table} b ON {join_condition} QUALIFY place <= {max(ks)}),
    near AS (SELECT * FROM ordered JOIN (SELECT unnest({ks}) AS k) ON place <= k)"""


_MAJORITY_VOTE = """voted AS (
    SELECT id, label, k, vote AS predicted, count(*)::INT AS votes FROM near GROUP BY id, label, k, vote
    QUALIFY row_number() OVER (PARTITION BY id, k ORDER BY count(*) DESC, vote) = 1)"""

QUERY_POINT_DISTANCES = f"""
    WITH {SPECIMENS}
    SELECT id AS specimen_id, probe, sqrt({squared_distance_sql(2)}) AS distance
    FROM usable a, (VALUES (0, [8.2e0, 3.66214339e0]), (1, [9.9e0, 3.2e0]), (2, [11.2e0, 0.5e0])) AS b(probe, f)"""

NEAREST_POINTS = f"""
    WITH {POINTS}, {_knn_cte('usable', '(SELECT *, 0 AS label FROM usable)', 2, [3], 'a.id <> b.id')}
    SELECT id AS point_id, place::INT AS rank, other_id AS neighbor_id, sqrt(d) AS distance FROM near"""

PAIRS_WITHIN_RADIUS = f"""
    WITH {POINTS}
    SELECT a.id AS left_id, b.id AS right_id, sqrt({squared_distance_sql(2)}) AS distance
    FROM usable a JOIN usable b ON a.id < b.id AND {squared_distance_sql(2)} <= 1"""

SIMILAR_IMAGES = f"""
    WITH RECURSIVE {IMAGES},
    links AS MATERIALIZED (SELECT a.id AS p, b.id AS q FROM usable a, usable b WHERE list_distance(a.f, b.f) <= 0.5),
    counted AS MATERIALIZED (SELECT p, count(*) - 1 AS n_links, min(q) AS lowest FROM links GROUP BY p),
    reach AS (
        SELECT p AS origin, p FROM counted WHERE p = lowest
        UNION
        SELECT origin, q FROM reach JOIN links USING (p) WHERE q > origin)
    SELECT p AS image_id, min(origin) AS class_id, n_links FROM reach JOIN counted USING (p) GROUP BY p, n_links"""

UNLABELLED_PREDICTIONS = f"""
    WITH {_LABELLED}, {_knn_cte('(SELECT * FROM usable WHERE label IS NULL)', 'known', 4, [1, 3, 9])}, {_MAJORITY_VOTE}
    SELECT id AS specimen_id, k, predicted, votes FROM voted"""

HELD_OUT_CLASSES = f"""
    WITH {_LABELLED}, {_SPLIT}, {_knn_cte('test', 'train', 4, [1])}
    SELECT id AS specimen_id, label, vote AS predicted,
           CASE vote WHEN 0 THEN 'velmora' WHEN 1 THEN 'tarsk' WHEN 2 THEN 'oduna' END AS predicted_name,
           avg((vote = label)::INT) OVER () AS accuracy
    FROM near"""

VALIDATION_CURVE = f"""
    WITH {_LABELLED}, {stratified_split_cte('known', 66)}, train AS (SELECT * FROM split WHERE role = 'train'),
    {_knn_cte('split', 'train', 4, list(range(1, 11)))}, {_MAJORITY_VOTE}
    SELECT k, avg((predicted = label)::INT) FILTER (role = 'train') AS train_accuracy,
           avg((predicted = label)::INT) FILTER (role = 'test') AS test_accuracy,
           count(*) FILTER (role = 'train') AS n_train, count(*) FILTER (role = 'test') AS n_test
    FROM voted JOIN split USING (id, label) GROUP BY k"""

CONFUSION_MATRIX = f"""
    WITH {_LABELLED}, {_SPLIT}, {_knn_cte('test', 'train', 4, [3])}, {_MAJORITY_VOTE},
    classes AS (SELECT DISTINCT label FROM known)
    SELECT t.label, p.label AS predicted, count(id) AS n_rows
    FROM classes t JOIN classes p ON true LEFT JOIN voted v ON v.label = t.label AND v.predicted = p.label
    GROUP BY t.label, p.label"""

SCALED_FOLD_SCORES = f"""
    WITH {_LABELLED}, {_SPLIT},
    folded AS (SELECT *, ntile(5) OVER (PARTITION BY label ORDER BY md5('0:' || id)) - 1 AS fold FROM train),
    uses AS (
        SELECT id, f, label, fit, true AS fitted FROM folded JOIN range(-1, 5) AS fits(fit) ON fit <> fold
        UNION ALL SELECT id, f, label, fold, false FROM folded
        UNION ALL SELECT id, f, label, -1, false FROM test),
    cells AS (SELECT * EXCLUDE (f), generate_subscripts(f, 1) AS pos, unnest(f) AS v FROM uses),
    scalers AS (
        SELECT fit, pos, avg(v) AS mean, coalesce(nullif(stddev_pop(v), 0), 1) AS std
        FROM cells WHERE fitted GROUP BY fit, pos),
    scaled AS MATERIALIZED (
        SELECT id, label, fit, fitted, list((v - mean) / std ORDER BY pos) AS f
        FROM cells JOIN scalers USING (fit, pos) GROUP BY ALL),
    {_knn_cte('scaled', 'scaled', 4, [3], 'a.fit = b.fit AND NOT a.fitted AND b.fitted')}, {_MAJORITY_VOTE}
    SELECT fit::INT AS fold, count(*) AS n_rows, count(*) FILTER (predicted = label) AS n_correct,
           n_correct / n_rows AS accuracy
    FROM voted JOIN scaled USING (id, label) WHERE NOT fitted GROUP BY fit"""

DECISION_GRID = f"""
    WITH {SPECIMENS}, known AS (SELECT id, f, flagged AS label FROM usable WHERE flagged IN (0, 1)),
    {grid_cte('known', 100, '0.5')}, {_knn_cte('(SELECT 100 * i + j AS id, * FROM grid)', 'known', 2, [1, 3, 9])}
    SELECT k, i, j, f[1] AS x, f[2] AS y, avg(vote) AS score, (score > 0.5)::INT AS predicted
    FROM near GROUP BY k, i, j, f"""

HELD_OUT_PRICES = f"""
    WITH {_PRICED}, {_SPLIT}, {_knn_cte('test', 'train', 2, [3])}
    SELECT *, 1 - avg(pow(predicted - price, 2)) OVER () / nullif(var_pop(price) OVER (), 0) AS test_r2
    FROM (SELECT id AS dwelling_id, label AS price, avg(vote) AS predicted FROM near GROUP BY id, label)"""

PRICE_BY_AREA = f"""
    WITH {_PRICED}, areas AS (SELECT id, [f[3]] AS f, label FROM known),
    probes AS (
        SELECT id, [low + (id * (high - low)) / 999] AS f
        FROM (SELECT min(f[1]) AS low, max(f[1]) AS high FROM areas), range(1000) AS steps(id)),
    {_knn_cte('probes', 'areas', 1, [2, 5, 20])}
    SELECT id::INT AS probe, k, f[1] AS area, avg(vote) AS predicted FROM near GROUP BY id, k, f"""
