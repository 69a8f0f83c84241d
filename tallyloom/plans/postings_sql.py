"""DuckDB reference SQL for the queries in ``postings``."""

from tallyloom.plans.inputs_sql import INTEGER_PATTERN

_EXPORT = f"""fields AS (SELECT line_no, line, string_split(line, ',') AS f FROM posting_lines),
    export AS (
        SELECT line_no, try_cast(f[1] AS INT) AS posting_type, try_cast(f[2] AS BIGINT) AS posting_id,
               try_cast(f[3] AS BIGINT) AS accepted_answer, try_cast(f[4] AS BIGINT) AS parent_id,
               try_cast(f[5] AS INT) AS score, nullif(f[6], '') AS tags
        FROM fields
        WHERE regexp_matches(line, '^{INTEGER_PATTERN},{INTEGER_PATTERN},({INTEGER_PATTERN})?,({INTEGER_PATTERN})?,{INTEGER_PATTERN}(,|$)')
          AND posting_type IS NOT NULL AND posting_id IS NOT NULL AND score IS NOT NULL
          AND (f[3] = '' OR accepted_answer IS NOT NULL) AND (f[4] = '' OR parent_id IS NOT NULL))"""


def _question_vector_ctes(source: str = "postings", spread: int = 50_000) -> str:
    return f"""scored AS (
        SELECT q.posting_id AS id, min(nullif(q.tags, '')) AS tag, greatest(max(a.best), 0) AS y, max(a.n) AS n_answers
        FROM {source} q
        JOIN (SELECT parent_id, max(score) AS best, count(*) AS n FROM {source} WHERE posting_type = 2 GROUP BY 1) a
          ON a.parent_id = q.posting_id
        WHERE q.posting_type = 1 GROUP BY 1),
    placed AS (SELECT scored.*, pos * {spread} AS x FROM scored LEFT JOIN languages ON name = tag),
    spots AS MATERIALIZED (SELECT *, md5('42:' || id) AS draw FROM placed WHERE x IS NOT NULL)"""


def _cluster_assignment_sql(centroids_table: str) -> str:
    return f"""
        SELECT p.tag, p.x, p.y, min([(p.x - c.x) * (p.x - c.x) + (p.y - c.y) * (p.y - c.y), c.cluster])[2] AS cluster
        FROM spots p, {centroids_table} c GROUP BY p.id, p.tag, p.x, p.y"""


def _cluster_means_sql(centroids_table: str) -> str:
    return f"""
        SELECT cluster::INT AS cluster, count(*) AS size, (sum(x) // count(*))::BIGINT AS x,
               (sum(y) // count(*))::BIGINT AS y
        FROM ({_cluster_assignment_sql(centroids_table)}) GROUP BY 1"""


_INITIAL_CENTROIDS_BY_LANGUAGE = """seeds AS (
    SELECT row_number() OVER (ORDER BY x, draw) - 1 AS cluster, x, y
    FROM (SELECT * FROM spots QUALIFY row_number() OVER (PARTITION BY tag ORDER BY draw) <= 3))"""

_INITIAL_CENTROIDS_GLOBAL = "seeds AS (SELECT row_number() OVER (ORDER BY draw) - 1 AS cluster, * FROM spots QUALIFY cluster < 45)"

_ITERATIONS = f"""trace AS (
    SELECT 0 AS round, cluster::INT AS cluster, x, y::BIGINT AS y, 0::BIGINT AS size, 0::BIGINT AS shift, true AS moving
    FROM seeds
    UNION ALL
    SELECT *, sum(shift) OVER () >= 20 FROM (
        SELECT t.round + 1, t.cluster, coalesce(m.x, t.x), coalesce(m.y, t.y), coalesce(m.size, 0),
               coalesce((m.x - t.x) * (m.x - t.x) + (m.y - t.y) * (m.y - t.y), 0) AS shift
        FROM trace t LEFT JOIN ({_cluster_means_sql('trace')}) m USING (cluster) WHERE t.moving AND t.round < 120)),
    centres AS (SELECT * FROM trace QUALIFY round = max(round) OVER ())"""

_TIERS = """centres AS (
    SELECT 3 * pos + tier AS cluster, 50000 * pos AS x, y::BIGINT AS y
    FROM languages, (VALUES (0, 0), (1, 20), (2, 400)) AS tiers(tier, y))"""

_SUMMARY = f"""members AS (SELECT *, count(*) OVER (PARTITION BY cluster, tag) AS alike FROM ({_cluster_assignment_sql('centres')})),
    summary AS (
        SELECT cluster::INT AS cluster, first(tag ORDER BY alike DESC, x) AS language,
               100 * max(alike) / count(*) AS lang_percent, count(*) AS size, trunc(median(y))::INT AS median_score
        FROM members GROUP BY 1)"""

PARSED_EXPORT = f"""
    WITH {_EXPORT}
    SELECT l.line_no, e.line_no IS NOT NULL AS valid, e.* EXCLUDE (line_no)
    FROM posting_lines l LEFT JOIN export e ON e.line_no = l.line_no"""

KEYED_POSTINGS = """
    SELECT CASE posting_type WHEN 1 THEN posting_id WHEN 2 THEN parent_id END AS question_id, posting_id, posting_type,
           score
    FROM postings WHERE question_id IS NOT NULL"""

QUESTION_ANSWER_PAIRS = """
    SELECT q.posting_id AS question_id, q.score AS question_score, q.tags, q.accepted_answer,
           a.posting_id AS answer_id, a.score AS answer_score
    FROM postings q JOIN postings a ON a.parent_id = q.posting_id WHERE q.posting_type = 1 AND a.posting_type = 2"""

THREAD_PAGES = f"""
    WITH {_question_vector_ctes()}, paged AS (
        SELECT *, ((row_number() OVER (PARTITION BY parent_id ORDER BY posting_id, score) - 1) // 1000)::INT AS page
        FROM postings WHERE posting_type = 2)
    SELECT id AS question_id, page, tag, n_answers, list(posting_id ORDER BY posting_id, score) AS answer_ids,
           list(score ORDER BY posting_id, score) AS answer_scores
    FROM scored JOIN paged ON parent_id = id GROUP BY ALL"""

BEST_ANSWER_SCORES = f"WITH {_question_vector_ctes()} SELECT id AS question_id, tag, x AS lang_x, y AS high_score FROM placed"

QUESTION_VECTORS = f"WITH {_question_vector_ctes()} SELECT id AS question_id, tag AS language, x, y FROM spots"

SCORED_QUESTIONS = f"WITH {_question_vector_ctes()} SELECT id AS question_id, tag, y AS high_score, n_answers FROM scored"

CENTRES_BY_ITERATION = f"""
    WITH RECURSIVE {_question_vector_ctes()}, {_INITIAL_CENTROIDS_BY_LANGUAGE}, {_ITERATIONS}
    SELECT * EXCLUDE (moving) FROM trace WHERE round > 0"""

EXPORT_CLUSTERS = f"""
    WITH RECURSIVE {_EXPORT}, {_question_vector_ctes('export')}, {_INITIAL_CENTROIDS_BY_LANGUAGE}, {_ITERATIONS}, {_SUMMARY}
    SELECT * FROM summary"""

MIXED_CLUSTERS = f"""
    WITH RECURSIVE {_question_vector_ctes(spread=1)}, {_INITIAL_CENTROIDS_GLOBAL}, {_ITERATIONS}, {_SUMMARY} SELECT * FROM summary"""

TIER_SUMMARY = (
    f"WITH {_question_vector_ctes()}, {_TIERS}, {_SUMMARY} SELECT * FROM summary"
)

TIER_CENTROIDS = (
    f"WITH {_question_vector_ctes()}, {_TIERS} {_cluster_means_sql('centres')}"
)

TIER_REPORT = f"""
    SELECT cluster, (row_number() OVER (ORDER BY median_score, cluster))::INT AS line_no,
           printf('%7d  %-17s (%-5.1f%%)      %7d', median_score, language, floor(lang_percent * 10 + 0.5) / 10, size)
             AS line
    FROM ({TIER_SUMMARY})"""

MEDIAN_SCORE_PER_TAG = """
    SELECT tags AS tag, count(*) AS n_questions, trunc(median(score))::INT AS median_score
    FROM postings WHERE posting_type = 1 AND tags IS NOT NULL GROUP BY tags"""

SCORE_SUM_AND_MAX = """
    SELECT count(*) AS n_rows, coalesce(sum(score), 0)::BIGINT AS total_score, max(score) AS max_score FROM postings"""

SAMPLE_PER_LANGUAGE = """
    SELECT name AS language, (row_number() OVER (PARTITION BY name ORDER BY md5('42:' || posting_id)))::INT AS draw,
           posting_id, count(*) OVER (PARTITION BY name) AS n_candidates
    FROM (SELECT DISTINCT name, posting_id FROM postings JOIN languages ON name = tags WHERE posting_type = 1)
    QUALIFY draw <= 3"""

QUESTION_SAMPLE = """
    SELECT (row_number() OVER (ORDER BY md5('42:' || posting_id)))::INT AS draw, posting_id,
           count(*) OVER () AS n_candidates
    FROM (SELECT DISTINCT posting_id FROM postings WHERE posting_type = 1) QUALIFY draw <= 45"""
