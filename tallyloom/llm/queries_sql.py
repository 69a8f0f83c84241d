"""DuckDB reference SQL for some of the text queries, run against views named after the tables."""

BALANCED_SHARDS = """
    WITH sized AS (SELECT doc_id, coalesce(strlen(text), 0) + 16 AS size FROM documents),
    cut AS (
        SELECT *, ((2 * sum(size) OVER (ORDER BY doc_id) - size) * 40 // (2 * sum(size) OVER ()))::INT AS shard
        FROM sized)
    SELECT doc_id, size, shard, row_number() OVER in_shard - 1 AS slot,
           (sum(size) OVER in_shard - size)::BIGINT AS byte_offset
    FROM cut WINDOW in_shard AS (PARTITION BY shard ORDER BY doc_id)"""

NUMBERED_TURNS = """numbered AS (
    SELECT conv_id, coalesce(role, '') AS speaker, coalesce(text, '') AS said,
           row_number() OVER (PARTITION BY conv_id ORDER BY turn NULLS FIRST, speaker, said) - 1 AS position
    FROM conversations)"""


def prefix_trie(turns: str) -> str:
    """Return the prefix trie query's trailing CTEs and SELECT. ``turns`` names a table shaped like ``numbered``."""
    return rf"""
    visits AS MATERIALIZED (
        SELECT conv_id, count(*) OVER so_far AS depth, string_agg(md5(speaker) || md5(said), '') OVER so_far AS node,
               len(regexp_extract_all(said, '[^\x20\x09-\x0D]+')) AS n_words
        FROM {turns} WINDOW so_far AS (PARTITION BY conv_id ORDER BY position)
        UNION ALL SELECT DISTINCT conv_id, 0, '', 0 FROM conversations),
    steps AS (SELECT *, lead(node) OVER (PARTITION BY conv_id ORDER BY depth) AS child FROM visits),
    nodes AS MATERIALIZED (
        SELECT node, depth, min(conv_id) AS lowest, count(*) AS n_convs, count(DISTINCT child) AS n_children,
               (n_convs - 1) * any_value(n_words) AS saved,
               coalesce(string_agg(conv_id, ',' ORDER BY conv_id) FILTER (child IS NULL), '') AS ends
        FROM steps GROUP BY node, depth),
    subtrees AS (
        SELECT top AS node, count_if(n_children = 0)::BIGINT AS n_leaves, sum(saved)::BIGINT AS saved_tokens
        FROM (SELECT *, left(node, 64 * unnest(range(depth + 1))) AS top FROM nodes) GROUP BY top)
    SELECT n.lowest AS conv_id, n.depth, p.lowest AS parent_conv_id, n.n_convs, n.n_children, n_leaves, saved_tokens,
           sha256(n.ends) AS ends_sha256
    FROM nodes n JOIN subtrees s ON s.node = n.node
    LEFT JOIN nodes p ON p.depth = n.depth - 1 AND p.node = left(n.node, -64)"""


SHARED_OPENINGS = f"WITH {NUMBERED_TURNS}, {prefix_trie('numbered')}"
