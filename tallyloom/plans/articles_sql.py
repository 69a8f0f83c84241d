"""DuckDB reference SQL for the queries in ``articles``."""

_DUMP_CTE = """dump AS (
    SELECT line_no, valid, CASE WHEN valid THEN line[15:marker - 1] END AS title,
           CASE WHEN valid THEN line[marker + 14:length(line) - 16] END AS text
    FROM (SELECT *, strpos(line, '</title><text>') AS marker, marker > 14 AND length(line) >= marker + 29 AS valid
          FROM article_lines))"""

_MENTIONS_CTE = """mentions AS (
    SELECT name AS term, title, text FROM articles JOIN languages ON list_contains(string_split(text, ' '), name))"""

_RANKED_VOCABULARY = """
    SELECT name AS term, count(text) AS n_articles, (row_number() OVER (ORDER BY count(text) DESC, pos))::INT AS rank
    FROM languages LEFT JOIN {source} ON list_contains(string_split(text, ' '), name) GROUP BY name, pos"""

PARSED_DUMP = f"WITH {_DUMP_CTE} SELECT * FROM dump"

DUMP_RANKING = f"WITH {_DUMP_CTE} {_RANKED_VOCABULARY.format(source='dump')}"

VOCABULARY_RANKING = _RANKED_VOCABULARY.format(source="articles")

JAVA_ARTICLES = "SELECT title, text FROM articles WHERE list_contains(string_split(text, ' '), 'Java')"

JAVA_ARTICLE_COUNT = (
    f"SELECT 'Java' AS term, count(*) AS n_articles FROM ({JAVA_ARTICLES})"
)

INVERTED_INDEX = f"WITH {_MENTIONS_CTE} SELECT term, title, count(*) AS n_articles FROM mentions GROUP BY term, title"

MENTIONED_TERM_RANKING = f"""
    WITH {_MENTIONS_CTE}
    SELECT term, count(*) AS n_articles, (rank() OVER (ORDER BY count(*) DESC))::INT AS rank
    FROM mentions GROUP BY term"""

TOP_WORDS_PER_TOPIC = f"""
    WITH {_MENTIONS_CTE}, words AS (SELECT term AS topic, unnest(string_split(text, ' ')) AS word FROM mentions)
    SELECT topic, (row_number() OVER (PARTITION BY topic ORDER BY count(*) DESC, word))::INT AS rank, word,
           count(*) AS weight
    FROM words WHERE word <> '' GROUP BY topic, word QUALIFY rank <= 20"""

NUMBERED_DUMP_LINES = r"""
    WITH split AS (
        SELECT line_no, regexp_split_to_array(line || chr(10), '\r\n|\r|\n')[:-2] AS parts FROM article_lines)
    SELECT row_number() OVER (ORDER BY line_no, part) AS position, line
    FROM (SELECT line_no, generate_subscripts(parts, 1) AS part, unnest(parts) AS line FROM split)"""
