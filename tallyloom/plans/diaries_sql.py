"""DuckDB reference SQL for the ``diaries`` queries."""

from tallyloom.plans.inputs_sql import DECIMAL_PATTERN

_FILE_CELLS = f"""header AS (SELECT string_split(arg_min(line, line_no), ',') AS names FROM survey_lines),
    texts AS (
        SELECT line_no AS diary, f[1] AS tucaseid, unnest(names[2:]) AS name, unnest(f[2:]) AS text
        FROM (SELECT line_no, string_split(line, ',') AS f FROM survey_lines), header WHERE len(f) = len(names)),
    cells AS (
        SELECT diary, tucaseid, name, try_cast(text AS DOUBLE) AS v FROM texts
        QUALIFY bool_and(regexp_full_match(text, ' *{DECIMAL_PATTERN} *') AND coalesce(isfinite(v), false))
                OVER (PARTITION BY diary))"""

_TABLE_CELLS = """cells AS (
    FROM (SELECT row_number() OVER () AS diary, * FROM respondents)
    UNPIVOT INCLUDE NULLS (v FOR name IN (COLUMNS(* EXCLUDE (diary, tucaseid)))))"""

_DAILY_TOTALS = """classed AS (
        SELECT *, CASE WHEN isfinite(v) THEN v ELSE 0 END AS spent,
               CASE WHEN regexp_matches(name, '^t(01|03|11|1801|1803)') THEN 'primary_needs'
                    WHEN regexp_matches(name, '^t(05|1805)') THEN 'work'
                    WHEN regexp_matches(name, '^t(0[246789]|1[0234568])') THEN 'other' END AS kind
        FROM cells),
    totals AS (
        SELECT diary, tucaseid, max(v) FILTER (name = 'telfs') AS status, max(v) FILTER (name = 'tesex') AS sex_code,
               max(v) FILTER (name = 'teage') AS years_old,
               coalesce(sum(spent) FILTER (kind = 'primary_needs'), 0) AS on_needs,
               coalesce(sum(spent) FILTER (kind = 'work'), 0) AS on_work,
               coalesce(sum(spent) FILTER (kind = 'other'), 0) AS on_other
        FROM classed GROUP BY diary, tucaseid),
    labelled AS (
        SELECT *, CASE WHEN status >= 1 AND status < 3 THEN 'working' ELSE 'not working' END AS working,
               CASE WHEN sex_code = 1 THEN 'male' ELSE 'female' END AS sex,
               CASE WHEN years_old BETWEEN 15 AND 22 THEN 'young'
                    WHEN years_old BETWEEN 23 AND 55 THEN 'active' ELSE 'elder' END AS age
        FROM totals)"""


def _activity_class_columns_sql(template: str) -> str:
    column_aliases = {
        "on_needs": "primary_needs",
        "on_work": "work",
        "on_other": "other",
    }
    return ", ".join(
        f"{template.format(minutes_col)} AS {alias}"
        for minutes_col, alias in column_aliases.items()
    )


_ROUNDED_MEANS = f"""
    SELECT working, sex, age, {_activity_class_columns_sql('round(sum({}) / (6 * count(*))) / 10')}
    FROM labelled WHERE status <= 4 GROUP BY working, sex, age"""

NONZERO_CELLS = f"""
    WITH {_FILE_CELLS}
    SELECT diary AS line_no, tucaseid AS case_id, name AS column_name, v AS value FROM cells WHERE v <> 0"""

FILE_GROUP_MEANS = f"WITH {_FILE_CELLS}, {_DAILY_TOTALS} {_ROUNDED_MEANS}"

GROUP_MEANS = f"WITH {_TABLE_CELLS}, {_DAILY_TOTALS} {_ROUNDED_MEANS}"

UNROUNDED_GROUP_MEANS = f"""
    WITH {_TABLE_CELLS}, {_DAILY_TOTALS}
    SELECT working, sex, age, count(*) AS n_respondents, {_activity_class_columns_sql('avg({}) / 60')}
    FROM labelled WHERE status <= 4 GROUP BY working, sex, age"""

ACTIVITY_TOTALS = f"""
    WITH {_TABLE_CELLS}, {_DAILY_TOTALS}
    SELECT name AS activity, kind AS activity_class, sum(spent) AS total_minutes,
           count(*) FILTER (spent > 0) AS n_active
    FROM classed WHERE kind IS NOT NULL GROUP BY name, kind"""

DEMOGRAPHICS = f"WITH {_TABLE_CELLS}, {_DAILY_TOTALS} SELECT tucaseid, working, sex, age FROM labelled"

ACTIVITY_HOURS = f"WITH {_TABLE_CELLS}, {_DAILY_TOTALS} SELECT tucaseid, {_activity_class_columns_sql('{} / 60')} FROM labelled"

SUMMARIES = f"""
    WITH {_TABLE_CELLS}, {_DAILY_TOTALS} SELECT working, sex, age, {_activity_class_columns_sql('{} / 60')} FROM labelled WHERE status <= 4"""
