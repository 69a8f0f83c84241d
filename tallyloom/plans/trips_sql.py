"""DuckDB reference SQL for the queries in ``trips``."""

from tallyloom.plans.inputs_sql import DECIMAL_PATTERN, INTEGER_PATTERN

_TRIPS = f"""fields AS (
        SELECT line_no, list_transform(
            regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
            lambda v: CASE WHEN v LIKE '"%"' THEN replace(v[2:-2], '""', '"') ELSE v END) AS f
        FROM trip_lines),
    header AS (SELECT arg_min(f, line_no) AS names FROM fields),
    timed AS (
        SELECT *, f[list_position(names, 'starttime')] AS written,
               try_strptime(written, '%Y-%m-%d %H:%M:%S') AS starttime
        FROM fields, header WHERE len(f) = len(names)),
    trips AS (
        SELECT *, time_bucket(INTERVAL 3 HOUR, starttime) AS bucket_start
        FROM timed WHERE strftime(starttime, '%Y-%m-%d %H:%M:%S') = written),
    cells AS (
        SELECT *, CASE WHEN regexp_full_match(text, '{INTEGER_PATTERN}') THEN try_cast(text AS BIGINT) END AS whole,
               CASE WHEN regexp_full_match(text, '{DECIMAL_PATTERN}') AND isfinite(try_cast(text AS DOUBLE))
                    THEN try_cast(text AS DOUBLE) END AS number
        FROM (SELECT line_no, starttime, (generate_subscripts(f, 1) - 1)::INT AS pos, unnest(names) AS name,
                     nullif(unnest(f), '') AS text
              FROM trips)),
    typed AS (
        SELECT line_no, max(number) FILTER (name = 'duration_s') AS duration_s, starttime,
               max(text) FILTER (name = 'station_id') AS station_id, max(whole) FILTER (name = 'bike_id') AS bike_id,
               max(number) FILTER (name = 'distance_km') AS distance_km,
               max(whole) FILTER (name = 'birth_year') AS birth_year,
               max(text) FILTER (name = 'rider_type') AS rider_type,
               max(text) FILTER (name = 'station_name') AS station_name
        FROM cells GROUP BY line_no, starttime)"""

_BUCKET_SPINE = "unnest(generate_series(min(bucket_start), max(bucket_start), INTERVAL 3 HOUR)) AS bucket_start"

TYPED_TRIPS = f"WITH {_TRIPS} SELECT * FROM typed"

INFERRED_TYPES = f"""
    WITH {_TRIPS}
    SELECT pos, name AS column_name,
           CASE WHEN name = 'starttime' THEN 'timestamp' WHEN count(text) = 0 THEN 'string'
                WHEN count(whole) = count(text) THEN 'bigint' WHEN count(number) = count(text) THEN 'double'
                ELSE 'string' END AS inferred_type,
           count(text) AS n_values, count(*) - count(text) AS n_empty
    FROM cells GROUP BY pos, name"""

NONEMPTY_BUCKETS = f"WITH {_TRIPS} SELECT bucket_start, count(*) AS n_trips FROM trips GROUP BY bucket_start"

TRIP_SERIES = f"""
    WITH {_TRIPS}
    SELECT bucket_start, count(line_no) AS n_trips
    FROM (SELECT {_BUCKET_SPINE} FROM trips) LEFT JOIN trips USING (bucket_start) GROUP BY bucket_start"""

STATION_SERIES = f"""
    WITH {_TRIPS},
    hires AS (SELECT typed.*, bucket_start FROM typed JOIN trips USING (line_no) WHERE station_id IS NOT NULL)
    SELECT station_id, bucket_start, count(line_no) AS n_trips, coalesce(sum(duration_s), 0) AS total_duration_s
    FROM (SELECT station_id, {_BUCKET_SPINE} FROM hires GROUP BY station_id)
    LEFT JOIN hires USING (station_id, bucket_start) GROUP BY station_id, bucket_start"""
