"""Parquet tables in a data directory. Table ``name`` is stored as the file or directory ``<folder>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

LINES_SCHEMA = "line_no bigint, line string"

SCHEMAS = {
    "languages": "name string, pos bigint",
    "articles": "title string, text string",
    "postings": "posting_id bigint, posting_type int, accepted_answer bigint, parent_id bigint, score int, tags string",
    "points": "point_id bigint, x double, y double",
    "specimens": "specimen_id bigint, site_id bigint, features array<double>, label int, flagged int",
    "dwellings": "dwelling_id bigint, features array<double>, price double",
    "images": "image_id bigint, subject_id bigint, pixels array<double>",
    "article_lines": LINES_SCHEMA,
    "posting_lines": LINES_SCHEMA,
    "survey_lines": LINES_SCHEMA,
    "trip_lines": LINES_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    """Return the path of a table in a data directory."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with its declared schema. ``respondents`` has none, as its activity columns vary by edition."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(table_path(folder, name))
