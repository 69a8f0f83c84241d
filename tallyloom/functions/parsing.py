"""Strict parsers for text fields. Each returns null where a cast would coerce, trim or fail the job."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, length, lit, regexp_extract_all, replace, when

INTEGER_PATTERN = r"[+-]?+[0-9]++"
DECIMAL_PATTERN = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"
TIMESTAMP_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"
QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the regex matches the entire string."""
    return text.rlike(rf"\A(?:{pattern})\z")


def is_finite(value: Column) -> Column:
    """Check whether a value is finite. Also false for NaN, which Spark orders above infinity."""
    return F.abs(value) < float("inf")


def parse_integer(text: Column) -> Column:
    """Parse ASCII digits with an optional sign as a 64-bit integer."""
    return when(is_full_match(text, INTEGER_PATTERN), text.try_cast("bigint"))


def parse_decimal(text: Column) -> Column:
    """Parse a decimal number with an optional exponent as a finite double."""
    value = text.try_cast("double")
    return when(is_full_match(text, DECIMAL_PATTERN) & is_finite(value), value)


def parse_wall_clock(text: Column) -> Column:
    """Parse a valid timestamp in the exact format ``yyyy-MM-dd HH:mm:ss`` as a ``timestamp_ntz``."""
    return when(is_full_match(text, TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def split_csv_line(line: Column) -> Column:
    """Split a CSV line into fields, preserving quotes. Commas inside quoted fields are not delimiters."""
    return regexp_extract_all(
        concat(line, lit(",")), lit(f"({QUOTED_FIELD_PATTERN}|[^,]*+),"), 1
    )


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes."""
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    content = field.substr(lit(2), length(field) - 2)
    return when(is_quoted, replace(content, lit('""'), lit('"'))).otherwise(field)


def identifier(name: str) -> str:
    """Quote a column name, such as one from a file header, as a Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"
