"""Parser for question-and-answer exports: unquoted CSV without a header."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    get,
    inline_outer,
    lit,
    nullif,
    split,
    struct,
    when,
)

from tallyloom.functions.parsing import INTEGER_PATTERN
from tallyloom.parallel.generators import with_column_computed_once

# Leading numeric fields of a line, in order, as (name, data type, nullable). An optional tag follows.
NUMERIC_FIELDS = (
    ("posting_type", "int", False),
    ("posting_id", "bigint", False),
    ("accepted_answer", "bigint", True),
    ("parent_id", "bigint", True),
    ("score", "int", False),
)


def parse_postings(lines: DataFrame) -> DataFrame:
    """Parse each line as a posting. A line is valid if its numeric fields are plain integers that fit their types.

    Fields after the tag are ignored, and an empty or missing tag is null.
    """
    pattern = ",".join(
        f"(?:{INTEGER_PATTERN})?" if nullable else INTEGER_PATTERN
        for _, _, nullable in NUMERIC_FIELDS
    )
    is_valid = col("line").rlike(rf"\A{pattern}(?:,|\z)")
    raw_fields = [
        nullif(get("fields", position), lit(""))
        for position in range(len(NUMERIC_FIELDS) + 1)
    ]
    values = {}
    for (name, data_type, _), raw_field in zip(NUMERIC_FIELDS, raw_fields):
        values[name] = raw_field.try_cast(data_type)
        is_valid &= raw_field.isNull() | values[name].isNotNull()
    values["tags"] = raw_fields[-1]

    record = when(
        is_valid, array(struct(*(value.alias(name) for name, value in values.items())))
    )
    tokenized = with_column_computed_once(
        lines, "fields", split("line", ",", len(raw_fields) + 1)
    )
    parsed = tokenized.select("line_no", "line", inline_outer(record))
    return parsed.select(
        "line_no", "line", col("posting_id").isNotNull().alias("valid"), *values
    )
