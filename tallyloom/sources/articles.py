"""Parser for encyclopedia dumps with one article per line."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, instr, length, lit, when

# Line format: prefix, title, delimiter, text, suffix.
PREFIX_LENGTH = 14
TITLE_TEXT_DELIMITER = "</title><text>"
SUFFIX_LENGTH = 16


def parse_articles(
    lines: DataFrame,
    prefix_length: int = PREFIX_LENGTH,
    suffix_length: int = SUFFIX_LENGTH,
) -> DataFrame:
    """Split each line into ``title`` and ``text`` at the first delimiter, without trimming or unescaping.

    A line is valid if the prefix fits before the delimiter and the suffix after it. Their contents are not checked.
    """
    line = col("line")
    delimiter_offset = instr(line, TITLE_TEXT_DELIMITER) - 1
    text_start = delimiter_offset + len(TITLE_TEXT_DELIMITER)
    text_length = length(line) - text_start - suffix_length
    is_valid = (delimiter_offset >= prefix_length) & (text_length >= 0)
    return lines.select(
        "line_no",
        "line",
        is_valid.alias("valid"),
        when(
            is_valid,
            line.substr(lit(prefix_length + 1), delimiter_offset - prefix_length),
        ).alias("title"),
        when(is_valid, line.substr(text_start + 1, text_length)).alias("text"),
    )
