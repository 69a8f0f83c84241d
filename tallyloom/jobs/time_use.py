"""Aggregate a wide-format time-use file into mean daily hours per demographic group."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyloom.errors import DataQualityError
from tallyloom.operators.time_use import (
    activity_hours,
    demographics,
    group_means_typed,
    in_labour_force,
)
from tallyloom.sources.diaries import DEMOGRAPHIC_COLUMNS, parse_diaries
from tallyloom.sources.lines import load


def mean_daily_hours(
    lines: DataFrame, output_dir: str, strict: bool = False, header: str | None = None
) -> DataFrame:
    """Return mean hours spent on primary needs, work and other activities, sorted by ``working``, ``sex`` and ``age``.

    Both the schema and the mapping of columns to activity categories are derived from the file header.
    """
    parsed = parse_diaries(lines, header)
    numeric_cols = [name for name, dtype in parsed.dtypes if dtype == "double"]
    if missing_cols := [
        name for name in DEMOGRAPHIC_COLUMNS if name not in numeric_cols
    ]:
        raise DataQualityError(f"the header lacks {', '.join(missing_cols)}")

    filtered = parsed.filter(~col("valid") | in_labour_force())
    summaries = filtered.select(
        "line_no", "line", "valid", *demographics(), *activity_hours(numeric_cols)
    )
    return group_means_typed(load(summaries, f"{output_dir}/lines", strict).records)
