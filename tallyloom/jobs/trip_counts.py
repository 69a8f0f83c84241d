"""Aggregate a bike-hire file into a gap-filled time series of trip counts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from tallyloom.operators.series import THREE_HOURS, resample
from tallyloom.sources.lines import load
from tallyloom.sources.trips import TIME_COLUMN, TripFile


def count_trips(
    lines: DataFrame,
    output_dir: str,
    strict: bool = False,
    bucket_minutes: int = THREE_HOURS,
    header: str | None = None,
) -> DataFrame:
    """Return ``bucket_start, n_trips`` from the first non-empty bucket to the last.

    Out-of-order records are bucketed by event time.
    """
    start_times = TripFile.with_own_header(lines, header).parse(
        {TIME_COLUMN: "timestamp"}
    )
    trips = load(start_times, f"{output_dir}/lines", strict).records
    return resample(trips, TIME_COLUMN, {"n_trips": count("*")}, bucket_minutes)
