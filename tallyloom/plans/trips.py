"""Queries on bike-share trips."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tallyloom.jobs.trip_counts import count_trips
from tallyloom.operators.series import resample
from tallyloom.parallel.workspace import new_scratch_path
from tallyloom.sources.lines import load, filter_valid_records
from tallyloom.sources.tables import LINES_SCHEMA, read_table, table_path
from tallyloom.sources.trips import TIME_COLUMN, TripFile
from tallyloom.streaming.arrivals import read_file_stream
from tallyloom.streaming.maintained import maintain_trip_counts


def trip_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Count trips in the raw file per three-hour bucket, filling gaps."""
    return count_trips(
        read_table(spark, folder, "trip_lines"), new_scratch_path(spark, "trip-counts")
    )


def ingest_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Load the raw file into a typed table of trips."""
    return load(
        _read_trip_file(spark, folder).parse(), new_scratch_path(spark, "trips")
    ).records


def infer_trip_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Infer each column's type from all of its values."""
    return _read_trip_file(spark, folder).infer_types()


def trips_as_inferred(spark: SparkSession, folder: str) -> DataFrame:
    """Parse trips with the inferred schema and return the valid records."""
    return filter_valid_records(_read_trip_file(spark, folder).parse_inferred())


def station_trip_series(spark: SparkSession, folder: str) -> DataFrame:
    """Compute trip count and total duration per station and three-hour bucket, filling gaps."""
    trips = _read_trip_file(spark, folder).trips().filter(col("station_id").isNotNull())
    aggregations = {"n_trips": count("*"), "total_duration_s": F.sum("duration_s")}
    return resample(trips, TIME_COLUMN, aggregations, by=["station_id"])


def stream_trip_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update trip counts per three-hour bucket from a stream of raw lines."""
    lines = read_file_stream(spark, table_path(folder, "trip_lines"), LINES_SCHEMA)
    return maintain_trip_counts(lines, new_scratch_path(spark, "live-trips")).wait()


def _read_trip_file(spark: SparkSession, folder: str) -> TripFile:
    return TripFile.with_own_header(read_table(spark, folder, "trip_lines"))
