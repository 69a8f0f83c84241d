"""Queries on time-use diaries."""

from pyspark.sql import DataFrame, SparkSession

from tallyloom.jobs.time_use import mean_daily_hours
from tallyloom.operators import time_use
from tallyloom.parallel.workspace import new_scratch_path
from tallyloom.sources.diaries import unpivot_nonzero_cells, parse_diaries
from tallyloom.sources.lines import load
from tallyloom.sources.tables import read_table, table_path
from tallyloom.streaming.arrivals import read_file_stream
from tallyloom.streaming.maintained import maintain_time_use

SUMMARY_VIEW = "time_use_summaries"


def time_use_job(spark: SparkSession, folder: str) -> DataFrame:
    """Compute mean daily hours per demographic group from the raw survey file."""
    return mean_daily_hours(
        read_table(spark, folder, "survey_lines"), new_scratch_path(spark, "time-use")
    )


def ingest_survey(spark: SparkSession, folder: str) -> DataFrame:
    """Load the raw survey file into a wide table and unpivot its non-zero cells."""
    load_result = load(
        parse_diaries(read_table(spark, folder, "survey_lines")),
        new_scratch_path(spark, "diaries"),
    )
    return unpivot_nonzero_cells(load_result.records)


def classify_activities(spark: SparkSession, folder: str) -> DataFrame:
    """Return each activity's class, total minutes and the number of diaries that record it."""
    return time_use.activity_totals(read_table(spark, folder, "respondents"))


def bucket_demographics(spark: SparkSession, folder: str) -> DataFrame:
    """Return each respondent's employment status, sex and age group."""
    return read_table(spark, folder, "respondents").select(
        "tucaseid", *time_use.demographics()
    )


def activity_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Return each respondent's hours per activity class."""
    diaries_df = read_table(spark, folder, "respondents")
    return diaries_df.select("tucaseid", *time_use.activity_hours(diaries_df.columns))


def time_use_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return demographics and activity hours, without IDs, for respondents in the labour force."""
    return time_use.summarize(read_table(spark, folder, "respondents"))


def time_use_grouped(spark: SparkSession, folder: str) -> DataFrame:
    """Register the summary temp view and return mean daily hours per demographic group as validated records."""
    time_use_summary(spark, folder).createOrReplaceTempView(SUMMARY_VIEW)
    return time_use.group_means_typed(spark.table(SUMMARY_VIEW))


def time_use_grouped_sql(spark: SparkSession, folder: str) -> DataFrame:
    """Compute mean daily hours per demographic group with Spark SQL over the summary view."""
    return time_use.group_means_via_view(time_use_summary(spark, folder), SUMMARY_VIEW)


def stream_time_use(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update mean daily hours per demographic group from a stream of diaries."""
    schema = read_table(spark, folder, "respondents").schema
    stream_df = read_file_stream(spark, table_path(folder, "respondents"), schema)
    return maintain_time_use(stream_df, new_scratch_path(spark, "live-time-use")).wait()
