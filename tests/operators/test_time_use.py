import pytest
from pyspark.sql.functions import col, lit

from tallyloom.errors import DataQualityError
from tallyloom.operators import time_use
from tests.support import get_physical_plan, collect_sorted_rows, table

NAN, INFINITY = float("nan"), float("inf")


def make_diaries_df(
    spark, rows, activities=("t010101", "t180501", "t180201", "t500101")
):
    return table(
        spark,
        rows,
        ", ".join(
            f"{name} double" for name in ("telfs", "tesex", "teage", *activities)
        ),
    )


def test_classify_columns_uses_first_matching_category():
    column_names = [
        "teage",
        "t180101",
        "t180301",
        "t180501",
        "t180201",
        "t110101",
        "t100101",
        "t170101",
        "t500101",
    ]
    assert time_use.classify_columns(column_names) == {
        "t180101": "primary_needs",
        "t180301": "primary_needs",
        "t180501": "work",
        "t180201": "other",
        "t110101": "primary_needs",
        "t100101": "other",
    }


def test_demographic_labels_at_boundary_values(spark):
    cases = {
        (1, 1, 15): ("working", "male", "young"),
        (2.9, 2, 22): ("working", "female", "young"),
        (3, -1, 23): ("not working", "female", "active"),
        (4, None, 55): ("not working", "female", "active"),
        (-1, 1, 14): ("not working", "male", "elder"),
        (1, 1, 22.5): ("working", "male", "elder"),
        (1, NAN, None): ("working", "female", "elder"),
    }
    excluded_rows = [(5, 1, 30), (None, 1, 30), (NAN, 1, 30)]
    summary_df = time_use.summarize(
        make_diaries_df(spark, [*cases, *excluded_rows], activities=())
    )
    assert collect_sorted_rows(summary_df) == sorted(
        (*labels, 0, 0, 0) for labels in cases.values()
    )


def test_null_and_non_finite_minutes_count_as_zero(spark):
    diaries_df = make_diaries_df(
        spark, [(1, 1, 30, 90, None, NAN, 600), (1, 1, 30, INFINITY, -INFINITY, -30, 0)]
    )
    assert collect_sorted_rows(
        time_use.summarize(diaries_df), *time_use.HOUR_COLUMNS
    ) == [(0, 0, -0.5), (1.5, 0, 0)]
    totals = collect_sorted_rows(time_use.activity_totals(diaries_df))
    assert totals == [
        ("t010101", "primary_needs", 90, 1),
        ("t180201", "other", -30, 0),
        ("t180501", "work", 0, 0),
    ]


def test_all_group_means_variants_round_half_up(spark):
    minutes = [(60, 8.9, 20.99), (67, 9.3, 21), (80, 8.8, 21)]
    summary_df = time_use.summarize(
        make_diaries_df(spark, [(1, 1, 30, *durations, 0) for durations in minutes * 7])
    )
    view_means_df = time_use.group_means_via_view(summary_df, "days")
    for means_df in (
        time_use.group_means(summary_df),
        time_use.group_means_typed(summary_df),
        view_means_df,
    ):
        assert collect_sorted_rows(means_df) == [
            ("working", "male", "active", 1.2, 0.2, 0.3)
        ]


def test_enforce_schema_matches_columns_by_name_without_casting(spark):
    schema = time_use.TIME_USE_RECORD
    summary_df = time_use.summarize(make_diaries_df(spark, []))
    assert (
        time_use.enforce_schema(
            summary_df.select(*schema.names[::-1], lit(1)), schema
        ).columns
        == schema.names
    )
    for invalid_df in (
        summary_df.drop("work"),
        summary_df.withColumn("work", col("work").cast("float")),
    ):
        with pytest.raises(DataQualityError, match="lacks work:double"):
            time_use.enforce_schema(invalid_df, schema)


def test_summarize_pushes_down_filter_and_prunes_unclassified_columns(spark, tmp_path):
    make_diaries_df(spark, [(1, 1, 30, 1, 2, 3, 4)]).write.parquet(f"{tmp_path}/days")
    plan = get_physical_plan(time_use.summarize(spark.read.parquet(f"{tmp_path}/days")))
    assert "LessThanOrEqual(telfs,4.0)" in plan and "t500101" not in plan
