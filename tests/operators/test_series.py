from datetime import datetime, timedelta

from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tallyloom.operators import series
from tallyloom.parallel import generators
from tests.support import collect_sorted_rows, table


def resample_events(spark, events, **options):
    events_df = table(spark, events, "station string, at timestamp_ntz, seconds double")
    return collect_sorted_rows(
        series.resample(
            events_df, "at", {"n": count("*"), "total": F.sum("seconds")}, **options
        )
    )


def test_resample_uses_wall_clock_time_across_dst_transition(spark):
    day = datetime(2025, 3, 9)
    events = [
        ("a", day + timedelta(seconds=offset), 1.5)
        for offset in (0, 9_000, 10_799, 10_800, 32_400)
    ]
    counts = [3, 1, 0, 1]
    assert resample_events(spark, events) == [
        (day + timedelta(hours=3 * bucket), n, 1.5 * n)
        for bucket, n in enumerate(counts)
    ]


def test_resample_fills_each_series_range_across_chunks_and_unix_epoch(
    spark, monkeypatch
):
    monkeypatch.setattr(generators, "STRETCH", 4)
    start_a = datetime(1969, 12, 31, 20)
    start_b = datetime(2030, 1, 1)
    events = [
        ("a", start_a + timedelta(minutes=59), None),
        ("a", start_a + timedelta(hours=8), 2),
        ("b", start_b, 1),
    ]
    expected = [
        ("a", start_a + timedelta(hours=hour), int(hour in (0, 8)), 2 * (hour == 8))
        for hour in range(9)
    ]
    assert resample_events(spark, events, minutes=60, by=["station"]) == [
        *expected,
        ("b", start_b, 1, 1),
    ]


def test_resample_returns_no_buckets_for_empty_input_or_null_timestamps(spark):
    assert resample_events(spark, []) == resample_events(spark, [("a", None, 1)]) == []
