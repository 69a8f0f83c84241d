"""Tests for streaming queries, restarted between input files to simulate scheduled runs or failure recovery."""

from datetime import datetime
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from tallyloom.operators.clustering.kmeans import KMeansModel
from tallyloom.sources.vocabulary import vocabulary
from tallyloom.streaming import maintained, upserts
from tallyloom.streaming.arrivals import read_file_stream, read_line_stream
from tests.support import collect_sorted_rows, setting, table


@pytest.fixture
def arrive(spark, tmp_path):
    def add_file(rows, schema):
        rows = table(spark, rows, schema)
        rows.coalesce(1).write.mode("append").parquet(f"{tmp_path}/in box")
        return read_file_stream(
            spark, f"{tmp_path}/in box", rows.schema, files_per_batch=1
        )

    return add_file


@pytest.fixture
def output(tmp_path):
    return f"{tmp_path}/out"


def test_term_ranking_updates_incrementally_across_restarts(spark, arrive, output):
    def update_ranking(*texts):
        articles_df = arrive([("title", text) for text in texts], "articles")
        return collect_sorted_rows(
            maintained.maintain_term_ranking(
                articles_df, vocabulary(spark, ["C", "D"]), output
            ).wait()
        )

    assert update_ranking("nothing", None) == [("C", 0, 1), ("D", 0, 2)]
    assert update_ranking("C D D", "D") == [("C", 1, 2), ("D", 2, 1)]
    assert update_ranking("C") == [("C", 2, 1), ("D", 2, 2)]


def test_term_ranking_commits_all_state_when_counts_are_not_broadcast(
    spark, arrive, output
):
    def update_ranking(*texts):
        articles_df = arrive([("title", text) for text in texts], "articles")
        return collect_sorted_rows(
            maintained.maintain_term_ranking(
                articles_df, vocabulary(spark, ["C", "D"]), output
            ).wait()
        )

    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        assert update_ranking("C D", "D") == [("C", 1, 2), ("D", 2, 1)]
        assert update_ranking("C", "C") == [("C", 3, 1), ("D", 2, 2)]


def test_answers_are_buffered_until_question_arrives_and_batch_retry_is_idempotent(
    arrive, output, monkeypatch
):
    def update_best_answers(*postings):
        return collect_sorted_rows(
            maintained.maintain_best_answers(
                arrive(postings, "postings"), output
            ).wait()
        )

    def upsert_then_fail(*args):
        original_upsert(*args)
        raise OSError("lost before the batch was recorded as done")

    assert (
        update_best_answers((11, 2, None, 1, 5, None), (2, 1, None, None, 0, "C")) == []
    )
    original_upsert = upserts.UpsertTable.upsert
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(upserts.UpsertTable, "upsert", upsert_then_fail)
        update_best_answers(
            (1, 1, None, None, 0, "Perl"),
            (12, 2, None, 1, 3, None),
            (21, 2, None, 2, -1, None),
        )
    assert update_best_answers((1, 1, None, None, 0, "Java")) == [
        (1, "Java", 5, 2),
        (2, "C", 0, 1),
    ]


def test_means_are_weighted_by_batch_row_count(arrive, output):
    schema = "telfs double, tesex double, teage double, t050101 double"
    arrive([(1, 1, 30, 60), (1, 1, 30, 120), (5, 1, 30, 999)], schema)
    means_df = maintained.maintain_time_use(
        arrive([(1, 1, 30, 540)], schema), output
    ).wait()
    assert collect_sorted_rows(means_df) == [("working", "male", "active", 3, 0, 4, 0)]


def test_late_trips_are_counted_and_invalid_lines_are_quarantined_once(
    spark, tmp_path, output
):
    # Synthetic input: each file includes one line with an invalid date.
    format_trip = "1,{},1,1,1,1,member,Mill".format
    input_dir = tmp_path / "hires"
    input_dir.mkdir()
    for name, timestamps in {
        "a": ["2025-03-01 01:00:00", "2030-01-01 00:00:00"],
        "b": ["2025-03-01 02:59:59"],
    }.items():
        (input_dir / name).write_text(
            "\n".join(
                [*map(format_trip, timestamps), format_trip(f"2025-02-30 {name}")]
            )
        )
        counts_df = maintained.maintain_trip_counts(
            read_line_stream(spark, str(input_dir)), output
        ).wait()
    assert collect_sorted_rows(counts_df) == [
        (datetime(2025, 3, 1), 2),
        (datetime(2030, 1, 1), 1),
    ]
    quarantined = collect_sorted_rows(spark.read.parquet(f"{output}/quarantine/table"))
    assert quarantined == [
        (format_trip("2025-02-30 a"),),
        (format_trip("2025-02-30 b"),),
    ]


def test_running_stream_appends_each_assignment_exactly_once(arrive, output):
    model = KMeansModel(np.array([[0.0], [10.0]]))
    schema = "id bigint, features array<double>"
    maintained.maintain_assignments(arrive([(1, [5])], schema), model, output).wait()
    streaming_job = maintained.maintain_assignments(
        arrive([(2, [13])], schema), model, output, every="1 second"
    )
    arrive([(3, [-1])], schema)
    streaming_job.streams[0].processAllAvailable()
    streaming_job.stop()
    assert collect_sorted_rows(streaming_job.read()) == [
        (1, 0, 5),
        (2, 1, 3),
        (3, 0, 1),
    ]


def test_read_skips_batches_before_latest_snapshot(spark, output, monkeypatch):
    monkeypatch.setattr(upserts, "SNAPSHOT_EVERY", 2)
    batches = [
        table(spark, [("shared", n), (f"only {n}", n)], "key string, value int")
        for n in range(4)
    ]
    upsert_table = upserts.UpsertTable(spark, output, batches[0].schema, ["key"])
    assert upsert_table.read().isEmpty()
    for batch_id in (0, 1, 2, 2, 3):
        upsert_table.upsert(batches[batch_id], batch_id)
    assert collect_sorted_rows(upsert_table.read()) == [
        *((f"only {n}", n) for n in range(4)),
        ("shared", 3),
    ]
    assert {int(path.split("/")[-2]) for path in upsert_table.read().inputFiles()} == {
        2,
        3,
    }


def test_best_answers_use_rocksdb_state_store_without_changing_session_config(
    spark, arrive, output
):
    maintained.maintain_best_answers(
        arrive([(1, 1, None, None, 0, "C")], "postings"), output
    ).wait()
    assert "RocksDBStateStoreProvider" in Path(output, "progress/offsets/0").read_text()
    assert [spark.conf.get(key, None) for key in maintained.ROCKSDB_STATE_SETTINGS] == [
        None,
        None,
    ]
