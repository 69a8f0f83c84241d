"""End-to-end CLI tests, from text input to job output. Input files are synthetic and include malformed lines."""

from datetime import datetime

import numpy as np
import pytest

from tallyloom.cli import main
from tallyloom.model_store import save_model
from tallyloom.operators.models.linear import LinearModel, Terms
from tallyloom.plans.catalog import catalog
from tests.support import collect_sorted_rows, table

QUARANTINE_PATH = "lines/status=quarantined"


@pytest.fixture
def run(spark, tmp_path):
    def run_command(command, input_lines, *options):
        (tmp_path / "input.txt").write_text("\n".join(input_lines), encoding="utf-8")
        return main(
            [
                *command.split(),
                f"{tmp_path}/input.txt",
                "--output",
                f"{tmp_path}/out",
                *options,
            ],
            spark,
        )

    return run_command


@pytest.fixture
def stored(spark, tmp_path):
    return lambda name, *columns: collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/out/{name}"), *columns
    )


def test_rank_terms(run, stored):
    format_article = '"<page><title>{}</title><text>{}</text></page>",'.format
    input_lines = [
        format_article("One", "Go and Zig"),
        "cut off",
        format_article("Go", "only Zig"),
    ]
    assert (
        run("rank-terms", input_lines, "--verify", "--terms", "Ada", "Go", "Zig") == 0
    )
    assert stored("result") == [("Ada", 0, 3), ("Go", 1, 2), ("Zig", 2, 1)]
    assert stored("index", "term", "title") == [
        ("Go", "One"),
        ("Zig", "Go"),
        ("Zig", "One"),
    ]
    assert stored(QUARANTINE_PATH, "line") == [("cut off",)]


def test_cluster_questions(run, stored, tmp_path, caplog):
    input_lines = [
        "1,1,,,5,Go",
        "2,2,,1,7",
        "2,3,,1,3",
        "1,4,5,,0,Zig",
        "2,5,,4,-2",
        "1,6,,,1,go",
        "2,7,,6,4",
        "1,x",
    ]
    assert (
        run("cluster-questions", input_lines, "--clusters", "2", "--terms", "Go", "Zig")
        == 0
    )
    assert stored("result") == [(0, "Go", 100, 1, 7), (1, "Zig", 100, 1, 0)]
    assert (stored("unknown_tags"), stored(QUARANTINE_PATH, "line")) == (
        [(6, "go", 4)],
        [("1,x",)],
    )
    report = (tmp_path / "out" / "report.txt").read_text().splitlines()
    assert [line.split()[:2] for line in report[3:]] == [["0", "Zig"], ["7", "Go"]]
    assert (
        "to [(0, 7), (50000, 0)]" in caplog.text
        and "converged after 1 iterations" in caplog.text
    )


def test_time_use(run, stored, capsys):
    header = "id,telfs,tesex,teage,t010101,t180501,t120101,t500101"
    input_lines = [
        header,
        "01,1,1,22,510,480,120,15",
        header,
        "02,2,1,15,570,240,240,0",
        "03,3,2,14,600,0,300,0",
    ]
    assert run("time-use", input_lines, "--strict") == 0
    assert stored("result") == [
        ("not working", "female", "elder", 10, 0, 5),
        ("working", "male", "young", 9, 6, 3),
    ]
    stdout = capsys.readouterr().out
    assert stdout.index("elder") < stdout.index("young")


def test_time_use_reports_missing_header_columns(run, capsys):
    assert run("time-use", ["id,tesex,t010101", "01,1,510"]) == 1
    assert "lacks telfs, teage" in capsys.readouterr().err


def test_count_trips(run, stored):
    input_lines = [
        "bike,starttime",
        "1,2025-03-01 02:00:00",
        "2,2025-03-01 00:10:00",
        "3,soon",
    ]
    assert run("count-trips", input_lines, "--minutes", "60") == 0
    assert stored("result") == [
        (datetime(2025, 3, 1, hour), n) for hour, n in enumerate([1, 0, 1])
    ]


def test_ingest(run, stored):
    assert (
        run(
            "ingest",
            ["bike,starttime", "1,2025-03-01 02:00:00", "x,soon"],
            "--kind",
            "trips-inferred",
        )
        == 0
    )
    assert stored("status=loaded", "bike", "starttime") == [
        (1, datetime(2025, 3, 1, 2))
    ]
    assert stored("status=quarantined", "line") == [("x,soon",)]


def test_ingest_preserves_newlines_in_quoted_fields(run, stored):
    input_lines = [
        "starttime,station_name",
        '2025-03-01 08:00:00,"Mill,',
        'North"',
        "2025-03-01 09:00:00,Quay",
    ]
    assert run("ingest", input_lines, "--kind", "trips", "--multiline") == 0
    assert stored("status=loaded", "line_no", "station_name") == [
        (2, "Mill,\nNorth"),
        (3, "Quay"),
    ]


def test_stream(run, capsys):
    assert run("stream trip-counts", ["1,2025-03-01 04:00:00,1,1,1,1,member,Mill"]) == 0
    assert "2025-03-01 03:00:00|      1" in capsys.readouterr().out


def test_predict(spark, stored, tmp_path):
    save_model(
        spark,
        LinearModel(Terms.plain(2), np.array([2.0, 3.0]), 1.0),
        f"{tmp_path}/model.json",
    )
    table(spark, [(7, [1, 10], None), (8, [1], None)], "dwellings").write.parquet(
        f"{tmp_path}/new"
    )
    options = f"--model {tmp_path}/model.json --id dwelling_id --width 2 --output {tmp_path}/out"
    assert main(["predict", f"{tmp_path}/new", *options.split()], spark) == 0
    assert stored("result", "id", "predicted") == [(7, 33)]


def test_strict_mode_fails_and_reports_malformed_line(run, capsys):
    assert (
        run("ingest", ["1,1,,,5", "1,1,,,five"], "--kind", "postings", "--strict") == 1
    )
    assert "'1,1,,,five'" in capsys.readouterr().err


def test_existing_output_is_not_overwritten(run, tmp_path, capsys):
    (tmp_path / "out").mkdir()
    (tmp_path / "out" / "precious").touch()
    assert run("ingest", ["1,1,,,5"], "--kind", "postings") == 2
    assert "exists already" in capsys.readouterr().err
    assert [path.name for path in (tmp_path / "out").iterdir()] == ["precious"]


def test_queries_are_listed_and_run_by_name(spark, folder, capsys):
    assert all(query.__doc__ for query in catalog().values())
    assert main(["list"]) == main(["query", "term_doc_count", folder], spark) == 0
    stdout = capsys.readouterr().out
    assert "dbscan_sweep" in stdout and "|Java|" in stdout
