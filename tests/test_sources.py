"""Tests for the source parsers and invalid-record quarantine. All malformed lines are synthetic."""

from datetime import datetime

import pytest
from pyspark.errors import AnalysisException

from tallyloom.errors import DataQualityError
from tallyloom.sources.articles import parse_articles
from tallyloom.sources.diaries import (
    build_diary_schema,
    unpivot_nonzero_cells,
    parse_diaries,
)
from tallyloom.sources.files import list_names, rename_file, write_text
from tallyloom.sources.lines import (
    get_first_line,
    load,
    add_line_numbers,
    read_header,
    read_lines,
    filter_valid_records,
    write_lines,
)
from tallyloom.sources.postings import parse_postings
from tallyloom.sources.trips import TripFile
from tests.support import lines, collect_sorted_rows, setting

OPENING = "<" * 14
MARKER = "</title><text>"
CLOSING = ">" * 16


def collect_in_line_order(df, *columns):
    return [tuple(row) for row in df.orderBy("line_no").select(*columns).collect()]


def test_lines_sort_in_file_order_across_files_and_splits(spark, tmp_path):
    lines_by_file = {
        "0.txt": [],
        "a [1].txt": ["header"] + ["x"] * 400,
        "b.txt": [f"line {n}" for n in range(500)],
    }
    for name, content in lines_by_file.items():
        (tmp_path / name).write_text("\r\n".join(content))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    lines_df = read_lines(session, str(tmp_path))
    assert lines_df.rdd.getNumPartitions() > 2
    assert [
        line for (line,) in collect_in_line_order(lines_df, "line")
    ] == lines_by_file["a [1].txt"] + lines_by_file["b.txt"]
    assert get_first_line(lines_df) == read_header(session, str(tmp_path)) == "header"


def test_articles_are_split_at_first_marker_using_code_point_offsets(spark):
    cases = {
        OPENING + MARKER + CLOSING: (True, "", ""),
        "😀" * 14
        + " Tï"
        + MARKER
        + "a &amp; b "
        + "😀" * 16: (True, " Tï", "a &amp; b "),
        OPENING
        + "t"
        + MARKER
        + "a"
        + MARKER
        + "b"
        + CLOSING: (True, "t", "a" + MARKER + "b"),
        OPENING[1:] + MARKER + "a" + MARKER + CLOSING: (False, None, None),
        OPENING + MARKER + CLOSING[1:]: (False, None, None),
        OPENING + "no marker at all" + CLOSING: (False, None, None),
        "": (False, None, None),
    }
    assert collect_in_line_order(
        parse_articles(lines(spark, *cases)), "valid", "title", "text"
    ) == list(cases.values())


def test_postings_require_well_formed_in_range_integers(spark):
    valid_cases = {
        "1,1,,,5,Java": (1, 1, None, None, 5, "Java"),
        "2,2,,1,-7,": (2, 2, None, 1, -7, None),
        "+9,0000000000000000000000003,4,5,0": (9, 3, 4, 5, 0, None),
        "1,9223372036854775807,,,-2147483648, C# ,more,fields": (
            1,
            2**63 - 1,
            None,
            None,
            -(2**31),
            " C# ",
        ),
    }
    invalid_lines = [
        "",
        "1,1,,",
        "type,id,accepted,parent,score",
        "1,1,,,3.5",
        "1,1,,, 7",
        "1,1,NULL,,7",
        '1,"1",,,7',
        "1,,,,7",
    ]
    invalid_lines += [
        "1,1,,,2147483648",
        "1,1,9223372036854775808,,7",
        "1,1,,+,7",
        "1,1,,,٣",
    ]
    parsed_df = parse_postings(lines(spark, *valid_cases, *invalid_lines))
    expected = [(True, *values) for values in valid_cases.values()] + [
        (False, *[None] * 6)
    ] * len(invalid_lines)
    assert collect_in_line_order(parsed_df, *parsed_df.columns[2:]) == expected


def test_diary_schema_is_derived_from_header(spark):
    header = "case,a.b,t01"
    valid_lines = ["007,4.8e2, 37 ", ",-.5,+0.", "x,1E-2,-0.0"]
    invalid_lines = [
        "",
        "1,2",
        "1,2,3,4",
        "1,,3",
        "1,NA,3",
        "1,2,NaN",
        "1,1e999,3",
        "1,2,-1e999",
        "1,2d,3",
        "1,0x1,3",
        "1,\t2,3",
    ]
    parsed_df = parse_diaries(
        lines(spark, header, *valid_lines, header, *invalid_lines)
    )
    assert parsed_df.dtypes[3:] == [
        ("case", "string"),
        ("a.b", "double"),
        ("t01", "double"),
    ]
    assert collect_in_line_order(parsed_df, "valid") == [(True,)] * len(valid_lines) + [
        (False,)
    ] * len(invalid_lines)
    cells = collect_sorted_rows(
        unpivot_nonzero_cells(filter_valid_records(parsed_df)).drop("line_no")
    )
    assert cells == [
        ("", "a.b", -0.5),
        ("007", "a.b", 480),
        ("007", "t01", 37),
        ("x", "a.b", 0.01),
    ]


def test_diary_schema_rejects_duplicate_column_names():
    assert not any(field.nullable for field in build_diary_schema(["case", "t01"]))
    with pytest.raises(DataQualityError, match="t01"):
        build_diary_schema(["case", "t01", "T01"])


def test_trips_are_read_by_header_name_with_quoting(spark):
    header = 'station_name,"starttime",bike_id,duration_s'
    valid_cases = {
        '"Mill, ""Old"" É",2025-03-09 02:30:00,+7,1e2': (
            'Mill, "Old" É',
            datetime(2025, 3, 9, 2, 30),
            7,
            100.0,
            None,
        ),
        '"","2024-02-29 23:59:59",7.0, 1': (
            None,
            datetime(2024, 2, 29, 23, 59, 59),
            None,
            None,
            None,
        ),
    }
    invalid_timestamps = [
        "2025-02-29 00:00:00",
        "2025-03-01 24:00:00",
        "2025-3-1 00:00:00",
        "2025-03-01T00:00:00",
        "2025-03-01",
        "",
    ]
    invalid_lines = [
        "",
        "a,2025-03-01 00:00:00,1",
        "a,2025-03-01 00:00:00,1,2,",
        *(f"a,{timestamp},1,2" for timestamp in invalid_timestamps),
    ]
    parsed_df = TripFile.with_own_header(
        lines(spark, header, *valid_cases, header, *invalid_lines)
    ).parse()
    columns = ["station_name", "starttime", "bike_id", "duration_s", "rider_type"]
    assert collect_in_line_order(filter_valid_records(parsed_df), *columns) == list(
        valid_cases.values()
    )
    assert [
        line for (line,) in collect_in_line_order(parsed_df.filter("NOT valid"), "line")
    ] == invalid_lines


def test_trip_file_requires_starttime_column(spark):
    with pytest.raises(DataQualityError, match="starttime"):
        TripFile.with_own_header(lines(spark, "a,b"))


def test_single_value_widens_inferred_type(spark):
    timestamp = "2025-03-01 00:00:00"
    content = [
        "starttime,whole,wide,huge,text,void",
        f"{timestamp},1,2,3,4,",
        f"{timestamp},,2.5,{2**63}, 4,",
        "junk,x,x,x,x,x",
    ]
    trip_file = TripFile.with_own_header(lines(spark, *content))
    assert collect_sorted_rows(trip_file.infer_types()) == [
        (0, "starttime", "timestamp", 2, 0),
        (1, "whole", "bigint", 1, 1),
        (2, "wide", "double", 2, 0),
        (3, "huge", "double", 2, 0),
        (4, "text", "string", 2, 0),
        (5, "void", "string", 0, 2),
    ]


def test_load_quarantines_invalid_lines_unchanged_and_never_overwrites(spark, tmp_path):
    parsed_df = parse_postings(lines(spark, "1,1,,,5", " broken "))
    path = str(tmp_path / "postings")
    load_result = load(parsed_df, path)
    assert collect_sorted_rows(load_result.quarantined) == [(20, " broken ")]
    assert collect_sorted_rows(load_result.by_line(), "line_no", "valid", "score") == [
        (10, True, 5),
        (20, False, None),
    ]
    with pytest.raises(AnalysisException, match="already exists"):
        load(parsed_df, path)


def test_strict_mode_fails_before_writing(spark, tmp_path):
    with pytest.raises(DataQualityError, match="20: 'broken'"):
        load(
            parse_postings(lines(spark, "1,1,,,5", "broken")),
            str(tmp_path / "out"),
            strict=True,
        )
    assert not list(tmp_path.iterdir())


def test_write_text_creates_file_but_never_overwrites(spark, tmp_path):
    assert list_names(spark, f"{tmp_path}/new") == []
    write_text(spark, f"{tmp_path}/new/note.txt", "é")
    with pytest.raises(FileExistsError):
        write_text(spark, f"{tmp_path}/new/note.txt", "other")
    assert list_names(spark, f"{tmp_path}/new") == ["note.txt"]
    assert (tmp_path / "new" / "note.txt").read_text(encoding="utf-8") == "é"


def test_written_lines_are_numbered_consecutively_across_files_and_splits(
    spark, tmp_path
):
    plain_lines = ["", " ", '"a",\\n', "é" * 900, *map(str, range(300)), "", ""]
    write_lines(
        lines(spark, "a\rb", "c\r", "d\r\ne\n", *plain_lines), f"{tmp_path}/dump"
    )
    with setting(spark, "spark.sql.files.maxPartitionBytes", "200"):
        actual = collect_sorted_rows(
            add_line_numbers(read_lines(spark, f"{tmp_path}/dump"))
        )
    assert actual == list(enumerate([*"abcde", "", *plain_lines], start=1))
    write_lines(lines(spark), f"{tmp_path}/none")
    assert add_line_numbers(read_lines(spark, f"{tmp_path}/none")).isEmpty()


def test_rename_file_never_overwrites_destination(spark, tmp_path):
    for name in ("a", "b"):
        write_text(spark, f"{tmp_path}/{name}", name)
    with pytest.raises(FileExistsError):
        rename_file(spark, f"{tmp_path}/a", f"{tmp_path}/b")
    rename_file(spark, f"{tmp_path}/a", f"{tmp_path}/c")
    assert {
        name: (tmp_path / name).read_text() for name in list_names(spark, str(tmp_path))
    } == {"b": "b", "c": "a"}
