"""Tests for quoted CSV parsing. All input files are synthetic, and some are intentionally malformed."""

import csv
import io
import random
import re

import pytest
from pyspark.sql.functions import col

from tallyloom.sources.quoted import parse_quoted_fields, read_records
from tests.support import collect_sorted_rows, setting


def split_outside_quotes(text, separator):
    parts, in_quotes = [""], False
    for character in text:
        in_quotes ^= character == '"'
        if character == separator and not in_quotes:
            parts.append("")
        else:
            parts[-1] += character
    return parts


def parse_reference_records(text):
    """Return the fields of each non-empty record, with None in place of any record that has an invalid field."""
    *terminated_records, remainder = split_outside_quotes(text, "\n")
    records = []
    for record in filter(
        None, [*(record.removesuffix("\r") for record in terminated_records), remainder]
    ):
        fields = split_outside_quotes(record, ",")
        is_valid = all(re.fullmatch(r'[^"]*|"([^"]|"")*"', field) for field in fields)
        records.append(
            [
                field[1:-1].replace('""', '"') if '"' in field else field
                for field in fields
            ]
            if is_valid
            else None
        )
    return records


def read_record_fields(spark, input_dir):
    rows = collect_sorted_rows(
        read_records(spark, str(input_dir)), "line_no", parse_quoted_fields(col("line"))
    )
    assert [line_no for line_no, _ in rows] == list(range(1, len(rows) + 1))
    return [fields for _, fields in rows]


@pytest.mark.parametrize("split_bytes", ["7", "100", "1000000"])
def test_records_match_csv_module_for_any_split_size(spark, tmp_path, split_bytes):
    rng, buffer = random.Random(0), io.StringIO()
    values = [
        "".join(rng.choices('ab,"\n\n\ré ', k=rng.randint(0, 8))) for _ in range(90)
    ] + ["x\n" * 80]
    csv.writer(buffer).writerows(
        values[start : start + 3] for start in range(0, len(values), 3)
    )
    (tmp_path / "hires.csv").write_bytes(buffer.getvalue().encode("utf-8-sig"))
    with setting(spark, "spark.sql.files.maxPartitionBytes", split_bytes):
        assert read_record_fields(spark, tmp_path) == list(
            csv.reader(io.StringIO(buffer.getvalue(), newline=""))
        )


@pytest.mark.parametrize("ending", ["", "\n\r", '\n"open\n', "\nlast\r"])
def test_handles_arbitrary_file_boundaries_and_stray_quotes(spark, tmp_path, ending):
    rng = random.Random(ending)
    text = "".join(rng.choices(["a", ",", '"', '""', "\n", "\n", "\r", "\r\n"], k=400))
    text += '"' * (text.count('"') % 2) + ending
    boundaries = [0, *sorted(rng.choices(range(len(text)), k=120)), len(text)]
    for part_index, (start, stop) in enumerate(zip(boundaries, boundaries[1:])):
        (tmp_path / f"part-{part_index:03}").write_bytes(text[start:stop].encode())
    assert read_record_fields(spark, tmp_path) == parse_reference_records(text)


def test_handles_empty_file_long_record_and_split_multibyte_character(spark, tmp_path):
    (tmp_path / "0").touch()
    assert read_record_fields(spark, tmp_path) == []
    encoded = ("é," + '"' + 'say ""so""\n' * 20_000 + '"' + ",x" * 20_000).encode()
    (tmp_path / "1").write_bytes(encoded[:1])
    (tmp_path / "2").write_bytes(encoded[1:])
    assert read_record_fields(spark, tmp_path) == [
        ["é", 'say "so"\n' * 20_000, *"x" * 20_000]
    ]
