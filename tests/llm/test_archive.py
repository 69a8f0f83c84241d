"""All pages and records in these tests are synthetic."""

import base64
import gzip
import hashlib
import io
import zlib
from itertools import chain, islice, repeat

import pytest
import zstandard
from pyspark.sql.functions import col, lit

from tallyloom.llm import archive, warc
from tallyloom.parallel import skew
from tests.llm.samples import generate_text, with_conflicting_columns
from tests.support import collect_sorted_rows, table

PAGES_SCHEMA = "page_id bigint, url string, html string"


def make_warc_record(
    record_type, block, content_type=b"application/http; msgtype=response"
):
    header = b"WARC/1.0\r\nwarc-type:  %s\r\nX-Odd: \xff\r\nContent-Type: %s\r\ncontent-length: %d\r\n\r\n"
    return header % (record_type, content_type, len(block)) + block + warc.TERMINATOR


def read_index_rows(spark, archive_dir):
    index = archive.index_records(archive.read_archive(spark, archive_dir))
    page_id, refers_to = (
        archive.extract_page_id(col(name)) for name in ("record_id", "refers_to")
    )
    return collect_sorted_rows(
        index.select(
            page_id, "record_type", refers_to, "payload_bytes", "payload_digest", "url"
        )
    )


def test_highest_id_becomes_response_and_edge_case_pages_round_trip(spark, tmp_path):
    warc_like_html = "é\x00\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\n\r\n"
    pages = [
        (None, "u", warc_like_html, "revisit", 7),
        (-3, "u", warc_like_html, "revisit", 7),
        (1, None, None, "revisit", 2),
        (2, "a b\r\nWARC-Refers-To: x", "", "response", None),
        *[(7, "u", warc_like_html, "response", None)] * 2,
        (8, "ü", generate_text(0, 400_000), "response", None),
    ]
    pages_df = with_conflicting_columns(
        table(spark, [page[:3] for page in pages], PAGES_SCHEMA),
        "payload",
        "address",
        "head",
    )
    archive.archive_pages(pages_df, str(tmp_path))
    actual = read_index_rows(spark, str(tmp_path))
    for row, (page_id, _, html, record_type, refers_to) in zip(
        actual, pages, strict=True
    ):
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert row[:5] == (page_id, record_type, refers_to, len(payload), digest)
    assert [row[5] for row in actual[2:4]] == [
        "about:blank",
        "a%20b%0D%0AWARC-Refers-To:%20x",
    ]
    assert spark.read.parquet(f"{tmp_path}/payloads").count() == 2


def test_payloads_are_deduplicated_across_responses_and_runs(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 20)
    for start_id in (0, 100):
        pages = table(
            spark,
            [(start_id + offset, "u", "same") for offset in range(100)],
            PAGES_SCHEMA,
        )
        archive.archive_pages(pages, str(tmp_path), min_revisit_bytes=5)
    assert [row[:4] for row in read_index_rows(spark, str(tmp_path))] == [
        (n, "response", None, 4) for n in range(200)
    ]
    assert spark.read.parquet(f"{tmp_path}/payloads").count() == 1


def test_external_warc_files_round_trip_byte_for_byte(spark, tmp_path):
    body = bytes(range(256)) * 3 + warc.TERMINATOR
    records = [
        make_warc_record(
            b"warcinfo", b"software: none\r\n\r\n", b"application/warc-fields"
        ),
        make_warc_record(b"response", b"HTTP/1.1 200 OK\r\nDate: one\r\n\r\n" + body),
        make_warc_record(b"response", b"HTTP/1.0 200 Fine\r\nDate: two\r\n\r\n" + body),
        make_warc_record(b"resource", b""),
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.warc").write_bytes(b"".join(records))
    (tmp_path / "in/b.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    archive.archive_records(
        warc.read_warc(spark, f"{tmp_path}/in"), f"{tmp_path}/archive"
    )
    assert spark.read.parquet(f"{tmp_path}/archive/payloads").count() == 2

    warc.write_warc(
        archive.read_archive(spark, f"{tmp_path}/archive").orderBy("file", "position"),
        f"{tmp_path}/out",
    )
    written = b"".join(
        gzip.decompress(path.read_bytes())
        for path in sorted((tmp_path / "out").glob("part-*"))
    )
    assert written == b"".join(records) * 2


def test_archived_pages_are_valid_warc_files(spark, tmp_path):
    archive.archive_pages(
        table(spark, [(1, "u", "é"), (2, "u", "é"), (3, "u", None)], PAGES_SCHEMA),
        f"{tmp_path}/archive",
    )
    records = archive.read_archive(spark, f"{tmp_path}/archive")
    warc.write_warc(records, f"{tmp_path}/out")
    assert collect_sorted_rows(
        warc.read_warc(spark, f"{tmp_path}/out"), "head", "payload"
    ) == collect_sorted_rows(records, "head", "payload")


def test_each_record_is_written_as_separate_gzip_member(spark, tmp_path):
    blocks = [b"", bytes(range(256)), b"\0" * (17 << 20), b"last"]
    records = [make_warc_record(b"resource", block) for block in blocks]
    (tmp_path / "whole.warc.gz").write_bytes(gzip.compress(b"".join(records), 1))
    warc.write_warc(
        warc.read_warc(spark, f"{tmp_path}/whole.warc.gz"), f"{tmp_path}/out"
    )
    remaining = b"".join(
        path.read_bytes() for path in sorted((tmp_path / "out").glob("*.warc.gz"))
    )
    members = []
    while remaining:
        decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
        members.append(decompressor.decompress(remaining))
        assert decompressor.eof
        remaining = decompressor.unused_data
    assert members == [*records[:3], b"", records[3]]
    assert collect_sorted_rows(
        warc.read_warc(spark, f"{tmp_path}/out"), "position", "payload"
    ) == list(enumerate(blocks))


@pytest.mark.parametrize("split_bytes", [97, 256, 1 << 20])
def test_nested_records_stay_in_payload_for_any_split_size(
    spark, tmp_path, split_bytes
):
    blocks = [
        make_warc_record(b"resource", b"inner"),
        b"WARC/" * 120,
        b"WWARCWARC/WARC",
        b"",
    ]
    content = b"".join(
        make_warc_record(b"resource", block, b"application/warc") for block in blocks
    )
    (tmp_path / "a.warc").write_bytes(content)
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(content))
    (tmp_path / "empty.warc").write_bytes(b"")
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    actual = collect_sorted_rows(
        warc.read_warc(session, str(tmp_path)), "file", "position", "payload"
    )
    assert [row[1:] for row in actual] == list(enumerate(blocks)) * 2


def test_records_are_parsed_lazily_from_unbounded_stream():
    chunks = chain(
        [b""],
        repeat(
            make_warc_record(b"resource", b"again").removeprefix(warc.RECORD_PREFIX)
        ),
    )
    records = warc._parse_records(
        io.BufferedReader(warc._ReassembledStream(chunks)), "endless"
    )
    assert [payload for _, payload in islice(records, 3)] == [b"again"] * 3


def test_empty_input_writes_empty_warc_files(spark, tmp_path):
    warc.write_warc(table(spark, [], warc.RECORDS_SCHEMA), f"{tmp_path}/out")
    assert warc.read_warc(spark, f"{tmp_path}/out").count() == 0


@pytest.mark.parametrize("damage", ["swapped", "lost"])
def test_corrupt_or_missing_payload_raises(spark, tmp_path, damage):
    archive.archive_pages(
        table(spark, [(1, "u", "page")], PAGES_SCHEMA), f"{tmp_path}/good"
    )
    spark.read.parquet(f"{tmp_path}/good/headers").write.parquet(
        f"{tmp_path}/bad/headers"
    )
    payloads = spark.read.parquet(f"{tmp_path}/good/payloads").withColumn(
        "packed", lit(zstandard.compress(b"fake"))
    )
    payloads.limit(int(damage == "swapped")).write.parquet(f"{tmp_path}/bad/payloads")
    with pytest.raises(Exception, match="lacks an intact payload"):
        archive.read_archive(spark, f"{tmp_path}/bad").collect()


def test_truncated_file_raises(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(
        make_warc_record(b"resource", b"0123456789")[:-8]
    )
    with pytest.raises(Exception, match="damaged record"):
        warc.read_warc(spark, str(tmp_path)).collect()


def test_empty_input_writes_empty_archive(spark, tmp_path):
    archive.archive_pages(table(spark, [], PAGES_SCHEMA), str(tmp_path))
    assert read_index_rows(spark, str(tmp_path)) == []
