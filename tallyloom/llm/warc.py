"""Build and parse WARC 1.1 (ISO 28500) record headers, and read and write WARC files.

In a records DataFrame, ``head`` is the raw WARC header plus any HTTP header, and ``payload`` is the rest of the content
block. Concatenating ``head``, ``payload`` and ``TERMINATOR`` reproduces the record byte for byte.
"""

import base64
import gzip
import io
import re
from collections.abc import Iterable, Iterator, Mapping
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    nullif,
    regexp_extract,
    replace,
    sha1,
    substring_index,
    unhex,
)

from tallyloom.errors import DataQualityError
from tallyloom.sources.files import list_names, rename_file

CRLF = "\r\n"
RECORD_PREFIX = b"WARC/"
TERMINATOR = b"\r\n\r\n"
RECORDS_SCHEMA = "file string, position bigint, head binary, payload binary"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BATCH_BYTES = 4 << 20
GZIP_LEVEL = 6


def header(start_line: str, fields: Mapping[str, Column]) -> Column:
    """Build a WARC or HTTP header, including the trailing blank line. Fields with null values are omitted."""
    lines = (
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    )
    return concat_ws(CRLF, lit(start_line), *lines, lit(CRLF))


def field(head: Column, name: str) -> Column:
    """Extract a WARC header field's value, or null if it is missing or empty. The HTTP header is not searched."""
    warc_header = substring_index(head.cast("string"), TERMINATOR.decode(), 1)
    return nullif(
        regexp_extract(warc_header, rf"(?i)\r\n{re.escape(name)}:[ \t]*([^\r\n]*)", 1),
        lit(""),
    )


def escape_uri(url: Column) -> Column:
    """Percent-encode whitespace that could terminate the header line or truncate the URL."""
    for char in "\r\n\t ":
        url = replace(url, lit(char), lit(f"%{ord(char):02X}"))
    return url


def payload_digest(payload: Column) -> Column:
    """Return the Base32-encoded SHA-1 digest of a payload, as used in WARC headers."""

    def encode_base32(digests: pa.Array) -> pa.Array:
        return pa.array(
            [base64.b32encode(digest) for digest in digests.to_pylist()], pa.string()
        )

    return arrow_udf(encode_base32, "string")(unhex(sha1(payload)))


def write_warc(records: DataFrame, output_dir: str) -> None:
    """Write each partition as a ``.warc.gz`` file in a new directory. Null payloads are treated as empty.

    Each record is a separate gzip member, so a reader can decompress it independently given its offset. Files are
    written through Spark's text sink, which preserves the bytes and commits one attempt per task, and then renamed.
    """

    def compress(batch: pa.Array) -> pa.Array:
        return pa.array(
            (_gzip_member(record.as_buffer())[:-1] for record in batch),
            pa.binary(),
            size=len(batch),
        )

    spark = records.sparkSession
    content = concat("head", coalesce("payload", lit(b"")), lit(TERMINATOR))
    # The text sink requires a line separator, so use it to write the trailing zero byte of each gzip member.
    records.select(arrow_udf(compress, "binary")(content).cast("string")).write.text(
        output_dir, "none", lineSep="\0"
    )
    for name in list_names(spark, output_dir):
        rename_file(
            spark,
            f"{output_dir}/{name}",
            f"{output_dir}/{name.removesuffix('.txt')}.warc.gz",
        )


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read WARC files into ``RECORDS_SCHEMA`` rows, numbered from 0 within each file.

    Corrupt files raise an error, and empty files produce no rows. Files ending in ``.gz`` are decompressed, whether
    gzipped per file or per record. Files are streamed, so a task holds one batch of records regardless of file size.
    Record boundaries can only be determined from ``Content-Length``, so the splits of an uncompressed file are first
    put in order by a sort that can spill to disk.
    """

    def parse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            pair
            for batch in batches
            for pair in zip(batch["file"].to_pylist(), batch["piece"])
        )
        for file_path, file_chunks in groupby(chunks, itemgetter(0)):
            stream = io.BufferedReader(
                _ReassembledStream(chunk.as_py() for _, chunk in file_chunks)
            )
            rows = []
            size = 0
            for position, (head, payload) in enumerate(
                _parse_records(stream, file_path)
            ):
                rows.append(
                    {
                        "file": file_path,
                        "position": position,
                        "head": head,
                        "payload": payload,
                    }
                )
                if (size := size + len(head) + len(payload)) >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows)
                    rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows)

    raw_df = spark.read.text(path, lineSep=RECORD_PREFIX.decode())
    is_gzipped = col("_metadata.file_name").endswith(".gz")
    content_exprs = ("_metadata.file_path file", "binary(value) piece")
    order_exprs = (
        "_metadata.file_block_start split_offset",
        "monotonically_increasing_id() counter",
    )
    uncompressed_df = (
        raw_df.filter(~is_gzipped)
        .selectExpr(*content_exprs, *order_exprs)
        .repartition("file")
    )
    uncompressed_df = uncompressed_df.sortWithinPartitions(
        "file", "split_offset", "counter"
    )
    gzipped_df = raw_df.filter(is_gzipped).selectExpr(*content_exprs)
    return gzipped_df.mapInArrow(parse, RECORDS_SCHEMA).union(
        uncompressed_df.mapInArrow(parse, RECORDS_SCHEMA)
    )


class _ReassembledStream(io.RawIOBase):
    """A byte stream that reassembles a file split on ``RECORD_PREFIX``. Chunks are fetched lazily."""

    def __init__(self, chunks: Iterator[bytes]):
        self._pieces = chunks
        self._current = io.BytesIO(next(chunks))

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while (
            not (n_bytes := self._current.readinto(buffer))
            and (chunk := next(self._pieces, None)) is not None
        ):
            self._current = io.BytesIO(RECORD_PREFIX + chunk)
        return n_bytes


def _gzip_member(record: bytes) -> bytes:
    """Gzip a record, ensuring that the output ends in a zero byte.

    Below 16 MB, the high byte of the gzip length field is already zero. Otherwise an empty gzip member is appended.
    """
    member = gzip.compress(record, GZIP_LEVEL, mtime=0)
    return member if member.endswith(b"\0") else member + gzip.compress(b"", mtime=0)


def _parse_records(stream: BinaryIO, file_path: str) -> Iterator[tuple[bytes, bytes]]:
    while head := stream.readline():
        while (
            not head.endswith(TERMINATOR)
            and head.startswith(RECORD_PREFIX)
            and (line := stream.readline())
        ):
            head += line
        length_match = re.search(rb"(?i)\r\nContent-Length:[ \t]*(\d+)[ \t]*\r\n", head)
        block = stream.read(int(length_match[1])) if length_match else None
        if block is None or stream.read(len(TERMINATOR)) != TERMINATOR:
            raise DataQualityError(
                f"{file_path} has a damaged record, which begins {head[:80]!r}"
            )
        is_http = re.search(rb"(?i)\r\nContent-Type:[ \t]*application/http", head)
        payload_start = (
            block.index(TERMINATOR) + len(TERMINATOR)
            if is_http and TERMINATOR in block
            else 0
        )
        yield head + block[:payload_start], block[payload_start:]
