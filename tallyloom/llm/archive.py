"""A content-addressed web archive that deduplicates payloads and reconstructs records with a join.

An archive is a directory with two Parquet tables. ``payloads`` stores individually compressed payloads, keyed by their
SHA-256 ``address``. ``headers`` stores each record's raw headers and its payload address, or null if it has no payload.
Payloads are written first, so an interrupted write never leaves a header without its payload.
"""

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    format_string,
    length,
    lit,
    lower,
    octet_length,
    raise_error,
    regexp_extract,
    substring,
    when,
)

from tallyloom.llm import warc
from tallyloom.llm.frames import sha256, sanitize_text
from tallyloom.parallel.skew import HotKeys, salted_join, skew_join
from tallyloom.parallel.workspace import checkpoint
from tallyloom.sources.files import escape_glob, list_names

TABLE_SCHEMAS = {
    "payloads": "address binary, packed binary",
    "headers": "file string, position bigint, head binary, address binary",
}


def archive_pages(
    pages: DataFrame,
    archive_dir: str,
    date: str = "1970-01-01T00:00:00Z",
    min_revisit_bytes: int = 0,
) -> None:
    """Append one WARC record per ``page_id, url, html`` row to an archive, with the UTF-8 HTML as its payload.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the one with the highest id becomes a
    response record and the rest become revisit records. Each record id embeds the page id; see ``extract_page_id``.

    A null ``html`` is treated as empty, a null ``url`` becomes ``about:blank``, and a null id ranks lowest. Duplicate
    rows produce duplicate records. Other columns are ignored. Pages are never truncated, and empty input adds no
    records.
    """
    pages = pages.select(
        "page_id", "url", sanitize_text(col("html")).cast("binary").alias("payload")
    )
    metadata = pages.select(
        "page_id",
        "url",
        sha256(col("payload")).alias("address"),
        length("payload").alias("size"),
        warc.payload_digest(col("payload")).alias("digest"),
    )
    metadata = checkpoint(metadata)
    latest_ids = metadata.groupBy("address").agg(F.max("page_id").alias("latest"))
    is_revisit = ~col("page_id").eqNullSafe(col("latest")) & (
        col("size") >= min_revisit_bytes
    )
    http_header = warc.header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": lit("text/html; charset=utf-8"),
            "Content-Length": col("size"),
        },
    )
    warc_fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(col("page_id")),
        "WARC-Date": lit(date),
        "WARC-Target-URI": warc.escape_uri(coalesce("url", lit("about:blank"))),
        "WARC-Payload-Digest": concat(lit("sha1:"), "digest"),
        "WARC-Profile": when(is_revisit, warc.REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, _record_id(col("latest"))),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": octet_length(http_header)
        + when(is_revisit, 0).otherwise(col("size")),
    }
    headers = skew_join(metadata, latest_ids, ["address"], "left").select(
        lit(None).cast("string").alias("file"),
        col("page_id").cast("bigint").alias("position"),
        concat(warc.header("WARC/1.1", warc_fields), http_header)
        .cast("binary")
        .alias("head"),
        when(~is_revisit & (col("size") > 0), col("address")).alias("address"),
    )
    _write_archive(headers, pages, archive_dir)


def archive_records(records: DataFrame, archive_dir: str) -> None:
    """Append records returned by ``read_warc`` to an archive. Null payloads are treated as empty."""
    address = when(length("payload") > 0, sha256(col("payload")))
    _write_archive(
        records.select("file", "position", "head", address.alias("address")),
        records,
        archive_dir,
    )


def read_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the original ``file, position, head, payload`` of every archived record.

    Each payload is verified by rehashing it. A missing payload or a hash mismatch raises an error.
    """
    headers = _read_archive_table(spark, archive_dir, "headers")
    with_payload = headers.filter(col("address").isNotNull())
    # Concurrent writers may have stored the same payload.
    payloads = _read_archive_table(spark, archive_dir, "payloads").dropDuplicates(
        ["address"]
    )
    joined = salted_join(
        with_payload, payloads, HotKeys.of(with_payload, ["address"]), "left"
    )
    payload = arrow_udf(_decompress, "binary")("packed")
    error = raise_error(
        concat(
            lit("the archive lacks an intact payload for the address "),
            F.hex("address"),
        )
    )
    verified = joined.withColumn(
        "payload", when(sha256(payload) == col("address"), payload).otherwise(error)
    )
    without_payload = headers.filter(col("address").isNull()).withColumn(
        "payload", lit(b"")
    )
    return verified.drop("address", "packed").unionByName(
        without_payload.drop("address")
    )


def index_records(records: DataFrame) -> DataFrame:
    """Return ``record_id, record_type, url, refers_to, payload_bytes, payload_digest`` for every record.

    Size and digest are computed from the payload itself. Revisit records take them from the referenced record, or
    get nulls if that record is not in the input.
    """
    fields = {
        "record_id": "WARC-Record-ID",
        "record_type": "WARC-Type",
        "url": "WARC-Target-URI",
        "refers_to": "WARC-Refers-To",
    }
    metadata = records.select(
        *(
            warc.field(col("head"), name).alias(column)
            for column, name in fields.items()
        ),
        length("payload").cast("bigint").alias("payload_bytes"),
        warc.payload_digest(col("payload")).alias("payload_digest"),
    )
    metadata = checkpoint(metadata)
    is_revisit = col("record_type").eqNullSafe("revisit")
    originals = metadata.filter(~is_revisit)
    targets = originals.selectExpr(
        "record_id refers_to", "payload_bytes", "payload_digest"
    )
    targets = targets.dropDuplicates(["refers_to"])
    return originals.unionByName(
        skew_join(
            metadata.filter(is_revisit).select(*fields), targets, ["refers_to"], "left"
        )
    )


def extract_page_id(record_id: Column) -> Column:
    """Extract the ``page_id`` from a record id generated by ``archive_pages``."""
    return regexp_extract(record_id, "^<urn:page:([^:]*):", 1).try_cast("bigint")


def _record_id(page_id: Column) -> Column:
    return format_string(
        "<urn:page:%s:%s>", page_id, lower(F.hex(substring("address", 1, 16)))
    )


def _write_archive(headers: DataFrame, payloads: DataFrame, archive_dir: str) -> None:
    """Append new payloads, then headers. Payloads are compressed and deduplicated map-side before a single shuffle."""
    spark = headers.sparkSession
    compressed = arrow_udf(_compress, "binary")("payload")
    non_empty = payloads.filter(length("payload") > 0)
    new_payloads = non_empty.select(
        sha256(col("payload")).alias("address"), compressed.alias("packed")
    ).dropDuplicates(["address"])
    if list_names(spark, f"{archive_dir}/payloads"):
        new_payloads = new_payloads.join(
            _read_archive_table(spark, archive_dir, "payloads").select("address"),
            "address",
            "anti",
        )
    new_payloads.write.mode("append").parquet(
        f"{archive_dir}/payloads", compression="none"
    )
    headers.write.mode("append").parquet(f"{archive_dir}/headers", compression="zstd")


def _read_archive_table(
    spark: SparkSession, archive_dir: str, table_name: str
) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        escape_glob(f"{archive_dir}/{table_name}")
    )


def _compress(payloads: pa.Array) -> pa.Array:
    compress = zstandard.ZstdCompressor().compress
    return pa.array(
        (compress(payload.as_buffer()) for payload in payloads),
        pa.binary(),
        size=len(payloads),
    )


def _decompress(frames: pa.Array) -> pa.Array:
    decompress = zstandard.ZstdDecompressor().decompress
    payloads = (
        decompress(frame.as_buffer()) if frame.is_valid else None for frame in frames
    )
    return pa.array(payloads, pa.binary(), size=len(frames))
