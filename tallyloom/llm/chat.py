"""Format conversations for training with a loss mask, and parse them back.

A turn is serialized as ``<turn>role<text>content</turn>`` followed by a newline. If a role or text contains one of the
three markers, with or without backslashes after its ``<``, it is escaped by inserting one more backslash there. An
unescaped marker in the output is therefore always a delimiter. Parsing removes one backslash, and ordinary text is
left unchanged.
"""

import hashlib
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_remove,
    col,
    collect_list,
    concat,
    count,
    expr,
    flatten,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyloom.llm.chat_layouts import LAYOUTS, ChatLayout, normalize_turns
from tallyloom.llm.frames import materialize_keys
from tallyloom.parallel.workspace import checkpoint

OPEN = "<turn>"
SAYS = "<text>"
CLOSE = "</turn>\n"
MARKER_NAME_PATTERN = "(?:turn|text|/turn)>"
SPANS_SCHEMA = "array<struct<start: int, end: int>>"
DIGESTS_SCHEMA = "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
DIGESTS_PER_BATCH = 1_000
PAGE_CHARS = 1_024


def format_chats(
    records: DataFrame,
    layouts: Sequence[ChatLayout] = LAYOUTS,
    loss_role: str = "assistant",
    max_turns: int = 1_000,
    max_bytes: int = 8 << 20,
    strict: bool = False,
) -> DataFrame:
    """Format records in any of ``layouts`` as ``conv_id, part, formatted, loss_spans``; see ``normalize_turns``.

    ``loss_spans`` cover the texts of ``loss_role`` as zero-based, end-exclusive code point offsets. A conversation
    normally produces one row with a null ``part``. If it exceeds ``max_turns`` turns or ``max_bytes`` of roles and
    texts, it is distributed across tasks and split into parts within both limits. Concatenating them in ascending
    ``part`` order restores the conversation. Turns are never split, so a turn over ``max_bytes`` gets its own part.

    Turns are sorted by turn number (nulls last), then by role and text. Duplicate rows produce duplicate turns, and
    rows with a null ``conv_id`` form one conversation. Columns outside a record's layout are ignored regardless of
    their names. Empty input produces no rows.
    """
    turns = normalize_turns(records, layouts, strict)
    oversized = _find_oversized_conversations(turns, max_turns, max_bytes)
    join_cond = col("conv_id").eqNullSafe(col("long_id"))
    turns = turns.selectExpr(
        "conv_id", "struct(turn IS NULL AS unnumbered, turn, role, text) turn"
    )

    sorted_turns = sort_array(collect_list("turn")).alias("turns")
    parts = (
        turns.join(oversized, join_cond, "anti")
        .groupBy("conv_id")
        .agg(lit(None).cast("bigint").alias("part"), sorted_turns)
    )
    if not oversized.isEmpty():
        ordered = turns.join(oversized, join_cond).orderBy("conv_id", "turn")
        chunked = checkpoint(
            ordered.selectExpr(
                "conv_id",
                "turn",
                "monotonically_increasing_id() DIV turns_per_part part",
            )
        )
        parts = parts.union(chunked.groupBy("conv_id", "part").agg(sorted_turns))

    rendered = parts.withColumn(
        "turns", transform("turns", lambda turn: _format_turn(turn, loss_role))
    )
    formatted = array_join(
        transform("turns", lambda turn: concat(turn.head, turn.body, lit(CLOSE))), ""
    )
    return rendered.select(
        "conv_id",
        "part",
        formatted.alias("formatted"),
        _compute_loss_spans(col("turns")).alias("loss_spans"),
    )


def escape_markers(text: Column) -> Column:
    """Escape turn markers in a text by inserting a backslash after their ``<``."""
    return regexp_replace(text, rf"<(?=\\*{MARKER_NAME_PATTERN})", r"<\\")


def unescape_markers(text: Column) -> Column:
    """Remove the backslashes added by ``escape_markers``."""
    return regexp_replace(text, rf"<\\(?=\\*{MARKER_NAME_PATTERN})", "<")


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into an array of ``role, text`` structs."""

    def parse_turn(fields: Column) -> Column:
        return struct(
            unescape_markers(fields[1]).alias("role"),
            unescape_markers(fields[2]).alias("text"),
        )

    turns = array_remove(split(formatted, CLOSE), "")
    return transform(
        transform(turns, lambda turn: split(turn, f"{OPEN}|{SAYS}")), parse_turn
    )


def extract_loss_text(formatted: Column, spans: Column) -> Column:
    """Return the concatenated, unescaped text covered by the loss mask.

    Spark locates a code point by scanning from the start of the string, so spans are extracted from fixed-size pages
    rather than from the full text.
    """

    def extract_span(span: Column, pages: Column) -> Column:
        first_page, last_page = (
            (offset / PAGE_CHARS).cast("int") for offset in (span.start, span.end)
        )
        page_text = array_join(
            F.slice(pages, first_page + 1, last_page - first_page + 1), ""
        )
        return unescape_markers(
            page_text.substr(span.start % PAGE_CHARS + 1, span.end - span.start)
        )

    wrapped_pages = array(
        regexp_extract_all(formatted, lit(f"(?s).{{1,{PAGE_CHARS}}}+"), 0)
    )
    return array_join(
        flatten(
            transform(
                wrapped_pages,
                lambda pages: transform(spans, lambda s: extract_span(s, pages)),
            )
        ),
        "",
    )


def audit_chats(chats: DataFrame) -> DataFrame:
    """Parse the output of ``format_chats`` and return ``conv_id`` and the ``DIGESTS_SCHEMA`` columns per conversation.

    One digest covers every turn's role and text, each followed by a newline; the other covers the text in the loss
    mask. Hashing is sequential, so the parts of an oversized conversation stream through a single task one at a time.
    """
    schema = StructType([chats.schema["conv_id"], *StructType.fromDDL(DIGESTS_SCHEMA)])
    row_type = pa.struct(to_arrow_schema(schema))

    def digest_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (part.as_py() for batch in batches for part in batch.to_struct_array())
        rows = (
            _compute_digests(*chat)
            for chat in groupby(parts, lambda part: part["conv_id"])
        )
        return (
            pa.RecordBatch.from_struct_array(pa.array(chunk, row_type))
            for chunk in batched(rows, DIGESTS_PER_BATCH)
        )

    parsed = chats.withColumn("turns", parse_turns(col("formatted"))).select(
        "conv_id",
        "part",
        size("turns").alias("n_turns"),
        expr(
            r"array_join(transform(turns, turn -> concat(turn.role, '\n', turn.text, '\n')), '')"
        ).alias("plain"),
        extract_loss_text(col("formatted"), col("loss_spans")).alias("loss"),
        length("formatted").alias("n_chars"),
    )
    multipart = (
        parsed.where("part IS NOT NULL")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    return (
        parsed.where("part IS NULL")
        .mapInArrow(digest_batches, schema)
        .union(multipart.mapInArrow(digest_batches, schema))
    )


def _find_oversized_conversations(
    turns: DataFrame, max_turns: int, max_bytes: int
) -> DataFrame:
    """Return ``long_id, turns_per_part`` for conversations over either limit, sizing parts by the largest turn."""
    turn_bytes = octet_length("role") + octet_length("text")
    stats = turns.groupBy(col("conv_id").alias("long_id")).agg(
        ((count("*") > max_turns) | (F.sum(turn_bytes) > max_bytes)).alias("is_long"),
        F.max(turn_bytes).alias("largest"),
    )
    turns_per_part = f"greatest(1, least({max_turns}, {max_bytes} DIV greatest(1, largest))) turns_per_part"
    return materialize_keys(
        stats.where("is_long").selectExpr("long_id", turns_per_part)
    )


def _format_turn(turn: Column, loss_role: str) -> Column:
    header = concat(lit(OPEN), escape_markers(turn.role), lit(SAYS))
    return struct(
        header.alias("head"),
        escape_markers(turn.text).alias("body"),
        (turn.role == loss_role).alias("has_loss"),
    )


def _compute_loss_spans(turns: Column) -> Column:
    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc.at + length(turn.head)
        end = start + length(turn.body)
        spans = when(
            turn.has_loss,
            array_append(acc.spans, struct(start.alias("start"), end.alias("end"))),
        )
        return struct(
            (end + len(CLOSE)).alias("at"), spans.otherwise(acc.spans).alias("spans")
        )

    initial = struct(lit(0), array()).cast(f"struct<at: int, spans: {SPANS_SCHEMA}>")
    return aggregate(turns, initial, accumulate_spans, lambda acc: acc.spans)


def _compute_digests(conv_id: object, parts: Iterable[dict]) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = n_chars = 0
    for part in parts:
        turns_hash.update(part["plain"].encode())
        loss_hash.update(part["loss"].encode())
        n_turns += part["n_turns"]
        loss_chars += len(part["loss"])
        n_chars += part["n_chars"]
    return (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        n_chars,
    )
