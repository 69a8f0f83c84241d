"""Normalize prompt, instruction and message records with different layouts into canonical turns.

A record's fingerprint is a hash of its non-null nested field paths. The fingerprint selects one of the declared
layouts per record, so a table can mix layouts, for example when loaded from the JSON files of several datasets.
"""

import hashlib
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations
from operator import getitem

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    concat_ws,
    exists,
    inline,
    lit,
    nullif,
    raise_error,
    sha2,
    struct,
    transform,
    try_element_at,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from tallyloom.llm.frames import nested_literal, sanitize_text

# Maps role names used by other datasets to the canonical roles.
ROLE_ALIASES = {
    "human": "user",
    "prompter": "user",
    "gpt": "assistant",
    "bot": "assistant",
    "model": "assistant",
}


@dataclass(frozen=True)
class FixedRoleTurn:
    """A turn with a fixed role, whose text is the non-empty ``texts`` fields joined by a blank line."""

    role: str
    texts: tuple[str, ...]
    optional: bool = False


@dataclass(frozen=True)
class MessageTurns:
    """One turn per array element, or a single turn if the paths have no ``[]``. Arrays of text are concatenated."""

    role: str
    text: str


@dataclass(frozen=True)
class ChatLayout:
    """The ordered turns of a record. ``position`` is the turn number column for layouts with one turn per record."""

    name: str
    turns: tuple[FixedRoleTurn | MessageTurns, ...]
    position: str | None = None

    def paths(self, required_only: bool = False) -> set[str]:
        """Return the field paths this layout reads or, if ``required_only``, just those the schema must contain."""
        paths = {self.position} - {None}
        for turn in self.turns:
            if isinstance(turn, MessageTurns):
                paths |= {turn.role, turn.text}
            elif not (required_only and turn.optional):
                paths |= set(turn.texts[:1] if required_only else turn.texts)
        return paths


SYSTEM_TURN = FixedRoleTurn("system", ("system",), optional=True)

LAYOUTS = (
    ChatLayout("turn_rows", (MessageTurns("role", "text"),), position="turn"),
    ChatLayout(
        "messages", (SYSTEM_TURN, MessageTurns("messages[].role", "messages[].content"))
    ),
    ChatLayout(
        "message_parts",
        (SYSTEM_TURN, MessageTurns("messages[].role", "messages[].content[].text")),
    ),
    ChatLayout(
        "from_value",
        (SYSTEM_TURN, MessageTurns("conversations[].from", "conversations[].value")),
    ),
    ChatLayout(
        "messages_from_value",
        (SYSTEM_TURN, MessageTurns("messages[].from", "messages[].value")),
    ),
    ChatLayout(
        "role_content",
        (SYSTEM_TURN, MessageTurns("conversations[].role", "conversations[].content")),
    ),
    ChatLayout(
        "instruction_output",
        (
            SYSTEM_TURN,
            FixedRoleTurn("user", ("instruction", "input")),
            FixedRoleTurn("assistant", ("output",)),
        ),
    ),
    ChatLayout(
        "instruction_response",
        (
            SYSTEM_TURN,
            FixedRoleTurn("user", ("instruction", "context")),
            FixedRoleTurn("assistant", ("response",)),
        ),
    ),
    ChatLayout(
        "prompt_completion",
        (
            SYSTEM_TURN,
            FixedRoleTurn("user", ("prompt",)),
            FixedRoleTurn("assistant", ("completion",)),
        ),
    ),
    ChatLayout(
        "prompt_response",
        (
            SYSTEM_TURN,
            FixedRoleTurn("user", ("prompt",)),
            FixedRoleTurn("assistant", ("response",)),
        ),
    ),
    ChatLayout(
        "question_answer",
        (
            SYSTEM_TURN,
            FixedRoleTurn("user", ("question", "context")),
            FixedRoleTurn("assistant", ("answer",)),
        ),
    ),
)


def field_paths(data_type: DataType, path: str = "") -> Iterator[str]:
    """Yield the path of every leaf field in a schema, such as ``messages[].role``."""
    if isinstance(data_type, StructType):
        for field in data_type:
            yield from field_paths(
                field.dataType, f"{path}.{field.name}" if path else field.name
            )
    elif isinstance(data_type, ArrayType):
        yield from field_paths(data_type.elementType, f"{path}[]")
    else:
        yield path


def schema_fingerprint(paths: Iterable[str]) -> str:
    """Return an order-independent hash of field paths."""
    return hashlib.sha256(" ".join(sorted(paths)).encode()).hexdigest()


def detect_layouts(
    records: DataFrame, layouts: Sequence[ChatLayout] = LAYOUTS
) -> DataFrame:
    """Add each record's ``fingerprint``, its matching ``layout`` (if any) and ``read_as``, the layout used to parse it.

    Only the paths of schema-compatible layouts are hashed, so other fields have no effect. A path into an array is
    populated if any element has a non-null value. A record matches a layout if it has no populated paths outside that
    layout. If missing values allow several matches, the first one is chosen.

    A record with values from several layouts matches none, for example when extra columns happen to be named like a
    prompt and its response. It is parsed as a single turn if any single-turn field is populated, and otherwise with
    the layout that has the most populated fields, breaking ties by layout order.
    """
    fingerprint, matched_layout = _match_layout(records, layouts)
    read_as = coalesce(matched_layout, _closest_layout(records, layouts))
    return records.withColumns(
        {"fingerprint": fingerprint, "layout": matched_layout, "read_as": read_as}
    )


def normalize_turns(
    records: DataFrame, layouts: Sequence[ChatLayout] = LAYOUTS, strict: bool = False
) -> DataFrame:
    """Explode records with a ``conv_id`` column into ``conv_id, turn, role, text`` rows, without a shuffle.

    Null roles and texts become empty strings, and a null or empty message array produces no turns. Roles in message
    arrays are mapped through ``ROLE_ALIASES``. A record that matches no layout raises an error if ``strict``, and
    otherwise uses the fallback described in ``detect_layouts``, which can also identify such records.
    """
    schema_paths = set(field_paths(records.schema))
    fingerprint, matched_layout = _match_layout(records, layouts)
    no_match_error = raise_error(
        concat(lit("no chat layout has the fingerprint "), fingerprint)
    )
    layout_name = coalesce(
        matched_layout, no_match_error if strict else _closest_layout(records, layouts)
    )
    turns = None
    for layout in _compatible_layouts(records, layouts):
        turns = when(
            layout_name == layout.name, _extract_turns(layout, schema_paths)
        ).otherwise(turns)
    return records.select("conv_id", inline(turns))


def _compatible_layouts(
    records: DataFrame, layouts: Sequence[ChatLayout]
) -> list[ChatLayout]:
    schema_paths = set(field_paths(records.schema))
    compatible = [
        layout for layout in layouts if layout.paths(required_only=True) <= schema_paths
    ]
    if not compatible:
        raise ValueError(
            f"no chat layout can be read from the fields {sorted(schema_paths)}"
        )
    return compatible


def _match_layout(
    records: DataFrame, layouts: Sequence[ChatLayout]
) -> tuple[Column, Column]:
    schema_paths = set(field_paths(records.schema))
    compatible = _compatible_layouts(records, layouts)
    layout_by_fingerprint, hashed_paths = {}, set()
    for layout in compatible:
        leaf_paths = layout.paths() & schema_paths
        # Include the array's own path so that an empty array still selects a message layout.
        paths = leaf_paths | {path.partition("[]")[0] for path in leaf_paths}
        hashed_paths |= paths
        for size in range(len(paths) + 1):
            for populated_paths in combinations(paths, size):
                layout_by_fingerprint.setdefault(
                    schema_fingerprint(populated_paths), layout.name
                )
    populated_paths = (
        when(_has_value(path), lit(path)) for path in sorted(hashed_paths)
    )
    fingerprint = sha2(concat_ws(" ", *populated_paths), 256)
    return fingerprint, try_element_at(
        nested_literal(layout_by_fingerprint, "map<string, string>"), fingerprint
    )


def _closest_layout(records: DataFrame, layouts: Sequence[ChatLayout]) -> Column:
    schema_paths = set(field_paths(records.schema))
    scores = []
    for index, layout in enumerate(_compatible_layouts(records, layouts)):
        n_values = sum(
            when(_has_value(path), 1).otherwise(0)
            for path in sorted(layout.paths() & schema_paths)
        )
        score = (
            (n_values > 0) & bool(layout.position),
            n_values,
            lit(-index),
            lit(layout.name),
        )
        scores.append(
            struct(*score).cast(
                "struct<is_turn: boolean, n_values: int, earliness: int, name: string>"
            )
        )
    return array_max(array(*scores))["name"]


def _has_value(path: str, element: Column | None = None) -> Column:
    prefix, array_sep, subpath = path.partition("[].")
    value = (
        col(prefix) if element is None else reduce(getitem, prefix.split("."), element)
    )
    return (
        exists(value, lambda item: _has_value(subpath, item))
        if array_sep
        else value.isNotNull()
    )


def _extract_turns(layout: ChatLayout, schema_paths: set[str]) -> Column:
    turn_arrays = [
        (
            _extract_message_turns(turn)
            if isinstance(turn, MessageTurns)
            else _extract_fixed_role_turn(turn, schema_paths)
        )
        for turn in layout.turns
    ]

    def add_turn_number(turn: Column, index: Column) -> Column:
        position = col(layout.position) if layout.position else index
        return struct(
            position.cast("bigint").alias("turn"),
            turn.role.alias("role"),
            turn.text.alias("text"),
        )

    return transform(concat(*turn_arrays), add_turn_number)


def _extract_fixed_role_turn(turn: FixedRoleTurn, schema_paths: set[str]) -> Column:
    texts = (
        nullif(sanitize_text(col(path)), lit(""))
        for path in turn.texts
        if path in schema_paths
    )
    turn_array = array(_build_turn(lit(turn.role), concat_ws("\n\n", *texts)))
    return F.filter(turn_array, lambda x: x.text != "") if turn.optional else turn_array


def _extract_message_turns(turns: MessageTurns) -> Column:
    array_path, array_sep, role_path = turns.role.partition("[].")
    if not array_sep:
        return array(_build_turn(col(turns.role), col(turns.text)))

    def parse_message(message: Column) -> Column:
        raw_role = _extract_text(message, role_path)
        role = coalesce(
            try_element_at(
                nested_literal(ROLE_ALIASES, "map<string, string>"), raw_role
            ),
            raw_role,
        )
        return _build_turn(role, _extract_text(message, turns.text.partition("[].")[2]))

    return coalesce(transform(array_path, parse_message), array())


def _extract_text(value: Column, path: str) -> Column:
    prefix, array_sep, subpath = path.partition("[].")
    value = reduce(getitem, prefix.split("."), value)
    return (
        array_join(transform(value, lambda part: _extract_text(part, subpath)), "")
        if array_sep
        else value.cast("string")
    )


def _build_turn(role: Column, text: Column) -> Column:
    return struct(sanitize_text(role).alias("role"), sanitize_text(text).alias("text"))
