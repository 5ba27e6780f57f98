"""Detect the layout of JSON chat records from their field paths and parse them into canonical turns."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    expr,
    isnull,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from plumbline.llm.frames import packed, stored, text_or_empty, unpack_row
from plumbline.operators.lookup import join_lookup
from plumbline.operators.ordering import with_running_total

TURNS_PER_ROW = 256

_PARSED_RECORD_SCHEMA = (
    "fingerprint string, layout string, turns array<struct<role: string, text: string>>"
)


@dataclass(frozen=True)
class FieldTurnSpec:
    """Maps the fields at `paths` to one turn with a fixed `role`. An `optional` turn is skipped if it has no text."""

    role: str
    paths: tuple[str, ...]
    optional: bool = False

    def required(self) -> set[str]:
        return set() if self.optional else {self.paths[0]}

    def read(self, record: Any) -> Iterator[tuple[str, str]]:
        if (text := _extract_text(record, self.paths)) or not self.optional:
            yield self.role, text


@dataclass(frozen=True)
class MessageListSpec:
    """Maps each element at `path` to a turn. The `role` and `text` paths are relative to the element."""

    path: str
    role: str
    text: tuple[str, ...]
    renamed: Mapping[str, str] = field(default_factory=dict)

    def required(self) -> set[str]:
        return {f"{self.path}.{self.role}", f"{self.path}.{self.text[0]}"}

    def read(self, record: Any) -> Iterator[tuple[str, str]]:
        for message in _get_values_at_path(record, self.path):
            role = _extract_text(message, [self.role])
            yield self.renamed.get(role, role), _extract_text(message, self.text)


Layout = Sequence[FieldTurnSpec | MessageListSpec]

_SYSTEM_TURN = FieldTurnSpec("system", ("system",), optional=True)
# Layouts commonly found in public datasets. In a path, `[]` matches every element of a list.
LAYOUTS: Mapping[str, Layout] = {
    "messages": (
        _SYSTEM_TURN,
        MessageListSpec("messages[]", "role", ("content", "content[].text")),
    ),
    "speakers": (
        _SYSTEM_TURN,
        MessageListSpec(
            "conversations[]", "from", ("value",), {"human": "user", "gpt": "assistant"}
        ),
    ),
    "parts": (
        MessageListSpec(
            "contents[]", "role", ("parts[].text",), {"model": "assistant"}
        ),
    ),
    "instruction": (
        _SYSTEM_TURN,
        FieldTurnSpec("user", ("instruction", "input")),
        FieldTurnSpec("assistant", ("output",)),
    ),
    "completion": (
        _SYSTEM_TURN,
        FieldTurnSpec("user", ("prompt",)),
        FieldTurnSpec("assistant", ("completion",)),
    ),
    "response": (
        _SYSTEM_TURN,
        FieldTurnSpec("user", ("prompt",)),
        FieldTurnSpec("assistant", ("response",)),
    ),
    "question": (
        _SYSTEM_TURN,
        FieldTurnSpec("user", ("question", "context")),
        FieldTurnSpec("assistant", ("answer",)),
    ),
}


def normalise_turns(
    records_df: DataFrame, layouts: Mapping[str, Layout] = LAYOUTS
) -> DataFrame:
    """Parse each JSON `record` and add its schema `fingerprint`, matching `layout` and `turns` (role and text).

    The fingerprint hashes the set of nested field paths, so it is independent of values, field order and list lengths.
    The first layout whose required paths are all present is used; other fields are ignored. Multiple fields in one
    turn are joined with a blank line, and a null role or text becomes an empty string.

    Records that match no layout get null turns and layout; count them by fingerprint to find missing mappings.
    Null or invalid JSON records also get a null fingerprint. Rows are parsed independently and never dropped.
    Texts are never truncated, and empty input produces empty output.
    """
    layouts, arrow_type = dict(layouts), to_arrow_type(
        StructType.fromDDL(_PARSED_RECORD_SCHEMA)
    )
    required_paths = {
        name: set().union(*(spec.required() for spec in specs))
        for name, specs in layouts.items()
    }

    def parse_record(
        text: str | None, layout_cache: dict[str, str | None]
    ) -> tuple | None:
        try:
            record = json.loads(text or "", parse_int=str, parse_float=str)
            paths = set(_iter_field_paths(record))
        except (ValueError, RecursionError):
            return None
        fingerprint = hashlib.sha256(json.dumps(sorted(paths)).encode()).hexdigest()[
            :32
        ]
        if fingerprint not in layout_cache:
            layout_cache[fingerprint] = next(
                (name for name in layouts if required_paths[name] <= paths), None
            )
        if (name := layout_cache[fingerprint]) is None:
            return fingerprint, None, None
        return (
            fingerprint,
            name,
            [turn for spec in layouts[name] for turn in spec.read(record)],
        )

    @arrow_udf(_PARSED_RECORD_SCHEMA)
    def parse_records(texts: pa.Array) -> pa.Array:
        layout_cache = {}
        return pa.array(
            [parse_record(text.as_py(), layout_cache) for text in texts], arrow_type
        )

    parsed_df = packed(records_df, reading=parse_records.asNondeterministic()("record"))
    return unpack_row(
        parsed_df,
        {name: col("reading")[name] for name in ("fingerprint", "layout", "turns")},
    )


def split_by_turn_count(
    turns_df: DataFrame, most_turns: int = TURNS_PER_ROW
) -> tuple[DataFrame, DataFrame]:
    """Split rows into conversations with at most `most_turns` turns and longer ones. Null is a valid `conv_id`."""
    keyed_df = packed(turns_df, conversation=struct("conv_id"))
    long_ids_df = stored(
        keyed_df.groupBy("conversation")
        .count()
        .where(col("count") > most_turns)
        .drop("count")
    )
    join_long_ids = partial(
        join_lookup,
        keyed_df,
        long_ids_df,
        ["conversation"],
        ["row"],
        lookup_bytes=64 * long_ids_df.count(),
    )
    return join_long_ids(how="anti").select("row.*"), join_long_ids(how="semi").select(
        "row.*"
    )


def collect_conversations(turns_df: DataFrame) -> DataFrame:
    """Aggregate rows of `conv_id`, `turn`, `role` and `text` into one row per conversation with ordered `turns`.

    Rows with a null turn sort last, ties are broken by role and text, and duplicates are kept. A null role or text
    becomes an empty string, and empty input produces empty output. Requires one shuffle and is intended for the
    short conversations returned by `split_by_turn_count`.
    """
    return (
        _to_sortable_entries(turns_df).groupBy("conv_id").agg(_collect_sorted_turns())
    )


def collect_conversation_parts(
    turns_df: DataFrame, turns_per_part: int = TURNS_PER_ROW
) -> DataFrame:
    """Like `collect_conversations`, but return one row per `part` of up to `turns_per_part` turns.

    Supports conversations of any length, regardless of how their turns are numbered.
    """
    entries_df = _to_sortable_entries(turns_df).withColumn(
        "copy", monotonically_increasing_id()
    )
    ranked_df = with_running_total(entries_df, ["conv_id"], ["entry", "copy"])
    return ranked_df.groupBy(
        "conv_id", expr(f"before div {turns_per_part} AS part")
    ).agg(_collect_sorted_turns())


def _to_sortable_entries(turns_df: DataFrame) -> DataFrame:
    message = struct(
        coalesce("role", lit("")).alias("role"), text_or_empty().alias("text")
    )
    return turns_df.select(
        "conv_id",
        struct(isnull("turn"), "turn", message.alias("message")).alias("entry"),
    )


def _collect_sorted_turns() -> Column:
    return sort_array(collect_list("entry"))["message"].alias("turns")


def _iter_field_paths(value: Any, path: str = "") -> Iterator[str]:
    yield path
    if isinstance(value, dict):
        for name, child in value.items():
            yield from _iter_field_paths(child, f"{path}.{name}" if path else name)
    elif isinstance(value, list):
        for child in value:
            yield from _iter_field_paths(child, f"{path}[]")


def _get_values_at_path(value: Any, path: str) -> list:
    values = [value]
    for segment in path.split("."):
        values = [
            node.get(segment.removesuffix("[]"))
            for node in values
            if isinstance(node, dict)
        ]
        if segment.endswith("[]"):
            values = [
                element for node in values if isinstance(node, list) for element in node
            ]
    return values


def _extract_text(value: Any, paths: Sequence[str]) -> str:
    """Join the text at `paths`. Lone surrogates, which JSON allows but UTF-8 cannot encode, are replaced with `?`."""
    items = (
        json.dumps(item) if isinstance(item, bool) else item
        for path in paths
        for item in _get_values_at_path(value, path)
    )
    return (
        "\n\n".join(item for item in items if item and isinstance(item, str))
        .encode(errors="replace")
        .decode()
    )
