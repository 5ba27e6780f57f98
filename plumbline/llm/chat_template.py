"""Render canonical turns as training text with a loss mask, and parse that text back into turns."""

from __future__ import annotations

import hashlib
import itertools
import re
from collections.abc import Iterable, Iterator, Sequence
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    asc_nulls_last,
    coalesce,
    concat,
    length,
    lit,
    replace,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from plumbline.llm.frames import packed, unpack_row

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

# Every special token starts with `<|`, so escaping that prefix guarantees the text cannot contain one.
_TEXT_ESCAPES = {"\\": "\\\\", "<|": "<\\|"}
_ROLE_ESCAPES = _TEXT_ESCAPES | {"\n": "\\n"}
_TURN_PATTERN = re.compile(
    f"{re.escape(TURN_START)}(.*?)\n(.*?){re.escape(TURN_END)}", re.DOTALL
)
_AUDIT_SCHEMA = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def format_turns(
    conversations_df: DataFrame, trained_roles: Sequence[str] = ("assistant",)
) -> DataFrame:
    """Render each row's `turns` as `formatted` text, and add `loss_spans` covering the text of `trained_roles`.

    Each turn is rendered as `<|im_start|>role`, a newline, its text, `<|im_end|>` and a newline. Roles and texts
    are backslash-escaped so they cannot inject turn delimiters. Spans are half-open and measured in code points.

    A null role or text is treated as empty. Null `turns` produce a null text and mask; an empty array produces empty
    ones. Rows are formatted independently, without truncation or a shuffle, and empty input produces empty output.
    """

    def to_segment(turn: Column) -> Column:
        header = concat(
            lit(TURN_START), _escape(turn["role"], _ROLE_ESCAPES), lit("\n")
        )
        is_trained = turn["role"].isin(*trained_roles)
        body = _escape(turn["text"], _TEXT_ESCAPES)
        return struct(
            header.alias("head"), body.alias("body"), is_trained.alias("trained")
        )

    def accumulate_spans(acc: Column, segment: Column) -> Column:
        start = acc["length"] + length(segment["head"])
        end = start + length(segment["body"])
        appended_spans = array_append(
            acc["spans"], struct(start.alias("start"), end.alias("end"))
        )
        spans = when(segment["trained"], appended_spans).otherwise(acc["spans"])
        return struct((end + len(TURN_END)).alias("length"), spans.alias("spans"))

    initial_acc = struct(lit(0), array()).cast(
        "struct<length: long, spans: array<struct<start: long, end: long>>>"
    )
    rendered_turns = transform(
        "pieces",
        lambda segment: concat(segment["head"], segment["body"], lit(TURN_END)),
    )
    output_cols = {
        "formatted": array_join(rendered_turns, ""),
        "loss_spans": aggregate("pieces", initial_acc, accumulate_spans)["spans"],
    }
    return unpack_row(
        packed(conversations_df, pieces=transform("turns", to_segment)), output_cols
    )


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Parse formatted text back into (role, text) pairs."""
    return [
        (unescape(role), unescape(text))
        for role, text in _TURN_PATTERN.findall(formatted)
    ]


def unescape(text: str) -> str:
    """Undo the escaping of a role or text."""
    return re.sub(r"\\(.)", lambda match: "\n" if match[1] == "n" else match[1], text)


def audit_round_trip(parts_df: DataFrame) -> DataFrame:
    """Checksum each conversation using only `formatted` and `loss_spans`, to verify that formatting was lossless.

    Returns `conv_id`, `n_turns`, `turns_sha256` (over each role and text followed by a newline), `loss_chars` and
    `loss_sha256` (over the unescaped text in the loss spans), and `formatted_chars`. Rows are hashed incrementally in
    `part` order, nulls last, so memory usage does not grow with conversation length. Null is a valid `conv_id`.
    Without a `part` column, each row is treated as a complete conversation and no shuffle is needed.
    """
    audit_schema = StructType(
        [parts_df.schema["conv_id"], *StructType.fromDDL(_AUDIT_SCHEMA)]
    )
    arrow_schema = to_arrow_schema(audit_schema)

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        digests = (
            _digest(*conversation)
            for conversation in itertools.groupby(rows, itemgetter("conv_id"))
        )
        while digest_batch := list(itertools.islice(digests, 10_000)):
            yield pa.RecordBatch.from_pylist(digest_batch, arrow_schema)

    if "part" not in parts_df.columns:
        return parts_df.select("conv_id", "formatted", "loss_spans").mapInArrow(
            digest_partition, audit_schema
        )
    partitioned_df = parts_df.select(
        "conv_id", "part", "formatted", "loss_spans"
    ).repartition("conv_id")
    return partitioned_df.sortWithinPartitions(
        "conv_id", asc_nulls_last("part")
    ).mapInArrow(digest_partition, audit_schema)


def _digest(conv_id: int | None, parts: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
    for part in parts:
        formatted = part["formatted"] or ""
        counts["formatted_chars"] += len(formatted)
        for role, text in parse_turns(formatted):
            counts["n_turns"] += 1
            turns_hash.update(f"{role}\n{text}\n".encode())
        for span in part["loss_spans"] or []:
            text = unescape(formatted[span["start"] : span["end"]])
            counts["loss_chars"] += len(text)
            loss_hash.update(text.encode())
    return counts | {
        "conv_id": conv_id,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }


def _escape(text: Column, escapes: dict[str, str]) -> Column:
    text = coalesce(text, lit(""))
    for raw, escaped in escapes.items():
        text = replace(text, lit(raw), lit(escaped))
    return text
