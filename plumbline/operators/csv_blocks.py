"""Parallel parsing of arbitrarily large CSV files in line-aligned blocks, with support for multiline quoted cells.

A block (`file_name`, an increasing `block_no` and binary `text`) starts either at a record boundary or inside a quoted
cell, depending on the preceding blocks. Each block therefore carries a small scan summary (`outline`) for both cases.
A window over these summaries resolves each block's initial quote state, after which all blocks are parsed
independently. Only records that span blocks are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bool_or,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    expr,
    ifnull,
    lag,
    last,
    length,
    lit,
    octet_length,
    raise_error,
    sort_array,
    struct,
    substring,
    substring_index,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from plumbline.errors import DataError
from plumbline.functions import csv_bytes, csv_text
from plumbline.operators.csv_files import RECORD_KEY
from plumbline.operators.lookup import join_lookup
from plumbline.runtime import checkpoint

BLOCK_KEY = ["file_name", "block_no"]

_ROW_OVERHEAD_BYTES = 64


def parts_to_blocks(parts_df: DataFrame) -> DataFrame:
    """Build line-aligned blocks from parts (`file_name`, `part_no`, `is_last`, binary `content`) split at any byte.

    A part's trailing partial line is carried over to the next, so every part but the last must contain a line break.
    """
    summary_type = to_arrow_type(DataType.fromDDL(csv_bytes.SCAN_SUMMARY_SCHEMA))

    @arrow_udf(csv_bytes.SCAN_SUMMARY_SCHEMA)
    def scan_blocks(texts: pa.Array) -> pa.Array:
        return pa.array(
            [csv_bytes.outline(text.as_py()) for text in texts], summary_type
        )

    content = col("content")
    after_last_line = substring_index(
        substring_index(content.cast("string"), "\n", -1), "\r", -1
    )
    remainder = when(col("is_last"), lit("")).otherwise(after_last_line).cast("binary")
    line_too_long_error = raise_error(
        concat(lit("A line is longer than a part of "), "file_name")
    )
    checked_remainder = when(length(remainder) < length(content), remainder).otherwise(
        line_too_long_error
    )
    carryover_df = parts_df.select(
        "file_name",
        (col("part_no") + 1).alias("part_no"),
        checked_remainder.alias("lead"),
    )
    trimmed_content = substring(content, 1, length(content) - length(remainder))
    text = concat(ifnull("lead", lit(b"")), trimmed_content)
    joined_df = join_lookup(
        parts_df, carryover_df, ["file_name", "part_no"], how="left"
    )
    blocks_df = joined_df.select(
        "file_name", col("part_no").alias("block_no"), text.alias("text")
    )
    return blocks_df.withColumn("outline", scan_blocks("text"))


def parse_csv_blocks(blocks_df: DataFrame, *, numbered: bool = False) -> DataFrame:
    """Parse files that share a header into one string column per name, preceded by `RECORD_KEY` if `numbered`.

    The header is line 1, and line breaks within cells are not counted. Empty cells become empty strings, missing cells
    become null, and extra cells are dropped. For duplicate column names, the last occurrence is used. Invalid UTF-8
    bytes become U+FFFD. A file with a different header fails the read rather than misaligning its columns.
    `blocks_df` is read several times and must not change between reads.
    """
    offsets_df = checkpoint(_with_block_offsets(blocks_df))
    offsets_bytes, has_spanning_records, header_block = offsets_df.agg(
        F.sum(octet_length("file_name") + _ROW_OVERHEAD_BYTES),
        bool_or("ends_inside"),
        F.min(when(col("records") > 0, struct(*BLOCK_KEY, "begins_inside"))),
    ).first()
    if header_block is None:
        raise DataError("The CSV table has no header.")
    joined_df = join_lookup(
        blocks_df.drop("outline"), offsets_df, BLOCK_KEY, lookup_bytes=offsets_bytes
    )
    header_blocks_df = joined_df.where(
        (col("file_name") == header_block.file_name)
        & (col("block_no") <= header_block.block_no)
    )
    header_cells = csv_text.cells(
        csv_text.extract_first_record(col("text").cast("string"))
    )
    ((header,),) = (
        _reassemble_records(header_blocks_df, header_block.begins_inside)
        .where("line_no = 1")
        .select(header_cells)
        .collect()
    )

    column_indices = {name or f"_c{index}": index for index, name in enumerate(header)}
    if numbered and (
        conflicting_names := sorted(column_indices.keys() & set(RECORD_KEY))
    ):
        raise DataError(
            f"The CSV table cannot be numbered, as it has its own {', '.join(conflicting_names)}."
        )
    cells = (col(f"cell{index}").alias(name) for name, index in column_indices.items())
    return _parse_records(
        _reassemble_records(joined_df, has_spanning_records), header
    ).select(*RECORD_KEY if numbered else (), *cells)


def _with_block_offsets(blocks_df: DataFrame) -> DataFrame:
    """Return each block's quote state (`begins_inside`, `ends_inside`), scan summary and prior record count (`before`)."""
    file_window = Window.partitionBy("file_name").orderBy("block_no")
    # A block preserves its initial quote state, toggles it, or resets it by ending in the same state for both cases.
    toggle_parity = (
        count_if(expr("outside.open AND NOT inside.open")).over(file_window) % 2 == 1
    )
    last_reset_state = last(
        expr("IF(outside.open = inside.open, outside.open != flipped, NULL)"), True
    ).over(file_window)
    parity_df = blocks_df.select(*BLOCK_KEY, "outline.*").withColumn(
        "flipped", toggle_parity
    )
    end_state_df = parity_df.withColumn(
        "ends_inside", last_reset_state.eqNullSafe(True) != col("flipped")
    )
    start_state_df = end_state_df.withColumn(
        "begins_inside", lag("ends_inside", 1, False).over(file_window)
    )
    resolved_df = start_state_df.withColumn(
        "own", expr("IF(begins_inside, inside, outside)")
    )
    record_offset = F.sum("own.records").over(file_window) - col("own.records")
    return resolved_df.select(
        *BLOCK_KEY,
        "begins_inside",
        "ends_inside",
        "own.*",
        record_offset.alias("before"),
    )


def _reassemble_records(blocks_df: DataFrame, has_spanning_records: bool) -> DataFrame:
    """Return chunks of complete records as binary `text`, each with the `line_no` of its first record."""
    complete_df = blocks_df.where("records > int(begins_inside)").withColumn(
        "start", expr("IF(begins_inside, first_end, 0)")
    )
    chunks_df = complete_df.selectExpr(
        "file_name",
        "before + 1 + int(begins_inside) AS line_no",
        "substr(text, start + 1, last_end - start) AS text",
    )
    if not has_spanning_records:
        return chunks_df
    leading_fragment = "IF(begins_inside, struct(before + 1 AS line_no, substr(text, 1, first_end) AS text), NULL)"
    trailing_fragment = """IF(ends_inside AND (records > 0 OR NOT begins_inside),
        struct(before + records + 1 AS line_no, substr(text, last_end + 1) AS text), NULL)"""
    fragments_df = blocks_df.selectExpr(
        *BLOCK_KEY, f"inline(array({leading_fragment}, {trailing_fragment}))"
    ).where("line_no IS NOT NULL")
    sorted_fragments = sort_array(
        collect_list(struct("block_no", col("text").cast("string").alias("text")))
    )
    return chunks_df.union(
        fragments_df.groupBy(*RECORD_KEY).agg(
            concat_ws("", sorted_fragments["text"]).cast("binary")
        )
    )


def _parse_records(chunks_df: DataFrame, header: list[str]) -> DataFrame:
    """Parse chunks into one row per data record, with `RECORD_KEY` and the columns `cell0`, `cell1` and so on."""
    names = [*RECORD_KEY, *(f"cell{index}" for index in range(len(header)))]

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_name, line_no, content in (
            chunk for batch in batches for chunk in zip(*batch.columns)
        ):
            text = content.as_py().decode(errors="replace")
            first_line_no = line_no.as_py()
            if first_line_no == 1 and next(csv_bytes.records(text)) != header:
                raise ValueError(f"The header differs from the others in {file_name}")
            cell_arrays = csv_bytes.columns(text, len(header))
            key_arrays = [
                pa.repeat(file_name, len(cell_arrays[0])),
                pa.array(first_line_no + np.arange(len(cell_arrays[0]))),
            ]
            yield pa.record_batch([*key_arrays, *cell_arrays], names).slice(
                int(first_line_no == 1)
            )

    return chunks_df.mapInArrow(
        parse_batches,
        ", ".join(
            f"{name} {'long' if name == 'line_no' else 'string'}" for name in names
        ),
    )
