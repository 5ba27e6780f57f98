"""Read and write CSV tables of any size whose files share the same header."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import pairwise
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, nullif
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, FloatType, StringType, StructField, StructType

from plumbline.errors import ArtifactError
from plumbline.functions import csv_bytes
from plumbline.functions.names import column
from plumbline.functions.numbers import format_decimal
from plumbline.operators.columns import with_columns_evaluated_once
from plumbline.operators.csv_blocks import parse_csv_blocks
from plumbline.runtime import new_work_dir
from plumbline.sources import files
from plumbline.sources.tables import StoredTable, create_overwrite_writer, write_table

BLOCK_BYTES = 2**20

_FILE_BYTES = 2**25
_BLOCK_SCHEMA = f"file_name string, block_no long, text binary, outline {csv_bytes.SCAN_SUMMARY_SCHEMA}"
# Quotes are escaped by doubling them, and leading and trailing whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_csv(
    spark: SparkSession, path: str, *, line_breaks: bool = True
) -> StoredTable:
    """Read a CSV file, or a directory of files with the same header, as string columns. Empty fields become null.

    Files of any size are read in parallel. If no quoted field spans multiple lines, `line_breaks=False` skips the
    pass that finds record boundaries. The read fails if a file's header differs from the others.
    """
    if line_breaks:
        return StoredTable(
            path, with_empty_as_null(parse_csv_blocks(read_line_blocks(spark, path)))
        )
    _require_path(spark, path)
    return StoredTable(
        path,
        spark.read.options(**_CSV_OPTIONS, enforceSchema=False).csv(
            files.escape_glob(path)
        ),
    )


def read_numbered_csv(spark: SparkSession, path: str) -> StoredTable:
    """Like `read_csv`, but add `file_name` and `line_no` (the header is 1) and keep empty fields as empty strings."""
    return StoredTable(
        path, parse_csv_blocks(read_line_blocks(spark, path), numbered=True)
    )


def with_empty_as_null(df: DataFrame) -> DataFrame:
    """Replace empty strings with null in every column."""
    return df.select(
        *(nullif(column(name), lit("")).alias(name) for name in df.columns)
    )


def read_line_blocks(spark: SparkSession, path: str) -> DataFrame:
    """Read the text files at `path` as blocks of complete lines, each with a scan summary in `outline`.

    A missing final line terminator is added. Spark recomputes input splits for every job based on the available
    cores, so the blocks are materialized. This also means that the source is read only once.
    """
    _require_path(spark, path)
    separator = _detect_line_separator(spark, path)
    text_df = spark.read.text(files.escape_glob(path), lineSep=separator)
    lines_df = text_df.selectExpr(
        "binary(value) AS line", "_metadata.file_path", "_metadata.file_block_start"
    )
    block_bytes = BLOCK_BYTES
    schema = to_arrow_schema(StructType.fromDDL(_BLOCK_SCHEMA))

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks_per_split = Counter()
        terminator = separator.encode()
        for lines, file_paths, split_offsets in (batch.columns for batch in batches):
            size_buckets = (
                np.cumsum(pc.binary_length(lines), dtype=np.int64) // block_bytes
            )
            block_keys = np.stack(
                [file_paths.dictionary_encode().indices, split_offsets, size_buckets]
            )
            for start, end in pairwise(
                [0, *(np.flatnonzero(np.diff(block_keys).any(axis=0)) + 1), len(lines)]
            ):
                file_path = file_paths[start].as_py()
                split_offset = split_offsets[start].as_py()
                text = (
                    pc.binary_join(
                        pa.ListArray.from_arrays([start, end], lines), terminator
                    )[0].as_py()
                    + terminator
                )
                # A split's block count is less than twice its size in bytes, so block numbers increase within a file.
                block_no = 2 * split_offset + blocks_per_split[file_path, split_offset]
                yield pa.record_batch(
                    [[file_path], [block_no], [text], [csv_bytes.outline(text)]],
                    schema=schema,
                )
                blocks_per_split[file_path, split_offset] += 1

    blocks_df = lines_df.mapInArrow(build_blocks, _BLOCK_SCHEMA)
    return write_table(
        blocks_df, new_work_dir(spark), rows_per_file=_FILE_BYTES // block_bytes
    ).rows


def write_csv(rows: DataFrame, path: str) -> StoredTable:
    """Write `rows` as CSV, overwriting any previous export, and return the output read back as string columns.

    Column order is preserved, numbers use plain notation with at most six decimals, and nulls become empty strings.
    """
    float_columns = [
        field.name
        for field in rows.schema
        if isinstance(field.dataType, (DoubleType, FloatType))
    ]
    schema = StructType([StructField(name, StringType()) for name in rows.columns])
    string_df = with_columns_evaluated_once(
        rows, {name: format_decimal(name) for name in float_columns}
    ).to(schema)
    create_overwrite_writer(string_df, path).options(
        **_CSV_OPTIONS, lineSep="\n", emptyValue=""
    ).csv(path)
    reader = rows.sparkSession.read.options(
        **_CSV_OPTIONS, lineSep="\n", multiLine=True
    )
    return StoredTable(path, reader.schema(schema).csv(path).fillna(""))


def _require_path(spark: SparkSession, path: str) -> None:
    if not files.exists(spark, path):
        raise ArtifactError(f"No CSV table was found at {path}.")


def _detect_line_separator(spark: SparkSession, path: str) -> str:
    """Return CR if the first file starts with CR-only line endings, otherwise LF. Only affects block boundaries."""
    urls = spark.read.text(files.escape_glob(path)).inputFiles()
    head = files.read_first_bytes(spark, unquote(urls[0]), 2**16) if urls else b""
    return "\r" if b"\r" in head and b"\n" not in head else "\n"
