"""Executor-side helpers that find record boundaries in a block of CSV bytes and parse complete records into columns."""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Iterator
from contextlib import suppress

import numpy as np
import pyarrow as pa
from pyarrow import csv as arrow_csv
from pyspark import cloudpickle

_SCAN_RESULT_SCHEMA = (
    "struct<records: long, first_end: long, last_end: long, open: boolean>"
)
SCAN_SUMMARY_SCHEMA = (
    f"struct<outside: {_SCAN_RESULT_SCHEMA}, inside: {_SCAN_RESULT_SCHEMA}>"
)

_QUOTE, _COMMA, _LF, _CR = b'",\n\r'

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def outline(block: bytes) -> dict:
    """Scan a block of complete lines for both possible start states: `outside` and `inside` a quoted cell.

    Each result has the number of `records` that end in the block, the offsets of the first and last record ends, and
    whether a quoted cell is still `open`. A block with no trailing newline is the last in its file, so it terminates
    its final record.
    """
    data = np.frombuffer(b"\n" + block, np.uint8)
    quote_offsets = np.flatnonzero(data == _QUOTE)
    run_starts = np.flatnonzero(data[quote_offsets - 1] != _QUOTE)
    # Even-length quote runs have no effect. Odd ones toggle quoting where a cell could start, and end it elsewhere.
    odd_runs = quote_offsets[
        run_starts[np.diff(run_starts, append=len(quote_offsets)) % 2 == 1]
    ]
    is_toggle = np.isin(data[odd_runs - 1], (_COMMA, _LF, _CR))
    is_newline = (data == _LF) | (data == _CR)
    line_ends = np.flatnonzero(is_newline[1:] & ~is_newline[:-1])
    runs_before = odd_runs.searchsorted(line_ends, "right")

    def scan(starts_in_quotes: bool) -> dict:
        toggles = np.cumsum(is_toggle) + starts_in_quotes
        in_quotes = np.append(
            starts_in_quotes,
            (toggles - np.maximum.accumulate(np.where(is_toggle, 0, toggles))) % 2 == 1,
        )
        record_ends = line_ends[~in_quotes[runs_before]]
        if not is_newline[-1]:
            record_ends = np.append(record_ends, len(block))
        first, last = (
            record_ends[[0, -1]].tolist() if len(record_ends) else (len(block), 0)
        )
        return {
            "records": len(record_ends),
            "first_end": first,
            "last_end": last,
            "open": bool(in_quotes[-1] and is_newline[-1]),
        }

    return {"outside": scan(False), "inside": scan(True)}


def records(text: str) -> Iterator[list[str]]:
    """Parse CSV text into a list of cells per record, with no field size limit. Empty lines are skipped."""
    csv.field_size_limit(max(csv.field_size_limit(), len(text)))
    return filter(None, csv.reader(io.StringIO(text, newline="")))


def columns(text: str, num_columns: int) -> list[pa.Array]:
    """Parse complete records into `num_columns` arrays, padding short records with nulls and truncating long ones.

    Arrow's reader is the fast path, but it rejects ragged records and its vectorized search stops at a NUL byte.
    """
    if "\0" not in text:
        # Prepend an empty line so that Arrow does not strip a leading BOM, which is part of the first cell.
        content = b"\n" + text.encode()
        column_names = list(map(str, range(num_columns)))
        with suppress(pa.ArrowInvalid):
            table = arrow_csv.read_csv(
                pa.BufferReader(content),
                arrow_csv.ReadOptions(
                    column_names=column_names,
                    block_size=len(content) + 1,
                    use_threads=False,
                ),
                arrow_csv.ParseOptions(newlines_in_values=True),
                arrow_csv.ConvertOptions(
                    column_types=dict.fromkeys(column_names, pa.string()),
                    check_utf8=False,
                ),
            )
            return [column.combine_chunks() for column in table.columns]
    rows = list(records(text))
    return [
        pa.array([cells[i] if i < len(cells) else None for cells in rows], pa.string())
        for i in range(num_columns)
    ]
