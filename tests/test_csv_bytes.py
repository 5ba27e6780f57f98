"""Tests for parsing one block of CSV bytes, checked against the standard library's reader. All inputs are synthetic."""

import csv
import io

from hypothesis import example, given, settings
from hypothesis import strategies as st

from plumbline.functions import csv_bytes

CSV_FRAGMENTS = [
    '"',
    '""',
    ',"',
    ",",
    "\n",
    "\r",
    "\r\n",
    "a",
    "some more text",
    "\\",
    " ",
    "é",
    "\ufeff",
    "\0",
    "NULL",
]
FUZZED_CSV = st.lists(st.sampled_from(CSV_FRAGMENTS), max_size=30).map("".join)


def read(text: str) -> list[list[str]]:
    return [fields for fields in csv.reader(io.StringIO(text, newline="")) if fields]


def rows_of(text: str, num_columns: int) -> list[list]:
    return [
        list(row)
        for row in zip(
            *(column.to_pylist() for column in csv_bytes.columns(text, num_columns))
        )
    ]


@settings(max_examples=1_500, deadline=None)
@given(FUZZED_CSV, st.booleans())
def test_outline_finds_record_boundaries(text, starts_in_quotes):
    block = f"{text}\n".encode()
    prefix = '"' * starts_in_quotes
    boundaries = csv_bytes.outline(block)["inside" if starts_in_quotes else "outside"]
    *complete_records, last_record = read(f"{prefix}{text}\nend")
    assert (boundaries["records"], boundaries["open"]) == (
        len(complete_records),
        last_record != ["end"],
    )
    if complete_records:
        assert (
            read(prefix + block[: boundaries["first_end"]].decode())
            == complete_records[:1]
        )
        assert (
            read(prefix + block[: boundaries["last_end"]].decode()) == complete_records
        )


def test_eof_terminates_last_record():
    assert csv_bytes.outline(b'a\n"b')["outside"] == {
        "records": 2,
        "first_end": 1,
        "last_end": 4,
        "open": False,
    }
    assert csv_bytes.outline(b"")["inside"] == {
        "records": 0,
        "first_end": 0,
        "last_end": 0,
        "open": True,
    }


@settings(max_examples=1_500, deadline=None)
@given(FUZZED_CSV, st.integers(1, 3))
@example('\ufeffa,"b"c\r\n"",d"e', 2)
@example('a,"never closed\n', 2)
def test_malformed_record_parsing_matches_stdlib_csv_reader(text, num_columns):
    assert rows_of(text, num_columns) == [
        [*fields, None, None][:num_columns] for fields in read(text)
    ]


@settings(max_examples=200, deadline=None)
@given(st.lists(st.lists(FUZZED_CSV, min_size=2, max_size=2), max_size=4))
def test_csv_writer_output_round_trips(rows):
    buffer = io.StringIO(newline="")
    csv.writer(buffer).writerows(rows * 300)
    assert rows_of(buffer.getvalue(), 2) == rows * 300


def test_fields_have_no_size_limit():
    long_field = "x\n" * 200_000
    assert rows_of(f'"{long_field}",1', 2) == [[long_field, "1"]] and rows_of(
        f'"{long_field}"', 2
    ) == [[long_field, None]]
