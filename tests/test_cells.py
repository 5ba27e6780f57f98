import math
from datetime import datetime

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from plumbline.functions.cells import (
    WHITESPACE,
    all_simple_decimals,
    split_first_word,
    is_blank,
    strip_whitespace,
    to_number,
    to_timestamp,
)
from plumbline.functions.numbers import (
    clipped_log10,
    finite_or_null,
    format_decimal,
    round_to_six_decimals,
)
from plumbline.runtime import create_small_dataframe
from tests import brute_force
from tests.odd_data import BLANKS, EDGE_CASE_DATES, EDGE_CASE_NUMBERS, EDGE_CASE_TEXTS

SPECIAL_COLUMN_NAME = "a.b `c`"
few_large_examples = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)


def evaluate(spark, expression, values, data_type="string") -> list:
    df = create_small_dataframe(
        spark, [(value,) for value in values], f"cell {data_type}"
    ).toDF(SPECIAL_COLUMN_NAME)
    return df.select(expression).toArrow()[0].to_pylist()


def text_lists(fragments: list[str]):
    return st.lists(
        st.lists(st.sampled_from(fragments), max_size=5).map("".join),
        min_size=150,
        max_size=200,
    )


@few_large_examples
@given(text_lists([*"0019_.+-eEdfxp \t\x01\x85", "0x", "nan", "INF", "inity"]))
@example(
    [
        *EDGE_CASE_NUMBERS,
        *BLANKS,
        "1e400",
        "1" * 400,
        "0X1P3",
        "1_0e1_0",
        "1_.5",
        "+nan",
    ]
)
def test_to_number_matches_python_for_ascii_numbers(spark, texts):
    expected = [repr(brute_force.number(text)) for text in texts]
    assert (
        list(map(repr, evaluate(spark, to_number(SPECIAL_COLUMN_NAME), texts)))
        == expected
    )


@few_large_examples
@given(
    text_lists(
        [*WHITESPACE, *"aaaa!!~~\x00\x7f", "\N{ZERO WIDTH SPACE}", "\N{HOUSE BUILDING}"]
    )
)
@example([*BLANKS, *EDGE_CASE_TEXTS])
def test_whitespace_handling_matches_python(spark, texts):
    stripped = [(text or "").strip() for text in texts]
    assert evaluate(spark, strip_whitespace(SPECIAL_COLUMN_NAME), texts) == stripped
    assert evaluate(spark, is_blank(SPECIAL_COLUMN_NAME), texts) == [
        not text for text in stripped
    ]
    parts = zip(
        *(
            evaluate(spark, part, texts)
            for part in split_first_word(SPECIAL_COLUMN_NAME)
        )
    )
    assert list(parts) == [(*text.split(maxsplit=1), "", "")[:2] for text in stripped]


def test_to_timestamp_requires_valid_datetime_in_expected_format(spark):
    def parse_timestamp(text: str | None) -> datetime | None:
        try:
            return datetime.strptime((text or "").strip(), "%Y-%m-%d %H:%M:%S")
        except ValueError:
            return None

    texts = [
        *EDGE_CASE_DATES,
        *BLANKS,
        "2021-05-09 24:00:00",
        "1582-10-10 00:00:00",
        "9999-12-31 23:59:59\n",
    ]
    assert evaluate(spark, to_timestamp(SPECIAL_COLUMN_NAME), texts) == list(
        map(parse_timestamp, texts)
    )


def test_to_timestamp_ignores_session_time_zone(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    assert evaluate(
        session, to_timestamp(SPECIAL_COLUMN_NAME), ["2021-03-14 02:30:00"]
    ) == [datetime(2021, 3, 14, 2, 30)]


@few_large_examples
@given(st.lists(st.floats(), min_size=100, max_size=150))
def test_rounding_keeps_six_decimals(spark, numbers):
    expected = [round(number, 6) for number in numbers]
    assert evaluate(
        spark, round_to_six_decimals(SPECIAL_COLUMN_NAME), numbers, "double"
    ) == pytest.approx(expected, 0, 2e-6, nan_ok=True)


def test_rounding_returns_nearest_double_to_decimal_value(spark):
    numbers = [0.1234567, 376000.0, 2.25, 1e300, 9808333.333333334]
    assert evaluate(
        spark, round_to_six_decimals(SPECIAL_COLUMN_NAME), numbers, "double"
    ) == [0.123457, 376000.0, 2.25, 1e300, 9808333.333333]


def test_format_decimal_avoids_scientific_notation(spark):
    expected_by_input = {
        1e7: "10000000",
        -0.0: "0",
        0.5: "0.5",
        1e-7: "0",
        -2.0000004: "-2",
        1.2e-5: "0.000012",
        None: None,
    }
    expected_by_input |= {
        1e20: "1" + "0" * 20,
        math.nan: "nan",
        math.inf: "inf",
        -math.inf: "-inf",
        99.9999999: "100",
    }
    assert evaluate(
        spark, format_decimal(SPECIAL_COLUMN_NAME), expected_by_input, "double"
    ) == list(expected_by_input.values())


def test_missing_numbers_propagate_as_null(spark):
    numbers = [None, math.nan, -math.inf, -3.0]
    assert evaluate(spark, finite_or_null(SPECIAL_COLUMN_NAME), numbers, "double") == [
        None,
        None,
        None,
        -3.0,
    ]
    assert evaluate(
        spark, clipped_log10(SPECIAL_COLUMN_NAME), [None, -3.0, 0.5, 100.0], "double"
    ) == [None, 0.0, 0.0, 2.0]


def test_row_precheck_accepts_only_rows_that_pass_cell_validation(spark):
    cells = [*EDGE_CASE_NUMBERS, *BLANKS, "1", "12.50", "0.0", "1,", ",1"]
    pairs_df = create_small_dataframe(
        spark, [(a, b) for a in cells for b in cells], "a string, b string"
    )
    passed = {
        tuple(row)
        for row in pairs_df.filter(all_simple_decimals(["a"], positive=["b"])).collect()
    }
    assert ("0.0", "12.50") in passed
    assert all(
        math.isfinite(brute_force.number(a)) and brute_force.number(b) > 0
        for a, b in passed
    )
