"""Column expressions for trimming string cells and parsing them as numbers or timestamps.

These expressions run on every cell of a raw table. Regular expressions and multi-character trims cost
several times as much as the scan itself, so each expression has a fast path of a few byte comparisons
and falls back to the full check only for unusual cells. They are written in SQL so that building the
plan for a wide table takes one call per column.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr, regexp_extract

from plumbline.functions.names import column, quoted

# Unicode whitespace plus the separators U+001C to U+001F. The highest such code point is U+3000.
WHITESPACE = "".join(
    character for character in map(chr, range(0x3001)) if character.isspace()
)

_WHITESPACE_PATTERN = r"[\p{IsWhite_Space}\x1c-\x1f]"
_DIGITS_PATTERN = r"[0-9]++(?:_[0-9]++)*+"
_DECIMAL_PATTERN = rf"(?:{_DIGITS_PATTERN}(?:\.(?:{_DIGITS_PATTERN})?+)?+|\.{_DIGITS_PATTERN})(?:e[+-]?{_DIGITS_PATTERN})?+"
_NUMBER_PATTERN = rf"(?i)^{_WHITESPACE_PATTERN}*+[+-]?(?:{_DECIMAL_PATTERN}|nan|inf(?:inity)?){_WHITESPACE_PATTERN}*+\z"
_INTEGER_PATTERN = (
    rf"^{_WHITESPACE_PATTERN}*+[+-]?[0-9]{{1,18}}+{_WHITESPACE_PATTERN}*+\z"
)
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"
_TIME_PATTERN = r"[0-9]{1,2}:[0-9]{1,2}:[0-5]?[0-9]"


def strip_whitespace(column_name: str) -> Column:
    """Strip leading and trailing whitespace. Null becomes an empty string."""
    cell = quoted(column_name)
    last_char = f"substring({cell}, -1, 1)"
    return expr(
        f"""IF({_starts_with_visible_ascii_sql(cell)} AND {_starts_with_visible_ascii_sql(last_char)},
               {cell}, coalesce(btrim({cell}, '{WHITESPACE}'), ''))"""
    )


def is_blank(column_name: str) -> Column:
    """Return whether the cell is null, empty or whitespace-only."""
    cell = quoted(column_name)
    return expr(
        f"{cell} IS NULL OR (NOT {_starts_with_visible_ascii_sql(cell)} AND btrim({cell}, '{WHITESPACE}') = '')"
    )


def is_integer(column_name: str) -> Column:
    """Return whether the stripped cell is an optionally signed integer of up to 18 digits, so it fits in 64 bits."""
    return column(column_name).rlike(_INTEGER_PATTERN)


def to_number(column_name: str) -> Column:
    """Parse the cell as a double, returning null if it is not a valid number.

    Accepts ASCII digits with an optional sign, decimal point and exponent, single underscores between
    digits, and nan, inf and infinity. A plain Spark cast would also accept `1d` and `0x1p3`.
    """
    cell = quoted(column_name)
    has_decimal_prefix = (
        f"{cell} >= '0' AND {cell} < ':' AND ({cell} >= '1' OR {cell} < '0:')"
    )
    ends_in_digit = f"contains('0123456789', substring({cell}, -1, 1))"
    cleaned = f"regexp_replace({cell}, r'{_WHITESPACE_PATTERN}|_', '')"
    return expr(
        f"""coalesce(
                IF({has_decimal_prefix} AND {ends_in_digit}, try_cast({cell} AS DOUBLE), NULL),
                IF({cell} RLIKE r'{_NUMBER_PATTERN}', coalesce(try_cast({cleaned} AS DOUBLE), double('NaN')), NULL))"""
    )


def all_simple_decimals(
    column_names: Iterable[str], positive: Iterable[str] = ()
) -> Column:
    """Return whether all cells are short, unsigned decimals and those in `positive` are at least 1.

    This checks a whole row with one regex match, so only the few rows that fail need per-cell validation.
    """
    first_digit_patterns = {name: "[0-9]" for name in column_names} | {
        name: "[1-9]" for name in positive
    }
    concat_args = ", ".join(f"{quoted(name)}, ','" for name in first_digit_patterns)
    pattern = "".join(
        rf"{first_digit}[0-9]{{0,18}}+(?:,|\.[0-9]*+,)"
        for first_digit in first_digit_patterns.values()
    )
    return expr(rf"coalesce(concat({concat_args}) RLIKE r'^{pattern}\z', false)")


def to_timestamp(column_name: str) -> Column:
    """Parse `year-month-day hour:minute:second` as a TIMESTAMP_NTZ, returning null if it is invalid."""
    cell = quoted(column_name)
    return expr(rf"""try_cast(
                 CASE WHEN {cell} RLIKE r'^{_DATE_PATTERN} {_TIME_PATTERN}\z' THEN {cell}
                      WHEN {cell} RLIKE r'^{_WHITESPACE_PATTERN}*+{_DATE_PATTERN}{_WHITESPACE_PATTERN}++{_TIME_PATTERN}{_WHITESPACE_PATTERN}*+\z'
                      THEN trim(regexp_replace({cell}, r'{_WHITESPACE_PATTERN}++', ' '))
                 END AS TIMESTAMP_NTZ)""")


def split_first_word(column_name: str) -> tuple[Column, Column]:
    """Split the stripped cell on its first run of whitespace. A missing part is an empty string."""
    pattern = f"(?s)^([^{_WHITESPACE_PATTERN}]*+){_WHITESPACE_PATTERN}*+(.*+)"
    return regexp_extract(strip_whitespace(column_name), pattern, 1), regexp_extract(
        strip_whitespace(column_name), pattern, 2
    )


def _starts_with_visible_ascii_sql(sql_expr: str) -> str:
    """Build a SQL predicate that is true only if the string starts with a visible ASCII character."""
    return f"({sql_expr} >= '!' AND {sql_expr} <= '~')"
