"""Column expressions for numeric types."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr, log10, when

from plumbline.functions.names import column, quoted


def is_finite(name: str) -> Column:
    """Return true where the column is not null, NaN or infinite."""
    return expr(f"coalesce({_is_finite_sql(name)}, false)")


def finite_or_null(name: str) -> Column:
    """Cast the column to double, replacing NaN and infinite values with null."""
    return expr(f"IF({_is_finite_sql(name)}, double({quoted(name)}), NULL)")


def round_to_six_decimals(name: str) -> Column:
    """Round the column to six decimal places.

    Scaling in floating point avoids the BigDecimal that `round` allocates for every value. Values beyond
    2^53 / 10^6 are left unchanged, since a double has no precision left to round off.
    """
    col_sql = quoted(name)
    return expr(
        f"IF(abs({col_sql}) < {2**53 / 1e6}D, rint({col_sql} * 1e6) / 1e6 + 0D, {col_sql})"
    )


def format_decimal(name: str) -> Column:
    """Format the column as a string with at most six decimal places and no exponent or trailing zeros."""
    double_sql = f"double({quoted(name)})"
    decimal_str_sql = f"string(try_cast({double_sql} AS DECIMAL(24, 6)))"
    return expr(f"""CASE WHEN isnan({double_sql}) THEN 'nan'
                 WHEN {double_sql} != rint({double_sql})
                 THEN trim(TRAILING '.' FROM trim(TRAILING '0' FROM {decimal_str_sql}))
                 WHEN abs({double_sql}) < 1e18 THEN string(bigint({double_sql}))
                 WHEN {_is_finite_sql(name)} THEN format_string('%.0f', {double_sql})
                 ELSE replace(string({double_sql}), 'Infinity', 'inf')
            END""")


def clipped_log10(name: str) -> Column:
    """Return the base-10 logarithm after clipping values to a minimum of 1. Nulls are preserved."""
    value = column(name)
    return when(value < 1, 0.0).otherwise(log10(value))


def element_at_sql(values: Sequence[float | None], index_sql: str) -> str:
    """Build SQL that selects the element of `values` at the zero-based index given by `index_sql`."""
    literals = ", ".join(
        "double(NULL)" if value is None else f"{float(value)!r}D" for value in values
    )
    return f"get(array({literals}), {index_sql})"


def _is_finite_sql(name: str) -> str:
    """Build the finiteness predicate. Spark orders NaN above infinity, so one comparison excludes both."""
    return f"abs(double({quoted(name)})) < double('Infinity')"
