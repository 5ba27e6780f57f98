"""Test helpers for reading and comparing results."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from plumbline.runtime import as_tuples


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_by_key(df: DataFrame, key: str) -> dict:
    rows = collect_dicts(df)
    by_key = {row[key]: row for row in rows}
    assert len(by_key) == len(rows), f"{key} is not unique"
    return by_key


def only(df: DataFrame) -> dict:
    (row,) = collect_dicts(df)
    return row


def collect_sorted_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as tuples, sorted in an engine-independent order."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return sorted(as_tuples(table), key=_row_sort_key)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
    return connection.sql(sql).to_arrow_table()


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding error."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    for actual_row, expected_row in zip(
        collect_sorted_tuples(actual), collect_sorted_tuples(expected)
    ):
        assert all(
            map(same_value, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert actual.num_rows == expected.num_rows


def same_value(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-10) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _row_sort_key(row: tuple) -> list:
    non_float_keys = [
        (value is not None, value) for value in row if not isinstance(value, float)
    ]
    return [
        *(
            (is_not_null, type(value).__name__, value)
            for is_not_null, value in non_float_keys
        ),
        *map(_rounded_sort_key, row),
    ]


def _rounded_sort_key(value) -> tuple:
    return (True, "float", f"{value + 0.0:.6e}" if isinstance(value, float) else "")
