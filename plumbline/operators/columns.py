"""Helpers for validating, adding and unpivoting columns."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    get,
    inline,
    lit,
    posexplode,
    struct,
)

from plumbline.errors import DataError
from plumbline.functions.json_text import parse_object, cast_field
from plumbline.functions.names import column, quoted
from plumbline.runtime import create_small_dataframe

_EXPRESSIONS_PER_STEP = 4


def require_columns(
    df: DataFrame, names: Iterable[str], table_description: str
) -> None:
    """Raise a `DataError` with the sorted missing columns if `df` lacks any of `names`. Names must match exactly."""
    missing = sorted(set(names) - set(df.columns))
    if missing:
        raise DataError(
            f"The {table_description} is missing required columns: {', '.join(missing)}"
        )


def with_columns_evaluated_once(
    df: DataFrame, expressions: Mapping[str, Column]
) -> DataFrame:
    """Like `withColumns`, but evaluate each expression once per row. Use for expensive ones such as text parsing.

    Catalyst inlines a projected expression into every filter that references it, but not the output of a
    single-row generator. Limiting the expressions per generator also keeps each generated method below
    the JVM's JIT compilation size limit. Together, these make parsing about three times as fast.
    """
    existing_columns = df.columns
    aliases = {
        name: f"_new_{name}" if name in existing_columns else name
        for name in expressions
    }
    aliased_exprs = [
        expression.alias(aliases[name]) for name, expression in expressions.items()
    ]
    for start in range(0, len(aliased_exprs), _EXPRESSIONS_PER_STEP):
        df = df.select(
            "*",
            inline(
                array(struct(*aliased_exprs[start : start + _EXPRESSIONS_PER_STEP]))
            ),
        )
    if aliases.keys().isdisjoint(existing_columns):
        return df
    output_columns = dict.fromkeys([*existing_columns, *aliases])
    return df.selectExpr(
        *(
            f"{quoted(aliases.get(name, name))} AS {quoted(name)}"
            for name in output_columns
        )
    )


def with_json_fields(
    df: DataFrame, json_col: str, fields: Mapping[str, str]
) -> DataFrame:
    """Replace `json_col` with a `readable` flag and the typed `fields`. Missing or invalid fields are null."""
    parsed_df = with_columns_evaluated_once(
        df, {"_object": parse_object(column(json_col), fields)}
    )
    document = col("_object")
    typed_fields = {
        name: cast_field(document[name], data_type)
        for name, data_type in fields.items()
    }
    return with_columns_evaluated_once(
        parsed_df, {"readable": document.isNotNull(), **typed_fields}
    ).drop("_object", json_col)


def unpivot_columns(
    df: DataFrame, values: Sequence[str | Column], *id_cols: str | Column
) -> DataFrame:
    """Unpivot `values` to one row per cell, with `id_cols`, the zero-based column `position` and the `value`.

    Profiling an unpivoted table needs only one small expression and one small aggregate, however wide the input is.
    The unpivoted rows are consumed within the task that produces them.
    """
    cells = array(
        *(quoted(value) if isinstance(value, str) else value for value in values)
    )
    return df.select(*id_cols, posexplode(cells).alias("position", "value"))


def column_name_at(names: Sequence[str], position_col: str = "position") -> Column:
    """Look up the column name for a position in an unpivoted table."""
    return get(lit(list(names)), position_col)


def label_column_summary(
    summary_df: DataFrame, names: Sequence[str], output_col: str = "column_name"
) -> DataFrame:
    """Join column names to a summary on `position`. Columns that had no cells get a row of nulls."""
    names_df = create_small_dataframe(
        summary_df.sparkSession,
        list(enumerate(names)),
        f"position int, {output_col} string",
    )
    return names_df.join(broadcast(summary_df), "position", "left")
