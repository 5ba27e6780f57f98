"""Column type inference for string tables, based on every value rather than a sample.

A column is 'integer' if it contains only integers and no blanks, 'double' if every non-blank value is
numeric, and 'string' otherwise.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    get,
    lit,
    nanvl,
    posexplode,
    when,
)

from plumbline.functions.cells import is_blank, is_integer, strip_whitespace, to_number
from plumbline.operators.columns import unpivot_columns, with_columns_evaluated_once
from plumbline.operators.csv_files import parse_data_records, with_header


def file_column_types(files_df: DataFrame) -> DataFrame:
    """Return the number, name, counts and `inferred_type` of each column in every CSV file that has records."""
    records_df = parse_data_records(with_header(files_df), "header")
    exploded_df = records_df.select(
        "file_name", "cells", posexplode("header").alias("position", "column_name")
    )
    cells_df = exploded_df.withColumn("value", get("cells", "position"))
    return cells_df.groupBy(
        "file_name", (col("position") + 1).alias("column_no"), "column_name"
    ).agg(
        count("*").alias("record_count"),
        count_if(is_blank("value")).alias("missing_count"),
        _inferred_type_agg(),
    )


def column_types(raw_df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """Infer the type of each of the given string columns in a single scan."""
    types_by_position = dict(
        unpivot_columns(raw_df, columns)
        .groupBy("position")
        .agg(_inferred_type_agg())
        .collect()
    )
    return {
        name: types_by_position.get(position, "string")
        for position, name in enumerate(columns)
    }


def with_types(raw_df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast string columns to the types inferred by `column_types`. Blanks and NaN in cast columns become null."""
    cast_exprs = {
        name: (
            strip_whitespace(name).cast("bigint")
            if type_name == "integer"
            else nanvl(to_number(name), lit(None))
        )
        for name, type_name in types.items()
        if type_name != "string"
    }
    return with_columns_evaluated_once(raw_df, cast_exprs)


def _inferred_type_agg() -> Column:
    """Build an aggregate expression that returns the widest type required by any `value`."""
    type_rank = (
        when(is_integer("value"), 0)
        .when(is_blank("value") | to_number("value").isNotNull(), 1)
        .otherwise(2)
    )
    return get(lit(["integer", "double", "string"]), F.max(type_rank)).alias(
        "inferred_type"
    )
