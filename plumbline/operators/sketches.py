"""Approximate statistics from mergeable sketches: one scan, fixed memory per group and no shuffle of raw values."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    get,
    inline,
    lit,
    percentile_approx,
    posexplode,
    theta_sketch_agg,
    theta_sketch_estimate,
    xxhash64,
)

from plumbline.functions.cells import strip_whitespace
from plumbline.functions.names import quoted
from plumbline.functions.numbers import finite_or_null
from plumbline.operators.columns import (
    column_name_at,
    label_column_summary,
    unpivot_columns,
    with_columns_evaluated_once,
)

# Percentile estimates have a relative rank error of at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 5_000
# The theta sketch keeps the 2^14 smallest hashes: exact up to that many distinct values, 0.8% standard error beyond.
DISTINCT_SKETCH_BITS = 14


def estimate_percentiles(
    df: DataFrame, columns: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Return the exact `value_count` and an `estimate` for each numeric column and `percent`.

    Estimates are always observed values, never interpolated.
    """
    cells_df = unpivot_columns(df, [finite_or_null(name) for name in columns])
    summary_df = cells_df.groupBy("position").agg(
        count("value").alias("value_count"),
        percentile_approx(
            "value", [percent / 100 for percent in percentiles], PERCENTILE_ACCURACY
        ).alias("estimates"),
    )
    labeled_df = label_column_summary(summary_df, columns).fillna(0, ["value_count"])
    exploded_df = labeled_df.select(
        "*", posexplode(lit(list(percentiles))).alias("index", "percent")
    )
    return exploded_df.select(
        "column_name",
        "percent",
        "value_count",
        get("estimates", "index").alias("estimate"),
    )


def estimate_segment_medians(
    df: DataFrame, segment_column: str, value_column: str
) -> DataFrame:
    """Compute the exact count and mean of each segment's finite values, plus an approximate `median_estimate`."""
    values_df = df.select(
        quoted(segment_column), finite_or_null(value_column).alias("_value")
    ).dropna(subset="_value")
    return values_df.groupBy(quoted(segment_column)).agg(
        count("*").alias("listings"),
        avg("_value").alias(f"mean_{value_column}"),
        percentile_approx("_value", 0.5, PERCENTILE_ACCURACY).alias("median_estimate"),
    )


def estimate_distinct_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each string column's exact non-blank count and the approximate distinct count of its stripped values."""
    cells_df = _stripped_cells(df, columns).filter("text != ''")
    sketch = theta_sketch_agg(xxhash64("text"), DISTINCT_SKETCH_BITS)
    summary_df = cells_df.groupBy("position").agg(
        count("*").alias("value_count"),
        theta_sketch_estimate(sketch).alias("distinct_estimate"),
    )
    return label_column_summary(summary_df, columns).drop("position").fillna(0)


def estimate_frequent_values(
    df: DataFrame, columns: Sequence[str], share: float
) -> DataFrame:
    """Return the frequent stripped, non-blank values of each string column, each with a `count_estimate`.

    Every value with a relative frequency above `share` is returned, and none below `share` / 2. The
    sketch is sized so that the count error is less than `share` / 8 times the row count.
    """
    top_k = expr(f"approx_top_k(text, {math.ceil(2 / share)}, {math.ceil(32 / share)})")
    cells_df = _stripped_cells(df, columns)
    summary_df = cells_df.groupBy("position").agg(
        count("*").alias("rows"), top_k.alias("frequent")
    )
    candidates_df = summary_df.select("position", "rows", inline("frequent"))
    return candidates_df.filter(
        (col("item") != "") & (col("count") >= 0.75 * share * col("rows"))
    ).select(
        column_name_at(columns).alias("column_name"),
        col("item").alias("cell_value"),
        col("count").alias("count_estimate"),
    )


def _stripped_cells(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return with_columns_evaluated_once(
        unpivot_columns(df, columns), {"text": strip_whitespace("value")}
    )
