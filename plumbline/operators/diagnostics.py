"""Prediction error analysis by segment, by quantile band of the actual value and by row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, greatest, least, lit

from plumbline.functions.metrics import residuals
from plumbline.functions.names import column, quoted
from plumbline.functions.numbers import finite_or_null, is_finite
from plumbline.operators.ordering import top_n_per_group
from plumbline.operators.profiling import clean_category_column
from plumbline.operators.quantiles import exact_percentiles


def with_errors(
    predictions_df: DataFrame, actual_col: str, predicted_col: str
) -> DataFrame:
    """Keep rows where both values are finite, and add `signed_error`, `absolute_error` and `ape_percent`."""
    return predictions_df.filter(
        is_finite(actual_col) & is_finite(predicted_col)
    ).withColumns(residuals(actual_col, predicted_col))


def worst_segments(
    errors_df: DataFrame,
    segment_col: str,
    by: Sequence[str] = (),
    min_rows: int = 5,
    n: int = 10,
) -> DataFrame:
    """Return each group's top `n` non-blank segments by mean absolute error, among those with at least `min_rows` rows."""
    grouped = clean_category_column(errors_df, segment_col).groupBy(
        *by, quoted(segment_col)
    )
    summary_df = grouped.agg(
        count("*").alias("listings"),
        avg("absolute_error").alias("mean_absolute_error"),
        avg("ape_percent").alias("mean_ape_percent"),
    )
    eligible_df = summary_df.filter(col("listings") >= min_rows)
    worst_df = top_n_per_group(
        eligible_df, [desc("mean_absolute_error"), quoted(segment_col)], n, by
    )
    return worst_df.select(
        *by,
        quoted(segment_col),
        "place",
        "listings",
        "mean_absolute_error",
        "mean_ape_percent",
    )


def largest_errors(
    errors_df: DataFrame, key_cols: Sequence[str], by: Sequence[str] = (), n: int = 10
) -> DataFrame:
    """Return each group's top `n` rows by absolute error, breaking ties by ascending key."""
    return top_n_per_group(
        errors_df, [desc("absolute_error"), *map(quoted, key_cols)], n, by
    )


def errors_by_quantile_band(
    errors_df: DataFrame,
    actual_col: str,
    segment_col: str,
    by: Sequence[str] = (),
    num_bands: int = 4,
) -> DataFrame:
    """Return mean errors per group, non-blank segment and 1-based `band`, split at exact quantiles of all actual values."""
    probabilities = {f"edge_{band}": band / num_bands for band in range(1, num_bands)}
    edges = (
        exact_percentiles(errors_df, actual_col, probabilities)
        .select(*probabilities)
        .first()
    )
    band = sum(((column(actual_col) > lit(edge)).cast("int") for edge in edges), lit(1))
    grouped = clean_category_column(errors_df, segment_col).groupBy(
        *by, quoted(segment_col), band.alias("band")
    )
    return grouped.agg(
        count("*").alias("listings"),
        avg("signed_error").alias("mean_signed_error"),
        avg("absolute_error").alias("mean_absolute_error"),
    )


def combined_value_range(
    predictions_df: DataFrame,
    actual_col: str,
    predicted_col: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return each group's minimum (`low`) and maximum (`high`) across all finite actual and predicted values."""
    finite_values = [finite_or_null(actual_col), finite_or_null(predicted_col)]
    return predictions_df.groupBy(*by).agg(
        F.min(least(*finite_values)).alias("low"),
        F.max(greatest(*finite_values)).alias("high"),
    )
