"""Exploratory profiling of a raw table, before any validation rules are enforced."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from plumbline.functions.cells import split_first_word
from plumbline.functions.names import column
from plumbline.operators.profiling import (
    first_rows_by_key,
    non_positive_rows,
    profile_text_columns,
    summarize_quality,
    value_counts,
)
from plumbline.plans.run import Run
from plumbline.settings import RunSettings

PREVIEW_ROWS = 2
OFFENDING_ROWS = 3
TOP_VALUES = 10


def explore(run: Run, raw_df: DataFrame, key_column: str) -> dict[str, DataFrame]:
    """Write the column profile, a preview, sample rows with a non-positive target, and the most frequent values."""
    settings = run.settings
    return run.write_reports(
        "exploration",
        columns=lambda: profile_text_columns(
            raw_df, settings.rules.required, settings.rules.numeric
        ),
        preview=lambda: first_rows_by_key(raw_df, key_column, PREVIEW_ROWS),
        non_positive_target=lambda: non_positive_rows(
            raw_df, settings.transform.target, key_column, OFFENDING_ROWS
        ),
        value_counts=lambda: common_values(raw_df, settings),
    )


def common_values(raw_df: DataFrame, settings: RunSettings) -> DataFrame:
    """Return value counts per `dimension`.

    Includes all values of columns expected to be constant, the top values of categorical columns,
    and the most frequent first words of the compound column.
    """
    transform_settings = settings.transform
    limits = dict.fromkeys(transform_settings.categorical, TOP_VALUES) | dict.fromkeys(
        settings.rules.warn_constant
    )
    counts = {
        name: value_counts(raw_df, coalesce(column(name), lit("")), limit)
        for name, limit in limits.items()
        if name in raw_df.columns
    }
    counts[transform_settings.compound_parts[0]] = value_counts(
        raw_df, split_first_word(transform_settings.compound)[0], TOP_VALUES
    )
    return reduce(
        DataFrame.union,
        (df.select(lit(name).alias("dimension"), "*") for name, df in counts.items()),
    )


def summarize_raw_quality(raw_df: DataFrame, settings: RunSettings) -> DataFrame:
    """Return a one-row data quality summary, using the column types defined in the validation rules."""
    rules = settings.rules
    numeric_columns = list(dict.fromkeys([settings.transform.target, *rules.numeric]))
    text_columns = [
        name
        for name in rules.required
        if name not in (*numeric_columns, *rules.datetime)
    ]
    return summarize_quality(
        raw_df, settings.transform.target, numeric_columns, rules.datetime, text_columns
    )
