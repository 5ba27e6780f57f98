"""Exact table profiling: column statistics, value counts, segment statistics and histograms."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    bround,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    floor,
    inline,
    isnull,
    least,
    lit,
    map_from_entries,
    nullif,
    sequence,
    stddev_samp,
    struct,
    try_divide,
    try_element_at,
    when,
)

from plumbline.functions.cells import is_blank, strip_whitespace, to_number
from plumbline.functions.digests import row_digest
from plumbline.functions.names import column, quoted
from plumbline.functions.numbers import clipped_log10, finite_or_null, is_finite
from plumbline.operators.columns import (
    column_name_at,
    label_column_summary,
    require_columns,
    unpivot_columns,
    with_columns_evaluated_once,
)
from plumbline.operators.duplicates import count_duplicates
from plumbline.operators.lookup import join_lookup
from plumbline.operators.ordering import top_n_per_group, with_running_total
from plumbline.operators.prepare import coerce_types
from plumbline.operators.quantiles import exact_percentiles
from plumbline.runtime import checkpoint
from plumbline.settings import Features

DEFAULT_PERCENTILES = (25, 50, 75, 90, 95)


def profile_text_columns(
    raw_df: DataFrame, columns: Sequence[str], numbers: Sequence[str]
) -> DataFrame:
    """Profile each string column: row, duplicate row and blank counts, plus min, mean and max for `numbers`."""
    require_columns(raw_df, columns, "table to profile")
    is_numeric_column = col("position").isin([columns.index(name) for name in numbers])
    parsed_df = with_columns_evaluated_once(
        unpivot_columns(raw_df, columns),
        {"parsed": when(is_numeric_column, to_number("value"))},
    )
    cells_df = parsed_df.withColumn("number", finite_or_null("parsed"))
    summary_df = cells_df.groupBy("position").agg(
        count("*").alias("row_count"),
        count_if(is_blank("value")).alias("blank_count"),
        count("number").alias("number_count"),
        F.min("number").alias("min_value"),
        bround(avg("number"), 2).alias("mean_value"),
        F.max("number").alias("max_value"),
    )
    labeled_df = label_column_summary(summary_df, columns).fillna(
        0, ["row_count", "blank_count", "number_count"]
    )
    return labeled_df.select(
        "column_name",
        (col("position") + 1).alias("column_no"),
        "row_count",
        count_duplicates(raw_df, columns)
        .select("repeats")
        .scalar()
        .alias("duplicate_rows"),
        "blank_count",
        when(is_numeric_column, col("number_count")).alias("number_count"),
        "min_value",
        "mean_value",
        "max_value",
    )


def first_rows_by_key(
    df: DataFrame, key: str, limit: int, keys_df: DataFrame | None = None
) -> DataFrame:
    """Return the `limit` rows with the smallest keys, optionally restricted to the keys in `keys_df`.

    Only the row groups containing those rows are read in full.
    """
    smallest_keys = (
        (df if keys_df is None else keys_df).select(key).orderBy(key).head(limit)
    )
    return df.filter(col(key).isin([row[0] for row in smallest_keys]))


def non_positive_rows(
    raw_df: DataFrame, column_name: str, key: str, limit: int
) -> DataFrame:
    """Return the first `limit` rows by key where `column_name` is a number <= 0, with the total violation count."""
    violating_keys_df = checkpoint(
        raw_df.filter(to_number(column_name) <= 0).select(key)
    )
    return first_rows_by_key(raw_df, key, limit, violating_keys_df).withColumn(
        "violating_rows", violating_keys_df.agg(count("*")).scalar()
    )


def summarize_quality(
    raw_df: DataFrame,
    target: str,
    numbers: Sequence[str],
    timestamp_columns: Sequence[str],
    text_columns: Sequence[str],
) -> DataFrame:
    """Return one row counting raw and typed duplicates, rows with a non-positive target, and rows with nulls.

    Identical raw text yields identical typed values, so the table is scanned and cast only once, and the raw
    duplicate groups are rolled up into the typed ones.
    """
    columns = [*numbers, *timestamp_columns, *text_columns]
    hashed_df = with_columns_evaluated_once(
        raw_df, {"_text": row_digest(raw_df.schema, columns)}
    )
    typed_df = coerce_types(hashed_df, numbers, timestamp_columns, text_columns)
    typed_columns = [quoted(name) for name in (*numbers, *timestamp_columns)]
    projected_df = typed_df.select(
        *typed_columns,
        "_text",
        row_digest(typed_df.schema, text_columns).alias("_words"),
        expr(" OR ".join(f"{quoted(name)} IS NULL" for name in columns)).alias("_gap"),
    )
    groups_df = projected_df.groupBy(*typed_columns, "_words", "_gap").agg(
        count("*").alias("_rows"), count_distinct("_text").alias("_spellings")
    )
    row_count = col("_rows")
    return groups_df.agg(
        F.sum(row_count).alias("raw_rows"),
        F.sum(row_count - col("_spellings")).alias("text_duplicates"),
        F.sum(row_count - 1).alias("typed_duplicates"),
        F.sum(when(column(target) <= 0, row_count)).alias(
            f"non_positive_{target}_rows"
        ),
        F.sum(when(col("_gap"), row_count)).alias("rows_with_gaps"),
    ).fillna(0)


def value_counts(df: DataFrame, value: Column, top: int | None = None) -> DataFrame:
    """Return `cell_value`, `row_count` and rank (`place`) for all values, or for the `top` most frequent.

    Ties are broken by ascending value.
    """
    counts_df = df.groupBy(value.alias("cell_value")).agg(count("*").alias("row_count"))
    order = [desc("row_count"), "cell_value"]
    if top is not None:
        return top_n_per_group(counts_df, order, top)
    ranked_df = with_running_total(counts_df, by=[], order=order)
    return ranked_df.select(
        "cell_value", "row_count", (col("before") + 1).cast("int").alias("place")
    )


def describe(
    df: DataFrame,
    columns: Sequence[str],
    percentiles: Sequence[int] = DEFAULT_PERCENTILES,
) -> DataFrame:
    """Compute the count, mean, sample stddev, min, max and exact percentiles of each column's finite values."""
    require_columns(df, columns, "table to describe")
    cells_df = unpivot_columns(df, [finite_or_null(name) for name in columns])
    quantiles = {
        "min_value": 0,
        **{f"p{percent}": percent / 100 for percent in percentiles},
        "max_value": 1,
    }
    stddev_df = cells_df.groupBy("position").agg(
        stddev_samp("value").alias("std_value")
    )
    summary_df = exact_percentiles(cells_df, "value", quantiles, by=["position"]).join(
        broadcast(stddev_df), "position"
    )
    labeled_df = label_column_summary(summary_df, columns).fillna(0, ["value_count"])
    return labeled_df.select(
        "column_name", "value_count", "mean_value", "std_value", *quantiles
    )


def profile_features(df: DataFrame, features: Features) -> DataFrame:
    """Return each feature's type, its missing or blank count, and the exact distinct count of its other values."""
    require_columns(df, features.columns, "table to list")

    def count_missing_and_distinct(
        expressions: list[Column], position_offset: int
    ) -> DataFrame:
        grouped = unpivot_columns(df, expressions).groupBy(
            (col("position") + position_offset).alias("position")
        )
        return grouped.agg(
            count_if(isnull("value")).alias("missing_values"),
            count_distinct("value").alias("unique_values"),
        )

    summary_df = count_missing_and_distinct(
        [finite_or_null(name) for name in features.numeric], 0
    )
    if features.categorical:
        categorical_exprs = [
            nullif(strip_whitespace(name), lit("")) for name in features.categorical
        ]
        summary_df = summary_df.unionByName(
            count_missing_and_distinct(categorical_exprs, len(features.numeric))
        )
    feature_type = when(col("position") < len(features.numeric), "numeric").otherwise(
        "categorical"
    )
    labeled_df = label_column_summary(summary_df, features.columns, "feature").fillna(0)
    return labeled_df.select(
        "feature", feature_type.alias("feature_type"), "missing_values", "unique_values"
    )


def clean_category_column(df: DataFrame, column_name: str) -> DataFrame:
    """Prepare a string column for grouping by stripping whitespace and dropping rows where it is blank."""
    return df.filter(~is_blank(column_name)).withColumn(
        column_name, strip_whitespace(column_name)
    )


def segment_stats(df: DataFrame, segment_column: str, value_column: str) -> DataFrame:
    """Compute the count (`listings`), exact median and mean of the finite values in each segment."""
    values_df = df.select(
        column(segment_column).alias("segment"),
        finite_or_null(value_column).alias("number"),
    )
    summary_df = exact_percentiles(values_df, "number", {"median": 0.5}, by=["segment"])
    return summary_df.select(
        col("segment").alias(segment_column),
        col("value_count").alias("listings"),
        col("median").alias(f"median_{value_column}"),
        col("mean_value").alias(f"mean_{value_column}"),
    )


def top_n_per_measure(
    df: DataFrame, measures: Sequence[str], tiebreak_column: str, limit: int = 10
) -> DataFrame:
    """Return the top `limit` rows for each measure, with `ranking`, `score` and `place` columns.

    Ties are broken by `tiebreak_column`.
    """
    score_structs = [
        struct(
            lit(measure).alias("ranking"), column(measure).cast("double").alias("score")
        )
        for measure in measures
    ]
    exploded_df = df.select("*", inline(array(*score_structs)))
    return top_n_per_group(
        exploded_df, [desc("score"), quoted(tiebreak_column)], limit, by=["ranking"]
    )


def histogram(
    df: DataFrame,
    value_column: str,
    bins: int,
    by: Sequence[str] = (),
    most_groups: int | None = None,
) -> DataFrame:
    """Count each group's finite values in `bins` equal-width bins, including empty bins.

    A value on an inner edge falls in the upper bin, and the maximum falls in the last bin. If all values are
    equal, the range extends 0.5 to either side. `most_groups` is an upper bound on the number of groups;
    passing it avoids measuring the size of the per-group lookup table.
    """
    group_columns = [quoted(name) for name in by]
    values_df = df.select(
        *group_columns, finite_or_null(value_column).alias("_value")
    ).dropna()
    margin = when(F.min("_value") == F.max("_value"), 0.5).otherwise(0.0)
    bounds_df = values_df.groupBy(group_columns).agg(
        (F.min("_value") - margin).alias("_low"),
        (F.max("_value") + margin).alias("_high"),
    )
    if by:
        with_bounds_df = join_lookup(
            values_df,
            bounds_df,
            by,
            spread_by=["_value"],
            lookup_bytes=most_groups and 100 * most_groups,
        )
    else:
        bounds = bounds_df.first().asDict()
        with_bounds_df = values_df.withColumns(
            {name: lit(bound).cast("double") for name, bound in bounds.items()}
        )

    low = col("_low")
    span = col("_high") - col("_low")
    bin_index = least(
        floor(try_divide(bins * (col("_value") - low), span)), lit(bins - 1)
    ).cast("int")
    counts_df = with_bounds_df.groupBy(
        *group_columns, "_low", "_high", bin_index.alias("_bin")
    ).count()
    counts_by_bin = map_from_entries(collect_list(struct("_bin", "count")))
    group_counts_df = counts_df.groupBy(*group_columns, "_low", "_high").agg(
        counts_by_bin.alias("_counts")
    )
    return group_counts_df.withColumn(
        "bin_no", explode(sequence(lit(0), lit(bins - 1)))
    ).select(
        *group_columns,
        "bin_no",
        (low + col("bin_no") * span / bins).alias("lower_edge"),
        (low + (col("bin_no") + 1) * span / bins).alias("upper_edge"),
        coalesce(try_element_at("_counts", col("bin_no")), lit(0)).alias("listings"),
    )


def linear_and_log_histograms(df: DataFrame, value_column: str, bins: int) -> DataFrame:
    """Compute histograms of a skewed column and of its clipped log10, labeled by the `measure` column."""
    unpivoted_df = unpivot_columns(
        df.filter(is_finite(value_column)),
        [column(value_column).cast("double"), clipped_log10(value_column)],
    )
    histogram_df = histogram(
        unpivoted_df, "value", bins, by=["position"], most_groups=2
    )
    return histogram_df.select(
        column_name_at([value_column, f"log10_{value_column}"]).alias("measure"), "*"
    ).drop("position")
