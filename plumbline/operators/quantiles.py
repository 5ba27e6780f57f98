"""Exact percentiles for groups of any size.

Spark's `percentile` holds all distinct values of a group in one aggregation buffer. This module counts values
first, which distributes a large group across all tasks, and derives percentiles from the cumulative counts.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, count, expr, lit

from plumbline.functions.names import column, quoted
from plumbline.operators.columns import unpivot_columns
from plumbline.operators.ordering import with_running_total
from plumbline.runtime import create_small_dataframe


def cumulative_value_counts(
    df: DataFrame, value_column: str, by: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Count each distinct non-null value per group.

    `copies` is the value's frequency, `before` is the number of rows with a smaller value, and `total` is the
    group's total count.
    """
    non_null_df = df.filter(column(value_column).isNotNull())
    frequency = F.sum(weight) if weight else count("*")
    counts_df = non_null_df.groupBy(
        *map(quoted, by), column(value_column).alias("value")
    ).agg(frequency.alias("copies"))
    return with_running_total(counts_df, by, ["value"], "copies")


def exact_percentiles(
    df: DataFrame,
    value_column: str,
    quantiles: Mapping[str, float],
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Return `value_count`, `mean_value` and one column per named quantile for each group.

    Quantile q is interpolated linearly at position q * (n - 1) of the sorted non-null values, so the
    median of 1, 2, 3 and 10 is 2.5. `weight` optionally names a column of frequency weights.
    """
    return (
        cumulative_value_counts(df, value_column, by, weight)
        .groupBy(*map(quoted, by))
        .agg(
            coalesce(F.sum("copies"), lit(0)).alias("value_count"),
            expr("sum(double(value) * copies) / sum(copies)").alias("mean_value"),
            *(
                _percentile(quantile).alias(name)
                for name, quantile in quantiles.items()
            ),
        )
    )


def bin_edges(df: DataFrame, columns: Sequence[str], bins: int) -> list[list[float]]:
    """Return the smallest value in every bin except the first, for each column.

    With at most `bins` distinct values, each gets its own bin. Otherwise bins are equal-frequency, as far as
    ties allow.
    """
    cumulative_df = cumulative_value_counts(
        unpivot_columns(df, columns), "value", by=["position"]
    )
    bin_index = expr(f"IF(members <= {bins}, before, before * {bins} div total)")
    bin_starts = (
        cumulative_df.groupBy("position", bin_index)
        .agg(F.min("value").alias("start"))
        .collect()
    )
    return [
        sorted(row.start for row in bin_starts if row.position == position)[1:]
        for position in range(len(columns))
    ]


def split_points(cells_df: DataFrame, bins: int) -> list[list[float]]:
    """Return up to `bins` - 1 split points per `position` of the unpivoted `cells_df`.

    Each point is the midpoint of two adjacent distinct values. With at most `bins` distinct values, every
    adjacent pair is split. Otherwise the k-th point is the one closest to the k / `bins` quantile that comes
    after the previous point, so points that would land on a frequent value shift to the values after it.
    """
    cumulative_df = cumulative_value_counts(cells_df, "value", by=["position"])
    binned_df = cumulative_df.selectExpr(
        "position",
        "value",
        f"((2 * before + copies) * {bins} - 1) div (2 * total) AS shares",
    )
    ranked_df = with_running_total(binned_df, ["position"], ["value"])
    bin_starts = (
        ranked_df.groupBy("position", "members", "shares")
        .agg(F.min("before").alias("place"))
        .collect()
    )
    split_ranks = {}
    for position, distinct_count in sorted(
        {(row.position, row.members) for row in bin_starts}
    ):
        column_starts, selected_ranks = [
            (row.shares, row.place) for row in bin_starts if row.position == position
        ], [0]
        for target_bin in range(1, bins):
            nearest_rank = min(
                (rank for bin_index, rank in column_starts if bin_index >= target_bin),
                default=distinct_count,
            )
            selected_ranks.append(
                max(
                    selected_ranks[-1] + 1, nearest_rank if distinct_count > bins else 0
                )
            )
        split_ranks[position] = [
            rank for rank in selected_ranks[1:] if rank < distinct_count
        ]
    neighbor_keys = {
        (position, rank - offset)
        for position, ranks in split_ranks.items()
        for rank in ranks
        for offset in (0, 1)
    }
    keys_df = create_small_dataframe(
        cells_df.sparkSession, list(neighbor_keys), "position int, before long"
    )
    neighbor_rows = (
        ranked_df.join(broadcast(keys_df), keys_df.columns)
        .select(*keys_df.columns, "value")
        .collect()
    )
    values = {(position, rank): value for position, rank, value in neighbor_rows}
    return [
        [values[position, rank - 1] / 2 + values[position, rank] / 2 for rank in ranks]
        for position, ranks in split_ranks.items()
    ]


def _percentile(quantile: float) -> Column:
    position = f"({float(quantile)!r}D * (total - 1))"
    lower = f"max(IF(before <= floor({position}), value, NULL))"
    upper = f"max(IF(before <= ceil({position}), value, NULL))"
    return expr(f"{lower} + ({upper} - {lower}) * max({position} % 1)")
