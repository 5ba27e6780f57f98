"""Running totals, top-N and latest-row selection per group, without requiring a group to fit in one task."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    max_by,
    row_number,
    spark_partition_id,
    struct,
)

from plumbline.functions.names import quoted
from plumbline.operators.lookup import join_lookup
from plumbline.runtime import checkpoint

# Target maximum number of rows sorted by a single task.
TASK_ROWS = 1_000_000


def with_running_total(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[str | Column],
    weight: str | None = None,
) -> DataFrame:
    """Add `before`, the total weight of the preceding rows in the group, and the group's `total` and `members`.

    `members` is the group's row count. Without `weight`, each row counts as 1. `order` must be unique within a group.
    A table of more than `TASK_ROWS` rows is split into range partitions of about that size. Each is summed
    independently, and the window over a whole group only processes one subtotal per partition.
    """
    group_columns = [quoted(name) for name in by]
    row_weight = col(weight) if weight else lit(1)
    rows = checkpoint(rows)
    num_partitions = math.ceil(rows.count() / TASK_ROWS)
    if num_partitions <= 1:
        return rows.withColumns(
            _running_total_columns(row_weight, lit(1), group_columns, order)
        )

    # Range boundaries are sampled, so checkpoint to ensure that both reads see the same partitions.
    range_partitioned = rows.repartitionByRange(num_partitions, *group_columns, *order)
    with_partition_id = checkpoint(
        range_partitioned.withColumn("_slice", spark_partition_id())
    )
    subtotals = with_partition_id.groupBy(*group_columns, "_slice").agg(
        F.sum(row_weight).alias("_sum"), F.count("*").alias("_rows")
    )
    offsets = subtotals.withColumns(
        _running_total_columns(col("_sum"), col("_rows"), group_columns, ["_slice"])
    )
    local_prefix_sum = _running_total_columns(
        row_weight, lit(1), ["_slice", *group_columns], order
    )["before"]
    summed = with_partition_id.repartitionById(num_partitions, "_slice").withColumn(
        "_within", local_prefix_sum
    )

    # A struct join key is null-safe, so groups with a null key still match.
    join_key = struct("_slice", *group_columns).alias("_part")
    joined = join_lookup(
        summed.select("*", join_key),
        offsets.select(join_key, "before", "total", "members"),
        ["_part"],
    )
    return joined.withColumn("before", col("before") + col("_within")).drop(
        "_part", "_slice", "_within"
    )


def top_n_per_group(
    rows: DataFrame, order: Sequence[str | Column], count: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the first `count` rows of each group, with their 1-based rank in `place`.

    Spark applies the group limit on the map side, so a large group is never shuffled in full.
    """
    rank = row_number().over(Window.partitionBy(*map(quoted, by)).orderBy(*order))
    if not by:
        return rows.orderBy(*order).limit(count).withColumn("place", rank)
    return rows.withColumn("place", rank).filter(col("place") <= count)


def latest_per_key(rows: DataFrame, key: Sequence[str], order: Column) -> DataFrame:
    """Return the row with the greatest `order` for each key, using map-side partial aggregation."""
    non_key_columns = [quoted(name) for name in rows.columns if name not in key]
    latest = rows.groupBy(*map(quoted, key)).agg(
        max_by(struct(*non_key_columns), order).alias("_latest")
    )
    return latest.select(
        *(
            quoted(name) if name in key else f"_latest.{quoted(name)}"
            for name in rows.columns
        )
    )


def _running_total_columns(
    weight: Column, rows: Column, group_columns: Sequence[str], order: Sequence
) -> dict[str, Column]:
    window = Window.partitionBy(*group_columns).orderBy(*order)
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return {
        "before": F.sum(weight).over(cumulative_window) - weight,
        "total": F.sum(weight).over(full_window),
        "members": F.sum(rows).over(full_window),
    }
