"""Deterministic train/test splits and cross-validation folds of exact size.

Rows are ordered by a seeded hash of their key, so a row's assignment does not depend on input order,
partitioning or task retries. The table itself is never globally sorted.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    base64,
    broadcast,
    col,
    concat,
    concat_ws,
    count,
    expr,
    first,
    lit,
    row_number,
    substring,
    when,
)
from pyspark.sql.types import DoubleType, FloatType

from plumbline.errors import DataError
from plumbline.functions.digests import row_digest, shuffle_key
from plumbline.functions.names import quoted
from plumbline.operators.columns import require_columns, with_columns_evaluated_once
from plumbline.operators.duplicates import split_duplicate_candidates
from plumbline.runtime import as_tuples, checkpoint, task_count

TRAIN, TEST = "train", "test"

# The search for the cutoff hash collects a bucket to the driver once it holds at most this many hashes.
FINAL_BUCKET_ROWS = 100_000
# Duplicates of a row are expanded in chunks of this size, and the chunks are distributed across tasks.
COPIES_PER_RUN = 100_000

_HASH_DIGITS = 64
_DIGITS_PER_PASS = 3


class Split(NamedTuple):
    """All rows labeled with `split_name`, plus the train and test row counts."""

    rows: DataFrame
    train_rows: int
    test_rows: int

    def side(self, name: str) -> DataFrame:
        """Return the train or test rows, without the `split_name` column."""
        return self.rows.filter(col("split_name") == name).drop("split_name")


def split_by_key(
    rows: DataFrame, key: Sequence[str], test_share: float, seed: int
) -> Split:
    """Assign the first ceil(test_share * n) rows in hash order to the test set. `key` must be unique.

    The product is computed in floating point, as is usual for such splits. Only the cutoff hash (that of the
    last test row) is searched for; labeling is then a comparison that needs no shuffle.
    """
    require_columns(rows, key, "table to split")
    key_hash = shuffle_key(seed, key)
    hashes_df = rows.select(key_hash.alias("hash"))
    buckets = _bucket_sizes(hashes_df, prefix="", digits=_DIGITS_PER_PASS)
    total_count = sum(buckets.values())
    test_count = math.ceil(test_share * total_count)
    cutoff_hash = _hash_at_rank(hashes_df, buckets, test_count) if total_count else ""
    labeled_df = rows.withColumn(
        "split_name", when(key_hash <= cutoff_hash, TEST).otherwise(TRAIN)
    )
    return Split(labeled_df, total_count - test_count, test_count)


def split_without_key(rows: DataFrame, test_share: float, seed: int) -> Split:
    """Split any flat table, even one with duplicate rows. Duplicates may end up in both train and test."""
    split = split_by_key(with_content_key(rows, "_key"), ["_key"], test_share, seed)
    return split._replace(rows=split.rows.drop("_key"))


def with_content_key(rows: DataFrame, name: str) -> DataFrame:
    """Add a unique key that is independent of partitioning: the row's digest plus its number among its duplicates.

    Duplicates are aggregated to a count and then expanded again, so they never have to be shuffled to one partition.
    """
    # Grouping by a floating-point column would normalize -0.0 to 0.0; the digest already distinguishes them.
    float_columns = [
        field.name
        for field in rows.schema
        if isinstance(field.dataType, (DoubleType, FloatType))
    ]
    group_columns = [
        quoted(column_name)
        for column_name in rows.columns
        if column_name not in float_columns
    ]
    digest = base64(row_digest(rows.schema, rows.columns)).alias("_digest")
    float_aggs = [
        first(quoted(column_name)).alias(column_name) for column_name in float_columns
    ]
    groups_df = checkpoint(
        rows.groupBy(digest, *group_columns).agg(
            count("*").alias("_copies"), *float_aggs
        )
    )

    chunks_df = groups_df.withColumn("_start", lit(1).cast("bigint"))
    skewed_df = groups_df.filter(col("_copies") > COPIES_PER_RUN)
    if skewed_row_count := skewed_df.agg(F.sum("_copies")).first()[0]:
        extra_chunk_starts = expr(
            f"explode(sequence({COPIES_PER_RUN + 1}L, _copies, {COPIES_PER_RUN}L))"
        )
        num_partitions = task_count(rows.sparkSession, skewed_row_count, COPIES_PER_RUN)
        chunks_df = chunks_df.union(
            checkpoint(
                skewed_df.withColumn("_start", extra_chunk_starts).repartition(
                    num_partitions
                )
            )
        )
    copy_no = expr(
        f"explode(sequence(_start, least(_start + {COPIES_PER_RUN - 1}, _copies)))"
    )
    key = concat_ws(":", "_digest", "_copy_no").alias(name)
    return chunks_df.withColumn("_copy_no", copy_no).select(
        *map(quoted, rows.columns), key
    )


def with_content_key_in_place(rows: DataFrame, name: str) -> DataFrame:
    """Add the same key as `with_content_key` without shuffling most unique rows.

    `rows` must be safe to read several times.
    """
    candidates_df, unique_df = split_duplicate_candidates(rows, rows.columns)
    key = concat(base64(row_digest(rows.schema, rows.columns)), lit(":1"))
    return with_content_key(candidates_df, name).union(
        with_columns_evaluated_once(unique_df, {"_first_copy": key})
    )


def with_folds(rows: DataFrame, key: Sequence[str], folds: int, seed: int) -> DataFrame:
    """Add a `fold` column, assigning the row at position i in hash order to fold i mod `folds`.

    Hashes are distributed evenly over 65,536 buckets by their first four hex digits. A position is the number of
    rows in earlier buckets plus the rank within the bucket, so only the bucket sizes go through a single partition.
    """
    require_columns(rows, key, "table to fold")
    hashed_df = with_columns_evaluated_once(rows, {"_hash": shuffle_key(seed, key)})
    bucketed_df = hashed_df.withColumn("_bucket", substring("_hash", 1, 4))
    cumulative_window = Window.orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    sizes_df = bucketed_df.groupBy("_bucket").count()
    offsets_df = sizes_df.select(
        "_bucket",
        (F.sum("count").over(cumulative_window) - col("count")).alias("_offset"),
    )
    position = (
        col("_offset")
        + row_number().over(Window.partitionBy("_bucket").orderBy("_hash"))
        - 1
    )
    joined_df = bucketed_df.join(broadcast(offsets_df), "_bucket")
    return joined_df.select(
        *map(quoted, rows.columns), (position % folds).cast("int").alias("fold")
    )


def _hash_at_rank(hashes_df: DataFrame, buckets: dict[str, int], rank: int) -> str:
    """Return the `rank`-th smallest hash (1-based) in `buckets`.

    Each pass splits the bucket containing the rank into 4,096 smaller ones, until it is small enough to
    collect. Two passes in total handle 400 million rows, and three handle more than a trillion.
    """
    for prefix, size in sorted(buckets.items()):
        if rank <= size:
            break
        rank -= size
    if len(prefix) < _HASH_DIGITS:
        digits = (
            _HASH_DIGITS
            if size <= FINAL_BUCKET_ROWS
            else len(prefix) + _DIGITS_PER_PASS
        )
        return _hash_at_rank(hashes_df, _bucket_sizes(hashes_df, prefix, digits), rank)
    if rank < size:
        raise DataError(
            "The table cannot be split exactly, because its key is not unique."
        )
    return prefix


def _bucket_sizes(hashes_df: DataFrame, prefix: str, digits: int) -> dict[str, int]:
    """Count the hashes that start with `prefix`, grouped by their first `digits` digits."""
    matching_df = hashes_df.filter(col("hash").startswith(prefix))
    return dict(
        as_tuples(matching_df.groupBy(substring("hash", 1, digits)).count().toArrow())
    )
