"""Duplicate detection for individual rows and whole deliveries.

Rows are compared by digest, so shuffles carry 32 bytes instead of the full row, and counts are partially
aggregated on the map side. When searching for duplicates, an 8-byte hash first filters out most rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    expr,
    lit,
    min_by,
    sha2,
    struct,
)

from plumbline.functions.digests import row_digest, row_hash
from plumbline.operators.columns import with_columns_evaluated_once
from plumbline.operators.lookup import join_lookup, split_by_bloom_filter
from plumbline.operators.ordering import top_n_per_group, with_running_total
from plumbline.runtime import checkpoint


def count_duplicates(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return a single row with `row_count` and `repeats`, the row count minus the distinct count over `columns`."""
    digests_df = rows.select(row_digest(rows.schema, columns).alias("digest"))
    return digests_df.agg(
        count("*").alias("row_count"),
        (count("*") - count_distinct("digest")).alias("repeats"),
    )


def split_duplicate_candidates(
    rows: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible duplicates on `columns`, including every occurrence, and rows known to be unique.

    Only hashes are shuffled. `rows` is read again for each output and must not change between reads.
    """
    hashed_df = with_columns_evaluated_once(
        rows, {"_row_hash": row_hash(rows.schema, columns)}
    )
    duplicate_hashes_df = hashed_df.groupBy("_row_hash").count().filter("count > 1")
    candidates_df, unique_df = split_by_bloom_filter(
        hashed_df, duplicate_hashes_df, ["_row_hash"]
    )
    return candidates_df.drop("_row_hash"), unique_df.drop("_row_hash")


def find_first_duplicate(
    rows: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Return a single row with the duplicate count (`repeats`) and the smallest key that duplicates an earlier row (`first_key`).

    The first duplicate cannot come after the last occurrence of any duplicated row. The count aggregation
    finds this upper bound, so only the rows up to it need to be ranked.
    """
    candidates_df, _ = split_duplicate_candidates(rows, columns)
    digests_df = _row_digests(candidates_df, columns, key)
    groups_df = digests_df.groupBy("_digest").agg(
        count("*").alias("copies"), F.max(key).alias("last_key")
    )
    duplicate_count, upper_bound = (
        groups_df.filter("copies > 1")
        .agg(F.sum(col("copies") - 1), F.min("last_key"))
        .first()
    )
    bounded_df = _row_digests(
        candidates_df.filter(col(key) <= lit(upper_bound)), columns, key
    )
    second_occurrences_df = top_n_per_group(
        bounded_df, [key], 2, by=["_digest"]
    ).filter("place = 2")
    return second_occurrences_df.agg(
        lit(duplicate_count or 0).cast("bigint").alias("repeats"),
        F.min(key).alias("first_key"),
    )


def find_duplicate_rows(
    rows: DataFrame, key: str, columns: Sequence[str], carry: Sequence[str] = ()
) -> DataFrame:
    """Return `key` and `carry` for each duplicate, plus a `first` struct of those columns from its smallest-key occurrence."""
    candidates_df, _ = split_duplicate_candidates(rows, columns)
    digests_df = checkpoint(_row_digests(candidates_df, columns, key, *carry))
    groups_df = digests_df.groupBy("_digest").agg(
        count("*").alias("copies"),
        struct(*(min_by(name, key).alias(name) for name in (key, *carry))).alias(
            "first"
        ),
    )
    occurrences_df = join_lookup(
        digests_df,
        groups_df.filter("copies > 1").drop("copies"),
        ["_digest"],
        spread_by=[key],
    )
    return occurrences_df.filter(col(key) != col("first")[key]).drop("_digest")


def rank_duplicate_rows(
    rows: DataFrame, key: str, columns: Sequence[str], carry: Sequence[str] = ()
) -> DataFrame:
    """Like `find_duplicate_rows`, adding `copy_no`, the rank by key among identical rows. The first duplicate has rank 2."""
    ranked_df = with_running_total(
        find_duplicate_rows(rows, key, columns, carry), by=["first"], order=[key]
    )
    return ranked_df.withColumn("copy_no", col("before") + 2).drop("before", "total")


def table_fingerprint(rows: DataFrame, columns: Sequence[str]) -> tuple[int, str]:
    """Return the row count and an order-independent fingerprint of the rows, including duplicates."""
    return tuple(_row_digests(rows, columns).agg(*_count_and_fingerprint()).first())


def group_fingerprints(
    rows: DataFrame, group: str, columns: Sequence[str]
) -> DataFrame:
    """Return each group's `row_count`, order-independent `fingerprint`, and the `first_group` with that fingerprint."""
    fingerprints_df = checkpoint(
        _row_digests(rows, columns, group).groupBy(group).agg(*_count_and_fingerprint())
    )
    first_groups_df = fingerprints_df.groupBy("fingerprint").agg(
        F.min(group).alias("first_group"), count("*").alias("copies")
    )
    duplicates_df = first_groups_df.filter("copies > 1").drop("copies")
    return join_lookup(
        fingerprints_df, duplicates_df, ["fingerprint"], spread_by=[group], how="left"
    ).select(
        group,
        "row_count",
        "fingerprint",
        coalesce("first_group", group).alias("first_group"),
    )


def _count_and_fingerprint() -> list[Column]:
    """Build aggregates for the row count and the fingerprint, which hashes exact sums of four 56-bit digest chunks.

    Sums are independent of row order, include every duplicate, and support map-side partial aggregation.
    """
    chunks = [
        expr(f"conv(hex(substring(_digest, {start}, 7)), 16, 10)")
        for start in (1, 8, 15, 22)
    ]
    sums = [F.sum(chunk.cast("bigint").cast("decimal(28, 0)")) for chunk in chunks]
    return [
        count("*").alias("row_count"),
        sha2(concat_ws(":", count("*"), *sums), 256).alias("fingerprint"),
    ]


def _row_digests(rows: DataFrame, columns: Sequence[str], *keep: str) -> DataFrame:
    return with_columns_evaluated_once(
        rows, {"_digest": row_digest(rows.schema, columns)}
    ).select(*keep, "_digest")
