"""Skew-tolerant lookup joins, for joining per-group results back to their rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    expr,
    lit,
    octet_length,
    pmod,
    struct,
    to_json,
    xxhash64,
)

from plumbline.functions.names import quoted
from plumbline.runtime import checkpoint

BROADCAST_BYTES = 64 * 2**20
_NUM_SALTS = 1024
# Maximum Bloom filter size in 64-bit words. The false positive rate is about 2% at six million keys.
_FILTER_WORDS = 2**20


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str] = (),
    how: str = "inner",
    lookup_bytes: float | None = None,
) -> DataFrame:
    """Join a `lookup` table to `rows` without shuffling all rows of a hot key into one partition.

    Unless `lookup_bytes` gives an upper bound on its size, the lookup is checkpointed and measured in one pass.
    A small lookup is broadcast. Otherwise the join key is salted with a hash of the `spread_by` columns, and each
    lookup row is replicated only for the salts that occur with its key. Without `spread_by`, the fallback is a plain
    join, which is only suitable for keys that cannot be skewed.
    """
    if lookup_bytes is None:
        lookup, lookup_bytes = _materialize_with_size(lookup)
    if lookup_bytes <= BROADCAST_BYTES:
        return rows.join(broadcast(lookup), list(on), how)
    if not spread_by:
        return rows.join(lookup, list(on), how)
    salted = rows.withColumn(
        "_salt", pmod(xxhash64(*map(quoted, spread_by)), lit(_NUM_SALTS))
    )
    replicated_lookup = (
        salted.select(*map(quoted, on), "_salt").distinct().join(lookup, list(on))
    )
    return salted.join(replicated_lookup, [*on, "_salt"], how).drop("_salt")


def join_sparse_lookup(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Left join a `lookup` that matches only a few of `rows`. The join keys must have the same types on both sides.

    If the lookup is too large to broadcast, a Bloom filter of its keys is broadcast instead. Only the rows that pass
    the filter are shuffled and joined, once; all others skip the shuffle. The result is exact either way.
    """
    lookup, lookup_bytes = _materialize_with_size(lookup)
    if lookup_bytes <= BROADCAST_BYTES:
        return join_lookup(rows, lookup, on, how="left", lookup_bytes=lookup_bytes)
    candidates, unmatched = split_by_bloom_filter(rows, lookup, on)
    joined = checkpoint(
        join_lookup(candidates, lookup, on, how="left", lookup_bytes=lookup_bytes)
    )
    return joined.unionByName(unmatched, allowMissingColumns=True)


def split_by_bloom_filter(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into possible matches in `lookup` and definite non-matches, using a bounded-size Bloom filter."""
    hash_sql = f"xxhash64({', '.join(map(quoted, on))})"
    word_index = expr(f"pmod({hash_sql}, {_FILTER_WORDS})").alias("_word")
    bit_mask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({hash_sql}, {shift}) & 63))"
            for shift in (32, 40, 48, 56)
        )
    )
    bloom_filter = checkpoint(
        lookup.groupBy(word_index).agg(bit_or(bit_mask).alias("_bits"))
    )
    probed = rows.select("*", word_index).join(broadcast(bloom_filter), "_word", "left")
    might_match = bit_mask.bitwiseAND(col("_bits")).eqNullSafe(bit_mask)
    candidates, unmatched = (
        probed.filter(condition).drop("_word", "_bits")
        for condition in (might_match, ~might_match)
    )
    return candidates, unmatched


def _materialize_with_size(lookup: DataFrame) -> tuple[DataFrame, int]:
    observation = Observation()
    checkpointed = checkpoint(
        lookup.observe(
            observation, F.sum(octet_length(to_json(struct("*")))).alias("bytes")
        )
    )
    return checkpointed, observation.get["bytes"] or 0
