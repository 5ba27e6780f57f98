"""Assign documents to shards with Maglev consistent hashing (Eisenbud et al., 2016)."""

from __future__ import annotations

import hashlib
import itertools
import math
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

from plumbline.errors import SettingsError
from plumbline.functions.names import column, quoted
from plumbline.llm.frames import packed, unpack_row
from plumbline.runtime import create_small_dataframe

# The lookup table is broadcast, so its size is capped independently of the data.
MAX_SLOTS = 2**22


def shard_names(num_shards: int) -> list[str]:
    """Return `num_shards` shard names. Existing names stay the same when the number of shards grows."""
    return [f"shard-{index:05d}" for index in range(num_shards)]


def build_slot_table(shards: Sequence[str], slots: int = 65_537) -> list[str]:
    """Build the lookup table that maps each slot to a shard.

    Each shard has a slot preference order derived only from its name. Shards claim their first free slot in
    round-robin order. As a result, slot counts differ by at most one, and adding or removing a shard reassigns
    few slots other than its own. Use at least 100 slots per shard.
    """
    if not shards or len(set(shards)) < len(shards):
        raise SettingsError(
            "There must be at least one shard, and all names must differ."
        )
    if not (
        max(len(shards), 2) <= slots <= MAX_SLOTS
        and all(slots % n for n in range(2, math.isqrt(slots) + 1))
    ):
        raise SettingsError(
            f"slots must be a prime between the number of shards and {MAX_SLOTS:,}."
        )
    shard_by_slot: dict[int, str] = {}
    round_robin = itertools.cycle(
        [(shard, _iter_slot_preferences(shard, slots)) for shard in sorted(shards)]
    )
    for shard, preferences in itertools.islice(round_robin, slots):
        shard_by_slot[
            next(slot for slot in preferences if slot not in shard_by_slot)
        ] = shard
    return [shard_by_slot[slot] for slot in range(slots)]


def assign_shards(
    docs: DataFrame,
    shards: Sequence[str],
    key_cols: Sequence[str] = ("doc_id",),
    slots: int = 65_537,
) -> DataFrame:
    """Add a `slot` column, hashed from `key_cols`, and the `shard` that owns the slot, without a shuffle.

    Rows with equal keys, including duplicate rows and null keys, go to the same shard. The text affects the
    assignment only if it is part of the key. Empty input produces empty output.
    """
    lookup_df = create_small_dataframe(
        docs.sparkSession,
        list(enumerate(build_slot_table(shards, slots))),
        "slot long, shard string",
    )
    slotted_df = packed(docs, slot=pmod(xxhash64(*map(column, key_cols)), lit(slots)))
    return unpack_row(
        slotted_df.join(broadcast(lookup_df), "slot"),
        {"slot": col("slot"), "shard": col("shard")},
    )


def write_shards(assigned_df: DataFrame, path: str, order: Sequence[str] = ()) -> None:
    """Write Parquet partitioned by shard to `path`, which must not exist, sorting each file by the `order` columns.

    Rebalancing writes each small shard as one file and splits large ones, so no shard has to fit in a single task.
    """
    rebalanced_df = assigned_df.hint("rebalance", "shard").sortWithinPartitions(
        "shard", *map(quoted, order)
    )
    rebalanced_df.write.mode("errorifexists").partitionBy("shard").parquet(path)


def _iter_slot_preferences(shard: str, slots: int) -> Iterator[int]:
    """Yield each slot once, in the shard's preference order. `slots` is prime, so any step size visits every slot."""
    quotient, offset = divmod(
        int.from_bytes(hashlib.sha256(shard.encode()).digest()), slots
    )
    step = 1 + quotient % (slots - 1)
    return ((offset + i * step) % slots for i in range(slots))
