"""DataFrame helpers shared by the corpus operators: row packing, materialization and skew-tolerant joins."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Mapping

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from plumbline.operators import lookup as lookups
from plumbline.runtime import new_work_dir, scratch_space
from plumbline.sources.tables import write_table

# A key with more rows than this is salted, provided it is among the HOT_KEYS most frequent keys.
ROWS_PER_SALT = 256
HOT_KEYS = 50_000
MAX_SALTS = 16_384
# Size, in 64-bit words, of the Bloom filter used when there are too many ids to broadcast.
FILTER_WORDS = 2**21


def stored(rows: DataFrame) -> DataFrame:
    """Write `rows` to shared storage and read them back, which truncates lineage and survives executor loss."""
    return write_table(rows, new_work_dir(rows.sparkSession)).rows


def materialize_and_release(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `compute` and release the intermediate tables it created."""
    output_dir = new_work_dir(spark)
    with scratch_space(spark):
        return write_table(compute(), output_dir).rows


def broadcast_object(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object with this package's classes pickled by value; a plain broadcast pickles them by reference."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def packed(rows: DataFrame, **extra_columns: Column) -> DataFrame:
    """Pack the input columns into a `row` struct alongside `extra_columns`, avoiding column name collisions."""
    return rows.select(
        struct("*").alias("row"),
        *(value.alias(name) for name, value in extra_columns.items()),
    )


def unpack_row(rows: DataFrame, results: Mapping[str, Column]) -> DataFrame:
    """Restore the input columns nested by `packed` and append `results`, dropping input columns of the same name."""
    passthrough = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in results
    ]
    return rows.select(
        *(col("row")[name].alias(name) for name in passthrough),
        *(value.alias(name) for name, value in results.items()),
    )


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def find_hot_keys(counts: DataFrame, key: str) -> DataFrame:
    """Return the number of `salts` for each hot key, given the row `count` per `key`.

    The result has at most `HOT_KEYS` rows, so it can be broadcast. Any key not in it has at most `ROWS_PER_SALT` rows
    or at most 1 / `HOT_KEYS` of all rows.
    """
    hot_keys = (
        counts.filter(col("count") > ROWS_PER_SALT)
        .orderBy(desc("count"), key)
        .limit(HOT_KEYS)
    )
    num_salts = least(ceil(col("count") / ROWS_PER_SALT), lit(MAX_SALTS))
    return broadcast(hot_keys.select(key, num_salts.alias("salts")))


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    spread_by: str,
    how: str = "inner",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Join a `lookup` of any size to `rows`, which may be heavily skewed on the join `key`.

    Rows with a hot key are salted by a hash of the `spread_by` column, and the lookup row is replicated per salt.
    `counts` optionally supplies a precomputed row `count` per key.
    """
    hot_keys = find_hot_keys(
        rows.groupBy(key).count() if counts is None else counts, key
    )
    num_salts = coalesce("salts", lit(1))
    salted = rows.join(hot_keys, key, "left").withColumn(
        "salt", pmod(xxhash64(spread_by), num_salts)
    )
    replicated = lookup.join(hot_keys, key, "left").withColumn(
        "salt", explode(sequence(lit(0), num_salts - 1))
    )
    # Force a sort-merge join: Spark estimates lookup size from the source files and might broadcast a far larger table.
    return (
        salted.drop("salts")
        .join(replicated.drop("salts").hint("merge"), [key, "salt"], how)
        .drop("salt")
    )


def lookup_texts(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return `doc_id` and `text` for the documents listed in the single-column DataFrame `ids`.

    The ids are counted first. If they are few enough to broadcast, the corpus is not shuffled. Otherwise only texts
    that pass a fixed-size Bloom filter are shuffled; it rejects most non-matches for up to about 50 million ids.
    """
    distinct_ids = stored(ids.toDF("doc_id").distinct())
    texts = docs.select("doc_id", "text")
    if 64 * distinct_ids.count() <= lookups.BROADCAST_BYTES:
        return texts.join(broadcast(distinct_ids), "doc_id", "left_semi")
    return prefilter_by_ids(texts, distinct_ids).join(
        distinct_ids.hint("merge"), "doc_id", "left_semi"
    )


def prefilter_by_ids(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """Keep rows whose `doc_id` is in `ids`, plus Bloom filter false positives, without shuffling `rows`."""
    id_hash = xxhash64(col("doc_id").cast("long"))
    word_index = shiftrightunsigned(id_hash, 12) % FILTER_WORDS
    bit_offsets = (
        shiftright(id_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6)
    )
    first_bit, second_bit = (
        call_function("shiftleft", lit(1).cast("long"), offset)
        for offset in bit_offsets
    )
    mask = first_bit.bitwiseOR(second_bit)
    bloom = ids.groupBy(word_index.alias("filter_word")).agg(
        bit_or(mask).alias("filter_bits")
    )
    might_contain = (word_index == bloom["filter_word"]) & (
        mask.bitwiseAND(bloom["filter_bits"]) == mask
    )
    return rows.join(broadcast(bloom), might_contain, "left_semi")
