"""Sort-based exact deduplication of a corpus by content."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    desc_nulls_last,
    lag,
    lit,
    lower,
    pmod,
    regexp_replace,
    sha2,
    struct,
    substring,
    trim,
    when,
    xxhash64,
)

from plumbline.errors import SettingsError
from plumbline.llm.frames import find_hot_keys, stored, text_or_empty

# Spark collects sampled range boundaries on the driver, so the partition key is limited to a short prefix and a hash.
_SPLITTER_BYTES = 32
_ID_SORT_ORDERS = {"smallest": asc_nulls_last, "largest": desc_nulls_last}
_DUPLICATE_GROUP_KEYS = ["lead", "hash", "salt", "run"]


def fold_case_and_space(text: Column) -> Column:
    """Normalise text by lowercasing it, collapsing whitespace to single spaces and trimming both ends."""
    return trim(regexp_replace(lower(text), r"(?U)\s+", " "))


def find_exact_duplicates(
    docs: DataFrame,
    normalise: Callable[[Column], Column] | None = None,
    keep: str = "smallest",
) -> DataFrame:
    """Return each row's `doc_id`, `keep_id`, `group_size`, `kept` flag and the `text_sha256` of its normalised text.

    The normalised bytes are range-partitioned, Spark's external sort makes equal texts adjacent, and each text is
    compared in full with the previous one. Hashes are used for partitioning but never to decide equality.
    Heavily duplicated texts are salted across several partitions; the first row of each salted run is then sorted and
    compared in a second pass. `keep` selects whether each group retains the row with the "smallest" or "largest" id.

    Null and empty texts are equal, and long texts are never truncated for comparison. Duplicate rows are all counted,
    and exactly one row per group is `kept`. A null id is retained only if its group has no non-null id. Other columns
    are ignored, and empty input returns an empty DataFrame.
    """
    if keep not in _ID_SORT_ORDERS:
        raise SettingsError(f"keep must be one of: {', '.join(_ID_SORT_ORDERS)}.")
    id_order = _ID_SORT_ORDERS[keep]("doc_id")
    content = (normalise(text_or_empty()) if normalise else text_or_empty()).cast(
        "binary"
    )
    texts = docs.select("doc_id", content.alias("content")).withColumn(
        "hash", xxhash64("content")
    )
    salted = texts.join(
        find_hot_keys(texts.groupBy("hash").count(), "hash"), "hash", "left"
    ).withColumns(
        {"salt": coalesce(pmod(xxhash64("doc_id"), "salts"), lit(-1)), "copies": lit(1)}
    )

    is_salted = col("salt") >= 0
    runs = _mark_duplicate_runs(salted, ["hash", "salt"], id_order).withColumns(
        {
            "text_sha256": sha2("content", 256),
            "content": when(is_salted & col("kept"), col("content")),
        }
    )
    runs = stored(_with_group_stats(runs, ["hash", "salt"]).drop("copies"))

    representatives = runs.filter(is_salted & col("kept")).select(
        "doc_id",
        "content",
        "hash",
        col("group_size").alias("copies"),
        struct(*_DUPLICATE_GROUP_KEYS).alias("origin"),
    )
    groups = _with_group_stats(
        _mark_duplicate_runs(representatives, ["hash"], id_order).drop("content"),
        ["hash"],
    )
    groups = groups.select(
        "origin.*", "keep_id", "group_size", col("kept").alias("leads_group")
    )
    merged_runs = (
        runs.filter(is_salted)
        .drop("keep_id", "group_size")
        .join(groups, _DUPLICATE_GROUP_KEYS)
    )

    output_columns = ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    merged_runs = merged_runs.withColumn("kept", col("kept") & col("leads_group"))
    return (
        runs.filter(~is_salted)
        .select(*output_columns)
        .unionByName(merged_runs.select(*output_columns))
    )


def _mark_duplicate_runs(
    rows: DataFrame, partition_keys: list[str], id_order: Column
) -> DataFrame:
    """Number each `run` of equal content and flag its first row as `kept`. The windows reuse the range partitioning."""
    partitioned = rows.withColumn(
        "lead", substring("content", 1, _SPLITTER_BYTES)
    ).repartitionByRange("lead", *partition_keys)
    window = Window.partitionBy("lead", *partition_keys).orderBy("content", id_order)
    flagged = partitioned.withColumn(
        "kept", ~col("content").eqNullSafe(lag("content").over(window))
    )
    return flagged.withColumn(
        "run", count_if("kept").over(window.rowsBetween(Window.unboundedPreceding, 0))
    )


def _with_group_stats(runs: DataFrame, partition_keys: list[str]) -> DataFrame:
    run_window = Window.partitionBy("lead", *partition_keys, "run")
    keep_id = F.max(when(col("kept"), col("doc_id")))
    return runs.withColumns(
        {
            "keep_id": keep_id.over(run_window),
            "group_size": F.sum("copies").over(run_window),
        }
    )
