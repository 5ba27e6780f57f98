"""Curriculum planning: mix sources into one training order using weights that vary with training progress."""

from __future__ import annotations

import math

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    desc,
    element_at,
    greatest,
    lead,
    least,
    length,
    lit,
    posexplode,
    raise_error,
    regexp_count,
    shiftright,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from plumbline.errors import SettingsError
from plumbline.llm.frames import packed, stored, text_or_empty, unpack_row
from plumbline.operators.lookup import join_lookup
from plumbline.operators.ordering import with_running_total

# Each source is shuffled and summed in 2 ** _BUCKET_BITS hash buckets, so it never has to fit in a single task.
_BUCKET_BITS = 12
_PRECEDING_ROWS = (Window.unboundedPreceding, -1)


def word_count() -> Column:
    """Count the words in a document's text, using ASCII whitespace as the delimiter."""
    return regexp_count(text_or_empty(), lit(r"[^\x20\x09-\x0D]+")).cast("long")


def plan_curriculum(
    docs: DataFrame,
    schedule: DataFrame,
    size: Column | None = None,
    budget: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Add each document's `size`, its source's `source_size` and `target`, the tokens `taken` and their `positions`.

    `schedule` has the columns `source`, `progress` (0 to 1) and `weight`. Weights are linearly interpolated between
    rows and held constant before the first and after the last. The token budget, `budget` times the corpus size, is
    allocated to sources in proportion to the integrals of their weights. Each target is capped at `max_epochs` times
    the source size, and the excess is redistributed to the other sources.

    Whole documents are sampled from each source in a seeded order, epoch by epoch, while the next document's midpoint
    token is within the target. A source therefore deviates from its target by at most half a document. The position
    of each copy is the progress at which the source's cumulative demand (its integrated weight, scaled to the target)
    reaches that midpoint.

    `size` is the token count and defaults to the word count. Documents with a null, zero or negative size are never
    sampled, nor are those from a source with no weight. Null is treated as a regular source. Duplicate rows and rows
    with a null id count as separate documents; ties in the seeded order are broken by ascending size. Long documents
    are never split. Empty input returns an empty DataFrame.
    """
    if not (math.isfinite(budget) and budget >= 0 and max_epochs >= 1):
        raise SettingsError("budget must be zero or more, and max_epochs one or more.")
    token_count = greatest(
        (word_count() if size is None else size).cast("long"), lit(0)
    )
    rows = packed(
        docs,
        source=_null_safe_source_key(),
        size=token_count,
        turn=xxhash64(lit(seed), "doc_id"),
    )
    rows = rows.withColumn("bucket", shiftright("turn", 64 - _BUCKET_BITS))

    buckets = stored(
        rows.groupBy("source", "bucket").agg(F.sum("size").alias("tokens"))
    )
    sources = buckets.groupBy("source").agg(F.sum("tokens").alias("source_size"))
    targets = _allocate_token_targets(
        sources.join(_build_demand_curves(schedule), "source", "left"),
        budget,
        max_epochs,
    )
    bucket_offset = F.sum("tokens").over(
        Window.partitionBy("source").orderBy("bucket").rowsBetween(*_PRECEDING_ROWS)
    )
    offsets = buckets.withColumn("offset", coalesce(bucket_offset, lit(0))).join(
        targets, "source"
    )

    bucket_window = (
        Window.partitionBy("source", "bucket")
        .orderBy("turn", "size")
        .rowsBetween(*_PRECEDING_ROWS)
    )
    midpoint = (
        col("offset")
        + coalesce(F.sum("size").over(bucket_window), lit(0))
        + col("size") / 2
    )
    with_midpoints = rows.join(offsets.hint("merge"), ["source", "bucket"]).withColumn(
        "middle", midpoint
    )

    epoch_midpoints = array(
        *(col("middle") + epoch * col("source_size") for epoch in range(max_epochs))
    )
    sampled_midpoints = F.filter(
        epoch_midpoints, lambda token: (token < col("target")) & (col("size") > 0)
    )
    plan = with_midpoints.withColumn(
        "positions", transform(sampled_midpoints, _invert_cumulative_demand)
    )
    results = {name: col(name) for name in ("size", "source_size", "target")}
    return unpack_row(
        plan,
        results
        | {"taken": col("size") * F.size("positions"), "positions": col("positions")},
    )


def build_training_order(plan: DataFrame) -> DataFrame:
    """Explode a `plan_curriculum` result to one row per sampled copy, with its `epoch`, range-sorted by `position`."""
    exploded = packed(plan.drop("epoch", "position")).select(
        col("row").dropFields("positions").alias("row"),
        posexplode("row.positions").alias("epoch", "position"),
    )
    ordered = exploded.orderBy("position", "row.doc_id", "epoch")
    return unpack_row(ordered, {"epoch": col("epoch"), "position": col("position")})


def with_training_rank(training_order: DataFrame) -> DataFrame:
    """Add `training_rank`, the zero-based row index in a `build_training_order` result read back from Parquet.

    Spark does not preserve file order on read, so the rank is derived from the file number and the row index within
    each file. Input that is not backed by Parquet files is first materialized in its current order. Empty input
    returns an empty DataFrame.
    """
    try:
        metadata = training_order.metadataColumn("_metadata")
        rows = packed(
            training_order, file=metadata["file_path"], in_file=metadata["row_index"]
        )
    except AnalysisException:
        return with_training_rank(stored(training_order))
    file_counts = rows.groupBy("file").count().withColumn("digits", length("file"))
    offsets = with_running_total(file_counts, [], ["digits", "file"], "count").select(
        "file", "before"
    )
    with_offsets = join_lookup(rows, offsets, ["file"], spread_by=["in_file"])
    return unpack_row(with_offsets, {"training_rank": col("before") + col("in_file")})


def build_ramp_schedule(
    docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3)
) -> DataFrame:
    """Build a schedule that ramps linearly from a uniform mix towards the higher-weighted sources.

    `weights` are the mean weights over training, assigned cyclically to sources in code point order, nulls last.
    """
    sources = docs.select("source").distinct()
    ranked = with_running_total(sources, [], [asc_nulls_last("source")])
    mean = lit([float(weight) for weight in weights])[
        (col("before") % len(weights)).cast("int")
    ]
    start = lit(min(sum(weights) / len(weights), 2.0 * min(weights)))
    return ranked.select(
        "source", posexplode(array(start, 2 * mean - start)).alias("progress", "weight")
    )


def _null_safe_source_key() -> Column:
    """Wrap `source` in a struct to get a null-safe join key."""
    return struct(col("source").alias("name"))


def _build_demand_curves(schedule: DataFrame) -> DataFrame:
    """Return each source's weight `integral` and linear segments (`pieces`), with the cumulative area before each."""
    progress = col("progress").cast("double")
    weight = col("weight").cast("double")
    is_valid = coalesce(progress.between(0, 1) & weight.between(0, 1e100), lit(False))
    error = raise_error(
        lit(
            "A schedule needs a progress from 0 to 1 and a finite weight of zero or more."
        )
    )
    knots = schedule.select(
        _null_safe_source_key().alias("source"),
        progress.alias("start"),
        when(is_valid, weight).otherwise(error).alias("weight"),
    )
    endpoints = knots.groupBy("source").agg(
        array(
            F.min(struct("start", "weight"))["weight"],
            F.max(struct("start", "weight"))["weight"],
        ).alias("at")
    )
    knots = knots.unionByName(
        endpoints.select("source", posexplode("at").alias("start", "weight"))
    )

    window = Window.partitionBy("source").orderBy("start", "weight")
    width = lead("start").over(window) - col("start")
    rise = lead("weight").over(window) - col("weight")
    segments = knots.withColumns(
        {"slope": try_divide(rise, width), "area": width * (col("weight") + rise / 2)}
    )
    segments = segments.filter(col("area") > 0).withColumn(
        "before",
        coalesce(F.sum("area").over(window.rowsBetween(*_PRECEDING_ROWS)), lit(0.0)),
    )
    return segments.groupBy("source").agg(
        F.max(col("before") + col("area")).alias("integral"),
        sort_array(collect_list(struct("start", "before", "weight", "slope"))).alias(
            "pieces"
        ),
    )


def _allocate_token_targets(
    sources: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Add each source's `target` by water-filling: its integral times a shared level, capped at its epoch limit.

    Sources saturate in ascending order of size per unit of weight. Assuming that all sources before a given one are
    saturated yields a lower bound on the level, and that bound is exact for the first unsaturated source.
    """
    sources = stored(sources.fillna({"integral": 0.0}))
    corpus_size = sources.agg(F.sum("source_size")).first()[0] or 0
    weighted = sources.filter(col("integral") > 0).select(
        "source",
        "source_size",
        "integral",
        try_divide("source_size", "integral").alias("room"),
    )
    remaining_budgets = with_running_total(
        weighted, [], ["room", "source"], "source_size"
    ).select(
        "source",
        "integral",
        "room",
        (budget * corpus_size - max_epochs * col("before")).alias("left_over"),
    )
    candidates = with_running_total(
        remaining_budgets, [], [desc("room"), desc("source")], "integral"
    )
    level = (
        candidates.agg(
            F.max(col("left_over") / (col("before") + col("integral")))
        ).first()[0]
        or 0.0
    )
    return sources.withColumn(
        "target", least(col("integral") * level, col("source_size") * float(max_epochs))
    )


def _invert_cumulative_demand(token: Column) -> Column:
    """Invert cumulative demand. Within a segment, the area up to `x` is `weight * x + slope * x ** 2 / 2`."""
    area = token / col("target") * col("integral")
    segment = element_at(
        F.filter("pieces", lambda candidate: candidate["before"] <= area), -1
    )
    remaining_area = area - segment["before"]
    root = sqrt(
        greatest(
            segment["weight"] ** 2 + 2 * segment["slope"] * remaining_area, lit(0.0)
        )
    )
    return segment["start"] + coalesce(
        try_divide(2 * remaining_area, segment["weight"] + root), lit(0.0)
    )
