"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from plumbline.llm.frames import salted_join, stored


def connected_components(edge_list_df: DataFrame) -> DataFrame:
    """Map each `doc_id` in a two-column edge list to the smallest ID in its component, as `component_id`.

    The smallest ID itself is omitted. The iteration count is logarithmic in component size, and no step increases
    the edge count. Minimum neighbours use map-side aggregation and the edges of high-degree nodes are salted, so no
    component has to fit in a single task.
    """
    pairs_df = edge_list_df.toDF("one", "other").filter(col("one") != col("other"))
    edges_df = stored(
        pairs_df.select(
            greatest(*pairs_df.columns).alias("high"),
            least(*pairs_df.columns).alias("low"),
        ).distinct()
    )
    while not _is_star_forest(edges_df):
        edges_df = stored(_small_star(stored(_large_star(edges_df))))
    return edges_df.toDF("doc_id", "component_id")


def _find_min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("high").agg(
        F.min("low").alias("lowest"), count("*").alias("count")
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Replace the `low` endpoint of each edge with that node's minimum neighbour, if it has a smaller one."""
    min_neighbours_df = _find_min_neighbours(edges_df).select(
        col("high").alias("low"), "lowest"
    )
    return salted_join(edges_df, min_neighbours_df, "low", "high", "left").select(
        "high", coalesce("lowest", "low").alias("low")
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and all of its smaller neighbours to its minimum neighbour."""
    min_neighbours_df = _find_min_neighbours(edges_df)
    joined_df = salted_join(
        edges_df,
        min_neighbours_df.drop("count"),
        "high",
        "low",
        counts=min_neighbours_df,
    )
    high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return joined_df.select(high.alias("high"), col("lowest").alias("low")).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints_df = edges_df.select(
        posexplode(array("low", "high")).alias("is_high", "node")
    )
    return (
        endpoints_df.groupBy("node")
        .agg((F.max("is_high") * count("*") > 1).alias("open"))
        .filter("open")
        .count()
        == 0
    )
