"""Histogram-based regression tree training. Rows are binned once, and one pass grows all trees by one level.

Each task aggregates its rows by node and bin, and Spark merges the histograms of each tree. A categorical feature is
one code per row regardless of its cardinality, so the cost scales with rows times columns, not rows times categories.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import ExitStack
from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast

from plumbline.functions import histograms
from plumbline.functions.histograms import (
    NODE_DTYPE,
    SPLIT_DTYPE,
    Binning,
    SplitSearch,
    BoostingStep,
)
from plumbline.operators.inputs import LABEL
from plumbline.runtime import (
    as_tuples,
    short_arrow_batches,
    create_small_dataframe,
    task_count,
    temporary_checkpoint,
)
from plumbline.settings import BoostingSettings, ForestSettings

# A training row has a `LABEL`, an array of numeric features, and an indicator index per categorical (0 for none).
NUMBERS, INDICATORS = "_numbers", "_indicators"

# Number of rounds between residual checkpoints to shared storage, which truncate the lineage.
STORED_EVERY = 10
# Re-caching the residuals costs an extra pass. Until this many trees are pending, tasks subtract them on the fly.
CACHED_EVERY = 4
# Boosting takes hundreds of passes. Below this many rows, task startup costs more than the aggregation itself.
BOOSTING_ROWS_PER_TASK = 400_000
# For the same reason, each core gets a single task per pass unless that task would exceed this many rows.
MAX_BOOSTING_ROWS_PER_TASK = 5_000_000
# Maximum number of histogram cells a task aggregates at a time. Larger tree levels are searched in batches.
SEARCH_CELLS = 2**21
# Up to this many histogram cells across all tasks, collecting them to the driver is faster than a shuffle.
FETCHED_CELLS = 2**22
_MAX_MERGED_CELLS = 2**27


class TreeGrower:
    """Trains regression trees on `rows` with a shared set of hyperparameters."""

    def __init__(
        self,
        rows: DataFrame,
        binning: Binning,
        settings: ForestSettings | BoostingSettings,
        tasks: int,
    ) -> None:
        self._rows = rows
        self._binning = binning
        self._shape = settings
        self._tasks = tasks

    def blocks(self, trains: str = "true") -> DataFrame:
        """Bin the rows and pack them into blocks. Only rows matching the `trains` predicate are used for training."""
        input_df = self._rows.selectExpr(NUMBERS, INDICATORS, LABEL, trains)
        return input_df.mapInArrow(
            partial(histograms.packed_blocks, binning=self._binning),
            histograms.BLOCK_SCHEMA,
        )

    def trees(
        self,
        blocks: DataFrame,
        count: int = 1,
        seed: int | None = None,
        steps: Sequence[BoostingStep] = (),
    ) -> list[np.ndarray]:
        """Fit trees to the residuals of `blocks` after `steps`. With a `seed`, each gets its own bootstrap sample."""
        build_histograms = partial(
            histograms.histograms, binning=self._binning, seed=seed, steps=steps
        )
        train_df = blocks.filter("trains").selectExpr("block_no", "codes", "labels")
        trees, searches = [_make_leaf_nodes(0, 1) for _ in range(count)], [
            SplitSearch(tree_no) for tree_no in range(count)
        ]
        level_splits, depth = None, 0
        with ExitStack() as checkpoints:
            while searches and depth < max(self._shape.depth, 1):
                build_level_histograms = partial(
                    build_histograms, trees=trees, searches=searches, depth=depth
                )
                histograms_df = train_df.mapInArrow(
                    build_level_histograms, histograms.HISTOGRAM_SCHEMA
                )
                level_splits = self._best_splits(
                    histograms_df, level_splits, searches, depth
                )
                if isinstance(level_splits, DataFrame):
                    with checkpoints.pop_all():
                        level_splits = checkpoints.enter_context(
                            temporary_checkpoint(level_splits)
                        )
                splits = level_splits.select(["search", "splits"])
                collected_splits = sorted(
                    as_tuples(
                        splits.toArrow()
                        if isinstance(level_splits, DataFrame)
                        else splits
                    )
                )
                searches = [
                    child
                    for search_no, packed_splits in collected_splits
                    for child in self._split(
                        trees, searches[search_no], search_no, packed_splits
                    )
                ]
                depth += 1
        return trees

    def less(self, blocks: DataFrame, steps: Sequence[BoostingStep]) -> DataFrame:
        """Return the blocks with the predictions of `steps` subtracted from their labels."""
        compute_residuals = histograms.make_residual_udf(
            steps, self._binning.code_type()
        )
        residuals = arrow_udf(compute_residuals, "labels binary, squares double")(
            "codes", "labels"
        )
        return blocks.withColumn("left", residuals).selectExpr(
            "block_no", "trains", "rows", "codes", "left.*"
        )

    def _best_splits(
        self,
        histograms_df: DataFrame,
        parent_splits: pa.Table | DataFrame | None,
        searches: list[SplitSearch],
        depth: int,
    ) -> pa.Table | DataFrame:
        """Return the best splits of one tree level as `SPLIT_SCHEMA` rows, given those of the parent level.

        Histograms are summed in task order so that floating-point rounding is deterministic.
        """
        spark = histograms_df.sparkSession
        bin_offsets = self._binning.starts()
        min_leaf_rows = self._shape.leaf_rows
        is_last_level = depth + 1 >= self._shape.depth
        find_splits = partial(
            histograms.best_splits,
            starts=bin_offsets,
            searches=searches,
            leaf_rows=min_leaf_rows,
            last=is_last_level,
        )
        parent_links = [
            (search_no, histograms.PARENT_TASK_ID, search.parent)
            for search_no, search in enumerate(searches)
            if parent_splits is not None
        ]
        num_cells = (
            self._tasks
            * int(bin_offsets[-1])
            * sum(len(search.summed) for search in searches)
        )
        if num_cells <= FETCHED_CELLS and not isinstance(parent_splits, DataFrame):
            parent_histograms = [
                (
                    search_no,
                    task_id,
                    parent_splits["counts"][parent_no].as_py(),
                    parent_splits["sums"][parent_no].as_py(),
                )
                for search_no, task_id, parent_no in parent_links
            ]
            columns = zip(*sorted([*parent_histograms, *histograms_df.collect()]))
            return pa.Table.from_batches(
                find_splits(
                    [pa.record_batch([*map(list, columns)], histograms_df.columns)]
                )
            )
        if parent_links:
            parent_histograms = (
                parent_splits
                if isinstance(parent_splits, DataFrame)
                else spark.createDataFrame(parent_splits)
            )
            links_df = broadcast(
                create_small_dataframe(
                    spark, parent_links, "search int, task int, parent int"
                )
            )
            joined_df = parent_histograms.withColumnRenamed("search", "parent").join(
                links_df, "parent"
            )
            histograms_df = histograms_df.union(joined_df.select(histograms_df.columns))
        num_partitions = min(
            max(self._tasks, num_cells // _MAX_MERGED_CELLS), len(searches)
        )
        partitioned_df = histograms_df.repartitionById(
            num_partitions, "search"
        ).sortWithinPartitions("search", "task")
        return partitioned_df.mapInArrow(find_splits, histograms.SPLIT_SCHEMA)

    def _split(
        self,
        trees: list[np.ndarray],
        search: SplitSearch,
        search_no: int,
        packed_splits: bytes,
    ) -> list[SplitSearch]:
        """Add two leaves to each node in `search` with positive gain, and return the searches for the new leaves."""
        tree = trees[search.tree_no]
        splits = np.frombuffer(packed_splits, SPLIT_DTYPE)
        node_ids = search.first + np.arange(len(splits))
        split_indices = np.flatnonzero((splits["gain"] > 0) & (self._shape.depth > 0))
        tree["count"][node_ids], tree["sum"][node_ids] = splits["counts"].sum(
            axis=1
        ), splits["sums"].sum(axis=1)
        node_ids, splits = node_ids[split_indices], splits[split_indices]
        leaves = _make_leaf_nodes(len(tree), 2 * len(node_ids))
        leaves["count"], leaves["sum"] = (
            splits["counts"].ravel(),
            splits["sums"].ravel(),
        )
        categorical_indices = np.searchsorted(
            self._binning.last_indicators, splits["low"]
        )
        splits["column"] += categorical_indices * (
            splits["column"] == len(self._binning.borders)
        )
        for name in ("column", "low", "high", "gain"):
            tree[name][node_ids] = splits[name]
        tree["left"][node_ids] = leaves["left"][::2]
        trees[search.tree_no] = np.concatenate([tree, leaves])

        smaller_child_ids = (
            leaves["left"][::2] + splits["counts"].argmin(axis=1)
        ).tolist()
        pairs_per_search = max(SEARCH_CELLS // (2 * int(self._binning.starts()[-1])), 1)
        return [
            SplitSearch(
                search.tree_no,
                len(tree) + 2 * start,
                smaller_child_ids[start : start + pairs_per_search],
                search_no,
                split_indices[start : start + pairs_per_search],
            )
            for start in range(0, len(node_ids), pairs_per_search)
        ]


class Residuals:
    """The current boosting residuals as cached `blocks`, with the result of `evaluate`, which must scan all of them.

    If an executor is lost, its blocks are recomputed from the last checkpoint. Earlier rounds are released.
    """

    def __init__(
        self,
        blocks: DataFrame,
        evaluate: Callable[[DataFrame], Any] = lambda df: df.count(),
    ) -> None:
        self._files = ExitStack()
        self._measure = evaluate
        self.blocks = blocks
        self._tasks = 0
        with ExitStack() as stack:
            stack.enter_context(short_arrow_batches(blocks.sparkSession))
            self.move_to(blocks, store=True)
            self._batching = stack.pop_all()

    def move_to(self, blocks: DataFrame, store: bool) -> None:
        """Cache and evaluate the next round's blocks, checkpointing them first if `store` is set."""
        if store:
            with self._files.pop_all():
                checkpointed_df = self._files.enter_context(
                    temporary_checkpoint(blocks)
                )
            if not self._tasks:
                row_count = checkpointed_df.agg(F.sum("rows")).first()[0] or 0
                self._tasks = task_count(
                    checkpointed_df.sparkSession,
                    row_count,
                    BOOSTING_ROWS_PER_TASK,
                    MAX_BOOSTING_ROWS_PER_TASK,
                )
            blocks = checkpointed_df.coalesce(self._tasks)
        previous_blocks, self.blocks = self.blocks, blocks.persist()
        self.measured = self._measure(blocks)
        previous_blocks.unpersist()

    def close(self) -> None:
        """Release the final round's cache and checkpoint."""
        with self._batching, self._files:
            self.blocks.unpersist()


def _make_leaf_nodes(first_id: int, count: int) -> np.ndarray:
    leaves = np.zeros(count, NODE_DTYPE)
    leaves["left"], leaves["low"] = np.arange(first_id, first_id + count), 1
    return leaves
