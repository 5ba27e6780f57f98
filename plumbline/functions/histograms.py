"""Executor-side helpers for level-wise regression tree training: build per-node histograms and find the best splits.

Rows are stored in blocks. Each block holds its `labels` and a `codes` matrix with one array per feature: first the bin
index of each numeric feature, then the 1-based indicator index of each categorical feature, or 0 if there is none.
"""

import gc
import math
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle

BLOCK_ROWS = 2**15
# When there is only one split search, blocks are streamed and aggregated in groups of this size.
BLOCKS_PER_GROUP = 8

BLOCK_SCHEMA = "block_no long, trains boolean, rows long, codes binary, labels binary, squares double"
HISTOGRAM_SCHEMA = "search int, task int, counts binary, sums binary"
SPLIT_SCHEMA = "search int, splits binary, counts binary, sums binary"
# Sentinel task id that marks the merged histograms of the parent level.
PARENT_TASK_ID = -1

# A tree is an array of nodes in level order. A row goes to node `left`, or to `left + 1` if its code in `column` is
# between `low` and `high` inclusive. A leaf points to itself.
_SPLIT_RULE_FIELDS = [
    ("column", np.int64),
    ("low", np.int32),
    ("high", np.int32),
    ("gain", float),
]
NODE_DTYPE = np.dtype(
    [*_SPLIT_RULE_FIELDS, ("left", np.int64), ("count", float), ("sum", float)]
)
SPLIT_DTYPE = np.dtype([*_SPLIT_RULE_FIELDS, ("counts", float, 2), ("sums", float, 2)])

_MAX_BIN_CODE = np.iinfo(np.int32).max
# Up to this depth, evaluating every node on 64-row bitmasks is faster than looking up each row's node.
_MAX_BITWISE_DEPTH = 8
# Number of split rules whose results a task caches, at one bit per row. Exceeds one tree's node count to that depth.
_KEPT_RULES = 512
# Limits for bundling numeric features into one code: the maximum joint bins, and the minimum rows per joint bin.
_JOINT_BINS, _ROWS_PER_JOINT_BIN = 2**13, 24
# Relative tolerance below which a difference between means is treated as floating-point error.
_ROUNDING_TOLERANCE = 1e-9
# A worker's imported libraries hold far more objects than this, while the interpreter itself freezes fewer.
_GC_FREEZE_THRESHOLD = 10_000

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Binning(NamedTuple):
    """Inclusive upper bin edges (`borders`) per numeric feature, and the last indicator index per categorical one."""

    borders: Sequence[np.ndarray]
    last_indicators: Sequence[int] = ()

    @property
    def indicators(self) -> int:
        """The total number of indicators."""
        return max(self.last_indicators, default=0)

    def starts(self) -> np.ndarray:
        """Return the offsets in a node's histogram of each numeric feature, the indicators, and the end."""
        return np.cumsum(
            [0, *(len(edges) + 1 for edges in self.borders), self.indicators + 1]
        )

    def code_type(self) -> np.dtype:
        """Return the smallest dtype that can hold every code."""
        return np.min_scalar_type(max(self.indicators, *map(len, self.borders)))


class SplitSearch(NamedTuple):
    """A batch of nodes in tree `tree_no`, starting at index `first`, whose splits are searched together.

    The batch is either the root or the sibling pairs under the `parent` search's nodes at positions `lines`. Only the
    smaller sibling of each pair is aggregated (`summed`); the other is derived by histogram subtraction.
    """

    tree_no: int
    first: int = 0
    summed: Sequence[int] = (0,)
    parent: int | None = None
    lines: Sequence[int] = ()


class BoostingStep(NamedTuple):
    """A boosted tree of the given `depth`, whose prediction is scaled by `weight` and subtracted from the labels."""

    tree: np.ndarray
    depth: int
    weight: float


class TreeRouter:
    """Routes blocks of rows through trees, caching each split rule's result for reuse across nodes and trees."""

    def __init__(self, blocks: Sequence[np.ndarray]) -> None:
        self._blocks, self._slots = blocks, {}
        self._outcomes = [
            np.empty((_KEPT_RULES, math.ceil(codes.shape[1] / 64)), np.uint64)
            for codes in blocks
        ]

    def paths(
        self, tree: np.ndarray, depth: int
    ) -> tuple[np.ndarray, Iterator[np.ndarray]]:
        """Return the end node of each path of length `depth`, and each row's path index for every block."""
        rules = tree[["column", "low", "high"]][: 2**_MAX_BITWISE_DEPTH - 1].tolist()
        if len(self._slots.keys() | rules) > _KEPT_RULES:
            self._slots.clear()
        slots, end_nodes, levels = (
            np.array([self._slot(rule) for rule in rules]),
            np.zeros(1, np.intp),
            [],
        )
        for _ in range(min(depth, _MAX_BITWISE_DEPTH)):
            levels.append(slots[end_nodes])
            left = tree["left"][end_nodes]
            end_nodes = np.concatenate([left, left + (left != end_nodes)])
        block_paths = (
            _compute_path_bits(masks, levels, codes.shape[1])
            for codes, masks in zip(self._blocks, self._outcomes)
        )
        if depth <= _MAX_BITWISE_DEPTH:
            return end_nodes, block_paths
        block_nodes = (
            _descend_tree(tree, codes, end_nodes[paths], depth - _MAX_BITWISE_DEPTH)
            for codes, paths in zip(self._blocks, block_paths)
        )
        return np.arange(len(tree)), block_nodes

    def _slot(self, rule: tuple[int, int, int]) -> int:
        if rule not in self._slots:
            (column, low, high), slot = rule, self._slots.setdefault(
                rule, len(self._slots)
            )
            for codes, masks in zip(self._blocks, self._outcomes):
                bits = np.packbits(
                    (codes[column] >= low)
                    & (codes[column] <= min(high, np.iinfo(codes.dtype).max))
                )
                masks[slot].view(np.uint8)[: len(bits)] = bits
        return self._slots[rule]


class JointBins:
    """Bundles numeric features into `groups` that share a code, so one addition per row updates a whole group.

    A node's joint histogram holds every bin combination of each group, at that group's offset in `starts`, followed
    by the indicators. It has `width` bins in total.
    """

    def __init__(self, binning: Binning, most: int) -> None:
        self._binning = binning
        self._bins = [len(edges) + 1 for edges in binning.borders]
        self.groups = []
        for column in sorted(
            range(len(self._bins)), key=self._bins.__getitem__, reverse=True
        ):
            if candidate_groups := [
                group for group in self.groups if self._size([*group, column]) <= most
            ]:
                candidate_groups[0].append(column)
            else:
                self.groups.append([column])
        *self.starts, self.width = np.cumsum(
            [0, *map(self._size, self.groups), binning.indicators + 1]
        ).tolist()

    def codes(self, codes: np.ndarray) -> list[np.ndarray]:
        """Return a block's joint codes for each group, followed by its categorical codes."""
        group_codes = []
        for first, *others in self.groups:
            group_codes.append(
                codes[first].astype(np.uint16) if others else codes[first]
            )
            for column in others:
                group_codes[-1] *= self._bins[column]
                group_codes[-1] += codes[column]
        return [*group_codes, *codes[len(self._bins) :]]

    def separated(self, joint: np.ndarray) -> np.ndarray:
        """Marginalize each node's joint histogram into per-feature histograms."""
        joint = joint.reshape(-1, self.width)
        starts = self._binning.starts()
        marginals = np.empty((len(joint), starts[-1]), joint.dtype)
        marginals[:, starts[-2] :] = joint[:, self.starts[-1] :]
        for (*others, last), start, end in zip(
            self.groups, self.starts, self.starts[1:]
        ):
            remaining = joint[:, start:end]
            for column in others:
                remaining = remaining.reshape(len(joint), self._bins[column], -1)
                marginals[:, starts[column] : starts[column + 1]], remaining = (
                    remaining.sum(axis=2),
                    remaining.sum(axis=1),
                )
            marginals[:, starts[last] : starts[last + 1]] = remaining
        return marginals

    def _size(self, group: Sequence[int]) -> int:
        return math.prod(self._bins[column] for column in group)


def packed_blocks(
    batches: Iterator[pa.RecordBatch], binning: Binning
) -> Iterator[pa.RecordBatch]:
    """Pack rows of numeric features, indicators, a label and a train/validation flag into `BLOCK_SCHEMA` blocks.

    All input is consumed before the first block is yielded, since a socket that is full in both directions can stall.
    """
    block_no = TaskContext.get().partitionId() << 32
    blocks = []
    for table in _rebatch_to_blocks(batches):
        numeric, indicators, labels, train_flags = (
            column.combine_chunks() for column in table.columns
        )
        numeric, indicators = (
            lists.flatten().to_numpy().reshape(len(table), -1).T
            for lists in (numeric, indicators)
        )
        codes = np.array(
            [*map(np.searchsorted, binning.borders, numeric), *indicators]
        ).astype(binning.code_type())
        train_flags = train_flags.to_numpy(zero_copy_only=False)
        for is_train in np.unique(train_flags).tolist():
            block_labels = labels.to_numpy()[train_flags == is_train]
            block_no = block_no + 1
            block = {
                "block_no": block_no,
                "trains": is_train,
                "rows": len(block_labels),
            }
            blocks.append(
                block
                | {"codes": codes[:, train_flags == is_train].tobytes()}
                | _pack_labels(block_labels)
            )
    for block in blocks:
        yield pa.RecordBatch.from_pylist([block])


def histograms(
    batches: Iterator[pa.RecordBatch],
    binning: Binning,
    trees: Sequence[np.ndarray],
    searches: Sequence[SplitSearch],
    depth: int,
    seed: int | None,
    steps: Sequence[BoostingStep] = (),
) -> Iterator[pa.RecordBatch]:
    """Aggregate blocks into `HISTOGRAM_SCHEMA` rows: row counts and residual sums after `steps`, per node and bin.

    Sums are stored only for non-empty bins. With a `seed`, each tree weights rows by a Poisson(1) bootstrap sample.
    Sums are emitted per `task` that packed the blocks, so rounding does not depend on how many tasks read them.
    As in `packed_blocks`, all input is consumed before anything is yielded.
    """
    _freeze_gc_once()
    level_args = (binning, trees, searches, depth, seed, steps)
    blocks = (
        (block_no.as_py(), *_unpacked(codes, labels, binning.code_type()))
        for batch in batches
        for block_no, codes, labels in zip(
            batch["block_no"], batch["codes"], batch["labels"]
        )
    )

    def aggregate(task_blocks: Iterator[tuple]) -> Iterable[np.ndarray]:
        if len(searches) > 1:
            return _build_histograms(list(task_blocks), *level_args)
        return [
            sum(
                hist
                for chunk in batched(task_blocks, BLOCKS_PER_GROUP)
                for hist in _build_histograms(chunk, *level_args)
            )
        ]

    for task, hists in [
        (task, aggregate(task_blocks))
        for task, task_blocks in groupby(blocks, lambda block: block[0] >> 32)
    ]:
        for search_no, hist in enumerate(hists):
            key = {"search": np.int32(search_no), "task": np.int32(task)}
            yield pa.RecordBatch.from_pylist(
                [key | _pack_histogram(hist.real, hist.imag)]
            )


def best_splits(
    batches: Iterable[pa.RecordBatch],
    starts: np.ndarray,
    searches: Sequence[SplitSearch],
    leaf_rows: int,
    last: bool,
) -> Iterator[pa.RecordBatch]:
    """Merge sorted `HISTOGRAM_SCHEMA` rows and yield each search's splits and merged histograms as `SPLIT_SCHEMA`.

    Only the next level needs the merged histograms, so the `last` level omits them. As in `packed_blocks`, all input
    is consumed before anything is yielded.
    """
    parts = (
        part
        for batch in batches
        for i in range(len(batch))
        for part in batch.slice(i, 1).to_pylist()
    )
    results = []
    for search_no, search_parts in groupby(parts, itemgetter("search")):
        search, parent_hist = searches[search_no], None
        hist = np.zeros((2, len(search.summed), starts[-1]))
        for part in search_parts:
            if part["task"] == PARENT_TASK_ID:
                parent_hist = _unpack_histogram(part, starts[-1])[:, search.lines]
            else:
                _accumulate_histogram(hist, part)
        if parent_hist is not None:
            indices = np.subtract(search.summed, search.first)
            smaller_hist = hist
            hist = np.empty((2, 2 * len(indices), starts[-1]))
            hist[:, indices], hist[:, indices ^ 1] = (
                smaller_hist,
                parent_hist - smaller_hist,
            )
            hist[1] *= hist[0] > 0
        packed_hist = {"counts": b"", "sums": b""} if last else _pack_histogram(*hist)
        splits = _find_best_splits(*hist, starts, leaf_rows)
        results.append(
            {"search": np.int32(search_no), "splits": splits.tobytes()} | packed_hist
        )
    for row in results:
        yield pa.RecordBatch.from_pylist([row])


def make_residual_udf(steps: Sequence[BoostingStep], code_type: np.dtype) -> Callable:
    """Build a UDF that subtracts the predictions of `steps` from each block's `labels` and recomputes `squares`.

    As in `packed_blocks`, all input is consumed before anything is yielded.
    """

    def compute_residuals(codes: pa.Array, labels: pa.Array) -> pa.Array:
        residuals = []
        for block_codes, block_labels in (
            _unpacked(*block, code_type) for block in zip(codes, labels)
        ):
            residuals += map(
                _pack_labels,
                _subtract_predictions(TreeRouter([block_codes]), [block_labels], steps),
            )
        return pa.array(
            residuals, pa.struct({"labels": pa.binary(), "squares": pa.float64()})
        )

    def residual_UDF(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        _freeze_gc_once()
        yield from [compute_residuals(*batch) for batch in batches]

    return residual_UDF


def _freeze_gc_once() -> None:
    """Exclude the objects a worker has already loaded from garbage collection.

    Workers run the GC after every task, and traversing library objects takes longer than a pass over the rows.
    Freezing happens once per worker, so garbage from later tasks is still collected.
    """
    if TaskContext.get() and gc.get_freeze_count() < _GC_FREEZE_THRESHOLD:
        gc.collect()
        gc.freeze()


def _subtract_predictions(
    router: TreeRouter,
    block_labels: Sequence[np.ndarray],
    steps: Sequence[BoostingStep],
) -> Sequence[np.ndarray]:
    """Subtract predictions one step at a time, so rounding does not depend on the number of steps per pass."""
    for tree, depth, weight in steps:
        end_nodes, block_paths = router.paths(tree, depth)
        predictions = (weight * (tree["sum"] / tree["count"]))[end_nodes]
        block_labels = [
            labels - _take_unchecked(predictions, paths)
            for labels, paths in zip(block_labels, block_paths)
        ]
    return block_labels


def _build_histograms(
    blocks: Iterable[tuple[int, np.ndarray, np.ndarray]],
    binning: Binning,
    trees: Sequence[np.ndarray],
    searches: Sequence[SplitSearch],
    depth: int,
    seed: int | None,
    steps: Sequence[BoostingStep],
) -> Iterator[np.ndarray]:
    """Yield each search's histograms as complex numbers, so one addition updates both the count and the label sum."""
    block_nos, block_codes, block_labels = zip(*blocks)
    num_rows = sum(map(len, block_labels))
    max_nodes = max(len(search.summed) for search in searches)
    joint = JointBins(
        binning,
        (
            min(num_rows // (_ROWS_PER_JOINT_BIN * max_nodes), _JOINT_BINS)
            if num_rows > BLOCK_ROWS
            else 0
        ),
    )
    router = TreeRouter(block_codes)
    joint_codes = [joint.codes(codes) for codes in block_codes]
    block_labels = _subtract_predictions(router, block_labels, steps)
    poisson_cdf = np.cumsum([1 / math.e / math.factorial(k) for k in range(12)])
    weight_lookup = np.repeat(
        np.arange(12, dtype=np.uint8),
        np.diff(np.rint(2**16 * poisson_cdf), prepend=0).astype(int),
    )
    in_bag_threshold = int(weight_lookup.searchsorted(1))
    for search in searches:
        tree = trees[search.tree_no]
        hist = np.zeros(len(search.summed) * joint.width, complex)
        hist_offsets, (end_nodes, block_paths) = np.full(len(tree), -1), router.paths(
            tree, depth
        )
        hist_offsets.put(search.summed, np.arange(0, len(hist), joint.width))
        hist_offsets = hist_offsets[end_nodes]
        for block_no, codes, labels, paths in zip(
            block_nos, joint_codes, block_labels, block_paths
        ):
            if seed is None:
                rows = np.flatnonzero(_take_unchecked(hist_offsets >= 0, paths))
                weights = 1
            else:
                rng = np.random.PCG64([seed % 2**64, search.tree_no, block_no])
                draws = rng.random_raw(len(labels) // 4 + 1).view(np.uint16)[
                    : len(labels)
                ]
                rows = np.flatnonzero(
                    _take_unchecked(hist_offsets >= 0, paths)
                    & (draws >= in_bag_threshold)
                )
                weights = _take_unchecked(weight_lookup, _take_unchecked(draws, rows))
            updates = np.empty(len(rows), complex)
            row_offsets = _take_unchecked(hist_offsets, _take_unchecked(paths, rows))
            updates.real, updates.imag = weights, weights * _take_unchecked(
                labels, rows
            )
            for group_no, group_codes in enumerate(codes):
                indices = (
                    group_codes
                    if len(rows) == len(labels)
                    else _take_unchecked(group_codes, rows)
                ).astype(np.intp)
                if len(search.summed) > 1:
                    indices += row_offsets
                np.add.at(
                    hist[joint.starts[min(group_no, len(joint.groups))] :],
                    indices,
                    updates,
                )
        yield joint.separated(hist)


def _find_best_splits(
    counts: np.ndarray, sums: np.ndarray, starts: np.ndarray, leaf_rows: int
) -> np.ndarray:
    """Return the split that most reduces squared error for each node, taking the first on ties.

    A gain of 0 means no split. All indicators are assigned the column index after the last numeric feature.
    Modifies `counts` and `sums` in place.
    """
    is_nonempty = counts > 0
    min_rows = max(leaf_rows, 1)
    is_nonempty[:, starts[-2]] = False
    # Categorical splits are one-vs-rest. Numeric splits take all bins up to a threshold, so they need prefix sums.
    for start, end in zip(starts[:-2], starts[1:]):
        for hist in (counts, sums):
            hist[:, start:end] = hist[:, start:end].cumsum(axis=1)
    node_counts = counts[:, starts[1] - 1]
    node_sums = sums[:, starts[1] - 1]
    candidates = np.flatnonzero(
        is_nonempty & (counts >= min_rows) & (counts <= node_counts[:, None] - min_rows)
    )
    node = candidates // counts.shape[1]
    split_counts = _take_unchecked(counts.ravel(), candidates)
    split_sums = _take_unchecked(sums.ravel(), candidates)
    mean = split_sums / split_counts
    other_counts = _take_unchecked(node_counts, node) - split_counts
    mean_diff = mean - (_take_unchecked(node_sums, node) - split_sums) / other_counts
    gains = np.zeros(counts.shape)
    gains.ravel()[candidates] = (
        (np.abs(mean_diff) > _ROUNDING_TOLERANCE * np.abs(mean))
        * mean_diff**2
        * (split_counts * other_counts)
    )

    node = np.arange(len(gains))
    best_bin = gains.argmax(axis=1)
    splits = np.zeros(len(gains), SPLIT_DTYPE)
    column = starts.searchsorted(best_bin, "right") - 1
    is_numeric = best_bin < starts[-2]
    splits["column"], splits["low"] = column, best_bin - starts[column] + is_numeric
    splits["high"] = np.where(is_numeric, _MAX_BIN_CODE, splits["low"])
    splits["gain"] = gains[node, best_bin] / np.maximum(node_counts, 1) ** 2
    for name, subtotal, total in (
        ("counts", counts[node, best_bin], node_counts),
        ("sums", sums[node, best_bin], node_sums),
    ):
        splits[name] = np.where(
            is_numeric, [subtotal, total - subtotal], [total - subtotal, subtotal]
        ).T
    return splits


def _compute_path_bits(
    rule_masks: np.ndarray, levels: Sequence[np.ndarray], rows: int
) -> np.ndarray:
    """Encode each row's path as one bit per level, set where the row goes right.

    Each entry of `levels` holds the index into `rule_masks` for every path that reaches that level.
    """
    path_masks = np.empty((2 ** len(levels), rule_masks.shape[1]), np.uint64)
    paths = np.zeros(rows, np.uint8)
    path_masks[0] = np.iinfo(np.uint64).max
    for slots in levels:
        left = path_masks[: len(slots)]
        right = path_masks[len(slots) : 2 * len(slots)]
        rule_masks.take(slots, axis=0, out=right, mode="wrap")
        right &= left
        left ^= right
        paths += np.unpackbits(
            np.bitwise_or.reduce(right).view(np.uint8), count=rows
        ) * len(slots)
    return paths


def _descend_tree(
    tree: np.ndarray, codes: np.ndarray, nodes: np.ndarray, steps: int
) -> np.ndarray:
    for _ in range(steps):
        row_codes = _take_unchecked(
            codes.ravel(),
            _take_unchecked(tree["column"] * len(nodes), nodes) + np.arange(len(nodes)),
        )
        nodes = _take_unchecked(tree["left"], nodes) + (
            (row_codes >= _take_unchecked(tree["low"], nodes))
            & (row_codes <= _take_unchecked(tree["high"], nodes))
        )
    return nodes


def _take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Index along the last axis, skipping the slow bounds check."""
    return values.take(indices, axis=-1, mode="wrap")


def _pack_histogram(counts: np.ndarray, sums: np.ndarray) -> dict:
    """Serialize a histogram as a bitmap of non-empty bins plus their counts and sums, since most bins are empty."""
    is_nonempty = counts > 0
    nonempty_bins = np.flatnonzero(is_nonempty)
    nonzero_counts = counts.reshape(-1)[nonempty_bins].astype(np.uint32)
    packed = (
        counts.size.to_bytes(8)
        + nonzero_counts.tobytes()
        + np.packbits(is_nonempty).tobytes()
    )
    return {"counts": packed, "sums": sums.reshape(-1)[nonempty_bins].tobytes()}


def _accumulate_histogram(hist: np.ndarray, part: dict) -> None:
    """Add a packed partial histogram to `hist` in place, skipping its empty bins."""
    sums = np.frombuffer(part["sums"])
    counts = np.frombuffer(part["counts"], np.uint32, len(sums), offset=8)
    bitmap = np.frombuffer(part["counts"], np.uint8, offset=8 + counts.nbytes)
    nonempty_bins = np.flatnonzero(np.unpackbits(bitmap).view(bool))
    for totals, updates in zip(hist.reshape(2, -1), (counts.astype(float), sums)):
        np.add.at(totals, nonempty_bins, updates)


def _unpack_histogram(part: dict, width: int) -> np.ndarray:
    hist = np.zeros((2, int.from_bytes(part["counts"][:8]) // width, width))
    _accumulate_histogram(hist, part)
    return hist


def _pack_labels(labels: np.ndarray) -> dict:
    return {"labels": labels.tobytes(), "squares": float(np.square(labels).sum())}


def _unpacked(
    codes: pa.Scalar, labels: pa.Scalar, code_type: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    label_values = np.frombuffer(labels.as_buffer())
    return (
        np.frombuffer(codes.as_buffer(), code_type).reshape(-1, len(label_values)),
        label_values,
    )


def _rebatch_to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Yield tables of `BLOCK_ROWS` rows, then the remainder, so bootstrap samples do not depend on the batch size."""
    buffered = []
    for batch in batches:
        table = pa.Table.from_batches([*buffered, batch])
        while len(table) >= BLOCK_ROWS:
            yield table.slice(0, BLOCK_ROWS)
            table = table.slice(BLOCK_ROWS)
        buffered = table.to_batches() if len(table) else []
    if buffered:
        yield pa.Table.from_batches(buffered)
