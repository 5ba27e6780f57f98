"""Test the optimized per-node, per-bin histogram aggregation against naive reference implementations."""

import gc
import weakref
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from plumbline.functions import histograms
from plumbline.functions.histograms import BLOCK_ROWS, NODE_DTYPE, Binning, SplitSearch

BIN_COUNTS = [32, 2, 5, 1, 12, 3]
BINNING = Binning([np.arange(num_bins - 1) for num_bins in BIN_COUNTS], [9])


def random_codes(rng, num_rows: int) -> np.ndarray:
    return np.array(
        [rng.integers(0, num_bins, num_rows) for num_bins in [*BIN_COUNTS, 10]],
        np.uint8,
    )


def random_tree(rng, depth: int) -> np.ndarray:
    """Build a random tree with numeric and indicator splits. Some branches may end before the maximum depth."""
    nodes, depths = [], [0]
    for node_id, level in enumerate(depths):
        if level == depth or (level > 1 and rng.random() < 0.1):
            nodes.append((0, 1, 0, 0, node_id, 0, 0))
            continue
        column = rng.integers(0, len(BIN_COUNTS) + 1)
        low = rng.integers(1, 9)
        nodes.append(
            (
                column,
                low,
                low if column == len(BIN_COUNTS) else 2**31 - 1,
                1,
                len(depths),
                0,
                0,
            )
        )
        depths += [level + 1] * 2
    return np.array(nodes, NODE_DTYPE)


def traverse_tree(tree: np.ndarray, codes: np.ndarray, depth: int) -> np.ndarray:
    nodes = np.zeros(codes.shape[1], int)
    for _ in range(depth):
        split_codes = codes[tree["column"][nodes], np.arange(len(nodes))]
        nodes = tree["left"][nodes] + (
            (tree["low"][nodes] <= split_codes) & (split_codes <= tree["high"][nodes])
        )
    return nodes


@pytest.mark.parametrize("depth", [0, 3, 8, 10])
def test_router_matches_naive_traversal_after_rule_cache_eviction(monkeypatch, depth):
    monkeypatch.setattr(histograms, "_KEPT_RULES", 2**depth)
    rng = np.random.default_rng(depth)
    blocks = [random_codes(rng, num_rows) for num_rows in (1, 64, 1001)]
    router = histograms.TreeRouter(blocks)
    for tree in (random_tree(rng, depth) for _ in range(5)):
        node_by_path, paths = router.paths(tree, depth)
        assert [node_by_path[block_paths].tolist() for block_paths in paths] == [
            traverse_tree(tree, codes, depth).tolist() for codes in blocks
        ]


def test_joint_binning_preserves_per_feature_histograms():
    assert histograms.JointBins(BINNING, 200).groups == [[0, 2, 3], [4, 5, 1]]
    rng = np.random.default_rng(1)
    codes = random_codes(rng, 2 * BLOCK_ROWS)
    labels = rng.random(2 * BLOCK_ROWS)
    tree = random_tree(rng, 2)
    chunks = enumerate(zip(np.hsplit(codes, 2), np.hsplit(labels, 2)))
    blocks = [
        {
            "block_no": block_no,
            "codes": block_codes.tobytes(),
            "labels": block_labels.tobytes(),
        }
        for block_no, (block_codes, block_labels) in chunks
    ]
    level_kwargs = {
        "binning": BINNING,
        "trees": [tree],
        "searches": [SplitSearch(0, 3, [3, 5])],
        "depth": 2,
        "seed": None,
    }
    (result_batch,) = histograms.histograms(
        [pa.RecordBatch.from_pylist(blocks)], **level_kwargs
    )
    histogram = histograms._unpack_histogram(
        result_batch.to_pylist()[0], BINNING.starts()[-1]
    )
    for i, node in enumerate([3, 5]):
        node_mask = traverse_tree(tree, codes, 2) == node
        for actual, weights in zip(histogram[:, i], (node_mask, node_mask * labels)):
            expected = [
                np.bincount(feature_codes, weights, num_bins)
                for feature_codes, num_bins in zip(codes, [*BIN_COUNTS, 10])
            ]
            assert actual == pytest.approx(np.concatenate(expected), rel=1e-12)


def test_packed_blocks_consumes_all_input_before_yielding(monkeypatch):
    monkeypatch.setattr(
        histograms.TaskContext, "get", lambda: SimpleNamespace(partitionId=lambda: 0)
    )
    row = {
        "numbers": [1.0] * len(BIN_COUNTS),
        "indicators": [1],
        "label": 2.0,
        "trains": True,
    }
    input_batches = iter([pa.RecordBatch.from_pylist([row] * BLOCK_ROWS)] * 3)
    blocks = histograms.packed_blocks(input_batches, BINNING)
    first_block = next(blocks)
    assert next(input_batches, None) is None
    assert [block["rows"][0].as_py() for block in (first_block, *blocks)] == [
        BLOCK_ROWS
    ] * 3


def test_worker_gc_freezes_library_objects_but_still_collects_task_garbage(
    monkeypatch, request
):
    request.addfinalizer(gc.unfreeze)
    level_kwargs = {
        "binning": BINNING,
        "trees": [],
        "searches": [],
        "depth": 0,
        "seed": None,
    }
    list(histograms.histograms([], **level_kwargs))
    baseline_object_count = len(gc.get_objects())
    monkeypatch.setattr(histograms.TaskContext, "get", SimpleNamespace)
    list(histograms.histograms([], **level_kwargs))
    assert len(gc.get_objects()) < baseline_object_count / 100

    cycle = histograms.TreeRouter([])
    cycle.own, cycle_ref = cycle, weakref.ref(cycle)
    list(histograms.histograms([], **level_kwargs))
    del cycle
    gc.collect()
    assert cycle_ref() is None


def test_single_tree_aggregates_all_blocks_with_bounded_memory(monkeypatch):
    rng = np.random.default_rng(2)
    original_unpacked = histograms._unpacked
    block_refs = []
    live_block_counts = []
    codes = random_codes(rng, 200_000)
    labels = rng.random(200_000)

    def spy_unpacked(*args):
        arrays = original_unpacked(*args)
        block_refs.append(weakref.ref(arrays[0]))
        live_block_counts.append(sum(ref() is not None for ref in block_refs))
        return arrays

    monkeypatch.setattr(histograms, "_unpacked", spy_unpacked)
    chunks = enumerate(zip(np.hsplit(codes, 100), np.hsplit(labels, 100)))
    blocks = [
        {
            "block_no": block_no,
            "codes": block_codes.tobytes(),
            "labels": block_labels.tobytes(),
        }
        for block_no, (block_codes, block_labels) in chunks
    ]
    level_kwargs = {
        "binning": BINNING,
        "trees": [random_tree(rng, 0)],
        "searches": [SplitSearch(0)],
        "depth": 0,
        "seed": None,
    }
    (result_batch,) = histograms.histograms(
        [pa.RecordBatch.from_pylist(blocks)], **level_kwargs
    )
    assert len(live_block_counts) == 100 and max(live_block_counts) < 20
    histogram = histograms._unpack_histogram(
        result_batch.to_pylist()[0], BINNING.starts()[-1]
    )
    for actual, weights in zip(histogram[:, 0], (None, labels)):
        expected = [
            np.bincount(feature_codes, weights, num_bins)
            for feature_codes, num_bins in zip(codes, [*BIN_COUNTS, 10])
        ]
        assert actual == pytest.approx(np.concatenate(expected), rel=1e-12)
