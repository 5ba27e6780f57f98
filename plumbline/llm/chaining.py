"""Collinear chaining of seed matches between document pairs, run on one block of matches within a task."""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from plumbline.llm.seed_join import Matches

# Penalty per word skipped in either text. Each matched word adds 1 to the chain's score.
GAP_COST = 0.125


class Run(NamedTuple):
    """A contiguous sequence of words that matches exactly between a text and its source."""

    start: int
    source_start: int
    length: int


class Chain(NamedTuple):
    """Collinear runs between a document and its source, with the half-open word ranges they span."""

    doc_id: int
    start: int
    end: int
    source_id: int
    source_start: int
    source_end: int
    runs: list[Run]


class MaxFenwickTree:
    """A Fenwick tree for prefix-maximum queries over (score, index) pairs. Positions are 1-based."""

    _NONE = (-math.inf, -1)

    def __init__(self, size: int) -> None:
        self._nodes = [self._NONE] * (size + 1)

    def enter(self, position: int, value: tuple[float, int]) -> None:
        while position < len(self._nodes):
            self._nodes[position] = max(self._nodes[position], value)
            position += position & -position

    def up_to(self, position: int) -> tuple[float, int]:
        best = self._NONE
        while position:
            best = max(best, self._nodes[position])
            position -= position & -position
        return best


def find_long_chains(matches: Matches, min_words: int) -> Iterator[Chain]:
    """Yield the chains with at least `min_words` matched words for each document pair."""
    runs = merge_seeds(matches)
    pair_starts = np.flatnonzero(_group_start_mask([runs.doc_id, runs.source_id]))
    pair_ends = np.append(pair_starts[1:], len(runs.start))
    run_matrix = np.column_stack([runs.start, runs.source_start, runs.length])
    for pair in np.flatnonzero(
        np.add.reduceat(runs.length, pair_starts) >= min_words
    ).tolist():
        doc_id = int(runs.doc_id[pair_starts[pair]])
        source_id = int(runs.source_id[pair_starts[pair]])
        for chain in chains(
            drop_covered_runs(
                sorted(
                    map(
                        Run._make,
                        run_matrix[pair_starts[pair] : pair_ends[pair]].tolist(),
                    )
                )
            )
        ):
            if sum(run.length for run in chain) >= min_words:
                (start, source_start, _), (last_start, last_source_start, length) = (
                    chain[0],
                    chain[-1],
                )
                yield Chain(
                    doc_id,
                    start,
                    last_start + length,
                    source_id,
                    source_start,
                    last_source_start + length,
                    chain,
                )


def find_dense_regions(
    matches: Matches, long_chains: list[Chain], k: int, max_gap: int, min_length: int
) -> np.ndarray:
    """Return (doc_id, start, end) rows for regions where matches from any source are as dense as in a passage.

    A region spans at least `min_length` words. It consists of chains or consecutive `k`-word seeds at most `max_gap`
    words apart, or of words that are almost all covered by seeds.
    """

    def merge_and_filter(
        doc_ids: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        max_gap: int,
        min_length: int,
    ) -> np.ndarray:
        first_indices, ends = merge_ranges([doc_ids], starts, ends, max_gap)
        return np.column_stack([doc_ids[first_indices], starts[first_indices], ends])[
            ends - starts[first_indices] >= min_length
        ]

    seed_ranges = matches.doc_id, matches.start, matches.start + k
    chain_ranges = np.array([chain[:3] for chain in long_chains], np.int64).reshape(
        -1, 3
    )
    candidate_ranges = np.vstack(
        [
            chain_ranges,
            merge_and_filter(*seed_ranges, 1 - k, 2 * k),
            merge_and_filter(*seed_ranges, 1, min_length),
        ]
    )
    return merge_and_filter(*candidate_ranges.T, max_gap, min_length)


def merge_seeds(matches: Matches) -> Matches:
    """Merge overlapping or adjacent matches on the same diagonal into runs, sorted by document pair."""
    group_keys = [
        matches.doc_id,
        matches.source_id,
        matches.source_start - matches.start,
    ]
    first_indices, ends = merge_ranges(
        group_keys, matches.start, matches.start + matches.length
    )
    return Matches(
        *(field[first_indices] for field in matches[:-1]),
        ends - matches.start[first_indices],
    )


def merge_ranges(
    group_keys: Sequence[np.ndarray],
    starts: np.ndarray,
    ends: np.ndarray,
    max_gap: int = 0,
) -> tuple[np.ndarray, np.ndarray]:
    """Merge ranges at most `max_gap` apart within each group. Return each merged range's first input index and end."""
    order = np.lexsort([starts, *group_keys[::-1]])
    group_offsets = (
        np.cumsum(_group_start_mask([key[order] for key in group_keys])) << 32
    )
    running_max_end = np.maximum.accumulate(np.append(0, group_offsets + ends[order]))
    first_indices = np.flatnonzero(
        group_offsets + starts[order] > running_max_end[:-1] + max_gap
    )
    return order[first_indices], np.maximum.reduceat(ends[order], first_indices)


def drop_covered_runs(runs: list[Run]) -> list[Run]:
    """Drop sorted runs covered by runs at least as long. Periodic text would otherwise produce one run per word."""
    retained = []
    for run in runs:
        if (
            retained
            and run.start + run.length <= retained[-1].start + retained[-1].length
        ):
            continue
        is_last_covered = (
            len(retained) > 1 and run.start <= retained[-2].start + retained[-2].length
        )
        if is_last_covered and retained[-1].length <= min(
            retained[-2].length, run.length
        ):
            retained.pop()
        retained.append(run)
    return retained


def chains(runs: list[Run]) -> Iterator[list[Run]]:
    """Split sorted runs into collinear chains in O(n log n), yielding the highest-scoring chain first.

    The gap cost separates into one term for the preceding run and one for the following run. The best predecessor is
    therefore a prefix maximum by source end position over the runs that have already ended in the text.
    """
    source_ends = sorted({run.source_start + run.length for run in runs})
    pending_ends = sorted(
        ((run.start + run.length, index) for index, run in enumerate(runs)),
        reverse=True,
    )
    tree = MaxFenwickTree(len(source_ends))
    scores = []
    predecessors = []
    for run in runs:
        while pending_ends[-1][0] <= run.start:
            end, index = pending_ends.pop()
            source_end = runs[index].source_start + runs[index].length
            tree.enter(
                bisect_right(source_ends, source_end),
                (scores[index] + GAP_COST * (end + source_end), index),
            )
        best_score, index = tree.up_to(bisect_right(source_ends, run.source_start))
        gain = best_score - GAP_COST * (run.start + run.source_start)
        scores.append(run.length + max(gain, 0))
        predecessors.append(index if gain > 0 else None)

    unassigned = set(range(len(runs)))
    for index in sorted(unassigned, key=scores.__getitem__, reverse=True):
        chain = []
        while index in unassigned:
            unassigned.remove(index)
            chain.append(runs[index])
            index = predecessors[index]
        if chain:
            yield chain[::-1]


def _group_start_mask(sorted_keys: Sequence[np.ndarray]) -> np.ndarray:
    is_group_start = np.ones(len(sorted_keys[0]), bool)
    is_group_start[1:] = np.logical_or.reduce(
        [key[1:] != key[:-1] for key in sorted_keys]
    )
    return is_group_start
