"""Join every seed (a short word n-gram) in a corpus to its first occurrence.

Each block of texts sends its distinct seeds to the tasks that own their hash ranges, and receives the first occurrence
of each seed that appears in an earlier document. A hot seed therefore costs only one entry per block, and each
occurrence has at most one match.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from plumbline.llm import words
from plumbline.llm.packed_shuffle import (
    PACKED_CELL_SCHEMA,
    PackedShuffle,
    pack_direct_cell,
    unpack_cells,
    append_direct_cells,
)

# Target number of seeds per block and per hash range. Each seed uses about 300 bytes of task memory.
BLOCK_SEEDS = 350_000
CODE_BYTES = 4


class Matches(NamedTuple):
    """Seeds of `length` words, each paired with its first occurrence in a document with a smaller id."""

    doc_id: np.ndarray
    start: np.ndarray
    source_id: np.ndarray
    source_start: np.ndarray
    length: np.ndarray


class SeedConfig(NamedTuple):
    """Selects which word n-grams are used as seeds.

    `lengths` lists the n-gram lengths in ascending order. If `thinned` is set, a longer seed is kept only if it starts
    with its minimizer: the shortest-length n-gram within it that has the smallest hash.
    """

    lengths: Sequence[int]
    thinned: bool = False

    def of(
        self, codes: np.ndarray, words_remaining: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the start positions and hashes of the seeds of each length.

        `words_remaining` holds the number of words from each position to the end of its text.
        """
        short_hashes = np.zeros(len(codes), np.uint64)
        for length_idx, length in enumerate(self.lengths):
            starts = np.flatnonzero(words_remaining >= length)
            for shift in range(1, length - self.lengths[0] + 1) if self.thinned else ():
                starts = starts[short_hashes[starts] <= short_hashes[shift:][starts]]
            hashes = words.hash_windows(codes, starts, length)
            if not length_idx:
                short_hashes[starts] = hashes
            yield starts, hashes


def join_first_occurrences(
    pieces: DataFrame,
    size: int,
    seed_config: SeedConfig,
    match_handler: Callable[[Matches], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply `match_handler` to each block's matches and return the resulting rows.

    Each row of `pieces` holds the `text` or word `codes` of a `doc_id`, starting at `offset`. `size` is the estimated
    total number of seeds. The join key is a seed's hash range plus 32 more hash bits, so collisions give about one
    seed in 10,000 a false match.
    """
    num_ranges = max(math.ceil(size / BLOCK_SEEDS), 1)
    has_codes = "codes" in pieces.columns
    block_bytes = (
        CODE_BYTES
        * BLOCK_SEEDS
        // (1 if seed_config.thinned else len(seed_config.lengths))
    )
    # Block ids are based on an estimate of the blocks per partition. Blocks that share an id are processed together.
    blocks_per_partition = math.ceil(
        2 * num_ranges / max(pieces.rdd.getNumPartitions(), 1)
    )
    request_shuffle = PackedShuffle(num_ranges, 4, lambda seeds: seeds[0] >> 32)
    response_shuffle = PackedShuffle(2 * num_ranges, 6, lambda seeds: seeds[3])

    def emit_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block_ids = count(TaskContext.get().partitionId() * blocks_per_partition)
        for batch in batches:
            codes = (
                batch["codes"]
                if has_codes
                else words.word_codes(batch["text"], words.ALPHANUMERIC)
            )
            for chunk in words.chunk_texts(codes, block_bytes):
                rows = batch.slice(0, len(chunk))
                batch = batch.slice(len(chunk))
                block_id = next(block_ids) % response_shuffle.receivers
                first_seeds, duplicates = _split_first_occurrences(
                    _extract_seeds(rows, chunk, seed_config, num_ranges, block_id)
                )
                yield from pa.concat_tables(
                    [
                        request_shuffle.send(first_seeds, block_id),
                        pack_direct_cell(duplicates, block_id),
                    ]
                ).to_batches()

    def match_seeds(group: pa.Table) -> pa.Table:
        _, duplicates = _split_first_occurrences(request_shuffle.entries(group))
        return append_direct_cells(
            response_shuffle.send(duplicates, group["node"][0].as_py()), group
        )

    def process_matches(group: pa.Table) -> pa.Table:
        return match_handler(
            _build_matches(
                unpack_cells(group.sort_by("direct"), 6), np.array(seed_config.lengths)
            )
        )

    responses_df = request_shuffle.delivered(
        pieces.mapInArrow(emit_seeds, PACKED_CELL_SCHEMA)
    ).applyInArrow(match_seeds, PACKED_CELL_SCHEMA)
    return response_shuffle.delivered(responses_df).applyInArrow(
        process_matches, schema
    )


def _extract_seeds(
    rows: pa.RecordBatch,
    part: list[bytes],
    seed_config: SeedConfig,
    num_ranges: int,
    block_id: int,
) -> np.ndarray:
    """Return one column per seed: key, document id, location (encoding start and length index) and block id."""
    word_counts = np.array([len(codes) // CODE_BYTES for codes in part])
    (row_indices, positions), seeds = words.expand_counts(word_counts), []
    codes = np.frombuffer(b"".join(part), np.uint32).astype(np.uint64)
    doc_ids, offsets = (
        rows[name].to_numpy()[row_indices] for name in ("doc_id", "offset")
    )
    locations = (offsets + positions) * len(seed_config.lengths)
    for length_idx, (starts, hashes) in enumerate(
        seed_config.of(codes, word_counts[row_indices] - positions)
    ):
        seeds.append(
            [
                words.to_range_keys(hashes, num_ranges),
                doc_ids[starts],
                locations[starts] + length_idx,
                0 * starts + block_id,
            ]
        )
    return np.hstack(seeds)


def _split_first_occurrences(seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split seeds into the first occurrence of each key and its duplicates, both sorted by key.

    Each duplicate gains two fields: the document id and location of its first occurrence.
    """
    order = np.argsort(seeds[0])
    is_duplicate = np.diff(seeds[0][order], prepend=-1) == 0
    tied_idx = np.flatnonzero(is_duplicate | np.roll(is_duplicate, -1))
    order[tied_idx] = order[tied_idx][
        np.lexsort(seeds[2::-1].take(order[tied_idx], axis=1))
    ]
    first_seeds = seeds.take(order[~is_duplicate], axis=1)
    duplicate_idx = np.flatnonzero(is_duplicate)
    sources = first_seeds[1:3].take(
        duplicate_idx - np.arange(len(duplicate_idx)) - 1, axis=1
    )
    return first_seeds, np.vstack([seeds.take(order[duplicate_idx], axis=1), sources])


def _build_matches(duplicates: np.ndarray, lengths: np.ndarray) -> Matches:
    """Build matches from a block's duplicate seeds.

    Seeds whose first occurrence is in another block must come first, because the first seed with a given key
    determines the source for all seeds with that key.
    """
    _, first_idx, inverse_idx = np.unique(
        duplicates[0], return_index=True, return_inverse=True
    )
    duplicates[4:] = duplicates[4:].take(first_idx[inverse_idx], axis=1)
    doc_ids, locations, _, source_ids, source_locations = duplicates[1:].compress(
        duplicates[4] < duplicates[1], axis=1
    )
    num_lengths = len(lengths)
    return Matches(
        doc_ids,
        locations // num_lengths,
        source_ids,
        source_locations // num_lengths,
        lengths[locations % num_lengths],
    )
