"""Word shingle sets and their prefix-filter signatures (each set's rarest shingles) for similarity joins."""

from __future__ import annotations

import hashlib
import math
from collections import defaultdict
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, octet_length, pmod
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from plumbline.llm import words
from plumbline.llm.packed_shuffle import PACKED_CELL_SCHEMA, PackedShuffle

# Two non-identical sets that meet the similarity threshold share at least this many signature shingles.
MIN_SHARED_COUNT = 2
BLOCK_BYTES = 2**22

_SIGNATURE_SCHEMA = (
    "doc_id long, size long, digest binary, unshared long, signature array<long>"
)
# Document frequencies are quantized to one byte, with this many bins per doubling. Bin 0 means a single document.
_NUM_FREQUENCY_BINS = 6


def compute_shingle_sets(texts: pa.Array | pa.ChunkedArray, n: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct word n-grams. A text under `n` words is one shingle."""
    chunks = (
        words.split(chunk, words.NON_WHITESPACE) for chunk in words.chunk_texts(texts)
    )
    return [
        _deduplicate_hashes(hashes)
        for chunk in chunks
        for hashes in words.ngram_hashes(chunk, n, short_texts=True)
    ]


def shingle_set_column(n: int) -> Column:
    """Return the shingle set of the `text` column, serialized as bytes."""

    @arrow_udf("binary")
    def encode_shingles(texts: pa.Array) -> pa.Array:
        return pa.array(
            [shingles.tobytes() for shingles in compute_shingle_sets(texts, n)],
            pa.binary(),
        )

    return encode_shingles("text")


def overlaps(pairs: pa.Table, sets: pa.Table) -> pa.Table:
    """Compute the `intersection` and `union` sizes of the `shingles` for each (`one`, `other`) pair in a tile."""
    sets_by_id, results = defaultdict(list), []
    for doc_id, shingles in set(
        zip(sets["doc_id"].to_pylist(), sets["shingles"].to_pylist())
    ):
        sets_by_id[doc_id].append(np.frombuffer(shingles, np.uint64))
    for left_id, right_id in zip(pairs["one"].to_pylist(), pairs["other"].to_pylist()):
        for combined in map(
            np.concatenate, product(sets_by_id[left_id], sets_by_id[right_id])
        ):
            combined.sort()
            intersection_size = np.count_nonzero(combined[1:] == combined[:-1])
            results.append(
                (
                    left_id,
                    right_id,
                    intersection_size,
                    len(combined) - intersection_size,
                )
            )
    return pa.table(
        list(np.array(results, np.int64).reshape(-1, 4).T),
        ["one", "other", "intersection", "union"],
    )


def compute_signatures(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """Compute the `size`, `digest` and prefix-filter `signature` of each row's shingle set.

    Shingles are ordered globally, rarest first. If a set shares `percent` of its shingles with another, only a limited
    number of them can be missing from the other set. The signature is the prefix of that length plus
    `MIN_SHARED_COUNT`. The `unshared` shingles, which occur in no other document, sort first and are omitted.

    Document frequencies are counted over the whole corpus at about four bytes per shingle. Each block of documents
    sends its distinct shingles and their counts to the task that owns their hash range. That task sums the counts and
    responds only for shared shingles. A hot shingle therefore costs only one entry per block.
    """
    corpus_bytes = (
        docs.agg(F.sum(coalesce(octet_length("text"), lit(0)) + 64)).first()[0] or 0
    )
    num_blocks = max(math.ceil(corpus_bytes / BLOCK_BYTES), 16)
    request_shuffle = PackedShuffle(num_blocks, 3, lambda entries: entries[0] >> 32)
    response_shuffle = PackedShuffle(num_blocks, 3, lambda entries: entries[1])
    block_col = pmod(F.hash("doc_id", "text"), lit(num_blocks)).alias("block")
    blocks = response_shuffle.grouped(
        docs.select(block_col, col("doc_id").cast("long"), "text"), "block"
    )

    def emit_counts(documents: pa.Table) -> pa.Table:
        shingles = np.concatenate(compute_shingle_sets(documents["text"], n))
        block_id = documents["block"][0].as_py()
        keys, doc_counts = np.unique(
            words.to_range_keys(shingles, num_blocks), return_counts=True
        )
        return request_shuffle.send(
            np.stack([keys, np.full_like(keys, block_id), doc_counts]), block_id
        )

    def aggregate_counts(group: pa.Table) -> pa.Table:
        return response_shuffle.send(
            _with_frequency_bins(request_shuffle.entries(group)),
            group["node"][0].as_py(),
        )

    schema = to_arrow_schema(StructType.fromDDL(_SIGNATURE_SCHEMA))

    def build_signatures(documents: pa.Table, responses: pa.Table) -> pa.Table:
        sets, (keys, _, key_bins) = compute_shingle_sets(
            documents["text"], n
        ), response_shuffle.entries(responses)
        key_indices = pc.index_in(
            words.to_range_keys(np.concatenate(sets), num_blocks), pa.array(keys)
        ).fill_null(-1)
        bins = np.append(key_bins, 0).astype(np.uint8)[key_indices.to_numpy()]
        rows = zip(
            documents["doc_id"].to_pylist(),
            sets,
            np.split(bins, np.cumsum([len(s) for s in sets])),
        )
        return pa.Table.from_pylist(
            [_build_signature(*row, percent) for row in rows], schema
        )

    responses_df = request_shuffle.delivered(
        blocks.applyInArrow(emit_counts, PACKED_CELL_SCHEMA)
    ).applyInArrow(aggregate_counts, PACKED_CELL_SCHEMA)
    return blocks.cogroup(response_shuffle.delivered(responses_df)).applyInArrow(
        build_signatures, _SIGNATURE_SCHEMA
    )


def _with_frequency_bins(entries: np.ndarray) -> np.ndarray:
    """Return the entries for shared shingles, replacing each per-block count with the global frequency bin.

    Shingles with colliding keys are counted together. This can change the ordering but never drops a similar pair.
    """
    entries = entries.take(np.argsort(entries[0]), axis=1)
    key_idx = np.cumsum(np.diff(entries[0], prepend=entries[0, :1]) > 0)
    entries[2] = np.minimum(
        np.ceil(_NUM_FREQUENCY_BINS * np.log2(np.bincount(key_idx, entries[2]))), 255
    )[key_idx]
    return entries.compress(entries[2] > 0, axis=1)


def _build_signature(
    doc_id: int | None, shingles: np.ndarray, steps: np.ndarray, percent: int
) -> dict:
    size = len(shingles)
    shared_idx = np.flatnonzero(steps)
    num_unshared = size - len(shared_idx)
    prefix_length = size * (100 - percent) // 100 + MIN_SHARED_COUNT - num_unshared
    row = {
        "doc_id": doc_id,
        "size": size,
        "digest": hashlib.blake2b(shingles, digest_size=16).digest(),
    }
    if min(prefix_length, len(shared_idx)) < MIN_SHARED_COUNT:
        return row
    rarest_idx = shared_idx[
        np.argsort(steps[shared_idx], kind="stable")[:prefix_length]
    ]
    return row | {
        "unshared": num_unshared,
        "signature": shingles[rarest_idx].view(np.int64),
    }


def _deduplicate_hashes(hashes: np.ndarray) -> np.ndarray:
    hashes = np.sort(hashes)
    is_duplicate = hashes[1:] == hashes[:-1]
    return (
        np.delete(hashes, np.flatnonzero(is_duplicate))
        if is_duplicate.any()
        else hashes
    )
