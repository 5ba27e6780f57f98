"""Tokenization and word hashing for a batch of texts, using flat arrays inside a Spark task."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Lookup tables that mark which bytes of lower-cased UTF-8 text are part of a word.
NON_WHITESPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))

# Intermediate arrays take about 30 times the size of the text, so batches are processed in chunks of about this size.
PART_BYTES = 2**20

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


class TokenizedTexts(NamedTuple):
    """A tokenized batch of texts. Text `i` starts at byte `offsets[i]` and contains words `bounds[i]:bounds[i + 1]`."""

    data: bytes
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def spellings(self) -> pa.Array:
        """Return the bytes of each word."""
        boundaries = np.append(
            np.column_stack([self.starts, self.ends]), len(self.data)
        )
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(self.data)]
        words_and_separators = pa.Array.from_buffers(
            pa.large_binary(), len(boundaries) - 1, buffers
        )
        return words_and_separators.take(np.arange(0, len(words_and_separators), 2))

    def heads(self) -> np.ndarray:
        """Return the first eight bytes of each word as a little-endian integer."""
        return self._eight_bytes(self.starts, self.ends)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        lengths = self.ends - self.starts
        hashes = mix64(self.heads() + lengths.view(np.uint64) * _HASH_MULTIPLIER)
        long_word_ids = np.flatnonzero(lengths > 8)
        word_ids, block_ids = expand_counts((lengths[long_word_ids] - 1) // 8)
        word_ids = long_word_ids[word_ids]
        byte_offsets = 8 * (block_ids + 1)
        tail_blocks = self._eight_bytes(
            self.starts[word_ids] + byte_offsets, self.ends[word_ids]
        )
        np.add.at(
            hashes,
            word_ids,
            mix64(tail_blocks - byte_offsets.view(np.uint64) * _HASH_MULTIPLIER),
        )
        return hashes

    def _eight_bytes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        sliding_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return sliding_view[starts] & _LOW_BYTE_MASKS[np.minimum(ends - starts, 8)]


def chunk_texts(
    texts: pa.Array | pa.ChunkedArray, chunk_bytes: int = PART_BYTES
) -> Iterator[list[bytes]]:
    """Yield whole texts as UTF-8 bytes, in order, in chunks of about `chunk_bytes`. Nulls are treated as empty."""
    chunk, size = [], 0
    for text in texts.cast(pa.large_binary()):
        chunk.append(text.as_py() or b"")
        size += len(chunk[-1]) + 1
        if size >= chunk_bytes:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def split(texts: list[bytes], alphabet: bytes) -> TokenizedTexts:
    """Lower-case ASCII letters and tokenize the texts into maximal runs of `alphabet` bytes."""
    data = b" ".join([b"", *texts, b" " * 8]).lower()
    offsets = np.cumsum([1, *(len(text) + 1 for text in texts)])
    is_word_byte = np.frombuffer(data.translate(alphabet), np.bool_)
    boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
    starts = boundaries[0::2] + 1
    ends = boundaries[1::2] + 1
    return TokenizedTexts(data, offsets, starts, ends, np.searchsorted(starts, offsets))


def ngram_hashes(
    tokens: TokenizedTexts, n: int, short_texts: bool = False
) -> list[np.ndarray]:
    """Return each text's 64-bit word n-gram hashes. With `short_texts`, a text of 1 to n - 1 words yields one hash."""
    text_starts = tokens.bounds[:-1] + (n - 1) * np.arange(len(tokens.counts))
    padded = np.insert(tokens.hashes(), np.repeat(tokens.bounds[1:], n - 1), 0)
    hashes = padded[: len(padded) - n + 1].copy()
    for shift in range(1, n):
        hashes *= _HASH_MULTIPLIER
        hashes += padded[shift : shift + len(hashes)]
    ngram_counts = np.maximum(
        tokens.counts - n + 1, np.minimum(tokens.counts, short_texts)
    )
    hashes = mix64(hashes)
    return [
        hashes[start : start + count]
        for start, count in zip(text_starts.tolist(), ngram_counts.tolist())
    ]


def word_codes(texts: pa.Array, alphabet: bytes) -> pa.Array:
    """Return each text's word hashes truncated to 32 bits, which is enough for pairwise word comparison."""
    tokenized_chunks = (split(chunk, alphabet) for chunk in chunk_texts(texts))
    return pa.concat_arrays(
        [
            to_binary_array(tokens.hashes().astype(np.uint32), tokens.counts)
            for tokens in tokenized_chunks
        ]
    )


def hash_windows(codes: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Return a 64-bit hash of the window of `length` word `codes` at each position in `starts`."""
    hashes = np.full(len(starts), length, np.uint64)
    for offset in range(length):
        hashes *= _HASH_MULTIPLIER
        hashes += codes[offset:][starts]
    return mix64(hashes)


def to_range_keys(hashes: np.ndarray, num_ranges: int) -> np.ndarray:
    """Replace the high 32 bits of each hash with its range index out of `num_ranges`, keeping the low 32 bits."""
    return ((hashes >> 32) * num_ranges >> 32 << 32 | hashes & 0xFFFFFFFF).view(
        np.int64
    )


def remove_spans(
    text: bytes, tokens: TokenizedTexts, text_index: int, spans: list[tuple[int, int]]
) -> bytes:
    """Remove sorted, disjoint word `spans` from text `text_index` of `tokens`, preserving the surrounding bytes."""
    first_word = tokens.bounds[text_index]
    offset = tokens.offsets[text_index]
    segments, segment_start = [], 0
    for start, end in spans:
        segments.append(
            text[segment_start : tokens.starts[first_word + start] - offset]
        )
        segment_start = tokens.ends[first_word + end - 1] - offset
    return b"".join([*segments, text[segment_start:]])


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sort half-open spans and merge those that overlap or are adjacent."""
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return merged


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all index pairs (i, j) with `j < counts[i]`, as two arrays."""
    group_ids = np.repeat(np.arange(len(counts)), counts)
    return (
        group_ids,
        np.arange(len(group_ids)) - (np.cumsum(counts) - counts)[group_ids],
    )


def to_binary_array(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Pack `values` into an Arrow binary array whose element `i` holds the next `sizes[i]` values."""
    offsets = np.append(0, np.cumsum(sizes) * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    )


def from_binary_array(binary_array: pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Unpack an Arrow binary array into a flat NumPy array of `dtype`."""
    return np.frombuffer(b"".join(binary_array.to_pylist()), dtype)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers, in place."""
    values ^= values >> 30
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values
