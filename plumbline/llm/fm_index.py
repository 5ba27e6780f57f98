"""A word-level FM-index over a single shard (Ferragina and Manzini, 2000). All operations are vectorized."""

from __future__ import annotations

import numpy as np

from plumbline.llm.words import expand_counts


class RankBitVector:
    """A bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray) -> None:
        packed_bits = np.packbits(bits, bitorder="little")
        self._blocks = np.pad(packed_bits, (0, 8 - len(packed_bits) % 8)).view("<u8")
        popcounts = np.bitwise_count(self._blocks)
        self._ahead = np.cumsum(popcounts, dtype=np.int64) - popcounts
        self.zeros = len(bits) - int(popcounts.sum())

    def get(self, positions: np.ndarray) -> np.ndarray:
        """Return whether the bit at each position is set."""
        return (
            self._blocks[positions >> 6] >> (positions & 63).view(np.uint64)
        ) & 1 == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        low_mask = (1 << (positions & 63).view(np.uint64)) - 1
        return self._ahead[positions >> 6] + np.bitwise_count(
            self._blocks[positions >> 6] & low_mask
        )


class WaveletTree:
    """A symbol sequence partitioned by one bit per level, with each level's nodes concatenated in one bit vector.

    Partitioning starts at the least significant bit and zeros go left, so the leaves are in sorted order. Traversing
    from a position down to its leaf therefore yields its rank plus the count of all smaller symbols.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        self._levels = []
        for level in range(int(symbols.max()).bit_length()):
            bits = symbols & (1 << level) != 0
            self._levels.append(RankBitVector(bits))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])

    def sorted_rank(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Count the symbols smaller than each query symbol, plus the equal ones before its position.

        `symbols` defaults to the symbol stored at each position.
        """
        for level, bits in enumerate(self._levels):
            ones = bits.rank(positions)
            goes_right = (
                bits.get(positions) if symbols is None else symbols & (1 << level) != 0
            )
            positions = np.where(goes_right, bits.zeros + ones, positions - ones)
        return positions


class FMIndex:
    """An index that finds all occurrences of phrases in a sequence of positive symbols without storing the sequence."""

    def __init__(self, symbols: np.ndarray, sample_every: int = 16) -> None:
        text = np.append(symbols, 0).astype(np.int32)
        suffix_array = build_suffix_array(text)
        is_sampled = suffix_array % sample_every == 0
        self._size = len(text)
        self._preceding = WaveletTree(text[suffix_array - 1])
        self._is_sampled = RankBitVector(is_sampled)
        self._samples = suffix_array[is_sampled]

    def find(
        self, phrases: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the phrase index and start position of every occurrence.

        Phrase `i` is `phrases[i, :lengths[i]]` and must contain only symbols known to the index.
        """
        low, high = self._search_backwards(phrases, lengths)
        phrase_ids, offsets = expand_counts(high - low)
        return phrase_ids, self._locate(low[phrase_ids] + offsets)

    def _search_backwards(self, phrases: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the suffix array range of the suffixes that start with each phrase."""
        ranges = np.tile([[0], [self._size]], len(phrases))
        for column in reversed(range(phrases.shape[1])):
            active = np.flatnonzero((column < lengths) & (ranges[0] < ranges[1]))
            ranges[:, active] = self._preceding.sorted_rank(
                ranges.take(active, axis=1), phrases[active, column]
            )
        return ranges

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        """Resolve suffix array rows to text positions by applying the LF mapping until a sampled row is reached."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(rows):
            is_sampled = self._is_sampled.get(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._is_sampled.rank(rows[is_sampled])] + steps
            )
            rows = self._preceding.sorted_rank(rows[~is_sampled])
            pending = pending[~is_sampled]
            steps = steps + 1
        return positions


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in sorted order. `text` must end with a unique zero sentinel.

    Uses prefix doubling: each pass doubles the compared prefix length and re-sorts only the suffixes that still tie.
    """
    size = len(text)
    suffix_array = np.arange(size)
    tied = np.arange(size)
    ranks = text.astype(np.int64)
    prefix_length = 1
    while len(tied):
        starts = suffix_array[tied]
        keys = ranks[starts] << 32 | ranks.take(starts + prefix_length, mode="clip")
        order = np.argsort(keys)
        starts, keys = starts[order], keys[order]
        is_group_start = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        suffix_array[tied] = starts
        ranks[starts] = np.maximum.accumulate(tied * is_group_start[:-1])
        tied = tied[~(is_group_start[:-1] & is_group_start[1:])]
        prefix_length = 2 * prefix_length
    return suffix_array
