"""Word-level alignment of a chain of matching runs: align the gaps in full, then extend both ends."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise, product
from typing import NamedTuple

from plumbline.llm.chaining import Run


class Passage(NamedTuple):
    """Half-open word ranges in a text and its source, with the number of edits between them."""

    start: int
    end: int
    source_start: int
    source_end: int
    edits: int


class Aligner(NamedTuple):
    """Finds passages of at least `min_words` words with at most `edit_share` edits per word.

    A run of `k` matching words is considered significant.
    """

    min_words: int
    edit_share: float
    k: int

    def passages(
        self, chain: list[Run], text: list[int], source: list[int]
    ) -> Iterator[Passage]:
        """Yield the aligned passages in a chain. The edit limit applies to the whole passage, not to each gap."""
        runs = [run for run in chain if _is_exact_match(run, text, source)]
        gap_edits = [
            edit_distance(
                text[a.start + a.length : b.start],
                source[a.source_start + a.length : b.source_start],
            )
            for a, b in pairwise(runs)
        ]
        stack = [(0, len(gap_edits))] if runs else []
        covered_end = 0
        while stack:
            first, last = stack.pop()
            (start, source_start, _), (last_start, last_source_start, length) = (
                runs[first],
                runs[last],
            )
            core = Passage(
                start,
                last_start + length,
                source_start,
                last_source_start + length,
                sum(gap_edits[first:last]),
            )
            if not self._is_close(core):
                split_index = gap_edits.index(max(gap_edits[first:last]), first)
                stack += [(split_index + 1, last), (first, split_index)]
            elif core.end > covered_end and (
                passage := self._extended(core, text, source)
            ):
                covered_end = passage.end
                yield passage

    def _is_close(self, passage: Passage) -> bool:
        return passage.edits <= (passage.end - passage.start) * self.edit_share

    def _extended(
        self, core: Passage, text: list[int], source: list[int]
    ) -> Passage | None:
        """Return the valid extension of `core` with the best score (matches minus edits), or None.

        Each end is extended by at most `min_words`, since a longer extension would be a passage in its own right.
        """
        starts = (core.start, core.source_start)
        ends = (core.end, core.source_end)
        margin = self.min_words
        left_flanks = self._hopeful(
            *(
                words[max(pos - margin, 0) : pos][::-1]
                for words, pos in zip((text, source), starts)
            )
        )
        right_flanks = self._hopeful(
            *(words[pos : pos + margin] for words, pos in zip((text, source), ends))
        )
        max_length = len(left_flanks[0]) + core.end - core.start + len(right_flanks[0])
        if max_length < self.min_words:
            return None
        edit_budget = int(max_length * self.edit_share) - core.edits
        candidates = (
            Passage(
                starts[0] - left[0],
                ends[0] + right[0],
                starts[1] - left[1],
                ends[1] + right[1],
                core.edits + edits,
            )
            for left, right in product(
                self._ends(*left_flanks, edit_budget),
                self._ends(*right_flanks, edit_budget),
            )
            if (edits := left[2] + right[2]) <= edit_budget
        )
        valid_passages = (
            p
            for p in candidates
            if p.end - p.start >= self.min_words and self._is_close(p)
        )
        return max(
            valid_passages,
            key=lambda p: (p.end - p.start - 2 * p.edits, -p.edits),
            default=None,
        )

    def _hopeful(
        self, words: list[int], source: list[int]
    ) -> tuple[list[int], list[int]]:
        """Truncate `words` at the last feasible endpoint, assuming every word found anywhere in `source` matches."""
        source_vocab = set(source)
        score = 0
        run_length = 0
        cutoff = 0
        for count, word in enumerate(words, 1):
            score, run_length = (
                (score + 1, run_length + 1) if word in source_vocab else (score - 1, 0)
            )
            if run_length and (score >= 0 or run_length >= self.k):
                cutoff = count
        return words[:cutoff], source

    def _ends(
        self, words: list[int], source: list[int], edit_budget: int
    ) -> list[tuple[int, int, int]]:
        """Return the candidate alignment endpoints as (word count, source word count, edits).

        An endpoint must follow `k` matching words, or fewer if it scores at least as well as the best one so far.
        """
        endpoints, best_score = [(0, 0, 0)], 0
        for edits, matches in zip(
            range(edit_budget + 1), _iter_wavefronts(words, source)
        ):
            end, match_length, source_end = max(matches, default=(0, 0, 0))
            if end > endpoints[-1][0] and (
                match_length >= self.k or end - 2 * edits >= best_score
            ):
                endpoints.append((end, source_end, edits))
                best_score = max(best_score, end - 2 * edits)
            if max(end, edits) >= len(words):
                break
        return endpoints


def edit_distance(a: list[int], b: list[int]) -> int:
    """Compute the word-level Levenshtein distance, storing each DP column as two bit vectors (Myers, 1999)."""
    if a == b:
        return 0
    match_masks, full_mask = {}, (1 << len(a)) - 1
    for pos, word in enumerate(a):
        match_masks[word] = match_masks.get(word, 0) | 1 << pos
    vert_pos, vert_neg = full_mask, 0
    for word in b:
        match_or_neg = match_masks.get(word, 0) | vert_neg
        diag_zero = ((match_or_neg & vert_pos) + vert_pos ^ vert_pos) | match_or_neg
        horiz_pos = (vert_neg | ~(diag_zero | vert_pos)) << 1 | 1
        horiz_neg = (diag_zero & vert_pos) << 1
        vert_pos = (horiz_neg | ~(diag_zero | horiz_pos)) & full_mask
        vert_neg = diag_zero & horiz_pos & full_mask
    return len(b) + vert_pos.bit_count() - vert_neg.bit_count()


def _is_exact_match(run: Run, text: list[int], source: list[int]) -> bool:
    words = text[run.start : run.start + run.length]
    return (
        len(words) == run.length
        and words == source[run.source_start : run.source_start + run.length]
    )


def _iter_wavefronts(
    a: list[int], b: list[int]
) -> Iterator[list[tuple[int, int, int]]]:
    """Yield the furthest-reaching alignments that end in a match, for 0, 1, 2, ... edits (Ukkonen, 1985).

    Each alignment is a tuple of (end offset in `a`, length of the trailing match, end offset in `b`).
    """
    wavefront = {0: 0}
    while wavefront:
        matches, next_wavefront = [], {}
        for diagonal, start in wavefront.items():
            end, limit = start, min(len(a), len(b) + diagonal)
            while end < limit and a[end] == b[end - diagonal]:
                end += 1
            if end > start:
                matches.append((end, end - start, end - diagonal))
            for next_diagonal, offset in (
                (diagonal - 1, end),
                (diagonal, end + 1),
                (diagonal + 1, end + 1),
            ):
                if (
                    next_wavefront.get(next_diagonal, -1) < offset <= len(a)
                    and offset <= len(b) + next_diagonal
                ):
                    next_wavefront[next_diagonal] = offset
        yield matches
        wavefront = next_wavefront
