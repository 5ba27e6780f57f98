"""Feature extraction for the toxicity model, vectorised over a batch of texts inside a Spark task."""

from __future__ import annotations

import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from plumbline.llm import words

# Second-person words in English, German, French and Spanish.
SECOND_PERSON_WORDS = (
    *("you", "your", "yours", "yourself", "u", "ur"),
    *("du", "dich", "dir", "dein", "deine", "euch"),
    *("tu", "toi", "ton", "vous", "votre"),
    *("tú", "tus", "usted", "ustedes", "eres"),
)
# Minimum word weight for each of the three nested severity tiers.
SEVERITY_TIERS = {"mild": 0.5, "strong": 0.65, "severe": 0.8}
FEATURES = (
    *(
        f"{tier}_{metric}"
        for tier in SEVERITY_TIERS
        for metric in ("density", "variety", "peak")
    ),
    "second_person_rate",
    "second_person_proximity",
    "capital_rate",
    "punctuation_rate",
    "exclamation_rate",
    "obfuscation_rate",
)

# Leetspeak characters and the letters they are normalised to.
_STAND_INS, _LETTERS = b"013457@$", b"oieastas"
_STEM_BYTE_LENGTHS = (4, 5, 6, 7)
_PEAK_WORDS = 200
_USUAL_WORDS, _MOST_EVIDENCE = 300, 3


class Vocabulary:
    """A tokenized batch of texts with leetspeak normalised. `terms` holds hashes of each distinct word and its stems."""

    def __init__(self, texts: list[bytes]) -> None:
        leetspeak_table = bytes.maketrans(_STAND_INS, _LETTERS)
        self.words = words.split(
            [text.translate(leetspeak_table) for text in texts], words.ALPHANUMERIC
        )
        encoded = pa.array(self.words.hashes()).dictionary_encode()
        self.numbers = encoded.indices.to_numpy()
        word_hashes = encoded.dictionary.to_numpy()
        prefixes = np.zeros_like(word_hashes)
        prefixes[self.numbers] = self.words.heads()
        # The stem is 0 for words shorter than the stem length.
        stems = [
            np.where(prefixes >> 8 * (size - 1), prefixes & (2 ** (8 * size) - 1), 0)
            for size in _STEM_BYTE_LENGTHS
        ]
        self.terms = np.stack([word_hashes, *stems]).view(np.int64)


def hash_word_terms(listed: Sequence[str]) -> np.ndarray:
    """Return the whole-word term hashes of the given words, without their stems."""
    return Vocabulary([word.encode() for word in listed]).terms[0]


def compute_term_evidence(texts: list[bytes]) -> pa.Table:
    """Compute the document frequency (`documents`) and `evidence` of each `term`.

    Evidence is an occurrence count, length-normalised and capped per text so that no long or repetitive text dominates.
    """
    vocabulary = Vocabulary(texts)
    token_terms = vocabulary.terms[:, vocabulary.numbers]
    text_ids = np.broadcast_to(vocabulary.words.owners(), token_terms.shape)
    occurrences = pa.table(
        {"term": token_terms[token_terms != 0], "text": text_ids[token_terms != 0]}
    )
    occurrences = occurrences.group_by(["term", "text"], use_threads=False).aggregate(
        [([], "count_all")]
    )
    scale = _USUAL_WORDS / np.maximum(vocabulary.words.counts, _USUAL_WORDS)
    evidence = np.minimum(
        occurrences["count_all"].to_numpy() * scale[occurrences["text"].to_numpy()],
        _MOST_EVIDENCE,
    )
    # Round to multiples of 1/1024 so that floating-point sums are exact and independent of order.
    term_evidence = pa.table(
        {"term": occurrences["term"], "evidence": np.round(evidence * 1024) / 1024}
    )
    totals = term_evidence.group_by("term", use_threads=False).aggregate(
        [([], "count_all"), ("evidence", "sum")]
    )
    return totals.rename_columns({"count_all": "documents", "evidence_sum": "evidence"})


def extract_dense_features(
    texts: list[bytes], terms: np.ndarray, weights: np.ndarray, lexicon_ids: np.ndarray
) -> np.ndarray:
    """Return one row of `FEATURES` per text. Text `i` uses `weights[lexicon_ids[i]]` for the sorted `terms`."""
    vocabulary = Vocabulary(texts)
    text_ids = vocabulary.words.owners()
    n_words = np.maximum(vocabulary.words.counts, 1)
    term_indices = np.minimum(np.searchsorted(terms, vocabulary.terms), len(terms) - 1)
    word_weights = np.where(
        terms[term_indices] == vocabulary.terms, weights[:, term_indices], 0
    ).max(axis=1)
    token_weights = word_weights[lexicon_ids[text_ids], vocabulary.numbers]
    # Offset each text by 2**32 so that windows and proximity scores do not cross text boundaries.
    positions = np.arange(len(text_ids)) + (text_ids << 32)

    def sum_per_text(
        token_indices: np.ndarray, values: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(text_ids[token_indices], values, len(texts))

    columns = []
    for min_weight in SEVERITY_TIERS.values():
        hits = np.flatnonzero(token_weights >= min_weight)
        first_occurrences = np.unique(
            text_ids[hits] << 32 | vocabulary.numbers[hits], return_index=True
        )[1]
        window_counts = np.searchsorted(
            positions[hits], positions[hits] + _PEAK_WORDS
        ) - np.arange(len(hits))
        peak = np.zeros(len(texts), np.int64)
        np.maximum.at(peak, text_ids[hits], window_counts)
        columns += [
            sum_per_text(hits) / n_words,
            sum_per_text(hits[first_occurrences]),
            peak,
        ]

    hits = np.flatnonzero(token_weights >= SEVERITY_TIERS["mild"])
    pronoun_hits = np.flatnonzero(
        np.isin(vocabulary.terms[0], hash_word_terms(SECOND_PERSON_WORDS))[
            vocabulary.numbers
        ]
    )
    pronoun_positions = np.concatenate([[-np.inf], positions[pronoun_hits], [np.inf]])
    next_index = np.searchsorted(pronoun_positions, positions[hits])
    distance = np.minimum(
        pronoun_positions[next_index] - positions[hits],
        positions[hits] - pronoun_positions[next_index - 1],
    )
    columns += [
        sum_per_text(pronoun_hits) / n_words,
        sum_per_text(hits, 0.5**distance) / n_words,
    ]
    return np.column_stack([*columns, *_compute_character_rates(texts)])


def _compute_character_rates(texts: list[bytes]) -> list[np.ndarray]:
    """Compute rates per ASCII letter of capitals, punctuation, `!` and `?`, and obfuscating characters between letters."""
    data = b" ".join([b"", *texts, b""])
    offsets = np.cumsum([0, *(len(text) + 1 for text in texts)])

    def byte_mask(charset: bytes) -> np.ndarray:
        return np.frombuffer(
            data.translate(bytes(byte in charset for byte in range(256))), np.bool_
        )

    def count_per_text(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))

    is_letter = byte_mask(string.ascii_letters.encode())
    is_obfuscated = (
        byte_mask(_STAND_INS + b"*!#") & np.roll(is_letter, 1) & np.roll(is_letter, -1)
    )
    masks = [
        byte_mask(string.ascii_uppercase.encode()),
        byte_mask(string.punctuation.encode()),
        byte_mask(b"!?"),
        is_obfuscated,
    ]
    n_letters = np.maximum(np.diff(offsets) - count_per_text(~is_letter), 1)
    return [count_per_text(mask) / n_letters for mask in masks]
