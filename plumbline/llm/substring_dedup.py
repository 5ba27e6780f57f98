"""Passages that repeat across documents, also with changes: seed, chain, align and cut."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    expr,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    octet_length,
    sort_array,
    substring,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from plumbline.errors import SettingsError
from plumbline.llm import chaining, words
from plumbline.llm.alignment import Aligner
from plumbline.llm.frames import (
    salted_join,
    packed,
    stored,
    materialize_and_release,
    lookup_texts,
    unpack_row,
)
from plumbline.llm.seed_join import (
    CODE_BYTES,
    Matches,
    SeedConfig,
    join_first_occurrences,
)
from plumbline.operators.lookup import join_lookup

_CHAIN_SCHEMA = """doc_id long, start int, end int, source_id long, source_start int, source_end int,
    runs array<struct<start: int, source_start: int, length: int>>"""
_PASSAGES_SCHEMA = "array<struct<start: long, end: long, source_start: long, source_end: long, edits: long>>"
_REMOVAL_SCHEMA = (
    "n_words long, spans array<struct<start: long, end: long>>, cut_text string"
)
_TYPICAL_WORD_BYTES = 6


@dataclass(frozen=True)
class PassageSearch:
    """Finds passages of `min_words` or more that an earlier document has too, but for `edit_share` of their words.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z in lower case. A passage begins and
    ends with agreeing words, so edits alone do not make a shorter repeat long enough. Every passage that is reported
    has been aligned word by word.

    A seed meets only its first holder, which keeps the work linear however common it is. Where earlier documents
    hold pieces of a passage, its seeds lead to these; so what stays unexplained is searched again without them, and
    with seeds of up to `min_words`, in `passes` passes in all. After two, no `min_words` equal words in a row are left
    in two documents. An edited passage can still be missed if, in every pass, documents that do not hold it come first
    for nearly all of its unedited runs.
    """

    min_words: int = 50
    edit_share: float = 0.2
    passes: int = 3

    def __post_init__(self) -> None:
        if not (self.min_words >= 2 and 0 <= self.edit_share < 1 and self.passes >= 1):
            raise SettingsError(
                "min_words must be 2 or more, edit_share from 0 to below 1, and passes positive."
            )

    def find(self, docs: DataFrame) -> DataFrame:
        """One row per passage: `doc_id`, `start`, `end`, the same of its `source_`, `edits`, and the `text_hash`.

        Earlier means a smaller id. Repeats within a document or among rows of one id are no passages. Rows with a null
        id, or a null, empty or short text, have none; a very long text is searched whole. Other columns are ignored,
        and an empty table gives no rows.
        """
        texts = docs.select(col("doc_id").cast("long").alias("doc_id"), "text").dropna()
        return materialize_and_release(
            docs.sparkSession, lambda: self._in_passes(texts)
        )

    def _in_passes(self, texts: DataFrame) -> DataFrame:
        pieces = texts.withColumn("offset", lit(0))
        size = (
            texts.agg(F.sum(octet_length("text"))).first()[0] or 0
        ) // _TYPICAL_WORD_BYTES
        found = self.chains(
            pieces, size, SeedConfig((self.k, 4 * self.k), thinned=True)
        )
        passages = self._aligned(texts, found)

        lengths = sorted(
            {min(self.k * factor, self.min_words) for factor in (1, 2, 4, 8, 16)}
        )
        for _ in range(1, self.passes):
            pieces = self._unexplained(texts, found, passages)
            if not (size := pieces.agg(F.sum(octet_length("codes"))).first()[0]):
                break
            found = self.chains(
                pieces, size // CODE_BYTES * len(lengths), SeedConfig(lengths)
            )
            passages = passages.union(self._aligned(texts, found))
        return passages.distinct()

    @property
    def k(self) -> int:
        """The longest seed of which the edits leave enough whole, in every passage, to match twice its length."""
        lengths = range(self.min_words, 2 * self.min_words)
        enough = (
            k
            for k in range(1, self.min_words)
            if all(n >= k * (2 + int(n * self.edit_share)) for n in lengths)
        )
        return max(enough, default=1)

    def chains(self, pieces: DataFrame, size: int, seeding: SeedConfig) -> DataFrame:
        """Join and chain seeds without any text. Rows without a `source_id` are stretches that are rich in matches."""
        k = self.k
        edits = int(self.min_words * self.edit_share)
        row_type = to_arrow_type(DataType.fromDDL(_CHAIN_SCHEMA))
        shortest = self.min_words - max(edits, 2 * k)

        def chained(matches: Matches) -> pa.Table:
            chains = list(chaining.find_long_chains(matches, 2 * k))
            stretches = chaining.find_dense_regions(
                matches, chains, k, edits + k, shortest
            ).tolist()
            rows = pa.array(
                [*chains, *((*each, None, None, None, None) for each in stretches)],
                row_type,
            )
            return pa.Table.from_batches([pa.RecordBatch.from_struct_array(rows)])

        return stored(
            join_first_occurrences(pieces, size, seeding, chained, _CHAIN_SCHEMA)
        )

    def _aligned(self, texts: DataFrame, found: DataFrame) -> DataFrame:
        """Fetch the words under and around each chain from both documents, and align them."""
        aligner = Aligner(self.min_words, self.edit_share, self.k)
        margin = self.min_words
        passages_type = to_arrow_type(DataType.fromDDL(_PASSAGES_SCHEMA))

        @arrow_udf(_PASSAGES_SCHEMA)
        def alignments(
            chains: pa.Array, targets: pa.Array, sources: pa.Array
        ) -> pa.Array:
            runs = np.column_stack(
                [field.to_numpy() for field in chains.flatten().flatten()]
            )
            by_chain = np.split(runs, np.cumsum(chains.value_lengths())[:-1])
            rows = zip(by_chain, targets.to_pylist(), sources.to_pylist())
            return pa.array(
                [_align_chain(aligner, *row) for row in rows], passages_type
            )

        def around(start: str, end: str) -> Column:
            skipped = greatest(col(start) - margin, lit(0))
            return substring(
                "codes",
                CODE_BYTES * skipped + 1,
                CODE_BYTES * (col(end) + margin - skipped),
            )

        chains = found.where(isnotnull("source_id"))
        sources = lookup_texts(texts, chains.select("source_id")).select(
            col("doc_id").alias("source_id"), _word_codes()
        )
        sourced = salted_join(chains, sources, "source_id", "doc_id")
        sourced = sourced.select(
            *chains.columns, around("source_start", "source_end").alias("source_codes")
        )
        targets = lookup_texts(texts, chains.select("doc_id")).select(
            "doc_id", _text_hash(), _word_codes()
        )
        # Rows wait for Python in a queue, so a document's whole words must be gone before.
        paired = sourced.join(targets.hint("merge"), "doc_id").withColumn(
            "codes", around("start", "end")
        )
        passages = alignments.asNondeterministic()("runs", "codes", "source_codes")
        return stored(
            paired.select("doc_id", "text_hash", "source_id", inline(passages))
        )

    def _unexplained(
        self, texts: DataFrame, found: DataFrame, passages: DataFrame
    ) -> DataFrame:
        """The pieces for another pass: each stretch that no passage holds, with the few words that no chain needs."""
        slack = 2 * self.k - 1
        spans = passages.selectExpr("doc_id AS holder", "start AS low", "end AS high")
        held = expr(
            f"doc_id = holder AND low - {slack} <= start AND end <= high + {slack}"
        )
        left = found.where(isnull("source_id")).join(
            spans.hint("merge"), held, "left_anti"
        )
        left = stored(
            left.select(
                "doc_id", greatest(col("start") - slack, lit(0)).alias("offset"), "end"
            )
        )
        coded = lookup_texts(texts, left.select("doc_id")).select(
            "doc_id", _word_codes()
        )
        length = col("end") + slack - col("offset")
        piece = substring(
            "codes", CODE_BYTES * col("offset") + 1, CODE_BYTES * length
        ).alias("codes")
        return stored(
            left.join(coded.hint("merge"), "doc_id").select("doc_id", "offset", piece)
        )


def remove_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Add `n_words`, `n_removed`, the merged word `spans` of a row's passages, their `source_ids`, and `clean_text`.

    Every row is returned. One without passages keeps its text, even a null one, and repeated rows are treated alike.
    """
    by_text = passages.groupBy("doc_id", "text_hash").agg(
        collect_set(array("start", "end")).alias("ranges"),
        sort_array(collect_set("source_id")).alias("sources"),
    )
    rows = packed(docs, doc_id=col("doc_id"), text_hash=_text_hash())
    cut_type = to_arrow_type(DataType.fromDDL(_REMOVAL_SCHEMA))

    @arrow_udf(_REMOVAL_SCHEMA)
    def cut(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        results, ranges = [], ranges.to_pylist()
        for part in words.chunk_texts(texts):
            part_words = words.split(part, words.ALPHANUMERIC)
            for number, (text, n_words) in enumerate(
                zip(part, part_words.counts.tolist())
            ):
                spans = words.merge_spans(ranges[len(results)] or [])
                results.append(
                    (
                        n_words,
                        spans,
                        (
                            words.remove_spans(text, part_words, number, spans)
                            if spans
                            else None
                        ),
                    )
                )
        return pa.array(results, cut_type)

    joined = join_lookup(rows, by_text, ["doc_id", "text_hash"], how="left")
    results = {
        "n_words": col("cut.n_words"),
        "n_removed": aggregate(
            "cut.spans",
            lit(0).cast("long"),
            lambda n, span: n + span["end"] - span["start"],
        ),
        "spans": col("cut.spans"),
        "source_ids": coalesce("sources", array()),
        "clean_text": coalesce("cut.cut_text", "row.text"),
    }
    return unpack_row(
        joined.withColumn("cut", cut.asNondeterministic()("row.text", "ranges")),
        results,
    )


def _align_chain(
    aligner: Aligner, runs: np.ndarray, text: bytes, source: bytes
) -> list[tuple]:
    """Align a chain within the words around it, and count the result from the start of the documents again."""
    runs = runs.tolist()
    at, source_at = (max(start - aligner.min_words, 0) for start in runs[0][:2])
    chain = [
        chaining.Run(start - at, source_start - source_at, length)
        for start, source_start, length in runs
    ]
    passages = aligner.passages(
        chain, *(memoryview(codes).cast("I").tolist() for codes in (text, source))
    )
    return [
        (
            p.start + at,
            p.end + at,
            p.source_start + source_at,
            p.source_end + source_at,
            p.edits,
        )
        for p in passages
    ]


def _word_codes() -> Column:
    @arrow_udf("binary")
    def codes(texts: pa.Array) -> pa.Array:
        return words.word_codes(texts, words.ALPHANUMERIC)

    return codes("text").alias("codes")


def _text_hash() -> Column:
    return xxhash64("text").alias("text_hash")
