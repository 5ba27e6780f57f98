"""Benchmark decontamination: detect and remove benchmark passages from training text."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat_ws,
    flatten,
    lit,
    octet_length,
    sha2,
    size,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from plumbline.errors import SettingsError
from plumbline.llm import words
from plumbline.llm.fm_index import FMIndex
from plumbline.llm.frames import packed, stored, text_or_empty, unpack_row
from plumbline.operators.lookup import join_lookup
from plumbline.operators.ordering import with_running_total

# Maximum number of benchmark blocks broadcast together and searched in a single pass over the corpus.
BLOCKS_PER_PASS = 16

_MATCH_SCHEMA = "n_words long, spans array<struct<start: long, end: long>>, item_ids array<string>, cut_text string"
_BETWEEN_DOCUMENTS, _FIRST_WORD = 1, 2


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    shard_bytes: int = 2**21,
    block_bytes: int = 2**22,
) -> DataFrame:
    """Add `n_words`, `n_hit`, the word `spans` that match benchmark items, their `item_ids`, and `clean_text`.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. The benchmark phrases are
    all n-grams of `window` words in an item's `text`; a shorter item forms a single phrase. Each task splits its
    documents into shards of about `shard_bytes`, builds an FM-index per shard, and searches it for every phrase.
    Matches are merged into half-open `spans`, and `clean_text` is the text with those spans removed.

    The benchmark is sized and broadcast in blocks of about `block_bytes`. The blocks share the same index, so the
    corpus is neither shuffled nor materialized. With more than `BLOCKS_PER_PASS` blocks, the corpus is scanned in
    multiple passes; only the hits from earlier passes are materialized, then joined to the rows in the final pass.

    Null and empty texts have no words and are returned unchanged. A text larger than a shard gets its own shard. Rows
    are processed independently, so ids and duplicates have no effect. `item_ids` are distinct strings in code point
    order; an item with a null id still matches but is not listed. An empty benchmark leaves every document clean.
    """
    if min(window, shard_bytes, block_bytes) < 1:
        raise SettingsError("window, shard_bytes and block_bytes must be positive.")
    match_schema = StructType.fromDDL(_MATCH_SCHEMA)
    rows = packed(docs, found=lit(None).cast(match_schema))
    blocks, hits = [], []
    for items in _blocks(benchmark, block_bytes):
        if len(blocks) == BLOCKS_PER_PASS:
            hits.append(
                _materialize_hits(_search_phrase_blocks(rows, blocks, shard_bytes))
            )
            while blocks:
                blocks.pop().destroy()
        blocks.append(
            docs.sparkSession.sparkContext.broadcast(
                _build_benchmark_phrases(items, window)
            )
        )
    rows = _search_phrase_blocks(
        _join_previous_hits(rows, reduce(DataFrame.union, hits)) if hits else rows,
        blocks,
        shard_bytes,
    )
    results = {
        "n_words": col("found.n_words"),
        "n_hit": aggregate(
            "found.spans",
            lit(0).cast("long"),
            lambda acc, span: acc + span["end"] - span["start"],
        ),
        "spans": col("found.spans"),
        "item_ids": col("found.item_ids"),
        "clean_text": coalesce("found.cut_text", "row.text"),
    }
    return unpack_row(rows, results)


def _blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    """Yield the benchmark as one or more Arrow tables, each exceeding `block_bytes` by at most one item."""
    item_id = col("item_id").cast("string")
    item_bytes = octet_length(concat_ws(" ", item_id, "text")) + 1
    items = benchmark.select(
        item_id.alias("item_id"),
        text_or_empty().alias("text"),
        item_bytes.alias("size"),
    )
    num_blocks = math.ceil((items.agg(F.sum("size")).first()[0] or 0) / block_bytes)
    if num_blocks <= 1:
        yield items.toArrow()
        return
    with_offsets = stored(
        with_running_total(items.distinct(), [], ["item_id", "text"], "size")
    )
    for block in range(num_blocks):
        yield with_offsets.where(
            col("before").between(block * block_bytes, (block + 1) * block_bytes - 1)
        ).toArrow()


def _build_benchmark_phrases(items: pa.Table, window: int) -> dict:
    """Return the distinct phrases as `starts` and `lengths` into the `vocabulary` `codes`, with their `item_ids`."""
    tokenized = words.split(
        items["text"].cast(pa.large_binary()).to_pylist(), words.ALPHANUMERIC
    )
    encoded = tokenized.spellings().dictionary_encode()
    counts = tokenized.counts
    item_idx, offsets = words.expand_counts(np.maximum(counts - window + 1, counts > 0))
    starts, lengths = np.array(
        [tokenized.bounds[item_idx] + offsets, np.minimum(counts[item_idx], window)],
        np.int32,
    )
    phrase_keys = np.column_stack(
        [encoded.indices.to_numpy()[_padded_phrase_indices(starts, lengths)], lengths]
    )
    _, unique_idx, phrase_ids = np.unique(
        phrase_keys, axis=0, return_index=True, return_inverse=True
    )
    phrase_items = pa.table(
        {"phrase": phrase_ids.ravel(), "item_id": items["item_id"].take(item_idx)}
    )
    phrase_items = (
        phrase_items.group_by("phrase")
        .aggregate([("item_id", "distinct")])
        .sort_by("phrase")
    )
    return {
        "vocabulary": encoded.dictionary,
        "codes": encoded.indices.to_numpy(),
        "starts": starts[unique_idx],
        "lengths": lengths[unique_idx],
        "item_ids": phrase_items["item_id_distinct"].combine_chunks(),
    }


def _padded_phrase_indices(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return one row of word indices per phrase, padded with its last index. The search ignores the padding."""
    return starts[:, None] + np.minimum(
        np.arange(lengths.max(initial=1)), lengths[:, None] - 1
    )


def _materialize_hits(rows: DataFrame) -> DataFrame:
    """Materialize the matches for each text that has any, keyed by the text's `digest`."""
    hits = rows.where(size("found.spans") > 0).select(
        _digest(), "found.spans", "found.item_ids"
    )
    return stored(hits.distinct())


def _join_previous_hits(rows: DataFrame, hits: DataFrame) -> DataFrame:
    spans, item_ids = (flatten(collect_list(name)) for name in ("spans", "item_ids"))
    matches = struct(lit(0), spans, item_ids, lit("")).cast(
        rows.schema["found"].dataType
    )
    with_digest = rows.select("row", _digest())
    return join_lookup(
        with_digest,
        hits.groupBy("digest").agg(matches.alias("found")),
        ["digest"],
        ["row"],
        "left",
    )


def _digest() -> Column:
    return sha2("row.text", 256).alias("digest")


def _search_phrase_blocks(
    rows: DataFrame, blocks: list[Broadcast], shard_bytes: int
) -> DataFrame:
    """Search each row for the benchmark phrases in `blocks` and merge the matches into its `found` column."""
    match_schema = rows.schema["found"].dataType

    @arrow_udf(match_schema)
    def search_batch(texts: pa.Array, previous_matches: pa.Array) -> pa.Array:
        matches = []
        previous_matches = previous_matches.to_pylist()
        for shard in words.chunk_texts(texts, shard_bytes):
            tokenized = words.split(shard, words.ALPHANUMERIC)
            spans, item_ids = _find_occurrences(
                tokenized, (block.value for block in blocks)
            )
            for doc_idx, (text, n_words) in enumerate(
                zip(shard, tokenized.counts.tolist())
            ):
                if previous := previous_matches[len(matches)]:
                    spans[doc_idx] += [
                        (span["start"], span["end"]) for span in previous["spans"]
                    ]
                    item_ids[doc_idx].update(previous["item_ids"])
                merged_spans = words.merge_spans(spans[doc_idx])
                clean_text = (
                    words.remove_spans(text, tokenized, doc_idx, merged_spans)
                    if merged_spans
                    else None
                )
                matches.append(
                    (n_words, merged_spans, sorted(item_ids[doc_idx]), clean_text)
                )
        return pa.array(matches, to_arrow_type(match_schema))

    return rows.withColumn(
        "found", search_batch.asNondeterministic()("row.text", "found")
    )


def _find_occurrences(
    shard: words.TokenizedTexts, blocks: Iterable[dict]
) -> tuple[dict[int, list], dict[int, set]]:
    """Index a shard once and return the matching spans and benchmark item ids for each of its documents."""
    encoded = shard.spellings().dictionary_encode()
    doc_starts = shard.bounds + np.arange(len(shard.bounds))
    index = FMIndex(
        np.insert(
            encoded.indices.to_numpy() + _FIRST_WORD,
            shard.bounds[1:],
            _BETWEEN_DOCUMENTS,
        )
    )
    spans = defaultdict(list)
    item_ids = defaultdict(set)
    for block in blocks:
        # Skip phrases containing a word outside the shard's vocabulary, since they cannot match.
        symbols = (
            pc.index_in(block["vocabulary"], encoded.dictionary)
            .fill_null(-1)
            .to_numpy()[block["codes"]]
        )
        missing_cumsum = np.append(0, np.cumsum(symbols < 0))
        starts = block["starts"]
        lengths = block["lengths"]
        candidates = np.flatnonzero(
            missing_cumsum[starts + lengths] == missing_cumsum[starts]
        )
        queries = (
            symbols[_padded_phrase_indices(starts[candidates], lengths[candidates])]
            + _FIRST_WORD
        )
        phrase_ids, positions = index.find(queries, lengths[candidates])
        phrase_ids = candidates[phrase_ids]
        doc_indices = np.searchsorted(doc_starts, positions, side="right") - 1

        offsets = positions - doc_starts[doc_indices]
        for doc_idx, start, length in zip(
            doc_indices.tolist(), offsets.tolist(), lengths[phrase_ids].tolist()
        ):
            spans[doc_idx].append((start, start + length))
        for doc_idx, phrase_id in set(zip(doc_indices.tolist(), phrase_ids.tolist())):
            item_ids[doc_idx].update(block["item_ids"][phrase_id].as_py())
    return spans, item_ids
