"""Sample documents that resemble a target corpus using hashed n-gram importance weights (Xie et al., 2023)."""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bitwise_not,
    broadcast,
    coalesce,
    col,
    concat_ws,
    conv,
    count_if,
    floor,
    lit,
    ln,
    monotonically_increasing_id,
    row_number,
    sha2,
    spark_partition_id,
    substring,
    when,
)

from plumbline.errors import SettingsError
from plumbline.llm import words
from plumbline.llm.frames import packed, stored, unpack_row
from plumbline.runtime import cached, run_in_parallel

# Gains, weights and scores are fixed-point integers in thousandths of a nat, so sums and comparisons are exact.
UNITS_PER_NAT = 1000
_MAX_DOC_ID = 2**63 - 1


@dataclass(frozen=True)
class HashedNgrams:
    """Space-joined n-grams of `shortest` to `longest` words, hashed into buckets with CRC-32.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
    """

    shortest: int = 1
    longest: int = 2
    buckets: int = 10_000

    def totals(self, docs: DataFrame) -> np.ndarray:
        """Count the features per bucket across all texts. Each task emits one array regardless of its input size."""

        def count_features(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(self.buckets, np.int64)
            for chunk in (
                chunk for batch in batches for chunk in words.chunk_texts(batch["text"])
            ):
                counts += np.bincount(
                    self.of(words.split(chunk, words.ALPHANUMERIC))[1],
                    minlength=self.buckets,
                )
            nonzero = np.flatnonzero(counts)
            yield pa.record_batch([nonzero, counts[nonzero]], ["bucket", "features"])

        partial_counts = docs.select(col("text").alias("text")).mapInArrow(
            count_features, "bucket long, features long"
        )
        buckets, feature_counts = (
            partial_counts.groupBy("bucket").sum("features").toArrow().columns
        )
        totals = np.zeros(self.buckets, np.int64)
        totals[buckets.to_numpy()] = feature_counts.to_numpy()
        return totals

    def of(self, tokenized: words.TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return the document index and hash bucket of every n-gram."""
        tokens = tokenized.spellings()
        token_docs = tokenized.owners()
        separator = pa.scalar(b" ", pa.large_binary())
        doc_indices, buckets = [], []
        for n in range(self.shortest, self.longest + 1):
            starts = np.flatnonzero(
                np.arange(len(token_docs)) + n <= tokenized.bounds[token_docs + 1]
            )
            ngrams = pc.binary_join_element_wise(
                *(tokens.take(starts + offset) for offset in range(n)), separator
            )
            encoded = ngrams.dictionary_encode()
            hashes = np.fromiter(
                map(zlib.crc32, encoded.dictionary.to_numpy(zero_copy_only=False)),
                np.int64,
            )
            doc_indices.append(token_docs[starts])
            buckets.append((hashes % self.buckets)[encoded.indices.to_numpy()])
        return np.concatenate(doc_indices), np.concatenate(buckets)


@dataclass(frozen=True)
class ImportanceWeights:
    """Per-bucket log-likelihood ratios of the target to the corpus feature distribution, rounded down."""

    features: HashedNgrams
    gains: np.ndarray

    @classmethod
    def fit(
        cls, docs: DataFrame, target: DataFrame, features: HashedNgrams = HashedNgrams()
    ) -> ImportanceWeights:
        """Fit on the `text` feature counts of both DataFrames. Add-one smoothing allows either to be empty."""
        if not (
            1 <= features.shortest <= features.longest
            and 1 <= features.buckets <= 2**22
        ):
            raise SettingsError(
                "Run lengths must be positive and in order, and buckets between 1 and 2 ** 22."
            )
        counts = run_in_parallel(
            docs.sparkSession, [partial(features.totals, df) for df in (docs, target)]
        )
        corpus_counts, target_counts = (count + 1 for count in counts)
        ratios = (
            target_counts
            * float(corpus_counts.sum())
            / (corpus_counts * float(target_counts.sum()))
        )
        return cls(
            features,
            np.array(
                [
                    math.floor(UNITS_PER_NAT * math.log(ratio))
                    for ratio in ratios.tolist()
                ]
            ),
        )

    def score(self, docs: DataFrame, seed: int) -> DataFrame:
        """Add `n_words`, `n_features`, `weight` (the sum of feature gains) and `score` (`weight` plus Gumbel noise).

        Selecting the top scores is then weighted sampling without replacement. The noise depends only on the seed and
        `doc_id`, so duplicate rows get the same score; a null id is hashed as an empty string. Null and empty texts
        have weight 0, long texts are not truncated, and empty input returns an empty DataFrame. No shuffle is needed.
        """
        features = self.features
        gains = docs.sparkSession.sparkContext.broadcast(self.gains)
        names = ["n_words", "n_features", "weight"]

        def weigh_chunk(tokenized: words.TokenizedTexts) -> pa.StructArray:
            (doc_indices, buckets), weights = features.of(tokenized), np.zeros(
                len(tokenized.counts), np.int64
            )
            np.add.at(weights, doc_indices, gains.value[buckets])
            return pa.StructArray.from_arrays(
                [
                    tokenized.counts,
                    np.bincount(doc_indices, minlength=len(weights)),
                    weights,
                ],
                names,
            )

        @arrow_udf("n_words long, n_features long, weight long")
        def weigh_batch(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    weigh_chunk(words.split(chunk, words.ALPHANUMERIC))
                    for chunk in words.chunk_texts(texts)
                ]
            )

        rows = packed(
            docs,
            sums=weigh_batch.asNondeterministic()("text"),
            noise=_gumbel_noise(seed),
        )
        results = {name: col("sums")[name] for name in names}
        return unpack_row(rows, results | {"score": col("sums.weight") + col("noise")})


def draw(scored: DataFrame, percent: int, min_words: int = 0) -> DataFrame:
    """Add a one-based `rank` to the top `percent` by `score` of the rows that have at least `min_words` words.

    The sample size is rounded down, and unselected rows get a null rank. Ties are broken by ascending `doc_id`, nulls
    last. Duplicate rows get consecutive ranks, so the cutoff may fall between them. Rows with a null `score` or
    `n_words` are ineligible, and empty input returns an empty DataFrame.

    Only the selected rows are sorted; the cutoff is found by counting. The input is materialized once with all its
    columns, so drop unneeded columns first.
    """
    if not 0 <= percent <= 100:
        raise SettingsError("percent must be from 0 to 100.")
    # Bitwise NOT reverses the score order without risking overflow.
    inverted_score = when(
        col("n_words") >= min_words, bitwise_not(col("score").cast("long"))
    )
    tiebreaker = coalesce(col("doc_id").cast("long"), lit(_MAX_DOC_ID))
    rows = stored(
        packed(
            scored,
            behind=inverted_score,
            tie=tiebreaker,
            copy=monotonically_increasing_id(),
        )
    )
    order_by = ["behind", "tie", "copy"]
    with cached(rows.select(order_by).dropna()) as keys:
        is_selected = _top_k_condition(
            keys, order_by, keys.count() * percent // 100
        ).eqNullSafe(True)
    unselected = rows.filter(~is_selected).select(
        "row", lit(None).cast("long").alias("rank")
    )
    return unpack_row(
        _with_global_rank(rows.filter(is_selected), order_by)
        .select("row", "rank")
        .union(unselected),
        {"rank": col("rank")},
    )


def _gumbel_noise(seed: int) -> Column:
    """Derive Gumbel noise from the first 32 bits of the SHA-256 of `seed:doc_id`."""
    digest = sha2(concat_ws("", lit(f"{seed}:"), col("doc_id").cast("string")), 256)
    uniform = (conv(substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    return floor(-UNITS_PER_NAT * ln(-ln(uniform)))


def _top_k_condition(keys: DataFrame, order_by: list[str], k: int) -> Column:
    """Build a predicate that matches exactly the first `k` rows when sorted by the integer columns in `order_by`.

    Binary-searches for a threshold on the first column with one exact count per step, which also tightens the bounds
    to values present in the data. If the cutoff falls among tied values, it recurses on the next column.
    """
    if not k:
        return lit(False)
    key, count_below = col(order_by[0]), 0
    low, high = keys.agg(F.min(key), F.max(key)).first()
    while low < high:
        in_lower_half = key <= (low + high) // 2
        count, lower_max, upper_min = keys.agg(
            count_if(in_lower_half),
            F.max(when(in_lower_half, key)),
            F.min(when(~in_lower_half, key)),
        ).first()
        if count == k:
            return in_lower_half
        low, high, count_below = (
            (upper_min, high, count) if count < k else (low, lower_max, count_below)
        )
    if len(order_by) == 1:
        return key <= low
    return (key < low) | (
        (key == low)
        & _top_k_condition(keys.filter(key == low), order_by[1:], k - count_below)
    )


def _with_global_rank(rows: DataFrame, order_by: list[str]) -> DataFrame:
    """Add a global `rank`: the row number within each range partition plus the row count of all earlier partitions."""
    # Range boundaries are sampled, so materialize the partitions to keep both reads consistent.
    partitioned = stored(
        rows.repartitionByRange(*order_by).withColumn("range", spark_partition_id())
    )
    offset = F.sum("count").over(Window.orderBy("range")) - col("count")
    partition_offsets = (
        partitioned.groupBy("range").count().select("range", offset.alias("ahead"))
    )
    local_rank = row_number().over(Window.partitionBy("range").orderBy(*order_by))
    return partitioned.join(broadcast(partition_offsets), "range").withColumn(
        "rank", col("ahead") + local_rank
    )
