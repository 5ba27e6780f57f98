"""Language identification using multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, lit, when

from plumbline.errors import SettingsError
from plumbline.llm import words
from plumbline.llm.frames import packed, text_or_empty, unpack_row
from plumbline.runtime import collect_at_most, create_small_dataframe
from plumbline.sources import files

UNDETERMINED = "und"
# The language-by-bucket matrix is broadcast. At four bytes per cell, this caps it at 256 MB.
MAX_MODEL_CELLS = 2**26

_PART_BYTES = 2**16
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes model with a log prior per language and a log-likelihood per language and n-gram bucket."""

    languages: list[str]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray
    longest_ngram: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        longest_ngram: int = 3,
        bucket_bits: int = 17,
        smoothing: float = 0.1,
    ) -> LanguageModel:
        """Train on every row that has a non-null `lang` and a letter in `text`. Rows are not deduplicated.

        Tasks pre-aggregate counts per language and bucket, so the data shuffled and collected is bounded by the model
        size. If no row qualifies, the model has no languages. Languages are never dropped: if the matrix would exceed
        `MAX_MODEL_CELLS`, `bucket_bits` is reduced to fit.
        """
        if not (longest_ngram >= 1 and 1 <= bucket_bits <= 24 and smoothing > 0):
            raise SettingsError(
                "longest_ngram must be 1 or more, bucket_bits from 1 to 24 and smoothing above 0."
            )
        labelled = docs.filter(col("lang").isNotNull() & _has_letter()).select(
            "lang", "text"
        )
        doc_counts = dict(
            sorted(
                collect_at_most(
                    labelled.groupBy("lang").count(),
                    MAX_MODEL_CELLS // 256,
                    "languages",
                )
            )
        )
        languages = list(doc_counts)
        bucket_bits = min(
            bucket_bits, (MAX_MODEL_CELLS // max(len(languages), 1)).bit_length() - 1
        )

        def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for language in pc.unique(batch["lang"]):
                    counts = np.zeros(2**bucket_bits, np.int64)
                    for texts in words.chunk_texts(
                        batch["text"].filter(pc.equal(batch["lang"], language))
                    ):
                        for buckets in _hash_ngrams_to_buckets(
                            texts, longest_ngram, bucket_bits
                        )[0]:
                            counts += np.bincount(buckets, minlength=len(counts) + 1)[
                                :-1
                            ]
                    nonzero_buckets = np.flatnonzero(counts)
                    cells = nonzero_buckets + languages.index(language.as_py()) * len(
                        counts
                    )
                    yield pa.record_batch(
                        {"cell": cells, "count": counts[nonzero_buckets]}
                    )

        totals = (
            labelled.mapInArrow(count_ngrams, "cell long, count long")
            .groupBy("cell")
            .sum("count")
            .toArrow()
        )
        counts = np.full((len(languages), 2**bucket_bits), smoothing, np.float64)
        counts.ravel()[totals[0].to_numpy()] += totals[1].to_numpy()
        log_likelihoods = np.log(counts / counts.sum(axis=1, keepdims=True))
        # N-grams unseen in every language carry no signal and must not favour the language with the least text.
        log_likelihoods[:, (counts == smoothing).all(axis=0)] = 0
        log_priors = np.log(
            np.array(list(doc_counts.values())) / max(sum(doc_counts.values()), 1)
        )
        return cls(
            languages, log_priors, log_likelihoods.astype(np.float32), longest_ngram
        )

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add `lang_pred`, the most likely language of each text, and `score`, its posterior probability.

        Texts that are null or contain no letter get "und" with score 0, as do all texts if the model has no languages.
        Ties go to the language that sorts first. Rows are scored independently, so ids and duplicates have no effect.
        Long texts are not truncated, and empty input produces empty output.
        """
        if not self.languages:
            return unpack_row(
                packed(docs), {"lang_pred": lit(UNDETERMINED), "score": lit(0.0)}
            )
        # Pad with a zero column for the sentinel bucket, which holds the n-grams that cross a text boundary.
        broadcast_matrix = docs.sparkSession.sparkContext.broadcast(
            np.pad(self.log_likelihoods, [(0, 0), (0, 1)])
        )
        log_priors = self.log_priors
        longest_ngram = self.longest_ngram
        bucket_bits = self.log_likelihoods.shape[1].bit_length() - 1

        @arrow_udf("language long, score double")
        def predict_language(texts: pa.Array) -> pa.Array:
            hashed_chunks = (
                _hash_ngrams_to_buckets(chunk, longest_ngram, bucket_bits)
                for chunk in words.chunk_texts(texts, _PART_BYTES)
            )
            log_joint = log_priors + np.concatenate(
                [
                    _compute_log_likelihoods(*chunk, broadcast_matrix.value)
                    for chunk in hashed_chunks
                ]
            )
            posterior = 1 / np.exp(
                log_joint - log_joint.max(axis=1, keepdims=True)
            ).sum(axis=1)
            return pa.StructArray.from_arrays(
                [log_joint.argmax(axis=1), posterior], ["language", "score"]
            )

        predictions = packed(
            docs,
            best=predict_language.asNondeterministic()("text"),
            has_letter=_has_letter(),
        )
        language = lit(self.languages)[col("best.language").cast("int")]
        output_cols = {
            "lang_pred": when(col("has_letter"), language).otherwise(UNDETERMINED),
            "score": when(col("has_letter"), col("best.score")).otherwise(0.0),
        }
        return unpack_row(predictions, output_cols)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the model to a new `folder`. Metadata is written last, so a partial write cannot be loaded."""
        matrix_df = create_small_dataframe(
            spark,
            list(enumerate(self.log_likelihoods)),
            "language int, likelihoods array<float>",
        )
        matrix_df.write.parquet(f"{folder}/matrix")
        hash_params = {
            "longest_ngram": self.longest_ngram,
            "buckets": self.log_likelihoods.shape[1],
        }
        metadata = {"languages": self.languages, "log_priors": self.log_priors.tolist()}
        files.write_json(spark, f"{folder}/model.json", metadata | hash_params)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> LanguageModel:
        """Load a model written by `save`."""
        metadata = files.read_json(spark, f"{folder}/model.json", "language model")
        table = spark.read.parquet(f"{folder}/matrix").toArrow().sort_by("language")
        matrix = (
            pc.list_flatten(table["likelihoods"])
            .to_numpy()
            .reshape(-1, metadata["buckets"])
        )
        return cls(
            metadata["languages"],
            np.array(metadata["log_priors"]),
            matrix,
            metadata["longest_ngram"],
        )


def _has_letter() -> Column:
    return text_or_empty().rlike(r"\p{L}")


def _hash_ngrams_to_buckets(
    texts: list[bytes], longest_ngram: int, bucket_bits: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return, for each n, the hash bucket of the n-gram at each character, along with the start offset of each text.

    Together these form a sparse text-by-bucket matrix. Texts are lowercased and padded with a space at both ends.
    N-grams that run past the end of a text go to a sentinel bucket.
    """
    padded = [f" {text.decode(errors='replace').lower()} " for text in texts]
    ends = np.cumsum([len(text) for text in padded])
    code_points = np.frombuffer(
        ("".join(padded) + " " * longest_ngram).encode("utf-32-le"), np.uint32
    )
    hashes = np.ones(ends[-1], np.uint32)
    ngram_buckets = []
    for shift in range(longest_ngram):
        hashes = (
            hashes ^ (hashes >> 15) ^ code_points[shift : shift + len(hashes)]
        ) * _HASH_MULTIPLIER
        buckets = (hashes >> (32 - bucket_bits)).astype(np.intp)
        buckets[np.maximum(ends[:, None] - 1 - np.arange(shift), 0)] = 2**bucket_bits
        ngram_buckets.append(buckets)
    return ngram_buckets, np.append(0, ends[:-1])


def _compute_log_likelihoods(
    ngram_buckets: list[np.ndarray], starts: np.ndarray, matrix: np.ndarray
) -> np.ndarray:
    """Return the log-likelihood of each text in each language."""
    char_scores = (
        sum(row.take(buckets) for buckets in ngram_buckets) for row in matrix
    )
    return np.column_stack(
        [np.add.reduceat(scores, starts, dtype=np.float64) for scores in char_scores]
    )
