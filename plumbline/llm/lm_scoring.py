"""Document scoring with a neural language model trained on the corpus, and with a unigram baseline."""

from __future__ import annotations

import copy
import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    explode,
    floor,
    ifnull,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    pmod,
    size,
    xxhash64,
)

from plumbline.errors import DataError, SettingsError
from plumbline.llm import words
from plumbline.llm.frames import (
    broadcast_object,
    salted_join,
    packed,
    stored,
    unpack_row,
)
from plumbline.llm.log_bilinear import LogBilinear
from plumbline.runtime import new_work_dir, scratch_space
from plumbline.sources import files

# Maximum number of frequent tokens whose counts are broadcast. All other counts are looked up with a join.
BROADCAST_TOKENS = 2**18
SMOOTHING = 0.5

# A token is a 64-bit hash. Its low bits hold its shape, which is a hash of only its first two bytes.
_NUM_SHAPES = 512
_END_TOKEN_ID = 0
_COUNT_CHUNK_BYTES = 2**22
_WEIGHTS_PER_SLICE = 4_096
_SCORE_SUMS_SCHEMA = (
    "n_tokens long, log_counts double, log_context double, rare array<long>"
)


@dataclass(frozen=True)
class Training:
    """Model and training hyperparameters.

    The `own_units` most frequent tokens that occur at least `min_count` times get their own embeddings of dimension
    `width`, and each token is predicted from the preceding `context` tokens. Each of the `epochs` is split into
    `rounds`, with `noise` negative samples per token and a learning `rate` that decays every round.
    """

    own_units: int = 16_000
    min_count: int = 5
    width: int = 16
    context: int = 3
    noise: int = 8
    rate: float = 0.6
    rounds: int = 4
    epochs: int = 1
    seed: int = 0

    def __post_init__(self) -> None:
        sizes = (
            self.min_count,
            self.width,
            self.context,
            self.noise,
            self.rate,
            self.rounds,
            self.epochs,
        )
        if not (
            min(sizes) > 0
            and self.width % 2 == 0
            and self.seed >= 0
            and 0 <= self.own_units < 2**16 - _NUM_SHAPES
        ):
            raise SettingsError(
                "Training needs positive sizes, an even width, and under 65,024 own units."
            )


class Vocabulary:
    """The vocabulary broadcast to every task: frequent tokens with their counts, and the token-to-unit mapping.

    A token without a dedicated unit shares the unit of its shape, in proportion to its smoothed count. Each shape also
    has one zero-count outcome that represents out-of-vocabulary tokens.
    """

    def __init__(self, counts: DataFrame, training: Training) -> None:
        count_bin = floor(16 * log2("count"))
        histogram = counts.groupBy(pmod("token", lit(_NUM_SHAPES)), count_bin).agg(
            count("*"), F.sum("count")
        )
        shapes, bins, distinct, totals = (
            column.to_numpy() for column in histogram.toArrow().columns
        )
        self.total = int(totals.sum())
        self.distinct = int(distinct.sum())

        exceeds_limit = np.cumsum(np.bincount(bins, distinct)[::-1]) > max(
            BROADCAST_TOKENS, training.own_units
        )
        frequent = counts.where(count_bin >= int(exceeds_limit.sum())).toArrow()
        frequent = frequent.sort_by([("count", "descending"), ("token", "ascending")])
        self.tokens = frequent["token"].to_numpy()
        self.counts = frequent["count"].to_numpy()

        token_masses = (
            self.counts[self.counts >= training.min_count][: training.own_units]
            + SMOOTHING
        )
        shape_masses = SMOOTHING + np.bincount(
            shapes, totals + SMOOTHING * distinct, _NUM_SHAPES
        )
        masses = np.append(
            shape_masses
            - np.bincount(
                self.tokens[: len(token_masses)] % _NUM_SHAPES,
                token_masses,
                _NUM_SHAPES,
            ),
            token_masses,
        )
        descending_order = np.argsort(-masses, kind="stable")
        self.masses = masses[descending_order]
        self._numbers = np.argsort(descending_order).astype(np.uint16)

    def look_up(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's index among the frequent tokens (-1 if absent) and its unit id."""
        indices = self._index.get_indexer(tokens)
        has_own_unit = (indices >= 0) & (indices < len(self.masses) - _NUM_SHAPES)
        return (
            indices,
            self._numbers[
                np.where(
                    has_own_unit, _NUM_SHAPES + indices, tokens & (_NUM_SHAPES - 1)
                )
            ],
        )

    def untrained(self, training: Training) -> LogBilinear:
        """Return an untrained model, which predicts the unigram distribution over units."""
        return LogBilinear(
            self.masses / self.masses.sum(),
            training.context,
            training.width,
            training.seed,
        )

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.tokens)


@dataclass(frozen=True)
class TextScorer:
    """Scores texts using a log-bilinear model and a distributed table with the `count` of every training `token`.

    Text is split on ASCII whitespace, A-Z is lowercased, and an end-of-text token is appended. A null or empty text
    therefore has one token. Long texts are not truncated.
    """

    counts: DataFrame
    vocabulary: Vocabulary
    model: LogBilinear
    training: Training

    @classmethod
    def fit(cls, docs: DataFrame, training: Training = Training()) -> TextScorer:
        """Count tokens and train on every row, including duplicates. Empty input produces a uniform model.

        In each round, every task trains a model replica on its own partition, and the replicas are averaged. Texts are
        partitioned and ordered by hash, so the model does not depend on file layout, core count or task retries.
        """
        texts = docs.select(
            xxhash64("doc_id", "text").alias("draw"), col("text").alias("text")
        )
        partial_counts = texts.select("text").mapInArrow(
            _count_tokens, "token long, count long"
        )
        counts = stored(
            partial_counts.groupBy("token").agg(F.sum("count").alias("count"))
        )
        vocabulary = Vocabulary(counts, training)
        # Both the number of replicas and the steps per replica grow with the corpus size.
        num_tasks = max(
            round(math.sqrt(vocabulary.total / training.rounds / 200_000)), 1
        )
        with scratch_space(docs.sparkSession):
            model, encoded = vocabulary.untrained(training), _encode_texts(
                texts, vocabulary, training.rounds
            )
            for turn in range(training.epochs * training.rounds):
                round_df = encoded.where(col("round") == turn % training.rounds)
                partitioned = round_df.repartitionById(
                    num_tasks, pmod(F.hash("draw"), lit(num_tasks))
                ).sortWithinPartitions("draw")
                model = _train_and_average(partitioned, model, training, turn)
        return cls(counts, vocabulary, model, training)

    def score(self, docs: DataFrame) -> DataFrame:
        """Replace `text` with `n_tokens`, `n_known` (tokens seen in training), `base_score`, `score` and `perplexity`.

        `score` is the model's log10 probability of the text, and `perplexity` is per token. `base_score` is the log10
        probability under a smoothed unigram model. Rows are scored independently of their ids, and empty input produces
        empty output. Texts are neither materialized nor shuffled; only their rare tokens are joined with the counts.
        """
        rows = packed(
            docs,
            sums=self._sums(docs.sparkSession),
            number=monotonically_increasing_id(),
        )
        rows = stored(rows.withColumn("row", col("row").withField("text", lit(""))))
        rare_tokens = rows.select("number", explode("sums.rare").alias("token"))
        rare_stats = (
            salted_join(rare_tokens, self.counts, "token", "number", "left")
            .groupBy("number")
            .agg(
                count("count").alias("known"),
                F.sum(log10(ifnull("count", lit(0)) + SMOOTHING)).alias("logs"),
            )
        )
        joined = rows.withColumn(
            "sums", col("sums").withField("rare", size("sums.rare"))
        )
        joined = joined.join(rare_stats.hint("merge"), "number", "left").fillna(
            0, ["known", "logs"]
        )

        n_tokens = col("sums.n_tokens")
        log_counts = col("sums.log_counts") + col("logs")
        smoothed_total = self.vocabulary.total + SMOOTHING * (
            self.vocabulary.distinct + 1
        )
        score = log_counts + col("sums.log_context")
        output_cols = {
            "n_tokens": n_tokens,
            "n_known": n_tokens - col("sums.rare") + col("known"),
            "base_score": log_counts - n_tokens * math.log10(smoothed_total),
            "score": score,
            "perplexity": F.pow(10.0, -score / n_tokens),
        }
        return unpack_row(joined, output_cols).drop("text")

    def save(self, folder: str) -> None:
        """Write the token counts, weights and hyperparameters to a new folder."""
        spark = self.counts.sparkSession
        weights = self.model.weights.flat()
        self.counts.write.parquet(f"{folder}/counts")
        table = pa.table({"place": np.arange(len(weights)), "weight": weights})
        spark.createDataFrame(table).coalesce(1).write.parquet(f"{folder}/weights")
        files.write_json(spark, f"{folder}/training.json", asdict(self.training))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> TextScorer:
        """Load a scorer written by `save`."""
        training = Training(
            **files.read_json(spark, f"{folder}/training.json", "text scorer")
        )
        counts, weights = (
            spark.read.parquet(f"{folder}/{name}") for name in ("counts", "weights")
        )
        vocabulary = Vocabulary(counts, training)
        model = vocabulary.untrained(training)
        model.weights = model.weights.filled(
            weights.toArrow().sort_by("place")["weight"].to_numpy()
        )
        return cls(counts, vocabulary, model, training)

    def _sums(self, spark: SparkSession) -> Column:
        """Return a struct column with the partial scores of each text.

        It holds the token count, the summed log counts of frequent tokens, the remaining `rare` tokens, and the model's
        context adjustment to the log counts of all tokens.
        """
        broadcast_state = broadcast_object(spark, (self.vocabulary, self.model))

        @arrow_udf(_SCORE_SUMS_SCHEMA)
        def compute_sums(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            vocabulary, model = broadcast_state.value
            for texts in batches:
                yield pa.concat_arrays(
                    [
                        _compute_score_sums(chunk, vocabulary, model)
                        for chunk in words.chunk_texts(texts)
                    ]
                )

        return compute_sums.asNondeterministic()("text")


def _tokenize(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated tokens of all texts and the token count of each text."""
    word_batch = words.split(texts, words.NON_WHITESPACE)
    hashes = word_batch.hashes() & ~np.uint64(_NUM_SHAPES - 1) | words.mix64(
        word_batch.heads() & 0xFFFF
    ) & (_NUM_SHAPES - 1)
    return (
        np.insert(hashes.view(np.int64), word_batch.bounds[1:], _END_TOKEN_ID),
        word_batch.counts + 1,
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in words.chunk_texts(batch["text"], _COUNT_CHUNK_BYTES):
            yield pa.record_batch(
                list(np.unique(_tokenize(chunk)[0], return_counts=True)),
                ["token", "count"],
            )


def _compute_score_sums(
    texts: list[bytes], vocabulary: Vocabulary, model: LogBilinear
) -> pa.StructArray:
    tokens, lengths = _tokenize(texts)
    (vocab_indices, units), starts = (
        vocabulary.look_up(tokens),
        np.cumsum(lengths) - lengths,
    )
    rare_positions = np.flatnonzero(vocab_indices < 0)
    log_counts = np.log10(np.append(vocabulary.counts + SMOOTHING, 1)[vocab_indices])
    log_context = (
        model.log_probabilities(units, model.histories(units, lengths))
        - np.log(vocabulary.masses)[units]
    )
    fields = {
        "n_tokens": lengths,
        "log_counts": np.add.reduceat(log_counts, starts),
        "log_context": np.add.reduceat(log_context, starts) / math.log(10),
        "rare": pa.ListArray.from_arrays(
            np.append(rare_positions.searchsorted(starts), len(rare_positions)),
            tokens[rare_positions],
        ),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _encode_texts(texts: DataFrame, vocabulary: Vocabulary, rounds: int) -> DataFrame:
    """Encode each text as `units` (two bytes per token) and materialize it as Parquet partitioned by `round`."""
    spark = texts.sparkSession
    broadcast_vocab = broadcast_object(spark, vocabulary)
    folder = new_work_dir(spark)

    @arrow_udf("binary")
    def encode_units(batch: pa.Array) -> pa.Array:
        chunks = map(_tokenize, words.chunk_texts(batch))
        return pa.concat_arrays(
            [
                words.to_binary_array(broadcast_vocab.value.look_up(tokens)[1], lengths)
                for tokens, lengths in chunks
            ]
        )

    encoded = texts.select(
        "draw",
        encode_units("text").alias("units"),
        pmod("draw", lit(rounds)).alias("round"),
    )
    encoded.write.partitionBy("round").parquet(folder)
    return spark.read.schema(encoded.schema).parquet(folder)


def _train_and_average(
    partitioned: DataFrame, model: LogBilinear, training: Training, turn: int
) -> LogBilinear:
    """Train a model replica on each partition, then average the replicas, weighted by token count.

    The averaging runs in Spark, with one group per slice of the weights.
    """
    broadcast_model = broadcast_object(partitioned.sparkSession, model)
    learning_rate = training.rate * (1 - turn / training.epochs / training.rounds)
    num_noise = training.noise
    seed = training.seed

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        replica = copy.deepcopy(broadcast_model.value)
        num_tokens = 0
        rng = None
        for batch in batches:
            rng = rng or np.random.default_rng(
                [seed, turn, batch["draw"][0].as_py() % 2**63]
            )
            for chunk in words.chunk_texts(batch["units"]):
                units = np.frombuffer(b"".join(chunk), np.uint16)
                lengths = np.array([len(encoded) // 2 for encoded in chunk])
                replica.train(
                    units,
                    replica.histories(units, lengths),
                    num_noise,
                    learning_rate,
                    rng,
                )
                num_tokens += len(units)
        if num_tokens:
            flat_weights = replica.weights.flat()
            slices = words.to_binary_array(
                flat_weights,
                np.bincount(np.arange(len(flat_weights)) // _WEIGHTS_PER_SLICE),
            )
            slice_ids = np.arange(len(slices))
            yield pa.record_batch(
                {
                    "slice": slice_ids,
                    "tokens": np.full_like(slice_ids, num_tokens),
                    "weights": slices,
                }
            )

    def average_slice(replicas: pa.Table) -> pa.Table:
        replicas = replicas.sort_by([("tokens", "ascending"), ("weights", "ascending")])
        weights = words.from_binary_array(replicas["weights"], np.float32).reshape(
            len(replicas), -1
        )
        mean = np.average(weights, axis=0, weights=replicas["tokens"].to_numpy())
        return pa.table(
            {
                "slice": replicas["slice"][:1],
                "weights": [mean.astype(np.float32).tobytes()],
            }
        )

    replicas = partitioned.mapInArrow(
        train_partition, "slice long, tokens long, weights binary"
    )
    slices = (
        replicas.groupBy("slice")
        .applyInArrow(average_slice, "slice long, weights binary")
        .toArrow()
        .sort_by("slice")
    )
    broadcast_model.unpersist()
    flat_weights = words.from_binary_array(slices["weights"], np.float32)
    trained = copy.copy(model)
    if not np.isfinite(flat_weights).all():
        raise DataError("Training the language model diverged; lower its rate.")
    trained.weights = (
        model.weights.filled(flat_weights) if len(flat_weights) else model.weights
    )
    return trained
