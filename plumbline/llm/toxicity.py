"""Toxicity scoring with gradient-boosted trees over dense text features, calibrated by isotonic regression."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrow_udf,
    broadcast,
    col,
    lit,
    pmod,
    when,
    xxhash64,
)

from plumbline.errors import ArtifactError, SettingsError
from plumbline.llm import toxicity_features, words
from plumbline.llm.frames import packed, stored, text_or_empty, lookup_texts, unpack_row
from plumbline.runtime import checkpoint, collect_at_most, create_small_dataframe
from plumbline.sources import files

_FOLDS, _CALIBRATION_FOLD = 5, 0
# Smoothing prior (non-toxic evidence added to every term) and the minimum number of toxic documents per term.
_PRIOR_EVIDENCE, _LEAST_TOXIC_DOCUMENTS = 2.5, 2
_ROWS_PER_TASK = 20_000


@dataclass(frozen=True)
class Lexicon:
    """Sorted word and stem hashes with their weights. Row `f` of `weights` excludes fold `f`; the last uses all folds."""

    terms: np.ndarray
    weights: np.ndarray

    @classmethod
    def learn(
        cls, examples_df: DataFrame, listed_words: Sequence[str], max_terms: int
    ) -> Lexicon:
        """Weight terms by the toxic fraction of their evidence and keep those that reach the lowest severity tier.

        Raises an error if more than `max_terms` terms qualify.
        """
        counts_df = examples_df.mapInArrow(
            _count_terms,
            "term long, documents long, evidence double, fold int, toxic int",
        )
        fold_stats_df = counts_df.groupBy("term", "fold").agg(
            F.sum(col("documents") * col("toxic")).alias("documents"),
            F.sum(col("evidence") * col("toxic")).alias("toxic"),
            F.sum("evidence").alias("all"),
        )

        def out_of_fold_weight(fold: int) -> Column:
            toxic_docs, toxic_evidence, total_evidence = (
                F.sum(when(col("fold") != fold, col(name)))
                for name in ("documents", "toxic", "all")
            )
            return when(
                toxic_docs >= _LEAST_TOXIC_DOCUMENTS,
                toxic_evidence / (total_evidence + _PRIOR_EVIDENCE),
            ).otherwise(0.0)

        weights_df = fold_stats_df.groupBy("term").agg(
            array(*map(out_of_fold_weight, range(_FOLDS + 1))).alias("weights")
        )
        toxic_terms_df = weights_df.filter(
            array_max("weights") >= min(toxicity_features.SEVERITY_TIERS.values())
        )
        term_weights = {0: [0.0] * (_FOLDS + 1)} | dict(
            collect_at_most(
                toxic_terms_df, max_terms, "toxic terms; raise lexicon_size"
            )
        )
        term_weights |= dict.fromkeys(
            toxicity_features.hash_word_terms(listed_words).tolist(),
            [1.0] * (_FOLDS + 1),
        )
        terms = sorted(term_weights)
        return cls(
            np.array(terms),
            np.array([term_weights[term] for term in terms], np.float32).T,
        )

    def features(self, spark: SparkSession, fold: Column | None = None) -> Column:
        """Build the feature vector for the `text` column, using out-of-fold weights if `fold` is given."""
        lexicon_bc = spark.sparkContext.broadcast(
            (self.terms, self.weights[-1:] if fold is None else self.weights)
        )

        @arrow_udf("array<double>")
        def extract_features(texts: pa.Array, lexicon_ids: pa.Array) -> pa.Array:
            rows = []
            for chunk in words.chunk_texts(texts):
                chunk_lexicon_ids = lexicon_ids.slice(len(rows), len(chunk)).to_numpy()
                rows.extend(
                    toxicity_features.extract_dense_features(
                        chunk, *lexicon_bc.value, chunk_lexicon_ids
                    )
                )
            return pa.array(rows, pa.list_(pa.float64()))

        return array_to_vector(
            extract_features.asNondeterministic()(
                "text", lit(0) if fold is None else fold
            )
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and a calibrated tree classifier that maps its features to a toxicity probability."""

    lexicon: Lexicon
    classifier: PipelineModel | None

    @classmethod
    def fit(
        cls,
        docs_df: DataFrame,
        labels_df: DataFrame,
        listed_words: Sequence[str] = (),
        max_examples: int = 10_000,
        lexicon_size: int = 1_000_000,
        rounds: int = 30,
        seed: int = 0,
    ) -> ToxicityModel:
        """Train on at most `max_examples` documents, sampled by hash from `labels_df` (`doc_id`, `toxic` as 0 or 1).

        The lexicon is learned from these examples, so it works for any language; `listed_words` are added at full
        weight. It keeps every term that reaches the lowest severity tier. Because it is broadcast, more than
        `lexicon_size` such terms raise an error. Training features are computed out of fold to avoid label leakage.
        Four of the five folds train the trees, and the remaining fold is held out for calibration.

        Null labels and labels without a matching document are ignored. Identical texts are deduplicated and count as
        toxic if any of their labels is toxic. If the training folds are empty, the model scores every text 0.
        """
        if min(max_examples, lexicon_size, rounds) < 1:
            raise SettingsError(
                "max_examples, lexicon_size and rounds must be positive."
            )
        spark = docs_df.sparkSession
        examples_df = _build_training_examples(docs_df, labels_df, max_examples, seed)
        lexicon = Lexicon.learn(examples_df, listed_words, lexicon_size)

        # Partition and sort by hash only, so the trees do not depend on the file layout or the cluster.
        num_partitions = 1 + examples_df.count() // _ROWS_PER_TASK
        sort_key = xxhash64("text").alias("order")
        features_df = examples_df.select(
            sort_key,
            "fold",
            "toxic",
            lexicon.features(spark, col("fold")).alias("features"),
        )
        partitioned_df = features_df.repartitionById(
            num_partitions, pmod("order", lit(num_partitions)).cast("int")
        )
        features_df = checkpoint(partitioned_df.sortWithinPartitions("order"))
        train_df = features_df.filter(col("fold") != _CALIBRATION_FOLD)
        if train_df.isEmpty():
            return cls(lexicon, None)
        gbt_model = GBTClassifier(
            labelCol="toxic",
            maxIter=rounds,
            maxDepth=3,
            maxBins=64,
            stepSize=0.2,
            minInstancesPerNode=3,
            seed=seed,
        ).fit(train_df)

        holdout_df = gbt_model.transform(
            features_df.filter(col("fold") == _CALIBRATION_FOLD)
        )
        # The two endpoints keep the calibration curve defined when the fold is empty or has only one class.
        endpoints_df = create_small_dataframe(
            spark, [(0.0, 0), (1.0, 1)], "raw double, toxic int"
        )
        calibration_df = endpoints_df.union(
            holdout_df.select(vector_to_array("probability")[1], "toxic")
        )
        calibrator = IsotonicRegression(
            featuresCol="raw", labelCol="toxic", predictionCol="score"
        ).fit(calibration_df)
        return cls(
            lexicon,
            PipelineModel(
                [gbt_model, calibrator.setFeaturesCol("probability").setFeatureIndex(1)]
            ),
        )

    def score(self, docs_df: DataFrame, threshold: float = 0.7) -> DataFrame:
        """Add `score`, the probability that the text is toxic, and `predicted`, which is 1 if `score >= threshold`.

        Requires no shuffle. Null texts are scored as empty strings, and long texts are not truncated. Rows are
        scored independently, so ids and duplicates have no effect, and an empty input gives an empty output.
        """
        if self.classifier is None:
            scored_df = packed(docs_df, score=lit(0.0))
        else:
            scored_df = self.classifier.transform(
                packed(docs_df, features=self.lexicon.features(docs_df.sparkSession))
            )
        return unpack_row(
            scored_df,
            {
                "score": col("score"),
                "predicted": (col("score") >= threshold).cast("int"),
            },
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory. Metadata is written last, so a partial write cannot be loaded."""
        lexicon_rows = list(
            zip(self.lexicon.terms.tolist(), self.lexicon.weights.T.tolist())
        )
        create_small_dataframe(
            spark, lexicon_rows, "term long, weights array<float>"
        ).write.parquet(f"{path}/lexicon")
        if self.classifier is not None:
            self.classifier.save(f"{path}/classifier")
        metadata = {
            "features": toxicity_features.FEATURES,
            "has_classifier": self.classifier is not None,
        }
        files.write_json(spark, f"{path}/model.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ToxicityModel:
        """Read what `save` wrote. A model that was grown on other features is refused."""
        metadata = files.read_json(spark, f"{path}/model.json", "toxicity model")
        if metadata.get("features") != list(toxicity_features.FEATURES):
            raise ArtifactError(
                f"The toxicity model at {path} was grown on other features."
            )
        lexicon_table = spark.read.parquet(f"{path}/lexicon").toArrow().sort_by("term")
        lexicon = Lexicon(
            lexicon_table["term"].to_numpy(),
            np.array(lexicon_table["weights"].to_pylist(), np.float32).T,
        )
        return cls(
            lexicon,
            (
                PipelineModel.load(f"{path}/classifier")
                if metadata["has_classifier"]
                else None
            ),
        )


def _build_training_examples(
    docs_df: DataFrame, labels_df: DataFrame, max_examples: int, seed: int
) -> DataFrame:
    """Sample labelled texts, deduplicate them and assign each to a `fold`."""
    valid_labels_df = labels_df.filter(col("toxic").isNotNull()).join(
        docs_df.select("doc_id"), "doc_id", "left_semi"
    )
    valid_labels_df = valid_labels_df.select(
        "doc_id", (col("toxic").cast("int") > 0).cast("int").alias("toxic")
    )
    sample_df = stored(
        valid_labels_df.orderBy(xxhash64(lit(seed), "doc_id"), "toxic").limit(
            max_examples
        )
    )
    labelled_df = lookup_texts(docs_df, sample_df.select("doc_id")).join(
        broadcast(sample_df), "doc_id"
    )
    deduplicated_df = labelled_df.groupBy(text_or_empty().alias("text")).agg(
        F.max("toxic").alias("toxic")
    )
    return stored(
        deduplicated_df.withColumn("fold", pmod(F.hash(lit(seed), "text"), lit(_FOLDS)))
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for fold, toxic in set(zip(batch["fold"], batch["toxic"])):
            group_mask = pc.and_(
                pc.equal(batch["fold"], fold), pc.equal(batch["toxic"], toxic)
            )
            for texts in words.chunk_texts(batch["text"].filter(group_mask)):
                terms = toxicity_features.compute_term_evidence(texts).select(
                    ["term", "documents", "evidence"]
                )
                terms = terms.append_column("fold", pa.repeat(fold, len(terms)))
                yield from terms.append_column(
                    "toxic", pa.repeat(toxic, len(terms))
                ).to_batches()
