"""Random forest and gradient-boosted tree regressors, trained on binned features and scored with MLlib."""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Sequence
from contextlib import closing
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
from pyspark.ml.feature import Bucketizer, VectorAssembler
from pyspark.ml.regression import GBTRegressionModel, RandomForestRegressionModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    desc,
    expr,
    format_string,
    lit,
    pmod,
    posexplode,
    xxhash64,
)

from plumbline.errors import TooFewRowsError
from plumbline.functions.histograms import Binning, BoostingStep
from plumbline.functions.names import quoted
from plumbline.models.ensembles import VECTOR_COLUMN, Ensemble, to_spark_ensemble
from plumbline.models.growing import (
    CACHED_EVERY,
    INDICATORS,
    NUMBERS,
    STORED_EVERY,
    TreeGrower,
    Residuals,
)
from plumbline.models.linear import PREDICTION_COLUMN
from plumbline.operators.columns import (
    column_name_at,
    unpivot_columns,
    with_columns_evaluated_once,
)
from plumbline.operators.encoding import indicator_numbers, with_indicator_vector
from plumbline.operators.inputs import (
    LABEL,
    categorical_input_columns,
    numeric_input_columns,
)
from plumbline.operators.levels import LevelTable, value_columns
from plumbline.operators.ordering import with_running_total
from plumbline.operators.quantiles import split_points
from plumbline.runtime import (
    checkpoint,
    run_in_parallel,
    create_small_dataframe,
    temporary_checkpoint,
)
from plumbline.settings import FOREST, Features, ForestSettings, ModelSettings
from plumbline.sources import files

# Smooth each level's mean towards the global mean, as if the level had this many extra rows at the global mean.
_SMOOTHING_ROWS = 10
_NUM_FOLDS = 5
# The partition count depends only on the row count: up to _FEW_TASKS small partitions, then large ones beyond that.
SMALL_TASK_ROWS = 4_000
_LARGE_TASK_ROWS = 1_000_000
_FEW_TASKS = 8


@dataclass(frozen=True)
class TargetEncoder:
    """Encodes a categorical feature as the smoothed target mean of its level. Unseen levels get the global mean.

    Ordering levels by target mean lets a single split separate many of them, at the same cost for any cardinality.
    """

    train_rows: int
    overall: float
    by_level: LevelTable

    def join(self, df: DataFrame, features: Features) -> DataFrame:
        """Add the target encoding of each categorical feature as `value_columns`."""
        means = {
            name: coalesce(name, lit(self.overall)) for name in value_columns(features)
        }
        return with_columns_evaluated_once(self.by_level.join(df, features), means)


@dataclass(frozen=True)
class OutOfFoldTargetEncoder:
    """Pairs a target encoder fitted on all training data (`whole`), for scoring, with an out-of-fold one for training.

    A training row is encoded with its level's mean over the other folds. Otherwise its own target would leak into
    the feature, and the trees would treat rare levels as the strongest predictor.
    """

    whole: TargetEncoder
    without_fold: TargetEncoder

    @classmethod
    def learn(cls, df: DataFrame, features: Features) -> OutOfFoldTargetEncoder:
        """Fit on complete, labelled rows in one scan. Means are rounded to ten digits to be independent of summation order."""
        # The constant column at position 0 yields the global totals.
        unpivoted_df = unpivot_columns(
            _with_fold(df, features),
            [lit(""), *categorical_input_columns(features)],
            LABEL,
            "_fold",
        )
        aggregates = (count("*").alias("rows"), F.sum(LABEL).alias("sum"))
        level_window = Window.partitionBy("position", "value")
        fold_stats_df = unpivoted_df.groupBy("position", "value", "_fold").agg(
            *aggregates
        )
        stats_df = checkpoint(
            fold_stats_df.withColumns(
                {
                    f"all_{name}": F.sum(name).over(level_window)
                    for name in ("rows", "sum")
                }
            )
        )
        train_rows, label_sum = stats_df.filter("position = 0").select(
            "all_rows", "all_sum"
        ).first() or (0, 0.0)
        if train_rows < 2:
            raise TooFewRowsError
        global_mean = float(f"{label_sum / train_rows:.9e}")

        def build_encoder(level_expr: str, rows: str, sum_expr: str) -> TargetEncoder:
            smoothed_mean = (expr(sum_expr) + _SMOOTHING_ROWS * global_mean) / (
                expr(rows) + _SMOOTHING_ROWS
            )
            means_df = stats_df.select(
                col("position") - 1,
                expr(level_expr),
                format_string("%.9e", smoothed_mean),
            )
            levels_df = (
                means_df.toDF("position", "level", "value")
                .filter("position >= 0")
                .distinct()
            )
            return TargetEncoder(
                train_rows, global_mean, LevelTable.of_rows(levels_df, features)
            )

        build_full = partial(build_encoder, "value", "all_rows", "all_sum")
        build_out_of_fold = partial(
            build_encoder, "concat(_fold, value)", "all_rows - rows", "all_sum - sum"
        )
        return cls(*run_in_parallel(df.sparkSession, [build_full, build_out_of_fold]))

    def join(self, df: DataFrame, features: Features) -> DataFrame:
        """Add out-of-fold target encodings to training rows as `value_columns`."""
        fold_prefixed_levels = {
            name: concat("_fold", name) for name in categorical_input_columns(features)
        }
        prefixed_df = (
            _with_fold(df, features).withColumns(fold_prefixed_levels).drop("_fold")
        )
        return self.without_fold.join(prefixed_df, features)


@dataclass(frozen=True)
class OneHotLevelEncoder:
    """One-hot encodes categoricals with a sparse indicator per non-blank training level. Blank or unseen levels are all zeros."""

    numbers: LevelTable

    @classmethod
    def learn(cls, df: DataFrame, features: Features) -> OneHotLevelEncoder:
        """Assign an index to each categorical level in `df`."""
        return cls(indicator_numbers(df, features))

    def with_vector(self, df: DataFrame, features: Features) -> DataFrame:
        """Add `VECTOR_COLUMN`: the numeric features followed by the one-hot indicators in index order."""
        return with_indicator_vector(
            df, features, self.numbers, numeric_input_columns(features), VECTOR_COLUMN
        )

    def with_arrays(self, df: DataFrame, features: Features) -> DataFrame:
        """Add the encoded features as the `NUMBERS` and `INDICATORS` arrays used for tree training."""
        return _with_feature_arrays(
            self.numbers.join(df, features),
            numeric_input_columns(features),
            value_columns(features),
        )


@dataclass(frozen=True)
class TreeRegressor:
    """A random forest or boosted ensemble on numeric and target-encoded features, with predictions offset by `base`.

    If `edges` is set, it holds the lower bin edges and the trees were trained on bin indices.
    """

    level_means: TargetEncoder
    ensemble: Ensemble
    base: float = 0.0
    edges: Sequence[Sequence[float]] = ()

    @classmethod
    def fit(
        cls, df: DataFrame, features: Features, settings: ModelSettings
    ) -> TreeRegressor:
        """Train the ensemble specified by `settings` on complete, labelled rows."""
        encoder = OutOfFoldTargetEncoder.learn(df, features)

        def encode(rows: DataFrame) -> DataFrame:
            return with_arrays(encoder.join(rows, features), features)

        with temporary_checkpoint(
            with_deterministic_layout(df, encode, encoder.whole.train_rows)
        ) as vectors:
            return cls(encoder.whole, grow(vectors, settings))

    @property
    def train_rows(self) -> int:
        """The number of training rows."""
        return self.level_means.train_rows

    def encoded_count(self, features: Features) -> int:
        """Return the number of encoded features, one per feature column."""
        return len(features.columns)

    def encoded_names(self, features: Features) -> list[str]:
        """Return the names of the encoded features."""
        return list(features.columns)

    def fits(self, features: Features) -> bool:
        """Return whether the model's total and categorical feature counts match `features`."""
        feature_counts = (
            self.ensemble.numFeatures,
            len(self.level_means.by_level.counts),
        )
        return feature_counts == (len(features.columns), len(features.categorical))

    def predict(self, df: DataFrame, features: Features) -> DataFrame:
        """Add `PREDICTION_COLUMN` to rows with no missing inputs."""
        predictions_df = self.ensemble.transform(
            with_vector(self.level_means.join(df, features), features, self.edges)
        )
        return predictions_df.withColumn(
            PREDICTION_COLUMN, col(PREDICTION_COLUMN) + self.base
        ).drop(VECTOR_COLUMN)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the ensemble in MLlib format, along with the target encoder."""
        self.ensemble.save(f"{folder}/trees")
        encoder_state = vars(self.level_means) | {
            "by_level": self.level_means.by_level.save(folder)
        }
        metadata = {
            "boosted": isinstance(self.ensemble, GBTRegressionModel),
            "base": self.base,
            "level_means": encoder_state,
        }
        files.write_json(
            spark, f"{folder}/ensemble.json", metadata | {"edges": self.edges}
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> TreeRegressor:
        """Load a model written by `save`."""
        metadata = files.read_json(spark, f"{folder}/ensemble.json", "model's ensemble")
        model_class = (
            GBTRegressionModel if metadata["boosted"] else RandomForestRegressionModel
        )
        encoder_state = metadata["level_means"]
        encoder = TargetEncoder(
            **encoder_state
            | {"by_level": LevelTable.load(spark, folder, encoder_state["by_level"])}
        )
        return cls(
            encoder,
            model_class.load(f"{folder}/trees"),
            metadata["base"],
            metadata.get("edges", ()),
        )


def vector_columns(features: Features) -> list[str]:
    """Return the numeric column names followed by the target-encoded column names."""
    return [*numeric_input_columns(features), *value_columns(features)]


def with_vector(
    rows: DataFrame, features: Features, edges: Sequence[Sequence[float]] = ()
) -> DataFrame:
    """Assemble `VECTOR_COLUMN` from `vector_columns`, or from their bin indices if `edges` is given."""
    rows, columns = _bin_features(rows, features, edges)
    return VectorAssembler(inputCols=columns, outputCol=VECTOR_COLUMN).transform(rows)


def with_arrays(
    rows: DataFrame, features: Features, edges: Sequence[Sequence[float]] = ()
) -> DataFrame:
    """Add the features of `with_vector` in the tree training format: a `NUMBERS` array and empty `INDICATORS`."""
    return _with_feature_arrays(*_bin_features(rows, features, edges))


def estimate_cache_bytes(rows: int, features: Features) -> int:
    """Estimate the peak cache size of a fit: two rounds' worth of each row's label and per-feature bin codes."""
    return 2 * rows * (8 + 4 * len(features.columns))


def layout_partition_count(rows: int) -> int:
    """Return the number of partitions `with_deterministic_layout` uses for the given row count."""
    return max(
        math.ceil(rows / _LARGE_TASK_ROWS),
        min(math.ceil(rows / SMALL_TASK_ROWS), _FEW_TASKS),
    )


def with_deterministic_layout(
    df: DataFrame, encode: Callable[[DataFrame], DataFrame], rows: int, *keep: str
) -> DataFrame:
    """Return feature arrays and labels, partitioned and sorted by row hash. `rows` is the input row count.

    Bootstrap samples are drawn by position, so this makes them reproducible across file layouts, core counts and retries.
    """
    num_partitions = layout_partition_count(rows)
    hashed_df = with_columns_evaluated_once(
        df, {"_draw": xxhash64(*map(quoted, df.columns))}
    )
    vectors = encode(hashed_df).select("_draw", NUMBERS, INDICATORS, LABEL, *keep)
    partitioned_df = vectors.repartitionById(
        num_partitions, pmod("_draw", lit(num_partitions)).cast("int")
    )
    return partitioned_df.sortWithinPartitions("_draw").drop("_draw")


def grow(vectors: DataFrame, settings: ModelSettings) -> Ensemble:
    """Train an ensemble on checkpointed `with_deterministic_layout` output. The first boosted tree has weight 1."""
    spark = vectors.sparkSession
    params = settings.forest if settings.name == FOREST else settings.boosting
    binning = _binning(vectors, params.bins)
    grower = TreeGrower(vectors, binning, params, vectors.rdd.getNumPartitions())
    if settings.name != FOREST:
        trees, steps, weights = (
            [],
            [],
            [1.0] + [params.learning_rate] * (params.rounds - 1),
        )
        with closing(Residuals(grower.blocks())) as residuals:
            for round_no, weight in enumerate(weights, 1):
                trees += grower.trees(residuals.blocks, steps=steps)
                steps, should_checkpoint = [
                    *steps,
                    BoostingStep(trees[-1], params.depth, weight),
                ], round_no % STORED_EVERY == 0
                if round_no < params.rounds and (
                    should_checkpoint or len(steps) == CACHED_EVERY
                ):
                    residuals.move_to(
                        grower.less(residuals.blocks, steps), should_checkpoint
                    )
                    steps = []
        return to_spark_ensemble(spark, GBTRegressionModel, trees, weights, binning)

    with temporary_checkpoint(grower.blocks()) as blocks:
        trees = grower.trees(blocks, params.trees, settings.seed)
    # A bootstrap sample of a tiny dataset can be empty. Such trees fall back to predicting the mean label.
    if empty_trees := [tree for tree in trees if not tree["count"][0]]:
        row_count, label_sum = vectors.agg(count("*"), F.sum(LABEL)).first()
        for tree in empty_trees:
            tree["count"], tree["sum"] = row_count, label_sum
    return to_spark_ensemble(
        spark, RandomForestRegressionModel, trees, [1.0] * len(trees), binning
    )


def forest_importances(
    df: DataFrame, features: Features, settings: ForestSettings, seed: int
) -> DataFrame:
    """Return `feature`, `importance` and rank (`place`) for each numeric feature and 'column_level' indicator.

    Importance is the feature's share of a tree's reduction in squared error, averaged over the trees.
    """
    spark = df.sparkSession
    encoder = OneHotLevelEncoder.learn(df, features)
    row_count = df.count()
    slot_importances = []
    if row_count > 1:
        encode = partial(encoder.with_arrays, features=features)
        with temporary_checkpoint(
            with_deterministic_layout(df, encode, row_count)
        ) as vectors:
            importances = grow(
                vectors, ModelSettings(FOREST, seed, forest=settings)
            ).featureImportances
        slot_importances = list(
            zip(importances.indices.tolist(), importances.values.tolist())
        )
    numeric_df = create_small_dataframe(
        spark, list(enumerate(features.numeric)), "slot int, feature string"
    )
    levels_df = encoder.numbers.rows.select(
        (col("value") + len(features.numeric) - 1).cast("int"),
        concat_ws("_", column_name_at(features.categorical), "level"),
    )
    scored_df = numeric_df.union(levels_df).join(
        create_small_dataframe(spark, slot_importances, "slot int, importance double"),
        "slot",
        "left",
    )
    ranked_df = with_running_total(
        scored_df.fillna(0.0, ["importance"]), [], [desc("importance"), "feature"]
    )
    return ranked_df.selectExpr("feature", "importance", "int(before + 1) AS place")


def _bin_features(
    rows: DataFrame, features: Features, edges: Sequence[Sequence[float]]
) -> tuple[DataFrame, list[str]]:
    columns = vector_columns(features)
    if edges:
        # MLlib requires at least two bins, even for a constant feature.
        splits = [
            [-math.inf, *(feature_edges or [sys.float_info.max]), math.inf]
            for feature_edges in edges
        ]
        bucketizer = Bucketizer(
            splitsArray=splits,
            inputCols=columns,
            outputCols=[f"{name}_bin" for name in columns],
        )
        # Clear the metadata: Bucketizer marks its output as categorical, so trees would ignore the bin order.
        ordinal_cols = (
            col(name).alias(f"{name}_no", metadata={"ml_attr": {}})
            for name in bucketizer.getOutputCols()
        )
        rows, columns = bucketizer.transform(rows).select("*", *ordinal_cols), [
            f"{name}_bin_no" for name in columns
        ]
    return rows, columns


def _with_feature_arrays(
    rows: DataFrame, numbers: Sequence[str], indicators: Sequence[str] = ()
) -> DataFrame:
    indicator_indices = array(*(coalesce(name, lit(0)) for name in indicators)).cast(
        "array<int>"
    )
    return rows.withColumns({NUMBERS: array(*numbers), INDICATORS: indicator_indices})


def _binning(vectors: DataFrame, bins: int) -> Binning:
    numeric_df, indicators_df = (
        vectors.select(posexplode(name).alias("position", "value"))
        for name in (NUMBERS, INDICATORS)
    )
    max_indices = [
        max_index
        for _, max_index in sorted(
            indicators_df.groupBy("position").max("value").collect()
        )
    ]
    return Binning(
        [np.array(splits) for splits in split_points(numeric_df, bins)],
        list(accumulate(max_indices, max)),
    )


def _with_fold(df: DataFrame, features: Features) -> DataFrame:
    """Add a single-digit `_fold`, hashed from the row's values so that duplicates share a fold and cannot leak the target."""
    fold = pmod(
        xxhash64(
            *numeric_input_columns(features),
            *categorical_input_columns(features),
            LABEL,
        ),
        lit(_NUM_FOLDS),
    )
    return with_columns_evaluated_once(df, {"_fold": fold.cast("string")})
