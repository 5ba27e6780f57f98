"""Feature preprocessing and ranking jobs. Transformations are fitted on sold homes and applied to the holdout set."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from plumbline.housing import FEATURES, RUN_SETTINGS
from plumbline.models.trees import forest_importances
from plumbline.operators import (
    encoding,
    feature_ranking,
    feature_scores,
    mutual_information,
)
from plumbline.operators.imputation import (
    FillValues,
    impute_missing,
    compute_medians,
    compute_modes,
)
from plumbline.operators.inputs import (
    all_inputs,
    complete_inputs,
    categorical_input_columns,
    numeric_input_columns,
)
from plumbline.operators.preprocessing import Preprocessor, PreprocessorModel
from plumbline.operators.profiling import top_n_per_measure
from plumbline.plans.run import Run
from plumbline.sources.tables import open_table, read_table

KEY = "home_id"
_TABLES = ("sold_homes", "holdout_homes")
_NUMERIC_INPUT_NAMES = dict(zip(numeric_input_columns(FEATURES), FEATURES.numeric))
_CATEGORICAL_INPUT_NAMES = dict(
    zip(categorical_input_columns(FEATURES), FEATURES.categorical)
)


def vectorize_features(spark: SparkSession, folder: str) -> DataFrame:
    """Encode complete holdout rows for the linear model, returning one row per non-zero scaled feature, with its name."""
    train_df, holdout_df = (
        complete_inputs(read_table(spark, folder, name), FEATURES) for name in _TABLES
    )
    encoded_df = encoding.learn_sparse_encoding(train_df, FEATURES).apply(
        holdout_df, KEY
    )
    return encoded_df.filter("value != 0").withColumnRenamed("value", "feature_value")


def preprocess_features(spark: SparkSession, folder: str) -> DataFrame:
    """Impute, standardise and encode all holdout rows with the preprocessing used by the cross-validated linear models."""
    train_df, holdout_df = _load_inputs(spark, folder)
    encoded_df = encoding.learn_filled_encoding(train_df, FEATURES).apply(
        holdout_df, KEY
    )
    return encoded_df.drop("value").withColumnRenamed("scaled_value", "feature_value")


def apply_saved_preprocessing(spark: SparkSession, folder: str) -> DataFrame:
    """Fit, save and reload the preprocessor, then apply it to all string-typed scoring requests, including incomplete ones."""
    path = Run.fresh(spark, RUN_SETTINGS).path("preprocessing")
    Preprocessor(FEATURES.numeric, FEATURES.categorical).fit(
        read_table(spark, folder, "sold_homes")
    ).save(path)

    preprocessor = PreprocessorModel.load(path)
    features = preprocessor.encoding.features
    preprocessed_df = preprocessor.transform(
        read_table(spark, folder, "score_requests")
    ).select(
        "request_id",
        *features.numeric,
        *(f"{name}_index" for name in features.categorical),
        "missing_cells",
    )
    return preprocessed_df.dropDuplicates(["request_id"]).withColumn(
        "encoded_feature_count", lit(preprocessor.encoded_count)
    )


def dummy_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Write the sales with city and state one-hot encoded, and return the indicator columns with their counts."""
    train_df = all_inputs(
        open_table(spark, folder, "sold_homes").spread(KEY).rows, FEATURES
    )
    run = Run.fresh(spark, RUN_SETTINGS)
    count_dfs = []
    for wide_df, indicators in encoding.indicator_tables(
        train_df, FEATURES, [KEY], keep=FEATURES.numeric
    ):
        count_dfs.append(
            encoding.indicator_counts(
                run.write(f"indicators/{len(count_dfs)}", wide_df).rows, indicators
            )
        )
    return reduce(DataFrame.union, count_dfs)


def standardize_numeric_features(spark: SparkSession, folder: str) -> DataFrame:
    """Convert the numeric features of the holdout set to z-scores."""
    train_df, holdout_df = _load_inputs(spark, folder)
    scaled_df = encoding.standardize(
        holdout_df,
        FEATURES,
        encoding.learn_scales(train_df, list(_NUMERIC_INPUT_NAMES)),
    )
    return scaled_df.select(KEY, *_NUMERIC_INPUT_NAMES).withColumnsRenamed(
        _NUMERIC_INPUT_NAMES
    )


def impute_median(spark: SparkSession, folder: str) -> DataFrame:
    """Impute missing numeric values in the holdout set with exact medians, and count the imputed values per row."""
    train_df, holdout_df = _load_inputs(spark, folder)
    (medians,) = compute_medians(train_df, FEATURES)
    with_null_counts_df = holdout_df.withColumn(
        "missing_cells",
        expr(" + ".join(f"int({name} IS NULL)" for name in _NUMERIC_INPUT_NAMES)),
    )
    imputed_df = impute_missing(
        with_null_counts_df, FEATURES, [FillValues(medians=medians)]
    )
    return imputed_df.select(
        KEY, *_NUMERIC_INPUT_NAMES, "missing_cells"
    ).withColumnsRenamed(_NUMERIC_INPUT_NAMES)


def impute_mode(spark: SparkSession, folder: str) -> DataFrame:
    """Impute blank cities and states in the holdout set with the mode, and flag the values that were blank."""
    train_df, holdout_df = _load_inputs(spark, folder)
    (modes,) = compute_modes(train_df, FEATURES)
    blank_flags = {
        f"{source_name}_was_blank": col(name) == ""
        for name, source_name in _CATEGORICAL_INPUT_NAMES.items()
    }
    imputed_df = impute_missing(
        holdout_df.withColumns(blank_flags), FEATURES, [FillValues(modes=modes)]
    )
    return (
        imputed_df.select(KEY, *_CATEGORICAL_INPUT_NAMES, *blank_flags)
        .replace("", None)
        .withColumnsRenamed(_CATEGORICAL_INPUT_NAMES)
    )


def f_regression_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each numeric feature, city and state by its univariate regression F-statistic against price."""
    return feature_scores.f_scores(_load_complete_sales(spark, folder), FEATURES)


def mutual_information_binned(spark: SparkSession, folder: str) -> DataFrame:
    """Score each feature by its exact mutual information with price, using 16 equal-frequency bins."""
    return mutual_information.binned_information(
        _load_complete_sales(spark, folder), FEATURES
    )


def mutual_information_knn(spark: SparkSession, folder: str) -> DataFrame:
    """Score each feature by a k-nearest-neighbour estimate of its mutual information with price, without binning."""
    train_df = _load_complete_sales(spark, folder)
    return mutual_information.neighbour_information(
        train_df, FEATURES, [KEY], RUN_SETTINGS.model.seed
    )


def forest_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Rank features by importance (share of total error reduction) in a 300-tree random forest."""
    forest_settings = RUN_SETTINGS.review.importance_forest
    return forest_importances(
        _load_complete_sales(spark, folder),
        FEATURES,
        forest_settings,
        RUN_SETTINGS.model.seed,
    )


def feature_consensus_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Select the 20 features with the best mean rank across F-statistic and binned mutual information."""
    scores_df = feature_ranking.univariate_scores(
        _load_complete_sales(spark, folder), FEATURES
    )
    return feature_ranking.consensus_shortlist(scores_df)


def top_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten features by F-statistic and, separately, by binned mutual information."""
    scores_df = feature_ranking.univariate_scores(
        _load_complete_sales(spark, folder), FEATURES
    )
    method_scores_df = scores_df.withColumnRenamed("f_score", "f_regression")
    ranked_df = top_n_per_measure(
        method_scores_df, ["f_regression", "mutual_information"], "feature"
    )
    return ranked_df.selectExpr("ranking AS method", "place", "feature", "score")


def _load_inputs(spark: SparkSession, folder: str) -> list[DataFrame]:
    return [all_inputs(read_table(spark, folder, name), FEATURES) for name in _TABLES]


def _load_complete_sales(spark: SparkSession, folder: str) -> DataFrame:
    return complete_inputs(read_table(spark, folder, "sold_homes"), FEATURES)
