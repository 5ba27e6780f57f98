"""Descriptive statistics, train/test splits and cross-validation folds for the model-ready sales."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from plumbline.functions.numbers import is_finite
from plumbline.housing import FEATURES, MODEL_NUMERIC_COLUMNS, RUN_SETTINGS
from plumbline.operators import correlation, profiling, sketches, splitting
from plumbline.plans import data_stages
from plumbline.plans.business_review import TARGET_BINS
from plumbline.plans.run import Run
from plumbline.sources.tables import open_table, read_table


def describe_numeric_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Return the count, mean, standard deviation, min, max and exact percentiles of each numeric feature and price."""
    return profiling.describe(
        read_table(spark, folder, "sold_homes"), MODEL_NUMERIC_COLUMNS
    )


def approx_numeric_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate the numeric columns' percentiles in one scan, for tables where exact percentiles are too expensive."""
    homes_df = open_table(spark, folder, "sold_homes").spread("home_id").rows
    return sketches.estimate_percentiles(
        homes_df, MODEL_NUMERIC_COLUMNS, profiling.DEFAULT_PERCENTILES
    )


def feature_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Return the type, missing value count and exact distinct count of each model feature."""
    return profiling.profile_features(read_table(spark, folder, "sold_homes"), FEATURES)


def price_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sale count, exact median price and mean price per city."""
    homes_df = profiling.clean_category_column(
        read_table(spark, folder, "sold_homes"), "city"
    )
    return profiling.segment_stats(homes_df, "city", "price")


def price_by_bedrooms(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sale count, exact median price and mean price per bedroom count."""
    homes_df = read_table(spark, folder, "sold_homes").filter(is_finite("bedrooms"))
    return profiling.segment_stats(homes_df, "bedrooms", "price")


def price_histograms(spark: SparkSession, folder: str) -> DataFrame:
    """Compute histograms of price and log price, each with 40 equal-width bins."""
    return profiling.linear_and_log_histograms(
        read_table(spark, folder, "sold_homes"), "price", TARGET_BINS
    )


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute pairwise correlations of the numeric features and price to detect redundant features."""
    return correlation.correlations(_pairs(spark, folder))


def covariance_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute pairwise sample covariances of the numeric features and price, raw and scaled by the largest magnitude."""
    return correlation.covariances(_pairs(spark, folder))


def target_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the numeric features by absolute correlation with price."""
    return correlation.ranked_by_correlation(_pairs(spark, folder), "price")


def split_train_test(spark: SparkSession, folder: str) -> DataFrame:
    """Write a deterministic split with exactly 20% of sales (rounded up) in the test set and return the assignments."""
    homes = open_table(spark, folder, "sold_homes")
    train, test = data_stages.split(Run.fresh(spark, RUN_SETTINGS), homes, ["home_id"])
    train_assignments_df = train.rows.select(
        "home_id", lit(splitting.TRAIN).alias("split_name")
    )
    return train_assignments_df.union(test.rows.select("home_id", lit(splitting.TEST)))


def split_keyless_table(spark: SparkSession, folder: str) -> DataFrame:
    """Compute an exact, deterministic train/test split of `lineitem`, which has duplicate rows and no unique key."""
    line_items_df = open_table(spark, folder, "lineitem").spread().rows
    return splitting.split_without_key(
        line_items_df, RUN_SETTINGS.split.test_share, RUN_SETTINGS.split.seed
    ).rows


def assign_cv_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Assign sales with a finite price to five equal-sized cross-validation folds using a seeded shuffle."""
    labelled_df = (
        read_table(spark, folder, "sold_homes")
        .filter(is_finite("price"))
        .select("home_id")
    )
    return splitting.with_folds(
        labelled_df, ["home_id"], RUN_SETTINGS.split.folds, RUN_SETTINGS.split.seed
    )


def _pairs(spark: SparkSession, folder: str) -> DataFrame:
    return correlation.pair_statistics(
        read_table(spark, folder, "sold_homes"), MODEL_NUMERIC_COLUMNS
    )
