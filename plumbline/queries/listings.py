"""Jobs that validate, profile and transform the raw listings."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from plumbline.functions.cells import to_number
from plumbline.housing import (
    RAW_COLUMNS,
    RAW_NUMERIC_COLUMNS,
    RUN_SETTINGS,
    TEXT_COLUMNS,
)
from plumbline.operators import duplicates, profiling, sketches
from plumbline.operators.columns import with_columns_evaluated_once
from plumbline.operators.prepare import (
    coerce_types,
    find_rows_to_quarantine,
    classify_rows,
    kept_rows,
    outcome_counts,
)
from plumbline.operators.quality import apply_rule_table
from plumbline.plans import data_stages, exploration
from plumbline.plans.increments import DeliveryTables
from plumbline.plans.run import Run
from plumbline.settings import with_overrides
from plumbline.sources.tables import StoredTable, open_table, read_table

KEY = "row_id"


def listings(spark: SparkSession, folder: str) -> StoredTable:
    """Open the raw listings, partitioned for jobs that process every column."""
    return open_table(spark, folder, "listings_raw").spread(KEY)


def validate_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Report the violations for each data quality check, and flag the error that would abort a run."""
    return data_stages.validate_rows(
        Run.fresh(spark, RUN_SETTINGS), listings(spark, folder), KEY
    ).rows


def validate_by_rule_table(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the rule sets in the `quality_rules` table, and return each rule's status and violation count."""
    rules_df = read_table(spark, folder, "quality_rules")
    results_df = apply_rule_table(
        listings(spark, folder).rows, rules_df, KEY, RAW_COLUMNS
    )
    return results_df.select(
        "rule_id", "rule_set", "status", "violations", "first_row_id"
    )


def quarantine_invalid_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine rows that fail an error-level rule so valid rows can proceed, and return the failure reasons."""
    _, quarantined = data_stages.quarantine(
        Run.fresh(spark, RUN_SETTINGS), listings(spark, folder), KEY
    )
    return quarantined.rows.select(
        KEY, "failed_rule", "failed_column", "raw_value", "bad_cells"
    )


def duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return each exact duplicate row with the ID of its first occurrence and whether they share a delivery."""
    duplicates_df = duplicates.rank_duplicate_rows(
        listings(spark, folder).rows, KEY, RAW_COLUMNS, carry=["delivery_id"]
    )
    return duplicates_df.selectExpr(
        KEY,
        "first.row_id AS first_row_id",
        "copy_no",
        "delivery_id = first.delivery_id AS same_delivery",
    )


def delivery_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Compute an order-independent fingerprint per delivery, and find the first delivery with the same content."""
    fingerprints_df = duplicates.group_fingerprints(
        listings(spark, folder).rows, "delivery_id", RAW_COLUMNS
    )
    return fingerprints_df.withColumnRenamed("first_group", "first_delivery_id")


def transform_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Write the model-ready table: listings with positive prices and parsed numbers, state, postal code and date parts."""
    return data_stages.transform(
        Run.fresh(spark, RUN_SETTINGS), listings(spark, folder), [KEY]
    ).table.rows


def transform_custom_settings(spark: SparkSession, folder: str) -> DataFrame:
    """Transform listings with custom column roles, output names and dropped columns, keeping non-positive prices."""
    overrides = {
        "numeric": ["sqft_living", "bedrooms", "sqft_living"],
        "categorical": ["city", "street", "country"],
        "drop": ["street", "sale_day"],
        "compound_parts": ["state_code", "postal_code"],
        "drop_non_positive_target": False,
    }
    return kept_rows(
        classify_rows(
            listings(spark, folder).rows,
            with_overrides(RUN_SETTINGS.transform, overrides),
            [KEY],
        )
    )


def rejected_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Return listings the transform cannot parse, each with its first invalid value, to report to the source feed."""
    return find_rows_to_quarantine(
        listings(spark, folder).rows, RUN_SETTINGS.transform, [KEY]
    ).drop("outcome")


def retention(spark: SparkSession, folder: str) -> DataFrame:
    """Count how many listings the transform would keep, drop and reject, without writing anything."""
    classified_df = classify_rows(
        listings(spark, folder).rows, RUN_SETTINGS.transform, [KEY]
    )
    return classified_df.agg(*outcome_counts()).drop("unusable_rows")


def append_new_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Load the model-ready table incrementally and return the retention counts for each delivery.

    Three runs append the deliveries received before 2021, before 2023 and to date.
    """
    tables = DeliveryTables(
        Run.fresh(spark, RUN_SETTINGS), listings(spark, folder).rows, [KEY]
    )
    for received_before in (datetime(2021, 1, 1), datetime(2023, 1, 1), None):
        tables.append_new(received_before)
    count_columns = ["input_rows", "kept_rows", "dropped_rows", "rejected_rows"]
    return tables.ledger().select("delivery_id", "run_no", *count_columns, "drop_rate")


def coerce_raw_types(spark: SparkSession, folder: str) -> DataFrame:
    """Cast the raw columns for analysis, replacing invalid values with null and counting them per row."""
    typed_df = coerce_types(
        listings(spark, folder).rows, RAW_NUMERIC_COLUMNS, ["date"], TEXT_COLUMNS
    )
    return typed_df.select(KEY, *RAW_COLUMNS, "coerced_cells").withColumnRenamed(
        "date", "sold_at"
    )


def explore_raw_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Write the exploratory reports, and return the per-column profile of blanks, duplicates and ranges."""
    return exploration.explore(
        Run.fresh(spark, RUN_SETTINGS), listings(spark, folder).rows, KEY
    )["columns"]


def non_positive_price_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first three listings with a non-positive price, along with the total violation count."""
    raw_df = read_table(spark, folder, "listings_raw")
    sample_df = profiling.non_positive_rows(
        raw_df, "price", KEY, exploration.OFFENDING_ROWS
    )
    return sample_df.select(KEY, "violating_rows", *RAW_COLUMNS)


def quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return a one-row summary of raw and typed duplicates, non-positive prices and rows with missing values."""
    return exploration.summarize_raw_quality(listings(spark, folder).rows, RUN_SETTINGS)


def raw_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return value counts for all countries and the ten most frequent cities and states, without normalization."""
    return exploration.common_values(
        read_table(spark, folder, "listings_raw"), RUN_SETTINGS
    )


def top_cities(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the ten cities with the most valid sales and the ten with the highest median price."""
    city_stats_df = profiling.segment_stats(
        _load_city_prices(spark, folder), "city", "price"
    )
    ranked_df = profiling.top_n_per_measure(
        city_stats_df, ["listings", "median_price"], "city"
    )
    return ranked_df.select("ranking", "place", *city_stats_df.columns)


def approx_city_medians(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each city's approximate median price and exact count and mean in a single scan."""
    return sketches.estimate_segment_medians(
        _load_city_prices(spark, folder), "city", "price"
    )


def approx_distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the cardinality of each raw column to identify candidate categorical features."""
    return sketches.estimate_distinct_counts(listings(spark, folder).rows, RAW_COLUMNS)


def approx_frequent_values(spark: SparkSession, folder: str) -> DataFrame:
    """Find the streets, cities, postal areas and countries that appear in more than 0.2% of the listings."""
    return sketches.estimate_frequent_values(
        listings(spark, folder).rows, TEXT_COLUMNS, share=0.002
    )


def _load_city_prices(spark: SparkSession, folder: str) -> DataFrame:
    parsed_df = with_columns_evaluated_once(
        read_table(spark, folder, "listings_raw"), {"_price": to_number("price")}
    )
    return profiling.clean_category_column(
        parsed_df.filter("_price > 0"), "city"
    ).selectExpr("city", "_price AS price")
