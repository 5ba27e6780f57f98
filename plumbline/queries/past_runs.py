"""Reports over the JSON records of past runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from plumbline.housing import RUN_SETTINGS
from plumbline.operators import history
from plumbline.plans.increments import LatestMetrics
from plumbline.plans.run import Run
from plumbline.sources.tables import read_table


def metrics_history(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the metrics records from all runs into one typed table."""
    return history.metrics_records(read_table(spark, folder, "run_records"))


def upsert_latest_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert metrics in two batches (before 2022, then the rest), keeping the latest record per run and model."""
    records_df = read_table(spark, folder, "run_records")
    metrics_table = LatestMetrics(Run.fresh(spark, RUN_SETTINGS))
    is_before_cutoff = expr("written_at < TIMESTAMP_NTZ '2022-01-01 00:00:00'")
    metrics_table.load(records_df.filter(is_before_cutoff))
    metrics_table.load(records_df.filter(~is_before_cutoff))
    return metrics_table.read()


def check_model_artifacts(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each saved model can score the requests, and report any missing keys or columns."""
    available_columns = read_table(spark, folder, "score_requests").columns
    return history.artifact_status(
        read_table(spark, folder, "run_records"), available_columns
    )


def reconcile_split_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Check that each model's train and test row counts match its run's split record."""
    predictions_df = read_table(spark, folder, "prediction_log")
    return history.split_reconciliation(
        read_table(spark, folder, "run_records"), predictions_df
    )


def model_health(spark: SparkSession, folder: str) -> DataFrame:
    """Join each model's training set size and encoded feature count with its holdout metrics."""
    return history.health(read_table(spark, folder, "run_records"))


def feature_readiness(spark: SparkSession, folder: str) -> DataFrame:
    """Report each saved model's model-ready row count, feature counts by type, and derived and dropped columns."""
    return history.readiness(read_table(spark, folder, "run_records"))


def choose_model_per_run(spark: SparkSession, folder: str) -> DataFrame:
    """Return each run's best model by MAE, by RMSE and by R-squared."""
    return history.winners_per_run(read_table(spark, folder, "run_records"))
