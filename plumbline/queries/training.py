"""Jobs that train price models on the sold homes, evaluate and compare them, and run batch scoring."""

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from plumbline.housing import FEATURES, RUN_SETTINGS
from plumbline.models import cross_validation
from plumbline.models.boosting_curve import (
    fit_with_early_stopping,
    split_train_validation,
)
from plumbline.models.linear import PREDICTION_COLUMN
from plumbline.models.model import Model, fit_model, select_training_rows
from plumbline.operators.inputs import (
    ModelRows,
    complete_inputs,
    categorical_input_columns,
)
from plumbline.operators.ordering import with_running_total
from plumbline.operators.splitting import TEST
from plumbline.plans import model_selection, model_stages
from plumbline.plans.run import Run
from plumbline.runtime import create_small_dataframe
from plumbline.settings import BOOSTING, FOREST, LINEAR, RIDGE, ModelSettings
from plumbline.sources.tables import open_table, read_table

KEY = ["home_id"]
RIDGE_ALPHAS = (0.1, 1.0, 10.0, 100.0, 1000.0)


def trained(spark: SparkSession, folder: str, **overrides: Any) -> tuple[Run, Model]:
    """Train and save a model in a new run, and return the run and the reloaded model."""
    run = Run.fresh(spark, RUN_SETTINGS).using(**overrides)
    model_stages.train(run, open_table(spark, folder, "sold_homes"), key=KEY)
    return run, model_stages.load_model(run)


def train_linear_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save the default linear model, and return the coefficient of each encoded feature."""
    _, model = trained(spark, folder)
    regressor = model.regressor
    return with_running_total(
        regressor.coefficient_table(model.features), by=[], order=["feature"]
    ).select(
        "feature",
        col("before").cast("int").alias("feature_index"),
        "coefficient",
        lit(model.name).alias("model_name"),
        lit(regressor.intercept).alias("intercept"),
        lit(regressor.train_rows).cast("bigint").alias("train_row_count"),
        lit(_training_rmse(spark, folder, model)).alias("train_rmse"),
    )


def wide_linear_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the linear model with ZIP codes added (thousands of sparse features) and return convergence statistics."""
    _, model = trained(
        spark, folder, features={"categorical": [*FEATURES.categorical, "zipcode"]}
    )
    regressor = model.regressor
    train_rmse = _training_rmse(spark, folder, model)
    row = (
        regressor.train_rows,
        regressor.encoded_count(model.features),
        train_rmse,
        regressor.iterations,
    )
    schema = "train_row_count bigint, encoded_feature_count int, train_rmse double, iterations int"
    return create_small_dataframe(spark, [row], schema)


def evaluate_holdout(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate the saved linear model on the holdout set, writing its metrics and sample predictions."""
    run, model = trained(spark, folder)
    metrics = model_stages.evaluate(
        run, model, open_table(spark, folder, "holdout_homes"), KEY
    )
    return model_stages.metrics_to_dataframe(spark, [metrics])


def sample_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Run holdout evaluation and return the saved sample of ten homes with actual price, predicted price and features."""
    run, model = trained(spark, folder)
    model_stages.evaluate(run, model, open_table(spark, folder, "holdout_homes"), KEY)
    return run.open(run.of_model(model_stages.SAMPLES)).rows


def unscorable_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Return the requests that cannot be scored, each with its first numeric feature that is not a finite number."""
    requests = ModelRows(
        read_table(spark, folder, "score_requests"), FEATURES, labelled=False
    )
    return requests.set_aside().select("request_id", "failed_column", "raw_value")


def score_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Score the raw, string-typed requests and pass all input columns through unchanged."""
    run, model = trained(spark, folder)
    return model_stages.score(
        run, model, open_table(spark, folder, "score_requests").spread()
    ).table.rows


def score_labelled_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Score the holdout set, keeping the actual price alongside the prediction."""
    run, model = trained(spark, folder)
    return model_stages.score(
        run, model, open_table(spark, folder, "holdout_homes")
    ).table.rows


def score_with_reloaded_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train on living area and city only, then score requests using the feature list saved with the model."""
    _, model = trained(
        spark, folder, features={"numeric": ["sqft_living"], "categorical": ["city"]}
    )
    requests_df = model.rows_of(
        read_table(spark, folder, "score_requests"), labelled=False
    ).usable()
    (city_column,) = categorical_input_columns(model.features)
    scored_df = model.predict(requests_df)
    return scored_df.selectExpr(
        "request_id",
        f"{city_column}_seen AS city_seen",
        f"{PREDICTION_COLUMN} AS predicted_price",
    ).distinct()


def ridge_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Fit ridge regression, which imputes missing values, and score every holdout row."""
    settings = ModelSettings(RIDGE)
    train_df = select_training_rows(
        read_table(spark, folder, "sold_homes"), FEATURES, settings
    ).usable()
    scored_df = fit_model(train_df, FEATURES, settings).score(
        read_table(spark, folder, "holdout_homes")
    )
    return scored_df.select(*KEY, "predicted_price")


def random_forest_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Train, save and evaluate a 200-tree random forest, and score the holdout rows with no missing values."""
    return _challenger_predictions(spark, folder, FOREST)


def gradient_boosting_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Train, save and evaluate gradient-boosted trees, and score the holdout rows with no missing values."""
    return _challenger_predictions(spark, folder, BOOSTING)


def boosting_early_stopping(spark: SparkSession, folder: str) -> DataFrame:
    """Fit gradient-boosted trees with early stopping on a 10% validation split and return the learning curve."""
    sales_df = complete_inputs(read_table(spark, folder, "sold_homes"), FEATURES)
    return fit_with_early_stopping(
        sales_df, FEATURES, KEY, RUN_SETTINGS.model.boosting, RUN_SETTINGS.model.seed
    ).curve(spark)


def train_with_early_stopping(spark: SparkSession, folder: str) -> DataFrame:
    """Train with early stopping, save and reload the best round's model, and score the validation and holdout sets."""
    run, model = trained(
        spark, folder, model={"name": BOOSTING, "boosting": {"early_stopping": True}}
    )
    settings = run.settings.model
    training_record = run.read_record(run.of_model("training"))
    holdout = open_table(spark, folder, "holdout_homes")
    model_stages.evaluate(run, model, holdout, KEY)
    sales_df = complete_inputs(read_table(spark, folder, "sold_homes"), FEATURES)
    eval_sets = {
        "validation": split_train_validation(
            sales_df, KEY, settings.boosting, settings.seed
        ).side(TEST),
        "holdout": complete_inputs(holdout.rows, FEATURES),
    }
    validation_df, holdout_df = (
        _predict_prices(model, df).select(lit(name).alias("row_set"), "*")
        for name, df in eval_sets.items()
    )
    early_stopping_columns = {
        name: lit(training_record[name])
        for name in ("best_round", "last_round", "validation_rmse")
    }
    return validation_df.union(holdout_df).withColumns(early_stopping_columns)


def cross_validate_linear_models(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-validate least squares and ridge regression on the same five folds."""
    return cross_validation.cross_validate(
        _build_folds(spark, folder), [ModelSettings(LINEAR), ModelSettings(RIDGE)]
    )


def ridge_alpha_search(spark: SparkSession, folder: str) -> DataFrame:
    """Select the ridge penalty with a cross-validated grid search over five alpha values."""
    return cross_validation.search_ridge_penalty(
        _build_folds(spark, folder), RIDGE_ALPHAS
    )


def cv_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Rank least squares, ridge, random forest and gradient boosting by mean error across five folds."""
    scores = cross_validation.cross_validate(
        _build_folds(spark, folder), model_selection.candidates(RUN_SETTINGS)
    )
    return cross_validation.leaderboard(scores)


def holdout_model_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Train the default model and both tree-based challengers, and rank them by each metric on the holdout set."""
    sales, holdout = (
        open_table(spark, folder, name) for name in ("sold_homes", "holdout_homes")
    )
    run = Run.fresh(spark, RUN_SETTINGS)
    return model_selection.compare_on_holdout(
        run, [LINEAR, FOREST, BOOSTING], sales, holdout, KEY
    )


def _training_rmse(spark: SparkSession, folder: str, model: Model) -> float:
    return model.measure(
        complete_inputs(read_table(spark, folder, "sold_homes"), model.features)
    )["rmse"]


def _challenger_predictions(
    spark: SparkSession, folder: str, model_name: str
) -> DataFrame:
    run, model = trained(spark, folder, model={"name": model_name})
    holdout = open_table(spark, folder, "holdout_homes").spread(*KEY)
    model_stages.evaluate(run, model, holdout, KEY)
    return _predict_prices(model, model.rows_of(holdout.rows, labelled=True).usable())


def _predict_prices(model: Model, inputs_df: DataFrame) -> DataFrame:
    return model.predict(inputs_df).selectExpr(
        *KEY, "price AS actual_price", f"{PREDICTION_COLUMN} AS predicted_price"
    )


def _build_folds(spark: SparkSession, folder: str) -> cross_validation.Folds:
    return cross_validation.Folds(
        read_table(spark, folder, "sold_homes"), FEATURES, KEY, RUN_SETTINGS.split
    )
