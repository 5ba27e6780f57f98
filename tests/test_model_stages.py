import json
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql.functions import concat, lit

from plumbline.errors import ArtifactError, DataError
from plumbline.housing import FEATURES, RUN_SETTINGS
from plumbline.models.model import CONTRACT_FILE, Model
from plumbline.plans import model_stages
from plumbline.plans.run import Run
from plumbline.sources.tables import open_table
from tests.brute_force import filter_complete_rows
from tests.support import collect_dicts, read_rows, collect_sorted_tuples


@pytest.fixture(scope="module")
def sold(spark, odd_tables):
    return open_table(spark, odd_tables, "sold_homes")


@pytest.fixture(scope="module")
def trained(spark, sold, tmp_path_factory) -> Run:
    run = Run(spark, str(tmp_path_factory.mktemp("trained")), RUN_SETTINGS)
    model_stages.train(run, sold)
    return run


def test_training_row_counts_reconcile(trained, odd_tables):
    rows = read_rows(odd_tables, "sold_homes")
    metadata = trained.read_record("training/linear_regression")
    assert (metadata["input_row_count"], metadata["train_row_count"]) == (
        len(rows),
        len(filter_complete_rows(rows)),
    )
    assert {"city=Alder", "city=alder", "city=", "sqft_living"} <= set(
        metadata["encoded_feature_names"]
    )
    rejected_rows = collect_dicts(
        trained.open("set_aside/training/linear_regression").rows
    )
    assert len(rejected_rows) == metadata[
        "rejected_row_count"
    ] and not filter_complete_rows(rejected_rows)
    assert {row["failed_column"] for row in rejected_rows} == {
        "price",
        "sqft_lot",
        "bedrooms",
        "sale_month",
    }


def test_feature_names_over_inline_limit_are_stored_in_referenced_table(
    trained, run, sold, monkeypatch
):
    monkeypatch.setattr(model_stages, "LISTED_NAMES", 0)
    names_df = run.spark.read.parquet(
        model_stages.train(run, sold)["encoded_feature_names_path"]
    )
    inline_names = trained.read_record("training/linear_regression")[
        "encoded_feature_names"
    ]
    assert [
        name for (name,) in collect_sorted_tuples(names_df.select("feature"))
    ] == inline_names


def test_training_validates_required_columns_and_split_metadata(run, sold):
    with pytest.raises(DataError, match="missing required columns: city, price"):
        model_stages.train(run, sold._replace(rows=sold.rows.drop("price", "city")))
    with pytest.raises(DataError, match="train_row_count is 6"):
        model_stages.train(run, sold, {"train_row_count": 6})
    assert not run.has(model_stages.MODELS)


def test_evaluation_validates_model_columns_and_split_metadata(trained, sold):
    run = trained.using(features={"numeric": ["bedrooms"], "categorical": []})
    model = model_stages.load_model(run)
    with pytest.raises(DataError, match="missing required columns: view"):
        model_stages.evaluate(
            run, model, sold._replace(rows=sold.rows.drop("view")), ["home_id"]
        )
    with pytest.raises(DataError, match="test_row_count is 2"):
        model_stages.evaluate(run, model, sold, ["home_id"], {"test_row_count": 2})
    model_stages.evaluate(run, model, sold, ["home_id"], {"seed": 42})
    single_row_df = sold.rows.filter("price = 1e7")
    model_stages.evaluate(run, model, sold._replace(rows=single_row_df), ["home_id"])
    assert collect_sorted_tuples(
        model_stages.load_metrics(run).select("evaluated_row_count", "r2")
    ) == [(1, None)]


def test_scoring_allows_missing_target_and_quarantines_invalid_rows(
    spark, trained, odd_tables
):
    requests = open_table(spark, odd_tables, "score_requests")
    model = model_stages.load_model(trained)
    predictions, metadata = model_stages.score(trained, model, requests)
    assert predictions.rows.columns == [*requests.rows.columns, "predicted_price"]
    assert (metadata["target_present"], metadata["input_row_count"]) == (
        False,
        requests.rows.count(),
    )
    rejected_rows = collect_dicts(spark.read.parquet(metadata["rejected_path"]))
    assert rejected_rows and all(
        row["raw_value"] == row[row["failed_column"]] for row in rejected_rows
    )
    with pytest.raises(DataError, match="missing required columns: state"):
        model_stages.score(
            trained, model, requests._replace(rows=requests.rows.drop("state"))
        )


@pytest.mark.parametrize("nothing_usable", ["false", "sqft_lot IS NULL"])
def test_input_without_valid_rows_preserves_existing_metrics_and_predictions(
    trained, sold, nothing_usable
):
    def snapshot_outputs() -> list:
        names = map(trained.of_model, (model_stages.PREDICTIONS, model_stages.SAMPLES))
        tables = (trained.open(name).rows for name in names)
        return [
            collect_sorted_tuples(model_stages.load_metrics(trained)),
            *(table.count() for table in tables),
        ]

    model = model_stages.load_model(trained)
    invalid_input = sold._replace(rows=sold.rows.filter(nothing_usable))
    model_stages.score_and_evaluate(trained, model, sold, ["home_id"])
    before = snapshot_outputs()
    with pytest.raises(DataError, match="no usable rows to evaluate"):
        model_stages.evaluate(trained, model, invalid_input, ["home_id"])
    with pytest.raises(DataError, match="no usable rows to score"):
        model_stages.score(trained, model, invalid_input)
    assert snapshot_outputs() == before and all(before)


def test_predictions_ignore_whitespace_padding_zipcode_and_price(trained, sold):
    model = model_stages.load_model(trained)
    modified_df = sold.rows.withColumns(
        {"city": concat(lit("\t"), "city"), "zipcode": lit("1"), "price": lit(2.0)}
    )
    before, after = (
        collect_sorted_tuples(model.score(df).select("home_id", "predicted_price"))
        for df in (sold.rows, modified_df)
    )
    assert before == after


def test_saved_model_round_trips_and_overwrites_previous_model(
    spark, run, trained, sold
):
    run = run.using(model={"name": "ridge"})
    linear = model_stages.load_model(trained)
    linear.save(spark, model_stages.model_path(run))
    loaded = model_stages.load_model(run)
    assert loaded.regressor.coefficients(FEATURES) == linear.regressor.coefficients(
        FEATURES
    )
    assert (
        replace(
            loaded,
            regressor=replace(
                loaded.regressor, level_weights=linear.regressor.level_weights
            ),
        )
        == linear
    )
    model_stages.train(run, sold)
    ridge = model_stages.load_model(run)
    assert (ridge.name, ridge.features) == ("ridge", FEATURES)
    assert (
        ridge.score(sold.rows).dropna(subset="predicted_price").count()
        == sold.rows.count()
    )


@pytest.mark.parametrize(
    ("damage", "message"),
    [
        (
            {"target_column": None, "numeric_feature_columns": "view"},
            ": numeric_feature_columns, target_column",
        ),
        ({"model_name": "guess"}, "unreadable"),
        ({"model_path": "elsewhere"}, "not found"),
        ({"numeric_feature_columns": ["view"]}, "not fitted on the features"),
    ],
)
def test_loading_corrupt_model_raises(spark, trained, tmp_path, damage, message):
    model_stages.load_model(trained).regressor.save(spark, str(tmp_path / "fit"))
    contract = json.loads(
        Path(model_stages.model_path(trained), CONTRACT_FILE).read_text()
    )
    (tmp_path / CONTRACT_FILE).write_text(
        json.dumps(contract | {"model_path": "fit"} | damage)
    )
    with pytest.raises(ArtifactError, match=message):
        Model.load(spark, str(tmp_path))


def test_loading_missing_model_raises(run):
    with pytest.raises(ArtifactError, match="model was not found"):
        model_stages.load_model(run)


def test_evaluation_scores_each_row_once_and_rescores_only_sample(
    trained, run, sold, monkeypatch
):
    model = model_stages.load_model(trained)
    row_counts = []
    original_predict = Model.predict
    monkeypatch.setattr(
        Model,
        "predict",
        lambda self, df: row_counts.append(df.count()) or original_predict(self, df),
    )
    metrics = model_stages.evaluate(run, model, sold, ["home_id"])
    assert sorted(row_counts) == [
        model_stages.SAMPLE_ROWS,
        metrics["evaluated_row_count"],
    ]
    scored_df = model.score(
        model.rows_of(sold.rows, labelled=True).usable().select(sold.rows.columns)
    ).orderBy("home_id")
    sample_df = run.open(run.of_model(model_stages.SAMPLES)).rows
    price_columns = ["actual_price", "predicted_price"]
    assert collect_sorted_tuples(
        sample_df.select(price_columns)
    ) == collect_sorted_tuples(
        scored_df.limit(model_stages.SAMPLE_ROWS).select(price_columns)
    )
