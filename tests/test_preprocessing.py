import json

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.regression import DecisionTreeRegressor

from plumbline.errors import ArtifactError, DataError
from plumbline.housing import FEATURES
from plumbline.operators.preprocessing import Preprocessor, PreprocessorModel
from plumbline.queries import features_sql
from plumbline.runtime import create_small_dataframe
from plumbline.sources import files
from plumbline.sources.tables import read_table
from tests.support import assert_tables_equal, run_sql, collect_sorted_tuples


@pytest.fixture
def training(spark):
    rows = [
        (1.0, None, "b", "", 10.0),
        (None, None, " b", None, 20.0),
        (5.0, None, "a", " ", 30.0),
    ]
    return create_small_dataframe(
        spark,
        rows,
        "`area m.2` double, never double, city string, blank string, label double",
    )


@pytest.fixture
def requests(spark):
    rows = [
        (1, "7", "1", "a ", "x"),
        (2, "1,5", None, "", None),
        (3, "1", "2", "A", "x"),
    ]
    return create_small_dataframe(
        spark,
        rows,
        "id int, `area m.2` string, never string, city string, blank string",
    )


def test_reloaded_preprocessor_does_not_depend_on_training_table(
    spark, odd_tables, tmp_path
):
    table_path = str(tmp_path / "training")
    model_path = str(tmp_path / "stage")
    read_table(spark, odd_tables, "sold_homes").write.parquet(table_path)
    Preprocessor(FEATURES.numeric, FEATURES.categorical).fit(
        spark.read.parquet(table_path)
    ).save(model_path)
    spark.range(0).write.parquet(table_path, mode="overwrite")
    entries_df = PreprocessorModel.load(model_path).entries(
        read_table(spark, odd_tables, "holdout_homes"), "home_id"
    )
    assert_tables_equal(
        entries_df, run_sql(odd_tables, features_sql.PREPROCESSED_ENTRIES)
    )


def test_preprocessor_round_trips_in_pipeline_before_and_after_fitting(
    training, requests, tmp_path
):
    preprocessor = Preprocessor(
        ["area m.2", "never"], ["city", "blank"], standardize=False, outputCol="vector"
    )
    Pipeline(stages=[preprocessor, DecisionTreeRegressor(featuresCol="vector")]).save(
        str(tmp_path / "plan")
    )
    Pipeline.load(str(tmp_path / "plan")).fit(training).save(str(tmp_path / "fitted"))
    pipeline_model = PipelineModel.load(str(tmp_path / "fitted"))

    assert collect_sorted_tuples(pipeline_model.stages[0].encoded_names()) == [
        (0, "area m.2"),
        (1, "city_a"),
        (2, "city_b"),
    ]
    transformed_df = pipeline_model.transform(requests).orderBy("id")
    assert [row.vector.toArray().tolist() for row in transformed_df.collect()] == [
        [7, 1, 0],
        [3, 0, 1],
        [1, 0, 0],
    ]
    assert collect_sorted_tuples(
        transformed_df.drop("vector", "city", "blank").filter("id < 3")
    ) == [
        (1, 7.0, None, 1, None, 0, 30.0),
        (2, 3.0, None, 2, None, 4, 20.0),
    ]


def test_preprocessor_rejects_missing_columns_invalid_artifacts_and_overwrites(
    training, requests, tmp_path
):
    model = Preprocessor(["area m.2"], ["city"]).fit(training)
    path = tmp_path / "stage"
    with pytest.raises(DataError, match="missing required columns: city"):
        model.transform(requests.drop("city"))
    with pytest.raises(ArtifactError, match="not found"):
        PreprocessorModel.load(str(path))
    model.save(str(path))
    with pytest.raises(ArtifactError, match="exists already"):
        model.save(str(path))

    metadata = json.loads((path / "preprocessing.json").read_text())
    for overrides, message in (
        ({"encoded_count": 9}, "incomplete"),
        ({"features": {}}, "unreadable"),
    ):
        files.write_json(
            training.sparkSession,
            str(path / "preprocessing.json"),
            metadata | overrides,
        )
        with pytest.raises(ArtifactError, match=message):
            PreprocessorModel.load(str(path))
