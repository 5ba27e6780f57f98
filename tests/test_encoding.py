import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from plumbline.operators.imputation import FillValues, compute_fill_values
from plumbline.operators.inputs import all_inputs
from plumbline.queries import features, features_sql, training, training_sql
from plumbline.runtime import create_small_dataframe
from plumbline.settings import Features
from tests.support import assert_tables_equal, run_sql, collect_sorted_tuples


def test_fill_values_use_median_and_smallest_mode(spark):
    rows = [
        (1.0, "b", 0),
        (2.0, " a", 0),
        (3.0, "", 1),
        (10.0, None, 1),
        (None, " ", 1),
    ]
    feature_config = Features("y", ("x",), ("kind",))
    inputs_df = all_inputs(
        create_small_dataframe(spark, rows, "x double, kind string, fold int"),
        feature_config,
    )
    assert compute_fill_values(inputs_df, feature_config) == [FillValues([2.5], ["a"])]
    assert compute_fill_values(inputs_df, feature_config, folds=2) == [
        FillValues([6.5], [None]),
        FillValues([1.5], ["a"]),
    ]


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (features.impute_median, features_sql.MEDIAN_IMPUTED),
        (features.impute_mode, features_sql.MODE_IMPUTED),
        (features.standardize_numeric_features, features_sql.Z_SCORES),
        (features.preprocess_features, features_sql.PREPROCESSED_ENTRIES),
    ],
    ids=["median", "mode", "z-scores", "together"],
)
def test_preprocessing_matches_sql_with_all_null_training_columns(
    spark, odd_tables, tmp_path, job, sql
):
    sold_homes = pq.read_table(f"{odd_tables}/sold_homes.parquet")
    for name in ("sqft_lot", "city"):
        sold_homes = sold_homes.set_column(
            sold_homes.column_names.index(name),
            name,
            pa.nulls(len(sold_homes), sold_homes[name].type),
        )
    pq.write_table(sold_homes, tmp_path / "sold_homes.parquet")
    pq.write_table(
        pq.read_table(f"{odd_tables}/holdout_homes.parquet"),
        tmp_path / "holdout_homes.parquet",
    )
    assert_tables_equal(job(spark, str(tmp_path)), run_sql(str(tmp_path), sql))


def test_encoding_and_scoring_match_sql_with_and_without_broadcast(
    spark, odd_tables, either_size
):
    assert_tables_equal(
        features.vectorize_features(spark, odd_tables),
        run_sql(odd_tables, features_sql.SPARSE_ENTRIES),
    )
    predictions_df = training.score_with_reloaded_model(spark, odd_tables)
    assert_tables_equal(
        predictions_df, run_sql(odd_tables, training_sql.AREA_AND_CITY_PREDICTIONS)
    )
