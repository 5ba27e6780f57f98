"""DuckDB reference queries for the jobs in `past_runs`."""

from plumbline.queries.sql_fragments import json_field

_READABLE = "coalesce(json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT', false) AS readable"
_METRICS = {
    "evaluated_row_count": "BIGINT",
    "mae": "DOUBLE",
    "rmse": "DOUBLE",
    "r2": "DOUBLE",
}
_FEATURE_LISTS = {
    "numeric_feature_columns": "VARCHAR[]",
    "categorical_feature_columns": "VARCHAR[]",
}


def _extract_json_fields(field_types: dict[str, str]) -> str:
    return ", ".join(
        f"{json_field('body', name, sql_type)} AS {name}"
        for name, sql_type in field_types.items()
    )


def _latest_records(kind: str, **field_types: str) -> str:
    key = "run_id" if kind in ("transform", "split") else "run_id, model_name"
    model_filter = "true" if key == "run_id" else "model_name IS NOT NULL"
    return f"""(
        SELECT {key}, body, {_READABLE}, {_extract_json_fields(field_types)} FROM run_records WHERE record_kind = '{kind}' AND {model_filter}
        QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY written_at DESC, record_id DESC) = 1) "{kind}" """


ALL_METRICS = f"""
    SELECT DISTINCT record_id, run_id, model_name, written_at, {_READABLE}, {_extract_json_fields(_METRICS)}
    FROM run_records WHERE record_kind = 'metrics'"""

LATEST_METRICS = f"""
    SELECT run_id, model_name, record_id, written_at, evaluated_row_count, mae, rmse, r2
    FROM ({ALL_METRICS}) WHERE readable AND model_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_id, model_name ORDER BY written_at DESC, record_id DESC) = 1"""

ARTIFACT_STATUSES = f"""
    WITH checked AS (
        SELECT run_id, model_name, readable,
               concat_ws(', ', CASE WHEN categorical_feature_columns IS NULL THEN 'categorical_feature_columns' END,
                               CASE WHEN {json_field("body", "model_name", "VARCHAR")} IS NULL THEN 'model_name' END,
                               CASE WHEN model_path IS NULL THEN 'model_path' END,
                               CASE WHEN numeric_feature_columns IS NULL THEN 'numeric_feature_columns' END,
                               CASE WHEN target_column IS NULL THEN 'target_column' END) AS lacking_keys,
               (SELECT string_agg(DISTINCT name, ', ' ORDER BY name)
                FROM unnest(list_concat(numeric_feature_columns, categorical_feature_columns)) wanted(name)
                WHERE name NOT IN (SELECT column_name FROM (DESCRIBE score_requests))) AS lacking_columns
        FROM (SELECT DISTINCT run_id, model_name FROM run_records WHERE model_name IS NOT NULL)
        LEFT JOIN {_latest_records("artifact", model_path="VARCHAR", target_column="VARCHAR", **_FEATURE_LISTS)}
        USING (run_id, model_name))
    SELECT run_id, model_name,
           CASE WHEN readable IS NULL THEN 'not_found' WHEN NOT readable THEN 'unreadable'
                WHEN lacking_keys <> '' THEN 'missing_keys' WHEN lacking_columns IS NOT NULL THEN 'missing_columns'
                ELSE 'ok' END AS status,
           CASE status WHEN 'missing_keys' THEN lacking_keys WHEN 'missing_columns' THEN lacking_columns END AS detail
    FROM checked"""

SPLIT_RECONCILIATION = f"""
    SELECT run_id, model_name, input_row_count AS train_rows, train_row_count AS expected_train_rows,
           test_rows, test_row_count AS expected_test_rows,
           CASE WHEN split.readable IS NULL THEN 'no_split_record' WHEN NOT split.readable THEN 'invalid_split_record'
                WHEN train_rows <> expected_train_rows THEN 'train_mismatch'
                WHEN test_rows <> expected_test_rows THEN 'test_mismatch' ELSE 'ok' END AS status
    FROM (SELECT run_id, model_name, count(DISTINCT prediction_id) AS test_rows FROM prediction_log GROUP BY ALL)
    LEFT JOIN {_latest_records("training", input_row_count="BIGINT")} USING (run_id, model_name)
    LEFT JOIN {_latest_records("split", train_row_count="BIGINT", test_row_count="BIGINT")} USING (run_id)"""

MODEL_SIZES_AND_METRICS = f"""
    SELECT run_id, model_name, train_row_count, test_row_count, encoded_feature_count, mae, rmse, r2
    FROM {_latest_records("training", train_row_count="BIGINT", test_row_count="BIGINT", encoded_feature_count="BIGINT")}
    FULL JOIN {_latest_records("metrics", **_METRICS)} USING (run_id, model_name)"""

MODEL_FEATURE_COUNTS = f"""
    SELECT run_id, model_name, output_row_count AS model_ready_rows, target_column,
           len(numeric_feature_columns)::INTEGER AS numeric_feature_count,
           len(categorical_feature_columns)::INTEGER AS categorical_feature_count,
           if(derived_columns = [], '', array_to_string(derived_columns, ', ')) AS derived_columns,
           if(drop_columns = [], '', array_to_string(drop_columns, ', ')) AS drop_columns
    FROM {_latest_records("artifact", target_column="VARCHAR", **_FEATURE_LISTS)}
    LEFT JOIN {_latest_records("transform", output_row_count="BIGINT", derived_columns="VARCHAR[]", drop_columns="VARCHAR[]")}
    USING (run_id)"""

BEST_MODELS_PER_RUN = f"""
    SELECT run_id, count(*) AS model_count,
           first(model_name ORDER BY mae, model_name) FILTER (mae IS NOT NULL) AS best_by_mae, min(mae) AS best_mae,
           first(model_name ORDER BY rmse, model_name) FILTER (rmse IS NOT NULL) AS best_by_rmse,
           min(rmse) AS best_rmse,
           first(model_name ORDER BY r2 DESC, model_name) FILTER (r2 IS NOT NULL) AS best_by_r2, max(r2) AS best_r2
    FROM {_latest_records("metrics", **_METRICS)} WHERE readable GROUP BY run_id"""
