"""Data quality validation of CSV files, with a pass or fail result per file."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    base64,
    col,
    collect_list,
    count,
    get,
    map_from_entries,
    min_by,
    posexplode,
    row_number,
    size,
    struct,
    transform,
    when,
)

from plumbline.functions.digests import array_digest
from plumbline.functions.names import quoted
from plumbline.operators.checks import (
    ERROR_KINDS,
    violates_check,
    build_cell_checks,
    may_violate_rules,
    get_required_columns,
)
from plumbline.operators.columns import column_name_at
from plumbline.operators.csv_files import (
    RECORD_KEY,
    missing_columns,
    parse_named_records,
    with_header,
)
from plumbline.settings import QualityRules


def parse_records_for_validation(files: DataFrame, rules: QualityRules) -> DataFrame:
    """Parse files that have all required columns, returning each record's checked cells and a full-record digest."""
    required = get_required_columns(rules)
    optional = sorted(
        {check.column for check in build_cell_checks(rules)} - set(required)
    )
    matches_header = (size("counted") == col("width")) & (size("cells") == col("width"))
    cells = when(matches_header, col("cells")).otherwise(
        transform("counted", lambda index: get("cells", index))
    )
    return parse_named_records(
        files, required, optional, extras=[base64(array_digest(cells)).alias("_digest")]
    )


def file_verdicts(
    files: DataFrame,
    records: DataFrame,
    rules: QualityRules,
    expected_files: DataFrame | None = None,
) -> DataFrame:
    """Return one validation result per file, or per file name in `expected_files` if given.

    `records` is the output of `parse_records_for_validation`. `failed_rule` is the first rule violated, in the order
    'not_found', 'required', 'no_rows', 'duplicate', then cell-level errors. `failed_column`, `violations` and
    `first_line` are set where applicable. A passing file has a null `failed_rule`, along with `row_count`,
    `column_count` and `warnings`, a map from '<kind>:<column>' to the number of affected records.
    """
    checks = build_cell_checks(rules)
    headers = with_header(files).select(
        "file_name",
        col("content").isNotNull().alias("found"),
        size("header").alias("width"),
        missing_columns(get_required_columns(rules)).alias("missing"),
    )
    if expected_files is not None:
        headers = expected_files.select("file_name").join(headers, "file_name", "left")
    failed_rule = (
        when(~col("found").eqNullSafe(True), "not_found")
        .when(size("missing") > 0, "required")
        .when(col("records").isNull(), "no_rows")
        .when(col("error_position") < 0, "duplicate")
        .otherwise(column_name_at([check.kind for check in checks], "error_position"))
    )
    results = headers.join(
        _summarize_violations(records, rules), "file_name", "left"
    ).withColumn("failed_rule", failed_rule)
    passed = col("failed_rule").isNull()
    return results.select(
        "file_name",
        "failed_rule",
        when(col("failed_rule") == "required", array_join("missing", ", "))
        .otherwise(column_name_at([check.column for check in checks], "error_position"))
        .alias("failed_column"),
        "violations",
        "first_line",
        when(passed, col("records")).alias("row_count"),
        when(passed, col("width")).alias("column_count"),
        when(passed, col("warnings")).alias("warnings"),
    )


def _summarize_violations(records: DataFrame, rules: QualityRules) -> DataFrame:
    """Return the record count, first error (position -1 for duplicates) and warnings for each non-empty file.

    Each record's digest is exploded along with its cells, so a single pass evaluates all rules. Only digests and
    violating cells are shuffled. Duplicates are ranked within a file, which bounds the window partition size.
    """
    checks = build_cell_checks(rules)
    all_cells = array("_digest", *(quoted(check.column) for check in checks))
    cells = when(may_violate_rules(rules, records.columns), all_cells).otherwise(
        array("_digest")
    )
    exploded = records.select(*RECORD_KEY, posexplode(cells).alias("index", "value"))

    is_digest = col("position") < 0
    candidates = exploded.withColumn("position", col("index") - 1).filter(
        is_digest | violates_check(checks)
    )
    duplicate_rank = row_number().over(
        Window.partitionBy("file_name", "position", "value").orderBy("line_no")
    )
    flagged = candidates.withColumn(
        "offending_line", when(~is_digest | (duplicate_rank > 1), col("line_no"))
    )
    per_check = flagged.groupBy("file_name", "position").agg(
        count("*").alias("rows"),
        count("offending_line").alias("violations"),
        F.min("offending_line").alias("first_line"),
    )

    position = col("position")
    num_error_checks = sum(check.kind in ERROR_KINDS for check in checks)
    error_position = when(
        (position < num_error_checks) & (col("violations") > 0), position
    )
    warning = struct(
        column_name_at([f"{check.kind}:{check.column}" for check in checks]).cast(
            "string"
        ),
        "violations",
    )
    return per_check.groupBy("file_name").agg(
        F.max(when(position < 0, col("rows"))).alias("records"),
        F.min(error_position).alias("error_position"),
        min_by("violations", error_position).alias("violations"),
        min_by("first_line", error_position).alias("first_line"),
        map_from_entries(
            collect_list(when(position >= num_error_checks, warning))
        ).alias("warnings"),
    )
