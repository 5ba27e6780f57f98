"""Data quality validation for raw string rows: violation reports, their enforcement, and row-level results."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import islice

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    lit,
    min_by,
    size,
    when,
)

from plumbline.errors import DataError
from plumbline.operators.checks import (
    ERROR_KINDS,
    WARNING_KINDS,
    Check,
    build_cell_checks,
    filter_candidate_violations,
    get_required_columns,
    violation_counts,
    violations,
)
from plumbline.operators.columns import column_name_at, require_columns
from plumbline.operators.duplicates import find_first_duplicate, find_duplicate_rows
from plumbline.runtime import checkpoint, run_in_parallel, create_small_dataframe
from plumbline.settings import QualityRules

# All checks in a scan are combined into one expression, so rule tables are applied in batches of this size.
CHECKS_PER_SCAN = 1_000


def validation_report(
    rows: DataFrame, rules: QualityRules, key: str, compared: Sequence[str]
) -> DataFrame:
    """Return one row per check, with its violation count and its first violation by `key`.

    The checks are 'no_rows', 'duplicate' over the `compared` columns, and then the cell checks, which share
    one scan. `stops_run` flags the first error-severity check that has violations.
    """
    require_columns(rows, get_required_columns(rules), "table to validate")
    cell_checks = build_cell_checks(rules)
    all_checks = [Check("no_rows", None), Check("duplicate", None), *cell_checks]
    checks_df = create_small_dataframe(
        rows.sparkSession,
        [
            (check_no, check.kind, check.column, check.severity)
            for check_no, check in enumerate(all_checks, 1)
        ],
        "check_no int, rule_kind string, column_name string, severity string",
    )
    jobs = [
        lambda: find_first_duplicate(rows, key, compared),
        lambda: checkpoint(
            violation_counts(filter_candidate_violations(rows, rules), cell_checks, key)
        ),
    ]
    duplicates_df, cell_violations_df = run_in_parallel(rows.sparkSession, jobs)
    results_df = (
        cell_violations_df.selectExpr(
            "position + 3 AS check_no", "violations", "first_key", "first_value"
        )
        .union(rows.selectExpr("1", "bigint(count(*) = 0)", "NULL", "NULL"))
        .union(duplicates_df.selectExpr("2", "repeats", "first_key", "NULL"))
    )

    failed_check_no = when(
        (col("severity") == "error") & (col("violations") > 0), col("check_no")
    )
    return checks_df.join(broadcast(results_df), "check_no", "left").select(
        *checks_df.columns,
        coalesce("violations", lit(0)).alias("violations"),
        col("first_key").alias("first_row_id"),
        "first_value",
        F.min(failed_check_no)
        .over(Window.partitionBy())
        .eqNullSafe(col("check_no"))
        .alias("stops_run"),
    )


def enforce_validation_report(report: DataFrame) -> list[str]:
    """Raise `DataError` for the first error in a validation report, or return its warnings if it has no errors."""
    warnings = []
    for check in report.filter("violations > 0").orderBy("check_no").collect():
        column_detail = f" in column {check.column_name}" if check.column_name else ""
        row_detail = (
            "" if check.first_row_id is None else f", first in row {check.first_row_id}"
        )
        value_detail = "" if check.first_value is None else f": {check.first_value!r}"
        message = f"Rule {check.rule_kind} is broken {check.violations} time(s){column_detail}{row_detail}{value_detail}"
        if check.stops_run:
            raise DataError(message)
        warnings.append(message)
    return warnings


def apply_rule_table(
    rows: DataFrame, rule_table: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Evaluate a rule table of any size, adding `status`, `violations` and `first_row_id` to each rule.

    A rule has `rule_kind`, `column_name` and `expected_value`, and may check any of `columns`. Its status
    is 'unknown_rule', 'missing_column', 'passed', 'warning' or 'failed'. A 'warn_constant' rule on a missing
    column compares its expected value with the empty string.
    """
    rule_kind = col("rule_kind")
    column_name = col("column_name")
    is_constant_rule = rule_kind == "warn_constant"
    column_exists = column_name.isin(list(columns)).eqNullSafe(True)
    rule_error = when(
        ~rule_kind.isin("required", *ERROR_KINDS, *WARNING_KINDS), "unknown_rule"
    )
    rules_df = rule_table.withColumns(
        {
            "_fault": rule_error.when(
                ~column_exists & ~is_constant_rule, "missing_column"
            ),
            "_column": when(column_exists, column_name).otherwise(""),
            "_expected": coalesce(
                when(is_constant_rule, col("expected_value")), lit("")
            ),
        }
    )
    join_keys = ["rule_kind", "_column", "_expected"]
    distinct_rules_df = (
        rules_df.filter(col("_fault").isNull() & (rule_kind != "required"))
        .select(join_keys)
        .distinct()
    )
    pending_checks = (Check(*rule) for rule in distinct_rules_df.toLocalIterator())
    batch_results = []
    while (
        checks := sorted(islice(pending_checks, CHECKS_PER_SCAN))
    ) or not batch_results:
        checks_df = create_small_dataframe(
            rows.sparkSession,
            [(position, *check) for position, check in enumerate(checks)],
            "position int, rule_kind string, _column string, _expected string",
        )
        batch_results.append(
            checkpoint(
                violation_counts(rows, checks, key).join(
                    broadcast(checks_df), "position"
                )
            )
        )
    violation_status = when(rule_kind.isin(*WARNING_KINDS), "warning").otherwise(
        "failed"
    )
    return rules_df.join(
        reduce(DataFrame.union, batch_results), join_keys, "left"
    ).select(
        *rule_table.columns,
        coalesce(
            "_fault", when(col("violations") > 0, violation_status).otherwise("passed")
        ).alias("status"),
        when(col("_fault").isNull(), coalesce("violations", lit(0))).alias(
            "violations"
        ),
        col("first_key").alias("first_row_id"),
    )


def find_invalid_rows(
    rows: DataFrame, rules: QualityRules, key: str, compared: Sequence[str]
) -> DataFrame:
    """Return the `key` of each row that is a duplicate or violates an error rule, with its first failure.

    `failed_rule`, `failed_column` and `raw_value` describe that failure, and `bad_cells` counts the invalid cells.
    """
    require_columns(rows, get_required_columns(rules), "table to validate")
    checks = [check for check in build_cell_checks(rules) if check.kind in ERROR_KINDS]
    checked_columns = [check.column for check in checks]
    duplicates_df = find_duplicate_rows(rows, key, compared).select(
        key, lit(-1).alias("position")
    )
    violations_df = violations(
        filter_candidate_violations(rows, rules), checks, key
    ).unionByName(duplicates_df, allowMissingColumns=True)
    invalid_df = violations_df.groupBy(key).agg(
        F.min("position").alias("first"),
        min_by("value", "position").alias("raw_value"),
        size(collect_set(column_name_at(checked_columns))).alias("bad_cells"),
    )
    return invalid_df.select(
        key,
        coalesce(
            column_name_at([check.kind for check in checks], "first"), lit("duplicate")
        ).alias("failed_rule"),
        column_name_at(checked_columns, "first").cast("string").alias("failed_column"),
        "raw_value",
        "bad_cells",
    )
