"""Cell-level data quality checks on string columns, and operators that find violations."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, min_by, when

from plumbline.functions.cells import (
    all_simple_decimals,
    is_blank,
    strip_whitespace,
    to_number,
    to_timestamp,
)
from plumbline.operators.columns import (
    column_name_at,
    require_columns,
    unpivot_columns,
    with_columns_evaluated_once,
)
from plumbline.settings import QualityRules

ERROR_KINDS = ("non_empty", "numeric", "datetime", "positive")
WARNING_KINDS = ("warn_non_positive", "warn_constant")


class Check(NamedTuple):
    """A data quality rule applied to one column or to the whole table."""

    kind: str
    column: str | None
    expected: str = ""

    @property
    def severity(self) -> str:
        """The severity level: an 'error' fails the run, while a 'warning' is only reported."""
        return "warning" if self.kind in WARNING_KINDS else "error"


def build_cell_checks(rules: QualityRules) -> list[Check]:
    """Expand the rules into deduplicated checks in order of precedence: errors first, then warnings."""
    column_checks = [
        Check(kind, name)
        for kind in (*ERROR_KINDS, "warn_non_positive")
        for name in getattr(rules, kind)
    ]
    constant_checks = [
        Check("warn_constant", name, expected)
        for name, expected in rules.warn_constant.items()
    ]
    return list(dict.fromkeys(column_checks + constant_checks))


def get_required_columns(rules: QualityRules) -> list[str]:
    """Return the columns needed to apply the rules. A missing `warn_constant` column only causes a warning."""
    checked_columns = [
        check.column
        for check in build_cell_checks(rules)
        if check.kind != "warn_constant"
    ]
    return list(dict.fromkeys([*rules.required, *checked_columns]))


def may_violate_rules(rules: QualityRules, columns: Sequence[str]) -> Column:
    """Build a cheap pre-filter for rows with these `columns`. It matches every row that violates a cell rule."""
    positive_columns = [*rules.positive, *rules.warn_non_positive]
    conditions = [~all_simple_decimals(rules.numeric, positive_columns)]
    for check in build_cell_checks(rules):
        if check.column not in columns:
            conditions.append(lit(check.expected != ""))
        elif check.kind in ("datetime", "warn_constant") or check.column not in (
            *rules.numeric,
            *positive_columns,
        ):
            conditions.append(
                _violates_rule(check.kind, check.column, lit(check.expected))
            )
    return reduce(operator.or_, conditions)


def filter_candidate_violations(df: DataFrame, rules: QualityRules) -> DataFrame:
    """Return the rows that need cell-by-cell validation, usually a small fraction of the input."""
    return (
        with_columns_evaluated_once(
            df, {"_doubtful": may_violate_rules(rules, df.columns)}
        )
        .filter("_doubtful")
        .drop("_doubtful")
    )


def violates_check(checks: Sequence[Check]) -> Column:
    """Return whether `value` violates the check at its `position`, for cells unpivoted in the order of `checks`."""
    expected = column_name_at([check.expected for check in checks])
    is_violation = lit(False)
    for kind in reversed(dict.fromkeys(check.kind for check in checks)):
        positions = ", ".join(
            str(position) for position, check in enumerate(checks) if check.kind == kind
        )
        is_violation = when(
            expr(f"position IN ({positions})"), _violates_rule(kind, "value", expected)
        ).otherwise(is_violation)
    return is_violation


def violations(df: DataFrame, checks: Sequence[Check], key: str) -> DataFrame:
    """Return one row per violation, with the row's `key`, the check's `position` and the cell's `value`."""
    cells = [
        check.column if check.column in df.columns else lit("") for check in checks
    ]
    return unpivot_columns(df, cells or [lit("")], key).filter(violates_check(checks))


def violation_counts(df: DataFrame, checks: Sequence[Check], key: str) -> DataFrame:
    """Return each failed check's `position`, `violations` count, and smallest violating key with its trimmed value."""
    grouped = violations(df, checks, key).groupBy("position")
    return grouped.agg(
        count("*").alias("violations"),
        F.min(key).alias("first_key"),
        min_by(strip_whitespace("value"), key).alias("first_value"),
    )


def with_violation_flags(df: DataFrame, rules: QualityRules) -> DataFrame:
    """Add a `breaks_<kind>` flag for each kind of cell rule, true if the row violates it in any column."""
    require_columns(df, get_required_columns(rules), "table to check")
    checks = build_cell_checks(rules)
    placeholders = {
        check.column: lit("") for check in checks if check.column not in df.columns
    }
    check_flags = {
        f"_broken_{position}": col("_doubtful")
        & _violates_rule(check.kind, check.column, lit(check.expected))
        for position, check in enumerate(checks)
    }

    def has_violation(kind: str) -> Column:
        flag_cols = [
            col(name) for name, check in zip(check_flags, checks) if check.kind == kind
        ]
        return reduce(operator.or_, flag_cols, lit(False)).eqNullSafe(True)

    kind_flags = {
        f"breaks_{kind}": has_violation(kind) for kind in (*ERROR_KINDS, *WARNING_KINDS)
    }
    screened_df = with_columns_evaluated_once(
        df.withColumns(placeholders),
        {"_doubtful": may_violate_rules(rules, df.columns)},
    )
    return (
        with_columns_evaluated_once(screened_df, check_flags)
        .withColumns(kind_flags)
        .drop("_doubtful", *check_flags, *placeholders)
    )


def _violates_rule(kind: str, col_name: str, expected: Column) -> Column:
    """Return true where the column violates a rule of this kind, otherwise false or null. NaN is never <= 0."""
    match kind:
        case "non_empty":
            return is_blank(col_name)
        case "numeric":
            return to_number(col_name).isNull()
        case "datetime":
            return to_timestamp(col_name).isNull()
        case "positive" | "warn_non_positive":
            return to_number(col_name) <= 0
        case "warn_constant":
            return strip_whitespace(col_name) != expected
    raise ValueError(f"Unknown kind of rule: {kind}")
