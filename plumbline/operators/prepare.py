"""Parsing of raw string rows into typed rows. All operations are shuffle-free and support streaming DataFrames."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count_if,
    dayofmonth,
    element_at,
    isnotnull,
    isnull,
    lit,
    month,
    nanvl,
    try_divide,
    when,
    year,
)

from plumbline.functions.cells import (
    all_simple_decimals,
    split_first_word,
    is_blank,
    strip_whitespace,
    to_number,
    to_timestamp,
)
from plumbline.functions.names import column, quoted
from plumbline.functions.numbers import is_finite, round_to_six_decimals
from plumbline.operators.columns import require_columns, with_columns_evaluated_once
from plumbline.settings import TransformSettings

KEPT, DROPPED, REJECTED, UNUSABLE = OUTCOMES = (
    "kept",
    "dropped",
    "rejected",
    "unusable",
)
REASON_COLUMNS = ("failed_column", "raw_value")


def classify_rows(
    raw: DataFrame, settings: TransformSettings, keep_columns: Sequence[str]
) -> DataFrame:
    """Return every raw row with its `keep_columns`, model-ready values, `_outcome` and `REASON_COLUMNS`.

    The target is validated first, regardless of other errors: a row is rejected if the target is not numeric, and
    dropped if it is not positive and `drop_non_positive_target` is set. Next, an unparseable date or number rejects
    the row. With `finite_only`, NaN or infinity marks it unusable. All other rows are kept.
    """
    numeric = list(dict.fromkeys([settings.target, *settings.numeric]))
    required = [
        *keep_columns,
        *numeric,
        *settings.categorical,
        settings.date,
        settings.compound,
    ]
    require_columns(raw, required, "table to transform")

    numeric_aliases = {name: f"_number_{index}" for index, name in enumerate(numeric)}
    parse_exprs = {alias: to_number(name) for name, alias in numeric_aliases.items()}
    parsed = with_columns_evaluated_once(
        raw, parse_exprs | {"_time": to_timestamp(settings.date)}
    )
    validation_order = {
        settings.target: numeric_aliases[settings.target],
        settings.date: "_time",
        **numeric_aliases,
    }
    must_be_finite = numeric_aliases if settings.finite_only else {}
    failure_exprs = {
        "_unparsed": first_failing_column(
            {name: isnotnull(alias) for name, alias in validation_order.items()}
        ),
        "_not_finite": first_failing_column(
            {name: is_finite(alias) for name, alias in must_be_finite.items()}
        ),
    }

    is_dropped = lit(settings.drop_non_positive_target) & (
        col(numeric_aliases[settings.target]) <= 0
    )
    outcome = when(is_dropped, DROPPED).when(isnotnull("_unparsed"), REJECTED)
    failed_column = when(is_dropped, None).otherwise(
        coalesce("_unparsed", "_not_finite")
    )
    validated = with_raw_value(
        with_columns_evaluated_once(parsed, failure_exprs),
        failed_column,
        list(validation_order),
    )

    output_exprs = {
        **dict(zip(settings.compound_parts, split_first_word(settings.compound))),
        **dict(
            zip(
                settings.date_parts,
                (year("_time"), month("_time"), dayofmonth("_time")),
            )
        ),
        **{
            name: round_to_six_decimals(alias)
            for name, alias in numeric_aliases.items()
        },
        **{name: strip_whitespace(name) for name in settings.categorical},
    }
    return validated.select(
        *map(quoted, keep_columns),
        *(output_exprs[name].alias(name) for name in settings.output_columns),
        outcome.when(isnotnull("_not_finite"), UNUSABLE)
        .otherwise(KEPT)
        .alias("_outcome"),
        *REASON_COLUMNS,
    )


def kept_rows(classified: DataFrame) -> DataFrame:
    """Return the model-ready rows from the output of `classify_rows`."""
    return classified.filter(col("_outcome") == KEPT).drop("_outcome", *REASON_COLUMNS)


def select_quarantined_rows(
    classified: DataFrame, keep_columns: Sequence[str]
) -> DataFrame:
    """Return the rejected and unusable rows, each with its `outcome`, first failing column and raw value."""
    quarantined = classified.filter(col("_outcome").isin(REJECTED, UNUSABLE))
    return quarantined.select(
        *map(quoted, keep_columns), col("_outcome").alias("outcome"), *REASON_COLUMNS
    )


def find_rows_to_quarantine(
    raw: DataFrame, settings: TransformSettings, keep_columns: Sequence[str]
) -> DataFrame:
    """Find the rejected and unusable rows in raw data, prefiltering clearly valid rows to avoid fully parsing them."""
    is_clearly_valid = (
        all_simple_decimals([settings.target, *settings.numeric])
        & to_timestamp(settings.date).isNotNull()
    )
    return select_quarantined_rows(
        classify_rows(raw.filter(~is_clearly_valid), settings, keep_columns),
        keep_columns,
    )


def outcome_counts() -> list[Column]:
    """Build aggregates over classified rows: `input_rows`, `<outcome>_rows` for each outcome, and `drop_rate`."""
    counts = {name: count_if(col("_outcome") == name) for name in OUTCOMES}
    return [
        F.count("*").alias("input_rows"),
        *(count.alias(f"{name}_rows") for name, count in counts.items()),
        try_divide(counts[DROPPED], F.count("*")).alias("drop_rate"),
    ]


def coerce_types(
    raw: DataFrame,
    numbers: Sequence[str],
    timestamps: Sequence[str],
    strings: Sequence[str],
) -> DataFrame:
    """Cast the given columns in place, keeping every row. Blanks, unparseable values and NaN become null.

    `coerced_cells` counts the non-blank numeric and timestamp values in each row that were coerced to null.
    """
    require_columns(raw, [*numbers, *timestamps, *strings], "table to coerce")
    cast_exprs = {
        **{name: nanvl(to_number(name), lit(None).cast("double")) for name in numbers},
        **{name: to_timestamp(name) for name in timestamps},
        **{name: when(~is_blank(name), column(name)) for name in strings},
    }
    aliases = {name: f"_typed_{index}" for index, name in enumerate(cast_exprs)}
    parsed = with_columns_evaluated_once(
        raw, {aliases[name]: expr for name, expr in cast_exprs.items()}
    )
    coerced_flags = [
        (isnull(aliases[name]) & ~is_blank(name)).cast("int")
        for name in (*numbers, *timestamps)
    ]
    return parsed.select(
        *(
            col(aliases[name]).alias(name) if name in aliases else quoted(name)
            for name in raw.columns
        ),
        sum(coerced_flags, lit(0)).alias("coerced_cells"),
    )


def first_failing_column(conditions: dict[str, Column]) -> Column:
    """Return the name of the first column whose condition is false, or null if there is none."""
    failures = [when(~condition, name) for name, condition in conditions.items()]
    return coalesce(*failures, lit(None).cast("string"))


def with_raw_value(
    df: DataFrame, failed_column: Column, candidates: Sequence[str]
) -> DataFrame:
    """Add `REASON_COLUMNS`: `failed_column`, which is null or one of `candidates`, and its `raw_value` as a string."""
    raw_values = F.expr(
        f"array({', '.join(f'string({quoted(name)})' for name in candidates)})"
    ).cast("array<string>")
    position = array_position(
        lit(list(candidates)).cast("array<string>"), col("failed_column")
    )
    with_failed_column = with_columns_evaluated_once(
        df, {"failed_column": failed_column}
    )
    return with_failed_column.withColumn(
        "raw_value", when(position > 0, element_at(raw_values, position.cast("int")))
    )
