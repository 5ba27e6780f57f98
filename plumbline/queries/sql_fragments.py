"""Shared SQL fragments for the DuckDB reference queries, which define each built-in job's output independently of Spark."""

from collections.abc import Callable, Iterable

from plumbline.housing import (
    ATTRIBUTE_COLUMNS,
    MODEL_NUMERIC_COLUMNS,
    RAW_COLUMNS,
    RAW_NUMERIC_COLUMNS,
    QUALITY_RULES,
    TEXT_COLUMNS,
)

WHITESPACE_PATTERN = r"[\t-\r\x1c-\x1f\x{85}\p{Z}]"
_DIGITS_PATTERN = "[0-9]+(_[0-9]+)*"
_NUMBER_PATTERN = rf"(?i)[+-]?(({_DIGITS_PATTERN}\.?|({_DIGITS_PATTERN})?\.{_DIGITS_PATTERN})(e[+-]?{_DIGITS_PATTERN})?|nan|inf|infinity)"
_TIMESTAMP_PATTERN = rf"\d{{4}}-\d\d?-\d\d?{WHITESPACE_PATTERN}+\d\d?:\d\d?:\d\d?"


def strip(cell: str) -> str:
    """Return SQL that trims leading and trailing whitespace from `cell` and maps null to an empty string."""
    return f"regexp_replace(coalesce({cell}, ''), '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def number(cell: str) -> str:
    """Return SQL that parses `cell` as a double, yielding null if it is not numeric."""
    trimmed = strip(cell)
    return f"CASE WHEN regexp_full_match({trimmed}, '{_NUMBER_PATTERN}') THEN try_cast(replace({trimmed}, '_', '') AS DOUBLE) END"


def parse_timestamp(cell: str) -> str:
    """Return SQL that parses `cell` as a timestamp, yielding null if it is invalid."""
    trimmed = strip(cell)
    return f"""CASE WHEN regexp_full_match({trimmed}, '{_TIMESTAMP_PATTERN}') AND {trimmed} NOT LIKE '0000%'
                    THEN try_strptime(regexp_replace({trimmed}, '{WHITESPACE_PATTERN}+', ' '), '%Y-%m-%d %H:%M:%S') END"""


def finite(value: str) -> str:
    """Return SQL that casts `value` to a double, yielding null if it is NaN or infinite."""
    return f"CASE WHEN isfinite({value}::DOUBLE) THEN {value}::DOUBLE END"


def map_columns(
    columns: Iterable[str], template: Callable[[str], str] = str, separator: str = ", "
) -> str:
    """Apply `template` to each quoted column name and join the results with `separator`."""
    return separator.join(template(f'"{column}"') for column in columns)


def texts(names: Iterable[str]) -> str:
    """Format `names` as comma-separated SQL string literals."""
    return ", ".join(f"'{name}'" for name in names)


def unpivot_select_items(
    columns: Iterable[str], value: Callable[[str], str] = str
) -> str:
    """Return SELECT items that unpivot `columns` into `column_no` (1-based), `column_name` and `cell`."""
    columns = list(columns)
    return f"""unnest(generate_series(1, {len(columns)}))::INTEGER AS column_no, unnest([{texts(columns)}]) AS column_name,
               unnest([{map_columns(columns, value)}]) AS cell"""


def rule_violations(unpivoted_table: str) -> str:
    """Return a query with one row per raw cell and standard quality rule it violates, with `rule_no` and `rule_kind`."""
    return f"""
        SELECT * FROM {unpivoted_table} JOIN ({CELL_CHECKS}) USING (column_no, column_name)
        WHERE CASE rule_kind WHEN 'non_empty' THEN {strip("cell")} = ''
                             WHEN 'numeric' THEN {number("cell")} IS NULL
                             WHEN 'datetime' THEN {parse_timestamp("cell")} IS NULL
                             WHEN 'warn_constant' THEN {strip("cell")} <> 'USA'
                             ELSE {number("cell")} <= 0 END"""


RAW_SELECT_LIST = map_columns(RAW_COLUMNS)

CELL_CHECKS = f"""
    SELECT *, list_position([{texts(RAW_COLUMNS)}], column_name) AS column_no
    FROM (SELECT rule_no, rule_kind, unnest(names) AS column_name
          FROM (VALUES (1, 'non_empty', [{texts(RAW_COLUMNS)}]), (2, 'numeric', [{texts(RAW_NUMERIC_COLUMNS)}]),
                       (3, 'datetime', ['date']), (4, 'positive', [{texts(QUALITY_RULES.positive)}]),
                       (5, 'warn_non_positive', ['price']), (6, 'warn_constant', ['country'])
               ) rules(rule_no, rule_kind, names))"""

LISTING_CELLS = f"(SELECT row_id, received_at, {unpivot_select_items(RAW_COLUMNS)} FROM listings_raw)"

TYPED_LISTINGS = f"""(
    SELECT row_id, delivery_id, received_at, {parse_timestamp("date")} AS sold_at,
           {map_columns(RAW_NUMERIC_COLUMNS, lambda column: f"{number(column)} AS {column}")}, {map_columns(TEXT_COLUMNS)}
    FROM listings_raw)"""

IS_VALID = f"price > 0 AND sold_at IS NOT NULL AND {map_columns(ATTRIBUTE_COLUMNS, '{} IS NOT NULL'.format, ' AND ')}"
IS_COMPLETE = map_columns(MODEL_NUMERIC_COLUMNS, "isfinite({}::DOUBLE)".format, " AND ")

SALE_NUMERIC_CELLS = f"(SELECT home_id, {unpivot_select_items(MODEL_NUMERIC_COLUMNS, finite)} FROM sold_homes)"

METRIC_AGGREGATES = """
    count(*) AS evaluated_row_count, avg(abs(predicted_price - actual_price)) AS mae,
    sqrt(avg((predicted_price - actual_price) ** 2)) AS rmse,
    CASE WHEN count(*) < 2 THEN NULL
         WHEN min(actual_price) = max(actual_price) THEN bool_and(predicted_price = actual_price)::DOUBLE
         ELSE 1 - avg((predicted_price - actual_price) ** 2) / var_pop(actual_price) END AS r2"""

DISTINCT_PREDICTIONS = """(
    SELECT DISTINCT *, predicted_price - actual_price AS signed_error, abs(signed_error) AS absolute_error,
           100 * absolute_error / nullif(actual_price, 0) AS ape_percent
    FROM prediction_log WHERE isfinite(actual_price) AND isfinite(predicted_price))"""


def json_field(json_text: str, field_name: str, sql_type: str) -> str:
    """Return SQL that extracts a JSON object field as `sql_type`, yielding null if its JSON type does not match."""
    field = f"(CASE WHEN json_valid({json_text}) THEN {json_text} END::JSON -> '$.{field_name}')"
    type_checks = {
        "VARCHAR": f"json_type({field}) = 'VARCHAR'",
        "BIGINT": f"json_type({field}) IN ('BIGINT', 'UBIGINT')",
        "DOUBLE": f"json_type({field}) IN ('BIGINT', 'UBIGINT', 'DOUBLE')",
        "VARCHAR[]": f"json_type({field}) = 'ARRAY' AND list_has_all(['VARCHAR'], json_type({field}, '$[*]'))",
    }
    value = (
        f"{field} ->> '$'"
        if sql_type == "VARCHAR"
        else f"try_cast({field} AS {sql_type})"
    )
    return f"CASE WHEN {type_checks[sql_type]} THEN {value} END"


def histogram(values_query: str, group: str, bins: int) -> str:
    """Return a query that computes an equal-width histogram of column `v` in `values_query` for each `group`."""
    return f"""
        WITH vals AS ({values_query}),
        ranges AS (
            SELECT {group}, min(v) - if(min(v) = max(v), 0.5, 0) AS low, max(v) + if(min(v) = max(v), 0.5, 0) AS high
            FROM vals GROUP BY ALL),
        counts AS (
            SELECT {group}, least(floor({bins} * (v - low) / (high - low)), {bins - 1}) AS bin_no, count(*) AS listings
            FROM vals JOIN ranges USING ({group}) GROUP BY ALL)
        SELECT {group}, bin_no::INTEGER AS bin_no, low + bin_no * (high - low) / {bins} AS lower_edge,
               low + (bin_no + 1) * (high - low) / {bins} AS upper_edge, coalesce(listings, 0) AS listings
        FROM (SELECT *, unnest(range({bins})) AS bin_no FROM ranges) LEFT JOIN counts USING ({group}, bin_no)"""
