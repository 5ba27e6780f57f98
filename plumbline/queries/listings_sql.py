"""DuckDB reference queries for the jobs in `listings`."""

from plumbline.housing import (
    ATTRIBUTE_COLUMNS,
    RAW_COLUMNS,
    RAW_NUMERIC_COLUMNS,
    TEXT_COLUMNS,
)
from plumbline.queries.sql_fragments import (
    CELL_CHECKS,
    IS_VALID,
    LISTING_CELLS,
    RAW_SELECT_LIST,
    WHITESPACE_PATTERN,
    TYPED_LISTINGS,
    map_columns,
    rule_violations,
    finite,
    number,
    strip,
    texts,
    parse_timestamp,
)

_STATE = f"regexp_replace({strip('statezip')}, '(?s){WHITESPACE_PATTERN}.*', '')"
_POSTAL_CODE = (
    f"regexp_extract({strip('statezip')}, '(?s){WHITESPACE_PATTERN}+(.*)', 1)"
)

DUPLICATE_ROWS = f"""
    SELECT row_id, min(row_id) OVER equals AS first_row_id, row_number() OVER equals AS copy_no,
           delivery_id = first(delivery_id) OVER equals AS same_delivery
    FROM listings_raw WINDOW equals AS (PARTITION BY {RAW_SELECT_LIST} ORDER BY row_id) QUALIFY copy_no > 1"""

_VIOLATIONS = f"""(
    SELECT row_id, rule_no, rule_kind, column_no, column_name, cell FROM ({rule_violations(LISTING_CELLS)})
    UNION ALL SELECT row_id, 0, 'duplicate', 0, NULL, NULL FROM ({DUPLICATE_ROWS}))"""

VALIDATION_REPORT = f"""
    WITH checks AS ({CELL_CHECKS} UNION ALL VALUES (-1, 'no_rows', NULL, 0), (0, 'duplicate', NULL, 0)),
    found AS (
        SELECT rule_no, column_no, count(*) AS rows_found, min(row_id) AS first_row_id,
               CASE WHEN rule_no > 0 THEN arg_min({strip("cell")}, row_id) END AS first_value
        FROM {_VIOLATIONS} GROUP BY rule_no, column_no),
    report AS (
        SELECT (row_number() OVER (ORDER BY rule_no, column_no))::INTEGER AS check_no, rule_kind, column_name,
               if(rule_no > 4, 'warning', 'error') AS severity,
               coalesce(rows_found, (rule_no < 0 AND NOT EXISTS (FROM listings_raw))::BIGINT) AS violations,
               first_row_id, first_value
        FROM checks LEFT JOIN found USING (rule_no, column_no))
    SELECT *, check_no IS NOT DISTINCT FROM
              (SELECT min(check_no) FROM report WHERE severity = 'error' AND violations > 0) AS stops_run
    FROM report"""

RULE_TABLE_RESULTS = f"""
    WITH cells AS (
        SELECT rule_id, rule_kind, expected_value, row_id, cell
        FROM quality_rules JOIN {LISTING_CELLS} USING (column_name)
        UNION ALL
        SELECT rule_id, rule_kind, expected_value, unnest((SELECT list(row_id) FROM listings_raw)), ''
        FROM quality_rules WHERE coalesce(column_name, '') NOT IN ({texts(RAW_COLUMNS)})),
    found AS (
        SELECT rule_id, count(*) AS rows_found, min(row_id) AS first_found FROM cells
        WHERE CASE WHEN rule_kind = 'non_empty' THEN {strip("cell")} = ''
                   WHEN rule_kind = 'numeric' THEN {number("cell")} IS NULL
                   WHEN rule_kind = 'datetime' THEN {parse_timestamp("cell")} IS NULL
                   WHEN rule_kind IN ('positive', 'warn_non_positive') THEN {number("cell")} <= 0
                   WHEN rule_kind = 'warn_constant' THEN {strip("cell")} <> coalesce(expected_value, '') END
        GROUP BY ALL)
    SELECT rule_id, rule_set,
           CASE WHEN rule_kind NOT IN ('required', 'non_empty', 'numeric', 'datetime', 'positive',
                                       'warn_non_positive', 'warn_constant') THEN 'unknown_rule'
                WHEN rule_kind <> 'warn_constant' AND coalesce(column_name, '') NOT IN ({texts(RAW_COLUMNS)})
                THEN 'missing_column'
                WHEN rows_found IS NULL THEN 'passed' WHEN rule_kind LIKE 'warn%' THEN 'warning' ELSE 'failed'
           END AS status,
           CASE WHEN status NOT IN ('unknown_rule', 'missing_column') THEN coalesce(rows_found, 0) END AS violations,
           CASE WHEN violations > 0 THEN first_found END AS first_row_id
    FROM quality_rules LEFT JOIN found USING (rule_id)"""

QUARANTINE_REASONS = f"""
    SELECT row_id, rule_kind AS failed_rule, column_name AS failed_column, cell AS raw_value,
           (count(DISTINCT column_name) OVER (PARTITION BY row_id))::INTEGER AS bad_cells
    FROM {_VIOLATIONS} WHERE rule_no <= 4
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY rule_no, column_no) = 1"""

MODEL_READY_ROWS = f"""
    SELECT row_id, {map_columns(ATTRIBUTE_COLUMNS, "round({0}, 6) AS {0}".format)}, {strip("city")} AS city, {_STATE} AS state,
           {_POSTAL_CODE} AS zipcode, year(sold_at)::INTEGER AS sale_year, month(sold_at)::INTEGER AS sale_month,
           day(sold_at)::INTEGER AS sale_day, round(price, 6) AS price
    FROM {TYPED_LISTINGS} WHERE {IS_VALID}"""

CUSTOM_MODEL_READY_ROWS = f"""
    SELECT row_id, round(sqft_living, 6) AS sqft_living, round(bedrooms, 6) AS bedrooms, {strip("city")} AS city,
           {strip("country")} AS country, {_STATE} AS state_code, {_POSTAL_CODE} AS postal_code,
           year(sold_at)::INTEGER AS sale_year, month(sold_at)::INTEGER AS sale_month, round(price, 6) AS price
    FROM {TYPED_LISTINGS} WHERE sold_at IS NOT NULL AND price + sqft_living + bedrooms IS NOT NULL"""

DELIVERY_RETENTION = f"""
    SELECT delivery_id,
           CASE WHEN max(received_at) < '2021-01-01' THEN 1 WHEN max(received_at) < '2023-01-01' THEN 2 ELSE 3
           END AS run_no,
           count(*) AS input_rows, count(*) FILTER ({IS_VALID}) AS kept_rows,
           count(*) FILTER (price <= 0) AS dropped_rows,
           input_rows - kept_rows - dropped_rows AS rejected_rows, dropped_rows / input_rows AS drop_rate
    FROM {TYPED_LISTINGS} GROUP BY delivery_id"""

OVERALL_RETENTION = f"""
    SELECT count(*) AS input_rows, count(*) FILTER ({IS_VALID}) AS kept_rows,
           count(*) FILTER (price <= 0) AS dropped_rows, input_rows - kept_rows - dropped_rows AS rejected_rows,
           dropped_rows / nullif(input_rows, 0) AS drop_rate
    FROM {TYPED_LISTINGS}"""

REJECTED_ROWS = f"""
    SELECT row_id, column_name AS failed_column, cell AS raw_value
    FROM {_VIOLATIONS} ANTI JOIN (FROM {TYPED_LISTINGS} WHERE price <= 0) USING (row_id)
    WHERE rule_kind IN ('numeric', 'datetime')
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY column_name <> 'price', column_no) = 1"""

_COERCED = f"""(
    SELECT row_id, sold_at, {map_columns(RAW_NUMERIC_COLUMNS, "nullif({0}, 'nan') AS {0}".format)},
           {map_columns(TEXT_COLUMNS, lambda name: f"CASE WHEN {strip(name)} <> '' THEN {name} END AS {name}")}
    FROM {TYPED_LISTINGS})"""

COERCED_ROWS = f"""
    SELECT * FROM {_COERCED} JOIN (
        SELECT row_id, (count(*) FILTER ({strip("cell")} <> '' AND if(
                   column_name = 'date', {parse_timestamp("cell")} IS NULL, nullif({number("cell")}, 'nan') IS NULL
               )))::INTEGER AS coerced_cells
        FROM {LISTING_CELLS} WHERE column_name NOT IN ({texts(TEXT_COLUMNS)}) GROUP BY row_id) USING (row_id)"""

RAW_COLUMN_PROFILE = f"""
    SELECT column_name, column_no, count(*) AS row_count, (SELECT count(*) FROM ({DUPLICATE_ROWS})) AS duplicate_rows,
           count(*) FILTER ({strip("cell")} = '') AS blank_count, CASE WHEN counted THEN count(v) END AS number_count,
           min(v) AS min_value, round(avg(v), 2) AS mean_value, max(v) AS max_value
    FROM (SELECT *, column_name IN ({texts(RAW_NUMERIC_COLUMNS)}) AS counted,
                 CASE WHEN counted THEN {finite(number("cell"))} END AS v FROM {LISTING_CELLS})
    GROUP BY column_name, column_no, counted"""

FIRST_NON_POSITIVE_PRICES = f"""
    SELECT row_id, count(*) OVER () AS violating_rows, {RAW_SELECT_LIST}
    FROM listings_raw WHERE {number("price")} <= 0 ORDER BY row_id LIMIT 3"""

QUALITY_COUNTS = f"""
    WITH typed AS (SELECT * EXCLUDE (row_id) FROM {_COERCED})
    SELECT count(*) AS raw_rows, (SELECT count(*) FROM ({DUPLICATE_ROWS})) AS text_duplicates,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM typed)) AS typed_duplicates,
           count(*) FILTER (price <= 0) AS non_positive_price_rows,
           count(*) - (SELECT count(*) FROM typed WHERE COLUMNS(*) IS NOT NULL) AS rows_with_gaps
    FROM typed"""

COMMON_RAW_VALUES = f"""
    SELECT dimension, cell_value, count(*) AS row_count,
           (row_number() OVER (PARTITION BY dimension ORDER BY count(*) DESC, cell_value))::INTEGER AS place
    FROM (SELECT unnest(['country', 'city', 'state']) AS dimension,
                 unnest([coalesce(country, ''), coalesce(city, ''), {_STATE}]) AS cell_value FROM listings_raw)
    GROUP BY dimension, cell_value QUALIFY dimension = 'country' OR place <= 10"""

CITY_RANKINGS = f"""
    WITH cities AS (
        SELECT {strip("city")} AS city, count(*) AS listings, median(price) AS median_price, avg(price) AS mean_price
        FROM {TYPED_LISTINGS} WHERE isfinite(price) AND price > 0 AND {strip("city")} <> '' GROUP BY 1)
    SELECT ranking, (row_number() OVER (PARTITION BY ranking ORDER BY score DESC, city))::INTEGER AS place,
           city, listings, median_price, mean_price
    FROM (SELECT *, unnest(['listings', 'median_price']) AS ranking, unnest([listings, median_price]) AS score
          FROM cities)
    QUALIFY place <= 10"""
