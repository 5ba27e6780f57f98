"""DuckDB reference queries for the output of the jobs in `streams` once all available input is processed."""

from plumbline.queries.files_sql import PARSED_FILES
from plumbline.queries.sql_fragments import (
    DISTINCT_PREDICTIONS,
    LISTING_CELLS,
    METRIC_AGGREGATES,
    RAW_SELECT_LIST,
    TYPED_LISTINGS,
    rule_violations,
    strip,
)

FILE_MANIFEST = f"""
    WITH {PARSED_FILES}
    SELECT file_name,
           CASE WHEN missing = [] THEN 'landed' WHEN content <> '' THEN 'bad_header' ELSE 'failed' END AS status,
           strlen(nullif(content, '')) AS size_bytes, sha256(nullif(content, '')) AS sha256,
           CASE WHEN missing = [] THEN coalesce(size, 0) END AS record_count
    FROM headers LEFT JOIN (SELECT file_name, count(*) AS size FROM records GROUP BY ALL) USING (file_name)"""

DAILY_VIOLATIONS = f"""
    SELECT received_at::DATE AS received_day, count(*) AS row_count,
           count(*) FILTER ('non_empty' IN kinds) AS blank_rows,
           count(*) FILTER ('numeric' IN kinds) AS non_numeric_rows,
           count(*) FILTER ('datetime' IN kinds) AS bad_date_rows,
           count(*) FILTER ('positive' IN kinds) AS not_positive_rows,
           count(*) FILTER ('warn_non_positive' IN kinds) AS non_positive_price_rows,
           count(*) FILTER ('warn_constant' IN kinds) AS other_country_rows
    FROM listings_raw
    LEFT JOIN (SELECT row_id, list(rule_kind) AS kinds FROM ({rule_violations(LISTING_CELLS)}) GROUP BY row_id) USING (row_id)
    GROUP BY 1"""

DUPLICATE_GROUPS = f"""
    SELECT min(row_id) AS first_row_id, max(row_id) AS last_row_id, count(*) AS copies,
           min(received_at) AS first_received_at, max(received_at) AS last_received_at
    FROM listings_raw GROUP BY {RAW_SELECT_LIST} HAVING copies > 1"""

CITY_MONTH_PRICES = f"""
    SELECT {strip("city")} AS city, year(sold_at)::INTEGER AS sale_year, month(sold_at)::INTEGER AS sale_month,
           count(*) AS listings, avg(price) AS mean_price, min(price) AS min_price, max(price) AS max_price
    FROM {TYPED_LISTINGS} WHERE sold_at IS NOT NULL AND isfinite(price) AND price > 0 AND {strip("city")} <> ''
    GROUP BY 1, 2, 3"""

MONTHLY_METRICS = f"""
    SELECT model_name, date_trunc('month', scored_at)::DATE AS month_start, {METRIC_AGGREGATES}
    FROM {DISTINCT_PREDICTIONS} GROUP BY 1, 2"""
