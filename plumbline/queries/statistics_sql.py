"""DuckDB reference queries for the jobs in `statistics`."""

from plumbline.housing import FEATURES
from plumbline.queries.sql_fragments import (
    SALE_NUMERIC_CELLS,
    histogram,
    unpivot_select_items,
    strip,
)

NUMERIC_SUMMARY = f"""
    SELECT column_name, count(cell) AS value_count, avg(cell) AS mean_value, stddev_samp(cell) AS std_value,
           min(cell) AS min_value, quantile_cont(cell, 0.25) AS p25, quantile_cont(cell, 0.5) AS p50,
           quantile_cont(cell, 0.75) AS p75, quantile_cont(cell, 0.9) AS p90, quantile_cont(cell, 0.95) AS p95,
           max(cell) AS max_value
    FROM {SALE_NUMERIC_CELLS} GROUP BY ALL"""

FEATURE_PROFILE = f"""
    SELECT column_name AS feature, 'numeric' AS feature_type, count(*) - count(cell) AS missing_values,
           count(DISTINCT cell) AS unique_values
    FROM {SALE_NUMERIC_CELLS} WHERE column_name <> 'price' GROUP BY column_name
    UNION ALL
    SELECT column_name, 'categorical', count(*) FILTER (cell = ''), count(DISTINCT nullif(cell, ''))
    FROM (SELECT {unpivot_select_items(FEATURES.categorical, strip)} FROM sold_homes) GROUP BY column_name"""

CITY_PRICES = f"""
    SELECT {strip("city")} AS city, count(*) AS listings, median(price) AS median_price, avg(price) AS mean_price
    FROM sold_homes WHERE isfinite(price) AND {strip("city")} <> '' GROUP BY 1"""

BEDROOM_PRICES = """
    SELECT bedrooms, count(*) AS listings, median(price) AS median_price, avg(price) AS mean_price
    FROM sold_homes WHERE isfinite(price) AND isfinite(bedrooms) GROUP BY ALL"""

PRICE_BINS = histogram(
    """SELECT unnest(['price', 'log10_price']) AS measure, unnest([price, log10(greatest(price, 1))]) AS v
       FROM sold_homes WHERE isfinite(price)""",
    group="measure",
    bins=40,
)

_PAIRS = f"""(
    SELECT a.column_name AS column_a, b.column_name AS column_b, count(a.cell + b.cell) AS pair_count,
           nullif(corr(a.cell, b.cell), 'nan') AS correlation, covar_samp(a.cell, b.cell) AS covariance
    FROM {SALE_NUMERIC_CELLS} a JOIN {SALE_NUMERIC_CELLS} b USING (home_id) GROUP BY ALL)"""

PAIR_CORRELATIONS = f"SELECT column_a, column_b, pair_count, correlation FROM {_PAIRS}"

PAIR_COVARIANCES = f"""
    SELECT column_a, column_b, covariance, covariance / nullif(max(abs(covariance)) OVER (), 0) AS scaled_covariance
    FROM {_PAIRS}"""

PRICE_CORRELATIONS = f"""
    SELECT column_a AS feature, correlation AS correlation_with_price,
           (row_number() OVER (ORDER BY abs(correlation) DESC NULLS LAST, column_a))::INTEGER AS place
    FROM {_PAIRS} WHERE column_b = 'price' AND column_a <> 'price'"""

SPLIT_ASSIGNMENTS = """
    SELECT home_id,
           if(row_number() OVER (ORDER BY sha256('42:' || home_id)) <= ceil(count(*) OVER () / 5), 'test', 'train')
           AS split_name
    FROM sold_homes"""

FOLD_ASSIGNMENTS = """
    SELECT home_id, ((row_number() OVER (ORDER BY sha256('42:' || home_id)) - 1) % 5)::INTEGER AS fold
    FROM sold_homes WHERE isfinite(price)"""
