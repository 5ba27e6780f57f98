"""DuckDB reference queries for the jobs in `prediction_errors`."""

from plumbline.queries.sql_fragments import (
    DISTINCT_PREDICTIONS,
    METRIC_AGGREGATES,
    finite,
    histogram,
    strip,
)

RESIDUALS = """
    SELECT prediction_id, run_id, model_name, actual_price, predicted_price,
           predicted_price - actual_price AS signed_error, abs(signed_error) AS absolute_error,
           100 * absolute_error / nullif(actual_price, 0) AS ape_percent
    FROM prediction_log WHERE isfinite(actual_price) AND isfinite(predicted_price)"""

RUN_METRICS = f"SELECT run_id, model_name, {METRIC_AGGREGATES} FROM {DISTINCT_PREDICTIONS} GROUP BY run_id, model_name"

WORST_CITIES = f"""
    SELECT model_name, city,
           (row_number() OVER (PARTITION BY model_name ORDER BY avg(absolute_error) DESC, city))::INTEGER AS place,
           count(*) AS listings, avg(absolute_error) AS mean_absolute_error, avg(ape_percent) AS mean_ape_percent
    FROM (SELECT * REPLACE ({strip("city")} AS city) FROM {DISTINCT_PREDICTIONS})
    WHERE city <> '' GROUP BY model_name, city HAVING listings >= 5 QUALIFY place <= 10"""

LARGEST_ERRORS = f"""
    SELECT model_name,
           (row_number() OVER (PARTITION BY model_name ORDER BY absolute_error DESC, prediction_id))::INTEGER AS place,
           prediction_id, actual_price, predicted_price, absolute_error, ape_percent,
           city, bedrooms, bathrooms, sqft_living
    FROM {DISTINCT_PREDICTIONS} QUALIFY place <= 10"""

ERROR_BINS = histogram(
    f"SELECT model_name, signed_error AS v FROM {DISTINCT_PREDICTIONS}",
    group="model_name",
    bins=30,
)

PRICE_RANGES = f"""
    SELECT run_id, model_name, min({finite("price")}) AS min_price, max({finite("price")}) AS max_price
    FROM (SELECT *, unnest([actual_price, predicted_price]) AS price FROM prediction_log) GROUP BY ALL"""

PRICE_BAND_ERRORS = f"""
    WITH errors AS (SELECT *, quantile_cont(actual_price, [0.25, 0.5, 0.75]) OVER () AS q FROM {DISTINCT_PREDICTIONS})
    SELECT model_name, {strip("city")} AS city,
           (1 + len(list_filter(q, lambda quartile: quartile < actual_price)))::INTEGER AS price_band,
           count(*) AS listings, avg(signed_error) AS mean_signed_error, avg(absolute_error) AS mean_absolute_error
    FROM errors WHERE {strip("city")} <> '' GROUP BY 1, 2, 3"""
