"""DuckDB reference queries for the jobs in `training` that need no model or have a closed-form solution."""

from plumbline.housing import FEATURES
from plumbline.queries.sql_fragments import map_columns, finite, number, strip, texts

UNUSABLE_REQUESTS = f"""
    SELECT request_id, [{texts(FEATURES.numeric)}][first_bad] AS failed_column,
           [{map_columns(FEATURES.numeric)}][first_bad] AS raw_value
    FROM (SELECT *, list_position([{map_columns(FEATURES.numeric, lambda column: f"{finite(number(column))} IS NULL")}], true)
                    AS first_bad
          FROM score_requests)
    WHERE first_bad IS NOT NULL"""

# With one numeric and one categorical feature, the slope equals that of the data centred within each city (Frisch and
# Waugh, 1933). The intercept that minimises the norm of the scaled coefficients is the variance-weighted mean city offset.
AREA_AND_CITY_PREDICTIONS = f"""
    WITH sales AS (
        SELECT {strip("city")} AS place, sqft_living AS x, price AS y
        FROM sold_homes WHERE isfinite(sqft_living) AND isfinite(price)),
    cities AS (
        SELECT place, sum(regr_sxy(y, x)) OVER () / sum(regr_sxx(y, x)) OVER () AS slope, avg(x) AS mean_x,
               avg(y) AS mean_y, count(*) * (sum(count(*)) OVER () - count(*)) AS weight
        FROM sales GROUP BY place),
    offsets AS (SELECT *, mean_y - slope * mean_x AS base FROM cities)
    SELECT DISTINCT request_id, base IS NOT NULL AS city_seen,
           coalesce(base, (SELECT sum(base * weight) / sum(weight) FROM offsets))
           + x * (SELECT min(slope) FROM cities) AS predicted_price
    FROM (SELECT request_id, {strip("city")} AS place, {number("sqft_living")} AS x FROM score_requests)
    LEFT JOIN offsets USING (place)
    WHERE isfinite(x)"""
