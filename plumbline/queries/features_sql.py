"""DuckDB reference queries for the jobs in `features`."""

from plumbline.housing import FEATURES
from plumbline.queries.sql_fragments import (
    IS_COMPLETE,
    map_columns,
    finite,
    number,
    unpivot_select_items,
    strip,
)

_COMPLETE_SALES = f"(FROM sold_homes WHERE {IS_COMPLETE})"
_COMPLETE_HOLDOUT = f"(FROM holdout_homes WHERE {IS_COMPLETE})"
_SAFE_STDDEV = "if(min({0}) < max({0}), stddev_pop({0}), 1)".format
_RESULT_FOR_COLUMN = "max(result) FILTER (column_name = '{}')".format


def _numbers(table: str) -> str:
    return f"(SELECT home_id, {unpivot_select_items(FEATURES.numeric, finite)} FROM {table})"


def _unpivot_categories(table: str) -> str:
    return f"(SELECT home_id, {unpivot_select_items(FEATURES.categorical, strip)} FROM {table})"


def _dense_entries(table: str, separator: str, level_filter: str) -> str:
    """Build a subquery with one row per design matrix entry `x`, including zeros.

    Categorical columns are one-hot encoded using the levels found in the complete sales.
    """
    return f"""(
        SELECT home_id, column_name AS feature, cell AS x FROM {_numbers(table)}
        UNION ALL
        SELECT home_id, column_name || '{separator}' || level, (cell = level)::DOUBLE
        FROM {_unpivot_categories(table)}
        JOIN (SELECT DISTINCT column_name, cell AS level FROM {_unpivot_categories(_COMPLETE_SALES)} WHERE {level_filter})
        USING (column_name))"""


_SALES_DESIGN_MATRIX = _dense_entries(_COMPLETE_SALES, "_", "cell <> ''")

SPARSE_ENTRIES = f"""
    SELECT home_id, feature, feature_index, x AS feature_value, x / deviation AS scaled_value
    FROM {_dense_entries(_COMPLETE_HOLDOUT, "=", "true")}
    JOIN (SELECT feature, (row_number() OVER (ORDER BY feature) - 1)::INTEGER AS feature_index,
                 {_SAFE_STDDEV("x")} AS deviation
          FROM {_dense_entries(_COMPLETE_SALES, "=", "true")} GROUP BY feature) USING (feature)
    WHERE x <> 0"""

_MODES = f"""(
    SELECT column_name, cell AS fill FROM {_unpivot_categories("sold_homes")} WHERE cell <> '' GROUP BY column_name, cell
    QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, cell) = 1)"""

_FITTED_PARAMS_CTES = f"""scales AS (
        SELECT column_no, column_name, fill, avg(coalesce(cell, fill)) AS mean,
               {_SAFE_STDDEV("coalesce(cell, fill)")} AS deviation
        FROM (SELECT *, median(cell) OVER (PARTITION BY column_no) AS fill FROM {_numbers("sold_homes")})
        WHERE fill IS NOT NULL GROUP BY column_no, column_name, fill),
    names AS (
        SELECT feature, (row_number() OVER (ORDER BY is_place, column_no, feature) - 1)::INTEGER AS feature_index
        FROM (SELECT false AS is_place, column_no, column_name AS feature FROM scales
              UNION SELECT true, column_no, column_name || '_' || cell
                    FROM {_unpivot_categories("sold_homes")} WHERE cell <> ''))"""

PREPROCESSED_ENTRIES = f"""
    WITH {_FITTED_PARAMS_CTES},
    entries AS (
        SELECT home_id, column_name AS feature, (coalesce(cell, fill) - mean) / deviation AS feature_value
        FROM {_numbers("holdout_homes")} JOIN scales USING (column_name)
        UNION ALL
        SELECT home_id, column_name || '_' || if(cell = '', fill, cell), 1
        FROM {_unpivot_categories("holdout_homes")} JOIN {_MODES} USING (column_name))
    SELECT home_id, feature, feature_index, feature_value FROM entries JOIN names USING (feature)"""

PREPARED_REQUESTS = f"""
    WITH {_FITTED_PARAMS_CTES},
    requests AS (SELECT DISTINCT * FROM score_requests),
    cells AS (
        SELECT request_id, column_name, cell IS NULL AS is_gap, (coalesce(cell, fill) - mean) / deviation AS result
        FROM (SELECT request_id, {unpivot_select_items(FEATURES.numeric, lambda name: finite(number(name)))} FROM requests)
        LEFT JOIN scales USING (column_name)
        UNION ALL
        SELECT request_id, column_name, cell = '', feature_index
        FROM (SELECT request_id, {unpivot_select_items(FEATURES.categorical, strip)} FROM requests)
        LEFT JOIN {_MODES} USING (column_name)
        LEFT JOIN names ON feature = column_name || '_' || if(cell = '', fill, cell))
    SELECT request_id, {", ".join(f"{_RESULT_FOR_COLUMN(name)} AS {name}" for name in FEATURES.numeric)},
           {", ".join(f"{_RESULT_FOR_COLUMN(name)}::INTEGER AS {name}_index" for name in FEATURES.categorical)},
           count_if(is_gap)::INTEGER AS missing_cells, (SELECT count(*) FROM names)::INTEGER AS encoded_feature_count
    FROM cells GROUP BY request_id"""


def _z_score(name: str) -> str:
    value = finite(name)
    return f"({value} - (SELECT avg({value}) FROM sold_homes)) / (SELECT {_SAFE_STDDEV(value)} FROM sold_homes) AS {name}"


def _impute_median(name: str) -> str:
    return f"coalesce({finite(name)}, (SELECT median({finite(name)}) FROM sold_homes)) AS {name}"


Z_SCORES = (
    f"SELECT home_id, {map_columns(FEATURES.numeric, _z_score)} FROM holdout_homes"
)

MEDIAN_IMPUTED = f"""
    SELECT home_id, {map_columns(FEATURES.numeric, _impute_median)},
           {map_columns(FEATURES.numeric, lambda name: f"({finite(name)} IS NULL)::INTEGER", " + ")} AS missing_cells
    FROM holdout_homes"""

MODE_IMPUTED = f"""
    SELECT home_id,
           coalesce(nullif({strip("city")}, ''), (SELECT fill FROM {_MODES} WHERE column_name = 'city')) AS city,
           coalesce(nullif({strip("state")}, ''), (SELECT fill FROM {_MODES} WHERE column_name = 'state')) AS state,
           {strip("city")} = '' AS city_was_blank, {strip("state")} = '' AS state_was_blank
    FROM holdout_homes"""

F_STATISTICS = f"""
    SELECT feature,
           CASE WHEN n < 3 OR r2 IS NULL OR isnan(r2) THEN 0 WHEN r2 > 1 - 1e-14 THEN 1.7976931348623157e308
                ELSE r2 / (1 - r2) * (n - 2) END AS f_score
    FROM (SELECT feature, corr(x, price) ** 2 AS r2, count(*) AS n
          FROM {_SALES_DESIGN_MATRIX} JOIN sold_homes USING (home_id) GROUP BY feature)"""

BINNED_MUTUAL_INFORMATION = f"""
    WITH variables AS (FROM {_SALES_DESIGN_MATRIX} UNION ALL SELECT home_id, 'price', price FROM {_COMPLETE_SALES}),
    bins AS (
        SELECT feature, x,
               if(count(*) OVER whole <= 16, x,
                  floor(16 * (sum(count(*)) OVER (whole ORDER BY x) - count(*)) / sum(count(*)) OVER whole)) AS bin
        FROM variables GROUP BY feature, x WINDOW whole AS (PARTITION BY feature)),
    binned AS (FROM variables JOIN bins USING (feature, x)),
    joint AS (
        SELECT f.feature, f.bin, count(*) / (SELECT count(*) FROM {_COMPLETE_SALES}) AS p, y.bin AS price_bin
        FROM binned f JOIN binned y USING (home_id) WHERE y.feature = 'price' AND f.feature <> 'price'
        GROUP BY f.feature, f.bin, y.bin)
    SELECT feature, count(DISTINCT bin)::INTEGER AS bin_count, sum(p * ln(p / (px * py))) AS mutual_information
    FROM (SELECT *, sum(p) OVER (PARTITION BY feature, bin) AS px, sum(p) OVER (PARTITION BY feature, price_bin) AS py
          FROM joint)
    GROUP BY feature"""

_JOINED_SCORES = f"({F_STATISTICS}) JOIN ({BINNED_MUTUAL_INFORMATION}) USING (feature)"

CONSENSUS_SHORTLIST = f"""
    SELECT *, (f_rank + information_rank) / 2 AS average_rank,
           (row_number() OVER (ORDER BY f_rank + information_rank, f_score DESC, feature))::INTEGER AS place
    FROM (SELECT feature, f_score, mutual_information, (rank() OVER (ORDER BY f_score DESC))::INTEGER AS f_rank,
                 (rank() OVER (ORDER BY mutual_information DESC))::INTEGER AS information_rank
          FROM {_JOINED_SCORES})
    QUALIFY place <= 20"""

BEST_FEATURES_BY_METHOD = f"""
    SELECT method, (row_number() OVER (PARTITION BY method ORDER BY score DESC, feature))::INTEGER AS place,
           feature, score
    FROM (SELECT feature, unnest(['f_regression', 'mutual_information']) AS method,
                 unnest([f_score, mutual_information]) AS score
          FROM {_JOINED_SCORES})
    QUALIFY place <= 10"""
