"""DuckDB reference queries for the jobs in `files`."""

from plumbline.housing import ATTRIBUTE_COLUMNS, RAW_COLUMNS, RAW_NUMERIC_COLUMNS
from plumbline.queries.sql_fragments import (
    RAW_SELECT_LIST,
    map_columns,
    rule_violations,
    json_field,
    number,
    unpivot_select_items,
    strip,
    texts,
)

_QUOTED_CELL_PATTERN = '"((?:[^"]|"")*)"?'
_CELL_PATTERN = r'(?:"(?:[^"]|"")*"?)?[^,\r\n]*'
_CELLS_BY_NAME = ", ".join(
    f"""cells[len(header) + 1 - list_position(list_reverse(header), '{name}')] AS "{name}" """
    for name in RAW_COLUMNS
)

PARSED_FILES = f"""
    lines AS (
        SELECT file_name, unnest(found) AS line, generate_subscripts(found, 1) AS line_no
        FROM (SELECT file_name,
                     list_filter(regexp_extract_all(content, '{_CELL_PATTERN}(?:,{_CELL_PATTERN})*'), lambda x: x <> '') AS found
              FROM source_files)),
    split AS (
        SELECT file_name, line_no, list_transform(regexp_extract_all(',' || line, ',({_CELL_PATTERN})', 1), lambda c:
                   replace(regexp_extract(c, '^{_QUOTED_CELL_PATTERN}', 1), '""', '"')
                   || regexp_replace(c, '^{_QUOTED_CELL_PATTERN}', '')) AS cells
        FROM lines),
    headers AS (
        SELECT f.*, coalesce(cells, []) AS header,
               list_filter([{texts(sorted(RAW_COLUMNS))}], lambda name: name NOT IN coalesce(cells, [])) AS missing
        FROM source_files f LEFT JOIN (FROM split WHERE line_no = 1) USING (file_name)),
    all_records AS (SELECT split.*, header, missing FROM split JOIN headers USING (file_name) WHERE line_no > 1),
    records AS (SELECT *, {_CELLS_BY_NAME} FROM all_records WHERE missing = [])"""

_VALIDATION_CTES = f"""{PARSED_FILES},
    broken AS (
        SELECT file_name, line_no, rule_no, rule_kind, column_no, column_name
        FROM ({rule_violations(f"(SELECT file_name, line_no, {unpivot_select_items(RAW_COLUMNS)} FROM records)")})
        UNION ALL
        SELECT file_name, line_no, 0, 'duplicate', 0, NULL FROM records
        QUALIFY 1 < row_number() OVER (
            PARTITION BY file_name, [cells[len(header) + 1 - list_position(list_reverse(header), n)] FOR n IN header]
            ORDER BY line_no)),
    first_errors AS (
        SELECT file_name, rule_kind, column_name, count(*) AS violations, min(line_no) AS first_line
        FROM broken WHERE rule_no <= 4 GROUP BY file_name, rule_no, rule_kind, column_no, column_name
        QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY rule_no, column_no) = 1),
    sizes AS (
        SELECT file_name, count(*) AS size, count(*) FILTER ({number("price")} <= 0) AS cheap,
               count(*) FILTER ({strip("country")} <> 'USA') AS abroad
        FROM records GROUP BY ALL),
    verdicts AS (
        SELECT file_name,
               CASE WHEN content IS NULL THEN 'not_found' WHEN missing <> [] THEN 'required'
                    WHEN size IS NULL THEN 'no_rows' ELSE rule_kind END AS failed_rule,
               if(failed_rule = 'required', array_to_string(missing, ', '), column_name) AS failed_column,
               violations, first_line,
               CASE WHEN failed_rule IS NULL THEN size END AS row_count,
               CASE WHEN failed_rule IS NULL THEN len(header)::INTEGER END AS column_count,
               CASE WHEN failed_rule IS NULL THEN cheap END AS non_positive_prices,
               CASE WHEN failed_rule IS NULL THEN abroad END AS other_countries
        FROM headers LEFT JOIN sizes USING (file_name) LEFT JOIN first_errors USING (file_name))"""

INGEST_STATUSES = f"""
    WITH chosen AS (
        SELECT f.file_name, f.content AS offered, coalesce(landed.content, cache.content, named.content, '') AS stored,
               if(landed.content IS NULL AND cache.content IS NULL AND stored <> '',
                  named.file_path, 'landed/' || f.file_name) AS path,
               nullif(if(stored <> '', stored, offered), '') AS used
        FROM source_files f
        LEFT JOIN stored_files landed ON landed.file_path = 'landed/' || f.file_name
        LEFT JOIN stored_files cache ON cache.file_path = 'cache/' || f.file_name
        LEFT JOIN (SELECT file_path, {json_field("content", "source_url", "VARCHAR")} AS url,
                          {json_field("content", "file_path", "VARCHAR")} AS target FROM stored_files) manifest
               ON manifest.file_path = 'manifests/' || f.file_name || '.json' AND manifest.url = f.source_url
        LEFT JOIN stored_files named ON named.file_path = manifest.target)
    SELECT file_name,
           CASE WHEN stored <> '' THEN 'already_available' WHEN used IS NULL THEN 'failed' ELSE 'downloaded'
           END AS status,
           CASE WHEN used IS NOT NULL THEN path END AS file_path, strlen(used) AS size_bytes, sha256(used) AS sha256
    FROM chosen"""

MANIFEST_ENTRIES = f"""
    SELECT file_name, source_name, source_url, file_path, 'cache/' || file_name AS cached_file_path, sha256, size_bytes
    FROM ({INGEST_STATUSES}) JOIN source_files USING (file_name) WHERE status <> 'failed'"""

MISSING_COLUMNS = f"WITH {PARSED_FILES} SELECT file_name, unnest(missing) AS missing_column FROM headers"

CSV_RECORDS = f"""
    WITH {PARSED_FILES}
    SELECT file_name, line_no, ['short', 'ok', 'long'][2 + sign(len(cells) - len(header))] AS shape, {RAW_SELECT_LIST}
    FROM records"""

FILE_VALIDATION_RESULTS = f"WITH {_VALIDATION_CTES} SELECT * FROM verdicts"

CSV_COLUMN_TYPES = f"""
    WITH {PARSED_FILES},
    positions AS (
        SELECT file_name, cells, unnest(header) AS column_name, generate_subscripts(header, 1)::INTEGER AS column_no
        FROM all_records)
    SELECT file_name, column_no, column_name, count(*) AS record_count, count(*) FILTER (cell = '') AS missing_count,
           CASE WHEN bool_and(regexp_full_match(cell, '[+-]?[0-9]{{1,18}}')) THEN 'integer'
                WHEN bool_and(cell = '' OR {number("cell")} IS NOT NULL) THEN 'double'
                ELSE 'string' END AS inferred_type
    FROM (SELECT *, {strip("cells[column_no]")} AS cell FROM positions)
    GROUP BY file_name, column_no, column_name"""


def _format_decimal(name: str) -> str:
    return f"""CASE WHEN {name} IS NULL THEN '' WHEN isnan({name}) THEN 'nan' WHEN abs({name}) < 5e-7 THEN '0'
                    ELSE rtrim(rtrim(printf('%.6f', {name}), '0'), '.') END AS {name}"""


_UNFORMATTED_COLUMNS = [
    "city",
    "state",
    "zipcode",
    "sale_year",
    "sale_month",
    "sale_day",
]

EXPORTED_TEXT = f"""
    SELECT home_id, {map_columns(ATTRIBUTE_COLUMNS, _format_decimal)}, {map_columns(_UNFORMATTED_COLUMNS, "coalesce({0}::VARCHAR, '') AS {0}".format)},
           {_format_decimal("price")}
    FROM sold_homes"""

FILES_ACROSS_TWO_RUNS = f"""
    WITH {_VALIDATION_CTES},
    sides AS (
        SELECT file_name,
               row_number() OVER (ORDER BY sha256('42:' || file_name || ':' || line_no))
               <= ceil(count(*) OVER () / 5) AS test
        FROM records SEMI JOIN (FROM verdicts WHERE failed_rule IS NULL) USING (file_name)
        WHERE {number("price")} > 0 AND {map_columns(RAW_NUMERIC_COLUMNS, lambda name: f"isfinite({number(name)})", " AND ")})
    SELECT file_name,
           CASE WHEN published_at < '2022-01-01' THEN if(content <> '', 'downloaded', 'failed') END AS first_status,
           CASE WHEN first_status = 'downloaded' THEN 'already_available'
                ELSE if(content <> '', 'downloaded', 'failed') END AS second_status,
           sha256(nullif(content, '')) AS sha256,
           coalesce(train, 0) AS train_rows, coalesce(tested, 0) AS test_rows, test_rows AS predicted_rows
    FROM source_files
    LEFT JOIN (SELECT file_name, count(*) FILTER (NOT test) AS train, count(*) FILTER (test) AS tested
               FROM sides GROUP BY ALL) USING (file_name)"""
