"""Column expressions for splitting CSV text into records and cells.

Spark's CSV reader applies one header to all files and cannot number records. These expressions are for
tables with one file per row, where each file has its own header.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_substr,
    replace,
    split,
    transform,
    when,
)

# A quoted cell extends to its closing quote, or to the end of the text if unterminated. Text after the
# closing quote is appended to the cell. Possessive quantifiers keep matching linear and avoid stack overflows.
_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
_CELL_PATTERN = rf'(?:"{_QUOTED_TEXT_PATTERN}"?+)?+[^,\r\n]*+'
_RECORD_PATTERN = rf'[^"\r\n]++(?!")|(?=[^\r\n]){_CELL_PATTERN}(?:,{_CELL_PATTERN})*+'
_QUOTED_CELL_PATTERN = rf'(?s)^"({_QUOTED_TEXT_PATTERN})"?+(.*+)'


def records(content: Column) -> Column:
    """Split file content into an array of records terminated by LF, CRLF or CR. Empty lines are skipped."""
    return regexp_extract_all(content, lit(_RECORD_PATTERN), 0)


def extract_first_record(content: Column) -> Column:
    """Return a file's first record, or null if it has none."""
    return regexp_substr(content, lit(_RECORD_PATTERN))


def cells(record: Column) -> Column:
    """Split a record into an array of cells, removing quotes but preserving whitespace."""
    quoted_cells = regexp_extract_all(
        concat(lit(","), record), lit(f",({_CELL_PATTERN})"), 1
    )
    return when(record.contains('"'), transform(quoted_cells, _unquote)).otherwise(
        split(record, ",")
    )


def _unquote(cell: Column) -> Column:
    unescaped = replace(
        regexp_extract(cell, _QUOTED_CELL_PATTERN, 1), lit('""'), lit('"')
    )
    return when(
        cell.startswith('"'),
        concat(unescaped, regexp_extract(cell, _QUOTED_CELL_PATTERN, 2)),
    ).otherwise(cell)
