"""Row hashes for equality comparison and deterministic pseudo-random ordering."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, expr, lit, sha2, to_json, unhex, xxhash64
from pyspark.sql.types import BinaryType, StructField, StructType, TimestampType

from plumbline.functions.names import column, quoted


def array_digest(values: Column) -> Column:
    """Return the 32-byte SHA-256 of a string array, distinguishing element boundaries and nulls from empty strings."""
    return unhex(sha2(to_json(values), 256))


def row_digest(schema: StructType, column_names: Sequence[str]) -> Column:
    """Return a digest that uniquely identifies the values in `column_names`, so it can be shuffled in their place."""
    return array_digest(_to_lossless_strings(schema, column_names))


def row_hash(schema: StructType, column_names: Sequence[str]) -> Column:
    """Return a 64-bit hash of the values in `column_names`. Unlike with `row_digest`, collisions can occur."""
    return xxhash64(_to_lossless_strings(schema, column_names))


def shuffle_key(seed: int, key_columns: Sequence[str]) -> Column:
    """Return the hex SHA-256 of `seed:key`. Sorting by it gives the same random order regardless of partitioning."""
    return sha2(
        concat_ws(
            ":", lit(str(seed)), *(column(name).cast("string") for name in key_columns)
        ),
        256,
    )


def _to_lossless_strings(schema: StructType, column_names: Sequence[str]) -> Column:
    return expr(
        f"array({', '.join(_lossless_string_sql(schema[name]) for name in column_names)})"
    )


def _lossless_string_sql(field: StructField) -> str:
    if isinstance(field.dataType, BinaryType):
        return f"hex({quoted(field.name)})"
    if isinstance(field.dataType, TimestampType):
        return f"string(unix_micros({quoted(field.name)}))"
    return f"string({quoted(field.name)})"
