"""Column expressions for strict JSON object parsing with type-checked fields."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    forall,
    from_json,
    get,
    lit,
    schema_of_variant,
    size,
    transform,
    try_variant_get,
    when,
    xxhash64,
)

from plumbline.functions.names import quoted

STRING_TYPE = "string"
INTEGER = "bigint"
DOUBLE_TYPE = "double"
STRING_ARRAY_TYPE = "array<string>"

# The variant types accepted for each target data type.
_VARIANT_TYPE_PATTERNS = {
    STRING_TYPE: "^STRING$",
    INTEGER: "^BIGINT$",
    DOUBLE_TYPE: "^(BIGINT|DOUBLE|DECIMAL)",
    STRING_ARRAY_TYPE: "^ARRAY<(STRING|VOID)>$",
}
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_object(text: Column, field_names: Iterable[str]) -> Column:
    """Parse the named fields into a struct of variants, returning null unless `text` is exactly one JSON object.

    `from_json` ignores anything after the first value. To detect trailing content, the text is wrapped in an
    array with a sentinel appended, and is accepted only if that sentinel is the second and last element.
    """
    sentinel = xxhash64(text)
    fields_ddl = ", ".join(f"{quoted(name)}: variant" for name in field_names)
    wrapped = concat(
        lit("["), text, lit(',{"_end":'), sentinel.cast("string"), lit("}]")
    )
    parsed = from_json(
        wrapped, f"array<struct<{fields_ddl}, _end: bigint>>", _STRICT_JSON_OPTIONS
    )

    def extract_single_object(elements: Column) -> Column:
        return when(
            (size(elements) == 2) & (get(elements, 1)["_end"] == sentinel),
            get(elements, 0),
        )

    return get(transform(array(parsed), extract_single_object), 0)


def cast_field(value: Column, data_type: str) -> Column:
    """Cast a parsed field to `data_type`, returning null if it is missing, null or of a different JSON type."""
    typed_value = try_variant_get(value, "$", data_type)
    matches_type = schema_of_variant(value).rlike(_VARIANT_TYPE_PATTERNS[data_type])
    if data_type == STRING_ARRAY_TYPE:
        matches_type &= forall(typed_value, lambda item: item.isNotNull())
    return when(matches_type, typed_value)
