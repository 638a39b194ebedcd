"""Parse JSON with an unknown schema into variants and extract typed values."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    create_map,
    json_array_length,
    lit,
    schema_of_variant,
    substring_index,
    transform_values,
    try_parse_json,
    try_validate_utf8,
    try_variant_get,
    when,
)

from slicemeter.functions.statistics import finite_metrics

# Maps ``schema_of_variant`` prefixes to JSON types. Any other prefix is a number.
_KIND_BY_TYPE = {
    "STRING": "string",
    "BOOLEAN": "boolean",
    "VOID": "null",
    "ARRAY": "array",
    "OBJECT": "object",
}


def parse_document(text: Column) -> Column:
    """Parse JSON text or UTF-8 bytes for use with ``is_well_formed`` and ``document_as``.

    Spark's parser stops after the first complete value. Wrapping the text in an object with a
    trailing sentinel field forces it to continue, so ``404 not found`` is not parsed as a number.

    Parser limits apply to the entire input: nesting depth below 1,000, field names of up to
    50,000 characters, and numbers of up to 1,000 digits. Input exceeding them counts as malformed.
    """
    utf8_text = try_validate_utf8(text.cast("string"))
    return try_parse_json(concat(lit('{"root":'), utf8_text, lit(',"end":true}')))


def null_if_trailing_members(text: Column) -> Column:
    """Null out JSON text with extra fields after an object, which ``parse_document`` accepts."""
    is_single_value = json_array_length(concat(lit("["), text, lit("]"))) == 1
    return when(~text.rlike(r"\}\s*,") | is_single_value, text)


def is_well_formed(document: Column) -> Column:
    """Check whether the parsed text was exactly one valid JSON value."""
    return try_variant_get(document, "$.end", "boolean").isNotNull()


def document_as(document: Column, data_type: str) -> Column:
    """Cast a well-formed document to ``data_type``, with null for values that cannot be cast."""
    return when(
        is_well_formed(document), try_variant_get(document, "$.root", data_type)
    )


def json_kind(value: Column) -> Column:
    """Return 'number', 'string', 'boolean', 'null', 'array' or 'object'; SQL null if missing."""
    json_types = create_map(
        *(lit(item) for pair in _KIND_BY_TYPE.items() for item in pair)
    )
    type_name = substring_index(schema_of_variant(value), "<", 1)
    return when(value.isNotNull(), coalesce(json_types[type_name], lit("number")))


def numeric_members(variant_map: Column) -> Column:
    """Filter a map of variants to finite numbers and booleans, cast to doubles.

    Strings are dropped even if they are numeric.
    """

    def to_double(_name: Column, value: Column) -> Column:
        return when(schema_of_variant(value) != "STRING", value.try_cast("double"))

    return finite_metrics(transform_values(variant_map, to_double))
