"""Parse JSON leaf values into typed columns. Values that cannot be converted become null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    format_string,
    lit,
    nullif,
    regexp_extract,
    schema_of_variant,
    try_element_at,
    when,
)

# ISO-8601 patterns: strict matches nearly all events; lenient lets optional parts be omitted.
_STRICT_TIMESTAMP_PATTERN = (
    r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)\z"
)
_LENIENT_TIMESTAMP_PATTERN = (
    r"^(\d{4})(-?)(\d\d)\2(\d\d)"
    r"(?:[T ](\d\d)(?::?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?)?(Z|[+-]\d\d(?::?\d\d)?)?)?\z"
)

# Maps Spark's scalar variant types to JSON types. All other scalar types are numbers.
_SCALAR_KINDS = {"BOOLEAN": "boolean", "STRING": "string", "VOID": "null"}


def whole_number(text: Column | str) -> Column:
    """Parse a base-10 integer as a long, returning null for fractions or on overflow."""
    text = col(text) if isinstance(text, str) else text
    return when(text.rlike(r"^-?\d+\z"), text).try_cast("long")


def iso_time(text: Column | str) -> Column:
    """Parse an ISO-8601 timestamp, assuming UTC if it has no offset.

    A plain cast would default to the session time zone, and to today if the date is missing.
    """

    def extract_group(group: int) -> Column:
        return nullif(regexp_extract(text, _LENIENT_TIMESTAMP_PATTERN, group), lit(""))

    text = col(text) if isinstance(text, str) else text
    time_parts = [coalesce(extract_group(group), lit("00")) for group in (5, 6, 7, 8)]
    parts = [
        extract_group(1),
        extract_group(3),
        extract_group(4),
        *time_parts,
        coalesce(extract_group(9), lit("Z")),
    ]
    normalized = when(
        text.rlike(_LENIENT_TIMESTAMP_PATTERN),
        format_string("%s-%s-%sT%s:%s:%s.%s%s", *parts),
    )
    return (
        when(text.rlike(_STRICT_TIMESTAMP_PATTERN), text)
        .otherwise(normalized)
        .try_cast("timestamp")
    )


def json_kind(value: Column) -> Column:
    """Return a variant's JSON type: object, array, string, number, boolean or null.

    Objects and arrays are detected with a shallow cast, as schema inference would traverse them.
    """
    type_map = create_map(
        *[lit(name) for entry in _SCALAR_KINDS.items() for name in entry]
    )
    scalar_type = coalesce(
        try_element_at(type_map, schema_of_variant(value)), lit("number")
    )
    return (
        when(value.try_cast("struct<any_field: variant>").isNotNull(), "object")
        .when(value.try_cast("array<variant>").isNotNull(), "array")
        .otherwise(scalar_type)
    )


def json_string(value: Column) -> Column:
    """Return a variant's value if it is a JSON string, otherwise null."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))
