"""Parse the JSON payloads of bronze records into typed columns."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode_outer,
    from_json,
    get,
    isnotnull,
    isnull,
    json_object_keys,
    lit,
    try_parse_json,
    try_variant_get,
    when,
)

from forgelens.functions.documents import iso_time, whole_number
from forgelens.tables import PAYLOAD_COLUMN

# Leaf fields are read as strings and cast afterwards, because ids may be quoted or unquoted.
_EVENT_FIELDS = """
    id string, type string, created_at string,
    actor struct<id: string, login: string>,
    repo struct<id: string, name: string>,
    org struct<id: string, login: string>
"""
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "flawed",
}

# Randomized field name, so that input data cannot collide with it or spoof it.
_SENTINEL = f"m{uuid.uuid4().hex[:16]}"


def _wrap_with_sentinel(text: str) -> Column:
    """Wrap the ``text`` column in a JSON envelope whose array ends with a sentinel element.

    Spark ignores anything after the first JSON value. The sentinel is the second element only if
    the payload is exactly one value, even when the payload contains unbalanced brackets.
    """
    return concat(lit(f'{{"{_SENTINEL}":['), text, lit(f',{{"{_SENTINEL}":true}}]}}'))


def _with_parsed(df: DataFrame, parse_expr: Column) -> DataFrame:
    """Add ``_parsed`` via a generator, so the optimizer cannot duplicate parsing in filters."""
    return df.select("*", explode_outer(array(parse_expr)).alias("_parsed"))


def with_document(df: DataFrame, fields: str, text: str = PAYLOAD_COLUMN) -> DataFrame:
    """Add ``doc``, a struct of ``fields`` (DDL), or null if the payload is not one JSON object.

    The payload is parsed once and everything outside ``fields`` is skipped. A field with a type
    mismatch, such as a string instead of an object, becomes null without affecting other fields.
    """
    envelope = _wrap_with_sentinel(text)
    schema = f"{_SENTINEL} array<struct<{fields}, {_SENTINEL} boolean>>, flawed string"
    document, sentinel = (get(f"_parsed.{_SENTINEL}", index) for index in (0, 1))
    # Spark marks both type mismatches and syntax errors as corrupt, so revalidate those few rows.
    well_formed = isnull("_parsed.flawed") | isnotnull(json_object_keys(envelope))
    return (
        _with_parsed(df, from_json(envelope, schema, _STRICT_JSON_OPTIONS))
        .withColumn("doc", when(sentinel[_SENTINEL] & well_formed, document))
        .drop("_parsed")
    )


def parse_variant_documents(df: DataFrame, text: str = PAYLOAD_COLUMN) -> DataFrame:
    """Parse payloads of unknown schema into a variant ``doc``, keeping only single JSON values."""
    parsed = _with_parsed(df, try_parse_json(_wrap_with_sentinel(text)))
    valid = parsed.filter(
        try_variant_get("_parsed", f"$.{_SENTINEL}[1].{_SENTINEL}", "boolean")
    )
    return valid.select(
        try_variant_get("_parsed", f"$.{_SENTINEL}[0]", "variant").alias("doc")
    )


def records_of_type(bronze: DataFrame, event_type: str, fields: str) -> DataFrame:
    """Return the records of ``event_type``, with ``fields`` parsed into ``doc``.

    A matching payload must contain the type name, either literally or with Unicode escapes, so a
    substring prefilter drops most other records before parsing.
    """
    payload = col(PAYLOAD_COLUMN)
    candidates = bronze.filter(payload.contains(event_type) | payload.contains("\\u00"))
    return with_document(candidates, f"type string, {fields}").filter(
        col("doc.type") == event_type
    )


def event_columns() -> list[Column]:
    """Return expressions that extract the nine silver columns from ``doc``."""
    return [
        whole_number("doc.id").alias("event_id"),
        col("doc.type").alias("event_type"),
        iso_time("doc.created_at").alias("created_at"),
        whole_number("doc.actor.id").alias("actor_id"),
        col("doc.actor.login").alias("actor_login"),
        whole_number("doc.repo.id").alias("repo_id"),
        col("doc.repo.name").alias("repo_name"),
        whole_number("doc.org.id").alias("org_id"),
        col("doc.org.login").alias("org_login"),
    ]


def parse_events(records: DataFrame, text: str = PAYLOAD_COLUMN) -> DataFrame:
    """Add the nine event columns, dropping records with a null payload.

    A missing or uncastable value nulls only its own column. Malformed JSON nulls all nine.
    """
    documents = with_document(
        records.filter(col(text).isNotNull()), _EVENT_FIELDS, text
    )
    return documents.select(*records.columns, *event_columns())
