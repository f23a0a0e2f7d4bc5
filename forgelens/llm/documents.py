"""Helpers for joining findings back to their source documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, xxhash64

from forgelens.operators.joins import fits_broadcast, find_hot_key_hashes, join_lookup
from forgelens.sources.scratch import StagedResult


def document_key() -> Column:
    """Build a join key from the id and text hash that is non-null even if id and text are null."""
    return struct("doc_id", xxhash64("text").alias("digest")).alias("key")


def join_findings(docs: DataFrame, findings: StagedResult) -> DataFrame:
    """Pack each row into a ``document`` struct and left join the findings on ``key``.

    Text is shuffled only if the findings are too large to broadcast. The struct prevents column
    name collisions between documents and findings.
    """
    packed = docs.select(struct("*").alias("document"), document_key())
    # A hot key implies a hot doc_id, so check for skew on the id to avoid rescanning the text.
    if not fits_broadcast(findings) and not find_hot_key_hashes(
        docs, xxhash64("doc_id")
    ):
        return packed.join(findings.frame, "key", "left")
    return join_lookup(packed, findings, ["key"], "left")


def unpack_documents(joined: DataFrame, **columns: Column) -> DataFrame:
    """Restore the document columns after ``join_findings``, adding or replacing ``columns``."""
    document = col("document")
    document_columns = [
        columns.pop(name.lower(), document[name]).alias(name)
        for name in joined.schema["document"].dataType.fieldNames()
    ]
    return joined.select(
        *document_columns, *[value.alias(name) for name, value in columns.items()]
    )
