"""Event deduplication.

Duplicates are removed by aggregation rather than a window function, so partial aggregation reduces
even a heavily duplicated event to one row per task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, min_by, struct, xxhash64

from forgelens.functions.times import timestamp_literal
from forgelens.operators.joins import join_lookup
from forgelens.sources.scratch import StagedResult, stage
from forgelens.tables import DAY_COLUMN, EVENT_COLUMNS, PAYLOAD_COLUMN


def with_delivery_metadata(bronze: DataFrame) -> DataFrame:
    """Add missing delivery columns: a payload hash as ``record_id`` and a null ``emitted_at``."""
    defaults = {
        "record_id": xxhash64(PAYLOAD_COLUMN),
        "emitted_at": timestamp_literal(None),
    }
    return bronze.withColumns(
        {k: v for k, v in defaults.items() if k not in bronze.columns}
    )


def delivery_order(
    emitted_at: str = "emitted_at", record_id: str = "record_id"
) -> Column:
    """Return a sort key that orders bronze records by delivery time, then record id."""
    return struct(
        col(emitted_at).alias("emitted_at"), col(record_id).alias("record_id")
    )


def deduplicate_deliveries(
    records: DataFrame, by: Sequence[str] = ("event_id",)
) -> DataFrame:
    """Return the earliest delivered record for each key, with the key's row count as ``copies``."""
    value_cols = [name for name in records.columns if name not in by]
    first_record = min_by(struct(*value_cols), delivery_order()).alias("first")
    deduplicated_df = records.groupBy(*by).agg(
        first_record, count(lit(1)).alias("copies")
    )
    return deduplicated_df.select(*by, "first.*", "copies")


def find_duplicate_ids(silver: DataFrame) -> StagedResult:
    """Return the event ids that occur more than once, shuffling only the ids."""
    counts_df = silver.dropna(subset=["event_id"]).groupBy("event_id").count()
    return stage(counts_df.filter(col("count") > 1).select("event_id"))


def deduplicate_events(silver: DataFrame) -> DataFrame:
    """Keep the earliest loaded row per non-null event id, breaking ties on the event columns.

    ``copies`` counts the rows per id, and ``versions`` the distinct events among them. Most ids
    are unique, so duplicate ids are found first and only their rows are compared.
    """
    events_df = silver.filter(col("event_id").isNotNull()).drop(
        DAY_COLUMN, "copies", "versions"
    )
    duplicate_ids = find_duplicate_ids(events_df)
    one = lit(1).cast("long")
    unique_df = join_lookup(events_df, duplicate_ids, ["event_id"], "left_anti")
    deduplicated_df = _select_first_version(
        join_lookup(events_df, duplicate_ids, ["event_id"], "left_semi")
    )
    return unique_df.withColumns({"copies": one, "versions": one}).unionByName(
        deduplicated_df
    )


def _select_first_version(df: DataFrame) -> DataFrame:
    value_cols = [name for name in EVENT_COLUMNS if name != "event_id"]
    extra_cols = [
        name for name in df.columns if name not in (*EVENT_COLUMNS, "loaded_at")
    ]
    versions_df = df.groupBy(*EVENT_COLUMNS).agg(
        F.min("loaded_at").alias("loaded_at"),
        count(lit(1)).alias("copies"),
        *[min_by(name, "loaded_at").alias(name) for name in extra_cols],
    )
    nulls_last = [sort_key for name in value_cols for sort_key in (isnull(name), name)]
    first_version = min_by(
        struct(*value_cols, "loaded_at", *extra_cols), struct("loaded_at", *nulls_last)
    )
    return (
        versions_df.groupBy("event_id")
        .agg(
            first_version.alias("kept"),
            F.sum("copies").alias("copies"),
            count(lit(1)).alias("versions"),
        )
        .select("event_id", "kept.*", "copies", "versions")
    )
