"""Streaming load from bronze to silver."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, unix_micros

from forgelens.functions.times import timestamp_literal
from forgelens.operators.copies import delivery_order, deduplicate_deliveries
from forgelens.operators.joins import join_lookup
from forgelens.operators.parsing import parse_events
from forgelens.sources.catalog import Database
from forgelens.sources.scratch import stage
from forgelens.sources.silver_table import SilverTable, stage_batch
from forgelens.sources.store import Run, Store
from forgelens.streaming.runner import StreamJob, get_batch_number
from forgelens.tables import (
    DAY_COLUMN,
    EVENT_COLUMNS,
    LOAD_COLUMN,
    LONG,
    SILVER,
    TIMESTAMP,
)

# The silver table plus lineage columns identifying each row's source delivery.
STREAMED_SILVER = SILVER.with_columns(emitted_at=TIMESTAMP, record_id=LONG)


def open_streamed_silver(store: Store) -> SilverTable:
    """Open the silver table that :func:`silver_job` maintains under the store's root directory."""
    return SilverTable(Database(store.spark, store.root).open(STREAMED_SILVER))


def silver_job(
    bronze: DataFrame, store: Store, seed_ids_df: DataFrame | None = None
) -> StreamJob:
    """Build a job that deduplicates a bronze stream by event ID, keeping the earliest delivery.

    Silver's ID table, seeded from ``seed_ids_df``, tracks every ID seen, so duplicates are detected
    however late they arrive. If files arrive out of order, an earlier delivery replaces the later
    one that is already stored.
    """

    def load_batch(run: Run, batch_df: DataFrame) -> None:
        silver = open_streamed_silver(store)
        max_emitted_at = unix_micros(F.max("emitted_at"))
        if seed_ids_df is not None and get_batch_number(run) == 0:
            silver.list_ids(seed_ids_df)
        silver.finish()
        staged_batch = stage_batch(
            deduplicate_deliveries(batch_df).drop("copies"), latest=max_emitted_at
        )
        staged_batch = staged_batch.in_session(run.spark)
        new_df = staged_batch.frame
        high_water_mark = run.progress.get("last_delivery")
        if (known_ids := silver.known_ids(staged_batch)).rows:
            if silver.last_load() is not None:
                is_in_order = coalesce(
                    col("emitted_at") > timestamp_literal(high_water_mark), lit(False)
                )
                duplicates_df = join_lookup(
                    new_df.filter(~is_in_order), known_ids, ["event_id"], "left_semi"
                )
                _replace_with_earlier_duplicates(silver, duplicates_df)
            new_df = join_lookup(new_df, known_ids, ["event_id"], "left_anti")
        if known_ids.rows < staged_batch.rows:
            silver.append(new_df, datetime.now(timezone.utc))
        timestamps = [
            ts
            for ts in (high_water_mark, staged_batch.metrics["latest"])
            if ts is not None
        ]
        run.progress["last_delivery"] = max(timestamps, default=None)

    events = parse_events(bronze).select(*EVENT_COLUMNS, "emitted_at", "record_id")
    return StreamJob(
        "silver", events.filter(col("event_id").isNotNull()), store, load_batch
    )


def _replace_with_earlier_duplicates(
    silver: SilverTable, duplicates_df: DataFrame
) -> None:
    """Replace stored rows with duplicates delivered earlier, keeping the original load ID and time."""
    candidates = stage(duplicates_df, low=F.min("event_id"), high=F.max("event_id"))
    if not candidates.rows:
        return
    table = silver.events
    id_bounds = (candidates.metrics["low"], candidates.metrics["high"])
    existing_df = table.read().filter(col("event_id").between(*id_bounds))
    load_metadata_df = existing_df.select(
        "event_id",
        "loaded_at",
        LOAD_COLUMN,
        DAY_COLUMN,
        delivery_order().alias("stored"),
    )
    matched_df = join_lookup(load_metadata_df, candidates, ["event_id"])
    replacements = stage(
        matched_df.filter(delivery_order() < col("stored")).drop("stored")
    )
    if replacements.rows:
        updated_df = STREAMED_SILVER.with_day(replacements.frame.drop(DAY_COLUMN))
        partitions = table.partitions_of(replacements.frame.unionByName(updated_df))
        unchanged_df = join_lookup(
            table.read(partitions), replacements, ["event_id"], "left_anti"
        )
        table.rewrite(unchanged_df.unionByName(updated_df), partitions)
