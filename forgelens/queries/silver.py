"""Queries that load and maintain the silver table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from forgelens.functions.times import timestamp_literal
from forgelens.plans.silver import (
    SilverLoadResult,
    add_action,
    compact_silver,
    delete_events,
    load_silver,
)
from forgelens.queries.common import (
    RELOAD_FROM,
    RUN_TIME,
    read_bronze_events,
    create_scratch_warehouse,
    silver_events,
)
from forgelens.sources.silver_table import SilverTable
from forgelens.tables import DAY_COLUMN, EVENT_COLUMNS, SILVER


def _seed_silver(spark: SparkSession, data_dir: str) -> SilverTable:
    return create_scratch_warehouse(spark).silver.start_from(
        silver_events(spark, data_dir)
    )


def _run_silver_load(
    spark: SparkSession, data_dir: str, keep_copies: bool = False
) -> SilverLoadResult:
    bronze = read_bronze_events(spark, data_dir)
    existing_events = silver_events(spark, data_dir)
    return load_silver(
        create_scratch_warehouse(spark).silver,
        bronze,
        RUN_TIME,
        keep_copies,
        existing_events,
    )


def silver_first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a new silver table with one typed row per bronze record that has a payload."""
    silver = create_scratch_warehouse(spark).silver
    load_silver(silver, read_bronze_events(spark, data_dir), RUN_TIME, keep_copies=True)
    return silver.read().select(*EVENT_COLUMNS)


def bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows a load appends: all records with a new event id, including duplicates."""
    return _run_silver_load(spark, data_dir, keep_copies=True).rows.select(
        *EVENT_COLUMNS
    )


def silver_load_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows a load appends, deduplicated by event id, with each id's record count."""
    return _run_silver_load(spark, data_dir).rows.select(*EVENT_COLUMNS, "copies")


def silver_load_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview a deduplicated load's five lowest new ids, with appended and quarantined counts."""
    load_result = _run_silver_load(spark, data_dir)
    counts = {"appended": load_result.appended, "quarantined": load_result.quarantined}
    return load_result.preview().select(
        *EVENT_COLUMNS,
        *[lit(count).cast("long").alias(name) for name, count in counts.items()],
    )


def silver_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all of silver after deleting its recent loads and reloading from bronze."""
    silver = _seed_silver(spark, data_dir)
    delete_events(silver, col("loaded_at") >= timestamp_literal(RELOAD_FROM))
    load_silver(silver, read_bronze_events(spark, data_dir), RUN_TIME)
    return silver.read().select(*SILVER.columns)


def silver_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver partitioned by event date and deduplicated by id, with source row counts."""
    compacted = compact_silver(_seed_silver(spark, data_dir))
    return compacted.select(*SILVER.columns, DAY_COLUMN, "copies", "versions")


def silver_add_action(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every silver row after backfilling ``action`` from the bronze payloads."""
    backfilled = add_action(
        _seed_silver(spark, data_dir), read_bronze_events(spark, data_dir)
    )
    return backfilled.select("event_id", "event_type", "loaded_at", "matched", "action")
