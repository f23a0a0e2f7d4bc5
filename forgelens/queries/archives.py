"""Archive ingestion queries, from fetch runs and downloads to bronze."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from forgelens.plans.bronze import (
    UNPACKED_LINES,
    land_downloads,
    load_staged_csv,
    unpack_downloads,
)
from forgelens.queries.common import (
    RUN_TIME,
    read_bronze_events,
    create_scratch_store,
    create_scratch_warehouse,
    silver_events,
)
from forgelens.reports import archives
from forgelens.sources.datasets import read_table
from forgelens.sources.scratch import new_scratch_path
from forgelens.sources.staged_csv import write_staged_csv
from forgelens.tables import BRONZE, DOWNLOADS, FETCH_RUNS

BACKFILL_FIRST_HOUR = datetime(2024, 1, 1, 0, tzinfo=timezone.utc)
BACKFILL_LAST_HOUR = datetime(2024, 2, 25, 23, tzinfo=timezone.utc)


def archive_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each fetch run to its archive, which covers the same hour one calendar month earlier."""
    return archives.requested_archives(read_table(spark, data_dir, FETCH_RUNS))


def archive_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fetch status of each archive hour: skipped, failed, repeated or fetched."""
    return archives.fetch_coverage(read_table(spark, data_dir, FETCH_RUNS))


def backfill_manifest(
    spark: SparkSession,
    data_dir: str,
    first: datetime = BACKFILL_FIRST_HOUR,
    last: datetime = BACKFILL_LAST_HOUR,
) -> DataFrame:
    """List the archives to backfill for hours that have no events in silver."""
    return archives.missing_hours(silver_events(spark, data_dir), first, last)


def archive_unpack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpack valid downloads into lines, recording failed and corrupt ones in a separate table."""
    store = create_scratch_store(spark, "downloads")
    unpack_downloads(store, read_table(spark, data_dir, DOWNLOADS))
    return store.read(UNPACKED_LINES)


def downloads_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the lines of all valid downloads into bronze via staged CSV and return the table."""
    bronze = create_scratch_warehouse(spark).bronze
    land_downloads(
        bronze,
        read_table(spark, data_dir, DOWNLOADS),
        new_scratch_path(spark, "staging"),
    )
    return bronze.read().select(*BRONZE.columns, "download_id", "file_name", "line_no")


def download_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report failed or corrupt downloads per archive to identify the hours to refetch."""
    return archives.audit_downloads(read_table(spark, data_dir, DOWNLOADS))


def staged_csv_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all records through staged CSV into bronze, unchanged, and return the table."""
    staging_dir = new_scratch_path(spark, "staging")
    write_staged_csv(read_bronze_events(spark, data_dir), staging_dir)
    bronze = create_scratch_warehouse(spark).bronze
    load_staged_csv(bronze, staging_dir, RUN_TIME)
    return bronze.read().select(*BRONZE.columns)
