"""Shared query defaults and helpers for reading and seeding tables from a data directory."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from forgelens.functions.times import timestamp_literal
from forgelens.plans.cycle import Warehouse
from forgelens.plans.gold import COUNTERS, Counter
from forgelens.sources.datasets import read_table, table_path
from forgelens.sources.scratch import new_scratch_path
from forgelens.sources.store import Store
from forgelens.tables import (
    ACTOR_COUNTS,
    BRONZE,
    CURSORS,
    REPO_COUNTS,
    SILVER,
    TIME_COUNTS,
    TYPE_COUNTS,
    Table,
)

# Queries use fixed dates for reproducible results. The underlying jobs accept any date.
RUN_TIME = datetime(2024, 4, 2, tzinfo=timezone.utc)
REPLAY_CUTOFFS = (
    datetime(2024, 2, 15, tzinfo=timezone.utc),
    datetime(2024, 3, 10, tzinfo=timezone.utc),
)
RELOAD_FROM = datetime(2024, 3, 23, tzinfo=timezone.utc)
HELD_OUT_WEEK = datetime(2024, 2, 19, tzinfo=timezone.utc)

# Maps each gold count table to the data directory table holding its counts from earlier runs.
SEED_COUNT_TABLES = {
    TYPE_COUNTS.name: "carried_type_counts",
    ACTOR_COUNTS.name: "carried_actor_counts",
    REPO_COUNTS.name: "carried_repo_counts",
    TIME_COUNTS.name: "carried_time_counts",
}


def silver_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed silver events from a data directory."""
    return read_table(spark, data_dir, SILVER)


def read_bronze_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw bronze records from a data directory."""
    return read_table(spark, data_dir, BRONZE)


def create_scratch_store(spark: SparkSession, label: str) -> Store:
    """Create an empty store in the shared scratch directory."""
    return Store(spark, new_scratch_path(spark, label))


def write_and_read_back(table_name: str, df: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back."""
    return create_scratch_store(df.sparkSession, table_name).replace(
        Table(table_name, df.schema), df
    )


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse with its own database in the shared scratch directory."""
    return Warehouse(spark, new_scratch_path(spark, "warehouse"))


def seed_gold_store(
    store: Store, data_dir: str, counters: Sequence[Counter] = COUNTERS
) -> Store:
    """Seed a gold store with the cursors and prior counts from a data directory."""
    count_paths = {
        c.counts: table_path(data_dir, SEED_COUNT_TABLES[c.counts.name])
        for c in counters
    }
    return store.adopt({CURSORS: table_path(data_dir, CURSORS.name), **count_paths})


def iter_snapshots(
    df: DataFrame, arrival_column: str, cutoffs: Sequence[datetime]
) -> Iterator[tuple[int, DataFrame]]:
    """Iterate over a snapshot before each cutoff, then the full DataFrame, numbered from 1."""
    snapshots = [
        df.filter(col(arrival_column) < timestamp_literal(cutoff)) for cutoff in cutoffs
    ]
    return enumerate([*snapshots, df], start=1)
