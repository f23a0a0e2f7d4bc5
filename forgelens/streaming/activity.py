"""Time-based activity aggregations over streams with arbitrarily late events.

A watermark would drop late events, and without one Spark's state store would grow without bound.
These jobs keep their state in date-partitioned catalog tables instead, and each micro-batch reads
and writes only the affected partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    datediff,
    struct,
    unix_date,
    when,
    window,
)
from pyspark.sql.types import StructField, StructType

from forgelens.functions.events import FORK, STAR, has_type
from forgelens.functions.times import utc_date, utc_hour
from forgelens.operators.counters import count_by
from forgelens.operators.joins import unseen
from forgelens.operators.parsing import parse_events
from forgelens.operators.sessions import merge_spans, slot_spans
from forgelens.session import run_concurrently
from forgelens.sources.catalog import NULL_DAY_PARTITION, CatalogTable, Database
from forgelens.sources.scratch import stage
from forgelens.sources.store import Run, Store
from forgelens.streaming.runner import StreamJob, get_batch_number
from forgelens.tables import (
    BATCH_PARTITIONING,
    DAY_PARTITIONING,
    DAY_COLUMN,
    LONG,
    STRING,
    TIMESTAMP,
    Table,
    columns,
)

HOURLY_ACTIVITY = Table(
    "hourly_activity",
    columns(hour_start=TIMESTAMP, event_type=STRING, event_count=LONG),
)
# Wrap the event type in a struct to make it a null-safe join key.
_EVENT_TYPE_STRUCT = StructType([StructField("event_type", STRING)])
COUNTED_EVENTS = Table(
    "counted_events",
    columns(event_id=LONG, hour_start=TIMESTAMP, type=_EVENT_TYPE_STRUCT),
    partitions=StructType([*BATCH_PARTITIONING, *DAY_PARTITIONING]),
    day=lambda: utc_date("hour_start"),
)

_WINDOW_COLUMNS = columns(repo_id=LONG, window_start=TIMESTAMP, stars=LONG, forks=LONG)
ATTENTION_WINDOWS = Table(
    "attention_windows",
    _WINDOW_COLUMNS,
    DAY_PARTITIONING,
    lambda: utc_date("window_start"),
)
BURSTS = Table(
    "repository_bursts", _WINDOW_COLUMNS, DAY_PARTITIONING, ATTENTION_WINDOWS.day
)


def _session_partition_date() -> Column:
    """Return the session's start date, or null if the session spans more than two UTC dates."""
    start_date = utc_date("started_at")
    end_date = utc_date("ended_at")
    return when(datediff(end_date, start_date) <= 1, start_date)


SESSIONS = Table(
    "actor_sessions",
    columns(actor_id=LONG, started_at=TIMESTAMP, ended_at=TIMESTAMP, event_count=LONG),
    partitions=DAY_PARTITIONING,
    day=_session_partition_date,
)

DATE_PARTITIONED_TABLES = (COUNTED_EVENTS, ATTENTION_WINDOWS, BURSTS, SESSIONS)


def open_partitioned_table(store: Store, table: Table) -> CatalogTable:
    """Open a date-partitioned catalog table under the store's root directory."""
    return Database(store.spark, store.root).open(table)


def _overwrite_partitions_once(
    run: Run, table: CatalogTable, df: DataFrame, partitions: list[str]
) -> None:
    """Overwrite date partitions, unless an earlier attempt at the same batch already did."""
    if partitions and table.progress.get("batch") != get_batch_number(run):
        table.rewrite(df, partitions, batch=get_batch_number(run))


def hourly_activity_job(
    lines: DataFrame, store: Store, text: str = "line"
) -> StreamJob:
    """Build a job that counts distinct events per hour and type from the raw JSON column ``text``."""

    def update_hourly_counts(run: Run, batch_df: DataFrame) -> None:
        staged_batch = stage(batch_df.distinct()).in_session(run.spark)
        table = open_partitioned_table(store, COUNTED_EVENTS)
        batch_number = get_batch_number(run)
        batch_days = (
            staged_batch.frame.select(unix_date(COUNTED_EVENTS.day()))
            .distinct()
            .collect()
        )
        partition_filter = unix_date(DAY_COLUMN).isin([day for (day,) in batch_days])
        counted_df = table.read().filter(
            partition_filter & (col("batch_no") < batch_number)
        )
        new_df = unseen(staged_batch, counted_df, COUNTED_EVENTS.columns)
        counts_df = (
            run.read(HOURLY_ACTIVITY)
            .unionByName(
                count_by(
                    new_df.select("hour_start", "type.*"), "hour_start", "event_type"
                )
            )
            .groupBy("hour_start", "event_type")
            .agg(F.sum("event_count").alias("event_count"))
        )
        run_concurrently(
            run.spark,
            lambda: table.append(new_df, batch_number),
            lambda: run.replace(HOURLY_ACTIVITY, counts_df),
        )

    events = parse_events(lines.select(text), text).select(
        "event_id",
        utc_hour("created_at").alias("hour_start"),
        struct("event_type").alias("type"),
    )
    return StreamJob("hourly_activity", events.dropna(), store, update_hourly_counts)


def bursts_job(
    events: DataFrame,
    store: Store,
    min_events: int = 3,
    window_duration: str = "1 hour",
    slide_duration: str = "15 minutes",
) -> StreamJob:
    """Build a job that finds sliding windows where a repo's stars plus forks reach ``min_events``."""

    def update_windows(run: Run, batch_df: DataFrame) -> None:
        windows_df = batch_df.groupBy(
            "repo_id", window("created_at", window_duration, slide_duration)
        ).agg(
            count_if(has_type(STAR)).alias("stars"),
            count_if(has_type(FORK)).alias("forks"),
        )
        new_df = windows_df.withColumn("window_start", col("window.start")).drop(
            "window"
        )
        new_df = stage(new_df).in_session(run.spark).frame
        table = open_partitioned_table(store, ATTENTION_WINDOWS)
        partitions = table.partitions_of(new_df)
        merged_df = (
            table.read(partitions)
            .drop(DAY_COLUMN)
            .unionByName(new_df)
            .groupBy("repo_id", "window_start")
            .agg(F.sum("stars").alias("stars"), F.sum("forks").alias("forks"))
        )
        _overwrite_partitions_once(run, table, merged_df, partitions)
        bursts_df = table.read(partitions).filter(
            col("stars") + col("forks") >= min_events
        )
        _overwrite_partitions_once(
            run, open_partitioned_table(store, BURSTS), bursts_df, partitions
        )

    repo_events_df = events.select("repo_id", "created_at", "event_type").dropna()
    return StreamJob(
        "bursts",
        repo_events_df.filter(has_type(STAR) | has_type(FORK)),
        store,
        update_windows,
    )


def sessions_job(events: DataFrame, store: Store) -> StreamJob:
    """Build a job that sessionizes events by actor. Late events extend or merge stored sessions."""

    def merge_sessions(run: Run, batch_df: DataFrame) -> None:
        spans_df = stage(slot_spans(batch_df).drop("slot")).in_session(run.spark).frame
        # An event can only affect sessions starting from two days before it to one day after it,
        # or long sessions in the null partition.
        candidate_dates_df = spans_df.select(
            utc_date("started_at").alias("day")
        ).distinct()
        candidate_dates_df = candidate_dates_df.selectExpr(
            "explode(sequence(day - 2, day + 1))"
        ).toDF(DAY_COLUMN)
        table = open_partitioned_table(store, SESSIONS)
        partitions = [*table.partitions_of(candidate_dates_df), NULL_DAY_PARTITION]
        existing_df = table.read(partitions).drop(DAY_COLUMN)
        _overwrite_partitions_once(
            run, table, merge_spans(existing_df.unionByName(spans_df)), partitions
        )

    return StreamJob(
        "sessions", events.select("actor_id", "created_at"), store, merge_sessions
    )
