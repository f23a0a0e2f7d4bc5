"""Queries that run each streaming job until all available input files are processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forgelens.plans.arrivals import RUNNING_TOTALS
from forgelens.queries.common import create_scratch_store, silver_events
from forgelens.sources.datasets import stream_table
from forgelens.streaming import activity, gold
from forgelens.streaming.silver import silver_job, open_streamed_silver
from forgelens.tables import ARCHIVE_LINES, BRONZE, DAY_COLUMN, EVENT_COLUMNS, SILVER


def stream_bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream bronze into silver and return the new events, each written exactly once."""
    bronze = stream_table(spark, data_dir, BRONZE)
    job = silver_job(
        bronze, create_scratch_store(spark, "silver"), silver_events(spark, data_dir)
    )
    return open_streamed_silver(job.catch_up()).read().select(*EVENT_COLUMNS)


def stream_gold_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the event type distribution and heatmap counts from the silver stream."""
    job = gold.counters_job(
        stream_table(spark, data_dir, SILVER), create_scratch_store(spark, "counters")
    )
    return job.catch_up().read(gold.LIVE_COUNTERS)


def stream_leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most active logins and repository names in the silver stream."""
    job = gold.leaderboards_job(
        stream_table(spark, data_dir, SILVER), create_scratch_store(spark, "boards")
    )
    return job.catch_up().read(gold.LIVE_LEADERBOARDS)


def stream_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the summary totals from the silver stream."""
    job = gold.totals_job(
        stream_table(spark, data_dir, SILVER), create_scratch_store(spark, "totals")
    )
    return (
        job.catch_up()
        .read(RUNNING_TOTALS)
        .select(
            "total_events",
            "distinct_actors",
            "distinct_repos",
            "bot_events",
            "bot_actors",
            "org_events",
            "org_actors",
        )
    )


def stream_hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct events per hour and type in a stream of raw archive lines."""
    lines = stream_table(spark, data_dir, ARCHIVE_LINES)
    job = activity.hourly_activity_job(lines, create_scratch_store(spark, "hourly"))
    return job.catch_up().read(activity.HOURLY_ACTIVITY)


def stream_repository_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one-hour sliding windows in which a repository got at least three stars and forks."""
    job = activity.bursts_job(
        stream_table(spark, data_dir, SILVER), create_scratch_store(spark, "bursts")
    )
    return (
        activity.open_partitioned_table(job.catch_up(), activity.BURSTS)
        .read()
        .drop(DAY_COLUMN)
    )


def stream_actor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the silver stream by actor, merging in late-arriving events."""
    job = activity.sessions_job(
        stream_table(spark, data_dir, SILVER), create_scratch_store(spark, "sessions")
    )
    return (
        activity.open_partitioned_table(job.catch_up(), activity.SESSIONS)
        .read()
        .drop(DAY_COLUMN)
    )
