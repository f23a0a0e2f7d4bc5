"""Approximate aggregation queries that run in bounded memory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forgelens.plans.arrivals import DAILY_SKETCHES, update_daily_sketches
from forgelens.queries.common import create_scratch_store, silver_events
from forgelens.reports import estimates


def approx_summary_distincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the summary's four distinct counts in bounded memory."""
    return estimates.distinct_estimates(silver_events(spark, data_dir))


def approx_weekly_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly distinct accounts and repositories per event type from daily sketches."""
    store = create_scratch_store(spark, "sketches")
    update_daily_sketches(store, silver_events(spark, data_dir))
    return estimates.weekly_reach(store.read(DAILY_SKETCHES))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find logins and repository names with at least 0.5% of events, without counting every key."""
    return estimates.heavy_hitters(silver_events(spark, data_dir))


def approx_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of events per account, separately for bots and non-bots."""
    return estimates.activity_quantiles(silver_events(spark, data_dir))
