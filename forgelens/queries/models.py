"""Queries that train and apply the machine learning models."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from forgelens.models.forecast import forecast_week
from forgelens.models.recommendations import recommend
from forgelens.plans import learning
from forgelens.queries.common import HELD_OUT_WEEK, create_scratch_store, silver_events
from forgelens.sources.datasets import read_table
from forgelens.tables import ACTOR_LABELS


def automated_account_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's probability of being automated and store the holdout metrics."""
    store = create_scratch_store(spark, "automation")
    labels = read_table(spark, data_dir, ACTOR_LABELS)
    learning.store_automation_scores(store, silver_events(spark, data_dir), labels)
    return store.table(learning.AUTOMATION_SCORES)


def contributor_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each regular contributor's segment and store the segment centroids and sizes."""
    store = create_scratch_store(spark, "segments")
    learning.store_segments(store, silver_events(spark, data_dir))
    return store.table(learning.SEGMENT_MEMBERS)


def hourly_volume_forecast(
    spark: SparkSession, data_dir: str, week: datetime = HELD_OUT_WEEK
) -> DataFrame:
    """Return forecast and actual hourly event counts for a week, using only earlier data to fit."""
    return forecast_week(silver_events(spark, data_dir), week)


def repository_recommendations(
    spark: SparkSession, data_dir: str, before: datetime = HELD_OUT_WEEK
) -> DataFrame:
    """Recommend ten repositories per user, using only events earlier than ``before``."""
    return recommend(silver_events(spark, data_dir), before)
