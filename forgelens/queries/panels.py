"""Dashboard panels computed directly from silver, matching an initial refresh of empty gold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forgelens.operators.counters import (
    count_by,
    count_by_time_cell,
    leaderboard,
    with_percentage,
)
from forgelens.operators.cursors import events_after
from forgelens.operators.summary import headline_totals, metric_labels, unpivot_metrics
from forgelens.queries.common import silver_events
from forgelens.reports import panels


def _read_countable_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return events_after(silver_events(spark, data_dir))


def _compute_metrics(
    spark: SparkSession, data_dir: str, labels: list[str]
) -> DataFrame:
    return unpivot_metrics(headline_totals(silver_events(spark, data_dir)), labels)


def panel_headline_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total number of events, contributors and repositories."""
    return panels.build_totals_panel(
        _compute_metrics(
            spark, data_dir, metric_labels(*panels.HEADLINE_METRICS.values())
        )
    )


def panel_event_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of each event type, in display order."""
    return panels.event_types(
        with_percentage(count_by(_read_countable_events(spark, data_dir), "event_type"))
    )


def panel_activity_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event counts by weekday and hour of day, as a 7 by 24 matrix."""
    return panels.activity_heatmap(
        count_by_time_cell(_read_countable_events(spark, data_dir))
    )


def panel_top_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most active logins."""
    return leaderboard(
        count_by(_read_countable_events(spark, data_dir), "actor_login"), "actor_login"
    )


def panel_top_repositories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most active repository names."""
    return leaderboard(
        count_by(_read_countable_events(spark, data_dir), "repo_name"), "repo_name"
    )


def panel_bot_org_actors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentages of bots and organization members among contributors."""
    return _compute_metrics(spark, data_dir, panels.ACTOR_SHARE_LABELS)


def panel_bot_org_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentages of bot events and organization events."""
    return _compute_metrics(spark, data_dir, panels.EVENT_SHARE_LABELS)
