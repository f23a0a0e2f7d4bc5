"""Activity queries by contributor, repository, organization and time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from forgelens.operators.sessions import sessions
from forgelens.queries.common import (
    read_bronze_events,
    silver_events,
    write_and_read_back,
)
from forgelens.reports import contributors, funnel, payloads, repositories, timeline

VIEWER_TIME_ZONES = ("America/Los_Angeles", "Europe/Berlin", "Asia/Kolkata")


def contributor_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize and return activity metrics for each account."""
    profiles_df = contributors.contributor_profiles(silver_events(spark, data_dir))
    return write_and_read_back("contributor_activity", profiles_df)


def repository_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize and return activity metrics for each repository."""
    profiles_df = repositories.repository_profiles(silver_events(spark, data_dir))
    return write_and_read_back("repository_activity", profiles_df)


def contribution_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each repository's star-to-fork-to-contribution funnel and time to convert."""
    return funnel.contribution_funnel(silver_events(spark, data_dir))


def organization_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each organization's event count, reach and bot share."""
    return contributors.organization_profiles(silver_events(spark, data_dir))


def top_people_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten non-bot accounts by deduplicated events, keyed by id to handle renames."""
    return contributors.top_people(silver_events(spark, data_dir))


def rolling_active_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active contributors per day and over rolling 7-day and 28-day windows."""
    return contributors.rolling_active(silver_events(spark, data_dir))


def contributor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for each weekly cohort of new contributors."""
    return contributors.weekly_retention(silver_events(spark, data_dir))


def weekly_contributor_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, returning and churned contributors per week."""
    return contributors.weekly_growth(silver_events(spark, data_dir))


def contributor_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's longest streak of consecutive active days."""
    return contributors.longest_streaks(silver_events(spark, data_dir))


def contributor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each account's events, splitting on inactivity gaps of over 30 minutes."""
    return sessions(silver_events(spark, data_dir))


def repo_full_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all repository names by activity, with their share and cumulative share of events."""
    return repositories.full_ranking(silver_events(spark, data_dir))


def daily_top_repositories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's ten most active repository names, with their previous-day rank."""
    return repositories.daily_leaderboards(silver_events(spark, data_dir))


def top_contributors_per_repository(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most active accounts for each repository."""
    return repositories.leading_contributors(silver_events(spark, data_dir))


def repository_bus_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the fewest people covering half of each repository's pushes and pull requests."""
    return repositories.bus_factors(silver_events(spark, data_dir))


def trending_repositories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's top ten repositories by stargazer gain."""
    return repositories.weekly_trending(silver_events(spark, data_dir))


def repo_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each repository's names with their validity periods."""
    return repositories.name_history(silver_events(spark, data_dir))


def event_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event with its bot, organization and creation flags and its heatmap cell."""
    return timeline.flag_events(silver_events(spark, data_dir))


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary metrics and first-time contributors per day."""
    return timeline.daily_metrics(silver_events(spark, data_dir))


def activity_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events and contributors for every combination of dashboard filters."""
    return timeline.filter_cube(silver_events(spark, data_dir))


def heatmap_by_time_zone(
    spark: SparkSession, data_dir: str, time_zones: Sequence[str] = VIEWER_TIME_ZONES
) -> DataFrame:
    """Build the activity heatmap for each viewer time zone, counting bot events separately."""
    return timeline.build_local_heatmaps(silver_events(spark, data_dir), time_zones)


def hourly_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hourly volume with the same hour in recent weeks to detect lost archives and spam."""
    return timeline.volume_anomalies(silver_events(spark, data_dir))


def pull_request_merge_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time from open to merge for each pull request."""
    return payloads.merge_times(read_bronze_events(spark, data_dir))


def issue_resolution_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time from open to close for each issue."""
    return payloads.resolution_times(read_bronze_events(spark, data_dir))


def push_commit_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pushes, commits and commit authors per repository."""
    return payloads.commit_volume(read_bronze_events(spark, data_dir))
