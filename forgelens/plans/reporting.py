"""Materialize reports from a warehouse's bronze and silver tables."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from forgelens.operators.sessions import sessions
from forgelens.plans.bronze import records_between
from forgelens.plans.cycle import Warehouse
from forgelens.reports import (
    contributors,
    estimates,
    funnel,
    network,
    payloads,
    quality,
    repositories,
    timeline,
)
from forgelens.sources.scratch import temporary_staging
from forgelens.tables import BRONZE, SILVER, Table

log = logging.getLogger(__name__)

# Maps each output table name to its report function and source tables.
REPORTS: dict[str, tuple[Callable[..., DataFrame], tuple[Table, ...]]] = {
    "activity_cube": (timeline.filter_cube, (SILVER,)),
    "approx_activity_quantiles": (estimates.activity_quantiles, (SILVER,)),
    "approx_heavy_hitters": (estimates.heavy_hitters, (SILVER,)),
    "approx_summary_distincts": (estimates.distinct_estimates, (SILVER,)),
    "bronze_field_inventory": (quality.field_inventory, (BRONZE,)),
    "bronze_validation": (quality.invalid_records, (BRONZE,)),
    "collaboration_communities": (network.communities, (SILVER,)),
    "collaboration_components": (network.components, (SILVER,)),
    "contribution_funnel": (funnel.contribution_funnel, (SILVER,)),
    "contributor_activity": (contributors.contributor_profiles, (SILVER,)),
    "contributor_retention": (contributors.weekly_retention, (SILVER,)),
    "contributor_sessions": (sessions, (SILVER,)),
    "contributor_streaks": (contributors.longest_streaks, (SILVER,)),
    "daily_summary": (timeline.daily_metrics, (SILVER,)),
    "daily_top_repositories": (repositories.daily_leaderboards, (SILVER,)),
    "event_id_conflicts": (quality.conflicting_copies, (SILVER,)),
    "fork_lineage": (payloads.fork_trees, (BRONZE,)),
    "hourly_volume_anomalies": (timeline.volume_anomalies, (SILVER,)),
    "issue_resolution_times": (payloads.resolution_times, (BRONZE,)),
    "late_event_audit": (quality.late_events, (SILVER,)),
    "load_reconciliation": (quality.reconcile_deliveries, (BRONZE, SILVER)),
    "organization_activity": (contributors.organization_profiles, (SILVER,)),
    "pull_request_merge_times": (payloads.merge_times, (BRONZE,)),
    "push_commit_volume": (payloads.commit_volume, (BRONZE,)),
    "repo_full_ranking": (repositories.full_ranking, (SILVER,)),
    "repo_name_history": (repositories.name_history, (SILVER,)),
    "repository_activity": (repositories.repository_profiles, (SILVER,)),
    "repository_bus_factor": (repositories.bus_factors, (SILVER,)),
    "repository_influence": (network.influence, (SILVER,)),
    "repository_overlap": (network.shared_audiences, (SILVER,)),
    "reused_names": (quality.shared_names, (SILVER,)),
    "rolling_active_contributors": (contributors.rolling_active, (SILVER,)),
    "silver_quality_report": (quality.silver_checks, (SILVER,)),
    "top_contributors_per_repository": (repositories.leading_contributors, (SILVER,)),
    "top_people_by_id": (contributors.top_people, (SILVER,)),
    "trending_repositories": (repositories.weekly_trending, (SILVER,)),
    "weekly_contributor_growth": (contributors.weekly_growth, (SILVER,)),
}


def refresh_reports(
    warehouse: Warehouse, report_names: Sequence[str]
) -> dict[str, int]:
    """Recompute reports from a single snapshot and publish them together; return row counts."""
    bronze_df = records_between(warehouse.bronze, {}, warehouse.bronze.last_batches())
    layers = {BRONZE: bronze_df, SILVER: warehouse.silver.read()}
    inputs = {table: df.select(*table.columns) for table, df in layers.items()}
    run = warehouse.reports.begin()
    row_counts = {}
    for name in report_names:
        build_report, source_tables = REPORTS[name]
        with temporary_staging():
            report_df = build_report(*[inputs[table] for table in source_tables])
            row_counts[name] = run.replace(
                Table(name, report_df.schema), report_df
            ).rows
    run.publish()
    log.info("stored reports with these row counts: %s", row_counts)
    return row_counts
