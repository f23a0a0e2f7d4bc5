"""Data quality and audit queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forgelens.operators.cursors import get_cursor_times
from forgelens.plans.gold import COUNTER_NAMES
from forgelens.queries.common import (
    read_bronze_events,
    silver_events,
    write_and_read_back,
)
from forgelens.reports import quality
from forgelens.sources.datasets import read_table
from forgelens.tables import ACTOR_LABELS, CURSORS


def bronze_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write invalid bronze records to a quarantine table and return their validation errors."""
    quarantine = write_and_read_back(
        "invalid_records", quality.invalid_records(read_bronze_events(spark, data_dir))
    )
    return quarantine.select("record_id", "problems")


def bronze_field_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the JSON fields per event type to detect schema drift and fields that silver ignores."""
    return quality.field_inventory(read_bronze_events(spark, data_dir))


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each day's ingested records into lost, already loaded, duplicate and new."""
    bronze = read_bronze_events(spark, data_dir)
    silver = silver_events(spark, data_dir)
    return quality.reconcile_deliveries(bronze, silver)


def silver_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a report of missing, duplicate and implausible values in silver."""
    return write_and_read_back(
        "silver_quality", quality.silver_checks(silver_events(spark, data_dir))
    )


def event_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the columns that conflict between duplicate events, with counts of affected ids."""
    return quality.conflicting_copies(silver_events(spark, data_dir))


def reused_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return leaderboard entries that combine multiple ids because a name was reused."""
    return quality.shared_names(silver_events(spark, data_dir))


def cursor_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the silver rows that each counter's next refresh will process and skip."""
    cursors = get_cursor_times(read_table(spark, data_dir, CURSORS), COUNTER_NAMES)
    return quality.compute_backlog(silver_events(spark, data_dir), cursors)


def late_event_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the late-arriving events that an event-time cursor skips in each load."""
    return quality.late_events(silver_events(spark, data_dir))


def bot_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the login-based bot rule and two alternatives against hand-labelled accounts."""
    labels = read_table(spark, data_dir, ACTOR_LABELS)
    return quality.audit_bot_rules(silver_events(spark, data_dir), labels)
