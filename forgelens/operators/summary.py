"""The headline metrics: totals, exact distinct counts, and bot and organization shares."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_distinct, count_if, expr, lit

from forgelens.functions.events import (
    BOT_MARKER,
    CREATE,
    has_bot_login,
    has_org,
    has_type,
    is_bot_event,
    is_org_event,
)
from forgelens.functions.numbers import percent
from forgelens.sources.literals import explode_rows

# The label of each metric, the total that it shows, and the total that it is a share of.
METRICS = {
    "Total Events": ("total_events", None),
    "Distinct Actors": ("distinct_actors", None),
    "Distinct Repositories": ("distinct_repos", None),
    "Create Events": ("create_events", None),
    "Bot Actors (Distinct)": ("bot_actors", "distinct_actors"),
    "Bot Events (Total)": ("bot_events", "total_events"),
    "Org Actors (Distinct)": ("org_actors", "distinct_actors"),
    "Org Events (Total)": ("org_events", "total_events"),
}
TOTALS = tuple(name for name, _ in METRICS.values())


def metric_labels(*totals: str) -> list[str]:
    """The labels of the metrics that show some totals."""
    return [label for label, (name, _) in METRICS.items() if name in totals]


def event_count_conditions(bot_marker: str = BOT_MARKER) -> dict[str, Column]:
    """The totals that count rows, each with the condition under which a row counts."""
    return {
        "total_events": col("event_id").isNotNull(),
        "create_events": has_type(CREATE) & col("repo_id").isNotNull(),
        "bot_events": is_bot_event(bot_marker),
        "org_events": is_org_event(),
    }


def headline_totals(events: DataFrame, bot_marker: str = BOT_MARKER) -> DataFrame:
    """One row with all eight totals, from one scan. Totals that go unused are not computed."""
    flagged = events.withColumns(
        {"is_bot": has_bot_login(bot_marker), "is_org": has_org()}
    )
    # With FILTER the three actor counts share one set of distinct ids instead of building three.
    return flagged.agg(
        *[
            count_if(counts).alias(name)
            for name, counts in event_count_conditions(bot_marker).items()
        ],
        count_distinct("actor_id").alias("distinct_actors"),
        count_distinct("repo_id").alias("distinct_repos"),
        expr("count(DISTINCT actor_id) FILTER (WHERE is_bot)").alias("bot_actors"),
        expr("count(DISTINCT actor_id) FILTER (WHERE is_org)").alias("org_actors"),
    )


def unpivot_metrics(
    totals: DataFrame, labels: Sequence[str] = tuple(METRICS)
) -> DataFrame:
    """The row of totals as one row per metric: ``metric_name``, ``value`` and ``percentage``."""
    rows = []
    for label in labels:
        name, whole = METRICS[label]
        share = percent(name, whole) if whole else lit(None).cast("double")
        rows.append({"metric_name": label, "value": col(name), "percentage": share})
    return totals.select(explode_rows(rows))
