"""Datasets for the nine dashboard panels, built from the gold tables."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, expr, lit, row_number

from forgelens.functions.numbers import sum_if
from forgelens.functions.times import time_cell_label
from forgelens.operators.counters import with_day_name
from forgelens.operators.ranking import leaderboard_order
from forgelens.operators.summary import metric_labels
from forgelens.tables import (
    EVENT_DISTRIBUTION,
    SUMMARY,
    TIME_COUNTS,
    TOP_ACTORS,
    TOP_REPOS,
    Table,
)

# Maps each counter panel to the summary metric it displays.
HEADLINE_METRICS = {
    "total_events": "total_events",
    "total_contributors": "distinct_actors",
    "total_repositories": "distinct_repos",
}
ACTOR_SHARE_LABELS = metric_labels("bot_actors", "org_actors")
EVENT_SHARE_LABELS = metric_labels("bot_events", "org_events")


def build_totals_panel(summary: DataFrame) -> DataFrame:
    """Return one row with the total events, contributors and repositories."""
    return summary.agg(
        *[
            sum_if(col("metric_name").isin(metric_labels(metric)), "value").alias(panel)
            for panel, metric in HEADLINE_METRICS.items()
        ]
    )


def build_shares_panel(summary: DataFrame, labels: list[str]) -> DataFrame:
    """Return the value and percentage of the metrics named in ``labels``."""
    selected_metrics = summary.filter(col("metric_name").isin(labels))
    return selected_metrics.select("metric_name", "value", "percentage")


def event_types(distribution: DataFrame) -> DataFrame:
    """Return the count and percentage of each event type, numbered in display order."""
    position = (
        row_number()
        .over(Window.orderBy(*leaderboard_order("event_type")))
        .alias("position")
    )
    return distribution.select(position, "event_type", "event_count", "percentage")


def activity_heatmap(time_counts: DataFrame) -> DataFrame:
    """Pivot counts into seven weekday rows with columns ``h00`` to ``h23``; empty cells are 0."""
    weekdays = time_counts.sparkSession.range(1, 8, numPartitions=1).select(
        col("id").cast("int").alias("day_of_week_index")
    )
    cells = with_day_name(time_counts.unionByName(weekdays, allowMissingColumns=True))
    hourly_sums = [
        expr(f"sum(if(hour_of_day = {h}, event_count, 0)) AS h{h:02d}")
        for h in range(24)
    ]
    return cells.groupBy("day_of_week_index", "day_of_week_name").agg(*hourly_sums)


def build_dashboard_panels(
    read_table: Callable[[Table], DataFrame],
) -> dict[str, DataFrame]:
    """Return all nine panels keyed by name, loading the gold tables with ``read_table``."""
    summary = read_table(SUMMARY)
    totals = build_totals_panel(summary)
    return {
        **{panel: totals.select(panel) for panel in HEADLINE_METRICS},
        "event_types": event_types(read_table(EVENT_DISTRIBUTION)),
        "activity_heatmap": activity_heatmap(read_table(TIME_COUNTS)),
        "top_contributors": read_table(TOP_ACTORS).drop("last_updated"),
        "top_repositories": read_table(TOP_REPOS).drop("last_updated"),
        "bot_org_actors": build_shares_panel(summary, ACTOR_SHARE_LABELS),
        "bot_org_events": build_shares_panel(summary, EVENT_SHARE_LABELS),
    }


def build_gold_overview(read_table: Callable[[Table], DataFrame]) -> DataFrame:
    """Union the four counter result tables as ``gold_table``, ``item``, count and percentage."""
    cell_label = time_cell_label("day_of_week_name", "hour_of_day")
    table_specs = [
        (
            "event_distribution",
            EVENT_DISTRIBUTION,
            col("event_type"),
            col("percentage"),
        ),
        ("top_actors", TOP_ACTORS, col("actor_login"), col("percentage_of_total")),
        ("top_repos", TOP_REPOS, col("repo_name"), col("percentage_of_total")),
        ("temporal_patterns", TIME_COUNTS, cell_label, lit(None).cast("double")),
    ]
    dfs = [
        read_table(table).select(
            lit(name).alias("gold_table"),
            item.alias("item"),
            "event_count",
            percentage.alias("percentage"),
        )
        for name, table, item, percentage in table_specs
    ]
    return reduce(DataFrame.unionByName, dfs)
