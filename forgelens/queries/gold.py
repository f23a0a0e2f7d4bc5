"""Queries that refresh, rebuild and replay the gold tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr, lit, when

from forgelens.functions.times import timestamp_literal, time_cell_label
from forgelens.operators.counters import with_percentage
from forgelens.plans import gold
from forgelens.plans.arrivals import DAILY_COUNTS, RUNNING_TOTALS, update_daily_counts
from forgelens.plans.cycle import update_gold
from forgelens.plans.silver import delete_events, load_silver
from forgelens.queries.common import (
    RELOAD_FROM,
    REPLAY_CUTOFFS,
    RUN_TIME,
    seed_gold_store,
    iter_snapshots,
    read_bronze_events,
    create_scratch_store,
    create_scratch_warehouse,
    silver_events,
)
from forgelens.reports.panels import build_gold_overview
from forgelens.session import run_concurrently
from forgelens.sources.store import Store
from forgelens.tables import (
    ACTOR_COUNTS,
    CURSORS,
    LONG,
    REPO_COUNTS,
    SUMMARY,
    TOP_REPOS,
)

# The seeded counts come from SQL merges, so refreshes keep the same merge semantics.
MERGE_ROWS_OPTIONS = gold.GoldOptions(one_row_per_key=False)
BY_ARRIVAL_OPTIONS = gold.GoldOptions(incremental_summary=True, count_late_events=True)


def _build_refreshed_store(
    spark: SparkSession, data_dir: str, counter: gold.Counter, options: gold.GoldOptions
) -> Store:
    store = seed_gold_store(create_scratch_store(spark, "gold"), data_dir, [counter])
    gold.refresh_gold(
        store, silver_events(spark, data_dir), RUN_TIME, options, only=[counter]
    )
    return store


def _compute_counter_result(
    spark: SparkSession, data_dir: str, counter: gold.Counter
) -> DataFrame:
    table = counter.result
    return (
        _build_refreshed_store(spark, data_dir, counter, MERGE_ROWS_OPTIONS)
        .read(table)
        .select(*table.columns)
    )


def summary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eight summary metrics over all of silver, with bot and organization shares."""
    store = create_scratch_store(spark, "gold")
    gold.refresh_summary(store, silver_events(spark, data_dir), RUN_TIME)
    return store.read(SUMMARY)


def event_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of each event type after an incremental refresh."""
    return _compute_counter_result(spark, data_dir, gold.EVENT_TYPES)


def top_actors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most active logins after an incremental refresh."""
    return _compute_counter_result(spark, data_dir, gold.ACTORS)


def top_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most active repository names after an incremental refresh."""
    return _compute_counter_result(spark, data_dir, gold.REPOS)


def temporal_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event counts by weekday and hour after an incremental refresh."""
    return _compute_counter_result(spark, data_dir, gold.TIME_CELLS)


def actor_counts_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per login with its event count and the increment from the latest refresh."""
    store = _build_refreshed_store(spark, data_dir, gold.ACTORS, gold.GoldOptions())
    counts = store.read(ACTOR_COUNTS.with_columns(added=LONG))
    return counts.select("actor_login", "event_count", "added", "last_updated")


def gold_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh every gold table and return all four counters with the new cursor timestamp."""
    store = seed_gold_store(create_scratch_store(spark, "gold"), data_dir)
    refresh = gold.refresh_gold(
        store, silver_events(spark, data_dir), RUN_TIME, MERGE_ROWS_OPTIONS
    )
    return build_gold_overview(store.begin().read).withColumn(
        "new_cursor", timestamp_literal(refresh.latest)
    )


def gold_refresh_by_arrival(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[datetime] = REPLAY_CUTOFFS
) -> DataFrame:
    """Replay gold with load-time cursors, which capture late events and match a full rebuild."""
    store = create_scratch_store(spark, "gold")
    for _, snapshot in iter_snapshots(
        silver_events(spark, data_dir), "loaded_at", cutoffs
    ):
        gold.refresh_gold(store, snapshot, RUN_TIME, BY_ARRIVAL_OPTIONS)
    return build_gold_overview(store.begin().read)


def gold_after_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gold after recent, already aggregated loads are deleted and reloaded from bronze.

    Aggregation resumes from the run before those loads, so the correction reads no older events.
    """
    warehouse = create_scratch_warehouse(spark)
    events = silver_events(spark, data_dir)
    is_recent = col("loaded_at") >= timestamp_literal(RELOAD_FROM)
    silver = warehouse.silver.start_from(events.filter(~is_recent))
    update_gold(warehouse, RUN_TIME, BY_ARRIVAL_OPTIONS)
    silver.append(events.filter(is_recent), RELOAD_FROM)
    update_gold(warehouse, RUN_TIME, BY_ARRIVAL_OPTIONS)
    delete_events(silver, is_recent)
    load_silver(silver, read_bronze_events(spark, data_dir), RUN_TIME)
    update_gold(warehouse, RUN_TIME, BY_ARRIVAL_OPTIONS)
    return build_gold_overview(warehouse.gold.begin().read)


def gold_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counts for every key of all four counters after a full rebuild from silver."""
    store = create_scratch_store(spark, "gold")
    refresh = gold.rebuild_gold(store, silver_events(spark, data_dir), RUN_TIME)
    counter_specs = [
        (gold.EVENT_TYPES, "event_type", col("event_type")),
        (gold.ACTORS, "actor_login", col("actor_login")),
        (gold.REPOS, "repo_name", col("repo_name")),
        (
            gold.TIME_CELLS,
            "time_cell",
            time_cell_label("day_of_week_name", "hour_of_day"),
        ),
    ]
    tables = store.begin()
    counter_dfs = [
        with_percentage(
            tables.read(counter.counts), refresh.totals[counter.name]
        ).select(
            lit(label).alias("counter"),
            key_col.alias("item"),
            "event_count",
            "percentage",
        )
        for counter, label, key_col in counter_specs
    ]
    return reduce(DataFrame.unionByName, counter_dfs)


def cursor_upkeep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cursor table after upserting all four cursors with silver's latest event time."""
    store = seed_gold_store(create_scratch_store(spark, "gold"), data_dir, [])
    old_cursors = gold.reset_cursors(store, silver_events(spark, data_dir), RUN_TIME)
    previous_cursor = col("last_processed_timestamp")
    for name, cursor in old_cursors.items():
        previous_cursor = when(
            col("table_name") == name, timestamp_literal(cursor)
        ).otherwise(previous_cursor)
    return store.read(CURSORS).select(
        "table_name", previous_cursor.alias("previous_cursor"), *CURSORS.columns[1:]
    )


def truncated_leaderboard_runs(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[datetime] = REPLAY_CUTOFFS
) -> DataFrame:
    """Replay a leaderboard that stores only the top ten repositories, alongside exact counts."""
    truncated_store = create_scratch_store(spark, "gold")
    exact_store = create_scratch_store(spark, "gold")
    top_ten_options = gold.GoldOptions(one_row_per_key=False, keep_all_counts=False)
    leaderboards = []
    for run_no, snapshot in iter_snapshots(
        silver_events(spark, data_dir), "loaded_at", cutoffs
    ):
        refresh = partial(
            gold.refresh_gold, silver=snapshot, run_time=RUN_TIME, only=[gold.REPOS]
        )
        run_concurrently(
            spark,
            partial(refresh, truncated_store, options=top_ten_options),
            partial(refresh, exact_store),
        )
        leaderboard = truncated_store.read(TOP_REPOS).drop("last_updated")
        exact_counts = exact_store.read(REPO_COUNTS).selectExpr(
            "repo_name AS name", "event_count AS true_count"
        )
        comparison = exact_counts.join(
            broadcast(leaderboard), expr("name <=> repo_name")
        )
        leaderboards.append(
            comparison.select(
                lit(run_no).alias("run_no"), *leaderboard.columns, "true_count"
            )
        )
    return reduce(DataFrame.unionByName, leaderboards)


def daily_counts_by_arrival(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[datetime] = REPLAY_CUTOFFS
) -> DataFrame:
    """Replay the daily counts per event type, tracking load time to include late events."""
    store = create_scratch_store(spark, "daily")
    for _, snapshot in iter_snapshots(
        silver_events(spark, data_dir), "loaded_at", cutoffs
    ):
        update_daily_counts(store, snapshot)
    return store.read(DAILY_COUNTS)


def incremental_summary(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[datetime] = REPLAY_CUTOFFS
) -> DataFrame:
    """Replay incremental summary refreshes and return the running totals after each run."""
    store = create_scratch_store(spark, "gold")
    metric_cols = (
        "total_events",
        "distinct_actors",
        "distinct_repos",
        "bot_actors",
        "org_actors",
    )
    totals = []
    for run_no, snapshot in iter_snapshots(
        silver_events(spark, data_dir), "loaded_at", cutoffs
    ):
        gold.refresh_summary(
            store, snapshot, RUN_TIME, gold.GoldOptions(incremental_summary=True)
        )
        totals.append(
            store.read(RUNNING_TOTALS).select(lit(run_no).alias("run_no"), *metric_cols)
        )
    return reduce(DataFrame.unionByName, totals)
