"""Streaming jobs that update the gold tables from silver rows.

These jobs use no cursor or watermark: every row is counted on arrival, however late it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, current_timestamp, lit, when

from forgelens.functions.events import has_bot_login, has_org
from forgelens.functions.numbers import percent, total, sum_if
from forgelens.functions.times import time_cell_label
from forgelens.operators.counters import (
    LEADERBOARD_SIZE,
    count_by,
    time_cell,
    with_day_name,
    with_percentage,
)
from forgelens.operators.ranking import leaderboard_order, top_n_per_group
from forgelens.operators.summary import TOTALS, event_count_conditions
from forgelens.plans.arrivals import RUNNING_TOTALS
from forgelens.sources.literals import create_literal_df, unpivot_values
from forgelens.sources.scratch import stage
from forgelens.sources.store import Run, Store
from forgelens.streaming.runner import StreamJob
from forgelens.tables import DOUBLE, LONG, STRING, Table, columns

LIVE_COUNTERS = Table(
    "live_counters",
    columns(counter=STRING, item=STRING, event_count=LONG, percentage=DOUBLE),
)
LIVE_LEADERBOARDS = Table(
    "live_leaderboards",
    columns(
        board=STRING,
        rank=LONG,
        name=STRING,
        event_count=LONG,
        percentage_of_total=DOUBLE,
    ),
)

_ALL_EVENTS = "all"


def counters_job(events: DataFrame, store: Store) -> StreamJob:
    """Build a job that maintains counts and percentages per event type and per heatmap cell.

    The state store holds one count per type and cell. Each batch replaces the small output table.
    """

    def update_counters(run: Run, batch_df: DataFrame) -> None:
        staged_counts = stage(batch_df, events=total("event_count")).in_session(
            run.spark
        )
        cell_label = time_cell_label("day_of_week_name", "hour_of_day")
        dimensions = {"event_type": col("event_type"), "time_cell": cell_label}
        item_counts_df = (
            with_day_name(staged_counts.frame)
            .select(unpivot_values("counter", "item", dimensions), "event_count")
            .groupBy("counter", "item")
            .agg(F.sum("event_count").alias("event_count"))
        )
        run.replace(
            LIVE_COUNTERS,
            with_percentage(item_counts_df, staged_counts.metrics["events"]),
        )

    counts_df = count_by(events, "event_type", *time_cell())
    # Use few partitions: each writes files on every batch, and the state is a few thousand rows.
    shuffle_settings = {"spark.sql.shuffle.partitions": "4"}
    return StreamJob(
        "counters", counts_df, store, update_counters, "complete", shuffle_settings
    )


def leaderboards_job(
    events: DataFrame, store: Store, size: int = LEADERBOARD_SIZE
) -> StreamJob:
    """Build a job that maintains exact leaderboards of actor logins and repository names.

    The state store holds a count per name and emits only updated counts. Counts never decrease, so
    the new top N comes from those updates and the previous top N, and cost scales with batch size.
    """

    def get_top_n(df: DataFrame) -> DataFrame:
        return top_n_per_group(df, ["board"], leaderboard_order("name"), size)

    def update_leaderboards(run: Run, batch_df: DataFrame) -> None:
        is_total = col("board") == _ALL_EVENTS
        top_updates = stage(get_top_n(batch_df), events=sum_if(is_total, "event_count"))
        if not top_updates.rows:
            return
        candidates_df = (
            run.read(LIVE_LEADERBOARDS)
            .unionByName(top_updates.frame.filter(~is_total), allowMissingColumns=True)
            .groupBy("board", "name")
            .agg(F.max("event_count").alias("event_count"))
        )
        percentage = percent("event_count", top_updates.metrics["events"])
        run.replace(
            LIVE_LEADERBOARDS,
            get_top_n(candidates_df).withColumn("percentage_of_total", percentage),
        )

    board_keys = {
        "actors": col("actor_login"),
        "repos": col("repo_name"),
        _ALL_EVENTS: None,
    }
    counts_df = count_by(
        events.select(unpivot_values("board", "name", board_keys)), "board", "name"
    )
    return StreamJob(
        "leaderboards", counts_df, store, update_leaderboards, output_mode="update"
    )


def totals_job(events: DataFrame, store: Store) -> StreamJob:
    """Build a job that maintains summary totals, with exact distinct counts, in ``RUNNING_TOTALS``.

    The state store holds every ID counted for each total and emits those in the current batch. An
    ID is new if no earlier batch contained it, so cost scales with batch size. Unlike dropping
    duplicates, this aggregates before the shuffle, which avoids skew from very active accounts.
    """
    actor_id = col("actor_id")
    distinct_keys = {
        "distinct_actors": actor_id,
        "distinct_repos": col("repo_id"),
        "bot_actors": when(has_bot_login(), actor_id),
        "org_actors": when(has_org(), actor_id),
    }
    # Row-count totals accumulate under a single constant ID.
    row_count_keys = {
        name: when(condition, 0).cast("long")
        for name, condition in event_count_conditions().items()
    }

    def update_totals(run: Run, batch_df: DataFrame) -> None:
        totals = {name: 0 for name in TOTALS} | run.progress.get("streamed_totals", {})
        updates_df = batch_df.groupBy("total").agg(count_if("is_new"), F.max("rows"))
        for name, new_id_count, row_count in updates_df.collect():
            totals[name] = (
                totals[name] + new_id_count if name in distinct_keys else row_count
            )
        run.progress["streamed_totals"] = totals
        run.replace(RUNNING_TOTALS, create_literal_df(run.spark, [totals]))

    # In a stream this is the micro-batch timestamp, which is preserved on replay after a restart.
    batch_time = current_timestamp().alias("batch")
    ids_df = events.select(
        unpivot_values("total", "id", distinct_keys | row_count_keys), batch_time
    ).dropna()
    id_counts_df = ids_df.groupBy("total", "id").agg(
        count(lit(1)).alias("rows"), (F.min("batch") == F.max("batch")).alias("is_new")
    )
    return StreamJob(
        "headline_totals", id_counts_df, store, update_totals, output_mode="update"
    )
