"""Maintain the gold tables: four incremental counters, their cursors and the summary.

A refresh reads one snapshot of silver and publishes counts and cursors atomically. An interrupted
refresh changes nothing, and the next one counts the same events exactly once.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from forgelens.functions.events import BOT_MARKER
from forgelens.functions.numbers import total
from forgelens.functions.times import EPOCH, timestamp_literal, to_micros
from forgelens.operators import counters, cursors
from forgelens.operators.id_sets import all_time_totals
from forgelens.operators.summary import headline_totals, unpivot_metrics
from forgelens.plans.arrivals import update_running_totals
from forgelens.session import run_concurrently
from forgelens.sources.scratch import (
    StagedResult,
    WriteResult,
    stage,
    temporary_staging,
)
from forgelens.sources.store import Run, Store
from forgelens.tables import (
    ACTOR_COUNTS,
    CURSORS,
    EVENT_DISTRIBUTION,
    REPO_COUNTS,
    SUMMARY,
    TIME_COUNTS,
    TOP_ACTORS,
    TOP_REPOS,
    TYPE_COUNTS,
    Table,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class GoldOptions:
    """Options for maintaining gold. Do not change them between rebuilds.

    one_row_per_key: treat null as a single key with its own percentage. Otherwise counts follow
        SQL MERGE semantics: every run that sees a null key adds a null row with no percentage.
    keep_all_counts: retain counts for every login and repository name. Otherwise only leaderboard
        entries are retained and the rest restart from zero: less state, but incorrect counts.
    incremental_summary: update the summary from newly loaded rows instead of a full silver scan.
    count_late_events: track load time in the cursors, so the counters always match a full
        recount. Otherwise the cursors track event time and skip late-arriving events.
    """

    one_row_per_key: bool = True
    keep_all_counts: bool = True
    incremental_summary: bool = False
    count_late_events: bool = False
    board_size: int = counters.LEADERBOARD_SIZE
    bot_marker: str = BOT_MARKER

    @property
    def clock(self) -> str:
        return cursors.LOAD_TIME if self.count_late_events else cursors.EVENT_TIME


@dataclass(frozen=True)
class Counter:
    """An incremental counter's cursor name, grouping keys, state table and result table."""

    name: str
    keys: tuple[str, ...]
    counts: Table
    result: Table

    @property
    def is_leaderboard(self) -> bool:
        return "rank" in self.result.columns

    def count(self, events: DataFrame, pre_aggregated: bool = False) -> DataFrame:
        if self.keys == counters.TIME_CELL:
            return counters.count_by_time_cell(events, pre_aggregated)
        aggregate = counters.sum_by if pre_aggregated else counters.count_by
        return aggregate(events, *self.keys)


EVENT_TYPES = Counter(
    "event_distribution", ("event_type",), TYPE_COUNTS, EVENT_DISTRIBUTION
)
ACTORS = Counter("top_actors", ("actor_login",), ACTOR_COUNTS, TOP_ACTORS)
REPOS = Counter("top_repos", ("repo_name",), REPO_COUNTS, TOP_REPOS)
TIME_CELLS = Counter("temporal_patterns", counters.TIME_CELL, TIME_COUNTS, TIME_COUNTS)
COUNTERS = (EVENT_TYPES, ACTORS, REPOS, TIME_CELLS)
COUNTER_NAMES = tuple(counter.name for counter in COUNTERS)


@dataclass(frozen=True)
class GoldRefreshResult:
    """The result of a refresh: events added per counter, new totals and cursor positions."""

    added: dict[str, int]
    totals: dict[str, int]
    counted_from: cursors.Cursors
    cursors: cursors.Cursors
    latest: int | None


@dataclass(frozen=True)
class ExpiredHistory:
    """Counts and id sets retained for events that have expired from silver."""

    counts: Mapping[Counter, DataFrame]
    id_sets: DataFrame


def refresh_gold(
    gold: Store,
    silver: DataFrame,
    run_time: datetime,
    options: GoldOptions = GoldOptions(),
    only: Sequence[Counter] | None = None,
    history: ExpiredHistory | None = None,
    base: int | None = None,
    **progress: int | None,
) -> GoldRefreshResult:
    """Add the events after each cursor to its counter, replace the summary and advance the cursors.

    Missing tables and cursors are created. ``only`` limits the refresh to the given counters and
    their cursors. The summary and any missing counter are initialized from ``history``. ``base``
    is an earlier run to replay from; all later runs are rolled back in the same atomic step.
    """
    return _refresh(
        gold.begin(base=base), silver, run_time, options, only, history, progress
    )


def rebuild_gold(
    gold: Store,
    silver: DataFrame,
    run_time: datetime,
    options: GoldOptions = GoldOptions(),
    history: ExpiredHistory | None = None,
    **progress: int | None,
) -> GoldRefreshResult:
    """Recompute gold from all of silver, including events that the cursors skipped.

    State is initialized from ``history`` if given, and is otherwise empty. Readers see the old
    tables until the new ones are complete.
    """
    run = gold.begin(from_empty=True)
    run.progress["rebuilt_in"] = run.number
    return _refresh(run, silver, run_time, options, None, history, progress)


@temporary_staging()
def refresh_summary(
    gold: Store,
    silver: DataFrame,
    run_time: datetime,
    options: GoldOptions = GoldOptions(),
) -> None:
    """Replace only the summary table."""
    run = gold.begin()
    _replace_summary(run, silver, run_time, options, None)
    run.publish()


def reset_cursors(
    gold: Store, silver: DataFrame, run_time: datetime
) -> cursors.Cursors:
    """Set all four cursors to silver's latest timestamp and return their previous values.

    Counts are not updated. Missing cursors are inserted and rows with other names are unchanged.
    """
    run = gold.begin()
    cursors_df = run.read(CURSORS)
    old_cursors = cursors.get_cursor_times(cursors_df, COUNTER_NAMES)
    latest_time = cursors.latest_time(silver, old_cursors, _get_cursor_column(run))
    new_cursors = cursors.advance_cursors(old_cursors, latest_time, rewind=True)
    run.replace(CURSORS, cursors.upsert_cursors(cursors_df, new_cursors, run_time))
    run.publish()
    return old_cursors


@temporary_staging()
def _refresh(
    run: Run,
    silver: DataFrame,
    run_time: datetime,
    options: GoldOptions,
    only: Sequence[Counter] | None,
    history: ExpiredHistory | None,
    progress: dict[str, int | None],
) -> GoldRefreshResult:
    if run.has(CURSORS) and _get_cursor_column(run) != options.clock:
        raise ValueError(
            f"the cursors follow {_get_cursor_column(run)}; rebuild gold to change that"
        )
    selected_counters = COUNTERS if only is None else only
    cursors_df = run.read(CURSORS)
    old_cursors = cursors.get_cursor_times(
        cursors_df, [counter.name for counter in selected_counters]
    )
    cursors_aligned = only is None and len(set(old_cursors.values())) == 1
    aggregated = (
        _aggregate_new_events(silver, old_cursors[EVENT_TYPES.name], options.clock)
        if cursors_aligned
        else None
    )

    def refresh_counter(counter: Counter) -> WriteResult:
        pre_aggregated = cursors_aligned and counter in (EVENT_TYPES, TIME_CELLS)
        source_df = aggregated.frame if pre_aggregated else silver
        new_events = cursors.events_after(
            source_df, old_cursors[counter.name], options.clock
        )
        return _update_counter(
            run, counter, new_events, run_time, options, history, pre_aggregated
        )

    def update_cursors() -> int | None:
        source_df = aggregated.frame if cursors_aligned and aggregated.rows else silver
        latest_time = cursors.latest_time(source_df, old_cursors, options.clock)
        new_cursors = cursors.advance_cursors(old_cursors, latest_time)
        run.replace(CURSORS, cursors.upsert_cursors(cursors_df, new_cursors, run_time))
        return latest_time

    steps: list[Callable[[], object]] = [update_cursors]
    steps += [partial(refresh_counter, counter) for counter in selected_counters]
    if only is None:
        steps.append(partial(_replace_summary, run, silver, run_time, options, history))
    latest_time, *write_results = run_concurrently(run.spark, *steps)
    result = GoldRefreshResult(
        added={
            name: counts.metrics["added"]
            for name, counts in zip(old_cursors, write_results)
        },
        totals={
            name: counts.metrics["total"]
            for name, counts in zip(old_cursors, write_results)
        },
        counted_from=old_cursors,
        cursors=cursors.advance_cursors(old_cursors, latest_time),
        latest=latest_time,
    )
    run.publish(
        clock=options.clock, cursors=result.cursors, totals=result.totals, **progress
    )
    log.info("added %s events to gold", result.added)
    if (
        not options.count_late_events
        and latest_time
        and latest_time > to_micros(run_time)
    ):
        future_time = np.datetime64(latest_time, "us")
        log.warning(
            "an event dated %s makes the cursors pass over all events up to then",
            future_time,
        )
    return result


def _get_cursor_column(run: Run) -> str:
    """Return the timestamp column the stored cursors track. Imported cursors use event time."""
    return run.progress.get("clock", cursors.EVENT_TIME)


def _aggregate_new_events(
    silver: DataFrame, cursor: int | None, cursor_column: str
) -> StagedResult:
    """Compute ``event_count`` and max timestamps after a cursor, by event type and hour of week.

    This single scan feeds the two low-cardinality counters and the cursors. Logins and repository
    names are scanned separately, so that no task holds both sets of keys.
    """
    # Pre-epoch events are never counted, but their load time still advances a cursor.
    is_after_epoch = col(cursors.EVENT_TIME) > timestamp_literal(EPOCH)
    time_columns = sorted({cursors.EVENT_TIME, cursor_column})
    return stage(
        cursors.rows_after(silver, cursor, cursor_column)
        .groupBy("event_type", *counters.time_cell(), is_after_epoch)
        .agg(
            F.count(lit(1)).alias("event_count"),
            *[F.max(name).alias(name) for name in time_columns],
        )
        .select("event_type", "event_count", *time_columns)
    )


def merge_counter_state(
    run: Run,
    counter: Counter,
    new_events: DataFrame,
    run_time: datetime,
    options: GoldOptions = GoldOptions(),
    history: ExpiredHistory | None = None,
    pre_aggregated: bool = False,
) -> tuple[DataFrame, bool]:
    """Merge new events into a counter's state; return the counts and whether they are bucketed.

    New counts are hash-partitioned to match the stored buckets, so each task merges one bucket
    without shuffling stored rows. Set ``pre_aggregated`` if ``new_events`` already holds counts.
    """
    stored_counts, num_buckets = run.read_buckets(counter.counts)
    if history and not run.has(counter.counts):
        stored_counts = history.counts[counter]
    new_counts = counter.count(new_events, pre_aggregated)
    merge_by_key = counters.add_to_keys
    if num_buckets:
        new_counts = new_counts.repartition(num_buckets, *counter.keys)
        merge_by_key = counters.add_to_bucketed_keys
    merge = merge_by_key if options.one_row_per_key else counters.add_to_rows
    return merge(stored_counts, new_counts, counter.keys, run_time), bool(num_buckets)


def _update_counter(
    run: Run,
    counter: Counter,
    new_events: DataFrame,
    run_time: datetime,
    options: GoldOptions,
    history: ExpiredHistory | None,
    pre_aggregated: bool,
) -> WriteResult:
    """Merge new events into a counter's state and derive its result table."""
    merged_df, is_bucketed = merge_counter_state(
        run, counter, new_events, run_time, options, history, pre_aggregated
    )
    metrics = {"total": total("event_count"), "added": total("added")}
    prune_state = counter.is_leaderboard and not options.keep_all_counts
    if prune_state:
        counts = stage(merged_df, **metrics)
    else:
        counts = run.replace(
            counter.counts, merged_df, in_buckets=is_bucketed, **metrics
        )
    key = counter.keys[0]
    total_events = counts.metrics["total"]

    if counter.is_leaderboard:
        leaderboard_df = counters.leaderboard(
            counts.frame, key, total_events, options.board_size
        )
        write_result = run.replace(
            counter.result,
            leaderboard_df.withColumn("last_updated", timestamp_literal(run_time)),
        )
        if prune_state:
            run.replace(
                counter.counts, write_result.frame.select(*counter.counts.columns)
            )
    elif counter.result != counter.counts:
        distribution_df = counters.with_percentage(
            counts.frame.drop("added"), total_events
        )
        if not options.one_row_per_key:
            percentage = when(col(key).isNotNull(), col("percentage"))
            distribution_df = distribution_df.withColumn("percentage", percentage)
        run.replace(counter.result, distribution_df)
    return counts


def _replace_summary(
    run: Run,
    silver: DataFrame,
    run_time: datetime,
    options: GoldOptions,
    history: ExpiredHistory | None,
) -> None:
    if options.incremental_summary:
        totals = update_running_totals(
            run, silver, options.bot_marker, history and history.id_sets
        )
    elif history:
        totals = all_time_totals(history.id_sets, silver, options.bot_marker)
    else:
        totals = headline_totals(silver, options.bot_marker)
    run.replace(
        SUMMARY,
        unpivot_metrics(totals).withColumn("last_updated", timestamp_literal(run_time)),
    )
