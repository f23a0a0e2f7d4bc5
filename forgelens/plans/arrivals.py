"""Tables updated incrementally from silver by load time rather than event time.

Every row is processed exactly once, including late-arriving events. This requires load timestamps
to be strictly increasing and each load to commit atomically, which the silver load guarantees.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, greatest, lit, unix_micros

from forgelens.functions.events import BOT_MARKER
from forgelens.functions.times import utc_date
from forgelens.operators.cursors import LOAD_TIME, rows_after
from forgelens.operators.id_sets import (
    ID_SETS,
    build_id_sets,
    merge_id_sets,
    aggregate_by_id,
    id_set_totals,
)
from forgelens.operators.summary import TOTALS
from forgelens.reports.estimates import daily_sketches, merge_sketches
from forgelens.sources.literals import create_literal_df
from forgelens.sources.scratch import stage, temporary_staging
from forgelens.sources.store import Run, Store
from forgelens.tables import (
    BINARY,
    DATE,
    INT,
    LONG,
    STRING,
    TIMESTAMP,
    Table,
    columns,
    day_label,
)

DAILY_COUNTS = Table(
    "daily_counts",
    columns(
        event_date=DATE,
        event_type=STRING,
        event_count=LONG,
        first_run=INT,
        last_run=INT,
    ),
)

DAILY_SKETCHES = Table(
    "daily_sketches",
    columns(
        event_date=DATE,
        event_type=STRING,
        event_count=LONG,
        actors=BINARY,
        repositories=BINARY,
        loaded_at=TIMESTAMP,
    ),
)

RUNNING_TOTALS = Table("running_totals", columns(**dict.fromkeys(TOTALS, LONG)))


def _filter_loaded_after(silver: DataFrame, cursor: int | None) -> DataFrame:
    return silver if cursor is None else rows_after(silver, cursor, LOAD_TIME)


def _max_load_time() -> Column:
    return unix_micros(F.max("loaded_at"))


def _get_retained_and_new_rows(
    existing: DataFrame,
    silver: DataFrame,
    cursor: int | None,
    recompute_days: Collection[str],
) -> tuple[DataFrame, DataFrame]:
    """Return the daily table rows to retain and the events to aggregate into them."""
    new_events = _filter_loaded_after(silver, cursor)
    if not recompute_days:
        return existing, new_events
    is_stale = day_label().isin([*recompute_days])
    return existing.filter(~is_stale), new_events.filter(~is_stale).unionByName(
        silver.filter(is_stale)
    )


@temporary_staging()
def update_daily_counts(
    store: Store, silver: DataFrame, recompute_days: Collection[str] = ()
) -> None:
    """Add newly loaded rows, including late-arriving events, to the counts by event date and type.

    ``first_run`` and ``last_run`` identify the first and last runs that contributed to a row. Days
    in ``recompute_days`` (``day_label`` values) are rebuilt from their silver partitions.
    """
    run = store.begin()
    run_no = run.progress.get("daily_counts_runs", 0) + 1
    cursor = run.progress.get("daily_counts_cursor")
    retained, events = _get_retained_and_new_rows(
        run.read(DAILY_COUNTS), silver, cursor, recompute_days
    )
    by_day = events.groupBy(utc_date("created_at").alias("event_date"), "event_type")
    new_counts = stage(
        by_day.agg(
            count(lit(1)).alias("event_count"), F.max("loaded_at").alias("loaded_at")
        ),
        last_load=greatest(_max_load_time(), lit(cursor)),
    )
    if new_counts.rows or recompute_days:
        updates = new_counts.frame.drop("loaded_at").withColumns(
            {"first_run": lit(run_no), "last_run": lit(run_no)}
        )
        merged = (
            retained.unionByName(updates)
            .groupBy("event_date", "event_type")
            .agg(
                F.sum("event_count").alias("event_count"),
                F.min("first_run").alias("first_run"),
                F.max("last_run").alias("last_run"),
            )
        )
        run.replace(DAILY_COUNTS, merged)
        run.progress["daily_counts_cursor"] = new_counts.metrics["last_load"]
    run.publish(daily_counts_runs=run_no)


def update_daily_sketches(
    store: Store, silver: DataFrame, recompute_days: Collection[str] = ()
) -> None:
    """Merge new rows into the sketches by event date and type, and rebuild ``recompute_days``."""
    run = store.begin()
    cursor = run.progress.get("daily_sketches_cursor")
    retained, events = _get_retained_and_new_rows(
        run.read(DAILY_SKETCHES), silver, cursor, recompute_days
    )
    max_loaded_at = F.max("loaded_at").alias("loaded_at")
    sketches = retained.unionByName(daily_sketches(events, max_loaded_at))
    merged = merge_sketches(sketches, max_loaded_at)
    write_result = run.replace(DAILY_SKETCHES, merged, last_load=_max_load_time())
    run.publish(daily_sketches_cursor=write_result.metrics["last_load"])


def update_running_totals(
    run: Run,
    silver: DataFrame,
    bot_marker: str = BOT_MARKER,
    expired_sets: DataFrame | None = None,
) -> DataFrame:
    """Update the summary totals with rows loaded since the last run and return them as one row.

    Distinct counts are not additive, so previously seen ids are stored as bitmaps. Each run reads
    one row per 32,768 ids instead of rescanning old events. ``expired_sets`` seeds the first run.
    """
    new_events = _filter_loaded_after(silver, run.progress.get("totals_cursor"))
    id_sets = build_id_sets(aggregate_by_id(new_events, bot_marker))
    if (
        previous_sets := run.read(ID_SETS) if run.has(ID_SETS) else expired_sets
    ) is not None:
        id_sets = merge_id_sets(previous_sets, id_sets)
    metrics = run.replace(
        ID_SETS, id_sets, last_load=_max_load_time(), **id_set_totals()
    ).metrics
    run.progress["totals_cursor"] = metrics["last_load"]
    totals = create_literal_df(run.spark, [{name: metrics[name] for name in TOTALS}])
    run.replace(RUNNING_TOTALS, totals)
    return RUNNING_TOTALS.conformed(totals)
