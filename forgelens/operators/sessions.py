"""Sessionization: group each account's events into sessions separated by inactivity gaps.

For hot accounts, which may be too large for one task, events are pre-aggregated to one span per
time slot. The slot length equals the session timeout, so a slot never contains two sessions. With
the default timeout, the window that merges spans sees at most 48 rows per account per day,
regardless of event volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    count,
    count_distinct,
    dense_rank,
    first,
    lead,
    lit,
    unix_micros,
)

from forgelens.functions.times import MICROS_PER_SECOND, MINUTE, period_number
from forgelens.operators.joins import (
    HOT_KEY_ROWS_SETTING,
    find_hot_key_hashes,
    hot_key_rows,
)
from forgelens.session import with_settings

SESSION_TIMEOUT = 30 * MINUTE

# The hot account threshold is the hot key threshold divided by this value. A join only streams a
# key's rows, whereas each sort and window buffers a copy of an account's rows.
_HOT_ACCOUNT_DIVISOR = 10


def _span_aggregates() -> list[Column]:
    return [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("event_count").alias("event_count"),
    ]


def _with_time_slot(events: DataFrame, max_gap: int) -> DataFrame:
    valid_events = events.dropna(subset=["actor_id", "created_at"])
    return valid_events.withColumn("slot", period_number("created_at", max_gap))


def slot_spans(events: DataFrame, max_gap: int = SESSION_TIMEOUT) -> DataFrame:
    """Return the start time, end time and event count for each account and time slot."""
    return (
        _with_time_slot(events, max_gap)
        .groupBy("actor_id", "slot")
        .agg(
            F.min("created_at").alias("started_at"),
            F.max("created_at").alias("ended_at"),
            count(lit(1)).alias("event_count"),
        )
    )


def number_sessions(spans: DataFrame, max_gap: int = SESSION_TIMEOUT) -> DataFrame:
    """Assign each span a ``session_no``, starting at 1 per account. Spans may overlap."""
    window = Window.partitionBy("actor_id").orderBy("started_at", "ended_at")
    previous_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_micros = unix_micros("started_at") - unix_micros(previous_end)
    is_new_session = coalesce(gap_micros > max_gap * MICROS_PER_SECOND, lit(True))
    session_no = F.sum("opens").over(window.rowsBetween(Window.unboundedPreceding, 0))
    flagged = spans.withColumn("opens", is_new_session.cast("long"))
    return flagged.withColumn("session_no", session_no).drop("opens")


def merge_spans(spans: DataFrame, max_gap: int = SESSION_TIMEOUT) -> DataFrame:
    """Merge each account's spans or existing sessions that are at most ``max_gap`` apart."""
    numbered = number_sessions(spans, max_gap)
    return (
        numbered.groupBy("actor_id", "session_no")
        .agg(*_span_aggregates())
        .drop("session_no")
    )


def sessions(events: DataFrame, max_gap: int = SESSION_TIMEOUT) -> DataFrame:
    """Return one row per session with its time range, event count and distinct repository count.

    Most accounts' events are shuffled once; only hot accounts use the costlier slot-based path.
    ``events`` is scanned more than once, so it should be read directly from files.
    """
    is_hot = col("actor_id").isin(_find_hot_accounts(events))
    regular_sessions = _sessionize_by_account(events.filter(~is_hot), max_gap)
    return regular_sessions.unionByName(
        _sessionize_by_slot(events.filter(is_hot), max_gap)
    )


def _find_hot_accounts(events: DataFrame) -> list[int]:
    """Return account ids with too many events for one task. Affects the plan, not the results."""
    threshold = max(hot_key_rows(events.sparkSession) // _HOT_ACCOUNT_DIVISOR, 1)
    ids = with_settings(
        events.select("actor_id").dropna(), {HOT_KEY_ROWS_SETTING: str(threshold)}
    )
    return find_hot_key_hashes(ids, col("actor_id"))


def _sessionize_by_account(events: DataFrame, max_gap: int) -> DataFrame:
    """Sessionize each account in a single task, sorting by time and then by repository."""
    conf = events.sparkSession.conf
    initial_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    # Each task buffers its rows in two sorts, so double the partition count to halve its input.
    num_partitions = 2 * int(
        initial_partitions or conf.get("spark.sql.shuffle.partitions")
    )
    event_spans = (
        events.dropna(subset=["actor_id", "created_at"])
        .repartition(num_partitions, "actor_id")
        .selectExpr(
            "actor_id", "repo_id", "created_at AS started_at", "created_at AS ended_at"
        )
    )
    # Take running totals from each session's last row to avoid the hash tables of a distinct count.
    repo_window = Window.partitionBy("actor_id", "session_no").orderBy(
        asc_nulls_first("repo_id")
    )
    running_window = repo_window.rowsBetween(Window.unboundedPreceding, 0)
    null_rank_offset = first("repo_id").over(running_window).isNull().cast("long")
    totals = number_sessions(event_spans, max_gap).select(
        "actor_id",
        "session_no",
        F.min("started_at").over(running_window).alias("started_at"),
        F.max("ended_at").over(running_window).alias("ended_at"),
        count(lit(1)).over(running_window).alias("event_count"),
        (dense_rank().over(repo_window) - null_rank_offset).alias("repositories"),
        lead("actor_id").over(repo_window).isNull().alias("is_last"),
    )
    return totals.filter("is_last").drop("is_last")


def _sessionize_by_slot(events: DataFrame, max_gap: int) -> DataFrame:
    """Sessionize by time slot, spreading a long session's repository count across tasks."""
    slot_keys = ["actor_id", "slot"]
    spans = number_sessions(slot_spans(events, max_gap), max_gap)
    repo_counts = (
        _with_time_slot(events, max_gap)
        .groupBy(*slot_keys, "repo_id")
        .agg(count(lit(1)).alias("event_count"))
    )
    return (
        repo_counts.join(spans.drop("event_count"), slot_keys)
        .groupBy("actor_id", "session_no")
        .agg(*_span_aggregates(), count_distinct("repo_id").alias("repositories"))
    )
