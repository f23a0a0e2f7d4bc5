"""Cursors (high-water marks) that track how far each gold counter has processed silver.

A counter reads only events strictly after its cursor, which keeps refreshes cheap. An event-time
cursor skips late-arriving events timestamped at or before it, until gold is rebuilt. A load-time
cursor misses no events.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_micros

from forgelens.functions.times import EPOCH, timestamp_literal, utc_date
from forgelens.sources.literals import create_literal_df
from forgelens.tables import DAY_COLUMN, LOAD_COLUMN

# Values are epoch microseconds, because event timestamps may be outside the range of datetime.
Cursors = Mapping[str, int | None]

# Silver timestamp columns that a cursor can track.
EVENT_TIME = "created_at"
LOAD_TIME = "loaded_at"

_CURSOR_COLUMN = "last_processed_timestamp"


def get_cursor_times(cursors: DataFrame, names: Sequence[str]) -> Cursors:
    """Return the cursor of each named counter, defaulting to the epoch if it has no row yet."""
    matching_df = cursors.filter(col("table_name").isin(list(names)))
    stored_cursors = dict(
        matching_df.select("table_name", unix_micros(_CURSOR_COLUMN)).collect()
    )
    return {name: stored_cursors.get(name, 0) for name in names}


def rows_after(
    events: DataFrame, cursor: datetime | int | None, clock: str
) -> DataFrame:
    """Return rows whose ``clock`` column is after the cursor, pruning partitions where possible."""
    predicate = col(clock) > timestamp_literal(cursor)
    if clock == EVENT_TIME and cursor is not None and DAY_COLUMN in events.columns:
        predicate &= col(DAY_COLUMN) >= utc_date(timestamp_literal(cursor))
    if clock == LOAD_TIME and cursor is not None and LOAD_COLUMN in events.columns:
        predicate &= col(LOAD_COLUMN) > unix_micros(timestamp_literal(cursor))
    return events.filter(predicate)


def events_after(
    events: DataFrame, cursor: datetime | int | None = EPOCH, clock: str = EVENT_TIME
) -> DataFrame:
    """Return events strictly after the cursor. A null cursor or null event time never matches.

    On the initial load, either ``clock`` selects the same events: those dated after the epoch.
    """
    new_df = rows_after(events, cursor, clock)
    return new_df if clock == EVENT_TIME else rows_after(new_df, EPOCH, EVENT_TIME)


def latest_time(
    events: DataFrame, cursors: Cursors, clock: str = EVENT_TIME
) -> int | None:
    """Return the maximum ``clock`` value, scanning older files only if no rows follow the cursors."""

    def get_max_timestamp(df: DataFrame) -> int | None:
        return df.agg(unix_micros(F.max(clock))).first()[0]

    cursor_times = [cursor for cursor in cursors.values() if cursor is not None]
    # Check the load at the cursor second, because after compaction it contains all of silver.
    for lower_bound in (
        (max(cursor_times), max(cursor_times) - 1) if cursor_times else ()
    ):
        if (
            max_timestamp := get_max_timestamp(rows_after(events, lower_bound, clock))
        ) is not None:
            return max_timestamp
    return get_max_timestamp(events)


def advance_cursors(
    cursors: Cursors, latest: int | None, rewind: bool = False
) -> Cursors:
    """Advance the cursors to ``latest`` unless it is null. Moving backwards requires ``rewind``."""
    if latest is None:
        return cursors
    return {
        name: latest if rewind or cursor is None else max(cursor, latest)
        for name, cursor in cursors.items()
    }


def upsert_cursors(
    cursors_df: DataFrame, cursors: Cursors, run_time: datetime
) -> DataFrame:
    """Return the cursor table with ``cursors`` upserted and all other rows unchanged."""
    rows = [
        {
            "table_name": name,
            _CURSOR_COLUMN: timestamp_literal(cursor),
            "last_update_time": timestamp_literal(run_time),
        }
        for name, cursor in cursors.items()
    ]
    unchanged_df = cursors_df.filter(~col("table_name").isin(list(cursors)))
    return unchanged_df.unionByName(create_literal_df(cursors_df.sparkSession, rows))
