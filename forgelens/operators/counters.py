"""Event counts by key, incremental merges into stored counts, and views derived from them."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    lit,
    min_by,
    when,
)

from forgelens.functions.numbers import percent, total
from forgelens.functions.times import (
    day_of_week_index,
    day_of_week_name,
    hour_of_day,
    timestamp_literal,
)
from forgelens.operators.ranking import leaderboard_order, top_n

LEADERBOARD_SIZE = 10
TIME_CELL = ("hour_of_day", "day_of_week_index")


def count_by(events: DataFrame, *keys: str | Column) -> DataFrame:
    """Return the ``event_count`` per key; null keys form their own group."""
    return events.groupBy(*keys).agg(count(lit(1)).alias("event_count"))


def sum_by(counts: DataFrame, *keys: str | Column) -> DataFrame:
    """Sum ``event_count`` per key; the equivalent of :func:`count_by` for pre-aggregated rows."""
    return counts.groupBy(*keys).agg(F.sum("event_count").alias("event_count"))


def time_cell(timestamp: Column | str = "created_at") -> list[Column]:
    """Return the heatmap key columns: the UTC hour and day of week of a timestamp."""
    return [
        hour_of_day(timestamp).alias("hour_of_day"),
        day_of_week_index(timestamp).alias("day_of_week_index"),
    ]


def with_day_name(df: DataFrame) -> DataFrame:
    """Add the name of each row's weekday."""
    return df.withColumn("day_of_week_name", day_of_week_name(col("day_of_week_index")))


def count_by_time_cell(events: DataFrame, pre_aggregated: bool = False) -> DataFrame:
    """Return the ``event_count`` for each hour of the week that has events."""
    count_fn = sum_by if pre_aggregated else count_by
    return with_day_name(count_fn(events, *time_cell()))


def add_to_keys(
    stored: DataFrame, new: DataFrame, keys: Sequence[str], run_time: datetime
) -> DataFrame:
    """Add ``new`` counts to ``stored`` counts, returning exactly one row per key, including null.

    ``added`` holds each key's increment; ``last_updated`` changes only when it is positive.
    """
    label_cols = _label_columns(new, keys)
    existing_df = stored.select(*keys, *label_cols, "event_count", "last_updated")
    increments_df = new.withColumn("added", col("event_count"))
    return (
        existing_df.unionByName(increments_df, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            *[min_by(name, isnotnull("added")).alias(name) for name in label_cols],
            F.sum("event_count").alias("event_count"),
            total("added").alias("added"),
            F.max("last_updated").alias("last_updated"),
        )
        .withColumn("last_updated", _last_updated_column(run_time))
    )


def add_to_rows(
    stored: DataFrame, new: DataFrame, keys: Sequence[str], run_time: datetime
) -> DataFrame:
    """Upsert ``new`` counts with SQL MERGE semantics, incrementing every matching stored row.

    Null keys never match, so stored null-key rows are unchanged and new ones are inserted. Both
    sides are already aggregated, so hot keys do not skew the join.
    """
    label_aliases = {name: f"new_{name}" for name in _label_columns(new, keys)}
    increments_df = new.withColumnsRenamed({"event_count": "added", **label_aliases})
    existing_df = stored.select(*keys, *label_aliases, "event_count", "last_updated")
    merged_df = existing_df.join(increments_df, list(keys), "full").fillna(
        0, ["event_count", "added"]
    )
    return merged_df.select(
        *keys,
        *[
            coalesce(name, new_name).alias(name)
            for name, new_name in label_aliases.items()
        ],
        expr("event_count + added AS event_count"),
        "added",
        _last_updated_column(run_time).alias("last_updated"),
    )


def add_to_bucketed_keys(
    stored: DataFrame, new: DataFrame, keys: Sequence[str], run_time: datetime
) -> DataFrame:
    """Merge like :func:`add_to_keys`, without shuffling stored counts bucketed by their single key.

    A union or a null-safe join would lose the bucketing, so the null key is merged separately.
    """
    (key,) = keys
    has_key = col(key).isNotNull()
    aggregated_df = (
        stored.filter(has_key)
        .groupBy(key)
        .agg(
            F.sum("event_count").alias("event_count"),
            F.max("last_updated").alias("last_updated"),
        )
    )
    null_key_df = add_to_keys(
        stored.filter(~has_key), new.filter(~has_key), keys, run_time
    )
    return add_to_rows(aggregated_df, new.filter(has_key), keys, run_time).unionByName(
        null_key_df
    )


def _last_updated_column(run_time: datetime) -> Column:
    return when(col("added") > 0, timestamp_literal(run_time)).otherwise(
        col("last_updated")
    )


def _label_columns(new: DataFrame, keys: Sequence[str]) -> list[str]:
    """Return the columns that describe a key, such as weekday name. Stored labels never change."""
    return [name for name in new.columns if name not in (*keys, "event_count")]


def grand_total(counts: DataFrame) -> Column:
    """Return the sum of all counts as a scalar subquery that reuses the shuffle of ``counts``."""
    return counts.agg(F.sum("event_count")).scalar()


def with_percentage(
    counts: DataFrame, total_count: Column | int | None = None
) -> DataFrame:
    """Add each count's ``percentage`` of ``total_count`` (default: the grand total)."""
    total_count = grand_total(counts) if total_count is None else total_count
    return counts.withColumn("percentage", percent("event_count", total_count))


def leaderboard(
    counts: DataFrame,
    key: str,
    total_count: Column | int | None = None,
    size: int = LEADERBOARD_SIZE,
) -> DataFrame:
    """Return the top keys by count with their percentage of ``total_count`` (default: the grand total)."""
    total_count = grand_total(counts) if total_count is None else total_count
    return top_n(
        counts.select(key, "event_count"), leaderboard_order(key), size
    ).select(
        "rank",
        key,
        "event_count",
        percent("event_count", total_count).alias("percentage_of_total"),
    )
