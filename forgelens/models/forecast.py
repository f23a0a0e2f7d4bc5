"""A forecast of next week's hourly event counts, for capacity planning and alerts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    median,
    pmod,
    sequence,
    try_divide,
)

from forgelens.functions.numbers import total
from forgelens.functions.times import (
    HOUR,
    HOURS_PER_WEEK,
    is_weekend,
    period_start,
    to_hour_number,
)
from forgelens.reports.timeline import count_events_by_hour
from forgelens.sources.scratch import stage


def forecast_week(
    events: DataFrame, start: datetime, level_weeks: int = 2
) -> DataFrame:
    """Return the ``forecast`` and ``actual`` counts for each of the 168 hours from ``start``.

    The forecast is a seasonal index times a level, fitted on the hours before ``start``. The index
    is the count for an hour of the day relative to its week, computed separately for weekdays and
    weekends. The level is the deseasonalized count over the last ``level_weeks``. Both are medians,
    which makes them robust to missing archives and spam spikes.
    """
    hourly_df = _build_hourly_grid(
        events, to_hour_number(start), level_weeks
    ).withColumns(
        {"hour_of_day": pmod("hour", lit(24)), "is_weekend": is_weekend("hour_start")}
    )
    seasonal_keys = ["hour_of_day", "is_weekend"]
    history_df = hourly_df.filter(col("weeks_ago") > 0)
    # Weeks before the dataset begins contain at most a few outliers, so their median is zero.
    weekly_median = median("event_count").over(Window.partitionBy("weeks_ago"))
    seasonality_df = (
        history_df.withColumn("relative", try_divide("event_count", weekly_median))
        .groupBy(*seasonal_keys)
        .agg(median("relative").alias("rhythm"))
    )
    recent_df = history_df.filter(col("weeks_ago") <= level_weeks).join(
        seasonality_df, seasonal_keys
    )
    level = recent_df.agg(median(try_divide("event_count", "rhythm"))).scalar()
    fallback_mean = history_df.agg(avg("event_count")).scalar()
    return (
        hourly_df.filter(col("weeks_ago") == 0)
        .join(seasonality_df, seasonal_keys)
        .select(
            "hour_start",
            col("event_count").alias("actual"),
            coalesce(col("rhythm") * level, fallback_mean).alias("forecast"),
        )
    )


def _build_hourly_grid(
    events: DataFrame, start_hour: int, level_weeks: int
) -> DataFrame:
    """Return a zero-filled hourly ``event_count`` through the week beginning at ``start_hour``.

    Empty weeks older than the last ``level_weeks`` carry no information and are omitted.
    """
    end_time = period_start(lit(start_hour + HOURS_PER_WEEK), HOUR)
    weeks_ago = ceil((start_hour - col("hour")) / HOURS_PER_WEEK)
    counts_df = stage(
        count_events_by_hour(events.filter(col("created_at") < end_time))
    ).frame
    weeks_df = counts_df.select(weeks_ago.alias("id")).union(
        events.sparkSession.range(level_weeks + 1)
    )
    week_start = start_hour - col("id") * HOURS_PER_WEEK
    week_hours = explode(sequence(week_start, week_start + HOURS_PER_WEEK - 1)).alias(
        "hour"
    )
    grid_df = (
        counts_df.unionByName(
            weeks_df.distinct().select(week_hours), allowMissingColumns=True
        )
        .groupBy("hour")
        .agg(total("event_count").alias("event_count"))
    )
    time_cols = {"hour_start": period_start(col("hour"), HOUR), "weeks_ago": weeks_ago}
    return stage(grid_df.withColumns(time_cols)).frame
