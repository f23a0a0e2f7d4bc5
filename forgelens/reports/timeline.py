"""Time series reports: daily metrics, weekly filter cube, local-time heatmaps and anomalies."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count_distinct,
    count_if,
    explode,
    expr,
    from_utc_timestamp,
    grouping,
    inline,
    lit,
    map_from_entries,
    percentile,
    pmod,
    sequence,
    struct,
    try_element_at,
    when,
)

from forgelens.functions.events import (
    CREATE,
    has_bot_login,
    has_org,
    has_type,
    is_bot_event,
)
from forgelens.functions.numbers import total
from forgelens.functions.times import (
    HOUR,
    HOURS_PER_WEEK,
    MINUTE,
    period_number,
    period_start,
    utc_date,
    week_start,
)
from forgelens.operators.counters import count_by, time_cell, with_day_name
from forgelens.operators.cursors import events_after
from forgelens.operators.summary import event_count_conditions

# UTC offsets and daylight saving shifts are multiples of 15 minutes.
_QUARTER_HOUR = 15 * MINUTE


def flag_events(events: DataFrame) -> DataFrame:
    """Return each event with its bot, organization and creation flags and its heatmap cell."""
    flagged = events.select(
        "event_id",
        "created_at",
        "actor_login",
        has_bot_login().alias("is_bot"),
        has_org().alias("is_org"),
        has_type(CREATE).alias("is_create"),
        *time_cell(),
    )
    return with_day_name(flagged)


def daily_metrics(events: DataFrame) -> DataFrame:
    """Compute the headline metrics and the number of first-time contributors for each date."""
    dated_events = events.filter(col("created_at").isNotNull()).withColumn(
        "event_date", utc_date("created_at")
    )
    count_conditions = {
        name: cond
        for name, cond in event_count_conditions().items()
        if name != "create_events"
    }
    actor_counts = dated_events.groupBy("event_date", "actor_id").agg(
        *[count_if(cond).alias(name) for name, cond in count_conditions.items()]
    )
    is_first_day = col("event_date") == F.min("event_date").over(
        Window.partitionBy("actor_id")
    )
    daily_counts = (
        actor_counts.withColumn("new_actor", when(is_first_day, col("actor_id")))
        .groupBy("event_date")
        .agg(
            F.count("actor_id").alias("distinct_actors"),
            F.count("new_actor").alias("new_actors"),
            *[F.sum(name).alias(name) for name in count_conditions],
        )
    )
    repo_counts = dated_events.groupBy("event_date").agg(
        count_distinct("repo_id").alias("distinct_repos")
    )
    return daily_counts.join(repo_counts, "event_date").select(
        "event_date",
        "total_events",
        "distinct_actors",
        "distinct_repos",
        "new_actors",
        "bot_events",
        "org_events",
    )


def filter_cube(events: DataFrame) -> DataFrame:
    """Count events and distinct actors for every combination of week, type, bot and organization.

    ``rolled_up`` is a bitmask of the dimensions a row aggregates over: 8, 4, 2 and 1, respectively.
    Only week and type are cubed, over per-actor aggregates. The two flags are pivoted into four
    count columns, so the distinct count takes a quarter of the work of cubing all four dimensions.
    """
    flags = {"is_bot": has_bot_login(), "is_org": has_org()}
    flag_combinations = {
        f"events_{bot}_{org}": (bot, org)
        for bot, org in product((True, False), repeat=2)
    }
    actor_counts = events.groupBy(
        week_start(utc_date("created_at")).alias("week_start"), "event_type", "actor_id"
    ).agg(
        *[
            count_if((flags["is_bot"] == bot) & (flags["is_org"] == org)).alias(name)
            for name, (bot, org) in flag_combinations.items()
        ]
    )
    grouping_sets = [["week_start", "event_type"], ["week_start"], ["event_type"], []]
    cubed = actor_counts.groupingSets(
        [[*cols, "actor_id"] for cols in grouping_sets],
        "week_start",
        "event_type",
        "actor_id",
    ).agg(
        (grouping("week_start") * 8 + grouping("event_type") * 4).alias("spanned"),
        *[F.sum(name).alias(name) for name in flag_combinations],
    )

    cells = []
    for bot, org in product((True, False, None), repeat=2):
        matching_cols = [
            name
            for name, (b, o) in flag_combinations.items()
            if bot in (b, None) and org in (o, None)
        ]
        count = expr(" + ".join(matching_cols))
        cells.append(
            struct(
                lit(2 * (bot is None) + (org is None)).alias("flags_spanned"),
                lit(bot).cast("boolean").alias("is_bot"),
                lit(org).cast("boolean").alias("is_org"),
                F.sum(count).alias("event_count"),
                F.count(when(count > 0, col("actor_id"))).alias("distinct_actors"),
            )
        )
    return (
        cubed.groupBy("spanned", "week_start", "event_type")
        .agg(array(*cells).alias("cells"))
        .select("*", inline("cells"))
        .filter(col("event_count") > 0)
        .select(
            (col("spanned") + col("flags_spanned")).alias("rolled_up"),
            "week_start",
            "event_type",
            *flags,
            "event_count",
            "distinct_actors",
        )
    )


def build_local_heatmaps(events: DataFrame, time_zones: Sequence[str]) -> DataFrame:
    """Count total and bot events for all 168 heatmap cells in each time zone's local time."""
    quarter_hour_counts = (
        events_after(events)
        .groupBy(period_number("created_at", _QUARTER_HOUR).alias("quarter"))
        .agg(
            F.count(lit(1)).alias("event_count"),
            count_if(is_bot_event()).alias("bot_events"),
        )
    )
    zones = explode(lit(list(time_zones)))
    bucket_start = period_start(col("quarter"), _QUARTER_HOUR)
    local_time = from_utc_timestamp(bucket_start, col("time_zone"))
    local_counts = quarter_hour_counts.withColumn("time_zone", zones).select(
        "time_zone", *time_cell(local_time), "event_count", "bot_events"
    )
    week_hours = events.sparkSession.range(HOURS_PER_WEEK, numPartitions=1)
    cell_cols = time_cell(period_start(col("id"), HOUR))
    empty_cells = week_hours.select(zones.alias("time_zone"), *cell_cols)
    return (
        local_counts.unionByName(empty_cells, allowMissingColumns=True)
        .groupBy("time_zone", "day_of_week_index", "hour_of_day")
        .agg(
            total("event_count").alias("event_count"),
            total("bot_events").alias("bot_events"),
        )
    )


def count_events_by_hour(events: DataFrame) -> DataFrame:
    """Return the ``event_count`` per ``hour`` since the epoch, omitting hours with no events."""
    valid_events = events.filter(col("created_at").isNotNull())
    return count_by(valid_events, period_number("created_at", HOUR).alias("hour"))


def volume_anomalies(
    events: DataFrame, weeks: int = 4, factor: float = 2.0
) -> DataFrame:
    """Compare the event count of every hour of each active date with a rolling baseline.

    The baseline is the median for the same hour of the week over the preceding ``weeks`` weeks.
    A count above ``baseline * factor`` is a spike, and one below ``baseline / factor`` is a drop.
    """
    midnight = col("hour") - pmod("hour", lit(24))
    counts_by_day = (
        count_events_by_hour(events)
        .groupBy(midnight.alias("midnight"))
        .agg(
            map_from_entries(collect_list(struct("hour", "event_count"))).alias(
                "counts"
            )
        )
    )
    hourly_counts = counts_by_day.withColumn(
        "hour", explode(sequence("midnight", col("midnight") + 23))
    ).withColumn("event_count", coalesce(try_element_at("counts", "hour"), lit(0)))

    lookback_window = (
        Window.partitionBy(pmod("hour", lit(HOURS_PER_WEEK)))
        .orderBy("hour")
        .rangeBetween(-weeks * HOURS_PER_WEEK, -HOURS_PER_WEEK)
    )
    median = percentile("event_count", 0.5).over(lookback_window)
    with_baseline = hourly_counts.withColumn(
        "baseline", when(F.count("hour").over(lookback_window) > 1, median)
    )
    count = col("event_count")
    baseline = col("baseline")
    status = (
        when(baseline.isNull(), "unknown")
        .when(count > baseline * factor, "spike")
        .when(count < baseline / factor, "drop")
        .otherwise("normal")
    )
    return with_baseline.select(
        period_start(col("hour"), HOUR).alias("hour_start"),
        "event_count",
        "baseline",
        status.alias("status"),
    )
