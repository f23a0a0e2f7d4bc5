"""Contributor activity, growth and retention reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    lag,
    lead,
    least,
    lit,
    min_by,
    row_number,
    sequence,
    struct,
    unix_date,
)

from forgelens.functions.events import has_bot_login, has_org, is_bot_event
from forgelens.functions.numbers import percent, sum_if
from forgelens.functions.times import utc_date, week_start
from forgelens.operators.counters import LEADERBOARD_SIZE, count_by, grand_total
from forgelens.operators.profiles import build_profiles
from forgelens.operators.ranking import leaderboard_order, top_n


def contributor_profiles(events: DataFrame) -> DataFrame:
    """Return one row of activity metrics per account, with its latest login."""
    profiles = build_profiles(
        events,
        "actor_id",
        "actor_login",
        tallies={"bot_logins": has_bot_login(), "in_orgs": has_org()},
        distinct={
            "repositories": col("repo_id"),
            "active_days": utc_date("created_at"),
        },
    )
    type_counts = count_by(
        events.dropna(subset=["actor_id", "event_type"]), "actor_id", "event_type"
    )
    most_frequent_type = min_by("event_type", struct(-col("event_count"), "event_type"))
    top_types = type_counts.groupBy("actor_id").agg(
        most_frequent_type.alias("top_event_type")
    )
    return profiles.join(top_types, "actor_id", "left").select(
        "actor_id",
        "actor_login",
        "event_count",
        "repositories",
        "active_days",
        "first_seen",
        "last_seen",
        "top_event_type",
        (col("bot_logins") > 0).alias("is_bot"),
        (col("in_orgs") > 0).alias("is_org"),
    )


def organization_profiles(events: DataFrame) -> DataFrame:
    """Return each organization's activity counts, bot share and share of organization events."""
    profiles = build_profiles(
        events,
        "org_id",
        "org_login",
        tallies={"bot_events": is_bot_event()},
        distinct={"contributors": col("actor_id"), "repositories": col("repo_id")},
    )
    total_org_events = grand_total(count_by(events.filter(has_org())))
    return profiles.select(
        "org_id",
        "org_login",
        "event_count",
        "contributors",
        "repositories",
        percent("bot_events", "event_count").alias("bot_percentage"),
        percent("event_count", total_org_events).alias("percentage_of_org_events"),
    )


def top_people(events: DataFrame, size: int = LEADERBOARD_SIZE) -> DataFrame:
    """Return the top ``size`` account ids by distinct event count, excluding bots."""
    profiles = build_profiles(
        events,
        "actor_id",
        "actor_login",
        tallies={"bot_logins": has_bot_login()},
        distinct={"distinct_events": col("event_id")},
    )
    non_bots = profiles.filter(
        (col("bot_logins") == 0) & (col("distinct_events") > 0)
    ).select(
        "actor_id",
        "actor_login",
        col("distinct_events").alias("event_count"),
        col("names").alias("logins"),
    )
    return top_n(non_bots, leaderboard_order("actor_id"), size).select(
        "rank", *non_bots.columns
    )


def _activity_dates(events: DataFrame) -> DataFrame:
    return events.dropna(subset=["actor_id", "created_at"]).select(
        "actor_id", utc_date("created_at").alias("day")
    )


def _active_weeks(events: DataFrame) -> DataFrame:
    return (
        _activity_dates(events)
        .select("actor_id", week_start(col("day")).alias("week"))
        .distinct()
    )


def longest_streaks(events: DataFrame) -> DataFrame:
    """Return each account's longest streak of active days, breaking ties by earliest start."""
    row_num = row_number().over(Window.partitionBy("actor_id").orderBy("day"))
    # Gaps and islands: date minus row number is constant across consecutive days.
    days = (
        _activity_dates(events)
        .distinct()
        .withColumn("streak", date_sub("day", row_num))
    )
    streaks = days.groupBy("actor_id", "streak").agg(
        count(lit(1)).alias("days"), F.min("day").alias("first_day")
    )
    return streaks.groupBy("actor_id").agg(
        count(lit(1)).alias("streaks"),
        F.max("days").alias("longest_days"),
        min_by("first_day", struct(-col("days"), "first_day")).alias("longest_start"),
    )


def weekly_growth(events: DataFrame) -> DataFrame:
    """Count active, new, retained, returning and lapsed accounts per week.

    An account active in the previous week is retained if it is still active, and lapsed otherwise.
    """
    last_active_week = lag("week").over(Window.partitionBy("actor_id").orderBy("week"))
    gap_days = col("pause")
    weekly_counts = (
        _active_weeks(events)
        .withColumn("pause", datediff("week", last_active_week))
        .groupBy(col("week").alias("week_start"))
        .agg(
            count(lit(1)).alias("active_actors"),
            count_if(gap_days.isNull()).alias("new_actors"),
            count_if(gap_days == 7).alias("retained_actors"),
            count_if(gap_days > 7).alias("returning_actors"),
        )
    )
    prior_week_window = Window.orderBy(unix_date("week_start")).rangeBetween(-7, -7)
    prior_week_active = coalesce(F.max("active_actors").over(prior_week_window), lit(0))
    return weekly_counts.withColumn(
        "lapsed_actors", prior_week_active - col("retained_actors")
    )


def rolling_active(events: DataFrame, windows: Sequence[int] = (1, 7, 28)) -> DataFrame:
    """Return exact active account counts over trailing N-day windows for each day with activity.

    To count an account once per day, each active day starts an interval that ends before the next
    one. Identical intervals are aggregated before they are exploded into days.
    """
    next_day = lead("day").over(Window.partitionBy("actor_id").orderBy("day"))
    interval_days = least(datediff(next_day, "day"), lit(max(windows)))
    active_days = _activity_dates(events).distinct()
    intervals = (
        active_days.withColumn("days", interval_days).groupBy("day", "days").count()
    )
    exploded = intervals.withColumn("age", explode(sequence(lit(0), col("days") - 1)))
    return (
        exploded.groupBy(date_add("day", "age").alias("event_date"))
        .agg(
            F.min("age").alias("youngest"),
            *[
                sum_if(col("age") < days, "count").alias(f"active_{days}d")
                for days in windows
            ],
        )
        .filter(col("youngest") == 0)
        .drop("youngest")
    )


def weekly_retention(events: DataFrame) -> DataFrame:
    """Compute weekly cohort retention, grouping contributors by their first active week."""
    first_week = F.min("week").over(Window.partitionBy("actor_id"))
    cohorts = _active_weeks(events).withColumn("cohort_week", first_week)
    offset = (datediff("week", "cohort_week") / 7).cast("int").alias("week_offset")
    counts = cohorts.groupBy("cohort_week", offset).agg(
        count(lit(1)).alias("active_actors")
    )
    # Every cohort member is active in the first week, so the maximum count is the cohort size.
    cohort_size = F.max("active_actors").over(Window.partitionBy("cohort_week"))
    return counts.withColumn("cohort_size", cohort_size).withColumn(
        "percentage", percent("active_actors", "cohort_size")
    )
