"""Repository reports: activity rankings, top contributors and name history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    greatest,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    row_number,
    unix_date,
    when,
)

from forgelens.functions.events import (
    FORK,
    ISSUE,
    PULL_REQUEST,
    PUSH,
    STAR,
    is_code_event,
    has_type,
    is_bot_event,
)
from forgelens.functions.numbers import percent
from forgelens.functions.times import HOUR, period_number, utc_date, week_start
from forgelens.operators.counters import LEADERBOARD_SIZE, count_by
from forgelens.operators.joins import join_lookup
from forgelens.operators.people import filter_human_activity
from forgelens.operators.profiles import build_profiles
from forgelens.operators.ranking import leaderboard_order, rank_all, top_n_per_group
from forgelens.sources.scratch import stage


def repository_profiles(events: DataFrame) -> DataFrame:
    """Return one row of activity metrics per repository, with its latest name."""
    count_conditions = {
        "pushes": has_type(PUSH),
        "pull_requests": has_type(PULL_REQUEST),
        "issues": has_type(ISSUE),
        "stars": has_type(STAR),
        "forks": has_type(FORK),
        "bot_events": is_bot_event(),
    }
    profiles = build_profiles(
        events,
        "repo_id",
        "repo_name",
        count_conditions,
        {"contributors": col("actor_id")},
    )
    return profiles.select(
        "repo_id",
        "repo_name",
        "event_count",
        "contributors",
        *count_conditions,
        "last_seen",
    )


def full_ranking(events: DataFrame) -> DataFrame:
    """Rank all repository names by event count, with percentage and cumulative percentage."""
    return rank_all(
        count_by(events, "repo_name"), leaderboard_order("repo_name")
    ).select(
        "rank",
        "repo_name",
        "event_count",
        percent("event_count", "total_count").alias("percentage_of_total"),
        percent("running_count", "total_count").alias("cumulative_percentage"),
    )


def _lag_by_days(value_col: str, days: int, date_col: str, key_col: str) -> Column:
    """Return each key's value exactly ``days`` days earlier, or null if that date has no row."""
    date_window = Window.partitionBy(key_col).orderBy(unix_date(date_col))
    return F.max(value_col).over(date_window.rangeBetween(-days, -days))


def daily_leaderboards(events: DataFrame, size: int = LEADERBOARD_SIZE) -> DataFrame:
    """Return each day's most active repository names, with their rank on the previous day."""
    valid_events = events.dropna(subset=["created_at", "repo_name"])
    counts = count_by(
        valid_events, utc_date("created_at").alias("event_date"), "repo_name"
    )
    daily_totals = counts.groupBy("event_date").agg(
        F.sum("event_count").alias("day_count")
    )
    leaderboards = top_n_per_group(
        counts, ["event_date"], leaderboard_order("repo_name"), size
    )
    return leaderboards.join(daily_totals, "event_date").select(
        "event_date",
        "rank",
        "repo_name",
        "event_count",
        percent("event_count", "day_count").alias("percentage_of_day"),
        _lag_by_days("rank", 1, "event_date", "repo_name").alias("previous_rank"),
    )


def leading_contributors(events: DataFrame, size: int = 3) -> DataFrame:
    """Return each repository's most active actors, with their percentage of its events."""
    counts = count_by(
        events.dropna(subset=["repo_id", "actor_id"]), "repo_id", "actor_id"
    )
    repo_totals = counts.groupBy("repo_id").agg(
        F.sum("event_count").alias("repo_count"), count(lit(1)).alias("contributors")
    )
    top_contributors = top_n_per_group(
        counts, ["repo_id"], leaderboard_order("actor_id"), size
    )
    return top_contributors.join(repo_totals, "repo_id").select(
        "repo_id",
        "rank",
        "actor_id",
        "event_count",
        percent("event_count", "repo_count").alias("percentage_of_repo"),
        "contributors",
    )


def bus_factors(events: DataFrame) -> DataFrame:
    """Count the fewest people who cover half of each repository's push and pull request events.

    Contributors are bucketed by event count. A repository with ``n`` events has fewer than
    ``sqrt(2n)`` distinct counts, so the window sort stays small even for the most active one.
    """
    contributions = count_by(
        filter_human_activity(events.filter(is_code_event()), events),
        "repo_id",
        "actor_id",
    )
    buckets = contributions.groupBy("repo_id", col("event_count").alias("each")).agg(
        count(lit(1)).alias("people"), F.sum("event_count").alias("events")
    )
    repo_window = Window.partitionBy("repo_id")
    preceding_window = repo_window.orderBy(desc("each")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    events_needed = F.sum("events").over(repo_window) / 2 - coalesce(
        F.sum("events").over(preceding_window), lit(0)
    )
    actors_needed = greatest(lit(0), least("people", ceil(events_needed / col("each"))))
    return (
        buckets.withColumn("needed", actors_needed)
        .groupBy("repo_id")
        .agg(
            F.sum("people").alias("people"),
            F.sum("events").alias("event_count"),
            F.sum("needed").alias("bus_factor"),
        )
    )


def weekly_trending(events: DataFrame, size: int = LEADERBOARD_SIZE) -> DataFrame:
    """Return each week's top repositories by week-over-week increase in stargazers."""
    stars = events.filter(has_type(STAR)).dropna(
        subset=["repo_id", "actor_id", "created_at"]
    )
    weekly_counts = stars.groupBy(
        week_start(utc_date("created_at")).alias("week_start"), "repo_id"
    ).agg(count_distinct("actor_id").alias("stargazers"))
    previous_count = coalesce(
        _lag_by_days("stargazers", 7, "week_start", "repo_id"), lit(0)
    )
    gains = weekly_counts.withColumn("previous_stargazers", previous_count).withColumn(
        "gain", col("stargazers") - col("previous_stargazers")
    )
    trending = gains.filter(col("gain") > 0)
    return top_n_per_group(
        trending, ["week_start"], leaderboard_order("repo_id", "gain"), size
    ).select(
        "week_start", "rank", "repo_id", "stargazers", "previous_stargazers", "gain"
    )


def name_history(events: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of repository names, with one row per validity period.

    Most repositories have one name and need no sorting. For the rest, periods are computed per hour
    and merged using one summary row per hour, so no task sorts a repository's full event history.
    """
    valid_events = events.select("repo_id", "repo_name", "created_at").dropna()
    names = stage(
        valid_events.groupBy("repo_id", "repo_name").agg(
            F.min("created_at").alias("valid_from")
        )
    ).frame
    renamed_ids = stage(
        names.groupBy("repo_id").count().filter(col("count") > 1).select("repo_id")
    )
    single_name_periods = join_lookup(names, renamed_ids, ["repo_id"], "left_anti")

    hourly_periods = _build_hourly_periods(
        join_lookup(valid_events, renamed_ids, ["repo_id"], "left_semi")
    )
    is_continuation = col("continues") & (col("piece") == 1)
    return (
        hourly_periods.join(_link_hourly_periods(hourly_periods), ["repo_id", "hour"])
        .filter(~is_continuation)
        .select(
            "repo_id",
            (col("version_offset") + col("piece")).cast("int").alias("version"),
            "repo_name",
            "valid_from",
            coalesce("next_in_hour", "next_after_hour").alias("valid_to"),
        )
        .unionByName(
            single_name_periods.withColumn("version", lit(1)), allowMissingColumns=True
        )
    )


def _build_hourly_periods(events: DataFrame) -> DataFrame:
    """Return each repository's name periods within each hour, numbered by ``piece``."""
    names_by_timestamp = (
        events.groupBy("repo_id", col("created_at").alias("valid_from"))
        .agg(F.min("repo_name").alias("repo_name"))
        .withColumn("hour", period_number("valid_from", HOUR))
    )
    hour_window = Window.partitionBy("repo_id", "hour").orderBy("valid_from")
    is_same_name = lag("repo_name").over(hour_window).eqNullSafe(col("repo_name"))
    changes = names_by_timestamp.withColumn("same_name", is_same_name).filter(
        ~col("same_name")
    )
    return changes.drop("same_name").withColumns(
        {
            "piece": row_number().over(hour_window),
            "next_in_hour": lead("valid_from").over(hour_window),
        }
    )


def _link_hourly_periods(hourly_periods: DataFrame) -> DataFrame:
    """Return the continuation flag, version offset and next period start per repository and hour."""
    hours = hourly_periods.groupBy("repo_id", "hour").agg(
        F.max("piece").alias("pieces"),
        min_by("repo_name", "piece").alias("first_name"),
        max_by("repo_name", "piece").alias("last_name"),
        F.min("valid_from").alias("first_start"),
        F.min("next_in_hour").alias("second_start"),
    )
    repo_window = Window.partitionBy("repo_id").orderBy("hour")
    later_hours_window = repo_window.orderBy(desc("hour")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    hours = hours.withColumn(
        "continues", lag("last_name").over(repo_window).eqNullSafe(col("first_name"))
    )
    cumulative_versions = F.sum(col("pieces") - col("continues").cast("int")).over(
        repo_window
    )
    new_start = when(col("continues"), col("second_start")).otherwise(
        col("first_start")
    )
    return hours.select(
        "repo_id",
        "hour",
        "continues",
        (cumulative_versions - col("pieces")).alias("version_offset"),
        F.min(new_start).over(later_hours_window).alias("next_after_hour"),
    )
