"""Contribution funnel from star to fork to pull request."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, lit

from forgelens.functions.events import FORK, PULL_REQUEST, STAR, has_type
from forgelens.functions.times import DAY, seconds_between
from forgelens.operators.joins import join_lookup
from forgelens.sources.scratch import StagedResult, stage

_PAIR = ["actor_id", "repo_id"]


def contribution_funnel(events: DataFrame) -> DataFrame:
    """Count the actors who ``starred``, ``forked`` and ``contributed`` per starred repository.

    An actor reaches a funnel step with their earliest matching event at or after the previous step,
    with no limit on the conversion window. ``median_seconds`` is the exact lower median of the time
    from star to pull request, in whole seconds. Rows with a null actor, repository or timestamp are
    excluded.
    """
    valid_events = events.select(*_PAIR, "event_type", "created_at").dropna()
    reached_at = F.min("created_at").alias("reached_at")
    stars = valid_events.filter(has_type(STAR)).groupBy(*_PAIR).agg(reached_at)
    steps = {"starred": stage(stars.withColumn("starred_at", col("reached_at")))}

    def build_next_step(previous_step: StagedResult, event_type: str) -> StagedResult:
        joined = join_lookup(
            valid_events.filter(has_type(event_type)), previous_step, _PAIR
        )
        subsequent_events = joined.filter(col("created_at") >= col("reached_at"))
        return stage(subsequent_events.groupBy(*_PAIR, "starred_at").agg(reached_at))

    steps["forked"] = build_next_step(steps["starred"], FORK)
    steps["contributed"] = build_next_step(steps["forked"], PULL_REQUEST)
    durations = steps["contributed"].frame.select(
        "repo_id", seconds_between("starred_at", "reached_at").alias("seconds")
    )
    funnel, *later_step_counts = [
        step.frame.groupBy("repo_id").agg(count(lit(1)).alias(name))
        for name, step in steps.items()
    ]
    for metric_df in (*later_step_counts, _median_seconds(durations)):
        funnel = funnel.join(metric_df, "repo_id", "left")
    return funnel.fillna(0, list(steps))


def _median_seconds(durations: DataFrame) -> DataFrame:
    """Compute the exact lower median duration per repository.

    Locates the median's day bucket first, then the second within that bucket, so no window
    partition has to hold a row for every actor of a repository.
    """
    day_bucket = floor(col("seconds") / DAY).alias("day")
    counts_by_second = durations.groupBy("repo_id", day_bucket, "seconds").count()
    counts_by_day = counts_by_second.groupBy("repo_id", "day").agg(
        F.sum("count").alias("count")
    )
    repo_window = Window.partitionBy("repo_id")
    median_rank = floor((F.sum("count").over(repo_window) + 1) / 2)
    offset = F.sum("count").over(repo_window.orderBy("day")) - col("count")
    median_day = counts_by_day.withColumn("place", median_rank - offset).filter(
        "place BETWEEN 1 AND count"
    )
    return (
        counts_by_second.join(median_day.drop("count"), ["repo_id", "day"])
        .withColumn("so_far", F.sum("count").over(repo_window.orderBy("seconds")))
        .filter(col("so_far") >= col("place"))
        .groupBy("repo_id")
        .agg(F.min("seconds").alias("median_seconds"))
    )
