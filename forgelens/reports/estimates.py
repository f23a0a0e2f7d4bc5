"""Fast approximate aggregations over long histories, using mergeable, bounded-size sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    when,
)

from forgelens.functions.events import has_bot_login, has_org
from forgelens.functions.times import utc_date, week_start
from forgelens.operators.summary import METRICS
from forgelens.sources.literals import explode_rows, unpivot_values

# Log2 of the HyperLogLog register count (lgConfigK). The standard errors are 0.4% and 0.8%.
SUMMARY_REGISTERS = 16
DAILY_REGISTERS = 14

# Pre-merge sketches in this many groups so that no task receives one from every partition.
_MERGE_GROUPS = 256

# A frequent-items sketch's error is at most this factor * row count / number of tracked items.
_FREQUENT_ITEMS_ERROR = 3.5


def _merge_group() -> Column:
    return (spark_partition_id() % _MERGE_GROUPS).alias("merge_group")


def _distinct_estimate(sketch_col: str) -> Column:
    return coalesce(hll_sketch_estimate(hll_union_agg(sketch_col, True)), lit(0))


def distinct_estimates(events: DataFrame) -> DataFrame:
    """Estimate the summary's four distinct counts to within about one percent."""
    id_cols = {
        "distinct_actors": col("actor_id"),
        "distinct_repos": col("repo_id"),
        "bot_actors": when(has_bot_login(), col("actor_id")),
        "org_actors": when(has_org(), col("actor_id")),
    }
    sketches = (
        events.select(
            _merge_group(), *[id_col.alias(name) for name, id_col in id_cols.items()]
        )
        .groupBy("merge_group")
        .agg(*[hll_sketch_agg(name, SUMMARY_REGISTERS).alias(name) for name in id_cols])
    )
    estimates = sketches.agg(
        *[_distinct_estimate(name).alias(name) for name in id_cols]
    )
    metrics = {
        label: col(name) for label, (name, _) in METRICS.items() if name in id_cols
    }
    return estimates.select(unpivot_values("metric_name", "estimate", metrics))


def daily_sketches(events: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute ``event_count``, HLL id sketches and ``extra_aggs`` per date and event type."""
    return (
        events.filter(col("created_at").isNotNull())
        .groupBy(utc_date("created_at").alias("event_date"), "event_type")
        .agg(
            count(lit(1)).alias("event_count"),
            hll_sketch_agg("actor_id", DAILY_REGISTERS).alias("actors"),
            hll_sketch_agg("repo_id", DAILY_REGISTERS).alias("repositories"),
            *extra_aggs,
        )
    )


def merge_sketches(sketches: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Merge the :func:`daily_sketches` of several loads into one row per date and event type."""
    return sketches.groupBy("event_date", "event_type").agg(
        F.sum("event_count").alias("event_count"),
        *[hll_union_agg(name, True).alias(name) for name in ("actors", "repositories")],
        *extra_aggs,
    )


def weekly_reach(sketches: DataFrame) -> DataFrame:
    """Roll up :func:`daily_sketches` to weekly events and distinct accounts and repositories."""
    return sketches.groupBy(
        week_start(col("event_date")).alias("week_start"), "event_type"
    ).agg(
        F.sum("event_count").alias("event_count"),
        _distinct_estimate("actors").alias("actors"),
        _distinct_estimate("repositories").alias("repositories"),
    )


def heavy_hitters(
    events: DataFrame, share: float = 0.005, error: float = 0.0005
) -> DataFrame:
    """Find logins and repository names with at least ``share`` of their leaderboard's events.

    The estimation error is below ``error`` times that event total, regardless of row order, so
    there are no false negatives and no name with a share below ``share - 2 * error`` is reported.
    """
    max_items_tracked = int(2 * _FREQUENT_ITEMS_ERROR / error)
    top_k = int(1 / (share - 2 * error))
    leaderboard_keys = {"actors": col("actor_login"), "repos": col("repo_name")}
    sketches = (
        events.select(unpivot_values("board", "name", leaderboard_keys))
        .dropna()
        .select("*", _merge_group())
        .groupBy("board", "merge_group")
        .agg(
            count(lit(1)).alias("events"),
            expr(f"approx_top_k_accumulate(name, {max_items_tracked}) AS sketch"),
        )
        .groupBy("board")
        .agg(
            F.sum("events").alias("events"),
            expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
        )
    )
    frequent_items = inline(expr(f"approx_top_k_estimate(sketch, {top_k})"))
    return (
        sketches.select("board", "events", frequent_items.alias("name", "estimate"))
        .filter(col("estimate") >= col("events") * (share - error))
        .drop("events")
    )


def activity_quantiles(
    events: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate percentiles of events per account for bots and non-bots, within 0.01% rank error."""
    accounts = (
        events.filter(col("actor_id").isNotNull())
        .groupBy("actor_id")
        .agg(count(lit(1)).alias("events"), bool_or(has_bot_login()).alias("is_bot"))
    )
    fractions = [percentile / 100 for percentile in percentiles]
    group_stats = accounts.groupBy(
        when(col("is_bot"), "bot").otherwise("other").alias("actor_group")
    ).agg(
        count(lit(1)).alias("actors"),
        percentile_approx("events", fractions, 10_000).alias("quantiles"),
    )
    percentile_rows = explode_rows(
        {
            "percentile": percentile,
            "actors": col("actors"),
            "events": col("quantiles")[index],
        }
        for index, percentile in enumerate(percentiles)
    )
    return group_stats.select("actor_group", percentile_rows)
