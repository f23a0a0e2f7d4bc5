"""Recommendations of repositories that a user is likely to interact with next.

Users mostly move on to other repositories of owners they already work with, or to globally popular
ones. Each repository therefore belongs to two candidate pools, its owner's and the global one, and
its score is the maximum over both pools of

    the user's repository count in the pool  x  the repository's share of the pool's audience

Each pool is sorted by audience, so for a user who has interacted with ``n`` of its repositories,
the top ``k`` unseen ones are among its first ``n + k``. Reading only those gives the exact top
``k`` over all repositories, at a cost proportional to the interaction history.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    asc,
    col,
    count,
    count_distinct,
    desc,
    explode,
    least,
    lit,
    sequence,
    substring_index,
)

from forgelens.functions.events import latest_name
from forgelens.functions.times import timestamp_literal
from forgelens.operators.joins import hot_key_rows, join_lookup
from forgelens.operators.people import filter_human_activity
from forgelens.operators.ranking import rank_all, top_n_per_group
from forgelens.session import run_concurrently
from forgelens.sources.scratch import StagedResult, stage

# Owner names never contain a slash, so this key cannot collide with an owner's pool.
_GLOBAL_POOL = "/"


def _explode_candidate_pools() -> Column:
    return explode(array_compact(array("owner", lit(_GLOBAL_POOL)))).alias("shelf")


def recommend(events: DataFrame, before: datetime, size: int = 10) -> DataFrame:
    """Rank the top ``size`` unseen repositories for each user active prior to ``before``."""
    history_df = filter_human_activity(
        events.filter(col("created_at") < timestamp_literal(before)), events
    )
    owner = substring_index("repo_name", "/", 1).alias("owner")
    interactions_df = history_df.groupBy("actor_id", "repo_id", owner).agg(
        F.max("created_at").alias("last")
    )
    interactions_df = stage(interactions_df).frame
    seen_df = interactions_df.select("actor_id", "repo_id").distinct()
    repos = stage(
        interactions_df.groupBy("repo_id").agg(
            latest_name("owner", "last").alias("owner"),
            count_distinct("actor_id").alias("audience"),
        )
    )

    def count_seen_per_pool() -> StagedResult:
        user_pools_df = join_lookup(seen_df, repos, ["repo_id"]).select(
            "actor_id", _explode_candidate_pools()
        )
        counts_df = user_pools_df.groupBy("actor_id", "shelf").agg(
            count(lit(1)).alias("known")
        )
        return stage(counts_df, most=F.max("known"))

    seen_counts, (ranked_repos, pool_ranges) = run_concurrently(
        repos.spark, count_seen_per_pool, lambda: _build_candidate_pools(repos)
    )
    scores_df = (
        join_lookup(
            _select_candidate_ranks(seen_counts, pool_ranges, size),
            ranked_repos,
            ["rank"],
        )
        .groupBy("actor_id", "repo_id")
        .agg(F.max(col("weight") * col("audience")).alias("score"))
        .join(seen_df, ["actor_id", "repo_id"], "left_anti")
    )
    top_df = top_n_per_group(
        scores_df, ["actor_id"], [desc("score"), asc("repo_id")], size
    )
    return top_df.select("actor_id", col("rank").cast("int"), "repo_id")


def _build_candidate_pools(repos: StagedResult) -> tuple[StagedResult, StagedResult]:
    """Rank pools consecutively; return the repository at each ``rank`` and each pool's range."""
    order = [asc("shelf"), desc("audience"), asc("repo_id")]
    ranked_df = rank_all(
        repos.frame.select("repo_id", "audience", _explode_candidate_pools()),
        order,
        "audience",
    )
    ranked_repos = stage(ranked_df.select("rank", "shelf", "repo_id", "audience"))
    pool_ranges_df = ranked_repos.frame.groupBy("shelf").agg(
        F.min("rank").alias("first"),
        F.max("rank").alias("last"),
        F.sum("audience").alias("shelf_audience"),
    )
    return ranked_repos.without("shelf"), stage(pool_ranges_df)


def _select_candidate_ranks(
    seen_counts: StagedResult, pool_ranges: StagedResult, size: int
) -> DataFrame:
    """Return each user's candidate ranks, with the ``weight`` of the pool they belong to."""
    user_ranges_df = join_lookup(seen_counts.frame, pool_ranges, ["shelf"]).selectExpr(
        "actor_id",
        "known / shelf_audience AS weight",
        "first",
        f"least(last, first + known + {size} - 1) AS last",
    )
    chunk_size = hot_key_rows(seen_counts.spark)
    if (seen_counts.metrics["most"] or 0) > chunk_size:
        # A user has too many repositories for one task, so split long ranges to avoid skew.
        user_ranges_df = (
            user_ranges_df.withColumn(
                "first", explode(sequence("first", "last", lit(chunk_size)))
            )
            .withColumn("last", least("last", col("first") + chunk_size - 1))
            .repartition(
                seen_counts.spark.sparkContext.defaultParallelism, "actor_id", "first"
            )
        )
    return user_ranges_df.selectExpr(
        "actor_id", "weight", "explode(sequence(first, last)) AS rank"
    )
