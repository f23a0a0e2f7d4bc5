"""Graph analyses of actors and the repositories they contribute to."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, min_by, struct, when

from forgelens.functions.events import is_code_event
from forgelens.operators.counters import count_by
from forgelens.operators.graphs import (
    bipartite_pagerank,
    connected_components,
    modularity_communities,
)
from forgelens.operators.joins import join_lookup
from forgelens.operators.overlap import find_overlapping_sets
from forgelens.operators.people import filter_human_activity
from forgelens.sources.scratch import StagedResult, stage


def _build_contribution_graph(
    events: DataFrame,
) -> tuple[DataFrame, StagedResult, DataFrame]:
    """Return repository nodes, each actor's ``home`` and edges ``(a, b)`` from human code events.

    ``home`` is the actor's primary repository, where they are most active. Linking it to each of
    their repositories connects them all with one edge per repository instead of one per pair.
    """
    code_events = filter_human_activity(events.filter(is_code_event()), events)
    contributions = stage(count_by(code_events, "actor_id", "repo_id")).frame
    most_active_repo = min_by("repo_id", struct(-col("event_count"), "repo_id"))
    primary_repos = stage(
        contributions.groupBy("actor_id").agg(most_active_repo.alias("home"))
    )
    edges = (
        join_lookup(contributions, primary_repos, ["actor_id"])
        .select("home", "repo_id")
        .toDF("a", "b")
    )
    return contributions.select("repo_id").distinct(), primary_repos, edges


def _with_group_id_and_size(members: DataFrame, repo_id_col: str) -> DataFrame:
    """Add the ``lowest`` repository id and the ``size`` of each member's ``group``."""
    staged = stage(members).frame
    group_stats = staged.groupBy("group").agg(
        F.min(repo_id_col).alias("lowest"), count(lit(1)).alias("size")
    )
    return join_lookup(staged, stage(group_stats), ["group"])


def components(events: DataFrame) -> DataFrame:
    """Find connected components of repositories linked by shared human contributors.

    Only pushes and pull requests count as contributions.
    """
    repos, _, edges = _build_contribution_graph(events)
    return _with_group_id_and_size(connected_components(repos, edges), "member").select(
        col("member").alias("repo_id"),
        col("lowest").alias("component_id"),
        col("size").alias("component_size"),
    )


def communities(events: DataFrame) -> DataFrame:
    """Detect modularity-based communities in the graph used by :func:`components`.

    Returns one row per repository and per human actor. Actors are assigned to the community of the
    repository where they are most active. ``community_id`` is the community's lowest repository id,
    and ``community_size`` counts both node types. Every community lies within one component.
    """
    repos, primary_repos, edges = _build_contribution_graph(events)
    assignments = stage(
        modularity_communities(repos, edges.withColumn("weight", lit(1)))
    )
    actors = join_lookup(
        primary_repos.frame.withColumnRenamed("home", "member"), assignments, ["member"]
    )
    members = assignments.frame.withColumnRenamed("member", "repo_id").unionByName(
        actors.drop("member"), allowMissingColumns=True
    )
    return _with_group_id_and_size(members, "repo_id").select(
        when(col("repo_id").isNull(), "actor")
        .otherwise("repository")
        .alias("node_type"),
        coalesce("repo_id", "actor_id").alias("node_id"),
        col("lowest").alias("community_id"),
        col("size").alias("community_size"),
    )


def influence(events: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute each repository's PageRank in the graph of all actors; the mean node score is 1."""
    edges = events.select("actor_id", "repo_id").dropna().distinct()
    return bipartite_pagerank(edges, "repo_id", "actor_id", iterations).select(
        col("node").alias("repo_id"),
        col("degree").alias("contributors"),
        col("score").alias("influence"),
    )


def shared_audiences(events: DataFrame, min_shared: int = 3) -> DataFrame:
    """Return all repository pairs with at least ``min_shared`` human actors in common."""
    repo_actors = (
        filter_human_activity(events, events).select("repo_id", "actor_id").distinct()
    )
    return find_overlapping_sets(
        repo_actors.toDF("set_id", "member"), min_shared
    ).select(
        col("set_a").alias("repo_id_a"),
        col("set_b").alias("repo_id_b"),
        col("shared").alias("shared_actors"),
        (col("shared") / col("either")).alias("jaccard"),
    )
