"""Graph queries over contributors, repositories and forks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forgelens.queries.common import read_bronze_events, silver_events
from forgelens.reports import network, payloads


def collaboration_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group repositories into connected components linked by shared code contributors."""
    return network.components(silver_events(spark, data_dir))


def collaboration_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of code contributors and repositories within the connected components."""
    return network.communities(silver_events(spark, data_dir))


def repository_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each repository's PageRank in the account-repository graph."""
    return network.influence(silver_events(spark, data_dir))


def repository_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return repository pairs that share at least three users, with their audience similarity."""
    return network.shared_audiences(silver_events(spark, data_dir))


def fork_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each fork back to its root repository."""
    return payloads.fork_trees(read_bronze_events(spark, data_dir))
