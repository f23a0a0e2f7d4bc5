"""Analyses of nested event payloads, which are only retained in bronze."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    coalesce,
    col,
    count_distinct,
    count_if,
    lit,
    posexplode_outer,
    transform,
    try_variant_get,
)

from forgelens.functions.documents import iso_time, json_string, whole_number
from forgelens.functions.events import FORK, ISSUE, PULL_REQUEST, PUSH
from forgelens.functions.numbers import sum_if
from forgelens.functions.times import seconds_between
from forgelens.operators.copies import deduplicate_deliveries
from forgelens.operators.graphs import find_roots
from forgelens.operators.joins import join_lookup
from forgelens.operators.parsing import records_of_type
from forgelens.sources.scratch import stage

_REPO_SCHEMA = "repo struct<id: string>"


def merge_times(bronze: DataFrame) -> DataFrame:
    """Return each opened pull request with its first merge at or after opening, if any."""
    payload_schema = "payload struct<action string, number string, pull_request struct<merged boolean>>"
    records = records_of_type(
        bronze, PULL_REQUEST, f"created_at string, {_REPO_SCHEMA}, {payload_schema}"
    )
    is_merge = _has_action("closed") & col("doc.payload.pull_request.merged")
    return _compute_lifetimes(records, "doc.payload.number", is_merge).toDF(
        "repo_id", "pr_number", "opened_at", "merged_at", "seconds_to_merge"
    )


def resolution_times(bronze: DataFrame) -> DataFrame:
    """Return each opened issue with its first close event at or after opening, if any."""
    payload_schema = "payload struct<action string, issue struct<number string>>"
    records = records_of_type(
        bronze, ISSUE, f"created_at string, {_REPO_SCHEMA}, {payload_schema}"
    )
    return _compute_lifetimes(
        records, "doc.payload.issue.number", _has_action("closed")
    ).toDF("repo_id", "issue_number", "opened_at", "closed_at", "seconds_to_close")


def _has_action(action: str) -> Column:
    return col("doc.payload.action") == action


def _compute_lifetimes(
    records: DataFrame, number_col: str, is_end_event: Column
) -> DataFrame:
    """Return the open time, end time and duration per repository and issue or pull request number.

    Uses the first open event and the first end event at or after it.
    """
    key_cols = ["repo_id", "number"]
    transitions = stage(
        records.filter(_has_action("opened") | is_end_event)
        .select(
            whole_number("doc.repo.id").alias("repo_id"),
            whole_number(number_col).alias("number"),
            _has_action("opened").alias("opens"),
            iso_time("doc.created_at").alias("time"),
        )
        .dropna()
    ).frame
    open_times = stage(
        transitions.filter("opens")
        .groupBy(*key_cols)
        .agg(F.min("time").alias("opened_at"))
    )
    end_times = (
        join_lookup(transitions.filter(~col("opens")), open_times, key_cols)
        .filter(col("time") >= col("opened_at"))
        .groupBy(*key_cols)
        .agg(F.min("time").alias("ended_at"))
    )
    return open_times.frame.join(end_times, key_cols, "left").withColumn(
        "seconds", seconds_between("opened_at", "ended_at")
    )


def commit_volume(bronze: DataFrame) -> DataFrame:
    """Count deduplicated pushes, their commits and distinct commit authors per repository."""
    payload_schema = "payload struct<size: string, commits: array<variant>>"
    commits = col("doc.payload.commits")
    emails = transform(
        commits,
        lambda commit: json_string(
            try_variant_get(commit, "$.author.email", "variant")
        ),
    )
    records = records_of_type(
        bronze, PUSH, f"id string, {_REPO_SCHEMA}, {payload_schema}"
    ).select(
        "record_id",
        "emitted_at",
        whole_number("doc.id").alias("event_id"),
        whole_number("doc.repo.id").alias("repo_id"),
        whole_number("doc.payload.size").alias("declared"),
        array_size(commits).alias("listed"),
        array_distinct(emails).alias("emails"),
    )
    pushes = deduplicate_deliveries(records.dropna(subset=["event_id", "repo_id"]))
    # Exploding gives one row per author; take push metrics from the first to avoid double counting.
    authors = pushes.select("*", posexplode_outer("emails").alias("position", "email"))
    is_first_row = coalesce("position", lit(0)) == 0
    return authors.groupBy("repo_id").agg(
        count_if(is_first_row).alias("pushes"),
        sum_if(is_first_row, "declared").alias("declared_commits"),
        sum_if(is_first_row, "listed").alias("listed_commits"),
        count_distinct("email").alias("authors"),
    )


def fork_trees(bronze: DataFrame) -> DataFrame:
    """Return each fork with its parent, root repository and depth in the fork tree."""
    forks = records_of_type(
        bronze, FORK, f"{_REPO_SCHEMA}, payload struct<forkee: struct<id: string>>"
    )
    parents = (
        forks.select(
            whole_number("doc.payload.forkee.id").alias("node"),
            whole_number("doc.repo.id").alias("parent"),
        )
        .dropna()
        .groupBy("node")
        .agg(F.min("parent").alias("parent"))
    )
    return find_roots(parents).select(
        col("node").alias("repo_id"),
        col("parent").alias("parent_id"),
        col("root").alias("root_id"),
        col("depth").cast("int"),
    )
