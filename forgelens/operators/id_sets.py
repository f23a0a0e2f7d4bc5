"""Mergeable summary metrics: id bitmaps for exact distinct counts, plus additive event counts.

Each row covers a bucket of 32,768 consecutive account or repository ids, with one bit per id. Row
size is fixed, and a billion densely numbered repositories need only about 30,000 rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_bit_position,
    bitmap_bucket_number,
    bitmap_construct_agg,
    bitmap_count,
    bitmap_or_agg,
    bool_or,
    coalesce,
    col,
    count_if,
    grouping,
    when,
)

from forgelens.functions.events import BOT_MARKER, has_bot_login, has_org
from forgelens.functions.numbers import sum_if
from forgelens.operators.summary import event_count_conditions
from forgelens.tables import BINARY, BOOLEAN, LONG, TIMESTAMP, Table, columns

_COUNT_COLUMNS = dict.fromkeys(
    ("total_events", "create_events", "bot_events", "org_events"), LONG
)
_BITMAP_COLUMNS = dict.fromkeys(("ids", "bots", "orgs"), BINARY)

ID_TALLIES = Table(
    "id_tallies",
    columns(
        is_actor=BOOLEAN,
        id=LONG,
        bot=BOOLEAN,
        org=BOOLEAN,
        **_COUNT_COLUMNS,
        loaded_at=TIMESTAMP,
    ),
)
ID_SETS = Table(
    "id_sets",
    columns(
        is_actor=BOOLEAN,
        bucket=LONG,
        **_BITMAP_COLUMNS,
        **_COUNT_COLUMNS,
        loaded_at=TIMESTAMP,
    ),
)


def _merge_aggregates() -> list[Column]:
    return [
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
        F.max("loaded_at").alias("loaded_at"),
    ]


def aggregate_by_id(events: DataFrame, bot_marker: str = BOT_MARKER) -> DataFrame:
    """Build ``ID_TALLIES`` in one scan: one row per account or repository, including null ids."""
    grouped = events.groupingSets([["actor_id"], ["repo_id"]], "actor_id", "repo_id")
    is_actor = grouping("actor_id") == 0
    flags = {"bot": has_bot_login(bot_marker), "org": has_org()}
    return grouped.agg(
        is_actor.alias("is_actor"),
        coalesce("actor_id", "repo_id").alias("id"),
        *[
            (is_actor & bool_or(condition)).alias(name)
            for name, condition in flags.items()
        ],
        *[
            count_if(condition).alias(name)
            for name, condition in event_count_conditions(bot_marker).items()
        ],
        F.max("loaded_at").alias("loaded_at"),
    ).drop("actor_id", "repo_id")


def merge_id_tallies(id_counts: DataFrame) -> DataFrame:
    """Merge ``ID_TALLIES`` rows from multiple sources into one row per id."""
    flags = [bool_or(name).alias(name) for name in ("bot", "org")]
    return id_counts.groupBy("is_actor", "id").agg(*flags, *_merge_aggregates())


def build_id_sets(id_counts: DataFrame) -> DataFrame:
    """Aggregate ``ID_TALLIES`` rows into the bucketed bitmaps of ``ID_SETS``."""
    bit = bitmap_bit_position("id")
    positions = {
        "ids": bit,
        "bots": when(col("bot"), bit),
        "orgs": when(col("org"), bit),
    }
    bitmaps = [
        bitmap_construct_agg(position).alias(name)
        for name, position in positions.items()
    ]
    # Repartition first, otherwise every task would shuffle a nearly empty bitmap for every bucket.
    bucketed = id_counts.withColumn("bucket", bitmap_bucket_number("id")).repartition(
        "bucket"
    )
    return bucketed.groupBy("is_actor", "bucket").agg(*bitmaps, *_merge_aggregates())


def merge_id_sets(left: DataFrame, right: DataFrame) -> DataFrame:
    """Merge two ``ID_SETS`` DataFrames by OR-ing their bitmaps and summing their counts."""
    bitmaps = [bitmap_or_agg(name).alias(name) for name in _BITMAP_COLUMNS]
    return (
        left.unionByName(right)
        .groupBy("is_actor", "bucket")
        .agg(*bitmaps, *_merge_aggregates())
    )


def id_set_totals() -> dict[str, Column]:
    """Return aggregate expressions for the eight summary totals over merged ``ID_SETS``."""
    is_actor = col("is_actor")
    return {
        "distinct_actors": sum_if(is_actor, bitmap_count("ids")),
        "distinct_repos": sum_if(~is_actor, bitmap_count("ids")),
        "bot_actors": sum_if(is_actor, bitmap_count("bots")),
        "org_actors": sum_if(is_actor, bitmap_count("orgs")),
        **{name: sum_if(is_actor, name) for name in _COUNT_COLUMNS},
    }


def all_time_totals(
    previous_sets: DataFrame, events: DataFrame, bot_marker: str = BOT_MARKER
) -> DataFrame:
    """Return one row of totals combining ``events`` with previously aggregated id sets."""
    id_sets = merge_id_sets(
        previous_sets, build_id_sets(aggregate_by_id(events, bot_marker))
    )
    return id_sets.agg(*[expr.alias(name) for name, expr in id_set_totals().items()])
