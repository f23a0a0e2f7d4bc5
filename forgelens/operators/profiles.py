"""Activity profiles of accounts, repositories and organizations, tracked across renames."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit

from forgelens.functions.events import latest_name


def build_profiles(
    events: DataFrame,
    key_col: str,
    name_col: str,
    tallies: Mapping[str, Column],
    distinct: Mapping[str, Column],
) -> DataFrame:
    """Build one activity profile per non-null ``key_col`` value.

    Each row has the latest ``name_col`` value, the number of distinct ``names``, ``event_count``,
    ``first_seen``, ``last_seen``, a row count for each condition in ``tallies``, and a distinct
    count for each expression in ``distinct``.

    Selecting the latest name requires a sort, so it runs after a hash aggregation has reduced the
    events to one row per key and name.
    """
    keyed_events = events.filter(col(key_col).isNotNull())
    per_name = keyed_events.groupBy(key_col, name_col).agg(
        count(lit(1)).alias("event_count"),
        F.min("created_at").alias("first_seen"),
        F.max("created_at").alias("last_seen"),
        *[count_if(condition).alias(metric) for metric, condition in tallies.items()],
    )
    totals = per_name.groupBy(key_col).agg(
        latest_name(name_col, "last_seen").alias(name_col),
        count(name_col).alias("names"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        *[F.sum(metric).alias(metric) for metric in ("event_count", *tallies)],
    )
    distinct_counts = keyed_events.groupBy(key_col).agg(
        *[count_distinct(expr).alias(metric) for metric, expr in distinct.items()]
    )
    return totals.join(distinct_counts, key_col)
