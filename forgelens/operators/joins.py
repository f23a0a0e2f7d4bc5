"""Skew-aware joins for large tables with hot keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, desc, xxhash64

from forgelens.sources.scratch import StagedResult, stage

# Maximum broadcast size, in uncompressed bytes.
BROADCAST_BYTES_SETTING = "spark.forgelens.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 << 20

# Row count at which a key is considered hot, i.e. too large for a single task.
HOT_KEY_ROWS_SETTING = "spark.forgelens.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 500_000

# Any key outside the N most frequent accounts for less than 1/N of the rows.
_MAX_HOT_KEYS = 2048
_SAMPLED_ROWS_PER_HOT_KEY = 100


def hot_key_rows(spark: SparkSession) -> int:
    """Return the row count threshold at which a key is split across multiple tasks."""
    return int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))


def fits_broadcast(table: StagedResult, *columns: str) -> bool:
    """Check whether the measured size of ``columns`` (default: all) fits the broadcast limit."""
    max_bytes = table.spark.conf.get(
        BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)
    )
    return table.size(*columns) <= int(max_bytes)


def join_lookup(
    df: DataFrame, lookup: StagedResult, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed ``df`` with a ``lookup`` that has at most a few rows per key.

    A small lookup is broadcast in full. For a large lookup, hot keys use a broadcast join and only
    the remaining rows are shuffled. That path scans ``df`` more than once, so it should be read
    directly from files. ``how`` must be inner, left, semi or anti.
    """
    on = list(on)
    if fits_broadcast(lookup):
        return df.join(broadcast(lookup.frame), on, how)
    key_hash = _key_hash(df, lookup.frame, on)
    hot_keys = find_hot_key_hashes(df, key_hash)
    if not hot_keys:
        return df.join(lookup.frame, on, how)
    is_hot = key_hash.isin(hot_keys)
    hot_joined = df.filter(is_hot).join(broadcast(lookup.frame.filter(is_hot)), on, how)
    return hot_joined.unionByName(
        df.filter(~is_hot).join(lookup.frame.filter(~is_hot), on, how)
    )


def _key_hash(df: DataFrame, lookup: DataFrame, on: list[str]) -> Column:
    """Hash the join key, cast to the common type of both sides so that equal keys hash equally."""
    key_schema = df.select(*on).union(lookup.select(*on)).schema
    return xxhash64(*[col(field.name).cast(field.dataType) for field in key_schema])


def find_hot_key_hashes(df: DataFrame, key_hash: Column) -> list[int]:
    """Return the hashes of hot keys, including null. Sampling affects the plan, not the results."""
    threshold = hot_key_rows(df.sparkSession)
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / threshold)
    hot_keys = (
        df.select(key_hash.alias("key"))
        .sample(fraction, seed=0)
        .groupBy("key")
        .count()
        .filter(col("count") >= threshold * fraction)
        .orderBy(desc("count"))
        .limit(_MAX_HOT_KEYS)
    )
    return [row.key for row in hot_keys.collect()]


def broadcast_if_small(table: StagedResult, *columns: str) -> DataFrame:
    """Select ``columns`` for a join, adding a broadcast hint if they fit the broadcast limit."""
    selected = table.frame.select(*columns)
    return broadcast(selected) if fits_broadcast(table, *columns) else selected


def find_matching_rows(
    existing: DataFrame, batch: StagedResult, on: Sequence[str]
) -> DataFrame:
    """Return the distinct rows of ``existing`` whose join key occurs in ``batch``.

    Batches are usually small enough to broadcast, so ``existing`` is scanned but not shuffled.
    """
    on = list(on)
    batch_keys = broadcast_if_small(batch, *on)
    if fits_broadcast(batch, *on):
        return existing.join(batch_keys, on, "left_semi").distinct()
    return existing.distinct().join(batch_keys.distinct(), on, "left_semi")


def unseen(batch: StagedResult, existing: DataFrame, on: Sequence[str]) -> DataFrame:
    """Anti-join ``batch`` against ``existing``, keeping duplicates. Null keys never match."""
    matched_keys = stage(find_matching_rows(existing.select(*on), batch, on))
    return (
        join_lookup(batch.frame, matched_keys, on, "left_anti")
        if matched_keys.rows
        else batch.frame
    )
