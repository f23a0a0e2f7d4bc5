"""Shared helpers for similarity joins: sharding skewed buckets and finding connected components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    signum,
    xxhash64,
)

from forgelens.operators.graphs import connected_components
from forgelens.operators.islands import local_moves
from forgelens.operators.joins import join_lookup
from forgelens.sources.scratch import StagedResult, stage


def partition_into_tiles(
    members_df: DataFrame, shard_rows: int, *sort_cols: str
) -> DataFrame:
    """Partition the ``node`` rows of each ``bucket`` into contiguous tiles of bounded size.

    Buckets larger than ``shard_rows`` are sharded, and each pair of shards forms a ``tile`` that
    can be processed independently. To compare every pair of members exactly once, compare rows
    within the tile when ``side`` is 0, and side -1 against side 1 otherwise.
    """
    sizes_df = members_df.groupBy("bucket").count().filter(col("count") > shard_rows)
    skewed_buckets = stage(
        sizes_df.select("bucket", ceil(col("count") / shard_rows).alias("shards"))
    )
    if skewed_buckets.rows:
        n_shards = coalesce("shards", lit(1))
        shard = pmod(xxhash64("node"), n_shards)
        other_shard = col("other")
        tiles_df = (
            join_lookup(members_df, skewed_buckets, ["bucket"], "left")
            .withColumn("other", explode(sequence(lit(0), n_shards - 1)))
            .withColumn(
                "tile",
                least(shard, other_shard) * n_shards + greatest(shard, other_shard),
            )
            .withColumn("side", signum(shard - other_shard).cast("byte"))
            .drop("shards", "other")
        )
    else:
        tiles_df = members_df.withColumns({"tile": lit(0), "side": lit(0).cast("byte")})
    return tiles_df.repartition("bucket", "tile").sortWithinPartitions(
        "bucket", "tile", *sort_cols
    )


def spanning_edges(
    pairs: Iterator[tuple[np.ndarray, np.ndarray]],
) -> Iterator[pa.RecordBatch]:
    """Reduce ``pairs`` to roughly one edge ``(a, b)`` per node, preserving connectivity."""
    batches = (
        pa.record_batch({"a": a, "b": b, "priority_a": a, "priority_b": b})
        for a, b in pairs
    )
    for assignments in local_moves(batches):
        yield pa.record_batch({"a": assignments["node"], "b": assignments["target"]})


def with_component_ids(nodes: StagedResult, edges: StagedResult) -> DataFrame:
    """Add ``component_id``, the minimum ``first_id`` in each node's connected component."""
    if not edges.rows:
        return nodes.frame.withColumn("component_id", col("first_id"))
    components_df = connected_components(nodes.frame.select("node"), edges.frame)
    labeled_nodes = stage(nodes.frame.join(components_df.toDF("node", "group"), "node"))
    min_ids = stage(
        labeled_nodes.frame.groupBy("group").agg(
            F.min("first_id").alias("component_id")
        )
    )
    return join_lookup(labeled_nodes.frame, min_ids, ["group"]).drop("group")
