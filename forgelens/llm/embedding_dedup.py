"""Near-duplicate embedding detection, using spherical-cap filters to generate candidate pairs.

Identical vectors are grouped first. Each pair is counted only in its lowest shared filter, so tasks
can aggregate link counts per vector and emit a spanning forest without materializing all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    exists,
    first,
    forall,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
)

from forgelens.llm.buckets import (
    partition_into_tiles,
    spanning_edges,
    with_component_ids,
)
from forgelens.llm.product_codes import CapFilters, normalize_rows
from forgelens.llm.tasks import concat_ranges, rebatch_by_group
from forgelens.operators.joins import join_lookup
from forgelens.sources.scratch import StagedResult, stage

# Low bits of a filter id encode the vector length, so different lengths never share a bucket.
_LENGTH_BITS = 20


def _to_unit_matrix(vectors: pa.ListArray, rows: np.ndarray, length: int) -> np.ndarray:
    values = vectors.values.to_numpy()[
        vectors.offsets.to_numpy()[rows, None] + np.arange(length)
    ]
    return normalize_rows(values.astype(np.float64))


def _matching_filter_ids(
    cap_filters: dict[int, CapFilters], vectors: pa.ListArray
) -> pa.Array:
    lengths = vectors.value_lengths().to_numpy()
    rows = [np.zeros(0, np.int64)]
    ids = [np.zeros(0, np.int64)]
    for length in cap_filters.keys() & set(lengths.tolist()):
        group_rows = np.flatnonzero(lengths == length)
        matched_rows, filter_ids = cap_filters[length].decode(
            _to_unit_matrix(vectors, group_rows, length)
        )
        rows.append(group_rows[matched_rows])
        ids.append(filter_ids << _LENGTH_BITS | length)
    order = np.argsort(np.concatenate(rows), kind="stable")
    offsets = np.concatenate(rows)[order].searchsorted(np.arange(len(vectors) + 1))
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), np.concatenate(ids)[order]
    )


def _share_lower_filter(lower_filters: pa.ListArray, rows: np.ndarray) -> np.ndarray:
    """Return a boolean matrix indicating which pairs of ``rows`` share a lower filter."""
    offsets = lower_filters.offsets.to_numpy()
    counts = offsets[rows + 1] - offsets[rows]
    filter_ids = lower_filters.values.to_numpy()[concat_ranges(offsets[rows], counts)]
    distinct_ids, columns = np.unique(filter_ids, return_inverse=True)
    membership = np.zeros((len(rows), len(distinct_ids)), np.float32)
    membership[np.repeat(np.arange(len(rows)), counts), columns] = 1
    membership = membership[:, membership.sum(axis=0) > 1]
    return membership @ membership.T > 0


def _verify_candidate_pairs(
    batches: Iterator[pa.RecordBatch], min_cosine: float
) -> Iterator[pa.RecordBatch]:
    """Yield per-tile link counts as ``(a, null, links)`` and spanning edges as ``(a, b, 0)``."""
    for table, bounds in rebatch_by_group(batches, "bucket", "tile"):
        nodes, copies, sides = (
            table[name].to_numpy() for name in ("node", "copies", "side")
        )
        vectors, lower_filters = table["vector"].chunk(0), table["lower"].chunk(0)
        lengths = vectors.value_lengths().to_numpy()
        link_counts = np.zeros(len(table), np.int64)

        def iter_verified_pairs() -> Iterator[tuple[np.ndarray, np.ndarray]]:
            for start, stop in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                rows = np.arange(start, stop)
                unit_vectors = _to_unit_matrix(vectors, rows, lengths[start])
                adjacency = unit_vectors @ unit_vectors.T >= min_cosine
                if np.count_nonzero(adjacency) <= np.count_nonzero(
                    adjacency.diagonal()
                ):
                    continue
                adjacency = np.triu(adjacency, 1) & (sides[rows, None] == -sides[rows])
                adjacency |= adjacency.T
                is_linked = adjacency.any(axis=0)
                rows = rows[is_linked]
                adjacency = adjacency[is_linked][:, is_linked]
                adjacency &= ~_share_lower_filter(lower_filters, rows)
                link_counts[rows] = adjacency @ copies[rows]
                a, b = np.nonzero(np.triu(adjacency))
                yield nodes[rows[a]], nodes[rows[b]]

        for forest in spanning_edges(iter_verified_pairs()):
            yield forest.append_column(
                "links", pa.array(np.zeros(len(forest), np.int64))
            )
        has_links = link_counts > 0
        null_ids = pa.nulls(int(has_links.sum()), pa.int64())
        yield pa.record_batch(
            {"a": nodes[has_links], "b": null_ids, "links": link_counts[has_links]}
        )


def _is_valid_vector(vector: Column) -> Column:
    all_finite = forall(vector, lambda x: coalesce(F.abs(x) < float("inf"), lit(False)))
    return all_finite & exists(vector, lambda x: x != 0) & col("vec_id").isNotNull()


def _content_hash() -> Column:
    """Return a 128-bit hash of the embedding, or null if it is invalid or has no id."""
    halves = [xxhash64(lit(half), "embedding").alias(f"half{half}") for half in (0, 1)]
    return when(_is_valid_vector(col("embedding")), struct(*halves)).alias("content")


def _filter_members(
    distinct_vectors: StagedResult, min_cosine: float, recall: float, seed: int
) -> DataFrame:
    """Explode vectors to one row per matching filter, with earlier matching filters in ``lower``."""
    length_counts = (
        distinct_vectors.frame.groupBy(size("vector"))
        .count()
        .filter("count > 1")
        .collect()
    )
    cap_filters = {
        length: CapFilters.design(length, n, min_cosine, recall, seed)
        for length, n in length_counts
    }

    @arrow_udf("array<long>")
    def match_filters(vectors: pa.Array) -> pa.Array:
        return _matching_filter_ids(cap_filters, vectors)

    decoded = distinct_vectors.frame.select(
        "node", "copies", "vector", match_filters("vector").alias("filters")
    )
    return (
        stage(decoded)
        .frame.select("*", posexplode("filters").alias("place", "bucket"))
        .withColumn("lower", F.slice("filters", 1, col("place")))
        .drop("filters", "place")
    )


def embedding_components(
    vectors: DataFrame,
    min_cosine: float = 0.9,
    recall: float = 0.99,
    seed: int = 0,
    shard_rows: int = 512,
) -> DataFrame:
    """Find connected components of rows linked by ``embedding`` cosine similarity.

    Rows are linked if their similarity, computed in double precision, is at least ``min_cosine``.
    Returns each row's ``vec_id``, ``n_links`` (links to other rows), ``component_id`` (the smallest
    id in its component) and ``kept`` (whether the row has that id). Pairs at the threshold are
    found with probability ``recall``, more similar pairs with higher probability, and identical
    vectors always. Pairs below the threshold are never linked. Filters matching more than
    ``shard_rows`` vectors are split into tiles for comparison.

    Vectors that are null, empty or all zeros, contain a null or non-finite value, or have no id are
    never linked, nor are vectors of different lengths. Duplicate rows are linked to each other and
    preserved in the output. Other columns are ignored, and empty input gives an empty result.
    """
    if not (0 < min_cosine <= 1 and 0 < recall < 1):
        raise ValueError("min_cosine must be in (0, 1] and recall in (0, 1)")
    hashed = vectors.select(col("vec_id").cast("long"), "embedding", _content_hash())
    distinct_vectors = stage(
        hashed.dropna(subset="content")
        .groupBy("content")
        .agg(
            F.min("vec_id").alias("first_id"),
            count(lit(1)).alias("copies"),
            first("embedding").alias("vector"),
        )
        .withColumn("node", monotonically_increasing_id())
    )
    tiles = partition_into_tiles(
        _filter_members(distinct_vectors, min_cosine, recall, seed), shard_rows
    )
    verified = tiles.mapInArrow(
        partial(_verify_candidate_pairs, min_cosine=min_cosine),
        "a long, b long, links long",
    )
    aggregated = stage(
        verified.groupBy("a", "b").agg(F.sum("links").alias("links"))
    ).frame
    link_counts = aggregated.filter("b IS NULL").select(col("a").alias("node"), "links")
    edges = stage(aggregated.filter("b IS NOT NULL").drop("links"))
    components = (
        with_component_ids(distinct_vectors.without("vector"), edges)
        .join(link_counts, "node", "left")
        .selectExpr(
            "content", "component_id", "copies - 1 + coalesce(links, 0) AS n_links"
        )
    )
    joined = join_lookup(
        hashed.drop("embedding"), stage(components), ["content"], "left"
    )
    return joined.selectExpr(
        "vec_id",
        "coalesce(n_links, 0L) AS n_links",
        "coalesce(component_id, vec_id) AS component_id",
        "vec_id <=> coalesce(component_id, vec_id) AS kept",
    )
