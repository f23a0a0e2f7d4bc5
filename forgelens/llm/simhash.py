"""SimHash near-duplicate detection using a similarity join on per-segment bit counts.

The Manhattan distance between two fingerprints' per-segment bit counts is a lower bound on their
Hamming distance. Treating the counts as grid coordinates therefore puts similar fingerprints in
nearby cells. To limit the number of cells probed, the axes and the search radius are split across
subspaces: any pair within the total radius is within the radius of at least one subspace.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import repeat
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    count_if,
    explode,
    expr,
    inline,
    lit,
    shiftright,
    struct,
)
from xxhash import xxh64_intdigest

from forgelens.llm.buckets import (
    partition_into_tiles,
    spanning_edges,
    with_component_ids,
)
from forgelens.llm.documents import document_key, join_findings, unpack_documents
from forgelens.llm.tasks import (
    bounded_slices,
    concat_ranges,
    make_text_udf,
    rebatch_by_group,
)
from forgelens.operators.joins import join_lookup
from forgelens.sources.scratch import stage

SHINGLE_SEED = 42
MAX_DISTANCE = 8

_SHINGLE_BATCH_SIZE = 1 << 16
_PAIR_BATCH_SIZE = 1 << 19
# Approximate cost of shuffling one row, measured in comparisons.
_ROW_COST = 300


def fingerprint(text: str, shingle_words: int = 4) -> int:
    """Compute a signed 64-bit SimHash from the bits set in over half of the XXH64 shingle hashes."""
    normalized = b" ".join(text.encode().lower().split())
    if not normalized:
        return 0
    spaces = np.flatnonzero(np.frombuffer(normalized, np.uint8) == ord(" "))
    ends = np.append(spaces[shingle_words - 1 :], len(normalized))
    starts = np.append(0, spaces[: len(ends) - 1] + 1)
    votes = np.zeros(64, np.int64)
    for batch_start in range(0, len(ends), _SHINGLE_BATCH_SIZE):
        batch = slice(batch_start, batch_start + _SHINGLE_BATCH_SIZE)
        shingles = [
            normalized[a:b]
            for a, b in zip(starts[batch].tolist(), ends[batch].tolist())
        ]
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), ">u8"
        )
        votes += (
            np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int32)
        )
    return int.from_bytes(
        np.packbits(2 * votes > len(ends)).tobytes(), "big", signed=True
    )


@dataclass(frozen=True)
class Subspace:
    """A subset of grid axes and its search radius. Each axis is one segment's bit count."""

    shifts: Sequence[int]
    segment_bits: int
    radius: int

    def cell(self, bits: Column) -> Column:
        """Encode the per-segment bit counts as a cell ID, with one digit per axis."""
        mask = (1 << self.segment_bits) - 1
        counts = [bit_count(shiftright(bits, s).bitwiseAND(mask)) for s in self.shifts]
        return sum(
            count.cast("long") * stride for count, stride in zip(counts, self._places())
        )

    def steps(self) -> list[int]:
        """Return the non-negative cell ID offsets within the search radius, including zero."""
        deltas = [0, *self._places(), *[-stride for stride in self._places()]]
        offsets = {0}
        for _ in range(self.radius):
            offsets = {offset + delta for offset in offsets for delta in deltas}
        return sorted(offset for offset in offsets if offset >= 0)

    def cost(self, num_rows: int) -> float:
        """Estimate the cost per fingerprint in comparisons, assuming a uniform distribution."""
        collision_prob = (
            comb(2 * self.segment_bits, self.segment_bits) / 4**self.segment_bits
        )
        return len(self.steps()) * (
            _ROW_COST + num_rows * collision_prob ** len(self.shifts)
        )

    def _places(self) -> list[int]:
        return [(self.segment_bits + 1) ** axis for axis in range(len(self.shifts))]


def plan_subspaces(
    num_rows: int, max_distance: int, segment_bits: int
) -> list[Subspace]:
    """Choose the cheapest subspace plan with radii of at most two. All plans find the same pairs."""
    shifts = range(0, 64, segment_bits)
    plans = [
        [
            Subspace(
                shifts[index::num_subspaces],
                segment_bits,
                (max_distance - index) // num_subspaces,
            )
            for index in range(num_subspaces)
        ]
        for num_subspaces in {max_distance // 2 + 1, max_distance // 3 + 1}
    ]
    return min(
        plans, key=lambda plan: sum(subspace.cost(num_rows) for subspace in plan)
    )


def _cell_members(nodes: DataFrame, subspaces: list[Subspace]) -> DataFrame:
    """Assign each fingerprint to its own cells, and to nearby cells as a probe (``visitor``) row."""
    num_subspaces = len(subspaces)
    cells = [
        struct(
            (subspace.cell(col("node")) * num_subspaces + index).alias("home"),
            lit([offset * num_subspaces for offset in subspace.steps()])
            .cast("array<long>")
            .alias("steps"),
        )
        for index, subspace in enumerate(subspaces)
    ]
    return (
        nodes.select("node", inline(array(*cells)))
        .select("node", "home", explode("steps").alias("step"))
        .selectExpr("home + step AS bucket", "step > 0 AS visitor", "node")
    )


def unary_counts(fingerprints: np.ndarray, segment_bits: int) -> np.ndarray:
    """Encode segment bit counts in unary, reducing Manhattan distance to an XOR and a popcount."""
    one = np.uint64(1)
    mask = np.uint64((1 << segment_bits) - 1)
    unary = np.zeros_like(fingerprints)
    for shift in np.arange(0, 64, segment_bits, dtype=np.uint64):
        unary |= (
            (one << np.bitwise_count((fingerprints >> shift) & mask)) - one
        ) << shift
    return unary


def _find_close_pairs(
    batches: Iterator[pa.RecordBatch], max_distance: int, segment_bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield fingerprint pairs within ``max_distance`` of each other.

    Each row is paired with the preceding non-probe rows in its tile. Pairs are pruned by the
    Manhattan lower bound, then filtered by exact Hamming distance.
    """
    for table, bounds in rebatch_by_group(batches, "bucket", "tile"):
        nodes = table["node"].to_numpy()
        bits = nodes.view(np.uint64)
        counts = unary_counts(bits, segment_bits)
        tile_starts = np.repeat(bounds[:-1], np.diff(bounds))
        non_probe_cumsum = np.append(0, np.cumsum(~table["visitor"].to_numpy()))
        pair_counts = non_probe_cumsum[:-1] - non_probe_cumsum[tile_starts]
        for rows in bounded_slices(pair_counts, _PAIR_BATCH_SIZE):
            a = np.repeat(np.arange(rows.start, rows.stop), pair_counts[rows])
            b = concat_ranges(tile_starts[rows], pair_counts[rows])
            is_candidate = np.bitwise_count(counts[a] ^ counts[b]) <= max_distance
            a, b = a[is_candidate], b[is_candidate]
            is_match = np.bitwise_count(bits[a] ^ bits[b]) <= max_distance
            yield nodes[a[is_match]], nodes[b[is_match]]


def cluster_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = 4,
    segment_bits: int = 2,
    shard_rows: int = 1024,
) -> DataFrame:
    """Add ``component_id``, the smallest ``doc_id`` in each row's connected component.

    Takes ``(doc_id, fingerprint)`` rows and connects those within a Hamming distance of
    ``max_distance``. The search is exact: identical fingerprints are grouped first, and cells with
    more than ``shard_rows`` rows are split into tiles across tasks.
    ``fingerprints`` is scanned more than once, so it should be read directly from files.
    """
    if not 0 <= max_distance <= MAX_DISTANCE or segment_bits not in (2, 4, 8):
        raise ValueError(
            f"max_distance is 0 to {MAX_DISTANCE}, and segment_bits 2, 4 or 8"
        )
    by_fingerprint = fingerprints.groupBy(col("fingerprint").alias("node"))
    nodes = stage(by_fingerprint.agg(F.min("doc_id").alias("first_id")))
    members = _cell_members(
        nodes.frame, plan_subspaces(nodes.rows, max_distance, segment_bits)
    )
    find_pairs = partial(
        _find_close_pairs, max_distance=max_distance, segment_bits=segment_bits
    )
    edges = partition_into_tiles(members, shard_rows, "visitor").mapInArrow(
        lambda batches: spanning_edges(find_pairs(batches)), "a long, b long"
    )
    components = with_component_ids(nodes, stage(edges))
    component_lookup = stage(
        components.selectExpr("node AS fingerprint", "component_id")
    )
    return join_lookup(fingerprints, component_lookup, ["fingerprint"])


def _compute_components(
    docs: DataFrame,
    shingle_words: int,
    max_distance: int,
    originals: DataFrame | None = None,
) -> DataFrame:
    """Cluster documents, adding a row with ``own`` false for each differing original fingerprint."""
    simhash = make_text_udf(partial(fingerprint, shingle_words=shingle_words), "long")(
        "text"
    )
    current_df = stage(docs.select(document_key(), simhash.alias("fingerprint"))).frame
    fingerprints = current_df.withColumns(
        {"doc_id": col("key.doc_id"), "own": lit(True)}
    )
    if originals is not None:
        original_df = stage(
            originals.select("doc_id", simhash.alias("original"))
        ).frame.distinct()
        changed_df = (
            fingerprints.distinct()
            .join(original_df, "doc_id")
            .filter("original != fingerprint")
        )
        extra_df = changed_df.select("key", "original", "doc_id", lit(False))
        fingerprints = fingerprints.union(
            stage(extra_df.toDF(*fingerprints.columns)).frame
        )
    return cluster_fingerprints(fingerprints, max_distance)


def simhash_components(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (smallest connected ID).

    Text is split on ASCII whitespace, and only ASCII letters are lowercased. Text shorter than a
    shingle is treated as one shingle, and long text is never truncated. Null or blank text has
    fingerprint zero and is clustered normally. Bits with tied votes are zero. A null ID is never
    the component ID if the component has a non-null one. Duplicate rows are preserved, other
    columns are ignored, and empty input returns an empty DataFrame.
    """
    components = _compute_components(docs, shingle_words, max_distance)
    return components.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    originals: DataFrame | None = None,
) -> DataFrame:
    """Keep the document with the smallest ID in each SimHash component, with all its columns.

    Line-level deduplication reduces a near duplicate to just the lines that differ. Documents with
    an earlier version in ``originals`` are therefore compared on both current and original text.

    Text is handled as in ``simhash_components``, so null and blank texts form one group. Duplicate
    rows are collapsed to one, different texts that tie on the smallest ID are all kept, and empty
    input returns an empty DataFrame.
    """
    duplicate_flags = (
        _compute_components(docs, shingle_words, max_distance, originals)
        .groupBy("key")
        .agg(
            expr("bool_and(doc_id <=> component_id) AS first"),
            count_if("own").alias("count"),
        )
        .filter("NOT first OR count > 1")
    )
    staged_flags = stage(duplicate_flags.drop("count"), repeated=count_if("first"))
    flagged_df = join_findings(docs, staged_flags)
    deduplicated_df = flagged_df.filter(col("first").isNull())
    if staged_flags.metrics["repeated"]:
        deduplicated_df = deduplicated_df.unionByName(
            flagged_df.filter("first").dropDuplicates(["key"])
        )
    return unpack_documents(deduplicated_df)
