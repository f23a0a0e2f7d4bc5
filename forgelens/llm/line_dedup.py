"""Line deduplication by pairwise alignment of documents that share lines or runs of lines.

Only hashes and lengths are shuffled, and alignment needs only the positions of the shared lines in
the earlier document. Text is read twice: once to hash it and once to remove the aligned lines.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_sort,
    arrow_udf,
    btrim,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    inline,
    lit,
    min_by,
    sequence,
    shiftleft,
    shiftright,
    size,
    split,
    struct,
    transform,
    when,
)

from forgelens.llm.documents import document_key, join_findings, unpack_documents
from forgelens.llm.line_runs import distinct_runs, minimal_runs
from forgelens.llm.patience import align_with_moves, common_blocks
from forgelens.operators.joins import join_lookup
from forgelens.sources.scratch import stage

_WHITE_SPACE = " \t\r\x0b\x0c"


class AlignmentTarget:
    """A document being aligned with earlier ones; ``removed`` tracks its duplicate line numbers."""

    def __init__(
        self, hashes: Sequence[int], lengths: Sequence[int], min_block_chars: int
    ) -> None:
        self.hashes = hashes
        self.lengths = lengths
        self.min_block_chars = min_block_chars
        self.removed: set[int] = set()
        self._spans = defaultdict(list)
        self._settled: set[int] = set()
        runs = minimal_runs(hashes, lengths, min_block_chars)
        for start, stop, run_hash in zip(*[column.tolist() for column in runs]):
            self._spans[run_hash].append((start, stop))

    def align_with(self, shared_runs: Iterable[tuple[int, int]]) -> None:
        """Mark blocks of at least ``min_block_chars`` shared with an earlier document as removed.

        ``shared_runs`` holds each shared run's position in the earlier document and its hash. An
        alignment matches each line at most once, so a block is realigned separately if it repeats
        in this document or was split up by its lines matching other occurrences.
        """
        source_hashes: dict[int, int] = {}
        first_spans = []
        spans_by_shift = defaultdict(list)
        end = None
        for pos, run_hash in sorted(shared_runs):
            start, stop = self._spans[run_hash][0]
            overlap = 0 if end is None else max(end - pos, 0)
            source_hashes.update(
                enumerate(self.hashes[start + overlap : stop], pos + overlap)
            )
            first_spans.append((start, stop))
            end = pos + max(overlap, stop - start)
            for span in self._spans[run_hash] if run_hash not in self._settled else ():
                spans_by_shift[pos - span[0]].append(span)
            self._settled.add(run_hash)
        self._remove_blocks(
            _covered_positions(first_spans), list(source_hashes), source_hashes
        )
        for shift, spans in spans_by_shift.items():
            if not self.removed.issuperset(positions := _covered_positions(spans)):
                self._remove_blocks(
                    positions, [pos + shift for pos in positions], source_hashes
                )

    def _remove_blocks(
        self,
        positions: list[int],
        source_positions: list[int],
        source_hashes: dict[int, int],
    ) -> None:
        aligned = align_with_moves(
            [self.hashes[n] for n in positions],
            [source_hashes[n] for n in source_positions],
        )
        for block in common_blocks(
            [(positions[i], source_positions[j]) for i, j in aligned]
        ):
            if sum(self.lengths[block.start : block.stop]) >= self.min_block_chars:
                self.removed.update(block)


def _covered_positions(spans: Iterable[tuple[int, int]]) -> list[int]:
    """Return the sorted, distinct positions covered by possibly overlapping spans."""
    positions: list[int] = []
    for start, stop in sorted(spans):
        positions += range(max(start, positions[-1] + 1) if positions else start, stop)
    return positions


def _find_shared_lines(
    batches: Iterator[pa.RecordBatch], min_block_chars: int
) -> Iterator[pa.RecordBatch]:
    """Yield the line numbers to remove from each document.

    Each document's row must come before its candidate pair rows, which have null ``lengths``.
    """
    key, document = None, None
    for batch in batches:
        keys, removed = [], []
        for row in batch.to_struct_array():
            if row["lengths"].is_valid:
                key = row["key"].as_py()
                document = AlignmentTarget(
                    row["hashes"].as_py(), row["lengths"].as_py(), min_block_chars
                )
                continue
            document.align_with(zip(row["places"].as_py(), row["hashes"].as_py()))
            if document.removed:
                keys.append(key)
                removed.append(list(document.removed))
                document.removed.clear()
        key_type = batch.schema.field("key").type
        lines_type = pa.list_(pa.int32())
        yield pa.record_batch(
            {"key": pa.array(keys, key_type), "removed": pa.array(removed, lines_type)}
        )


def _split_lines(text: str) -> Column:
    return split(text, "\n")


def hash_lines(docs: DataFrame, min_block_chars: int) -> DataFrame:
    """Compute trimmed-line ``hashes``, ``lengths`` and hashed ``runs`` per distinct document."""

    def compute_runs(hashes: pa.Array, lengths: pa.Array) -> pa.Array:
        return distinct_runs(hashes, lengths, min_block_chars)

    trimmed = transform(
        _split_lines("text"), lambda line: btrim(line, lit(_WHITE_SPACE))
    )
    lines = docs.dropna(subset=["doc_id", "text"]).select(
        document_key(), trimmed.alias("lines")
    )
    hashed = lines.selectExpr(
        "key",
        "transform(lines, line -> xxhash64(line)) AS hashes",
        "transform(lines, line -> length(line)) AS lengths",
    )
    deduplicated = hashed.dropDuplicates(["key"])
    runs = arrow_udf(compute_runs, "array<struct<run long, start long>>")(
        "hashes", "lengths"
    )
    return deduplicated.withColumn("runs", runs)


def find_overlapping_pairs(lines: DataFrame, rare_documents: int) -> DataFrame:
    """Pair each ``key`` with the ``hashes`` and ``places`` of its runs in an earlier document."""
    # Offset positions by digest so lines of different texts with the same ID never look adjacent.
    position = shiftleft(shiftright("key.digest", 33), 32) + col("start")
    occurrences = lines.select("key", inline("runs")).select(
        "key", "run", position.alias("place")
    )
    run_stats = occurrences.groupBy("run").agg(
        count(lit(1)).alias("documents"),
        F.min("key.doc_id").alias("earlier"),
        min_by("place", "key.doc_id").alias("there"),
    )
    shared_runs = stage(
        join_lookup(occurrences, stage(run_stats.filter("documents > 1")), ["run"])
    ).frame
    is_rare = col("documents") <= rare_documents
    rare_run_pairs = (
        shared_runs.filter(is_rare)
        .groupBy("run")
        .agg(collect_list(struct("key", "place")).alias("holders"))
        .select("run", "holders", explode("holders.key").alias("key"))
        .select("run", "key", explode("holders").alias("other"))
        .select("key", "run", "other.key.doc_id", "other.place")
    )
    common_run_pairs = shared_runs.filter(~is_rare).select(
        "key", "run", "earlier", "there"
    )
    pairs = (
        common_run_pairs.union(rare_run_pairs)
        .filter("earlier < key.doc_id")
        .groupBy("key", "earlier")
    )
    runs_by_pair = pairs.agg(collect_list(struct("run", "there")).alias("shared"))
    return runs_by_pair.selectExpr(
        "key", "shared.run AS hashes", "shared.there AS places"
    )


def remove_shared_lines(
    docs: DataFrame, min_block_chars: int = 50, rare_documents: int = 8
) -> DataFrame:
    """Remove blocks of lines from ``text`` that align with a document with a lower ``doc_id``.

    Candidate pairs share a line, or a minimal run of lines, of at least ``min_block_chars``
    characters. A run found in at most ``rare_documents`` documents pairs each of them with all
    earlier ones. A more frequent run is not dropped: it pairs each document with only the first,
    so a group of any size costs one alignment per member. A block of that length is therefore
    removed whenever an earlier document contains it, while short or blank lines are removed only
    as part of such a block. Matching uses the original input. Lines and runs are compared by
    64-bit hash, ignoring each line's leading and trailing whitespace.

    Adds or replaces ``removed_lines`` (zero-based). Null text stays null, and text with every line
    removed becomes empty. Long texts are aligned in full, regardless of line order. Rows with the
    same ID are not compared with each other, so duplicate rows get the same result. Rows with a
    null ID are left unchanged, and empty input produces empty output.
    """
    if min_block_chars < 1:
        raise ValueError("min_block_chars must be positive")
    lines = stage(hash_lines(docs, min_block_chars))
    pairs = stage(find_overlapping_pairs(lines.frame, rare_documents)).frame
    targets = lines.frame.drop("runs").join(pairs.select("key"), "key", "left_semi")
    duplicate_lines = (
        targets.unionByName(pairs, allowMissingColumns=True)
        .repartition("key")
        .sortWithinPartitions("key", col("lengths").isNull())
        .mapInArrow(
            partial(_find_shared_lines, min_block_chars=min_block_chars),
            f"key {lines.schema['key'].dataType.simpleString()}, removed array<int>",
        )
        .select("key", explode("removed").alias("line"))
        .groupBy("key")
        .agg(array_sort(collect_set("line")).alias("removed"))
    )
    parts, removed = col("parts"), col("removed")
    retained_indices = array_except(sequence(lit(0), size(parts) - 1), removed)
    deduped_text = array_join(transform(retained_indices, lambda idx: parts[idx]), "\n")
    joined = join_findings(docs, stage(duplicate_lines)).withColumn(
        "parts", when(removed.isNotNull(), _split_lines("document.text"))
    )
    return unpack_documents(
        joined,
        text=when(removed.isNull(), col("document.text")).otherwise(deduped_text),
        removed_lines=coalesce(removed, array().cast("array<int>")),
    )
