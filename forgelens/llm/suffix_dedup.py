"""Passage deduplication using a distributed, LCP-aware (longest common prefix) suffix merge sort.

1. Documents are range-partitioned into blocks by ID. Blocks exchange segment hashes, then window
   hashes, to find candidate duplicate suffixes; see ``suffix_blocks``.
2. Each block sorts its candidates, partitions the runs at sampled splitters and front-codes them
   for the shuffle.
3. Each range merges its runs with a loser tree. Identical suffixes end up adjacent, and occurrences
   outside the first document are reported back as duplicates.
4. Each block removes the reported duplicates.

Suffixes are deduplicated within each run first, so even a passage shared by a third of all
documents is sent only once per run. The text is compressed and shuffled once. Every step reuses
that shuffle and recomputes the block's earlier steps, which is cheaper than persisting their results.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import count, repeat
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    length,
    lit,
    pmod,
    substring,
    xxhash64,
)

from forgelens.llm.suffix_blocks import Block, Run, Segments
from forgelens.llm.suffix_filter import (
    RESPONSES_SCHEMA,
    REQUESTS_SCHEMA,
    StringHashIndex,
    answer,
)
from forgelens.llm.suffix_runs import iter_entries, front_code, merge_runs
from forgelens.llm.tasks import concat_ranges, group_slices, group_starts
from forgelens.operators.ranking import rank_all

MAX_MIN_BYTES = 128

_MAX_SPLITTERS = 4096
_SAMPLES_PER_SPLITTER = 32
_BLOCKS_PER_BUCKET = 4
# Per-row overhead added to the text length when sizing blocks.
_ROW_BYTES = 32

_PACKED_DOCS_SCHEMA = "block long, docs binary"
_RUNS_SCHEMA = (
    "range long, block long, run long, first_rank long, size long, coded binary"
)
_REPEATS_SCHEMA = "block long, run long, ranks binary"
_RESULT_SCHEMA = (
    "doc_id long, n_bytes long, spans array<struct<start long, end long>>, kept binary"
)


def _to_arrow_table(rows: Iterable[dict], columns: str) -> pa.Table:
    types = {"long": pa.int64(), "binary": pa.binary()}
    fields = [
        (name, types[type_name])
        for name, type_name in map(str.split, columns.split(","))
    ]
    return pa.Table.from_pylist(list(rows), pa.schema(fields))


def _filter_by_step(responses: pa.Table, step: str) -> pa.Table:
    return responses.filter(pc.equal(responses["step"], step))


def _pack_documents(
    batches: Iterator[pa.RecordBatch], first_ids: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Serialize and compress each batch's documents by block. Null IDs are assigned round-robin."""
    for batch in batches:
        block_ids = first_ids.searchsorted(
            batch["doc_id"].fill_null(0).to_numpy(), "right"
        )
        is_null_id = batch["doc_id"].is_null().to_numpy(zero_copy_only=False)
        block_ids[is_null_id] = np.arange(is_null_id.sum()) % (len(first_ids) + 1)
        order = np.argsort(block_ids, kind="stable")
        for block_id, group in group_slices(block_ids[order]):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema) as writer:
                writer.write_batch(batch.take(order[group]))
            packed_row = {
                "block": block_id,
                "docs": zstandard.compress(sink.getvalue(), 1),
            }
            yield from _to_arrow_table([packed_row], _PACKED_DOCS_SCHEMA).to_batches()


@dataclass(frozen=True)
class _Job:
    """Executor-side steps and their shared partitioning configuration."""

    min_bytes: int
    buckets: int
    splitters: np.ndarray
    # The number of splitters sent to tasks is capped. Above the cap, ranges are subpartitioned by hash.
    parts_per_range: int

    def _block(self, packed_docs: pa.Table) -> Block:
        streams = map(zstandard.decompress, packed_docs["docs"].to_pylist())
        docs = pa.concat_tables(
            pa.ipc.open_stream(stream).read_all() for stream in streams
        )
        return Block(docs, self.min_bytes)

    def _segment_census(self, block: Block) -> tuple[Segments, StringHashIndex]:
        segments = block.segments()
        doc_ids = block.documents_at(segments.starts)
        return segments, StringHashIndex(
            segments.anchors, segments.contents, doc_ids, self.buckets
        )

    def _window_census(
        self, block: Block, responses: pa.Table
    ) -> tuple[tuple, np.ndarray, StringHashIndex]:
        """Return whole-segment ``(starts, lengths)``, unresolved window starts and their hash index."""
        segments, hash_index = self._segment_census(block)
        whole, unresolved = hash_index.verdicts(_filter_by_step(responses, "segments"))
        starts = concat_ranges(
            segments.starts[unresolved], segments.windows[unresolved].astype(np.int64)
        )
        hashes = block.window_hashes(starts)
        doc_ids = block.documents_at(starts)
        segment_spans = segments.starts[whole], segments.windows[whole] + np.uint8(
            self.min_bytes - 1
        )
        return (
            segment_spans,
            starts,
            StringHashIndex(hashes, np.uint64(0), doc_ids, self.buckets),
        )

    def _runs(self, block: Block, responses: pa.Table) -> Iterator[Run]:
        (starts, lengths), window_starts, hash_index = self._window_census(
            block, responses
        )
        window_starts = window_starts[
            hash_index.verdicts(_filter_by_step(responses, "windows"))[0]
        ]
        lengths = np.append(
            lengths, np.full(len(window_starts), self.min_bytes, np.uint8)
        )
        return block.runs(np.append(starts, window_starts), lengths)

    def ask_about_segments(self, packed_docs: pa.Table) -> pa.Table:
        _, hash_index = self._segment_census(self._block(packed_docs))
        return _to_arrow_table(
            hash_index.questions(packed_docs["block"][0].as_py()), REQUESTS_SCHEMA
        )

    def ask_about_windows(self, packed_docs: pa.Table, responses: pa.Table) -> pa.Table:
        *_, hash_index = self._window_census(self._block(packed_docs), responses)
        return _to_arrow_table(
            hash_index.questions(packed_docs["block"][0].as_py()), REQUESTS_SCHEMA
        )

    def send_runs(self, packed_docs: pa.Table, responses: pa.Table) -> pa.Table:
        """Partition each sorted run at the splitters and front-code each partition."""
        rows = []
        block_id = packed_docs["block"][0].as_py()
        for run_index, run in enumerate(
            self._runs(self._block(packed_docs), responses)
        ):
            range_ids, order = self._routes(run)
            lcps, lengths, tails = front_code(run.rows[order], group_starts(range_ids))
            tail_offsets = np.append(0, np.cumsum(lengths, dtype=np.int64))
            doc_ids = run.first_documents[order]
            for range_id, group in group_slices(range_ids):
                buffers = doc_ids[group], lcps[group], lengths[group]
                encoded = b"".join(
                    [
                        *buffers,
                        tails[tail_offsets[group.start] : tail_offsets[group.stop]],
                    ]
                )
                rows.append(
                    {
                        "range": range_id,
                        "block": block_id,
                        "run": run_index,
                        "first_rank": group.start,
                        "size": group.stop - group.start,
                        "coded": zstandard.compress(encoded, 1),
                    }
                )
        return _to_arrow_table(rows, _RUNS_SCHEMA)

    def _routes(self, run: Run) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted range IDs of a run's distinct suffixes, and the indices that sort them."""
        suffixes = run.rows.view(f"S{run.rows.shape[1]}").ravel()
        range_ids = self.splitters.searchsorted(suffixes) * self.parts_per_range
        if self.parts_per_range > 1:
            weights = np.random.RandomState(0).randint(1 << 30, size=run.rows.shape[1])
            range_ids += np.einsum("ij,j", run.rows, weights) % self.parts_per_range
        order = np.argsort(range_ids, kind="stable")
        return range_ids[order], order

    def cut(self, packed_docs: pa.Table, responses: pa.Table) -> pa.Table:
        """Remove suffixes that also occur in a document with a smaller ID, in any block."""
        block = self._block(packed_docs)
        duplicates = _filter_by_step(responses, "merge")
        starts = [np.zeros(0, np.int64)]
        lengths = [np.zeros(0, np.uint8)]
        for run_index, run in enumerate(self._runs(block, responses)):
            ranks = b"".join(
                duplicates["ranks"]
                .filter(pc.equal(duplicates["run"], run_index))
                .to_pylist()
            )
            seen_earlier = np.zeros(len(run.rows), bool)
            seen_earlier[self._routes(run)[1][np.frombuffer(ranks, np.int32)]] = True
            is_duplicate = seen_earlier[run.ranks] | (
                run.documents > run.first_documents[run.ranks]
            )
            starts.append(run.starts[is_duplicate])
            lengths.append(run.lengths[is_duplicate])
        return block.without(np.concatenate(starts), np.concatenate(lengths))


def _merge_range(pieces: pa.Table) -> pa.Table:
    """Merge a range's runs and report suffixes that also occur in a document with a smaller ID."""
    rows, runs = pieces.to_pylist(), []
    for row_index, row in enumerate(rows):
        encoded = zstandard.decompress(row.pop("coded"))
        size = row["size"]
        doc_ids = memoryview(encoded)[: 8 * size].cast("q")
        origins = zip(doc_ids, repeat(row_index), count(row["first_rank"]))
        lcp = encoded[8 * size : 9 * size]
        lengths = encoded[9 * size : 10 * size]
        runs.append(iter_entries(lcp, lengths, encoded[10 * size :], origins))
    duplicate_ranks = defaultdict(list)
    earliest: list[tuple[int, int, int]] = []
    for lcp, suffix, origin in merge_runs(runs):
        if lcp < len(suffix):
            earliest = [origin]
        elif origin[0] == earliest[0][0]:
            earliest.append(origin)
        else:
            duplicates, earliest = (
                ([origin], earliest) if origin > earliest[0] else (earliest, [origin])
            )
            for _, row_index, rank in duplicates:
                duplicate_ranks[row_index].append(rank)
    results = [
        {**rows[i], "ranks": np.array(ranks, np.int32).tobytes()}
        for i, ranks in duplicate_ranks.items()
    ]
    return _to_arrow_table(results, _REPEATS_SCHEMA)


def _plan_blocks(texts: DataFrame, block_bytes: int) -> tuple[np.ndarray, int]:
    """Return the starting ID of every block except the first, and the total row count."""
    row_size = (coalesce(length("text"), lit(0)) + _ROW_BYTES).alias("bytes")
    ranked = rank_all(texts.select("doc_id", row_size), [col("doc_id")], "bytes")
    by_block = ranked.groupBy(expr(f"(running_count - bytes) div {block_bytes}"))
    block_stats = by_block.agg(
        F.min("doc_id").alias("first"), F.count(lit(1)).alias("rows")
    ).collect()
    first_ids = np.array(sorted(row.first or 0 for row in block_stats)[1:], np.int64)
    return first_ids, sum(row.rows for row in block_stats)


def _sample_splitters(
    texts: DataFrame, rows: int, ranges: int, min_bytes: int
) -> np.ndarray:
    """Pick evenly spaced splitters from a bounded sample. They affect partitioning, not results."""
    sample_size = ranges * _SAMPLES_PER_SPLITTER
    start = pmod(xxhash64("doc_id", lit(1)), length("text") - min_bytes + 1) + 1
    sample = (
        texts.sample(min(1.0, sample_size / max(rows, 1)), seed=0)
        .filter(length("text") >= min_bytes)
        .select(substring("text", start.cast("int"), min_bytes).alias("suffix"))
        .distinct()
    )
    suffixes = np.sort(
        np.array([bytes(row.suffix) for row in sample.collect()], f"S{min_bytes}")
    )
    return suffixes[:: max(1, len(suffixes) // ranges)][1:]


def remove_repeated_passages(
    docs: DataFrame, min_bytes: int = 50, block_bytes: int = 4 << 20
) -> DataFrame:
    """Remove every substring of ``min_bytes`` bytes that also occurs under a smaller ``doc_id``.

    Matching uses the UTF-8 bytes of the original input and never crosses document boundaries.
    Returns each row's ``doc_id``, its ``n_bytes``, the merged removed ``spans`` with exclusive ends,
    and the ``kept`` bytes, which may start or end mid-character. Each task holds about
    ``block_bytes`` of text at a time, but longer documents are never split. The driver holds one
    ID per block.

    Bytes are only removed after an exact comparison. Hashes just select candidates, so a duplicate
    can be missed only if two different segments with the same anchor have a 32-bit hash collision.

    Null text is treated as empty. Duplicates within a document or among rows with the same ID are
    kept. Rows with a null ID are left unchanged, other columns are ignored, and empty input returns
    an empty DataFrame.
    """
    if not 1 <= min_bytes <= MAX_MIN_BYTES:
        raise ValueError(f"min_bytes must be between 1 and {MAX_MIN_BYTES}")
    texts = docs.select(col("doc_id").cast("long"), col("text").cast("binary"))
    first_ids, num_rows = _plan_blocks(texts, block_bytes)
    num_blocks = len(first_ids) + 1
    num_ranges = min(num_blocks, _MAX_SPLITTERS)
    job = _Job(
        min_bytes,
        buckets=ceil(num_blocks / _BLOCKS_PER_BUCKET),
        splitters=_sample_splitters(texts, num_rows, num_ranges, min_bytes),
        parts_per_range=ceil(num_blocks / num_ranges),
    )
    packed_docs = texts.mapInArrow(
        lambda batches: _pack_documents(batches, first_ids), _PACKED_DOCS_SCHEMA
    )
    by_block = packed_docs.repartition("block").groupBy("block")

    def resolve_requests(requests: DataFrame, step: str) -> DataFrame:
        step_responses = requests.groupBy("bucket").applyInArrow(
            answer, RESPONSES_SCHEMA
        )
        return step_responses.withColumn("step", lit(step))

    def map_blocks(step_fn, responses: DataFrame, columns: str) -> DataFrame:
        cogrouped = by_block.cogroup(responses.groupBy("block"))
        return cogrouped.applyInArrow(lambda left, right: step_fn(left, right), columns)

    segment_requests = by_block.applyInArrow(
        lambda table: job.ask_about_segments(table), REQUESTS_SCHEMA
    )
    responses = resolve_requests(segment_requests, "segments")
    responses = responses.union(
        resolve_requests(
            map_blocks(job.ask_about_windows, responses, REQUESTS_SCHEMA), "windows"
        )
    )
    runs = map_blocks(job.send_runs, responses, _RUNS_SCHEMA).withColumn(
        "range", col("range").cast("int")
    )
    # Assign ranges round-robin to avoid skew: hashing would give some tasks several and others none.
    num_partitions = min(
        num_blocks, 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    by_range = runs.repartitionById(num_partitions, "range").groupBy("range")
    duplicates = by_range.applyInArrow(_merge_range, _REPEATS_SCHEMA)
    responses = responses.unionByName(duplicates.withColumn("step", lit("merge")), True)
    return map_blocks(job.cut, responses, _RESULT_SCHEMA)
