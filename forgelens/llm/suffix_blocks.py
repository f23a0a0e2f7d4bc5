"""Per-task corpus blocks and selection of the candidate suffixes to sort.

Each minimum-length window has an anchor (minimizer): its short substring with the lowest hash.
Adjacent windows with the same anchor form a segment. Identical windows have identical anchors, so
a segment with a unique anchor contains no duplicates. For identical segments, the suffix at the
segment start represents all of its windows. Individual windows are only checked when different
segments share an anchor, and then only in each segment's first document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from forgelens.llm.suffix_runs import MAX_SUFFIX_BYTES
from forgelens.llm.tasks import group_starts, argsort_by_high_bits, iter_utf8_values

_SCAN_BITS = 16
_SCAN_BYTES = 1 << 15
_RUN_SUFFIXES = 1 << 18
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_HALF_WORD_BITS = np.uint64(32)


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = values * _HASH_MULTIPLIER
    values ^= values >> _HALF_WORD_BITS
    values *= _HASH_MULTIPLIER
    values ^= values >> _HALF_WORD_BITS
    return values


@dataclass(frozen=True)
class Segments:
    """The start offset, window count, anchor hash and content hash of each segment."""

    starts: np.ndarray
    windows: np.ndarray
    anchors: np.ndarray
    contents: np.ndarray


@dataclass(frozen=True)
class Run:
    """A batch of a block's suffixes, along with their distinct values in sorted order."""

    starts: np.ndarray
    lengths: np.ndarray
    ranks: np.ndarray
    documents: np.ndarray
    # One row per distinct suffix: its zero-padded bytes followed by its length.
    rows: np.ndarray
    first_documents: np.ndarray


class Block:
    """Documents concatenated into one byte buffer, sorted to be independent of input order."""

    def __init__(self, table: pa.Table, min_bytes: int) -> None:
        table = table.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.doc_ids = table["doc_id"].combine_chunks()
        texts = list(iter_utf8_values(table["text"].combine_chunks()))
        self.bounds = np.cumsum([0, *map(len, texts)])
        self.bytes = np.frombuffer(
            b"".join([*texts, bytes(2 * MAX_SUFFIX_BYTES)]), np.uint8
        )
        self.min_bytes = min_bytes
        self.anchor_bytes = max(min_bytes // 16 * 8, min(min_bytes, 8))
        self.max_bytes = 2 * min_bytes - self.anchor_bytes
        # Rows with a null ID sort last and are excluded from deduplication.
        self.ids = self.doc_ids.drop_null().to_numpy()

    def segments(self) -> Segments:
        """Group the windows of all documents into segments."""
        chunks = [[np.zeros(0, t) for t in ("i8", "u1", "u8", "u4")]]
        start = 0
        num_docs = len(self.ids)
        while start < self.bounds[num_docs]:
            chunk, start = self._scan(
                start, min(start + _SCAN_BYTES, self.bounds[num_docs])
            )
            chunks.append(chunk)
        return Segments(*map(np.concatenate, zip(*chunks)))

    def _scan(self, start: int, stop: int) -> tuple[list[np.ndarray], int]:
        """Return the complete segments between ``start`` and ``stop``, and the offset to resume at."""
        hashes = self._anchor_hashes(start, stop + self.max_bytes)
        minimizers = hashes >> np.uint64(_SCAN_BITS) << np.uint64(_SCAN_BITS)
        minimizers |= np.arange(len(hashes), dtype=np.uint64)
        num_candidates = self.min_bytes - self.anchor_bytes + 1
        covered = 1
        while covered < num_candidates:
            step = min(covered, num_candidates - covered)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            covered = covered + step
        anchor_offsets = minimizers[: stop - start].astype(np.uint16).astype(np.int32)
        doc_ends = self.bounds[
            slice(*self.bounds.searchsorted([start + 1, stop + self.min_bytes]))
        ]
        cross_boundary = (
            doc_ends[:, None] - start - np.arange(1, self.min_bytes)
        ).ravel()
        anchor_offsets[
            cross_boundary[
                (cross_boundary >= 0) & (cross_boundary < len(anchor_offsets))
            ]
        ] = -1
        segment_bounds = np.append(group_starts(anchor_offsets), len(anchor_offsets))
        if stop - start == _SCAN_BYTES and anchor_offsets[-1] >= 0:
            segment_bounds = segment_bounds[:-1]
        is_valid = anchor_offsets[segment_bounds[:-1]] >= 0
        segment_starts = segment_bounds[:-1][is_valid]
        window_counts = np.diff(segment_bounds)[is_valid]
        content_hashes = window_counts.astype(np.uint64)
        last_offsets = (
            segment_starts + window_counts - 1 + self.min_bytes - self.anchor_bytes
        )
        for offset in range(0, self.max_bytes, self.anchor_bytes):
            content_hashes = _mix_bits(
                content_hashes
                + hashes[np.minimum(segment_starts + offset, last_offsets)]
            )
        anchors = _mix_bits(hashes[anchor_offsets[segment_starts]])
        fields = [
            segment_starts + start,
            window_counts.astype(np.uint8),
            anchors,
            content_hashes.astype(np.uint32),
        ]
        return fields, start + int(segment_bounds[-1])

    def _anchor_hashes(self, start: int, stop: int) -> np.ndarray:
        """Hash the ``anchor_bytes`` bytes at each offset in ``[start, stop)``."""
        count = stop - start + self.anchor_bytes
        words = np.ndarray(count, "<u8", self.bytes, start, (1,))
        words = _mix_bits(words << np.uint64(8 * max(8 - self.anchor_bytes, 0)))
        hashes = words[: stop - start].copy()
        for offset in range(8, self.anchor_bytes, 8):
            hashes *= _HASH_MULTIPLIER
            hashes += words[offset : offset + len(hashes)]
        return hashes

    def window_hashes(self, starts: np.ndarray) -> np.ndarray:
        """Hash the ``min_bytes`` bytes at each offset in ``starts``."""
        words = np.ndarray(len(self.bytes) - 7, "<u8", self.bytes, 0, (1,))
        hashes = np.zeros(len(starts), np.uint64)
        for batch_start in range(0, len(starts), _SCAN_BYTES):
            batch = slice(batch_start, batch_start + _SCAN_BYTES)
            for offset in range(0, self.min_bytes, 8):
                unused_bits = np.uint64(8 * max(offset + 8 - self.min_bytes, 0))
                hashes[batch] = _mix_bits(
                    hashes[batch] + (words[starts[batch] + offset] << unused_bits)
                )
        return hashes

    def documents_at(self, starts: np.ndarray) -> np.ndarray:
        """Return the ID of the document containing each offset."""
        return self.ids[self.bounds.searchsorted(starts, "right") - 1]

    def runs(self, starts: np.ndarray, lengths: np.ndarray) -> Iterator[Run]:
        """Yield size-bounded sorted runs of the suffixes at ``starts``, truncated to ``lengths``."""
        order = np.argsort(starts, kind="stable")
        for batch_start in range(0, len(order), _RUN_SUFFIXES):
            batch = order[batch_start : batch_start + _RUN_SUFFIXES]
            yield self._sorted(starts[batch], lengths[batch])

    def _sorted(self, starts: np.ndarray, lengths: np.ndarray) -> Run:
        width = self.max_bytes + 1
        rows = sliding_window_view(self.bytes, width)[starts]
        rows *= np.arange(width, dtype=np.uint8) < lengths[:, None]
        rows[:, -1] = lengths
        prefixes = np.ndarray(len(self.bytes) - 7, ">u8", self.bytes, 0, (1,))[starts]
        order = argsort_by_high_bits(prefixes.astype(np.uint64))
        suffixes = rows.view(f"S{width}").ravel()
        order = order[np.argsort(suffixes[order], kind="stable")]
        group_offsets = group_starts(suffixes[order])
        first_indices = np.minimum.reduceat(order, group_offsets)
        ranks = np.empty_like(order)
        ranks[order] = np.repeat(
            np.arange(len(group_offsets)), np.diff(group_offsets, append=len(order))
        )
        doc_ids = self.documents_at(starts)
        return Run(
            starts, lengths, ranks, doc_ids, rows[first_indices], doc_ids[first_indices]
        )

    def without(self, starts: np.ndarray, lengths: np.ndarray) -> pa.Table:
        """Remove the given byte ranges, returning each document's remaining bytes and merged spans."""
        order = np.argsort(starts)
        starts, max_ends = starts[order], np.maximum.accumulate(
            (starts + lengths)[order]
        )
        doc_indices = self.bounds.searchsorted(starts, "right") - 1
        is_new_span = np.ones(len(starts), bool)
        is_new_span[1:] = (starts[1:] > max_ends[:-1]) | (
            doc_indices[1:] != doc_indices[:-1]
        )
        starts = starts[is_new_span]
        ends = max_ends[np.roll(is_new_span, -1)]
        doc_indices = doc_indices[is_new_span]
        chunk_sizes = np.diff(
            np.column_stack([starts, ends]).ravel(), prepend=0, append=self.bounds[-1]
        )
        retained_bytes = self.bytes[: self.bounds[-1]][
            np.repeat(np.arange(len(chunk_sizes)) % 2 == 0, chunk_sizes)
        ]
        span_offsets = doc_indices.searchsorted(np.arange(len(self.bounds)))
        retained_offsets = (
            self.bounds - np.append(0, np.cumsum(ends - starts))[span_offsets]
        )
        buffers = [
            None,
            pa.py_buffer(retained_offsets.astype(np.int32)),
            pa.py_buffer(retained_bytes),
        ]
        spans = pa.StructArray.from_arrays(
            [starts - self.bounds[doc_indices], ends - self.bounds[doc_indices]],
            ["start", "end"],
        )
        return pa.table(
            {
                "doc_id": self.doc_ids,
                "n_bytes": np.diff(self.bounds),
                "spans": pa.ListArray.from_arrays(span_offsets.astype(np.int32), spans),
                "kept": pa.Array.from_buffers(pa.binary(), len(self.doc_ids), buffers),
            }
        )
