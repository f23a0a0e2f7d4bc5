"""Detect candidate duplicate strings by shuffling their hashes instead of the strings.

Each block sends its distinct hashes to their buckets and receives two flag bits per record.
Blocks are numbered in document id order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard

from forgelens.llm.tasks import group_slices, group_starts, argsort_by_high_bits

REQUESTS_SCHEMA = "bucket long, block long, records binary"
RESPONSES_SCHEMA = "block long, bucket long, answers binary"

# Maximum variants a block sends per hash; the rest are conservatively treated as first occurrences.
# This limits bucket skew from a phrase that, say, a third of all documents use in varying contexts.
_MAX_VARIANTS = 4
_HALF_WORD_BITS = np.uint64(32)


def _compress_records(records: np.ndarray) -> bytes:
    """Compress sorted uint64 records, grouping bytes of equal significance first."""
    return zstandard.compress(records.view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def _decompress_records(compressed: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(compressed), np.uint8).reshape(
        8, -1
    )
    return byte_planes.T.copy().view(np.uint64).ravel()


class StringHashIndex:
    """Index of strings from one block, keyed by a hash and a 32-bit ``variant`` of that hash."""

    def __init__(
        self,
        hashes: np.ndarray,
        variants: np.ndarray,
        documents: np.ndarray,
        buckets: int,
    ) -> None:
        records = hashes << _HALF_WORD_BITS | variants
        bucket_ids = ((hashes >> _HALF_WORD_BITS) % np.uint64(buckets)).astype(
            np.min_scalar_type(buckets)
        )
        coarse_order = argsort_by_high_bits(records)
        records = records[coarse_order]
        bucket_ids = bucket_ids[coarse_order]
        exact_order = np.argsort(records, kind="stable")
        exact_order = exact_order[np.argsort(bucket_ids[exact_order], kind="stable")]
        self._order = coarse_order[exact_order]
        records = records[exact_order]
        bucket_ids = bucket_ids[exact_order]
        self._starts = starts = group_starts(bucket_ids, records)
        self._records = records[starts]
        self._owners = bucket_ids[starts]
        self._documents = documents
        hash_starts = group_starts(self._owners, self._records >> _HALF_WORD_BITS)
        offsets = np.repeat(hash_starts, np.diff(hash_starts, append=len(starts)))
        self._asked = np.arange(len(starts)) - offsets < _MAX_VARIANTS

    def questions(self, block: int) -> Iterator[dict]:
        """Yield one request row per bucket that this block's hashes map to."""
        records = self._records[self._asked]
        for bucket, bucket_slice in group_slices(self._owners[self._asked]):
            yield {
                "bucket": bucket,
                "block": block,
                "records": _compress_records(records[bucket_slice]),
            }

    def verdicts(self, responses: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return masks of candidate cross-document duplicates and of variants' first occurrences.

        The second mask is set only for hashes with multiple variants, and covers every occurrence
        in the variant's first document.
        """
        compressed = responses.sort_by("bucket")["answers"].to_pylist()
        flags = np.frombuffer(b"".join(map(zstandard.decompress, compressed)), np.uint8)
        is_duplicate = np.zeros_like(self._asked)
        is_first = np.ones_like(self._asked)
        is_duplicate[self._asked], is_first[self._asked] = flags & 1, flags & 2
        group_sizes = np.diff(self._starts, append=len(self._order))
        documents = self._documents[self._order]
        group_ids = np.repeat(np.arange(len(group_sizes)), group_sizes)
        # Input is in document order and the sort is stable, so groups start with their first document.
        in_first_document = documents == documents[self._starts][group_ids]
        is_duplicate[group_ids[~in_first_document]] = True
        masks = np.empty((2, len(group_ids)), bool)
        masks[0, self._order] = is_duplicate[group_ids]
        masks[1, self._order] = is_first[group_ids] & in_first_document
        return masks[0], masks[1]


def answer(requests: pa.Table) -> pa.Table:
    """Flag, for each block, the records shared with other blocks and the variants first seen in it."""
    requests = requests.sort_by("block")
    records_by_block = [
        _decompress_records(compressed)
        for compressed in requests["records"].to_pylist()
    ]
    order = np.argsort(np.concatenate(records_by_block), kind="stable")
    records = np.concatenate(records_by_block)[order]
    starts = group_starts(records)
    block_counts = np.diff(starts, append=len(records))
    variant_counts = np.diff(
        group_starts(records[starts] >> _HALF_WORD_BITS), append=len(starts)
    )
    flags = np.empty(len(records), np.uint8)
    flags[order] = np.repeat(block_counts > 1, block_counts)
    flags[order[starts[np.repeat(variant_counts > 1, variant_counts)]]] |= 2
    flags_by_block = np.split(
        flags,
        np.cumsum([len(block_records) for block_records in records_by_block])[:-1],
    )
    responses = [
        zstandard.compress(block_flags.tobytes(), 1) for block_flags in flags_by_block
    ]
    return requests.select(["block", "bucket"]).append_column(
        "answers", pa.array(responses)
    )
