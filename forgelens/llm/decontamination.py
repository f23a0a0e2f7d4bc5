"""Benchmark decontamination by size-partitioned MinHash containment search.

MinHash estimates Jaccard similarity, which is tiny for a short item inside a long document even
when containment is high. Documents and items are therefore partitioned by size. For each pair of
partitions, the containment threshold is converted to a Jaccard threshold that determines the
signature length (Zhu et al., LSH Ensemble). Signatures come from a single permutation split into
bins, so longer signatures need no extra hashing (Li et al., One Permutation Hashing).

A question stem shared by many items would make them all candidates. Item signatures therefore
exclude common shingles, while retaining enough that any matching text must contain at least one.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from math import ceil, expm1

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    coalesce,
    col,
    collect_set,
    explode_outer,
    expr,
    octet_length,
    size,
    struct,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from forgelens.llm.documents import document_key, join_findings, unpack_documents
from forgelens.llm.tasks import concat_ranges, make_text_udf
from forgelens.operators.ranking import rank_all
from forgelens.sources.scratch import stage

MATCHES_SCHEMA = "array<struct<item_id long, containment double>>"

_NON_ASCII_PUNCTUATION = re.compile(r"[^\w\x00-\x7f]")
_PUNCTUATION_TO_SPACE = bytes(
    b if b > 127 or chr(b).isalnum() else 32 for b in range(256)
)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MARK_BITS = 22
# A shingle is considered common if it appears in more than this many items.
_COMMON_ITEMS = 8


def tokenize(text: str) -> list[bytes]:
    """Split text into lowercase alphanumeric tokens."""
    text = (
        text.lower()
        if text.isascii()
        else _NON_ASCII_PUNCTUATION.sub(" ", text.casefold())
    )
    return text.encode().translate(_PUNCTUATION_TO_SPACE).split()


def shingles(words: list[bytes], width: int) -> Iterator[tuple[bytes, ...]]:
    """Return an iterator over all n-grams of ``width`` words."""
    return zip(*[words[offset:] for offset in range(width)])


def _sorted_shingle_hashes(words: list[bytes], width: int) -> np.ndarray:
    """Return the sorted shingle hashes, including duplicates."""
    word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    shingle_hashes = np.zeros(max(len(words) - width + 1, 0), np.uint64)
    for offset in range(width):
        shingle_hashes += word_hashes[offset : offset + len(shingle_hashes)]
        shingle_hashes *= _HASH_MULTIPLIER
    shingle_hashes.sort()
    return shingle_hashes


def _hash_gaps(hashes: np.ndarray) -> np.ndarray:
    """Return the XOR of each sorted hash with its predecessor.

    A hash is the minimum of its bin if and only if its gap is at least the bin width, so a single
    array represents signatures of every length.
    """
    gaps = np.full(len(hashes), ~np.uint64(0))
    np.bitwise_xor(hashes[1:], hashes[:-1], out=gaps[1:])
    return gaps


@dataclass(frozen=True)
class SearchParams:
    """Containment threshold, shingle size and allowed false negative rate at the threshold."""

    threshold: float
    shingle_words: int
    miss_rate: float

    def bin_width(
        self, document_class: int, item_class: int, min_overlap: int | None = None
    ) -> int:
        """Return the largest bin width (shortest signature) meeting ``miss_rate`` for two size classes.

        Size class ``c`` covers ``[2 ** (c - 1), 2 ** c)``. If the item's signature excludes some
        shingles, ``min_overlap`` is the minimum number of remaining shingles a match must contain.
        """
        min_overlap = min_overlap or ceil(self.threshold * 2 ** (item_class - 1))
        union_size = 2**document_class + 2**item_class
        for bits in range(1, 64):
            load = union_size / 2**bits
            if (1 + expm1(-load) / load) ** min_overlap <= self.miss_rate:
                return 1 << (64 - bits)
        return 1


def _select_signature_shingles(
    hashes: np.ndarray, freqs: np.ndarray, threshold: float
) -> tuple[np.ndarray, tuple]:
    """Return an item's signature shingles and its (size class, minimum overlap) partition key."""
    min_overlap = max(ceil(threshold * len(hashes) - 1e-9), 1)
    n_excluded = min(int(np.count_nonzero(freqs > _COMMON_ITEMS)), min_overlap - 1)
    selected = (
        np.delete(hashes, np.argsort(-freqs)[:n_excluded]) if n_excluded else hashes
    )
    return selected, (
        len(hashes).bit_length(),
        1 << (min_overlap - n_excluded).bit_length() - 1,
    )


class ItemIndex:
    """MinHash signature index for benchmark items with shingles of ``width`` words."""

    def __init__(
        self, items: list[tuple[int | None, bytes]], width: int, params: SearchParams
    ) -> None:
        self.items = items
        self.width = width
        self.search = params
        hashes = [
            np.unique(_sorted_shingle_hashes(text.split(), width)) for _, text in items
        ]
        all_hashes = np.concatenate(hashes)
        _, inverse, freqs = np.unique(
            all_hashes, return_inverse=True, return_counts=True
        )
        item_freqs = np.split(freqs[inverse], np.cumsum([len(h) for h in hashes])[:-1])
        hashes, keys = zip(
            *[
                _select_signature_shingles(h, f, params.threshold)
                for h, f in zip(hashes, item_freqs)
            ]
        )
        order = np.argsort(np.concatenate(hashes))
        self.hashes = np.concatenate(hashes)[order]
        self.gaps = np.concatenate([_hash_gaps(h) for h in hashes])[order]
        self.owners = np.repeat(
            np.arange(len(items), dtype=np.int32), [*map(len, hashes)]
        )[order]
        partition_keys, self.partitions = np.unique(keys, axis=0, return_inverse=True)
        self.bin_widths = np.array(
            [
                [params.bin_width(doc_class, *key) for key in partition_keys.tolist()]
                for doc_class in range(33)
            ],
            np.uint64,
        )
        # Prefilter on hash prefixes so most of a document's signature skips the binary search.
        self.marks = np.zeros(1 << _MARK_BITS, bool)
        self.marks[self.hashes >> np.uint64(64 - _MARK_BITS)] = True

    def candidates(self, words: list[bytes]) -> list[int]:
        """Return the indices of items that share a bin minimum with the document."""
        hashes = _sorted_shingle_hashes(words, self.width)
        gaps = _hash_gaps(hashes)
        widths = self.bin_widths[len(hashes).bit_length()]
        probe_mask = (gaps >= widths.min()) & self.marks[
            hashes >> np.uint64(64 - _MARK_BITS)
        ]
        if not probe_mask.any():
            return []
        starts = self.hashes.searchsorted(hashes[probe_mask], "left")
        hit_counts = self.hashes.searchsorted(hashes[probe_mask], "right") - starts
        entries = concat_ranges(starts, hit_counts)
        item_indices = self.owners[entries]
        min_gaps = np.minimum(
            self.gaps[entries], np.repeat(gaps[probe_mask], hit_counts)
        )
        return np.unique(
            item_indices[min_gaps >= widths[self.partitions[item_indices]]]
        ).tolist()

    def matches(self, words: list[bytes]) -> Iterator[tuple[int | None, float]]:
        """Yield the id and exact containment of each candidate that meets the threshold."""
        candidates = [self.items[index] for index in self.candidates(words)]
        if not candidates:
            return
        shingle_sets = [
            set(shingles(text.split(), self.width)) for _, text in candidates
        ]
        shared_shingles = (
            set().union(*shingle_sets).intersection(shingles(words, self.width))
        )
        for (item_id, _), item_shingles in zip(candidates, shingle_sets):
            if (
                containment := len(item_shingles & shared_shingles) / len(item_shingles)
            ) >= self.search.threshold:
                yield item_id, containment


def _build_indexes(
    items: Iterable[tuple[int | None, str]], params: SearchParams
) -> list[ItemIndex]:
    items_by_width = defaultdict(list)
    for item_id, text in items:
        if words := tokenize(text):
            items_by_width[min(len(words), params.shingle_words)].append(
                (item_id, b" ".join(words))
            )
    return [ItemIndex(group, width, params) for width, group in items_by_width.items()]


def _split_item_blocks(items: DataFrame, block_bytes: int) -> list[DataFrame]:
    """Deduplicate items and split them into blocks of at most ``block_bytes`` of text plus one item."""
    distinct_items = (
        items.select(col("item_id").cast("long"), "text")
        .dropna(subset="text")
        .distinct()
    )
    staged = stage(distinct_items)
    if staged.size() <= block_bytes:
        return [staged.frame]
    with_sizes = staged.frame.withColumn("bytes", octet_length("text") + 16)
    ranked = rank_all(with_sizes, [xxhash64("item_id", "text")], "bytes")
    block_col = expr(f"(running_count - bytes) div {block_bytes}").alias("block")
    blocks = stage(ranked.select("item_id", "text", block_col), last=F.max("block"))
    block_ids = range(blocks.metrics["last"] + 1)
    return [
        blocks.frame.filter(col("block") == block_id).drop("block")
        for block_id in block_ids
    ]


def _find_matches(block: DataFrame, params: SearchParams) -> Column:
    indexes = _build_indexes(block.collect(), params)

    def match_text(text: str) -> list[tuple[int | None, float]]:
        words = tokenize(text)
        return [match for index in indexes for match in index.matches(words)]

    return make_text_udf(match_text, MATCHES_SCHEMA)("text")


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    miss_rate: float = 1e-4,
    block_bytes: int = 16 << 20,
) -> DataFrame:
    """Add a ``matches`` column with the ``item_id`` and exact ``containment`` of each item found.

    Containment is the fraction of an item's distinct shingles present in the text, ignoring case
    and punctuation. ``threshold`` is inclusive. An item at the threshold is missed with probability
    at most about ``miss_rate``, and items below it are never reported. Items are indexed in blocks
    of ``block_bytes``; the driver and executors hold one block at a time.

    An item shorter than one shingle must appear in full. Texts and items that are null or have no
    tokens never match, and long ones are not truncated. Items are deduplicated, duplicate documents
    are preserved, and an existing ``matches`` column is replaced. If ``items`` is empty, every
    array is empty; if ``docs`` is empty, so is the result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    params = SearchParams(threshold, shingle_words, miss_rate)
    blocks = _split_item_blocks(items, block_bytes)
    if len(blocks) == 1:
        return docs.withColumn("matches", array_sort(_find_matches(blocks[0], params)))

    def stage_block_matches(block: DataFrame) -> DataFrame:
        matches = docs.select(
            document_key(), explode_outer(_find_matches(block, params)).alias("match")
        )
        return stage(matches.dropna(subset="match")).frame

    by_document = reduce(DataFrame.union, map(stage_block_matches, blocks)).groupBy(
        "key"
    )
    findings = stage(by_document.agg(array_sort(collect_set("match")).alias("found")))
    return unpack_documents(
        join_findings(docs, findings),
        matches=coalesce("found", array().cast(MATCHES_SCHEMA)),
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Drop documents with any ``find_contamination`` match, preserving the input columns."""
    packed = docs.select(struct("*").alias("document"), "text")
    with_matches = find_contamination(packed, items, threshold, shingle_words)
    return with_matches.filter(size("matches") == 0).select("document.*")
