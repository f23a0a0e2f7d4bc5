"""Top-k retrieval within one shard: term-at-a-time, then document-at-a-time evaluation.

Short posting lists are summed into accumulators. These form a single list with its own upper
bound, which is traversed alongside the long lists using MaxScore pruning (Fontoura et al.,
Evaluation Strategies for Top-k Queries over Memory-Resident Inverted Indexes, 2011).
"""

from __future__ import annotations

import heapq
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from itertools import accumulate
from typing import NamedTuple

import numpy as np


class Postings(NamedTuple):
    """A posting list of ascending document numbers, each scoring ``weight`` times its impact."""

    documents: np.ndarray
    impacts: np.ndarray
    weight: int


def merge_postings(posting_lists: Sequence[Postings], documents: int) -> Postings:
    """Merge posting lists by summing each document's weighted impacts."""
    scores = np.zeros(documents, np.int64)
    for postings in posting_lists:
        scores[postings.documents] += postings.impacts * postings.weight
    matched_docs = np.flatnonzero(scores)
    return Postings(matched_docs, scores[matched_docs], 1)


class _Cursor:
    """A position in a posting list, with an upper bound on the list's scores."""

    __slots__ = ("bound", "documents", "impacts", "place", "weight")

    def __init__(self, own: Postings, sentinel: int) -> None:
        self.documents = memoryview(np.append(own.documents, sentinel))
        self.impacts = memoryview(own.impacts)
        self.weight = own.weight
        self.bound = int(own.impacts.max()) * own.weight
        self.place = 0


def _pruning_threshold(merged: Postings, size: int) -> int:
    """Return a strict lower bound on the top ``size`` scores, as partial scores only increase."""
    has_enough = len(merged.impacts) >= size
    return int(np.partition(merged.impacts, -size)[-size]) - 1 if has_enough else 0


def top_documents(
    posting_lists: Sequence[Postings],
    documents: int,
    size: int,
    short: int,
    cutoff: int = 0,
) -> Iterator[tuple[int, int]]:
    """Return the top ``size`` ``(score, document)`` pairs that score above ``cutoff``.

    Ties go to the lower document number. Lists of up to ``short`` postings are merged up front,
    which affects performance but never the result.
    """
    merged = merge_postings(
        [p for p in posting_lists if len(p.documents) <= short], documents
    )
    lists_to_scan = [merged, *(p for p in posting_lists if len(p.documents) > short)]
    cursors = [_Cursor(p, documents) for p in lists_to_scan if len(p.documents)]
    cursors.sort(key=lambda cursor: cursor.bound)
    cumulative_bounds = list(accumulate(cursor.bound for cursor in cursors))
    threshold = max(cutoff, _pruning_threshold(merged, size))
    heap = []
    candidate = -1

    # Lists before the pivot cannot beat the threshold even combined, so only the remaining
    # (essential) lists generate candidates.
    while (pivot := bisect_right(cumulative_bounds, threshold)) < len(
        cursors
    ) and candidate < documents:
        essential, non_essential = (
            cursors[pivot:],
            list(zip(cursors, cumulative_bounds))[:pivot][::-1],
        )
        while threshold < cumulative_bounds[pivot]:
            candidate = min([cursor.documents[cursor.place] for cursor in essential])
            if candidate == documents:
                break
            score = 0
            for cursor in essential:
                if cursor.documents[cursor.place] == candidate:
                    score += cursor.impacts[cursor.place] * cursor.weight
                    cursor.place += 1
            for cursor, remaining_bound in non_essential:
                if score + remaining_bound <= threshold:
                    break
                cursor.place = pos = bisect_left(
                    cursor.documents, candidate, cursor.place
                )
                if cursor.documents[pos] == candidate:
                    score += cursor.impacts[pos] * cursor.weight
            if score > threshold:
                push = heapq.heappush if len(heap) < size else heapq.heapreplace
                push(heap, (score, -candidate))
                threshold = heap[0][0] if len(heap) == size else threshold
    return ((score, -negated_doc) for score, negated_doc in heap)
