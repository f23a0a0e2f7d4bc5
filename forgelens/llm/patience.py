"""Patience diff: align two sequences on the items that are unique in both."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Hashable, Iterator, Sequence

Pair = tuple[int, int]


def _unique_positions(
    items: Sequence[Hashable], start: int, end: int
) -> dict[Hashable, int]:
    positions: dict[Hashable, int] = {}
    for pos in range(start, end):
        positions[items[pos]] = -1 if items[pos] in positions else pos
    return {item: pos for item, pos in positions.items() if pos >= 0}


def _unique_pairs(
    a: Sequence, b: Sequence, a0: int, a1: int, b0: int, b1: int
) -> list[Pair]:
    a_positions = _unique_positions(a, a0, a1)
    b_positions = _unique_positions(b, b0, b1)
    return [
        (pos, b_positions[item])
        for item, pos in a_positions.items()
        if item in b_positions
    ]


def _longest_increasing_subsequence(pairs: list[Pair]) -> list[Pair]:
    """Find the longest subsequence with increasing second indices, using patience sorting."""
    pile_tops: list[int] = []
    chains: list[tuple | None] = [None]
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        chains[pile + 1 : pile + 2] = [(pair, chains[pile])]
    longest, node = [], chains[-1]
    while node:
        pair, node = node
        longest.append(pair)
    return longest[::-1]


def _first_occurrence_pairs(
    a: Sequence, b: Sequence, a0: int, a1: int, b0: int, b1: int
) -> list[Pair]:
    """Pair the first occurrences of common items, as fallback anchors when no item is unique."""
    b_positions = {b[pos]: pos for pos in reversed(range(b0, b1))}
    return [
        (pos, b_positions.pop(a[pos])) for pos in range(a0, a1) if a[pos] in b_positions
    ]


def align(a: Sequence[Hashable], b: Sequence[Hashable]) -> list[Pair]:
    """Return the index pairs matched by patience diff, increasing in both sequences."""
    aligned: list[Pair] = []
    gaps = [(0, len(a), 0, len(b))]
    while gaps:
        a0, a1, b0, b1 = gaps.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            aligned.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            aligned.append((a1, b1))
        if a0 == a1 or b0 == b1:
            continue
        unique = _unique_pairs(a, b, a0, a1, b0, b1)
        anchors = _longest_increasing_subsequence(
            unique or _first_occurrence_pairs(a, b, a0, a1, b0, b1)
        )
        for i, j in anchors:
            gaps.append((a0, i, b0, j))
            a0, b0 = i + 1, j + 1
        if anchors:
            aligned += anchors
            gaps.append((a0, a1, b0, b1))
    return sorted(aligned)


def align_with_moves(a: Sequence[Hashable], b: Sequence[Hashable]) -> list[Pair]:
    """Return the pairs from :func:`align`, plus moved items that are unique in both sequences."""
    return sorted(
        (dict(_unique_pairs(a, b, 0, len(a), 0, len(b))) | dict(align(a, b))).items()
    )


def common_blocks(pairs: Sequence[Pair]) -> Iterator[range]:
    """Yield the first sequence's index range for each run of pairs contiguous in both sequences."""
    start = 0
    for end, (i, j) in enumerate(pairs, 1):
        if end == len(pairs) or pairs[end] != (i + 1, j + 1):
            yield range(pairs[start][0], i + 1)
            start = end
