"""Front coding and loser-tree merging of sorted suffix runs.

Both use the longest common prefix (LCP) of each suffix and its predecessor. Front coding omits
that prefix, and the tree never compares it again (Ng and Kakehi, Merging String
Sequences by Longest Common Prefixes; Bingmann et al., Communication-Efficient String Sorting).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import Any

import numpy as np

MAX_SUFFIX_BYTES = 255

# A run entry: (LCP length with the previous entry, remaining bytes, payload).
Entry = tuple[int, bytes, Any]

# An offset-value code holds the offset and byte at which a suffix differs from the one it last
# lost to. Lower codes sort first, so unequal codes order two suffixes without reading either.
_OFFSET_STEP = 512
_EXHAUSTED = 1


def front_code(suffixes: np.ndarray, run_starts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Front-code the sorted runs of distinct suffixes that begin at ``run_starts``.

    Each row holds a zero-padded suffix, with its length in the last column. Returns the LCP
    lengths, the lengths of the remaining tails, and the concatenated tail bytes.
    """
    lcp_lengths = np.zeros(len(suffixes), np.uint8)
    lengths = suffixes[:, -1]
    mismatches = suffixes[1:] != suffixes[:-1]
    lcp_lengths[1:] = np.minimum(mismatches.argmax(axis=1), lengths[:-1])
    lcp_lengths[run_starts] = 0
    columns = np.arange(suffixes.shape[1], dtype=np.uint8)
    tail_mask = (columns >= lcp_lengths[:, None]) & (columns < lengths[:, None])
    return lcp_lengths, lengths - lcp_lengths, suffixes[tail_mask]


def iter_entries(
    lcp_lengths: bytes, lengths: bytes, tails: bytes, payloads: Iterable
) -> Iterator[Entry]:
    """Yield the entries of a front-coded run."""
    start = 0
    for lcp, length, payload in zip(lcp_lengths, lengths, payloads):
        yield lcp, tails[start : start + length], payload
        start += length


def compare_from(a: bytes, b: bytes, known: int) -> tuple[bool, int]:
    """Return ``a <= b`` and the offset-value code of the greater string.

    The first ``known`` bytes are assumed to be equal.
    """
    end = min(len(a), len(b))
    if known < end:
        diff_bits = int.from_bytes(a[known:end], "big") ^ int.from_bytes(
            b[known:end], "big"
        )
        if diff_bits:
            offset = end - (diff_bits.bit_length() + 7) // 8
            return (
                a[offset] < b[offset],
                max(a[offset], b[offset]) + 1 - (offset + 1) * _OFFSET_STEP,
            )
    longer = b if len(a) <= len(b) else a
    next_byte_code = longer[end] + 1 if end < len(longer) else 0
    return longer is b, next_byte_code - (end + 1) * _OFFSET_STEP


def merge_runs(runs: Sequence[Iterator[Entry]]) -> Iterator[tuple[int, bytes, Any]]:
    """Merge sorted runs, yielding (LCP length with the previous suffix, suffix, payload) in order.

    Each tree node stores the run that lost the comparison there. After a winner is emitted, the
    next suffix from its run is compared with the losers on the path to the root, whose codes are
    all relative to that winner.
    """
    num_runs = len(runs)
    heads = [b""] * num_runs
    payloads = [None] * num_runs
    codes = [_EXHAUSTED] * num_runs
    losers = [-1] * num_runs
    pending_runs = list(range(num_runs))
    current_run = -1
    while num_runs:
        if pending_runs:
            current_run = pending_runs.pop()
        entry = next(runs[current_run], None)
        if entry is None:
            code = _EXHAUSTED
        else:
            lcp, tail, payloads[current_run] = entry
            heads[current_run] = heads[current_run][:lcp] + tail
            code = tail[0] + 1 - (lcp + 1) * _OFFSET_STEP
        node = (current_run + num_runs) >> 1
        while node:
            stored_run = losers[node]
            if stored_run < 0:
                losers[node], codes[node] = current_run, code
                break
            if codes[node] < code:
                losers[node], current_run = current_run, stored_run
                codes[node], code = code, codes[node]
            elif codes[node] == code and code != _EXHAUSTED:
                matched_length = -(code // _OFFSET_STEP)
                is_winner, codes[node] = compare_from(
                    heads[current_run], heads[stored_run], matched_length
                )
                if not is_winner:
                    losers[node], current_run = current_run, stored_run
            node >>= 1
        else:
            if code == _EXHAUSTED:
                return
            yield -(code // _OFFSET_STEP) - 1, heads[current_run], payloads[current_run]
