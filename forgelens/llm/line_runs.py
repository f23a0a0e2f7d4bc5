"""Find and hash the shortest runs of consecutive lines that meet the minimum block length."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from forgelens.llm.tasks import group_starts

# Must be odd to be invertible modulo 2 ** 64.
_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 1 << 64)


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


def minimal_runs(
    hashes: Sequence[int], lengths: Sequence[int], min_chars: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the starts, stops and hashes of the minimal runs starting or ending at each line.

    A minimal run is the shortest with at least ``min_chars`` characters. Every line in a block of
    that length is covered by a run inside the block: either the one starting at the block's first
    line or the one ending at the line itself. A long enough line is a run on its own. The rolling
    hash takes constant time per run, however many blank lines the run contains.
    """
    lengths = np.asarray(lengths, np.int64)
    char_offsets = np.concatenate([[0], np.cumsum(lengths)])
    short_lines = np.flatnonzero(lengths < min_chars)
    forward_stops = np.searchsorted(char_offsets, char_offsets[:-1] + min_chars)
    backward_starts = (
        np.searchsorted(
            char_offsets, char_offsets[short_lines + 1] - min_chars, "right"
        )
        - 1
    )
    starts = np.append(np.arange(len(lengths)), backward_starts)
    stops = np.append(forward_stops, short_lines + 1)
    in_bounds = (starts >= 0) & (stops <= len(lengths))
    starts = starts[in_bounds]
    stops = stops[in_bounds]
    terms = np.asarray(hashes, np.int64).view(np.uint64) * _powers(
        _HASH_BASE, len(lengths)
    )
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms)])
    run_hashes = (prefix_sums[stops] - prefix_sums[starts]) * _powers(
        _HASH_BASE_INVERSE, len(lengths)
    )[starts]
    return (
        starts,
        stops,
        (run_hashes * np.uint64(_HASH_BASE)).view(np.int64) + (stops - starts),
    )


def distinct_runs(hashes: pa.Array, lengths: pa.Array, min_chars: int) -> pa.Array:
    """Return the distinct minimal runs and their first positions for each document in a batch."""
    line_counts = hashes.value_lengths().to_numpy()
    line_to_doc = np.repeat(np.arange(len(line_counts)), line_counts)
    starts, stops, run_hashes = minimal_runs(
        hashes.flatten().to_numpy(), lengths.flatten().to_numpy(), min_chars
    )
    within_doc = line_to_doc[starts] == line_to_doc[stops - 1]
    starts = starts[within_doc]
    run_hashes = run_hashes[within_doc]
    order = np.lexsort((starts, run_hashes, line_to_doc[starts]))
    first_indices = order[group_starts(line_to_doc[starts[order]], run_hashes[order])]
    doc_indices = line_to_doc[starts[first_indices]]
    positions = (
        starts[first_indices] - (np.cumsum(line_counts) - line_counts)[doc_indices]
    )
    offsets = pa.array(
        np.searchsorted(doc_indices, np.arange(len(line_counts) + 1)), pa.int32()
    )
    runs = pa.StructArray.from_arrays(
        [run_hashes[first_indices], positions], ["run", "start"]
    )
    return pa.ListArray.from_arrays(offsets, runs)
