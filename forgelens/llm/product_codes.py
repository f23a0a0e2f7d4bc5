"""Spherical-cap filters from random product codes.

A filter is a direction, and a unit vector passes it if their inner product exceeds a threshold.
Each direction concatenates one codeword from each of a few small random codes, under a random
rotation. This allows a vector's matching filters to be enumerated without testing the others
(Becker et al., New Directions in Nearest Neighbor Searching with Applications to Lattice Sieving).
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from math import ceil, log, sqrt

import numpy as np

from forgelens.llm.tasks import concat_ranges

# Independent codes reduce the variance in how many filters a vector passes.
_NUM_CODES = 4
_MAX_CODEWORDS = 512
_MIN_FILTERS = 4096
_MIN_DIMENSION = 16
_TRIAL_PAIRS = 1500
_VECTOR_BATCH_SIZE = 256


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise non-zero vectors without overflow or underflow."""
    vectors = vectors / np.abs(vectors).max(axis=-1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


@dataclass(frozen=True)
class CapFilters:
    """A set of product codes and the inner product threshold for passing a filter."""

    # Codewords indexed by (code, block, word, coordinate), already rotated into the input space.
    words: np.ndarray
    threshold: float

    @classmethod
    def design(
        cls, dimension: int, num_rows: int, min_cosine: float, recall: float, seed: int
    ) -> CapFilters:
        """Build about one filter per row, with the highest threshold that achieves ``recall``.

        Recall is measured on random pairs at exactly ``min_cosine``. As the codes are random too,
        it holds for any data, and is higher for closer pairs.
        """
        rng = np.random.default_rng(seed)
        filters_per_code = max(num_rows, _MIN_FILTERS) / _NUM_CODES
        blocks = max(2, ceil(log(filters_per_code, _MAX_CODEWORDS)))
        width = ceil(max(dimension, _MIN_DIMENSION) / blocks)
        shape = (_NUM_CODES, blocks, ceil(filters_per_code ** (1 / blocks)), width)
        rotations = np.linalg.qr(
            rng.normal(size=(_NUM_CODES, blocks * width, blocks * width))
        )[0]
        codewords = normalize_rows(rng.normal(size=shape)) @ rotations.reshape(
            _NUM_CODES, blocks, width, -1
        )
        filters = cls(codewords / sqrt(blocks), 0.0)

        x, orthogonal = rng.normal(size=(2, _TRIAL_PAIRS, blocks * width))
        x = normalize_rows(x)
        orthogonal = normalize_rows(
            orthogonal - x * (orthogonal * x).sum(axis=1, keepdims=True)
        )
        y = min_cosine * x + sqrt(1 - min_cosine**2) * orthogonal
        return replace(filters, threshold=filters._highest_threshold(x, y, recall))

    def _highest_threshold(self, x: np.ndarray, y: np.ndarray, recall: float) -> float:
        """Lower the threshold until the fraction of pairs sharing a filter reaches ``recall``."""
        threshold, step = 1.0, 0.02 / sqrt(x.shape[1])
        while len(x) > (1 - recall) * _TRIAL_PAIRS and threshold > -1:
            threshold -= step * (8 if len(x) > _TRIAL_PAIRS // 4 else 2)
            trial = replace(self, threshold=threshold)
            match_keys = [
                ids * len(x) + rows for rows, ids in map(trial.decode, (x, y))
            ]
            matched_rows = np.intersect1d(*match_keys, assume_unique=True) % len(x)
            x, y = np.delete(x, matched_rows, axis=0), np.delete(
                y, matched_rows, axis=0
            )
        return threshold

    def decode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return row indices and ids of the filters each unit vector passes, sorted by both."""
        rows = [np.zeros(0, np.int64)]
        ids = [np.zeros(0, np.int64)]
        for start in range(0, len(vectors), _VECTOR_BATCH_SIZE):
            batch = vectors[start : start + _VECTOR_BATCH_SIZE]
            for code, codewords in enumerate(self.words):
                batch_rows, local_ids = self._list_decode(
                    batch @ codewords[..., : batch.shape[1]].mT
                )
                rows.append(batch_rows + start)
                ids.append(local_ids * len(self.words) + code)
        rows = np.concatenate(rows)
        ids = np.concatenate(ids)
        order = np.lexsort((ids, rows))
        return rows[order], ids[order]

    def _list_decode(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Extend codeword prefixes block by block, pruning any that cannot exceed the threshold."""
        num_blocks, num_vectors, code_size = scores.shape
        max_scores = scores.max(axis=2)
        max_remaining = max_scores[::-1].cumsum(axis=0)[::-1] - max_scores
        rows = np.arange(num_vectors)
        ids = np.zeros(num_vectors, np.int64)
        sums = np.zeros(num_vectors)
        for block in range(num_blocks):
            order = np.argsort(-scores[block], axis=1)
            sorted_scores = np.take_along_axis(scores[block], order, axis=1).ravel()
            # Scores lie in [-1, 1], so an offset of 8 per row keeps the rows' key ranges disjoint.
            search_keys = (
                np.repeat(8.0 * np.arange(num_vectors), code_size) - sorted_scores
            )
            min_scores = np.clip(
                self.threshold - sums - max_remaining[block, rows], -2, 2
            )
            counts = (
                search_keys.searchsorted(8.0 * rows - min_scores) - rows * code_size
            )
            selected = concat_ranges(rows * code_size, counts)
            ids = np.repeat(ids, counts) * code_size + order.ravel()[selected]
            rows = np.repeat(rows, counts)
            sums = np.repeat(sums, counts) + sorted_scores[selected]
        return rows, ids
