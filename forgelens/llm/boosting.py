"""Gradient-boosted trees with logistic loss, and isotonic probability calibration."""

from __future__ import annotations

from dataclasses import dataclass
from math import log

import numpy as np

_BINS = 64


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters: number of trees, depth, learning rate and L2 penalty on leaf values."""

    trees: int = 60
    depth: int = 3
    rate: float = 0.2
    ridge: float = 1.0


@dataclass(frozen=True)
class Forest:
    """An ensemble of oblivious trees: all nodes at a level share a split feature and threshold."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def margins(self, samples: np.ndarray) -> np.ndarray:
        """Return the raw margin for each sample, excluding the prior log odds."""
        total = np.zeros(len(samples))
        bit_weights = 1 << np.arange(self.features.shape[1])[::-1]
        for features, thresholds, leaves in zip(
            self.features, self.thresholds, self.leaves
        ):
            total += leaves[(samples[:, features] > thresholds) @ bit_weights]
        return total


def _candidate_thresholds(values: np.ndarray) -> np.ndarray:
    """Sample midpoints between distinct feature values, padding with infinity (no split)."""
    distinct = np.unique(values)
    midpoints = (distinct[1:] + distinct[:-1]) / 2
    if len(midpoints) >= _BINS:
        midpoints = midpoints[
            np.linspace(0, len(midpoints) - 1, _BINS - 1).round().astype(int)
        ]
    return np.pad(midpoints, (0, _BINS - len(midpoints)), constant_values=np.inf)


def fit_forest(
    samples: np.ndarray, labels: np.ndarray, params: BoostingParams = BoostingParams()
) -> Forest:
    """Fit boosted trees, using gradient histograms for splits and Newton steps for leaf values."""
    n_samples, n_features = samples.shape
    thresholds = np.array([_candidate_thresholds(column) for column in samples.T])
    bins = np.array(
        [np.searchsorted(edges, column) for edges, column in zip(thresholds, samples.T)]
    )
    margins = np.full(
        n_samples, log((labels.sum() + 1) / (n_samples - labels.sum() + 1))
    )
    splits, leaves = [], []
    for _ in range(params.trees):
        probs = np.exp(-np.logaddexp(0, -margins))
        grad_hess, node_ids = (labels - probs, probs * (1 - probs)), np.zeros(
            n_samples, np.int64
        )
        for level in range(params.depth):
            hist_indices = bins + node_ids * _BINS
            histograms = [
                [np.bincount(idx, weights, _BINS << level) for idx in hist_indices]
                for weights in grad_hess
            ]
            left = np.reshape(histograms, (2, n_features, -1, _BINS)).cumsum(axis=3)
            right = left[..., -1:] - left
            gains = sum(grad**2 / (hess + params.ridge) for grad, hess in (left, right))
            feature, split_bin = divmod(int(gains.sum(axis=1).round(9).argmax()), _BINS)
            splits.append((feature, split_bin))
            node_ids = 2 * node_ids + (bins[feature] > split_bin)
        grad, hess = (
            np.bincount(node_ids, weights, 1 << params.depth) for weights in grad_hess
        )
        leaves.append(params.rate * grad / (hess + params.ridge))
        margins += leaves[-1][node_ids]
    features, split_bins = np.moveaxis(
        np.reshape(splits, (params.trees, params.depth, 2)), 2, 0
    )
    return Forest(features, thresholds[features, split_bins], np.array(leaves))


@dataclass(frozen=True)
class IsotonicCalibrator:
    """Map margins to probabilities by isotonic regression, interpolating linearly between knots."""

    margins: np.ndarray
    chances: np.ndarray

    @classmethod
    def fit(cls, margins: np.ndarray, labels: np.ndarray) -> IsotonicCalibrator:
        """Fit with the pool adjacent violators algorithm. Equal margins start in the same pool."""
        distinct, inverse, counts = np.unique(
            margins, return_inverse=True, return_counts=True
        )
        pools: list[tuple[float, float, float, int]] = []
        for high, positives, count in zip(
            distinct, np.bincount(inverse, labels), counts
        ):
            low = high
            while pools and pools[-1][2] * count >= positives * pools[-1][3]:
                low, _, prev_positives, prev_count = pools.pop()
                positives, count = positives + prev_positives, count + prev_count
            pools.append((low, high, positives, count))
        knots = {
            bound: positives / count
            for *bounds, positives, count in pools
            for bound in bounds
        }
        return cls(np.array(list(knots)), np.array(list(knots.values())))

    def __call__(self, margins: np.ndarray) -> np.ndarray:
        return np.interp(margins, self.margins, self.chances)
