"""A quality classifier: regularised quadratic discriminant analysis of document statistics.

Each class is a Gaussian whose covariance is shrunk towards the pooled covariance and a diagonal
target (Friedman, Regularized Discriminant Analysis). Fitting takes one pass over the labelled
documents, and only per-class sums are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from forgelens.llm.tasks import make_text_udf, iter_utf8_values
from forgelens.llm.text_statistics import STATISTICS, text_statistics
from forgelens.operators.joins import fits_broadcast, join_lookup
from forgelens.sources.scratch import stage

# Standard deviation floor, so a feature that is nearly constant in training cannot dominate.
_MIN_SPREAD = 0.05


@dataclass(frozen=True)
class Gaussian:
    """One class's distribution, with covariance terms precomputed for scoring."""

    mean: np.ndarray
    inverse_cholesky: np.ndarray
    log_scale: float

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray) -> Gaussian:
        factor = np.linalg.cholesky(covariance)
        return cls(mean, np.linalg.inv(factor), float(np.log(factor.diagonal()).sum()))

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return the log density up to a constant: -(squared Mahalanobis distance + logdet) / 2."""
        whitened = (features - self.mean) @ self.inverse_cholesky.T
        return -0.5 * np.square(whitened).sum(axis=1) - self.log_scale


@dataclass(frozen=True)
class QualityModel:
    """Prior log odds of good quality, and the (poor, good) Gaussians if both classes were seen."""

    log_odds: float
    classes: tuple[Gaussian, Gaussian] | None

    @classmethod
    def from_moments(
        cls, moments: np.ndarray, pooling: float, shrinkage: float
    ) -> QualityModel:
        """Fit from each class's sum of the outer products of ``(1, statistics)``."""
        counts = moments[:, 0, 0]
        log_odds = log((counts[1] + 1) / (counts[0] + 1))
        if not counts.all():
            return cls(log_odds, None)
        means = moments[:, 0, 1:] / counts[:, None]
        covs = (
            moments[:, 1:, 1:] / counts[:, None, None]
            - means[:, :, None] * means[:, None, :]
        )
        pooled = np.average(covs, axis=0, weights=counts)
        diagonal = np.diag(np.maximum(pooled.diagonal(), _MIN_SPREAD**2))
        shrunk = (1 - shrinkage) * (
            (1 - pooling) * covs + pooling * pooled
        ) + shrinkage * diagonal
        return cls(log_odds, tuple(map(Gaussian.of, means, shrunk)))

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of good quality for each row of features."""
        logits = np.full(len(features), self.log_odds)
        if self.classes:
            poor, good = self.classes
            logits += good.log_density(features) - poor.log_density(features)
        return np.exp(-np.logaddexp(0, -logits))


def _class_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    size = len(STATISTICS) + 1
    moments = np.zeros((2, size, size))
    for batch in batches:
        features = np.ones((len(batch), size))
        features[:, 1:] = batch["statistics"].flatten().to_numpy().reshape(-1, size - 1)
        for label in (0, 1):
            class_features = features[batch["label"].to_numpy() == label]
            moments[label] += class_features.T @ class_features
    if moments.any():
        yield pa.record_batch(
            {"cell": np.arange(moments.size), "value": moments.ravel()}
        )


def fit_quality(
    docs: DataFrame, labels: DataFrame, pooling: float = 0.1, shrinkage: float = 0.2
) -> QualityModel:
    """Fit the model on all documents whose ``quality`` in ``labels`` is 0 or 1.

    Features come from the text only. Other label values and null ids are ignored. Labels are
    deduplicated but documents are not, and a document with both labels counts in both classes.
    With fewer than two classes, every text is scored as the smoothed fraction of good labels,
    which is 0.5 if there are no labels.
    """
    if not (0 <= pooling <= 1 and 0 < shrinkage <= 1):
        raise ValueError("pooling must be in [0, 1] and shrinkage in (0, 1]")
    raw_labels = labels.select("doc_id", col("quality").cast("int").alias("label"))
    valid_labels = stage(raw_labels.filter(col("label").isin(0, 1)).distinct())
    statistics = make_text_udf(text_statistics, "array<double>")("text").alias(
        "statistics"
    )
    if fits_broadcast(valid_labels):
        labelled = join_lookup(docs.select("doc_id", "text"), valid_labels, ["doc_id"])
        examples = labelled.select("label", statistics)
    else:
        # Computing features for every text is cheaper than shuffling the texts.
        features = stage(docs.select("doc_id", statistics)).frame
        examples = join_lookup(features, valid_labels, ["doc_id"]).drop("doc_id")
    sums = (
        examples.mapInArrow(_class_moments, "cell long, value double")
        .groupBy("cell")
        .sum("value")
    )
    moments = np.zeros((2, len(STATISTICS) + 1, len(STATISTICS) + 1))
    for cell, value in sums.collect():
        moments.flat[cell] = value
    return QualityModel.from_moments(moments, pooling, shrinkage)


def quality_score(model: QualityModel, text: str = "text") -> Column:
    """Return the probability that a text is of good quality. Null is scored as an empty string."""

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        features = [
            text_statistics(value.decode(errors="replace"))
            for value in iter_utf8_values(texts)
        ]
        return pa.array(model.scores(np.reshape(features, (-1, len(STATISTICS)))))

    # Round off floating-point noise from the summation order across tasks, for reproducibility.
    return F.round(score(text), 9)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``score`` between 0 and 1 to each document, without a shuffle.

    Texts are never truncated, null is scored as an empty string, identical texts get identical
    scores, and empty input produces empty output.
    """
    return docs.withColumn("score", quality_score(model))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float = 0.3
) -> DataFrame:
    """Keep the documents that score at least ``min_score``, preserving the input schema."""
    return docs.filter(quality_score(model) >= min_score)
