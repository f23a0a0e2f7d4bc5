from __future__ import annotations

import numpy as np

from forgelens.llm.quality import (
    QualityModel,
    drop_low_quality,
    fit_quality,
    score_quality,
)
from forgelens.llm.text_statistics import text_statistics
from tests.llm.corpus import collect_by_id, documents, prose
from tests.support import frame

LABEL_SCHEMA = "doc_id long, quality int, label string"

# Transformations that turn synthetic text into low-quality examples.
TEXT_CORRUPTIONS = (
    lambda words: [word.upper() + "!!" for word in words],
    lambda words: [word + "$$$" for word in words],
    lambda words: words[:1] * len(words),
    lambda words: [word + " |" for word in words],
)


def example(doc_id: int) -> tuple[str, int]:
    words = prose(doc_id, 20 + doc_id * 37 % 400).capitalize().split()
    if doc_id % 5:
        return " ".join(words) + ".", 1
    return " ".join(TEXT_CORRUPTIONS[doc_id % 4](words)), 0


def test_unregularised_scores_match_gaussian_posterior():
    rng = np.random.default_rng(0)
    classes = [
        rng.normal(size=(n, 3)) @ rng.normal(size=(3, 3)) + n / 99 for n in (99, 199)
    ]
    augmented = [np.column_stack([np.ones(len(rows)), rows]) for rows in classes]
    model = QualityModel.from_moments(
        np.array([rows.T @ rows for rows in augmented]), 0, 0
    )
    points, densities = rng.normal(size=(20, 3)), []
    for rows in classes:
        covariance = np.cov(rows.T, bias=True)
        deviations = points - rows.mean(axis=0)
        distances = (deviations @ np.linalg.inv(covariance) * deviations).sum(axis=1)
        densities.append(
            (len(rows) + 1) * np.exp(-distances / 2) / np.linalg.det(covariance) ** 0.5
        )
    np.testing.assert_allclose(
        model.scores(points), densities[1] / sum(densities), atol=1e-9
    )


def test_classifies_held_out_documents(any_spark):
    examples = [example(doc_id) for doc_id in range(400)]
    docs = documents(any_spark, enumerate(text for text, _ in examples))
    labels = [(doc_id, label) for doc_id, (_, label) in enumerate(examples[:300])]
    edge_case_labels = [(None, 1), (301, None), (302, 7), (9999, 0), (1, 1)]
    model = fit_quality(docs, frame(any_spark, LABEL_SCHEMA, labels + edge_case_labels))
    filtered_df = drop_low_quality(docs.filter("doc_id >= 300"), model)
    assert filtered_df.columns == docs.columns
    assert set(collect_by_id(filtered_df, "score")) == {
        doc_id for doc_id in range(300, 400) if doc_id % 5
    }

    texts = [None, "", "\n", "🙂", prose(1, 200000), prose(1, 200000)]
    scores = collect_by_id(
        score_quality(documents(any_spark, enumerate(texts)), model), "score"
    )
    assert all(0 <= score <= 1 for score in scores.values())
    assert scores[0] == scores[1] and scores[4] == scores[5]


def test_distributed_fit_matches_shrinkage_estimate_including_duplicates(spark):
    doc_ids = [*range(60), 0, 0, 1]
    labels = frame(spark, LABEL_SCHEMA, [(n, example(n)[1]) for n in doc_ids])
    model = fit_quality(documents(spark, [(n, example(n)[0]) for n in doc_ids]), labels)
    features = np.array([text_statistics(example(n)[0]) for n in doc_ids])
    classes = [features[[example(n)[1] == label for n in doc_ids]] for label in (0, 1)]
    covariances = [np.cov(samples.T, bias=True) for samples in classes]
    pooled = sum(
        len(samples) * covariance for samples, covariance in zip(classes, covariances)
    ) / len(features)
    for fitted, samples, covariance in zip(model.classes, classes, covariances):
        shrunk = 0.8 * (0.9 * covariance + 0.1 * pooled) + 0.2 * np.diag(
            pooled.diagonal().clip(0.05**2)
        )
        np.testing.assert_allclose(fitted.mean, samples.mean(axis=0), atol=1e-9)
        precision = fitted.inverse_cholesky.T @ fitted.inverse_cholesky
        np.testing.assert_allclose(precision @ shrunk, np.eye(len(shrunk)), atol=1e-8)


def test_scores_fall_back_to_prior_when_a_class_is_missing(spark):
    docs = documents(spark, [(1, "a"), (2, None)])
    for labels, prior in (([], 0.5), ([(1, 1), (2, 1)], 0.75)):
        model = fit_quality(docs, frame(spark, LABEL_SCHEMA, labels))
        assert collect_by_id(score_quality(docs, model), "score") == {
            1: prior,
            2: prior,
        }
        row_counts = [
            drop_low_quality(docs, model, threshold).count()
            for threshold in (prior, prior + 1e-6)
        ]
        assert row_counts == [2, 0]
    assert not score_quality(documents(spark, []), model).count()
