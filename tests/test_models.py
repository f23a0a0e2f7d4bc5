"""Tests that evaluate the models on holdout data and check exact results against brute force."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col

from forgelens.functions.times import timestamp_literal
from forgelens.models.automation import classify_accounts
from forgelens.models.forecast import forecast_week
from forgelens.models.recommendations import recommend
from forgelens.models.segments import PROFILE_FEATURES, segment_contributors
from forgelens.sources.datasets import read_table
from forgelens.tables import ACTOR_LABELS, SILVER
from tests.support import (
    collect_multiset,
    make_event,
    frame,
    collect_dict,
    make_silver_df,
    utc,
)

HOLDOUT_START = utc("2024-02-19")


@pytest.fixture(scope="module")
def sample(spark, large_sample_dir):
    return read_table(spark, large_sample_dir, SILVER)


def roc_area(scores_and_labels):
    positives = np.array(
        [score for score, automated in scores_and_labels if automated]
    )[:, None]
    negatives = np.array(
        [score for score, automated in scores_and_labels if not automated]
    )
    return np.mean((positives > negatives) + (positives == negatives) / 2)


def test_classifier_outperforms_login_heuristic_on_holdout_accounts(
    spark, sample, large_sample_dir
):
    labels_df = read_table(spark, large_sample_dir, ACTOR_LABELS)
    result = classify_accounts(sample, labels_df)
    predictions = collect_dict(result.scores, "actor_id", "role", "score", "predicted")
    for _, score, predicted in predictions.values():
        assert 0 <= score <= 1 and predicted == (score >= 0.5)

    true_labels = collect_dict(labels_df, "actor_id", "automated")
    test_actors = [
        actor for actor, (role, _, _) in predictions.items() if role == "test"
    ]
    assert set(test_actors) == {
        actor for actor in true_labels if actor % 5 == 0 and actor in predictions
    }
    auc = roc_area(
        [(predictions[actor][1], true_labels[actor]) for actor in test_actors]
    )
    flagged_by_login = collect_multiset(
        sample.filter(col("actor_login").contains("bot")), "actor_id"
    )
    assert auc > max(
        0.9,
        roc_area(
            [
                ((actor,) in flagged_by_login, true_labels[actor])
                for actor in test_actors
            ]
        ),
    )
    assert result.quality.first().roc_area == pytest.approx(auc)


def test_classifier_learns_timing_patterns_without_test_label_leakage(spark):
    rng = random.Random(0)
    true_labels = {actor: actor % 3 == 0 for actor in range(-30, 90)}
    rows = [
        make_event(actor_id=500, actor_login=None, kind=None, at=None),
        make_event(actor_id=None),
    ]
    for actor, is_automated in true_labels.items():
        for _ in range(4):
            start = HOLDOUT_START + timedelta(
                hours=rng.randrange(500), seconds=rng.randrange(1500)
            )
            start, gap_seconds = (
                (start.replace(minute=0), 2) if is_automated else (start, 120)
            )
            timestamps = [
                start + timedelta(seconds=gap_seconds * step) for step in range(3)
            ]
            rows += [make_event(actor_id=actor, created_at=ts) for ts in timestamps]

    def fit_and_score(labels):
        labels = frame(spark, ACTOR_LABELS.schema, labels.items())
        result = classify_accounts(make_silver_df(spark, rows), labels)
        return collect_dict(result.scores, "actor_id", "score")

    scores = fit_and_score(true_labels)
    assert set(scores) == {500, *true_labels} and 0 <= scores[500] <= 1
    assert all(
        (scores[actor] >= 0.5) == true_labels[actor]
        for actor in true_labels
        if actor % 5 == 0
    )
    flipped_labels = {
        actor: label != (actor % 5 == 0) for actor, label in true_labels.items()
    }
    assert fit_and_score(flipped_labels) == pytest.approx(scores, abs=2e-6)


def test_classifier_falls_back_to_login_heuristic_with_single_class_labels(spark):
    rows = [
        make_event(actor_id=1, actor_login="ci[bot]"),
        make_event(actor_id=2, actor_login=None, at=None),
    ]
    labels_df = frame(spark, ACTOR_LABELS.schema, [(1, True)])
    result = classify_accounts(make_silver_df(spark, rows), labels_df)
    assert collect_multiset(result.scores) == collect_multiset(
        [(1, "train", 1.0, True), (2, "unlabelled", 0.0, False)]
    )
    assert result.quality.first().roc_area is None


def test_segments_explain_most_of_the_variance(sample):
    result = segment_contributors(sample)
    segment_by_actor = collect_dict(result.members, "actor_id", "segment")
    counts = defaultdict(Counter)
    for (actor, event_type), count in collect_multiset(
        sample, "actor_id", "event_type"
    ).items():
        counts[actor][event_type] += count
    assert set(segment_by_actor) == {
        a for a, type_counts in counts.items() if type_counts.total() >= 5
    } - {None}

    profiles = np.array(
        [
            [
                counts[a][event_type] / counts[a].total()
                for event_type in PROFILE_FEATURES.values()
            ]
            for a in segment_by_actor
        ]
    )
    segments = np.array(list(segment_by_actor.values()))
    centroids = np.array(
        [profiles[segments == segment_id].mean(axis=0) for segment_id in range(5)]
    )
    sq_distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(segments)), segments]
    assert (
        assigned_sq_distances.sum()
        < 0.35 * ((profiles - profiles.mean(axis=0)) ** 2).sum()
    )
    assert np.mean(assigned_sq_distances <= sq_distances.min(axis=1)) > 0.9
    assert collect_dict(result.segments, "segment", "actors", *PROFILE_FEATURES) == {
        segment_id: pytest.approx(
            ((segments == segment_id).sum(), *centroids[segment_id])
        )
        for segment_id in range(5)
    }


def test_identical_profiles_share_segment_on_small_input(spark):
    event_types = {1: "PushEvent", 2: "PushEvent", 3: None}
    rows = [
        make_event(actor_id=a, kind=event_type)
        for a, event_type in event_types.items()
        for _ in range(4 + a)
    ]
    segment_by_actor = collect_dict(
        segment_contributors(make_silver_df(spark, rows)).members, "actor_id", "segment"
    )
    assert segment_by_actor[1] == segment_by_actor[2] != segment_by_actor[3]


def test_forecast_outperforms_mean_baseline_without_future_leakage(sample):
    result = collect_dict(
        forecast_week(sample, HOLDOUT_START), "hour_start", "actual", "forecast"
    )
    assert sorted(result) == [
        HOLDOUT_START + timedelta(hours=hour) for hour in range(168)
    ]
    history_df = sample.filter(col("created_at") < timestamp_literal(HOLDOUT_START))
    baseline = (
        history_df.filter(
            col("created_at") >= timestamp_literal(HOLDOUT_START - timedelta(days=49))
        ).count()
        / 1176
    )
    total_abs_error = sum(
        abs(actual - forecast) for actual, forecast in result.values()
    )
    assert total_abs_error < 0.8 * sum(
        abs(actual - baseline) for actual, _ in result.values()
    )
    history_only_forecasts = collect_dict(
        forecast_week(history_df, HOLDOUT_START), "hour_start", "forecast"
    )
    assert history_only_forecasts == {
        hour: pytest.approx(forecast) for hour, (_, forecast) in result.items()
    }


def test_forecast_ignores_missing_hours_spikes_and_outlier_timestamps(spark):
    def get_baseline_count(ts):
        return 2 if ts.weekday() >= 5 else 4 + 4 * (ts.hour >= 12)

    hours = [HOLDOUT_START - timedelta(hours=lag) for lag in range(1, 4 * 168 + 1)]
    counts = {ts: get_baseline_count(ts) for ts in hours} | {
        hours[30]: 0,
        hours[31]: 0,
        hours[100]: 500,
    }
    counts |= {HOLDOUT_START - timedelta(weeks=7): 3, utc("1970-01-01"): 1, None: 1}
    rows = [
        make_event(created_at=ts) for ts, count in counts.items() for _ in range(count)
    ]
    forecasts = collect_dict(
        forecast_week(make_silver_df(spark, rows), HOLDOUT_START),
        "hour_start",
        "forecast",
    )
    assert forecasts == {
        ts: pytest.approx(get_baseline_count(ts), rel=0.05) for ts in forecasts
    }


def test_forecast_is_finite_with_sparse_history(spark):
    forecasts = collect_multiset(
        forecast_week(
            make_silver_df(spark, [make_event(at="2024-02-18")]), HOLDOUT_START
        ),
        "forecast",
    )
    assert all(math.isfinite(value) and value >= 0 for (value,) in forecasts)


def split_histories(events_df):
    """Return each non-bot actor's repositories, split into before and from ``HOLDOUT_START``."""
    rows = collect_multiset(
        events_df, "actor_id", "actor_login", "repo_id", "created_at"
    )
    bots = {actor for actor, login, _, _ in rows if "bot" in (login or "")}
    train_repos = defaultdict(set)
    holdout_repos = defaultdict(set)
    for actor, _, repo, ts in rows:
        if None not in (actor, repo, ts) and actor not in bots:
            (train_repos if ts < HOLDOUT_START else holdout_repos)[actor].add(repo)
    return train_repos, holdout_repos


def test_recommendations_match_brute_force_top_k(any_spark):
    rng = random.Random(0)
    pairs = [
        (a, int(60 * rng.random() ** 2)) for a in range(40) for _ in range(1 + a % 9)
    ]
    pairs += [(99, repo) for repo in range(57)]
    repo_names = {
        repo: f"owner{repo % 7}/x" if repo % 11 else None for repo in range(60)
    }
    rows = [
        make_event(actor_id=actor, repo_id=repo, repo_name=repo_names[repo])
        for actor, repo in pairs
    ]
    rows.append(make_event(actor_id=1, repo_id=500, at="2024-02-19"))
    rows.append(make_event(actor_id=2, actor_login="bot", at=None))
    events_df = make_silver_df(any_spark, rows)
    train_repos, _ = split_histories(events_df)
    popularity = Counter(repo for repos in train_repos.values() for repo in repos)

    def score(actor, repo):
        repo_groups = [set(popularity)]
        if repo % 11:
            repo_groups.append(
                {other for other in popularity if other % 11 and other % 7 == repo % 7}
            )
        return max(
            len(train_repos[actor] & group)
            / sum(popularity[other] for other in group)
            * popularity[repo]
            for group in repo_groups
        )

    expected = [
        (actor, rank, repo)
        for actor in train_repos
        for rank, repo in enumerate(
            sorted(
                set(popularity) - train_repos[actor],
                key=lambda r: (-score(actor, r), r),
            )[:10],
            1,
        )
    ]
    assert collect_multiset(recommend(events_df, HOLDOUT_START)) == collect_multiset(
        expected
    )


def test_recommendation_hit_rate_exceeds_popularity_baseline(sample):
    train_repos, holdout_repos = split_histories(sample)
    popularity = Counter(repo for repos in train_repos.values() for repo in repos)
    ranked_repos = sorted(popularity, key=lambda repo: (-popularity[repo], repo))
    recommendations = defaultdict(set)
    for actor, _, repo in collect_multiset(recommend(sample, HOLDOUT_START)):
        recommendations[actor].add(repo)
    assert all(
        len(recommendations[actor] - train_repos[actor]) == 10 for actor in train_repos
    )

    def recommend_most_popular(actor):
        return [
            repo
            for repo in ranked_repos[: 10 + len(train_repos[actor])]
            if repo not in train_repos[actor]
        ][:10]

    returning_actors = set(train_repos) & set(holdout_repos)
    hits = sum(
        bool(recommendations[actor] & holdout_repos[actor])
        for actor in returning_actors
    )
    baseline_hits = sum(
        bool(holdout_repos[actor].intersection(recommend_most_popular(actor)))
        for actor in returning_actors
    )
    assert hits > 2 * baseline_hits
