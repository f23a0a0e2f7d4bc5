from __future__ import annotations

import random
from datetime import timedelta
from statistics import median_low

from forgelens.functions.events import FORK, PULL_REQUEST, STAR
from forgelens.reports.funnel import contribution_funnel
from tests.support import collect_multiset, make_event, make_silver_df, utc


def steps(actor_id, repo_id, *event_offsets):
    start = utc("1969-12-31 23:59:59.9")
    return [
        make_event(
            kind=event_type,
            actor_id=actor_id,
            repo_id=repo_id,
            created_at=start + timedelta(seconds=seconds),
        )
        for event_type, seconds in event_offsets
    ]


def test_each_funnel_stage_requires_previous_stage(any_spark):
    rows = steps(1, 1, (FORK, -5), (STAR, 0), (STAR, 3), (PULL_REQUEST, 1), (FORK, 2))
    rows += steps(1, 1, (PULL_REQUEST, 9.95), (PULL_REQUEST, 50)) * 30
    rows += steps(2, 1, (STAR, 0), (FORK, 20), (PULL_REQUEST, 20))
    rows += steps(3, 1, (STAR, 0), (PULL_REQUEST, 5)) + steps(
        4, 1, (STAR, 0), (FORK, 0)
    )
    rows += steps(1, 2, (STAR, 5), (FORK, 4)) + steps(
        1, 3, (FORK, 0), (PULL_REQUEST, 1)
    )
    rows += (
        steps(None, 4, (STAR, 0))
        + steps(1, None, (STAR, 0))
        + [make_event(kind=STAR, at=None)]
    )
    funnel_df = contribution_funnel(make_silver_df(any_spark, rows))
    assert collect_multiset(funnel_df) == collect_multiset(
        [(1, 4, 3, 2, 9), (2, 1, 0, 0, None)]
    )


def test_median_conversion_time_is_exact_across_day_boundaries_and_ties(spark):
    rng = random.Random(0)
    delay_choices = [0, 1, 86_399, 86_400, 86_401, 200_000, 10**8]
    delays_by_repo = {
        repo_id: rng.choices(delay_choices, k=repo_id) for repo_id in range(1, 25)
    }
    rows = [
        row
        for repo_id, delays in delays_by_repo.items()
        for actor_id, delay in enumerate(delays)
        for row in steps(actor_id, repo_id, (STAR, 0), (FORK, 0), (PULL_REQUEST, delay))
    ]
    expected = [
        (repo_id, repo_id, repo_id, repo_id, median_low(delays))
        for repo_id, delays in delays_by_repo.items()
    ]
    assert collect_multiset(
        contribution_funnel(make_silver_df(spark, rows))
    ) == collect_multiset(expected)
