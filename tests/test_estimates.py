"""Compare sketches with exact counts at cardinalities high enough to force approximation."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from forgelens.reports import estimates
from tests.awkward import generate_edge_case_tables
from tests.support import collect_multiset, collect_dict, make_silver_df

COLUMNS = (
    "event_type",
    "created_at",
    "actor_id",
    "actor_login",
    "repo_id",
    "repo_name",
    "org_id",
)


@pytest.fixture(scope="module", params=["awkward", "many_keys"])
def events(request, spark):
    if request.param == "awkward":
        return make_silver_df(spark, generate_edge_case_tables()["silver_events"][1])
    return spark.range(200_000, numPartitions=3).selectExpr(
        "if(id % 2 = 0, 'PushEvent', NULL) AS event_type",
        "timestamp_seconds(1704067200 + id * 7) AS created_at",
        "CAST(if(id % 3 = 0, 200000 / (id + 1), id % 90001) AS bigint) AS actor_id",
        "concat(if(actor_id % 7 = 0, 'bot', 'user'), actor_id) AS actor_login",
        "if(id < 1000, -1, if(id > 199210, -2, id % 150001)) AS repo_id",
        "concat('repo', repo_id) AS repo_name",
        "if(id % 5 = 0, 1L, NULL) AS org_id",
    )


@pytest.fixture(scope="module")
def rows(events):
    return [
        dict(zip(COLUMNS, row)) for row in collect_multiset(events, *COLUMNS).elements()
    ]


def is_bot(row):
    return "bot" in (row["actor_login"] or "")


def approx_distinct_count(values, tolerance):
    exact_count = len(set(values) - {None})
    return pytest.approx(
        exact_count, abs=max(tolerance * exact_count, 2) if exact_count else 0
    )


def test_distinct_counts_are_within_three_percent(events, rows):
    assert collect_dict(
        estimates.distinct_estimates(events), "metric_name", "estimate"
    ) == {
        "Distinct Actors": approx_distinct_count(
            (row["actor_id"] for row in rows), 0.03
        ),
        "Distinct Repositories": approx_distinct_count(
            (row["repo_id"] for row in rows), 0.03
        ),
        "Bot Actors (Distinct)": approx_distinct_count(
            (row["actor_id"] for row in rows if is_bot(row)), 0.03
        ),
        "Org Actors (Distinct)": approx_distinct_count(
            (row["actor_id"] for row in rows if row["org_id"]), 0.03
        ),
    }


def test_weekly_rollup_of_daily_sketches_is_within_five_percent(events, rows):
    weekly_groups = defaultdict(list)
    for row in rows:
        if event_time := row["created_at"]:
            weekly_groups[
                event_time.date() - timedelta(days=event_time.weekday()),
                row["event_type"],
            ].append(row)
    sketches_df = estimates.daily_sketches(events)
    assert {
        row[:2]: row[2:]
        for row in collect_multiset(estimates.weekly_reach(sketches_df))
    } == {
        group_key: (
            len(group_rows),
            approx_distinct_count((row["actor_id"] for row in group_rows), 0.05),
            approx_distinct_count((row["repo_id"] for row in group_rows), 0.05),
        )
        for group_key, group_rows in weekly_groups.items()
    }
    assert sketches_df.agg(F.max(length("repositories"))).first()[0] < 17_000


def test_heavy_hitters_are_within_error_bounds(events, rows):
    actual = collect_multiset(estimates.heavy_hitters(events))
    for leaderboard, column in (("actors", "actor_login"), ("repos", "repo_name")):
        counts = Counter(row[column] for row in rows if row[column] is not None)
        total = counts.total()
        estimated_counts = {
            name: estimate for kind, name, estimate in actual if kind == leaderboard
        }
        assert {
            name for name, count in counts.items() if count >= 0.005 * total
        } <= set(estimated_counts)
        assert estimated_counts and all(
            counts[name] >= 0.004 * total for name in estimated_counts
        )
        assert all(
            abs(counts[name] - estimate) <= 0.001 * total
            for name, estimate in estimated_counts.items()
        )


def test_quantile_rank_error_is_within_half_a_percent(events, rows):
    events_per_actor = Counter(
        row["actor_id"] for row in rows if row["actor_id"] is not None
    )
    bot_ids = {row["actor_id"] for row in rows if is_bot(row)}
    actual = collect_multiset(estimates.activity_quantiles(events))
    assert len(actual) == 10
    for group, percentile, actor_count, event_count in actual:
        counts = sorted(
            n
            for actor_id, n in events_per_actor.items()
            if (actor_id in bot_ids) == (group == "bot")
        )
        assert actor_count == len(counts) and event_count in counts
        assert (
            bisect_right(counts, event_count) >= (percentile - 0.5) / 100 * actor_count
        )
        assert (
            bisect_left(counts, event_count) <= (percentile + 0.5) / 100 * actor_count
        )
