"""Tests for report queries on small synthetic datasets with hand-computed expected results."""

from __future__ import annotations

from datetime import date

import pytest

from forgelens.queries.catalog import QUERIES
from forgelens.tables import ACTOR_LABELS, BRONZE, CURSORS, FETCH_RUNS, SILVER
from tests.support import collect_multiset, document, make_event, utc, write_parquet

# Consecutive days that span a week boundary.
SUNDAY = date(2024, 1, 7)
MONDAY = date(2024, 1, 8)
FIRST = "2024-01-07 00:00"
SECOND = "2024-01-07 23:45"
THIRD = "2024-01-08 02:00"
ACME_ORG = {"org_id": 900, "org_login": "acme"}
BOT_ACTOR = {"actor_id": 11, "actor_login": "ci[bot]"}
SHIPBOT_ACTOR = {"actor_id": 12, "actor_login": "ShipBot"}
SITE_REPO = {"repo_id": 101, "repo_name": "acme/site"}

EVENTS = [
    make_event(1, "PushEvent", FIRST, **ACME_ORG),
    make_event(1, "PushEvent", FIRST, **ACME_ORG),
    make_event(2, "WatchEvent", SECOND, **BOT_ACTOR, **ACME_ORG),
    make_event(3, "WatchEvent", THIRD, actor_login="ada", repo_name="acme/core"),
    make_event(4, "WatchEvent", THIRD, actor_login="ada", **SITE_REPO),
    make_event(5, "WatchEvent", THIRD, **SHIPBOT_ACTOR, **SITE_REPO, org_id=901),
    make_event(
        None, None, None, actor_id=None, actor_login=" ", repo_id=None, repo_name=None
    ),
]


def make_pull_request_json(event_id, created_at, action, number=7, merged=False):
    payload = {"action": action, "number": number, "pull_request": {"merged": merged}}
    return document(
        make_event(event_id, "PullRequestEvent", created_at), payload=payload
    )


RECORDS = [
    (
        1,
        utc("2024-03-01"),
        make_pull_request_json(1, "2024-01-06", "closed", merged=True),
    ),
    (2, utc("2024-03-02"), make_pull_request_json(20, FIRST, "opened")),
    (3, utc("2024-03-01"), make_pull_request_json(20, FIRST, "opened")),
    (
        4,
        utc("2024-03-01"),
        make_pull_request_json(21, "2024-01-07 00:01:30.9", "closed", merged=True),
    ),
    (5, utc("2024-03-01"), make_pull_request_json(22, SECOND, "opened", number=8)),
    (6, utc("2024-03-01"), make_pull_request_json(None, THIRD, "closed", number=8)),
    (7, utc("2024-03-02"), None),
]

EXPECTED = {
    "contributor_activity": [
        (10, "ada", 4, 2, 2, utc(FIRST), utc(THIRD), "PushEvent", False, True),
        (11, "ci[bot]", 1, 1, 1, utc(SECOND), utc(SECOND), "WatchEvent", True, True),
        (12, "ShipBot", 1, 1, 1, utc(THIRD), utc(THIRD), "WatchEvent", False, True),
    ],
    "repository_activity": [
        (100, "acme/core", 4, 2, 2, 0, 0, 2, 0, 1, utc(THIRD)),
        (101, "acme/site", 2, 2, 0, 0, 0, 2, 0, 0, utc(THIRD)),
    ],
    "organization_activity": [
        (900, "acme", 3, 2, 1, 33.33, 75),
        (901, None, 1, 1, 1, 0, 25),
    ],
    "top_people_by_id": [(1, 10, "ada", 3, 2), (2, 12, "ShipBot", 1, 1)],
    "daily_top_repositories": [
        (SUNDAY, 1, "acme/api", 3, 100, None),
        (MONDAY, 1, "acme/site", 2, 66.67, None),
        (MONDAY, 2, "acme/core", 1, 33.33, None),
    ],
    "top_contributors_per_repository": [
        (100, 1, 10, 3, 75, 2),
        (100, 2, 11, 1, 25, 2),
        (101, 1, 10, 1, 50, 2),
        (101, 2, 12, 1, 50, 2),
    ],
    "trending_repositories": [
        (date(2024, 1, 1), 1, 100, 1, 0, 1),
        (MONDAY, 1, 101, 2, 0, 2),
    ],
    "daily_summary": [(SUNDAY, 3, 2, 1, 2, 1, 3), (MONDAY, 3, 2, 2, 1, 0, 1)],
    "pull_request_merge_times": [
        (100, 7, utc(FIRST), utc("2024-01-07 00:01:30.9"), 90),
        (100, 8, utc(SECOND), None, None),
    ],
    "load_reconciliation": [
        (date(2024, 3, 1), 5, 0, 1, 1, 0, 3),
        (date(2024, 3, 2), 2, 1, 0, 0, 1, 0),
    ],
    "silver_quality_report": [
        *(
            (f"null_{name}", 1, 7, 14.29)
            for name in ("event_id", "event_type", "created_at")
        ),
        *(
            (name, 1, 7, 14.29)
            for name in ("null_actor_id", "null_repo_id", "repeated_event_id")
        ),
        *((name, 1, 7, 14.29) for name in ("blank_actor_login", "half_org")),
        ("future_created_at", 0, 7, 0),
    ],
    "cursor_backlog": [
        ("event_distribution", utc(SECOND), 3, 1, 2, 1, utc(THIRD), utc(THIRD)),
        ("top_actors", None, 0, 0, 0, 1, None, None),
        ("top_repos", utc(THIRD), 0, 3, 3, 1, None, None),
        ("temporal_patterns", utc("1970-01-01"), 6, 0, 0, 1, utc(FIRST), utc(THIRD)),
    ],
    "bot_rule_audit": [
        ("contains", 1, 0, 1, 1, 1),
        ("contains_any_case", 2, 0, 0, 1, 0),
        ("bracket_suffix", 1, 0, 1, 1, 1),
    ],
    "archive_coverage": [
        (utc("2024-02-29 05:00"), 2, 2, 2, "repeated"),
        (utc("2024-02-29 06:00"), 0, 0, 0, "skipped"),
        (utc("2024-02-29 07:00"), 1, 0, 0, "failed"),
        (utc("2024-02-29 08:00"), 2, 1, 1, "fetched"),
    ],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    fetch_runs = [
        ("30 05:05", 200),
        ("31 05:05", 200),
        ("29 07:05", None),
        ("29 08:05", 404),
    ]
    fetch_runs.append(("29 08:59", 200))
    cursors = {
        "event_distribution": SECOND,
        "top_actors": None,
        "top_repos": THIRD,
        "old": FIRST,
    }
    tables = {
        SILVER: EVENTS,
        BRONZE: RECORDS,
        CURSORS: [(name, utc(ts), utc(FIRST)) for name, ts in cursors.items()],
        ACTOR_LABELS: [(10, False), (11, True), (12, True), (99, True)],
        FETCH_RUNS: [
            (n, utc(f"2024-03-{time}"), status)
            for n, (time, status) in enumerate(fetch_runs)
        ],
    }
    path = tmp_path_factory.mktemp("reports")
    for table, rows in tables.items():
        write_parquet(path / f"{table.name}.parquet", table.schema, rows)
    return str(path)


@pytest.mark.parametrize("name", EXPECTED)
def test_report_returns_expected_rows(spark, folder, name):
    assert collect_multiset(QUERIES[name](spark, folder)) == collect_multiset(
        EXPECTED[name]
    )


def test_previous_rank_requires_consecutive_days(spark, tmp_path):
    rows = [make_event(at=f"2024-01-0{day}") for day in (1, 2, 4)] + [
        make_event(at="2024-01-02", **SITE_REPO)
    ] * 2
    write_parquet(tmp_path / f"{SILVER.name}.parquet", SILVER.schema, rows)
    rankings_df = QUERIES["daily_top_repositories"](spark, str(tmp_path)).filter(
        "repo_name = 'acme/api'"
    )
    assert collect_multiset(rankings_df, "rank", "previous_rank") == collect_multiset(
        [(1, None), (2, 1), (1, None)]
    )


def test_heatmap_groups_events_by_local_weekday_and_hour(spark, folder):
    heatmap_df = QUERIES["heatmap_by_time_zone"](spark, folder)
    cells_by_zone = {
        "America/Los_Angeles": [(7, 16), (1, 15), (1, 18)],
        "Europe/Berlin": [(1, 1), (2, 0), (2, 3)],
        "Asia/Kolkata": [(1, 5), (2, 5), (2, 7)],
    }
    counts = [(2, 0), (1, 1), (3, 0)]
    expected = [
        (zone, *cell, *n)
        for zone, cells in cells_by_zone.items()
        for cell, n in zip(cells, counts)
    ]
    assert heatmap_df.count() == 504 and collect_multiset(
        heatmap_df.filter("event_count > 0")
    ) == collect_multiset(expected)


def test_backfill_manifest_groups_missing_hours_into_gaps_within_range(spark, folder):
    start = utc("2024-01-07 22:00")
    midnight = utc("2024-01-08")
    end = utc("2024-01-08 03:00")
    assert collect_multiset(
        QUERIES["backfill_manifest"](spark, folder, start, end)
    ) == collect_multiset(
        [
            (start, "2024-01-07-22.json.gz", start, 1),
            (midnight, "2024-01-08-0.json.gz", midnight, 2),
            (utc("2024-01-08 01:00"), "2024-01-08-1.json.gz", midnight, 2),
            (end, "2024-01-08-3.json.gz", end, 1),
        ]
    )
