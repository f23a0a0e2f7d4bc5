"""Tests for reports on small datasets with hand-computed expected results."""

from __future__ import annotations

from datetime import date

import pytest

from forgelens.operators.joins import HOT_KEY_ROWS_SETTING
from forgelens.operators.sessions import sessions
from forgelens.reports import contributors, payloads, quality, repositories, timeline
from forgelens.session import with_settings
from tests.support import (
    collect_multiset,
    make_bronze_df,
    document,
    make_event,
    collect_dict,
    make_silver_df,
    utc,
)


def january(day):
    """Return a date in January 2024. The month starts on a Monday."""
    return date(2024, 1, day)


def make_activity_df(spark, days_by_actor):
    rows = [
        make_event(at=f"2024-01-{day:02d} 23:30", actor_id=actor)
        for actor, days in days_by_actor.items()
        for day in days
    ]
    return make_silver_df(
        spark, [*rows, make_event(at=None, actor_id=99), make_event(actor_id=None)]
    )


def test_longest_streaks_breaks_ties_by_earliest_start(spark):
    streaks_df = contributors.longest_streaks(
        make_activity_df(spark, {1: [1, 3, 4, 4, 8, 9], 2: [5]})
    )
    assert collect_multiset(streaks_df) == collect_multiset(
        [(1, 3, 2, january(3)), (2, 1, 1, january(5))]
    )


def test_weekly_growth_counts_new_retained_returning_and_lapsed_actors(spark):
    growth_df = contributors.weekly_growth(
        make_activity_df(spark, {1: [1, 8, 15], 2: [7, 15], 3: [14, 29]})
    )
    assert collect_multiset(growth_df) == collect_multiset(
        [
            (january(1), 2, 2, 0, 0, 0),
            (january(8), 2, 1, 1, 0, 1),
            (january(15), 2, 0, 1, 1, 1),
            (january(29), 1, 0, 0, 1, 0),
        ]
    )


def test_rolling_active_counts_distinct_actors_in_trailing_windows(spark):
    rolling_df = contributors.rolling_active(
        make_activity_df(spark, {1: [1], 2: [1, 7, 8], 3: [28, 29]})
    )
    assert collect_dict(
        rolling_df, "event_date", "active_1d", "active_7d", "active_28d"
    ) == {
        january(1): (2, 2, 2),
        january(7): (1, 2, 2),
        january(8): (1, 1, 2),
        january(28): (1, 1, 3),
        january(29): (1, 1, 2),
    }


def test_weekly_retention_tracks_cohorts_from_first_active_week(spark):
    retention_df = contributors.weekly_retention(
        make_activity_df(spark, {1: [1, 2, 15], 2: [7], 3: [8]})
    )
    assert collect_multiset(retention_df) == collect_multiset(
        [
            (january(1), 0, 2, 2, 100.0),
            (january(1), 2, 1, 2, 50.0),
            (january(8), 0, 1, 1, 100.0),
        ]
    )


def test_gap_of_exactly_30_minutes_does_not_split_session(spark):
    repo_by_time = {"10:00:00": 1, "10:30:00": 2, "10:45:00": 1, "11:15:01": None}
    rows = [
        make_event(at=f"2024-01-01 {time}", repo_id=repo)
        for time, repo in repo_by_time.items()
    ]
    sessions_df = sessions(
        make_silver_df(spark, [*rows, make_event(at=None), make_event(actor_id=None)])
    )
    assert collect_dict(
        sessions_df,
        "session_no",
        "started_at",
        "ended_at",
        "event_count",
        "repositories",
    ) == {
        1: (utc("2024-01-01 10:00"), utc("2024-01-01 10:45"), 3, 2),
        2: (utc("2024-01-01 11:15:01"), utc("2024-01-01 11:15:01"), 1, 0),
    }


@pytest.mark.parametrize(
    "hot_rows", ["1000", "50", "1"], ids=["none_busy", "one_busy", "all_busy"]
)
def test_sessions_handle_nulls_and_duplicates_with_and_without_hot_keys(
    spark, hot_rows
):
    def collect_sessions(rows):
        events_df = with_settings(
            make_silver_df(spark, rows), {HOT_KEY_ROWS_SETTING: hot_rows}
        )
        return collect_multiset(sessions(events_df))

    start = "1969-12-31 23:45"
    end = "1970-01-01 00:15"
    after_gap = "1970-01-01 00:45:00.000001"
    events_by_actor = {
        1: [
            (start, 5),
            (start, 5),
            (start, None),
            (end, 4),
            (after_gap, 5),
            (after_gap, 4),
        ],
        2: [(after_gap, None), (after_gap, None), (None, 4)],
        3: [(None, 4)],
        None: [(start, 4)] * 6,
    }
    rows = [
        make_event(at=ts, actor_id=actor, repo_id=repo)
        for actor in events_by_actor
        for ts, repo in events_by_actor[actor]
    ]
    assert collect_sessions(rows) == collect_multiset(
        [
            (1, 1, utc(start), utc(end), 4, 2),
            (1, 2, utc(after_gap), utc(after_gap), 2, 2),
            (2, 1, utc(after_gap), utc(after_gap), 2, 0),
        ]
    )
    assert not collect_sessions([])


def test_bus_factor_is_fewest_contributors_covering_half_of_pushes(any_spark):
    push_counts = {100: {1: 3, 2: 2, 3: 1}, 200: {1: 1, 2: 1, 3: 1, 4: 1, 5: 1}}
    rows = [
        make_event(repo_id=repo, actor_id=actor)
        for repo, counts in push_counts.items()
        for actor, count in counts.items()
        for _ in range(count)
    ]
    ignored_rows = [
        make_event(kind="WatchEvent", actor_id=6),
        make_event(actor_id=7, actor_login="ci[bot]"),
    ]
    bus_factors_df = repositories.bus_factors(
        make_silver_df(any_spark, rows + ignored_rows)
    )
    assert collect_multiset(bus_factors_df) == collect_multiset(
        [(100, 3, 6, 1), (200, 5, 5, 3)]
    )


def test_name_history_starts_new_period_when_rename_is_reverted(any_spark):
    names = [
        ("10:00", "a"),
        ("10:20", "b"),
        ("10:20", "c"),
        ("11:10", "b"),
        ("13:00", "a"),
    ]
    rows = [make_event(at=f"2024-01-01 {time}", repo_name=name) for time, name in names]
    rows += [
        make_event(at="2024-01-02", repo_id=200, repo_name="x"),
        make_event(repo_name=None),
    ]
    start, renamed_at, reverted_at = (
        utc(f"2024-01-01 {time}") for time in ("10:00", "10:20", "13:00")
    )
    assert collect_multiset(
        repositories.name_history(make_silver_df(any_spark, rows))
    ) == collect_multiset(
        [
            (100, 1, "a", start, renamed_at),
            (100, 2, "b", renamed_at, reverted_at),
            (100, 3, "a", reverted_at, None),
            (200, 1, "x", utc("2024-01-02"), None),
        ]
    )


def test_cube_counts_distinct_actors_per_grouping_set(spark):
    rows = [
        make_event(at="2024-01-01", org_id=5),
        make_event(at="2024-01-08"),
        make_event(at="2024-01-08", kind=None, actor_id=11, actor_login="ci[bot]"),
    ]
    cube = set(collect_multiset(timeline.filter_cube(make_silver_df(spark, rows))))
    assert {row for row in cube if row[0] in (0, 7, 11, 13, 14, 15)} == {
        (0, january(1), "PushEvent", False, True, 1, 1),
        (0, january(8), "PushEvent", False, False, 1, 1),
        (0, january(8), None, True, False, 1, 1),
        (7, january(1), None, None, None, 1, 1),
        (7, january(8), None, None, None, 2, 2),
        (11, None, "PushEvent", None, None, 2, 1),
        (11, None, None, None, None, 1, 1),
        (13, None, None, False, None, 2, 1),
        (13, None, None, True, None, 1, 1),
        (14, None, None, None, True, 1, 1),
        (14, None, None, None, False, 2, 2),
        (15, None, None, None, None, 3, 2),
    }


def test_anomaly_baseline_is_median_of_at_least_two_prior_weeks(spark):
    counts = {1: {9: 1, 10: 4, 11: 2}, 8: {9: 3, 10: 4, 11: 2}, 15: {9: 5, 11: 4}}
    rows = [
        make_event(at=f"2024-01-{day:02d} {hour:02d}:30")
        for day, hourly_counts in counts.items()
        for hour, count in hourly_counts.items()
        for _ in range(count)
    ]
    anomalies_df = timeline.volume_anomalies(make_silver_df(spark, rows))
    stats_by_hour = collect_dict(
        anomalies_df, "hour_start", "event_count", "baseline", "status"
    )
    assert len(stats_by_hour) == 72 and stats_by_hour[utc("2024-01-08 09:00")] == (
        3,
        None,
        "unknown",
    )
    assert [
        stats_by_hour[utc(f"2024-01-15 {hour:02d}:00")] for hour in (9, 10, 11, 12)
    ] == [
        (5, 2.0, "spike"),
        (0, 4.0, "drop"),
        (4, 2.0, "normal"),
        (0, 0.0, "normal"),
    ]


def test_late_events_use_high_watermark_of_prior_loads(any_spark):
    second_load_time = utc("2024-02-02")
    timestamps = [
        "2024-01-01 12:00:01",
        "2024-01-01 12:00",
        "2024-01-01 11:59",
        "2024-01-01 11:00",
        None,
    ]
    rows = [
        make_event(at="2024-01-01 12:00"),
        *[make_event(at=ts, loaded_at=second_load_time) for ts in timestamps],
    ]
    audit_df = quality.late_events(make_silver_df(any_spark, rows))
    assert collect_dict(audit_df, "loaded_at", *audit_df.columns[2:]) == {
        utc("2024-02-01"): (1, 0, 0, 0, None),
        second_load_time: (1, 1, 2, 1, 3600),
    }


def test_duplicates_conflict_on_differing_or_missing_values(any_spark):
    rows = [
        make_event(1),
        make_event(1),
        make_event(2),
        make_event(2, actor_login="bob"),
        make_event(3),
        make_event(3, org_id=5),
    ]
    rows += [make_event(4), make_event(None), make_event(None, kind="WatchEvent")]
    conflicts = collect_multiset(
        quality.conflicting_copies(make_silver_df(any_spark, rows))
    )
    assert len(conflicts) == 8
    assert {row for row in conflicts if row[1]} == {
        ("actor_login", 1, 3),
        ("org_id", 1, 3),
    }


def test_shared_names_reports_names_used_by_multiple_ids(spark):
    rows = [
        make_event(),
        make_event(),
        make_event(),
        make_event(actor_id=11),
        make_event(actor_id=None),
    ]
    rows.append(make_event(actor_id=12, actor_login="Alice"))
    assert collect_multiset(quality.shared_names(make_silver_df(spark, rows))) == {
        ("actors", "alice", 2, 4, 75.0): 1
    }


def test_issue_resolution_time_uses_first_close_after_open(any_spark):
    issue_events = [
        (1, "closed", 9),
        (1, "opened", 10),
        (1, "closed", 12),
        (1, "closed", 13),
    ]
    issue_events += [(2, "opened", 11), (3, "closed", 11)]
    documents = [
        document(
            make_event(kind="IssuesEvent", at=f"2024-01-01 {hour:02d}:00"),
            payload={"action": action, "issue": {"number": number}},
        )
        for number, action, hour in issue_events
    ]
    assert collect_multiset(
        payloads.resolution_times(make_bronze_df(any_spark, documents))
    ) == collect_multiset(
        [
            (100, 1, utc("2024-01-01 10:00"), utc("2024-01-01 12:00"), 7200),
            (100, 2, utc("2024-01-01 11:00"), None, None),
        ]
    )


def test_commit_volume_deduplicates_pushes_and_counts_distinct_authors(spark):
    def make_push_json(event_id, size, *emails):
        commits = [{"author": {"email": email}} for email in emails]
        return document(
            make_event(event_id), payload={"size": size, "commits": commits}
        )

    # Synthetic email addresses.
    ann = "ann@example.org"
    bo = "bo@example.org"
    cy = "cy@example.org"
    documents = [
        make_push_json(1, 30, ann, ann, bo),
        make_push_json(1, 99, cy),
        make_push_json(2, 1, bo),
        make_push_json(3, 0),
        "{",
    ]
    assert collect_multiset(
        payloads.commit_volume(make_bronze_df(spark, documents))
    ) == {(100, 3, 31, 4, 2): 1}
