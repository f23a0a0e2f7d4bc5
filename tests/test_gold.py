from __future__ import annotations

from datetime import timedelta

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from forgelens.functions.times import EPOCH
from forgelens.operators.id_sets import ID_SETS
from forgelens.operators.summary import headline_totals, unpivot_metrics
from forgelens.plans import gold
from forgelens.plans.arrivals import (
    DAILY_COUNTS,
    DAILY_SKETCHES,
    update_daily_counts,
    update_daily_sketches,
)
from forgelens.plans.gold import (
    GoldOptions,
    rebuild_gold,
    refresh_gold,
    refresh_summary,
)
from forgelens.reports.estimates import weekly_reach
from forgelens.sources.store import Run, Store
from forgelens.tables import (
    ACTOR_COUNTS,
    CURSORS,
    EVENT_DISTRIBUTION,
    SUMMARY,
    TIME_COUNTS,
    TOP_ACTORS,
    TOP_REPOS,
)
from tests.support import (
    RUN_TIME,
    collect_multiset,
    make_event,
    collect_dict,
    get_executed_plan,
    find_shuffled_scans,
    make_silver_df,
    utc,
)

ACME_ORG = {"org_id": 900, "org_login": "acme"}
NOTES_REPO = {"repo_id": 101, "repo_name": "abbott/notes"}
SITE_REPO = {"repo_id": 102, "repo_name": "alice/site"}
FIRST_BATCH = [
    make_event(1, "PushEvent", "2024-01-07 00:00:00", **ACME_ORG),
    make_event(
        2,
        "PushEvent",
        "2024-01-07 00:59:59",
        actor_id=11,
        actor_login="ci[bot]",
        **ACME_ORG,
    ),
    make_event(
        3,
        "CreateEvent",
        "2024-01-08 09:00",
        actor_id=12,
        actor_login="abbott",
        **NOTES_REPO,
    ),
    make_event(
        4,
        "WatchEvent",
        "2024-01-13 23:00",
        actor_id=13,
        actor_login="DeployBot",
        **ACME_ORG,
    ),
    make_event(5, "CreateEvent", "2024-01-13 23:30", **SITE_REPO),
    make_event(6, "PushEvent", "2024-01-13 23:30", **SITE_REPO),
]
NEXT_LOAD = {"loaded_at": utc("2024-02-02")}
SECOND_BATCH = [
    make_event(7, "PushEvent", "2024-01-14 01:00", **NEXT_LOAD),
    make_event(8, "PushEvent", "2024-01-13 23:30", **NEXT_LOAD),
    make_event(9, "WatchEvent", "2024-01-09 12:00", **NEXT_LOAD),
    make_event(10, None, "2024-01-14 02:00", **NEXT_LOAD),
]
NEXT_RUN_TIME = RUN_TIME + timedelta(hours=1)


def refresh(store, rows, run_time=RUN_TIME, only=(gold.EVENT_TYPES,), **options):
    silver_df = make_silver_df(store.spark, rows)
    return refresh_gold(store, silver_df, run_time, GoldOptions(**options), only)


def read_distribution(store):
    return collect_multiset(
        store.read(EVENT_DISTRIBUTION), "event_type", "event_count", "percentage"
    )


def cursors(store):
    return collect_dict(store.read(CURSORS), "table_name", "last_processed_timestamp")


def test_initial_refresh_creates_all_tables(store):
    refresh(store, FIRST_BATCH, only=None)
    assert collect_dict(store.read(SUMMARY), "metric_name", "value", "percentage") == {
        "Total Events": (6, None),
        "Distinct Actors": (4, None),
        "Distinct Repositories": (3, None),
        "Create Events": (2, None),
        "Bot Actors (Distinct)": (2, 50.0),
        "Bot Events (Total)": (2, 33.33),
        "Org Actors (Distinct)": (3, 75.0),
        "Org Events (Total)": (3, 50.0),
    }
    assert read_distribution(store) == collect_multiset(
        [("PushEvent", 3, 50.0), ("CreateEvent", 2, 33.33), ("WatchEvent", 1, 16.67)]
    )
    assert collect_dict(
        store.read(TOP_ACTORS), "rank", "actor_login", "percentage_of_total"
    ) == {
        1: ("alice", 50.0),
        2: ("DeployBot", 16.67),
        3: ("abbott", 16.67),
        4: ("ci[bot]", 16.67),
    }
    assert collect_dict(store.read(TOP_REPOS), "rank", "repo_name", "event_count") == {
        1: ("acme/api", 3),
        2: ("alice/site", 2),
        3: ("abbott/notes", 1),
    }
    assert collect_multiset(
        store.read(TIME_COUNTS), *TIME_COUNTS.columns[:4]
    ) == collect_multiset([(0, 1, "Sun", 2), (9, 2, "Mon", 1), (23, 7, "Sat", 3)])
    assert cursors(store) == dict.fromkeys(gold.COUNTER_NAMES, utc("2024-01-13 23:30"))


def test_event_time_cursors_skip_late_events_and_rebuild_recovers_them(spark, store):
    refresh(store, FIRST_BATCH)
    assert refresh(store, FIRST_BATCH + SECOND_BATCH, NEXT_RUN_TIME).added == {
        "event_distribution": 2
    }
    assert read_distribution(store) == collect_multiset(
        [
            ("PushEvent", 4, 50.0),
            ("CreateEvent", 2, 25.0),
            ("WatchEvent", 1, 12.5),
            (None, 1, 12.5),
        ]
    )
    last_updated = collect_dict(
        store.read(EVENT_DISTRIBUTION), "event_type", "last_updated"
    )
    assert (last_updated["PushEvent"], last_updated["CreateEvent"]) == (
        NEXT_RUN_TIME,
        RUN_TIME,
    )

    for _ in range(2):
        rebuild_gold(
            store, make_silver_df(spark, FIRST_BATCH + SECOND_BATCH), NEXT_RUN_TIME
        )
        counts = collect_dict(
            store.read(EVENT_DISTRIBUTION), "event_type", "event_count"
        )
        assert counts == {"PushEvent": 5, "CreateEvent": 2, "WatchEvent": 2, None: 1}


@pytest.mark.parametrize("count_late_events", [False, True])
def test_low_cardinality_counters_and_cursors_share_one_scan(
    spark, store, count_late_events
):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    silver_df = make_silver_df(spark, FIRST_BATCH)
    options = GoldOptions(count_late_events=count_late_events)
    rebuild_gold(
        store, silver_df.mapInArrow(count_rows, silver_df.schema), RUN_TIME, options
    )
    # The other three scans are for actor logins, repository names and the summary.
    assert rows_read.value == 4 * len(FIRST_BATCH)


@pytest.mark.parametrize(
    ("count_late_events", "latest"), [(False, "2024-01-14"), (True, "2024-02-02")]
)
def test_full_refresh_counts_duplicates_and_null_types_but_only_events_after_epoch(
    store, count_late_events, latest
):
    def refresh_all(rows):
        result = refresh(store, rows, only=None, count_late_events=count_late_events)
        return set(result.added.values())

    included = [
        make_event(1),
        make_event(1),
        make_event(2, None, "2024-01-14"),
        make_event(3, at="2024-01-04"),
    ]
    # The two non-null timestamps fall in the same hours of the week as included events.
    excluded = [
        make_event(4, at=at, **NEXT_LOAD) for at in ("1969-12-28", "1970-01-01", None)
    ]
    assert refresh_all([]) == {0}
    assert cursors(store) == dict.fromkeys(gold.COUNTER_NAMES, EPOCH)
    assert [refresh_all(included + excluded), refresh_all(included + excluded)] == [
        {4},
        {0},
    ]
    assert read_distribution(store) == collect_multiset(
        [("PushEvent", 3, 75.0), (None, 1, 25.0)]
    )
    assert collect_multiset(
        store.read(TIME_COUNTS), *TIME_COUNTS.columns[:4]
    ) == collect_multiset([(0, 1, "Sun", 3), (0, 5, "Thu", 1)])
    assert cursors(store) == dict.fromkeys(gold.COUNTER_NAMES, utc(latest))


def test_each_counter_resumes_from_its_own_cursor(store):
    refresh(store, [make_event(1)])
    added = refresh(
        store, [make_event(1), make_event(2, at="2024-01-14")], only=None
    ).added
    assert added == dict.fromkeys(gold.COUNTER_NAMES, 2) | {"event_distribution": 1}


def test_load_time_cursors_count_late_events_once(store):
    for rows in (FIRST_BATCH, FIRST_BATCH + SECOND_BATCH, FIRST_BATCH + SECOND_BATCH):
        refresh(store, rows, count_late_events=True)
    counts = collect_dict(store.read(EVENT_DISTRIBUTION), "event_type", "event_count")
    assert counts == {"PushEvent": 5, "CreateEvent": 2, "WatchEvent": 2, None: 1}
    assert cursors(store) == {"event_distribution": NEXT_LOAD["loaded_at"]}
    with pytest.raises(ValueError, match="rebuild gold"):
        refresh(store, FIRST_BATCH)


@pytest.mark.parametrize(
    ("one_row_per_key", "expected"),
    [(True, {(None, 2, 100.0): 1}), (False, {(None, 1, None): 2})],
)
def test_null_keys_merge_into_one_row_or_one_row_per_run(
    store, one_row_per_key, expected
):
    rows = [make_event(1, None, "2024-01-01"), make_event(2, None, "2024-01-02")]
    for snapshot in (rows[:1], rows):
        refresh(store, snapshot, one_row_per_key=one_row_per_key)
    assert read_distribution(store) == expected


@pytest.mark.parametrize(
    ("keep_all_counts", "second", "third"),
    [
        (True, [("c", 6, 40.0), ("a", 5, 33.33)], [("c", 6, 40.0), ("a", 5, 33.33)]),
        (False, [("a", 5, 41.67), ("b", 4, 33.33)], [("a", 5, 55.56), ("b", 4, 44.44)]),
    ],
)
def test_leaderboard_is_exact_only_with_keep_all_counts(
    store, keep_all_counts, second, third
):
    first_day = [
        make_event(actor_login=login, at="2024-01-01") for login in "aaaaabbbbccc"
    ]
    both_days = first_day + [make_event(actor_login="c", at="2024-01-02")] * 3
    first = [("a", 5, 41.67), ("b", 4, 33.33)]
    for snapshot, expected in (
        (first_day, first),
        (both_days, second),
        (both_days, third),
    ):
        refresh(
            store,
            snapshot,
            only=[gold.ACTORS],
            keep_all_counts=keep_all_counts,
            board_size=2,
        )
        leaderboard = collect_dict(
            store.read(TOP_ACTORS), "rank", *TOP_ACTORS.columns[1:4]
        )
        assert leaderboard == dict(enumerate(expected, 1))


def test_cursor_is_monotonic_and_never_null(store):
    excluded = [make_event(at=None), make_event(at="1970-01-01")]
    assert refresh(store, excluded).added == {"event_distribution": 0}
    assert cursors(store) == {"event_distribution": EPOCH}
    for snapshot in ([make_event(at="2024-01-02")], [make_event(at="2024-01-01")], []):
        refresh(store, snapshot)
        assert cursors(store) == {"event_distribution": utc("2024-01-02")}


def test_future_dated_event_logs_warning_and_causes_later_loads_to_be_skipped(
    store, caplog
):
    rows = [make_event(at="2031-01-01"), make_event(at="2024-02-02", **NEXT_LOAD)]
    added = [
        refresh(store, snapshot).added["event_distribution"]
        for snapshot in (rows[:1], rows)
    ]
    assert added == [1, 0] and "an event dated 2031-01-01" in caplog.text


def test_retry_after_failed_cursor_write_does_not_double_count(store, monkeypatch):
    refresh(store, FIRST_BATCH)
    original_replace, written_tables = Run.replace, []

    def fail_on_cursor_write(run, table, rows, **metrics):
        if table is CURSORS:
            raise RuntimeError("stopped")
        written_tables.append(table)
        return original_replace(run, table, rows, **metrics)

    before = read_distribution(store)
    with monkeypatch.context() as patched, pytest.raises(RuntimeError, match="stopped"):
        patched.setattr(Run, "replace", fail_on_cursor_write)
        refresh(store, FIRST_BATCH + SECOND_BATCH)
    assert EVENT_DISTRIBUTION in written_tables and read_distribution(store) == before
    assert refresh(store, FIRST_BATCH + SECOND_BATCH).totals == {
        "event_distribution": 8
    }


@settings(
    max_examples=4,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.tuples(st.integers(1, 9), st.sampled_from(["a", "A", "", None])), min_size=15
    ),
    st.lists(st.integers(1, 9), min_size=2, max_size=2),
)
def test_batches_split_by_event_time_match_single_load(
    spark, tmp_path_factory, logins, cutoffs
):
    store = Store(spark, str(tmp_path_factory.mktemp("gold")))
    for cutoff in [*sorted(cutoffs), 9]:
        snapshot = [
            make_event(at=f"2024-01-0{day}", actor_login=login)
            for day, login in logins
            if day <= cutoff
        ]
        refresh(store, snapshot, only=[gold.ACTORS])
    expected = collect_multiset(login for _, login in logins)
    assert (
        collect_dict(store.read(ACTOR_COUNTS), "actor_login", "event_count") == expected
    )


def test_incremental_summary_matches_full_recompute_when_accounts_change_groups(
    any_spark, tmp_path
):
    store = Store(any_spark, str(tmp_path))
    changes = [
        make_event(11, actor_login="alice-bot", **NEXT_LOAD),
        make_event(None, actor_id=12, repo_id=10, **ACME_ORG, **NEXT_LOAD),
        make_event(
            12, actor_id=None, actor_login="bot", repo_id=None, **ACME_ORG, **NEXT_LOAD
        ),
    ]
    reloaded = [
        {**row, "loaded_at": utc("2024-02-03")} for row in FIRST_BATCH + changes
    ]
    for rows in (
        [],
        FIRST_BATCH,
        FIRST_BATCH + changes,
        *[FIRST_BATCH + changes + reloaded] * 2,
    ):
        silver_df = make_silver_df(any_spark, rows)
        refresh_summary(
            store, silver_df, RUN_TIME, GoldOptions(incremental_summary=True)
        )
        expected_df = unpivot_metrics(headline_totals(silver_df))
        assert collect_multiset(
            store.read(SUMMARY), *expected_df.columns
        ) == collect_multiset(expected_df)


def test_id_sets_are_exact_for_boundary_ids_and_store_one_row_per_range(spark, store):
    boundary_ids = [
        -(2**63),
        -32769,
        -32768,
        -32767,
        -1,
        0,
        1,
        32767,
        32768,
        32769,
        2**63 - 1,
    ]
    first_batch = [
        make_event(actor_id=id_, repo_id=id_, actor_login="bot")
        for id_ in boundary_ids[::2]
    ]
    second_batch = [
        make_event(actor_id=id_, repo_id=~id_, **ACME_ORG, **NEXT_LOAD)
        for id_ in boundary_ids
    ]
    second_batch += [
        make_event(actor_id=id_, repo_id=id_, **NEXT_LOAD) for id_ in range(2, 3000)
    ]
    for rows in (first_batch, first_batch + second_batch):
        silver_df = make_silver_df(spark, rows)
        refresh_summary(
            store, silver_df, RUN_TIME, GoldOptions(incremental_summary=True)
        )
        expected_df = unpivot_metrics(headline_totals(silver_df))
        assert collect_multiset(
            store.read(SUMMARY), *expected_df.columns
        ) == collect_multiset(expected_df)
    assert collect_multiset(store.read(ID_SETS), "is_actor") == {
        (True,): 6,
        (False,): 5,
    }


@pytest.mark.parametrize("one_row_per_key", [True, False])
def test_merge_shuffles_only_new_counts(any_spark, tmp_path, one_row_per_key):
    store = Store(any_spark, str(tmp_path))
    options = {"one_row_per_key": one_row_per_key}
    logins = [None, *(f"user{i}" for i in range(40))]
    rows = [
        make_event(actor_login=login, at=f"2024-01-0{day}")
        for day in (1, 2)
        for login in logins
    ]
    for snapshot in (rows[:41], rows):
        refresh(store, snapshot, only=[gold.ACTORS], **options)
        # One file for each of the three buckets, and possibly one for the null key.
        assert len(store.read(ACTOR_COUNTS).inputFiles()) in (3, 4)
    null_key_rows = [(None, 2)] if one_row_per_key else [(None, 1)] * 2
    expected = collect_multiset([*null_key_rows, *((login, 2) for login in logins[1:])])
    assert (
        collect_multiset(store.read(ACTOR_COUNTS), "actor_login", "event_count")
        == expected
    )

    new_events_df = make_silver_df(any_spark, rows)
    merged_df, _ = gold.merge_counter_state(
        store.begin(), gold.ACTORS, new_events_df, RUN_TIME, GoldOptions(**options)
    )
    assert "Bucketed: true" in get_executed_plan(merged_df) and not find_shuffled_scans(
        get_executed_plan(merged_df)
    )


def test_daily_counts_include_late_events_once(spark, store):
    with_late_event = [*FIRST_BATCH[:2], make_event(**NEXT_LOAD)]
    for rows in (FIRST_BATCH[:2], with_late_event, with_late_event):
        update_daily_counts(store, make_silver_df(spark, rows))
    assert collect_multiset(store.read(DAILY_COUNTS)) == {
        (utc("2024-01-07").date(), "PushEvent", 3, 1, 2): 1
    }


def test_daily_sketch_updates_are_idempotent_and_count_distinct_ids(spark, store):
    both_loads = [
        make_event(),
        make_event(**NEXT_LOAD),
        make_event(actor_id=11, repo_id=None, **NEXT_LOAD),
    ]
    for rows in ([], both_loads[:1], both_loads, both_loads):
        update_daily_sketches(store, make_silver_df(spark, rows))
    reach_df = weekly_reach(store.read(DAILY_SKETCHES))
    assert collect_multiset(reach_df) == {
        (utc("2024-01-01").date(), "PushEvent", 3, 2, 1): 1
    }
