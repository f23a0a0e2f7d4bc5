"""Tests for physical plan properties that affect job scalability."""

from __future__ import annotations

import pytest

from forgelens.operators.counters import count_by
from forgelens.operators.cursors import LOAD_TIME, events_after
from forgelens.operators.joins import HOT_KEY_ROWS_SETTING, find_matching_rows
from forgelens.operators.parsing import parse_events
from forgelens.operators.sessions import sessions
from forgelens.operators.summary import headline_totals, unpivot_metrics
from forgelens.queries.catalog import QUERIES
from forgelens.queries.common import read_bronze_events, silver_events
from forgelens.session import with_settings
from forgelens.sources.scratch import stage
from tests.support import make_event, get_executed_plan, make_silver_df, utc


def test_cursor_filter_supports_pruning_and_predicate_pushdown(spark, warehouse):
    events_df = make_silver_df(spark, [make_event(at="2024-01-01"), make_event()])
    silver_df = warehouse.silver.start_from(events_df).read()
    load_time_plan = get_executed_plan(events_after(silver_df, 12345, LOAD_TIME))
    assert "> 12345)" in load_time_plan.partition("PartitionFilters")[2]
    plan = get_executed_plan(
        count_by(events_after(silver_df, utc("2024-01-05 12:00")), "event_type")
    )
    assert ">= 2024-01-05)" in plan.partition("PartitionFilters")[2]
    assert "GreaterThan(created_at" in plan.partition("PushedFilters")[2]
    assert "ReadSchema: struct<event_type:string,created_at:timestamp>" in plan


def test_small_batch_uses_broadcast_join_against_unbucketed_table(spark, sample_dir):
    batch = stage(make_silver_df(spark, [make_event(5), make_event(9)]))
    existing_df = silver_events(spark, sample_dir).select("event_id")
    plan = get_executed_plan(find_matching_rows(existing_df, batch, ["event_id"]))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_json_is_parsed_once_with_downstream_filters(spark, sample_dir):
    events_df = parse_events(read_bronze_events(spark, sample_dir))
    assert (
        get_executed_plan(events_df.dropna(subset=["event_id", "created_at"])).count(
            "from_json"
        )
        == 1
    )


def test_summary_scans_silver_once(spark, sample_dir):
    plan = get_executed_plan(
        unpivot_metrics(headline_totals(silver_events(spark, sample_dir)))
    )
    assert plan.count("FileScan") == 1


def test_sessionization_without_hot_keys_shuffles_once(spark, sample_dir):
    plan = get_executed_plan(QUERIES["contributor_sessions"](spark, sample_dir))
    assert [plan.count(node) for node in ("FileScan", "Exchange", "Sort [")] == [
        1,
        1,
        2,
    ]


def test_sessionization_scans_hot_keys_separately(spark, tmp_path):
    rows = [make_event(actor_id=7)] * 5 + [make_event(actor_id=8)]
    make_silver_df(spark, rows).write.parquet(f"{tmp_path}/silver_events.parquet")
    events_df = with_settings(
        silver_events(spark, str(tmp_path)), {HOT_KEY_ROWS_SETTING: "40"}
    )
    scans = [
        line
        for line in get_executed_plan(sessions(events_df)).splitlines()
        if "FileScan" in line
    ]
    assert ["Not(EqualTo(actor_id,7))" in scan for scan in scans] == [
        True,
        False,
        False,
    ]
    assert all("EqualTo(actor_id,7)" in scan for scan in scans)


def test_event_shares_skip_distinct_aggregations(spark, sample_dir):
    assert "Expand" not in get_executed_plan(
        QUERIES["panel_bot_org_events"](spark, sample_dir)
    )


def test_leaderboard_applies_limit_before_ranking(spark, sample_dir):
    plan = get_executed_plan(QUERIES["panel_top_contributors"](spark, sample_dir))
    assert plan.index("Window") < plan.index("TakeOrderedAndProject(limit=10")


@pytest.mark.parametrize(
    "name",
    [
        "daily_top_repositories",
        "top_contributors_per_repository",
        "trending_repositories",
    ],
)
def test_window_group_limit_is_applied_before_shuffle(spark, sample_dir, name):
    lines = get_executed_plan(QUERIES[name](spark, sample_dir)).splitlines()
    assert any("WindowGroupLimit" in line and "Partial" in line for line in lines)


def test_full_ranking_avoids_single_partition_exchange(spark, sample_dir):
    assert "SinglePartition" not in get_executed_plan(
        QUERIES["repo_full_ranking"](spark, sample_dir)
    )
