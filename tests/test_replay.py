"""Tests for updating gold after a deletion: replay from an earlier run if safe, otherwise rebuild."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from forgelens.plans.arrivals import DAILY_COUNTS, DAILY_SKETCHES
from forgelens.plans.cycle import update_daily_tables, update_gold
from forgelens.plans.gold import GoldOptions
from forgelens.plans.replay import find_replay_base
from forgelens.plans.retention import expire_silver
from forgelens.plans.silver import delete_events
from forgelens.sources.files import FileSystem
from tests.support import (
    RUN_TIME,
    make_event,
    reopen_in_new_catalog,
    collect_dict,
    make_silver_df,
    stopped_at,
    utc,
)

LATE_EVENT_OPTIONS = GoldOptions(incremental_summary=True, count_late_events=True)


def load_and_refresh(warehouse, *ids, options=LATE_EVENT_OPTIONS):
    """Load one event per ID, each with a distinct actor, and update gold."""
    rows = [
        make_event(n, at=f"2024-01-0{n}", actor_id=n, actor_login=f"user{n}")
        for n in ids
    ]
    warehouse.silver.append(make_silver_df(warehouse.spark, rows), RUN_TIME)
    return update_gold(warehouse, RUN_TIME, options)


def delete(warehouse, event_id):
    assert delete_events(warehouse.silver, col("event_id") == event_id) == 1


def assert_gold_counts(warehouse, *ids):
    def read_table(name):
        return warehouse.spark.table(f"{warehouse.database.name}.{name}")

    for name in ("top_actors", "actor_counts"):
        assert collect_dict(read_table(name), "actor_login", "event_count") == {
            f"user{n}": 1 for n in ids
        }
    summary = collect_dict(read_table("summary_metrics"), "metric_name", "value")
    assert summary["Total Events"] == summary["Distinct Actors"] == len(ids)


def test_replay_removes_deleted_events_without_reading_earlier_loads(warehouse):
    load_and_refresh(warehouse, 1)
    first_load_files = list(
        Path(warehouse.root).glob("silver_events/load_id=*/*/*.parquet")
    )
    load_and_refresh(warehouse, 2, 3)
    delete(warehouse, 2)
    (path,), original_bytes = first_load_files, first_load_files[0].read_bytes()
    path.write_bytes(b"damaged on purpose")
    with stopped_at(FileSystem, "rename"):
        update_gold(warehouse, RUN_TIME, LATE_EVENT_OPTIONS)
    assert_gold_counts(warehouse, 1, 2, 3)

    warehouse = reopen_in_new_catalog(warehouse)
    assert set(load_and_refresh(warehouse, 4, 5).added.values()) == {3}
    assert_gold_counts(warehouse, 1, 3, 4, 5)
    assert update_gold(warehouse, RUN_TIME, LATE_EVENT_OPTIONS) is None

    # Run 2 predates event 5 but includes deleted event 2, so it cannot be the replay base.
    path.write_bytes(original_bytes)
    delete(warehouse, 5)
    assert find_replay_base(warehouse.gold, warehouse.silver) == 1
    first_run_dir = warehouse.gold.run_folder(1)
    assert [
        first_run_dir in warehouse.unused_folders(runs_to_keep)
        for runs_to_keep in (2, 3)
    ] == [True, False]


@pytest.mark.parametrize("between", ["edit", "rebuild", "expiry"])
def test_gold_is_rebuilt_when_replay_base_is_invalid(spark, warehouse, between):
    load_and_refresh(warehouse, 3)
    if between == "edit":
        spark.sql(f"TRUNCATE TABLE {warehouse.database.name}.actor_counts")
    load_and_refresh(warehouse, 1, 4)
    if between == "rebuild":
        update_gold(warehouse, RUN_TIME, LATE_EVENT_OPTIONS, rebuild=True)
    if between == "expiry":
        expire_silver(warehouse.silver, utc("2024-01-02"), RUN_TIME)
    delete(warehouse, 4)
    assert set(
        update_gold(warehouse, RUN_TIME, LATE_EVENT_OPTIONS).counted_from.values()
    ) == {0}
    assert_gold_counts(warehouse, 1, 3)


def test_gold_with_event_time_cursors_is_rebuilt_after_deletion(warehouse):
    load_and_refresh(warehouse, 1, 2, options=GoldOptions())
    delete(warehouse, 2)
    update_gold(warehouse, RUN_TIME)
    assert_gold_counts(warehouse, 1)
    assert warehouse.gold.run_folder(1) in warehouse.unused_folders(keep_gold_runs=9)


def test_daily_tables_count_reloaded_events_once_and_retain_expired_days(
    spark, warehouse
):
    def load_and_update_daily(*events):
        rows = [
            make_event(event_id, at=day and f"2024-01-0{day}")
            for event_id, day in events
        ]
        warehouse.silver.append(make_silver_df(spark, rows), RUN_TIME)
        update_daily_tables(warehouse)

    load_and_update_daily((1, 1), (2, 2), (3, 2), (4, 3), (5, None), (6, 4))
    expire_silver(warehouse.silver, utc("2024-01-02"), RUN_TIME)
    load_and_update_daily((7, 1))
    assert delete_events(warehouse.silver, col("event_id").isin(2, 4, 5, 7)) == 4
    update_daily_tables(warehouse)
    load_and_update_daily((2, 2), (5, None))
    for table, null_date_counts in ((DAILY_COUNTS, {None: 1}), (DAILY_SKETCHES, {})):
        counts_df = warehouse.reports.read(table).withColumn("day", F.day("event_date"))
        assert collect_dict(counts_df, "day", "event_count") == {
            1: 2,
            2: 2,
            4: 1,
            **null_date_counts,
        }
