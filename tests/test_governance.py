"""Tests for the quality gate, account purges and out-of-range timestamps, using hand-written rows."""

from __future__ import annotations

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from forgelens.plans import gate, purge
from forgelens.plans.cycle import publish_dashboard, load_new_records, update_gold
from forgelens.plans.gold import rebuild_gold, refresh_gold, reset_cursors
from forgelens.plans.purge import purge_accounts
from forgelens.plans.reporting import refresh_reports
from forgelens.plans.retention import expire_silver
from forgelens.plans.silver import add_action, compact_silver, load_silver
from forgelens.queries.governance import gated_gold_refresh
from forgelens.sources.store import Store
from forgelens.streaming.gold import LIVE_COUNTERS, counters_job
from forgelens.tables import ACTOR_COUNTS, PAYLOAD_COLUMN, SILVER, TYPE_COUNTS
from tests.support import (
    RUN_TIME,
    collect_multiset,
    make_bronze_df,
    document,
    make_event,
    frame,
    reopen_in_new_catalog,
    collect_dict,
    make_silver_df,
    stopped_at,
    utc,
    write_parquet,
)


def test_quality_gate_publishes_holds_and_quarantines_events(spark, store, tmp_path):
    passing_batch = [make_event(n) for n in range(19)] + [make_event(None)]
    failing_batch = [
        make_event(30, "ForkEvent"),
        make_event(31, None),
        make_event(32, at="2031-01-01"),
    ]
    rows = passing_batch + [
        {**row, "loaded_at": utc("2024-02-02")} for row in failing_batch
    ]
    write_parquet(tmp_path / "silver_events.parquet", SILVER.schema, rows)
    cursor = utc("2024-01-07")
    assert collect_multiset(
        gated_gold_refresh(spark, str(tmp_path))
    ) == collect_multiset(
        [
            ("PushEvent", 19, 0, 2, 100, cursor),
            ("ForkEvent", 0, 1, 0, 0, cursor),
            (None, 0, 0, 1, 0, cursor),
        ]
    )
    with pytest.raises(ValueError, match="repo_id"):
        gate.rebuild_gated_gold(
            store, store, make_silver_df(spark, rows).drop("repo_id"), RUN_TIME
        )


def find_files_containing(warehouse, *search_terms):
    """Return the Parquet files that would survive expiry and contain any of the search terms."""
    unused_prefixes = tuple(
        folder.removeprefix("file:") + "/" for folder in warehouse.unused_folders()
    )
    retained_files = [
        path
        for path in Path(warehouse.root).rglob("*.parquet")
        if not str(path).startswith(unused_prefixes)
    ]
    text_by_path = {
        path: str(pq.ParquetFile(path).read().to_pylist()) for path in retained_files
    }
    return [
        path
        for path, text in text_by_path.items()
        if any(term in text for term in search_terms)
    ]


def test_purge_removes_account_from_all_tables_panels_and_retained_files(
    spark, warehouse
):
    mallory = {"actor_id": 987654321, "actor_login": "mallory"}
    initial_rows = [
        make_event(None, **mallory),
        make_event(7, at="2023-01-01", **mallory),
        make_event(8, at="2024-01-02"),
    ]
    silver = warehouse.silver.start_from(make_silver_df(spark, initial_rows))
    rows = [
        make_event(1),
        make_event(2, actor_id=987654321),
        make_event(3, **mallory),
        make_event(None, **mallory),
    ]
    warehouse.bronze.append(
        make_bronze_df(spark, [*map(document, rows), "not json", None]), "feed", 0
    )
    warehouse.bronze.append(make_bronze_df(spark, [document(make_event(4))]), "feed", 1)
    load_new_records(warehouse, RUN_TIME)
    compact_silver(silver)
    update_gold(warehouse, RUN_TIME)
    expire_silver(silver, utc("2024-01-01"), RUN_TIME)
    publish_dashboard(warehouse)
    refresh_reports(warehouse, ["contributor_activity"])
    purge_ids_df = frame(spark, "actor_id long", [(987654321,), (99,)])
    warehouse.reports.replace_results({"automation_scores": purge_ids_df})
    assert len(find_files_containing(warehouse, "mallory", "987654321")) > 10

    with stopped_at(purge, "update_gold"):
        purge_accounts(warehouse, purge_ids_df, RUN_TIME)
    rewritten_files = set(Path(warehouse.root).glob("*/_rewrites/**/*.parquet"))
    assert {path.parent.name for path in rewritten_files} >= {
        "batch_no=0",
        "event_date=2024-01-07",
    }
    assert "feed=feed/batch_no=1" not in " ".join(map(str, rewritten_files))
    warehouse = reopen_in_new_catalog(warehouse)
    assert not any(purge_accounts(warehouse, purge_ids_df, RUN_TIME).values())
    assert set(Path(warehouse.root).glob("*/_rewrites/**/*.parquet")) == rewritten_files

    assert not find_files_containing(warehouse, "mallory", "987654321")
    assert not load_silver(warehouse.silver, warehouse.bronze.read(), RUN_TIME).appended
    assert warehouse.bronze.read().count() == 4
    assert collect_dict(
        warehouse.gold.read(ACTOR_COUNTS), "actor_login", "event_count"
    ) == {"alice": 3}
    assert collect_multiset(warehouse.dashboard.table("total_contributors")) == {
        (1,): 1
    }


def test_gold_jobs_handle_event_in_year_10000(spark, warehouse):
    far_future_payload = json.dumps(
        {"id": 2, "type": "PushEvent", "created_at": "9999-12-31T23:59:59-05:00"}
    )
    payloads_df = make_bronze_df(
        spark, [document(make_event(1)), far_future_payload]
    ).select(PAYLOAD_COLUMN)
    load_silver(warehouse.silver, payloads_df, RUN_TIME)
    gold = warehouse.gold
    silver_df = compact_silver(warehouse.silver)
    for job in (refresh_gold, refresh_gold, reset_cursors, rebuild_gold):
        job(gold, silver_df, RUN_TIME)
        assert collect_dict(gold.read(TYPE_COUNTS), "event_type", "event_count") == {
            "PushEvent": 2
        }


def test_silver_rewrites_are_visible_only_to_new_streams(spark, warehouse, tmp_path):
    def count_streamed_pushes(stream_name):
        store = Store(spark, f"{tmp_path}/{stream_name}")
        result = counters_job(silver.events.stream(store), store).catch_up()
        return collect_dict(result.read(LIVE_COUNTERS), "item", "event_count")[
            "PushEvent"
        ]

    silver = warehouse.silver
    bronze_df = make_bronze_df(spark, [document(make_event(n)) for n in (1, 2, 2)])
    load_silver(silver, bronze_df, RUN_TIME, keep_copies=True)
    assert count_streamed_pushes("running") == 3
    add_action(silver, bronze_df)
    compact_silver(silver)
    assert (count_streamed_pushes("running"), count_streamed_pushes("new")) == (3, 2)
    load_silver(silver, make_bronze_df(spark, [document(make_event(3))]), RUN_TIME)
    compact_silver(silver)
    assert (count_streamed_pushes("running"), count_streamed_pushes("new")) == (4, 3)


def test_batch_number_is_not_reused_after_purge_empties_batch(spark, warehouse):
    warehouse.bronze.append(
        make_bronze_df(spark, [document(make_event(None))]), "feed", 0
    )
    load_new_records(warehouse, RUN_TIME)
    removed_counts = purge_accounts(
        warehouse, frame(spark, "actor_id long", [(10,)]), RUN_TIME
    )
    assert (removed_counts["bronze"], removed_counts["quarantine"]) == (1, 1)
    assert warehouse.bronze.last_batches() == {"feed": 0}
    assert load_new_records(warehouse, RUN_TIME) is None

    load_silver(warehouse.silver, make_bronze_df(spark, ["a later reject"]), RUN_TIME)
    quarantine = reopen_in_new_catalog(warehouse).silver.quarantine
    assert collect_multiset(quarantine.read(), PAYLOAD_COLUMN, "batch_no") == {
        ("a later reject", 2): 1
    }
    assert find_files_containing(warehouse, "a later reject")
