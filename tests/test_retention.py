from __future__ import annotations

import pytest

from forgelens.plans.cycle import update_gold
from forgelens.plans.gold import COUNTERS, GoldOptions, rebuild_gold
from forgelens.plans.retention import expire_silver, read_history
from forgelens.plans.silver import load_silver
from forgelens.sources.catalog import CatalogTable
from forgelens.sources.store import Run
from forgelens.tables import SILVER, SUMMARY
from tests.awkward import generate_edge_case_tables
from tests.support import (
    RUN_TIME,
    collect_multiset,
    make_bronze_df,
    document,
    make_event,
    reopen_in_new_catalog,
    make_silver_df,
    stopped_at,
    utc,
)

ROWS = generate_edge_case_tables()[SILVER.name][1]


def snapshot_gold_tables(gold):
    tables = {
        SUMMARY,
        *(table for counter in COUNTERS for table in (counter.counts, counter.result)),
    }
    run = gold.begin()
    return {
        table.name: collect_multiset(run.read(table).drop("last_updated"))
        for table in tables
    }


def count_events_before(cutoff):
    return sum(
        row["created_at"] is not None and row["created_at"] < cutoff for row in ROWS
    )


@pytest.mark.parametrize("incremental", [False, True])
def test_silver_expiry_does_not_change_gold(spark, warehouse, store, incremental):
    options = GoldOptions(incremental_summary=incremental, count_late_events=True)
    silver = warehouse.silver.start_from(make_silver_df(spark, ROWS))
    first_cutoff = utc("2024-01-29")
    second_cutoff = utc("2024-02-04 01:00")
    expired_counts = [
        expire_silver(silver, cutoff, RUN_TIME)
        for cutoff in (first_cutoff, second_cutoff, second_cutoff)
    ]
    assert expired_counts == [
        count_events_before(first_cutoff),
        count_events_before(second_cutoff) - count_events_before(first_cutoff),
        0,
    ]
    assert spark.table(silver.events.name).count() == len(ROWS) - count_events_before(
        second_cutoff
    )
    update_gold(warehouse, RUN_TIME, options, rebuild=True)

    late_event = make_event(10**9, at="2020-01-01", actor_id=-1, actor_login="late bot")
    redelivered = [
        document(row) for row in [*ROWS, late_event] if row["event_id"] is not None
    ]
    assert (
        load_silver(silver, make_bronze_df(spark, redelivered), RUN_TIME).appended == 1
    )
    update_gold(warehouse, RUN_TIME, options)
    rebuild_gold(store, make_silver_df(spark, [*ROWS, late_event]), RUN_TIME)
    assert snapshot_gold_tables(warehouse.gold) == snapshot_gold_tables(store)


@pytest.mark.parametrize("stop", [(Run, "publish"), (CatalogTable, "rewrite")])
def test_interrupted_expiry_does_not_lose_or_double_count_rows(
    spark, warehouse, store, stop
):
    rows = [
        make_event(1, at="2024-01-01"),
        make_event(2, at="2024-01-02 12:00"),
        make_event(3, at="2024-01-05"),
    ]
    silver = warehouse.silver.start_from(
        make_silver_df(spark, [*rows, make_event(4, at=None)])
    )
    with stopped_at(*stop):
        expire_silver(silver, utc("2024-01-02 12:00"), RUN_TIME)
    silver = reopen_in_new_catalog(warehouse).silver
    load_silver(
        silver,
        make_bronze_df(spark, [document(make_event(5, at="2024-01-01"))]),
        RUN_TIME,
    )

    def rebuild_and_get_totals():
        refresh = rebuild_gold(
            store, silver.read(), RUN_TIME, history=read_history(silver)
        )
        return set(refresh.totals.values())

    assert rebuild_and_get_totals() == {4}
    expire_silver(silver, utc("2024-01-02 12:00"), RUN_TIME)
    assert rebuild_and_get_totals() == {4} and collect_multiset(
        silver.events.read(), "event_id"
    ) == collect_multiset([(2,), (3,), (4,)])
    assert not any("2024-01-05" in folder for folder in silver.unused_folders())
