from __future__ import annotations

import shutil
from pathlib import Path

import pytest
from pyspark.sql.functions import col, expr

from forgelens.plans.cycle import Warehouse
from forgelens.plans.silver import (
    add_action,
    compact_silver,
    delete_events,
    load_new_deliveries,
    load_silver,
    repair_ids,
)
from forgelens.sources.catalog import CatalogTable
from forgelens.sources.scratch import stage
from forgelens.sources.silver_table import RANGE_BITS, RANGES, SilverTable, stage_batch
from forgelens.tables import BRONZE, PAYLOAD_COLUMN, SILVER
from tests.support import (
    RUN_TIME,
    collect_multiset,
    make_bronze_df,
    document,
    make_event,
    list_files,
    frame,
    reopen_in_new_catalog,
    collect_dict,
    get_executed_plan,
    find_shuffled_scans,
    make_silver_df,
    stopped_at,
    utc,
)

FIRST_BATCH = [document(make_event(1)), document(make_event(2)), None]
SECOND_BATCH = [
    document(make_event(2, actor_login="changed")),
    document(make_event(3, actor_login="first")),
    document(make_event(3, actor_login="second")),
    "not json",
]


@pytest.fixture
def silver(any_spark, tmp_path):
    silver = Warehouse(any_spark, str(tmp_path)).silver
    load_silver(silver, make_bronze_df(any_spark, FIRST_BATCH), RUN_TIME)
    return silver


@pytest.fixture
def empty(warehouse):
    return warehouse.silver


def load_ids(silver, *event_ids):
    bronze_df = make_bronze_df(
        silver.spark, [document(make_event(event_id)) for event_id in event_ids]
    )
    return load_silver(silver, bronze_df, RUN_TIME).appended


def test_load_deduplicates_by_id_and_quarantines_records_without_id(silver, tmp_path):
    bronze_df = make_bronze_df(silver.spark, SECOND_BATCH)
    result = load_silver(silver, bronze_df, RUN_TIME)
    assert (result.appended, result.quarantined) == (1, 1)
    assert collect_multiset(result.preview(), "event_id", "actor_login", "copies") == {
        (3, "first", 2): 1
    }
    logins = collect_dict(silver.read(), "event_id", "actor_login")
    assert logins == {1: "alice", 2: "alice", 3: "first"}
    assert collect_multiset(silver.quarantine.read(), PAYLOAD_COLUMN) == {
        ("not json",): 1
    }

    files_before = list_files(tmp_path)
    rerun = load_silver(silver, bronze_df, RUN_TIME)
    assert (rerun.appended, rerun.quarantined) == (0, 0) and rerun.rows.isEmpty()
    assert list_files(tmp_path) == files_before


def test_quarantine_keeps_distinct_payloads_when_feeds_share_record_ids(spark, empty):
    def load_and_count_quarantined(*payloads):
        bronze_df = frame(
            spark, BRONZE.schema, [(1, RUN_TIME, payload) for payload in payloads]
        )
        return load_silver(empty, bronze_df, RUN_TIME).quarantined

    assert [
        load_and_count_quarantined("first", "second"),
        load_and_count_quarantined("second", "third"),
    ] == [2, 1]
    assert collect_multiset(
        empty.quarantine.read(), PAYLOAD_COLUMN
    ) == collect_multiset([("first",), ("second",), ("third",)])


def test_keep_copies_appends_in_batch_duplicates_and_always_appends_null_ids(silver):
    bronze_df = make_bronze_df(silver.spark, SECOND_BATCH)
    appended_counts = [
        load_silver(silver, bronze_df, RUN_TIME, keep_copies=True).appended
        for _ in range(2)
    ]
    assert appended_counts == [3, 1]
    assert collect_multiset(silver.read(), "event_id") == {
        (1,): 1,
        (2,): 1,
        (3,): 2,
        (None,): 2,
    }


def test_empty_load_creates_table(spark, empty):
    assert load_silver(empty, make_bronze_df(spark, [None]), RUN_TIME).appended == 0
    assert spark.table(empty.events.name).schema[:10] == SILVER.schema


@pytest.mark.parametrize("keep_copies", [False, True])
@pytest.mark.parametrize(
    "stop",
    [
        (CatalogTable, "append"),
        (CatalogTable, "append", True),
        (SilverTable, "list_ids"),
    ],
)
def test_retry_after_interrupted_load_writes_each_row_exactly_once(
    spark, warehouse, stop, keep_copies
):
    load_ids(warehouse.silver, 2)
    with stopped_at(*stop):
        load_silver(
            warehouse.silver, make_bronze_df(spark, SECOND_BATCH), RUN_TIME, keep_copies
        )
    silver = reopen_in_new_catalog(warehouse).silver
    retry_batch = [*SECOND_BATCH, document(make_event(4))]
    assert silver.read().count() == 1
    load_silver(silver, make_bronze_df(spark, retry_batch), RUN_TIME, keep_copies)
    expected_ids = [2, 3, 4, 3, None] if keep_copies else [2, 3, 4]
    assert collect_multiset(silver.read(), "event_id") == collect_multiset(
        (event_id,) for event_id in expected_ids
    )
    assert silver.quarantine.read().count() == (not keep_copies) and not load_ids(
        silver, 2, 3, 4
    )


def test_task_failure_during_append_writes_no_rows(spark, empty):
    events_df = make_silver_df(
        spark, [make_event(n, at=f"2024-01-0{n}") for n in range(1, 9)]
    ).repartition(4)
    failing_df = events_df.withColumn(
        "org_id", expr("if(event_id < 8, 1, raise_error('lost'))")
    )
    with pytest.raises(Exception, match="lost"):
        empty.append(failing_df, RUN_TIME)
    assert spark.table(empty.events.name).isEmpty() and load_ids(empty, 1, 8) == 2


def test_next_load_recovers_partitions_missing_from_catalog(spark, warehouse):
    load_ids(warehouse.silver, 1)
    with stopped_at(CatalogTable, "append", after=True):
        reopen_in_new_catalog(warehouse).silver.append(
            make_silver_df(spark, [make_event(2, at=None)]), RUN_TIME
        )
    assert load_ids(warehouse.silver, 2, 3) == 1
    assert collect_multiset(warehouse.silver.read(), "event_id") == collect_multiset(
        [(1,), (2,), (3,)]
    )


def test_interleaved_loads_are_visible_across_catalogs(warehouse):
    silver = warehouse.silver
    other_silver = reopen_in_new_catalog(warehouse).silver
    other_range_id = 9 << RANGE_BITS
    assert [
        load_ids(silver, 1),
        load_ids(other_silver, 1, other_range_id),
        load_ids(silver, other_range_id, 2),
    ] == [1, 1, 1]
    compact_silver(other_silver)
    assert collect_multiset(silver.read(), "event_id") == collect_multiset(
        [(1,), (2,), (other_range_id,)]
    )
    assert len(silver.events.partitions()) == 1


def test_id_lookup_prunes_partitions_and_does_not_shuffle_index(silver):
    ids = [range_number << RANGE_BITS for range_number in (5, 6, 7, 5 + RANGES)] + [
        -7,
        -(2**63),
    ]
    assert [
        load_ids(silver, *ids[:3]),
        load_ids(silver, *ids),
        load_ids(silver, *ids),
    ] == [3, 3, 0]
    for path in Path(silver.ids.location.removeprefix("file:")).glob(
        "id_range=[06]/*.parquet"
    ):
        path.write_bytes(b"damaged on purpose")
    lookup_keys = [(ids[0],), (ids[0],), (ids[2] + 1,), (-7,), (None,)]
    matched_df = silver.stored_ids(
        stage_batch(frame(silver.spark, "event_id long", lookup_keys))
    )
    plan = get_executed_plan(matched_df)
    (index_scan,) = [line for line in plan.splitlines() if "silver_events_ids" in line]
    assert (
        "Bucketed: true" in index_scan
        and "id_range" in index_scan.partition("PartitionFilters")[2]
    )
    assert len(
        find_shuffled_scans(plan)
    ) == 1 and index_scan not in find_shuffled_scans(plan)
    assert collect_dict(matched_df, "event_id", "records") == {ids[0]: 2, -7: 1}


def test_id_compaction_preserves_bucketing_and_allows_further_loads(
    spark, warehouse, monkeypatch
):
    silver = warehouse.silver
    other_range_id = 9 << RANGE_BITS
    load_ids(silver, other_range_id, *range(20))
    load_ids(silver, *range(20, 40))
    with stopped_at(CatalogTable, "append"):
        load_ids(silver, 99)
    # Resizing the cluster must not change the bucket count of an existing table.
    monkeypatch.setattr("forgelens.sources.store.default_buckets", lambda spark: 5)
    assert [silver.compact_ids(), silver.compact_ids()] == [1, 0]
    assert collect_multiset(silver.ids.read(), "event_id") == collect_multiset(
        (event_id,) for event_id in (other_range_id, *range(40))
    )
    assert (
        len(collect_multiset(silver.ids.read(), "_metadata.file_path"))
        == silver.ids.buckets + 1
    )

    unused_partitions = [
        folder for folder in silver.unused_folders() if "id_range" in folder
    ]
    assert unused_partitions == [f"{silver.ids.location}/id_range=0"]
    for path in Path(unused_partitions[0].removeprefix("file:")).glob("*.parquet"):
        path.write_bytes(b"damaged on purpose")
    assert load_ids(silver, other_range_id, 99, *range(45)) == 6
    assert (
        load_ids(
            reopen_in_new_catalog(warehouse).silver, other_range_id, 99, *range(46)
        )
        == 1
    )


def test_repair_indexes_ids_inserted_by_sql_without_shuffling_index(spark, empty):
    load_ids(empty, 1)
    values_sql = ", ".join(
        f"({event_id}, {empty.last_load()})" for event_id in (1, 2, 2, -3, "NULL")
    )
    spark.sql(
        f"INSERT INTO {empty.events.name} (event_id, load_id) VALUES {values_sql}"
    )
    plan = get_executed_plan(empty.unlisted_ids(stage_batch(empty.read())))
    assert "silver_events_ids" in plan and "silver_events_ids" not in "".join(
        find_shuffled_scans(plan)
    )
    assert [repair_ids(empty), repair_ids(empty), load_ids(empty, 1, 2, -3, 4)] == [
        2,
        0,
        1,
    ]


def test_silver_copied_without_id_index_rejects_loads_until_repaired(
    spark, empty, tmp_path
):
    load_ids(empty, 1, 9 << RANGE_BITS)
    ignore_id_index = shutil.ignore_patterns("*_ids")
    shutil.copytree(tmp_path / "warehouse", tmp_path / "copy", ignore=ignore_id_index)
    silver_copy = Warehouse(spark, str(tmp_path / "copy")).silver
    with pytest.raises(RuntimeError, match="repair"):
        load_ids(silver_copy, 1)
    with stopped_at(SilverTable, "list_ids", after=True):
        repair_ids(silver_copy)
    with pytest.raises(RuntimeError, match="repair"):
        load_ids(silver_copy, 1)
    assert [repair_ids(silver_copy), load_ids(silver_copy, 1, 2, 9 << RANGE_BITS)] == [
        0,
        1,
    ]


def test_historical_events_are_imported_once_after_interrupted_load(spark, empty):
    historical_df = make_silver_df(spark, [make_event(1), make_event(9, at=None)])
    bronze_df = make_bronze_df(spark, FIRST_BATCH)
    with stopped_at(SilverTable, "list_ids"):
        load_silver(empty, bronze_df, RUN_TIME, earlier=historical_df)
    assert [
        load_silver(empty, bronze_df, RUN_TIME, earlier=historical_df).appended
        for _ in range(2)
    ] == [1, 0]
    assert collect_multiset(empty.read(), "event_id") == collect_multiset(
        [(1,), (2,), (9,)]
    )


@pytest.mark.parametrize("after", [False, True])
def test_rows_inserted_by_sql_survive_compaction_and_interrupted_import(
    spark, warehouse, after
):
    load_ids(warehouse.silver, 1)
    spark.sql(
        f"INSERT INTO {warehouse.silver.events.name} (event_id) VALUES (2), (3), (NULL)"
    )
    compact_silver(warehouse.silver)
    with stopped_at(CatalogTable, "rewrite", after):
        load_ids(warehouse.silver, 3, 4)
    silver = reopen_in_new_catalog(warehouse).silver
    assert load_ids(silver, 3, 4) == 1
    expected = collect_multiset((event_id,) for event_id in (1, 2, 3, 4, None))
    assert (
        collect_multiset(silver.read(), "event_id")
        == collect_multiset(silver.events.read(), "event_id")
        == expected
    )


def test_incremental_load_reads_bronze_from_inclusive_high_watermark(spark, empty):
    def load_deliveries(*deliveries):
        records = [
            (event_id, utc(ingested_at), document(make_event(event_id)))
            for event_id, ingested_at in deliveries
        ]
        return load_new_deliveries(
            empty, frame(spark, BRONZE.schema, records), RUN_TIME
        ).appended

    initial_batch = [(1, "2024-03-01"), (2, "2024-03-02")]
    assert [
        load_deliveries(*initial_batch),
        load_deliveries(),
        load_deliveries(*initial_batch),
    ] == [2, 0, 0]
    before_watermark = (3, "2024-03-01")
    at_watermark = (4, "2024-03-02")
    load_deliveries(*initial_batch, before_watermark, at_watermark, (5, "2024-03-03"))
    assert collect_multiset(empty.read(), "event_id") == collect_multiset(
        [(1,), (2,), (4,), (5,)]
    )


@pytest.mark.parametrize(
    "stop", [None, (CatalogTable, "rewrite"), (SilverTable, "unlist_ids")]
)
def test_id_can_be_reloaded_after_all_its_rows_are_deleted(spark, warehouse, stop):
    other_range_id = 9 << RANGE_BITS
    is_faulty = col("event_type") == "Faulty"
    rows = [make_event(event_id, "Faulty") for event_id in (1, 2, other_range_id, None)]
    rows += [make_event(2, at="2024-01-01"), make_event(3, kind=None)]
    warehouse.silver.start_from(make_silver_df(spark, rows))
    if stop:
        with stopped_at(*stop):
            delete_events(warehouse.silver, is_faulty)
    else:
        assert [delete_events(warehouse.silver, is_faulty) for _ in range(2)] == [4, 0]
    silver = reopen_in_new_catalog(warehouse).silver
    if stop == (CatalogTable, "rewrite"):
        assert load_ids(
            silver, 1, 2, 3, other_range_id
        ) == 0 and silver.read().count() == len(rows)
    else:
        assert [
            load_ids(table, 1, 2, 3, other_range_id)
            for table in (silver, warehouse.silver)
        ] == [2, 0]
        event_types = collect_dict(silver.read(), "event_id", "event_type")
        assert event_types == {
            1: "PushEvent",
            2: "PushEvent",
            3: None,
            other_range_id: "PushEvent",
        }


def test_loaded_at_increases_when_run_time_is_unchanged(spark, empty):
    for event_id in (1, 2):
        load_silver(
            empty, make_bronze_df(spark, [document(make_event(event_id))]), RUN_TIME
        )
    loaded_at_by_id = collect_dict(empty.read(), "event_id", "loaded_at")
    assert RUN_TIME == loaded_at_by_id[1] < loaded_at_by_id[2]


def test_compaction_keeps_first_loaded_version_and_moves_null_ids_to_unidentified(
    spark, empty
):
    later_load_time = utc("2024-02-02")
    rows = [
        make_event(1, kind=None),
        make_event(1, kind="WatchEvent"),
        make_event(1, kind="WatchEvent", loaded_at=later_load_time),
        make_event(1, kind="AnyEvent", loaded_at=later_load_time),
        make_event(2, at=None),
        make_event(None),
    ]
    original_df = spark.read.parquet(
        empty.start_from(make_silver_df(spark, rows)).events.location
    )
    with stopped_at(CatalogTable, "rewrite"):
        compact_silver(empty)
    compacted_df = stage(compact_silver(empty)).frame
    assert collect_dict(
        compacted_df, "event_id", "event_type", "copies", "versions"
    ) == {
        1: ("WatchEvent", 4, 3),
        2: ("PushEvent", 1, 1),
    }
    assert empty.unidentified.read().count() == 1 and original_df.count() == len(rows)
    assert collect_multiset(compact_silver(empty), *SILVER.columns) == collect_multiset(
        compacted_df, *SILVER.columns
    )
    assert empty.unidentified.read().count() == 1


def test_action_comes_from_latest_bronze_record_and_persists_after_its_removal(
    silver, tmp_path
):
    payloads = [
        document(make_event(1), payload={"action": action})
        for action in ("opened", "closed")
    ]
    payloads.append(document(make_event(9), payload={"action": "unknown to silver"}))
    expected = {1: (True, "closed"), 2: (False, None)}
    for batch in (payloads, payloads, []):
        enriched_df = add_action(silver, make_bronze_df(silver.spark, batch))
        assert collect_dict(enriched_df, "event_id", "matched", "action") == expected
    compact_silver(silver)
    silver = reopen_in_new_catalog(Warehouse(silver.spark, str(tmp_path))).silver
    assert collect_dict(silver.read(), "event_id", "matched", "action") == expected
