"""Tests for the silver and gold tables registered in the Spark catalog."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from forgelens.operators.cursors import events_after
from forgelens.plans.gold import ACTORS, merge_counter_state, rebuild_gold, refresh_gold
from forgelens.plans.named_gold import PANEL_SQL, STATE_TABLES, VIEWS
from forgelens.plans.named_silver import load_catalog_silver
from forgelens.sources.files import FileSystem
from forgelens.tables import ACTOR_COUNTS, EVENT_COLUMNS, PAYLOAD_COLUMN, SILVER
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


@pytest.fixture
def db(warehouse):
    return warehouse.database.name


def load(spark, db, *rows):
    payloads_df = make_bronze_df(spark, map(document, rows)).select(PAYLOAD_COLUMN)
    payloads_df.createOrReplaceTempView(f"{db}_bronze")
    return load_catalog_silver(spark, f"{db}_bronze", f"{db}.silver", RUN_TIME)


def days(spark, num_days):
    return make_silver_df(
        spark, [make_event(n, at=f"2024-01-{n:02d}") for n in range(1, num_days + 1)]
    )


def count_visible_events(spark, db):
    """Return the distinct event counts reported by the gold views."""
    count_exprs = dict.fromkeys(VIEWS, "sum(event_count)")
    count_exprs["summary_metrics"] = "max(value)"
    count_exprs["counted_until"] = (
        "max(unix_seconds(last_processed_timestamp)) div 86400 - 19722"
    )
    queries = [f"SELECT {expr} FROM {db}.{name}" for name, expr in count_exprs.items()]
    return {row[0] for row in spark.sql(" UNION ALL ".join(queries)).collect()}


def test_load_creates_partitioned_silver_and_reports_appended_rows(spark, db, tmp_path):
    first = load(spark, db, *[make_event(n, at=f"2024-01-0{n}") for n in range(1, 8)])
    assert (first.created_table, first.appended, first.preview().count()) == (
        True,
        7,
        5,
    )
    assert spark.table(f"{db}.silver").schema[:10] == SILVER.schema
    second = load(
        spark, db, make_event(7), make_event(8), make_event(8), make_event(None)
    )
    assert (second.created_table, second.appended) == (False, 3)
    assert collect_multiset(second.preview(), "event_id") == collect_multiset(
        [(8,), (8,), (None,)]
    )
    assert first.rows.count() == 7

    files_before = list_files(tmp_path)
    third = load(spark, db, make_event(8))
    assert (
        not third.appended
        and third.preview().isEmpty()
        and list_files(tmp_path) == files_before
    )
    plan = get_executed_plan(
        events_after(spark.table(f"{db}.silver"), utc("2024-01-05 12:00"))
    )
    assert (
        ">= 2024-01-05)"
        in plan.partition("PartitionFilters")[2].partition("PushedFilters")[0]
    )

    spark.sql(f"DROP TABLE {db}.silver")
    reloads = [load(spark, db, make_event(9)), load(spark, db, make_event(8))]
    assert [(result.created_table, result.appended) for result in reloads] == [
        (True, 1),
        (False, 1),
    ]


def test_sql_inserted_events_are_not_reloaded_and_are_counted_in_gold(
    spark, warehouse, db
):
    assert load(spark, db).created_table
    for ids in ((1, 2), (4, 5)):
        values_sql = ", ".join(
            f"({event_id}, 'Inserted', TIMESTAMP '2024-01-0{event_id} 12:00:00Z')"
            for event_id in ids
        )
        spark.sql(
            f"INSERT INTO {db}.silver (event_id, event_type, created_at) VALUES {values_sql}"
        )
        result = load(spark, db, make_event(ids[1]), make_event(ids[1] + 1))
        assert result.appended == 1 and collect_multiset(
            result.preview(), "event_id"
        ) == {(ids[1] + 1,): 1}
    assert collect_multiset(
        spark.table(f"{db}.silver"), "event_id"
    ) == collect_multiset((event_id,) for event_id in range(1, 7))
    refresh_gold(warehouse.gold, spark.table(f"{db}.silver"), RUN_TIME)
    counts = collect_dict(
        spark.table(f"{db}.event_distribution"), "event_type", "event_count"
    )
    assert counts == {"Inserted": 4, "PushEvent": 2}


def test_load_appends_to_unpartitioned_silver_and_propagates_errors(
    spark, db, tmp_path
):
    with pytest.raises(AnalysisException):
        load_catalog_silver(spark, f"{db}.missing", f"{db}.silver", RUN_TIME)
    assert not spark.catalog.tableExists(f"{db}.silver")
    make_silver_df(spark, [make_event(1)]).select(
        *EVENT_COLUMNS[::-1]
    ).write.saveAsTable(f"{db}.silver")
    result = load(spark, db, make_event(1), make_event(2))
    assert result.appended == 1 and collect_multiset(result.preview(), "event_id") == {
        (2,): 1
    }
    assert collect_dict(spark.table(f"{db}.silver"), "event_id", "repo_id") == {
        1: 100,
        2: 100,
    }

    for path in tmp_path.glob("warehouse/silver/*.parquet"):
        path.write_bytes(b"damaged on purpose")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        load(spark, db, make_event(3))
    spark.range(1).write.saveAsTable(f"{db}.silver", mode="overwrite")
    with pytest.raises(ValueError, match="event_id"):
        load(spark, db, make_event(3))


def test_refreshed_views_are_visible_across_sessions(spark, warehouse, db):
    reader_session = spark.newSession()
    for num_days, job in ((2, refresh_gold), (3, refresh_gold), (1, rebuild_gold)):
        job(warehouse.gold, days(spark, num_days), RUN_TIME)
        assert count_visible_events(reader_session, db) == {num_days}
        top_contributors_df = reader_session.table(f"{db}.panel_top_contributors")
        assert collect_dict(top_contributors_df, "actor_login", "event_count") == {
            "alice": num_days
        }
    assert all(spark.table(f"{db}.panel_{name}").count() for name in PANEL_SQL)
    reopened = reopen_in_new_catalog(warehouse)
    reopened.register()
    assert count_visible_events(spark, reopened.database.name) == {1}


def test_interrupted_refresh_leaves_all_views_on_previous_run(
    spark, warehouse, db, monkeypatch
):
    refresh_gold(warehouse.gold, days(spark, 1), RUN_TIME)
    with stopped_at(FileSystem, "rename"):
        refresh_gold(warehouse.gold, days(spark, 2), RUN_TIME)
    assert count_visible_events(spark, db) == {1}

    original_sql = SparkSession.sql
    for fail_at in range(len(STATE_TABLES) + 1):
        alter_counter = iter(range(len(STATE_TABLES) + 1))

        def failing_sql(session, query):
            if query.startswith("ALTER") and next(alter_counter) == fail_at:
                raise RuntimeError("stopped")
            return original_sql(session, query)

        with monkeypatch.context() as patched, pytest.raises(
            RuntimeError, match="stopped"
        ):
            patched.setattr(SparkSession, "sql", failing_sql)
            refresh_gold(warehouse.gold, days(spark, 2), RUN_TIME)
        assert count_visible_events(spark, db) == {1}
    assert set(
        refresh_gold(warehouse.gold, days(spark, 3), RUN_TIME).added.values()
    ) == {1}
    assert count_visible_events(spark, db) == {3}


def test_counters_are_recomputed_after_sql_reset_from_another_session(
    spark, warehouse, db
):
    refresh_gold(warehouse.gold, days(spark, 5), RUN_TIME)
    assert spark.table(f"{db}.type_counts").count() == 1
    other_session = spark.newSession()
    other_session.sql(f"TRUNCATE TABLE {db}.type_counts")
    other_session.sql(f"DROP TABLE {db}.repo_counts")
    other_session.sql(
        f"""INSERT OVERWRITE {db}.gold_cursors
        SELECT * FROM {db}.counted_until WHERE table_name IN ('top_actors', 'temporal_patterns')
        UNION ALL SELECT 'event_distribution', TIMESTAMP '2024-01-03 00:00:00Z', now()"""
    )
    assert count_visible_events(spark, db) == {5}
    refresh = refresh_gold(warehouse.gold, days(spark, 5), RUN_TIME)
    assert list(refresh.added.values()) == [2, 0, 5, 0]
    assert collect_multiset(
        spark.table(f"{db}.event_distribution"), "event_count", "percentage"
    ) == {(2, 100): 1}
    assert collect_multiset(spark.table(f"{db}.repo_counts"), "event_count") == {
        (5,): 1
    }
    merged_df, is_bucketed = merge_counter_state(
        warehouse.gold.begin(), ACTORS, days(spark, 1), RUN_TIME
    )
    assert is_bucketed and not find_shuffled_scans(get_executed_plan(merged_df))


def test_refresh_increments_externally_created_counter_table(
    spark, warehouse, db, tmp_path
):
    frame(spark, ACTOR_COUNTS.schema, [("alice", 10, RUN_TIME)]).write.saveAsTable(
        f"{db}.actor_counts"
    )
    files_before = list_files(tmp_path)
    for num_days in (1, 2):
        refresh_gold(warehouse.gold, days(spark, num_days), RUN_TIME)
        assert collect_multiset(spark.table(f"{db}.actor_counts"), "event_count") == {
            (10 + num_days,): 1
        }
    assert files_before < list_files(tmp_path)
