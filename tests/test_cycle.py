from __future__ import annotations

import gzip
from pathlib import Path

import pytest

from forgelens import cli
from forgelens.plans import cycle
from forgelens.plans.arrivals import DAILY_COUNTS
from forgelens.plans.bronze import UNPACKED_LINES
from forgelens.plans.cycle import Warehouse, run_cycle
from forgelens.plans.gold import GoldOptions
from forgelens.plans.reporting import REPORTS
from forgelens.plans.retention import expire_silver
from forgelens.queries.catalog import QUERIES
from forgelens.sources.staged_csv import write_staged_csv
from forgelens.sources.store import Store
from forgelens.streaming.gold import LIVE_LEADERBOARDS
from forgelens.streaming.silver import open_streamed_silver
from forgelens.tables import (
    ACTOR_LABELS,
    DOWNLOADS,
    EVENT_DISTRIBUTION,
    PAYLOAD_COLUMN,
    TYPE_COUNTS,
)
from tests.support import (
    RUN_TIME,
    collect_multiset,
    make_bronze_df,
    document,
    make_event,
    list_files,
    reopen_in_new_catalog,
    collect_dict,
    make_silver_df,
    utc,
    write_archive,
    write_parquet,
)


def write_event_archive(landing_dir, name, *rows):
    write_archive(landing_dir, f"{name}.json.gz", map(document, rows))


def read_panel(warehouse, name):
    return warehouse.dashboard.table(name)


def type_counts(warehouse):
    return collect_dict(
        warehouse.gold.read(EVENT_DISTRIBUTION), "event_type", "event_count"
    )


def test_interrupted_cycle_resumes_and_populates_all_panels(
    spark, tmp_path, monkeypatch
):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    landing_dir = tmp_path / "landing"
    bot_event = make_event(
        2, "WatchEvent", "2024-01-07 00:30", actor_id=11, actor_login="ci[bot]"
    )
    write_event_archive(
        landing_dir, "2024-01-07-0", make_event(1), make_event(1), bot_event
    )

    with monkeypatch.context() as patcher, pytest.raises(ZeroDivisionError):
        patcher.setattr(cycle, "refresh_gold", lambda *args, **kwargs: 1 / 0)
        run_cycle(warehouse, str(landing_dir), RUN_TIME)
    retry_result = run_cycle(warehouse, str(landing_dir), RUN_TIME)
    assert (retry_result.landed, retry_result.load, len(retry_result.panels)) == (
        0,
        None,
        9,
    )

    assert collect_multiset(read_panel(warehouse, "total_events")) == {(2,): 1}
    assert collect_multiset(read_panel(warehouse, "total_contributors")) == {(2,): 1}
    assert collect_multiset(read_panel(warehouse, "total_repositories")) == {(1,): 1}
    event_types = collect_dict(
        read_panel(warehouse, "event_types"), "position", "event_type"
    )
    assert event_types == {1: "PushEvent", 2: "WatchEvent"}
    midnight_counts = collect_dict(
        read_panel(warehouse, "activity_heatmap"), "day_of_week_index", "h00"
    )
    assert midnight_counts == {1: 2} | dict.fromkeys(range(2, 8), 0)
    top_contributors = collect_dict(
        read_panel(warehouse, "top_contributors"), "rank", "actor_login"
    )
    assert top_contributors == {1: "alice", 2: "ci[bot]"}
    assert collect_multiset(read_panel(warehouse, "top_repositories")) == {
        (1, "acme/api", 2, 100.0): 1
    }
    for name in ("bot_org_actors", "bot_org_events"):
        assert collect_multiset(
            read_panel(warehouse, name), "value", "percentage"
        ) == collect_multiset([(1, 50.0), (0, 0.0)])

    files_before = list_files(warehouse.root)
    for instance in (warehouse, reopen_in_new_catalog(warehouse)):
        assert run_cycle(instance, str(landing_dir), RUN_TIME) == cycle.CycleResult(
            0, None, None, []
        )
    assert list_files(warehouse.root) == files_before


def test_hourly_cycles_count_each_event_once_without_opening_old_files(
    warehouse, tmp_path
):
    options = GoldOptions(incremental_summary=True, count_late_events=True)
    file_snapshots = []
    # Alternate between two catalogs to simulate sessions without a shared metastore.
    warehouses = [warehouse, reopen_in_new_catalog(warehouse)]
    for hour, event_time in enumerate(
        ["2031-01-01", "2024-01-07", "2024-01-01", "2024-01-07"], start=1
    ):
        new_event = make_event(hour, at=event_time, actor_id=hour)
        write_event_archive(
            tmp_path / "landing",
            f"2024-01-07-{hour}",
            new_event,
            make_event(1, actor_id=1),
        )
        warehouse = warehouses[hour % 2]
        run_cycle(warehouse, f"{tmp_path}/landing", RUN_TIME, options)
        assert type_counts(warehouse) == {"PushEvent": hour}
        expected_totals = {
            "total_events": hour,
            "total_contributors": hour,
            "total_repositories": 1,
        }
        assert {
            name: read_panel(warehouse, name).first()[0] for name in expected_totals
        } == expected_totals
        # Corrupt files written before the latest load so that any later read of them fails.
        file_snapshots.append(list(Path(warehouse.root).glob("*_events/*/*/*.parquet")))
        for path in file_snapshots[-2] if hour > 1 else ():
            path.write_bytes(b"damaged on purpose")


def test_cli_runs_warehouse_end_to_end(spark, tmp_path, capsys, caplog, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    landing_dir = tmp_path / "landing"

    def run_cli(command, *args):
        cli.main([command, "--warehouse", warehouse.root, *args])
        return capsys.readouterr().out

    write_event_archive(landing_dir, "2024-01-07-0", make_event(1), make_event(1))
    run_cli("cycle", "--landing", str(landing_dir), "--keep-copies")
    assert "appended 2 rows" in caplog.text and '"actor_login":"alice"' in caplog.text
    write_event_archive(
        landing_dir,
        "2024-01-01-0",
        make_event(2, "WatchEvent", "2024-01-01"),
        make_event(1),
    )
    run_cli("cycle", "--landing", str(landing_dir))
    assert type_counts(warehouse) == {"PushEvent": 2, "WatchEvent": 1}
    assert collect_multiset(read_panel(warehouse, "total_events")) == {(3,): 1}

    stream_store = Store(spark, str(tmp_path / "live"))
    run_cli("stream", "leaderboards", "--store", stream_store.root)
    leaderboard_counts = collect_dict(
        stream_store.read(LIVE_LEADERBOARDS), "name", "event_count"
    )
    assert leaderboard_counts == {"alice": 3, "acme/api": 3}

    run_cli("rebuild", "--compact")
    assert type_counts(warehouse) == {"PushEvent": 1, "WatchEvent": 1}
    assert warehouse.silver.read().count() == 2

    run_cli("report", "daily_summary", "load_reconciliation")
    assert "2024-01-07" in run_cli(
        "sql", "SELECT max(event_date) FROM report_daily_summary"
    )
    assert "alice" in run_cli("sql", "SELECT * FROM panel_top_contributors")
    assert run_cli("unused", "--store", stream_store.root).count("/load_id=") == 2

    run_cli("sql", "TRUNCATE TABLE type_counts")
    other_cursors_query = (
        "SELECT * FROM counted_until WHERE table_name != 'event_distribution'"
    )
    run_cli("sql", f"INSERT OVERWRITE gold_cursors {other_cursors_query}")
    assert type_counts(warehouse) == {"PushEvent": 1, "WatchEvent": 1}
    run_cli("expire", "--before", "2024-01-02")
    assert (
        warehouse.gold.read(TYPE_COUNTS).count() == 2
        and warehouse.silver.read().count() == 1
    )
    accounts_path = write_parquet(
        tmp_path / "accounts.parquet", ACTOR_LABELS.schema, [(10, True)]
    )
    assert "'silver': 1" in run_cli("purge", "--accounts", accounts_path)
    assert "alice" not in run_cli("sql", "SELECT * FROM panel_top_contributors")


def test_reload_repairs_events_from_bronze_and_excludes_expired_events(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    expired_event = make_event(3, "ForkEvent", "2023-01-01")
    warehouse.silver.start_from(
        make_silver_df(spark, [make_event(1, None), make_event(2, None), expired_event])
    )
    warehouse.bronze.append(
        make_bronze_df(spark, map(document, [make_event(1), expired_event])), "feed", 0
    )
    cycle.load_new_records(warehouse, RUN_TIME)
    expire_silver(warehouse.silver, utc("2024-01-01"), RUN_TIME)
    warehouse.bronze.append(make_bronze_df(spark, [document(make_event(4))]), "feed", 1)

    filter_args = ["--where", "event_type IS NULL", "--since", "2024-03-01"]
    cli.main(["reload", "--warehouse", warehouse.root, *filter_args])
    assert collect_dict(warehouse.silver.read(), "event_id", "event_type") == {
        1: "PushEvent"
    }
    assert type_counts(warehouse) == {"PushEvent": 1, "ForkEvent": 1}
    assert cycle.load_new_records(warehouse, RUN_TIME).appended == 1


def test_cli_loads_tables_by_name(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    Warehouse(spark, str(tmp_path), "by_name")
    make_bronze_df(spark, [document(make_event())]).select(
        PAYLOAD_COLUMN
    ).write.saveAsTable("by_name.raw")
    table_args = [
        "--database",
        "by_name",
        "--bronze",
        "by_name.raw",
        "--silver",
        "by_name.typed",
    ]
    cli.main(["load-table", "--warehouse", str(tmp_path), *table_args])
    assert collect_multiset(spark.table("by_name.panel_total_events")) == {(1,): 1}


def test_cli_ingests_staged_csv_and_downloads(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    event_json = document(make_event(1), payload={"action": "opened"})
    write_staged_csv(make_bronze_df(spark, [event_json]), str(tmp_path / "csv"))
    cli.main(
        ["load-csv", "--warehouse", warehouse.root, "--staged", str(tmp_path / "csv")]
    )
    assert type_counts(warehouse) == {"PushEvent": 1}

    for command in ("add-action", "compact-ids", "repair-ids", "daily"):
        cli.main([command, "--warehouse", warehouse.root])
    assert collect_multiset(warehouse.silver.read(), "event_id", "action") == {
        (1, "opened"): 1
    }
    assert collect_multiset(warehouse.reports.read(DAILY_COUNTS), "event_count") == {
        (1,): 1
    }
    assert collect_multiset(
        warehouse.reports.table("daily_sketches"), "event_count"
    ) == {(1,): 1}

    stores = {name: Store(spark, str(tmp_path / name)) for name in ("silver", "hourly")}
    for name, store in stores.items():
        cli.main(["stream", name, "--warehouse", warehouse.root, "--store", store.root])
    for df in (
        open_streamed_silver(stores["silver"]).read(),
        stores["hourly"].table("hourly_activity"),
    ):
        assert collect_multiset(df, "event_type") == {("PushEvent",): 1}

    downloads = [
        (1, "2024-01-07-0.json.gz", RUN_TIME, gzip.compress(event_json.encode()))
    ]
    downloads_path = write_parquet(
        tmp_path / "downloads.parquet", DOWNLOADS.schema, downloads
    )
    cli.main(
        ["unpack", "--downloads", downloads_path, "--store", str(tmp_path / "lines")]
    )
    assert collect_multiset(
        Store(spark, str(tmp_path / "lines")).read(UNPACKED_LINES), "line"
    ) == {(event_json,): 1}


def test_cli_writes_model_outputs(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    rows = [make_event()] * 5 + [make_event(actor_id=11, repo_id=101)]
    warehouse.silver.start_from(make_silver_df(spark, rows))
    labels_path = write_parquet(
        tmp_path / "labels.parquet", ACTOR_LABELS.schema, [(11, False)]
    )
    for model_args in (
        ["automation", "--labels", labels_path],
        ["segments"],
        ["forecast", "--as-of", "2024-01-08"],
        ["recommendations"],
    ):
        cli.main(["learn", "--warehouse", warehouse.root, *model_args])
    reports = warehouse.reports
    assert {name: reports.table(name).count() for name in reports.names()} == {
        "automation_quality": 1,
        "automation_scores": 2,
        "hourly_volume_forecast": 168,
        "repository_recommendations": 2,
        "segment_centres": 1,
        "segment_members": 1,
    }


def test_cli_writes_query_result(spark, tmp_path, sample_dir, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    cli.main(
        [
            "query",
            "panel_top_contributors",
            "--data",
            sample_dir,
            "--out",
            f"{tmp_path}/out",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/out").count() == 10


def test_report_names_match_registered_queries():
    assert set(REPORTS) <= set(QUERIES)
