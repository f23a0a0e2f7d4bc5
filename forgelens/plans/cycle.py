"""Run the recurring pipeline from archive ingestion to the dashboard tables.

Each layer checkpoints its progress through the upstream layer. To resume an interrupted cycle,
rerun it: completed stages are no-ops.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property, partial

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import col

from forgelens.functions.times import timestamp_literal
from forgelens.operators.cursors import get_cursor_times
from forgelens.plans.arrivals import update_daily_counts, update_daily_sketches
from forgelens.plans.bronze import (
    LANDED_BRONZE,
    REJECTED_FILES,
    land_archives,
    records_between,
)
from forgelens.plans.gold import (
    COUNTER_NAMES,
    GoldOptions,
    GoldRefreshResult,
    rebuild_gold,
    refresh_gold,
)
from forgelens.plans.named_gold import CatalogGoldStore
from forgelens.plans.replay import (
    find_replay_base,
    runs_since_rebuild,
    get_silver_change_markers,
)
from forgelens.plans.retention import last_expired_day, read_history
from forgelens.plans.silver import (
    SILVER_WITH_COPIES,
    SilverLoadResult,
    delete_events,
    load_silver,
)
from forgelens.reports.panels import build_dashboard_panels
from forgelens.sources.catalog import CatalogTable, Database
from forgelens.sources.silver_table import SilverTable
from forgelens.sources.store import Store
from forgelens.tables import BRONZE, CURSORS

log = logging.getLogger(__name__)


class Warehouse:
    """All layers under one root directory, with bronze, silver and gold in one catalog database."""

    def __init__(
        self, spark: SparkSession, root: str, database: str | None = None
    ) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = Database(spark, root, database)
        self.staging = f"{self.root}/staging"
        self.gold = CatalogGoldStore(spark, f"{self.root}/gold", self.database.name)
        self.dashboard = Store(spark, f"{self.root}/dashboard")
        self.reports = Store(spark, f"{self.root}/reports")

    @cached_property
    def bronze(self) -> CatalogTable:
        return self.database.open(LANDED_BRONZE)

    @cached_property
    def silver(self) -> SilverTable:
        return SilverTable(self.database.open(SILVER_WITH_COPIES))

    def register(self) -> list[CatalogTable]:
        """Register all tables in the catalog and each report as a temp view ``report_<name>``."""
        self.gold.switch()
        for name in self.reports.names():
            self.reports.table(name).createOrReplaceTempView(f"report_{name}")
        bronze_tables = [self.bronze, self.bronze.beside(REJECTED_FILES)]
        silver = self.silver
        return [
            *bronze_tables,
            silver.events,
            silver.ids,
            silver.quarantine,
            silver.unidentified,
        ]

    def unused_folders(self, keep_gold_runs: int = 0) -> list[str]:
        """List directories safe to delete once no job is running and no older snapshot is in use.

        The latest ``keep_gold_runs`` runs are retained as replay bases for corrections. Runs from
        before a rebuild are never retained, as they may contain purged accounts.
        """
        layers = (self.bronze, self.silver, self.gold, self.dashboard, self.reports)
        retained = set(
            map(self.gold.run_folder, runs_since_rebuild(self.gold)[:keep_gold_runs])
        )
        unused = [folder for layer in layers for folder in layer.unused_folders()]
        return [
            folder
            for folder in unused
            if retained.isdisjoint({folder, folder.rpartition("/")[0]})
        ]


@dataclass(frozen=True)
class CycleResult:
    """Per-stage results of a cycle. None means the stage had nothing to process."""

    landed: int
    load: SilverLoadResult | None
    refresh: GoldRefreshResult | None
    panels: list[str]


def run_cycle(
    warehouse: Warehouse,
    landing: str,
    run_time: datetime,
    options: GoldOptions = GoldOptions(),
    keep_copies: bool = False,
    rebuild: bool = False,
    archive_to: str | None = None,
) -> CycleResult:
    """Ingest pending archives, load them into silver, update gold and publish the dashboard.

    Event-time cursors skip backfilled hours, so pass ``rebuild`` after a backfill. If
    ``archive_to`` is set, ingested archives are moved there.
    """
    bronze = warehouse.bronze
    staging_dir = warehouse.staging
    landed_count = land_archives(
        bronze, landing, staging_dir, run_time, archive_to=archive_to
    )
    load_result = load_new_records(warehouse, run_time, keep_copies)
    refresh_result = update_gold(warehouse, run_time, options, rebuild)
    return CycleResult(
        landed_count, load_result, refresh_result, publish_dashboard(warehouse)
    )


def load_new_records(
    warehouse: Warehouse, run_time: datetime, keep_copies: bool = False
) -> SilverLoadResult | None:
    """Incrementally load silver, reading only the bronze records added since the last load."""
    loaded_batches = warehouse.silver.loads.progress.get("bronze_batches")
    latest_batches = warehouse.bronze.last_batches()
    if loaded_batches == latest_batches:
        return None
    records = records_between(
        warehouse.bronze, loaded_batches or {}, latest_batches
    ).select(*BRONZE.columns)
    return load_silver(
        warehouse.silver, records, run_time, keep_copies, bronze_batches=latest_batches
    )


def update_gold(
    warehouse: Warehouse,
    run_time: datetime,
    options: GoldOptions = GoldOptions(),
    rebuild: bool = False,
) -> GoldRefreshResult | None:
    """Refresh gold if silver changed or a cursor was edited; ``rebuild`` forces a full rebuild.

    After a deletion, replay from a run that never included the deleted rows, or rebuild if there
    is no such run. Readers see the old tables until the update completes.
    """
    silver = warehouse.silver
    gold_run = warehouse.gold.begin()
    last_load = silver.last_finished()
    change_markers = get_silver_change_markers(silver)
    silver_df = silver.read()
    current_state = {
        "silver_load": last_load,
        "cursors": get_cursor_times(gold_run.read(CURSORS), COUNTER_NAMES),
    }
    job = refresh_gold
    if rebuild:
        job = rebuild_gold
    elif (
        "cursors" in gold_run.progress
        and gold_run.progress.get("deletions", 0) < change_markers["deletions"]
    ):
        base_run = (
            find_replay_base(warehouse.gold, silver)
            if options.count_late_events
            else None
        )
        job = partial(refresh_gold, base=base_run) if base_run else rebuild_gold
    elif all(
        gold_run.progress.get(key) == value for key, value in current_state.items()
    ):
        return None
    progress = {"silver_load": last_load, **change_markers}
    return job(
        warehouse.gold,
        silver_df,
        run_time,
        options,
        history=read_history(silver),
        **progress,
    )


def update_daily_tables(warehouse: Warehouse) -> None:
    """Add new loads to the daily counts and sketches, and recompute days affected by deletions.

    A day that is partly or fully expired cannot be recomputed, so it still counts deleted events.
    """
    silver = warehouse.silver
    store = warehouse.reports
    deletions = silver.deletions()
    silver_df = silver.read()
    expired_through = last_expired_day(silver)
    pending_deletions = deletions[store.progress.get("daily_deletions", 0) :]
    affected_days = {
        day
        for deletion in pending_deletions
        for day in deletion.days
        if not day or day > expired_through
    }
    update_daily_counts(store, silver_df, affected_days)
    update_daily_sketches(store, silver_df, affected_days)
    store.begin().publish(daily_deletions=len(deletions))


def backfill(
    warehouse: Warehouse,
    landing: str,
    run_time: datetime,
    options: GoldOptions = GoldOptions(),
) -> SilverLoadResult | None:
    """Load archives of any age and rebuild gold to include events older than the cursors.

    For each new id, the first occurrence in the earliest hourly archive is stored.
    """
    land_archives(warehouse.bronze, landing, warehouse.staging, run_time)
    load_result = load_new_records(warehouse, run_time)
    update_gold(warehouse, run_time, options, rebuild=True)
    return load_result


def reload_events(
    warehouse: Warehouse,
    condition: Column,
    run_time: datetime,
    options: GoldOptions = GoldOptions(),
    delivered_since: datetime | None = None,
) -> SilverLoadResult:
    """Delete the events matching ``condition``, reprocess them from bronze and correct gold.

    Each event is reloaded once, and events missing from bronze stay deleted. ``delivered_since``
    avoids parsing older records. Batches that have never been loaded are left to the next cycle.
    """
    silver = warehouse.silver
    delete_events(silver, condition)
    records = records_between(
        warehouse.bronze, {}, silver.loads.progress.get("bronze_batches", {})
    )
    if delivered_since is not None:
        records = records.filter(
            col("emitted_at") >= timestamp_literal(delivered_since)
        )
    load_result = load_silver(silver, records.select(*BRONZE.columns), run_time)
    update_gold(warehouse, run_time, options, rebuild=not options.count_late_events)
    return load_result


def publish_dashboard(warehouse: Warehouse) -> list[str]:
    """Write one table per panel if gold has changed, and return the names of the tables written."""
    gold_run = warehouse.gold.begin()
    if warehouse.dashboard.begin().progress.get("gold_run") == gold_run.previous:
        return []
    panels = build_dashboard_panels(gold_run.read)
    warehouse.dashboard.replace_results(panels, gold_run=gold_run.previous)
    log.info("delivered %d dashboard panels", len(panels))
    return list(panels)
