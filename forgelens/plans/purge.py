"""Purge accounts from every table in a warehouse."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from forgelens.functions.documents import whole_number
from forgelens.functions.numbers import total
from forgelens.operators.joins import join_lookup
from forgelens.operators.parsing import with_document
from forgelens.plans.cycle import Warehouse, publish_dashboard, update_gold
from forgelens.plans.gold import GoldOptions
from forgelens.plans.reporting import REPORTS, refresh_reports
from forgelens.plans.retention import purge_accounts_from_history
from forgelens.sources.catalog import CatalogTable
from forgelens.sources.scratch import StagedResult, stage, temporary_staging
from forgelens.tables import PAYLOAD_COLUMN


def _with_actor_id(rows: DataFrame) -> DataFrame:
    """Extract ``actor_id`` from the raw payload; return already parsed events unchanged."""
    if PAYLOAD_COLUMN not in rows.columns:
        return rows
    parsed_df = with_document(rows, "actor struct<id: string>")
    return parsed_df.withColumn("actor_id", whole_number("doc.actor.id"))


def _delete_account_rows(table: CatalogTable, accounts: StagedResult) -> int:
    """Delete the accounts' rows, rewriting only affected partitions; return the deleted count."""
    matched_df = join_lookup(
        _with_actor_id(table.read()), accounts, ["actor_id"], "left_semi"
    )
    partition_counts = stage(
        matched_df.groupBy(*table.table.partitions.names).count(),
        removed=total("count"),
    )
    if partition_counts.rows:
        partitions = table.partitions_of(partition_counts.frame)
        existing_df = table.read(partitions)
        retained_df = join_lookup(
            _with_actor_id(existing_df), accounts, ["actor_id"], "left_anti"
        )
        table.rewrite(retained_df.select(*existing_df.columns), partitions)
    return partition_counts.metrics["removed"]


def _purge_reports(warehouse: Warehouse, accounts: StagedResult) -> None:
    """Recompute the stored reports and remove the accounts from model outputs."""
    store = warehouse.reports
    table_names = warehouse.reports.names()
    refresh_reports(warehouse, [name for name in table_names if name in REPORTS])
    model_outputs = {
        name: store.table(name) for name in table_names if name not in REPORTS
    }
    store.replace_results(
        {
            name: join_lookup(df, accounts, ["actor_id"], "left_anti").select(
                *df.columns
            )
            for name, df in model_outputs.items()
            if "actor_id" in df.columns
        }
    )


@temporary_staging()
def purge_accounts(
    warehouse: Warehouse,
    accounts_df: DataFrame,
    run_time: datetime,
    options: GoldOptions = GoldOptions(),
) -> dict[str, int]:
    """Delete records and events for each ``actor_id`` in ``accounts_df``; return counts per table.

    Bronze is purged first so that later loads cannot reintroduce an account. Gold, the dashboard
    panels and the stored reports are then rebuilt from the remaining data. Rerun an interrupted
    purge to complete it. Deleted rows remain in superseded files until the warehouse's unused
    directories are expired.

    A raw record matches an account if it is a single JSON object with that ``actor.id``; malformed
    records never match. Input directories and streaming stores are outside the warehouse and are
    not purged.
    """
    accounts = stage(accounts_df.select("actor_id").distinct())
    silver = warehouse.silver
    silver.finish()
    tables = {
        "bronze": warehouse.bronze,
        "quarantine": silver.quarantine,
        "silver": silver.events,
        "unidentified": silver.unidentified,
    }
    deleted_counts = {
        name: _delete_account_rows(table, accounts) for name, table in tables.items()
    }
    purge_accounts_from_history(silver, accounts)
    update_gold(warehouse, run_time, options, rebuild=True)
    publish_dashboard(warehouse)
    _purge_reports(warehouse, accounts)
    return deleted_counts
