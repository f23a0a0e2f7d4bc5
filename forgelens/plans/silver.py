"""Load bronze records into silver and maintain the silver table."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    collect_set,
    count_if,
    isnull,
    lit,
    max_by,
    struct,
    to_json,
    unix_micros,
    when,
    xxhash64,
    zeroifnull,
)

from forgelens.functions.documents import json_string, whole_number
from forgelens.functions.times import timestamp_literal
from forgelens.operators.copies import (
    with_delivery_metadata,
    delivery_order,
    deduplicate_deliveries,
    deduplicate_events,
)
from forgelens.operators.joins import join_lookup, unseen
from forgelens.operators.parsing import parse_events, with_document
from forgelens.session import run_concurrently
from forgelens.sources.scratch import StagedResult, stage, temporary_staging
from forgelens.sources.silver_table import (
    QUARANTINE,
    UNIDENTIFIED,
    DeletionSummary,
    SilverTable,
    stage_batch,
)
from forgelens.tables import (
    EVENT_COLUMNS,
    LOAD_COLUMN,
    LONG,
    PAYLOAD_COLUMN,
    SILVER,
    Table,
    columns,
    day_label,
)

log = logging.getLogger(__name__)

# Silver plus the number of source records per row. Loads populate it if the table has the column.
SILVER_WITH_COPIES = SILVER.with_columns(copies=LONG)

# Event ids targeted by the most recent deletion.
DELETED_IDS = Table("deleted_ids", columns(event_id=LONG))


@dataclass(frozen=True)
class SilverLoadResult:
    """Row counts and appended rows from a single silver load."""

    appended: int
    quarantined: int
    rows: DataFrame
    created_table: bool = False

    def preview(self, size: int = 5) -> DataFrame:
        """Return the first ``size`` appended rows, ordered by event id."""
        return self.rows.orderBy(asc_nulls_last("event_id")).limit(size)

    def logged(self) -> SilverLoadResult:
        """Log the row counts and a preview, then return ``self``."""
        log.info(
            "appended %d rows to silver and quarantined %d",
            self.appended,
            self.quarantined,
        )
        if self.appended and log.isEnabledFor(logging.INFO):
            for (row_json,) in (
                self.preview().select(to_json(struct(*EVENT_COLUMNS))).collect()
            ):
                log.info("  %s", row_json)
        return self


@temporary_staging()
def load_silver(
    silver: SilverTable,
    bronze_df: DataFrame,
    run_time: datetime,
    keep_copies: bool = False,
    earlier: DataFrame | None = None,
    **progress: Any,
) -> SilverLoadResult:
    """Parse bronze records and append those whose event id is not already in silver.

    By default the load is idempotent: records are deduplicated to the first delivery of each new
    id, and records without an id are quarantined. With ``keep_copies``, only previously loaded ids
    are skipped: all duplicates of a new id and all records without an id are appended.

    The next load completes an interrupted one without appending any row twice. Nothing is written
    if there is no new data. ``bronze_df`` requires only the payload column. Concurrently with
    parsing, silver imports rows inserted via SQL and, on its initial load, the ``earlier`` events.
    """

    def parse_batch() -> StagedResult:
        parsed_df = parse_events(with_delivery_metadata(bronze_df))
        events_df = (
            parsed_df.select(*EVENT_COLUMNS)
            if keep_copies
            else _events_and_rejects(parsed_df)
        )
        return stage_batch(events_df, without_id=count_if(isnull("event_id")))

    def prepare_silver() -> None:
        if silver.lacks_ids():
            raise RuntimeError(
                f"{silver.events.name} has lost its id table; repair that first"
            )
        if earlier is not None:
            silver.start_from(earlier)
        _finalize_deletion(silver)
        silver.take_over_inserts(run_time)

    batch, _ = run_concurrently(silver.spark, parse_batch, prepare_silver)
    new_events_df, quarantined_count = run_concurrently(
        silver.spark,
        lambda: _filter_new_events(silver, batch, keep_copies),
        lambda: 0 if keep_copies else _quarantine_rejects(silver, batch),
    )
    previous_load = silver.last_load()
    appended_count = 0
    if new_events_df is None:
        silver.finish(**progress)
    else:
        appended_count = silver.append(
            _exclude_already_appended(new_events_df, silver, keep_copies),
            run_time,
            **progress,
        )
    return SilverLoadResult(
        appended_count, quarantined_count, silver.read(since=previous_load)
    ).logged()


def load_new_deliveries(
    silver: SilverTable, bronze_df: DataFrame, run_time: datetime
) -> SilverLoadResult:
    """Run :func:`load_silver` incrementally, using ``emitted_at`` as the high-water mark.

    Requires a connector that delivers records in ``emitted_at`` order. Records at the previous
    high-water mark are reread, as that timestamp may have been only partially loaded; existing ids
    are skipped.
    """
    cursor = silver.loads.progress.get("last_delivery")
    if cursor is not None:
        bronze_df = bronze_df.filter(col("emitted_at") >= timestamp_literal(cursor))
    max_emitted_at = bronze_df.agg(unix_micros(F.max("emitted_at"))).first()[0]
    return load_silver(
        silver,
        bronze_df,
        run_time,
        last_delivery=cursor if max_emitted_at is None else max_emitted_at,
    )


def _filter_new_events(
    silver: SilverTable, batch: StagedResult, keep_copies: bool
) -> DataFrame | None:
    """Return batch events whose id is not in any completed load, or None if there are none."""
    events_df, new_count = batch.frame, batch.rows
    if not keep_copies:
        events_df = events_df.dropna(subset="event_id").select(*EVENT_COLUMNS, "copies")
        new_count -= batch.metrics["without_id"]
    if (
        new_count
        and silver.last_load() is not None
        and (existing_ids := silver.known_ids(batch)).rows
    ):
        events_df = join_lookup(events_df, existing_ids, ["event_id"], "left_anti")
        new_count -= existing_ids.metrics["records"]
    return events_df if new_count else None


def _exclude_already_appended(
    events_df: DataFrame, silver: SilverTable, keep_copies: bool
) -> DataFrame:
    """Exclude events already appended by an interrupted load.

    With ``keep_copies``, compare whole rows: an id cannot identify duplicates or null-id rows.
    """
    if (uncommitted_df := silver.stopped_rows()) is None:
        return events_df
    if keep_copies:
        return events_df.exceptAll(uncommitted_df.select(*events_df.columns))
    return events_df.join(
        uncommitted_df.select("event_id").distinct(), "event_id", "left_anti"
    )


def _events_and_rejects(parsed_df: DataFrame) -> DataFrame:
    """Return the first delivery of each event id, plus null-id records with their raw payloads."""
    is_rejected = col("event_id").isNull()
    records_df = parsed_df.select(
        *EVENT_COLUMNS,
        "emitted_at",
        "record_id",
        when(is_rejected, col(PAYLOAD_COLUMN)).alias(PAYLOAD_COLUMN),
        when(is_rejected, xxhash64("record_id", PAYLOAD_COLUMN)).alias("reject_id"),
    )
    return deduplicate_deliveries(records_df, by=["event_id", "reject_id"]).drop(
        "reject_id"
    )


def _quarantine_rejects(silver: SilverTable, batch: StagedResult) -> int:
    if not batch.metrics["without_id"]:
        return 0
    rejected_df = batch.frame.filter(col("event_id").isNull()).select(
        *QUARANTINE.columns
    )
    existing_df = silver.quarantine.read()
    last_batch = silver.quarantine.last_batch() or 0
    # Record ids are unique only within a feed, so read and compare payloads when an id matches.
    if (
        last_batch
        and not rejected_df.join(existing_df, "record_id", "left_semi").isEmpty()
    ):
        rejected_df = rejected_df.join(
            existing_df, ["record_id", PAYLOAD_COLUMN], "left_anti"
        )
    return silver.quarantine.append(rejected_df, last_batch + 1)


@temporary_staging()
def delete_events(silver: SilverTable, condition: Column) -> int:
    """Delete rows matching ``condition`` so they can be reloaded; return the deleted count.

    Unlike an expiry or purge, this removes an id from the id table once its last row is deleted.
    Only the affected partitions and id ranges are rewritten. The ids are recorded first, so if the
    job is interrupted after deleting the rows, the next load unregisters them. A warehouse's gold
    reflects the deletion on its next update; any other gold store must be rebuilt.
    """
    _finalize_deletion(silver)
    silver.finish()
    should_delete = coalesce(condition, lit(False))
    matched_df = (
        silver.read()
        .filter(should_delete)
        .select("event_id", "loaded_at", *SILVER.partitions.names)
    )
    min_loaded_at = F.min(zeroifnull(unix_micros("loaded_at")))
    matches = stage(matched_df, loaded_at=min_loaded_at, days=collect_set(day_label()))
    if matches.rows:
        run = silver.loads.begin()
        partitions = silver.events.partitions_of(matches.frame)
        run.replace(DELETED_IDS, matches.frame.select("event_id").dropna().distinct())
        deletion = DeletionSummary(
            matches.metrics["loaded_at"], sorted(matches.metrics["days"])
        )
        run.publish(deleting=True, deletions=[*silver.deletions(), deletion])
        silver.events.rewrite(
            silver.events.read(partitions).filter(~should_delete), partitions
        )
        _finalize_deletion(silver)
    log.info("deleted %d rows of silver", matches.rows)
    return matches.rows


def _finalize_deletion(silver: SilverTable) -> None:
    """Complete any pending deletion by unregistering the targeted ids that have no rows left."""
    run = silver.loads.begin()
    if run.progress.get("deleting"):
        orphaned_ids_df = unseen(
            stage(run.read(DELETED_IDS)), silver.events.read(), ["event_id"]
        )
        silver.unlist_ids(stage_batch(orphaned_ids_df))
        run.publish(deleting=False)


@temporary_staging()
def repair_ids(silver: SilverTable) -> int:
    """Backfill missing ids into the id table to restore deduplication; return the number added.

    Use this when silver was copied or restored with an incomplete id table, or when SQL wrote
    directly into its load partitions. Only the event id column is scanned. Ids are never removed,
    since an id without a row may have expired or been purged; for the same reason, such an id
    cannot be recovered once lost.
    """
    if silver.lacks_ids():
        silver.loads.begin().publish(lacks_ids=True)
    silver.finish()
    event_ids = stage_batch(
        silver.events.read(silver.loaded_partitions()).select("event_id")
    )
    missing_ids = stage(silver.unlisted_ids(event_ids))
    if missing_ids.rows:
        silver.list_ids(missing_ids.frame)
    silver.loads.begin().publish(lacks_ids=False)
    log.info("listed %d ids of silver that blocked no record", missing_ids.rows)
    return missing_ids.rows


@temporary_staging()
def compact_silver(silver: SilverTable) -> DataFrame:
    """Deduplicate silver by event id and compact it to one partition per day; return the table.

    Rows without an id move to a separate table. The old files are left unchanged, and readers see
    them until the rewrite completes. Rebuild gold afterwards, as its counts include the duplicates.
    """
    silver.finish()
    existing_df = silver.read()
    last_load = silver.last_load() or 0
    # Skip rows already moved by an interrupted compaction, which saved them under its last load id.
    unidentified_df = silver.read(since=silver.unidentified.last_batch()).filter(
        isnull("event_id")
    )
    silver.unidentified.append(unidentified_df.select(*UNIDENTIFIED.columns), last_load)
    deduplicated_df = deduplicate_events(existing_df.drop(LOAD_COLUMN))
    compacted_df = deduplicated_df.withColumn(LOAD_COLUMN, lit(last_load).cast("long"))
    silver.events.rewrite(compacted_df, silver.loaded_partitions())
    silver.compact_ids()
    return silver.read()


@temporary_staging()
def add_action(silver: SilverTable, bronze_df: DataFrame) -> DataFrame:
    """Backfill an ``action`` column from each event's latest bronze record; return the new table.

    ``matched`` distinguishes events without an action from those missing from bronze. Values from
    earlier backfills are preserved for events not found in ``bronze_df``.
    """
    parsed_df = with_document(bronze_df, "id string, payload struct<action: variant>")
    action = json_string(col("doc.payload.action"))
    latest_actions_df = (
        parsed_df.groupBy(whole_number("doc.id").alias("event_id"))
        .agg(max_by(struct(action.alias("action")), delivery_order()).alias("found"))
        .filter(col("event_id").isNotNull())
    )
    existing_df = silver.read()
    if "action" not in existing_df.columns:
        existing_df = existing_df.withColumns(
            {"matched": lit(False), "action": lit(None).cast("string")}
        )
    has_match = col("found").isNotNull()
    enriched_df = join_lookup(
        existing_df, stage(latest_actions_df), ["event_id"], "left"
    ).withColumns(
        {
            "matched": has_match | coalesce("matched", lit(False)),
            "action": when(has_match, col("found.action")).otherwise(col("action")),
        }
    )
    silver.events.rewrite(enriched_df.drop("found"), partitions=())
    return silver.read()
