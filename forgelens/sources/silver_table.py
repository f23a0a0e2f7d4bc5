"""The silver events catalog table and its companion event ID index.

Events are partitioned by load and date, so a cursor on either load time or event time prunes
partitions. The index is partitioned by ID range and bucketed. A load therefore scans only the
ranges in its batch and never shuffles the stored IDs, regardless of batch size.

A load records its start, appends to both tables concurrently, then records its completion. If it is
interrupted, its index entries are permanently ignored and the next job reindexes any events it
wrote. Events may also be inserted through SQL with a null ``load_id``; the next load ingests
them.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime
from functools import cached_property
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    isnull,
    lit,
    pmod,
    shiftright,
    unix_micros,
)

from forgelens.functions.numbers import total
from forgelens.functions.times import timestamp_literal, to_micros
from forgelens.session import run_concurrently
from forgelens.sources.catalog import NULL_LOAD_PARTITION, CatalogTable
from forgelens.sources.scratch import StagedResult, stage
from forgelens.sources.store import Store
from forgelens.tables import (
    BRONZE,
    BATCH_PARTITIONING,
    DAY_COLUMN,
    INT,
    LOAD_COLUMN,
    LONG,
    SILVER,
    Table,
    columns,
)

# IDs increase over time. IDs in a range differ only in this many low bits, which covers a day or
# two on a busy site. Range numbers wrap around to bound the partition count, even for random IDs.
RANGE_BITS = 24
RANGES = 4096

EVENT_IDS = Table(
    "ids",
    columns(event_id=LONG, listed_by=LONG),
    columns(id_range=INT),
    bucket_key="event_id",
)

# Bronze records without a valid ID, including their raw text.
QUARANTINE = Table("quarantine", BRONZE.schema, BATCH_PARTITIONING)

# Silver rows with a null ID, moved here during compaction.
UNIDENTIFIED = Table("unidentified", SILVER.schema, BATCH_PARTITIONING)


def _id_range_partition() -> Column:
    return pmod(shiftright("event_id", RANGE_BITS), lit(RANGES)).cast("int")


def _build_id_index_rows(events: DataFrame, load_id: int | None = None) -> DataFrame:
    ids_df = events.select("event_id").dropna().distinct()
    return ids_df.withColumns(
        {"id_range": _id_range_partition(), "listed_by": lit(load_id)}
    )


def stage_batch(events: DataFrame, **metrics: Column) -> StagedResult:
    """Stage events for an index lookup, collecting their ID ranges as a metric."""
    return stage(events, id_ranges=collect_set(_id_range_partition()), **metrics)


def is_expired(before: int, last_load: int) -> Column:
    """Match events created before the cutoff and already loaded as of ``last_load``."""
    return (col("created_at") < timestamp_literal(before)) & (
        col(LOAD_COLUMN) <= last_load
    )


class DeletionSummary(NamedTuple):
    """The earliest load time (in microseconds) and the date labels of a set of deleted rows."""

    loaded_at: int
    days: list[str]


class SilverTable:
    """The silver events table with its companion tables and metadata stores."""

    def __init__(self, events: CatalogTable) -> None:
        self.spark = events.spark
        self.events = events
        self.loads = Store(self.spark, f"{events.location}_loads")
        self.history = Store(self.spark, f"{events.location}_history")

    @cached_property
    def ids(self) -> CatalogTable:
        return self.events.beside(EVENT_IDS)

    @cached_property
    def quarantine(self) -> CatalogTable:
        return self.events.beside(QUARANTINE)

    @cached_property
    def unidentified(self) -> CatalogTable:
        return self.events.beside(UNIDENTIFIED)

    def last_finished(self) -> int | None:
        """Return the ID of the last completed load."""
        return self.loads.progress.get("finished")

    def last_load(self) -> int | None:
        """Return the ID of the last started load. It never decreases, even if rows are deleted."""
        return self.loads.progress.get("started")

    def deletions(self) -> list[DeletionSummary]:
        """Return all recorded deletions, for downstream jobs that already counted those rows."""
        return [
            DeletionSummary(*entry)
            for entry in self.loads.progress.get("deletions", [])
        ]

    def read(self, since: int | None = None) -> DataFrame:
        """Read events from the loads completed so far, optionally only those after ``since``."""
        load_col = col(LOAD_COLUMN)
        df = self.events.read().filter(
            load_col <= lit(self.last_finished()).cast("long")
        )
        if expiry := self.unfinished_expiry():
            df = df.filter(~coalesce(is_expired(**expiry), lit(False)))
        return df if since is None else df.filter(load_col > since)

    def unfinished_expiry(self) -> dict[str, int] | None:
        """Return the expiry bounds of any rows recorded in history but not yet deleted."""
        expiry = self.history.progress.get("expiry")
        return (
            expiry if expiry and expiry != self.events.progress.get("expiry") else None
        )

    def stopped_rows(self) -> DataFrame | None:
        """Return events from loads interrupted since the last completed one, or None if none were."""
        started_id = self.last_load()
        finished_id = self.last_finished()
        load_col = col(LOAD_COLUMN)
        if started_id == finished_id:
            return None
        self.events.recover(after=finished_id)
        df = self.events.read().filter(load_col <= started_id)
        return df if finished_id is None else df.filter(load_col > finished_id)

    def stored_ids(self, batch: StagedResult) -> DataFrame:
        """Return the already committed IDs in a :func:`stage_batch`, with ``records`` counts."""
        index_df = self._listed(batch.metrics["id_ranges"])
        batch_ids_df = batch.frame.groupBy("event_id").agg(
            count(lit(1)).alias("records")
        )
        batch_ids_df = batch_ids_df.repartition(self.ids.buckets, "event_id")
        # Avoid a semi join: Spark would push it below the repartition that matches the bucketing.
        return batch_ids_df.join(index_df.hint("merge"), "event_id").distinct()

    def known_ids(self, batch: StagedResult) -> StagedResult:
        """Stage the result of :meth:`stored_ids`, collecting the sum of ``records`` as a metric."""
        return stage(self.stored_ids(batch), records=total("records")).without(
            "records"
        )

    def append(self, events: DataFrame, run_time: datetime, **progress: Any) -> int:
        """Append events as a new load, record ``progress`` and return the number of rows written.

        The load timestamp is the run time, advanced past the previous load's if needed, because
        jobs use it as a cursor. ``events`` is read twice, so it should come directly from files.
        """
        uncommitted_df = self.stopped_rows()
        load_id = self._next_stamp(run_time)
        run = self.loads.begin()
        interrupted_loads = run.progress.get("stopped", [])
        run.publish(started=load_id, stopped=[*interrupted_loads, load_id])
        row_count, *_ = run_concurrently(
            self.spark,
            lambda: self.events.append(
                events.withColumn("loaded_at", timestamp_literal(load_id)), load_id
            ),
            lambda: self.list_ids(events, load_id),
        )
        if uncommitted_df is not None:
            self.list_ids(uncommitted_df)
        self.loads.begin().publish(
            finished=load_id, stopped=interrupted_loads, **progress
        )
        return row_count

    def finish(self, **progress: Any) -> None:
        """Commit any events written by interrupted loads and record ``progress``."""
        if (uncommitted_df := self.stopped_rows()) is not None:
            self.list_ids(uncommitted_df)
            progress["finished"] = self.last_load()
        self.loads.begin().publish(**progress)

    def start_from(self, events: DataFrame) -> SilverTable:
        """Bootstrap the table with historical events if it has never been loaded. Safe to retry."""
        if self.last_load() is not None:
            return self

        def copy_events() -> int:
            load_id = events.agg(unix_micros(F.max("loaded_at"))).first()[0] or 0
            self.events.append(events, load_id)
            return load_id

        load_id, _ = run_concurrently(
            self.spark, copy_events, lambda: self.list_ids(events)
        )
        self.loads.begin().publish(started=load_id, finished=load_id)
        return self

    def take_over_inserts(self, run_time: datetime) -> None:
        """Commit SQL-inserted rows as a new load and index their IDs for deduplication.

        A single rewrite moves all of them to their date partitions. Safe to retry.
        """
        partitions = self.events.partitions(NULL_LOAD_PARTITION)
        if not partitions or (inserted_df := self.events.read(partitions)).isEmpty():
            return
        self.finish()
        self.list_ids(inserted_df)
        load_id = self._next_stamp(run_time)
        self.loads.begin().publish(started=load_id)
        load_columns = {
            "loaded_at": timestamp_literal(load_id),
            LOAD_COLUMN: lit(load_id).cast("long"),
        }
        self.events.rewrite(
            inserted_df.drop(DAY_COLUMN).withColumns(load_columns), partitions
        )
        self.loads.begin().publish(finished=load_id)

    def loaded_partitions(self) -> list[str]:
        """Return the partitions of all loads, excluding SQL inserts not yet assigned to a load."""
        return [
            name
            for name in self.events.partitions()
            if not name.startswith(NULL_LOAD_PARTITION)
        ]

    def unused_folders(self) -> list[str]:
        """Return directories safe to delete once no jobs or readers of older snapshots are active."""
        components = (
            self.events,
            self.ids,
            self.quarantine,
            self.unidentified,
            self.loads,
            self.history,
        )
        return [path for component in components for path in component.unused_folders()]

    def list_ids(self, events: DataFrame, load_id: int | None = None) -> None:
        """Index event IDs; with ``load_id``, they are valid only if it completes. Safe to retry."""
        self.ids.insert(
            _build_id_index_rows(events, load_id).repartition(
                self.ids.buckets, "event_id"
            )
        )

    def unlist_ids(self, batch: StagedResult) -> None:
        """Remove the IDs in a :func:`stage_batch` from the index by rewriting their ranges."""
        if id_ranges := batch.metrics["id_ranges"]:
            self._list_anew(
                id_ranges,
                self._listed(id_ranges).join(batch.frame, "event_id", "left_anti"),
            )

    def compact_ids(self) -> int:
        """Compact ranges with excess files to one file per bucket; return the number compacted.

        Every load adds a file to each bucket of its ranges, and lookups must open them all. This
        also drops duplicates and entries from interrupted loads. Other ranges are not rewritten.
        """
        file_count = count_distinct("_metadata.file_name").alias("files")
        range_stats = self._all_ids().groupBy("id_range").agg(file_count).collect()
        id_ranges = [
            row.id_range for row in range_stats if row.files > self.ids.buckets
        ]
        if id_ranges:
            self._list_anew(id_ranges, self._listed(id_ranges))
        return len(id_ranges)

    def lacks_ids(self) -> bool:
        """Check whether the index is missing or partly rebuilt, so a load would write duplicates."""
        progress = self.loads.progress
        if progress.get("lacks_ids"):
            return True
        if "finished" not in progress or self.ids.files.names(
            self.ids.location, "id_range="
        ):
            return False
        return not (
            self.ids.partitions() or self.read().dropna(subset="event_id").isEmpty()
        )

    def unlisted_ids(self, batch: StagedResult) -> DataFrame:
        """Return the distinct IDs in a :func:`stage_batch` that are missing from the index."""
        batch_ids_df = batch.frame.select("event_id").dropna().distinct()
        index_df = self._listed(batch.metrics["id_ranges"]).withColumn(
            "listed", col("event_id")
        )
        # Avoid an anti join: Spark would push it below the repartition that matches the bucketing.
        repartitioned_df = batch_ids_df.repartition(self.ids.buckets, "event_id")
        joined_df = repartitioned_df.join(index_df.hint("merge"), "event_id", "left")
        return joined_df.filter(isnull("listed")).drop("listed")

    def _all_ids(self) -> DataFrame:
        # Refresh the cached file listing, since another session may have added files to a range.
        self.spark.catalog.refreshTable(self.ids.name)
        return self.ids.read()

    def _listed(self, id_ranges: Collection[int]) -> DataFrame:
        """Return the indexed IDs in the given ranges, excluding entries from incomplete loads."""
        index_df = self._all_ids().filter(col("id_range").isin(list(id_ranges)))
        if interrupted_loads := self.loads.progress.get("stopped"):
            index_df = index_df.filter(
                isnull("listed_by") | ~col("listed_by").isin(interrupted_loads)
            )
        return index_df.select("event_id")

    def _list_anew(self, id_ranges: Collection[int], ids_df: DataFrame) -> None:
        self.ids.rewrite(
            _build_id_index_rows(ids_df),
            [f"id_range={id_range}" for id_range in id_ranges],
        )

    def _next_stamp(self, run_time: datetime) -> int:
        last_load_id = self.last_load()
        return (
            to_micros(run_time)
            if last_load_id is None
            else max(to_micros(run_time), last_load_id + 1)
        )
