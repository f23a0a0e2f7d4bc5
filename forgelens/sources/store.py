"""Versioned table snapshots: a job writes a new directory, then publishes it with a rename.

An interrupted job exposes no partial output and is safe to retry. Nothing is overwritten::

    <root>/_pending/<attempt>/      unpublished output
    <root>/run=000007/<table>/      the table snapshot written by run 7
    <root>/run=000007/_run.json     manifest with the job's input progress and each table's location

A store supports one writer at a time, which the scheduler must enforce. Incrementally loaded
tables are kept in the catalog instead; see ``forgelens.sources.catalog``.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Mapping
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession

from forgelens.session import run_concurrently
from forgelens.sources.files import FileSystem
from forgelens.sources.literals import create_empty_df
from forgelens.sources.scratch import WriteResult, write_with_metrics
from forgelens.tables import Table

# Config key for a new table's bucket count, which also caps the parallelism of merges into it.
BUCKETS_SETTING = "spark.forgelens.buckets"

_MANIFEST_FILE = "_run.json"
_PENDING = "_pending"
_RUN_PREFIX = "run="
_EMPTY_MANIFEST = {"run": 0, "folders": {}, "buckets": {}, "progress": {}}


def default_buckets(spark: SparkSession) -> int:
    """Return the configured bucket count for new tables, or Spark's default parallelism if unset."""
    return int(
        spark.conf.get(BUCKETS_SETTING, None) or spark.sparkContext.defaultParallelism
    )


class Store:
    """A set of tables versioned by run under one root directory."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.files = FileSystem(spark, self.root)

    def begin(self, from_empty: bool = False, base: int | None = None) -> Run:
        """Start a run from the latest snapshot, an empty state, or the earlier run ``base``."""
        return Run(self, from_empty, base)

    @property
    def progress(self) -> dict[str, Any]:
        """The job progress recorded by the latest published run."""
        return self.begin().progress

    def read(self, table: Table) -> DataFrame:
        """Read a table's latest snapshot, or return an empty DataFrame if it does not exist."""
        return self.begin().read(table)

    def table(self, name: str) -> DataFrame:
        """Read a table's latest snapshot by name, using its stored schema."""
        return self.spark.read.parquet(self.begin().folder(name))

    def names(self) -> list[str]:
        """List the table names in the latest snapshot."""
        return self.begin().names()

    def adopt(self, paths: Mapping[Table, str]) -> Store:
        """Register existing Parquet files as tables. The files are never modified."""
        run = self.begin()
        for table, path in paths.items():
            run.adopt(table, path)
        run.publish()
        return self

    def replace(self, table: Table, rows: DataFrame) -> DataFrame:
        """Publish a run that replaces one table, and read that table back."""
        run = self.begin()
        run.replace(table, rows)
        run.publish()
        return self.read(table)

    def replace_results(
        self, results: Mapping[str, DataFrame], **progress: Any
    ) -> None:
        """Publish a run that replaces the named tables, writing them concurrently."""
        run = self.begin()
        writes = [(Table(name, df.schema), df) for name, df in results.items()]
        run_concurrently(self.spark, *[partial(run.replace, *args) for args in writes])
        run.publish(**progress)

    def unused_folders(self) -> list[str]:
        """List the directories of superseded tables, superseded runs and unfinished attempts.

        They are safe to delete once no job is running and nothing is reading an older snapshot.
        """
        latest, unused_paths = self.begin(), []
        active_paths = {latest.folder(name) for name in latest.names()}
        active_run_paths = {
            self.run_folder(latest.previous),
            *(path.rpartition("/")[0] for path in active_paths),
        }
        for run_path in map(self.run_folder, self.numbers()):
            if run_path in active_run_paths:
                unused_paths += [
                    f"{run_path}/{name}"
                    for name in self.files.names(run_path)
                    if name != _MANIFEST_FILE
                ]
            else:
                unused_paths.append(run_path)
        return [
            path for path in unused_paths if path not in active_paths
        ] + self.unfinished_folders()

    def unfinished_folders(self) -> list[str]:
        pending_path = f"{self.root}/{_PENDING}"
        return [f"{pending_path}/{name}" for name in self.files.names(pending_path)]

    def run_folder(self, run_number: int) -> str:
        return f"{self.root}/{_RUN_PREFIX}{run_number:06d}"

    def numbers(self) -> list[int]:
        return sorted(
            int(name.removeprefix(_RUN_PREFIX))
            for name in self.files.names(self.root, _RUN_PREFIX)
        )

    def published(self, run_numbers: list[int]) -> Iterator[dict[str, Any]]:
        """Yield manifests of fully published runs only, as object store renames are not atomic."""
        for run_number in run_numbers:
            path = f"{self.run_folder(run_number)}/{_MANIFEST_FILE}"
            if self.files.exists(path):
                manifest = json.loads(self.files.read_text(path))
                if not self.files.exists(
                    f"{self.root}/{_PENDING}/{manifest['attempt']}"
                ):
                    yield manifest


class Run:
    """A transaction on a store. Reads see its base snapshot; writes become visible on ``publish``.

    Each table can be written once. Different tables can be written from different threads.
    """

    def __init__(
        self, store: Store, from_empty: bool = False, base: int | None = None
    ) -> None:
        run_numbers = store.numbers()
        candidates = run_numbers[::-1] if base is None else [base]
        base_manifest = next(
            store.published([] if from_empty else candidates), _EMPTY_MANIFEST
        )
        if base not in (None, base_manifest["run"]):
            raise ValueError(f"{store.root} has no run {base} to start from")
        self.spark = store.spark
        self.number = max(run_numbers, default=0) + 1
        self.previous: int = base_manifest["run"]
        self.progress: dict[str, Any] = dict(base_manifest["progress"])
        self.written: dict[str, WriteResult] = {}
        self._store = store
        self._before = base_manifest
        self._folders: dict[str, int | str] = dict(base_manifest["folders"])
        self._buckets: dict[str, int | None] = dict(base_manifest["buckets"])
        self._attempt = uuid.uuid4().hex
        self.pending = f"{store.root}/{_PENDING}/{self._attempt}"

    def names(self) -> list[str]:
        return sorted(self._before["folders"])

    def has(self, table: Table) -> bool:
        return table.name in self._before["folders"]

    def folder(self, name: str) -> str:
        """Return a table's path: under the run that wrote it, or its registered external location."""
        run_or_path = self._before["folders"][name]
        return (
            run_or_path
            if isinstance(run_or_path, str)
            else f"{self._store.run_folder(run_or_path)}/{name}"
        )

    def read(self, table: Table) -> DataFrame:
        """Read a table's declared columns, or return an empty DataFrame if it does not exist."""
        if not self.has(table):
            return create_empty_df(self.spark, table.schema)
        return self.spark.read.schema(table.schema).parquet(self.folder(table.name))

    def read_buckets(self, table: Table) -> tuple[DataFrame, int | None]:
        """Like :meth:`read`, but expose the bucketing to Spark and also return the bucket count."""
        buckets = self._before["buckets"].get(table.name)
        if not buckets:
            return self.read(table), None
        # Bucketing metadata requires a catalog entry, which can be dropped once the plan is resolved.
        temp_table_name = f"forgelens_{uuid.uuid4().hex}"
        location = self._store.files.qualified(self.folder(table.name))
        self.spark.sql(table.ddl(temp_table_name, buckets, location))
        try:
            return self.spark.table(temp_table_name), buckets
        finally:
            self.spark.sql(f"DROP TABLE {temp_table_name}")

    def buckets(self, table: Table) -> int | None:
        """Return the table's existing or default bucket count, or None if it is not bucketed."""
        if table.bucket_key is None:
            return None
        return self._buckets.get(table.name) or default_buckets(self.spark)

    def adopt(self, table: Table, path: str) -> None:
        """Point a table at existing, immutable Parquet files without moving them."""
        self._folders[table.name], self._buckets[table.name] = path, None

    def replace(
        self,
        table: Table,
        rows: DataFrame,
        in_buckets: bool = False,
        buckets: int | None = None,
        **metrics: Column,
    ) -> WriteResult:
        """Replace a table with ``rows``, which may be derived from it, and observe ``metrics``.

        Set ``in_buckets`` to skip the shuffle when each partition already holds one bucket.
        ``buckets`` overrides the bucket count, for tables whose catalog entry already defines it.
        """
        rows = table.conformed(rows)
        buckets = buckets or self.buckets(table)
        if buckets and not in_buckets:
            rows = rows.repartition(buckets, table.bucket_key)
        path = f"{self.pending}/{table.name}"
        bucket_by = (buckets, table.bucket_key) if buckets else None
        observed_metrics = write_with_metrics(
            rows, path, metrics, table.partitions.names, bucket_by
        )
        self._folders[table.name], self._buckets[table.name] = self.number, buckets
        self.written[table.name] = WriteResult(
            self.spark, path, rows.schema, observed_metrics
        )
        return self.written[table.name]

    def publish(self, **progress: Any) -> None:
        """Atomically commit all writes and the updated job progress. No-op if nothing changed."""
        state = {"folders": self._folders, "progress": {**self.progress, **progress}}
        if any(value != self._before[key] for key, value in state.items()):
            metadata = {
                "run": self.number,
                "attempt": self._attempt,
                "buckets": self._buckets,
            }
            self._store.files.write_text(
                f"{self.pending}/{_MANIFEST_FILE}", json.dumps(metadata | state)
            )
            self._store.files.rename(self.pending, self._store.run_folder(self.number))
