"""Partitioned Parquet tables in the session catalog, loaded incrementally.

Spark's native writer appends each batch as new partitions, which readers discover and prune through
the catalog. Updates rewrite the affected partitions to a new directory and update their locations
in the catalog. The tables are external, so no operation deletes a published file. A session without
a metastore discovers partitions written by other sessions by listing directories.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Collection, Sequence
from math import inf
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, concat_ws, lit, regexp_extract
from pyspark.sql.types import StructType

from forgelens.sources.datasets import build_file_stream_options
from forgelens.sources.files import FileSystem
from forgelens.sources.scratch import observe_metrics
from forgelens.sources.store import Store, default_buckets
from forgelens.tables import DAY_COLUMN, LOAD_COLUMN, Table, quoted, to_sql_literal

# Dynamic overwrite replaces only the partitions present in the input. Each is staged separately
# and then moved into place, so an interrupted write never leaves a partially written partition.
_DYNAMIC_OVERWRITE_OPTIONS = {"partitionOverwriteMode": "dynamic"}
# Table property that tracks the last rewrite applied to the catalog.
_REWRITE_PROPERTY = "forgelens.rewrite"
_EMPTIED = "emptied"
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"

# Partition for rows with a null date, in a table partitioned only by date.
NULL_DAY_PARTITION = f"{DAY_COLUMN}={_NULL_PARTITION_VALUE}"
# Partition prefix for rows with a null load ID.
NULL_LOAD_PARTITION = f"{LOAD_COLUMN}={_NULL_PARTITION_VALUE}"


def describe_table(spark: SparkSession, name: str) -> dict[str, Any] | None:
    """Return the catalog metadata for a table or view, or None if it does not exist."""
    if not spark.catalog.tableExists(name):
        return None
    return json.loads(spark.sql(f"DESCRIBE EXTENDED {name} AS JSON").collect()[0][0])


def folder_digest(spark: SparkSession, path: str) -> str:
    """Return a short hash of the fully qualified path, so equivalent paths hash the same."""
    return hashlib.sha256(FileSystem(spark, path).qualified(path).encode()).hexdigest()[
        :16
    ]


class Database:
    """A database whose tables share a root directory. The default name is derived from its path."""

    def __init__(self, spark: SparkSession, root: str, name: str | None = None) -> None:
        self.spark = spark
        self.root = FileSystem(spark, root).qualified(root)
        self.name = name or f"forgelens_{folder_digest(spark, root)}"
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.name} LOCATION {to_sql_literal(self.root)}"
        )

    def open(self, table: Table) -> CatalogTable:
        """Open a table, creating it if it does not exist."""
        name = f"{self.name}.{table.name}"
        location = f"{self.root}/{table.name}"
        return CatalogTable(self.spark, name, table, location)


class CatalogTable:
    """A partitioned catalog table that supports one writer at a time.

    A missing table is created from its definition, either over the existing data at ``location``
    or in a new directory under its database. Partition names have the form
    ``load_id=7/event_date=2024-03-01``.
    """

    def __init__(
        self, spark: SparkSession, name: str, table: Table, location: str | None = None
    ) -> None:
        self.spark = spark
        self.name = name
        self.table = table
        location = location and FileSystem(spark, location).qualified(location)
        self.created = not spark.catalog.tableExists(name)
        if self.created:
            num_buckets = default_buckets(spark) if table.bucket_key else None
            spark.sql(
                table.ddl(
                    name,
                    num_buckets,
                    location or self._new_folder(),
                    _DYNAMIC_OVERWRITE_OPTIONS,
                )
            )
        self._entry = describe_table(spark, name)
        if not has_expected_layout(self._entry, table):
            raise ValueError(f"{name} is not laid out as {table.name} must be")
        self.location: str = self._entry["location"]
        self.buckets: int | None = self._entry.get("num_buckets")
        self.files = FileSystem(spark, self.location)
        if location not in (None, self.files.qualified(self.location)):
            raise ValueError(f"{name} lies in {self.location}, not in {location}")
        self._rewrites = Store(spark, f"{self.location}/_rewrites")
        self._followed = int(
            self._entry.get("table_properties", {}).get(_REWRITE_PROPERTY, -1)
        )
        self._own_catalog = (
            spark.conf.get("spark.sql.catalogImplementation") == "in-memory"
        )
        self._batch_keys = [key for key in table.partitions.names if key != DAY_COLUMN]
        self._batches: set[str] = set()
        if self._followed < 0 and self.files.exists(self.location):
            spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
        self._catch_up()

    def beside(self, table: Table) -> CatalogTable:
        """Open a companion table, suffixing this table's name and location with ``table.name``."""
        namespace = [self._entry["catalog_name"], *self._entry["namespace"]]
        name = ".".join(
            map(quoted, [*namespace, f"{self._entry['table_name']}_{table.name}"])
        )
        location = f"{self.location}_{table.name}"
        metadata = describe_table(self.spark, name)
        if (
            metadata
            and has_expected_layout(metadata, table)
            and metadata["location"] != location
        ):
            # Stale companion of a dropped table of the same name. It is external, so its files remain.
            self.spark.sql(f"DROP TABLE {name}")
        return CatalogTable(self.spark, name, table, location)

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the given partitions, or by default all that exist at execution time."""
        self._catch_up()
        df = self.spark.table(self.name)
        return (
            df
            if partitions is None
            else df.filter(self._partition().isin([*partitions]))
        )

    def partitions(self, prefix: str = "") -> list[str]:
        """Return partition names, optionally under ``prefix``, without listing data files."""
        self._catch_up()
        return self._registered(prefix)

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Return the names of the partitions that ``rows`` map to."""
        partitions_df = self.table.with_day(rows).select(self._partition())
        return [row[0] for row in partitions_df.distinct().collect()]

    def last_batches(self) -> dict[str, int]:
        """Return the latest batch ID, keyed by the preceding partition values (e.g. the feed).

        Includes batches emptied by a rewrite, so batch IDs are never reused.
        """
        return self._last_batches(self.partitions())

    def last_batch(self) -> int | None:
        """Return the latest batch ID of a table whose first partition column is the batch ID."""
        return self.last_batches().get("")

    def append(self, rows: DataFrame, *batch: int | str) -> int:
        """Append rows with ``batch`` as the leading partition values; return the number written.

        Existing partitions of the batch are skipped, so retrying an interrupted append completes
        it. Missing columns are filled with nulls.
        """
        partition_values = dict(zip(self.table.partitions.names, batch))
        rows = self._fitted(
            rows.withColumns(
                {key: lit(value) for key, value in partition_values.items()}
            )
        )
        batch_prefix = "/".join(
            f"{key}={value}" for key, value in partition_values.items()
        )
        if existing_partitions := self.partitions(batch_prefix):
            rows = rows.filter(~self._partition().isin(existing_partitions))
        observed_df, observation = observe_metrics(self._gathered(rows), {})
        observed_df.write.insertInto(self.name, overwrite=True)
        self._batches.add(batch_prefix)
        return observation.get["rows"]

    def insert(self, rows: DataFrame) -> None:
        """Insert rows into their partitions as new files. A failure may leave a partial write."""
        self._follow_rewrites()
        self._fitted(rows).write.insertInto(self.name)

    def recover(self, after: int | None) -> None:
        """Register batches newer than ``after`` that an interrupted write had moved into place."""
        partition_dirs = self.files.names(
            self.location, f"{self.table.partitions.names[0]}="
        )
        batches = set(partition_dirs) - {NULL_LOAD_PARTITION}
        self._register(
            [
                n
                for n in batches
                if after is None or int(parse_partition_values(n)[0]) > after
            ]
        )

    @property
    def progress(self) -> dict[str, Any]:
        """Progress metadata recorded by rewrites."""
        return self._rewrites.progress

    def rewrite(
        self, rows: DataFrame, partitions: Collection[str], **progress: Any
    ) -> None:
        """Replace ``partitions``, and any other partitions present in ``rows``, with ``rows``.

        New columns are added to the table schema. The old files are retained and serve reads until
        the new ones are complete. The catalog is then updated one partition at a time; if that is
        interrupted, the next job to open the table completes the update.
        """
        run = self._rewrites.begin()
        rebalanced_df = self._gathered(self.table.with_day(rows))
        write_result = run.replace(self.table, rebalanced_df, buckets=self.buckets)
        for name in set(partitions) - set(self._folders_in(write_result.path)):
            # Keep partitions that receive inserts, or the next insert would recreate them over stale files.
            keep_partition = self.buckets or name.startswith(NULL_LOAD_PARTITION)
            self.files.make_folder(
                f"{run.pending}/{self.table.name if keep_partition else _EMPTIED}/{name}"
            )
        declared_columns = self.table.columns + self.table.partitions.names
        new_columns = {
            f.name: f.dataType.simpleString()
            for f in rows.schema
            if f.name not in declared_columns
        }
        if self._batch_keys:
            progress["last_batches"] = self._last_batches(partitions)
        run.publish(columns=run.progress.get("columns", {}) | new_columns, **progress)
        self._follow_rewrites()

    def stream(self, consumer_store: Store) -> DataFrame:
        """Stream a snapshot as of the consumer's first read, followed by all appended rows.

        Later rewrites are ignored, so no row is emitted twice.
        """
        run = consumer_store.begin()
        as_of = run.progress.get(
            f"{self.table.name}_as_of", self._rewrites.begin().previous
        )
        run.publish(**{f"{self.table.name}_as_of": as_of})
        relocations = dict(self._moves(after=0, last=as_of))
        snapshot_dirs = [
            path.removeprefix(f"{self.location}/")
            for path in relocations.values()
            if path
        ]
        partition_glob = "/".join(f"{key}=*" for key in self.table.partitions.names)
        rewrite_glob = f"_rewrites/run=*/{self.table.name}/"
        pattern = f"((?:{rewrite_glob})?{partition_glob})/*$".replace("*", "[^/]*")
        partition_dir = regexp_extract("_metadata.file_path", pattern, 1)
        is_visible = partition_dir.isin(snapshot_dirs) | ~(
            partition_dir.startswith("_") | partition_dir.isin([*relocations])
        )
        reader = self.spark.readStream.schema(self.table.schema).options(
            **build_file_stream_options()
        )
        source_glob = (
            f"{self.location}/{{{partition_glob},{rewrite_glob}{partition_glob}}}"
        )
        return reader.parquet(source_glob, recursiveFileLookup=True).filter(is_visible)

    def unused_folders(self) -> list[str]:
        """Return directories superseded by rewrites or orphaned by interrupted writes."""
        current_dirs = {
            name: f"{self.location}/{name}" for name in self._folders_in(self.location)
        }
        unused_dirs = [
            f"{self.location}/{n}"
            for n in self.files.names(self.location, ".spark-staging")
        ]
        for name, path in self._moves(after=0):
            unused_dirs.append(current_dirs.get(name))
            current_dirs[name] = path
        return [*filter(None, unused_dirs), *self._rewrites.unfinished_folders()]

    def _new_folder(self) -> str:
        database, _, table_name = self.name.rpartition(".")
        database = database or quoted(self.spark.catalog.currentDatabase())
        metadata = dict(self.spark.sql(f"DESCRIBE DATABASE {database}").collect())
        return f"{metadata['Location']}/{table_name.strip('`')}-{uuid.uuid4().hex[:8]}"

    def _last_batches(self, partitions: Collection[str]) -> dict[str, int]:
        """Return the latest batch ID per prefix, across ``partitions`` and the rewrite metadata."""
        batches = (
            parse_partition_values(name)[: len(self._batch_keys)] for name in partitions
        )
        stored_batches = [
            ("/".join(prefix), int(batch_id))
            for *prefix, batch_id in batches
            if batch_id != _NULL_PARTITION_VALUE
        ]
        return dict(
            sorted([*self.progress.get("last_batches", {}).items(), *stored_batches])
        )

    def _partition(self) -> Column:
        """Build an expression for each row's partition name."""
        keys = self.table.partitions.names
        values = [
            coalesce(col(key).cast("string"), lit(_NULL_PARTITION_VALUE))
            for key in keys
        ]
        return concat_ws("/", *[concat(lit(f"{k}="), v) for k, v in zip(keys, values)])

    def _fitted(self, rows: DataFrame) -> DataFrame:
        return conform_to_schema(
            self.table.with_day(rows), self.spark.table(self.name).schema
        )

    def _gathered(self, rows: DataFrame) -> DataFrame:
        """Rebalance date partitions to avoid small files, letting Spark split skewed ones."""
        if not self.table.day:
            return rows
        # Sort by the key (the first column) so lookups can skip row groups using its statistics.
        keys = self.table.partitions.names
        return rows.hint("rebalance", *keys).sortWithinPartitions(
            *keys, self.table.columns[0]
        )

    def _folders_in(self, root: str, keys: Sequence[str] | None = None) -> list[str]:
        """List directories under ``root`` for the given partition columns (default: all)."""
        paths = [""]
        for key in self.table.partitions.names if keys is None else keys:
            paths = [
                f"{parent}/{child}"
                for parent in paths
                for child in self.files.names(root + parent, f"{key}=")
            ]
        return [path[1:] for path in paths]

    def _registered(self, prefix: str = "") -> list[str]:
        partitions_df = self.spark.sql(
            f"SHOW PARTITIONS {self.name} {prefix and _format_partition_spec(prefix)}"
        )
        return [row[0] for row in partitions_df.collect()]

    def _register(self, batches: Collection[str]) -> None:
        """Add missing partitions of ``batches`` to the catalog, skipping rewritten ones."""
        date_keys = [DAY_COLUMN] if self.table.day else []
        partitions = {
            f"{batch}/{date_dir}".rstrip("/")
            for batch in batches
            for date_dir in self._folders_in(f"{self.location}/{batch}", date_keys)
        }
        if (
            partitions := partitions
            and partitions - set(self._registered()) - dict(self._moves(after=0)).keys()
        ):
            specs = " ".join(map(_format_partition_spec, partitions))
            self.spark.sql(f"ALTER TABLE {self.name} ADD IF NOT EXISTS {specs}")

    def _catch_up(self) -> None:
        """Apply pending rewrites and, without a metastore, discover other sessions' appends."""
        self._follow_rewrites()
        if self._own_catalog and self._batch_keys:
            batches = set(self._folders_in(self.location, self._batch_keys))
            if batches - self._batches:
                registered = {
                    name.partition(f"/{DAY_COLUMN}=")[0] for name in self._registered()
                }
                self._register(batches - self._batches - registered)
                self._batches = batches

    def _moves(self, after: int, last: float = inf) -> list[tuple[str, str | None]]:
        """List (partition, path) for rewrites in (after, last], in order; path is None if emptied."""
        relocations: list[tuple[str, str | None]] = []
        run_ids = [
            run_id for run_id in self._rewrites.numbers() if after < run_id <= last
        ]
        for record in self._rewrites.published(run_ids):
            run_dir = self._rewrites.run_folder(record["run"])
            data_dir = f"{run_dir}/{self.table.name}"
            relocations += [
                (name, None) for name in self._folders_in(f"{run_dir}/{_EMPTIED}")
            ]
            relocations += [
                (name, f"{data_dir}/{name}") for name in self._folders_in(data_dir)
            ]
        return relocations

    def _follow_rewrites(self) -> None:
        """Apply published rewrites to the catalog. Safe to retry after an interruption."""
        run = self._rewrites.begin()
        alter_sql = f"ALTER TABLE {self.name}"
        if run.previous == self._followed:
            return
        for column, data_type in run.progress.get("columns", {}).items():
            if column not in self.spark.table(self.name).columns:
                self.spark.sql(f"{alter_sql} ADD COLUMN {quoted(column)} {data_type}")
        relocations = dict(self._moves(self._followed))
        registered = set(self._registered()) if relocations else set()
        location_clauses = {
            name: f"LOCATION {to_sql_literal(path)}"
            for name, path in relocations.items()
            if path
        }
        if to_add := location_clauses.keys() - registered:
            self.spark.sql(
                f"{alter_sql} ADD {' '.join(f'{_format_partition_spec(n)} {location_clauses[n]}' for n in to_add)}"
            )
        for name in registered & location_clauses.keys():
            self.spark.sql(
                f"{alter_sql} {_format_partition_spec(name)} SET {location_clauses[name]}"
            )
        if to_drop := registered & (relocations.keys() - location_clauses.keys()):
            self.spark.sql(
                f"{alter_sql} DROP {', '.join(map(_format_partition_spec, to_drop))}"
            )
        self.spark.sql(
            f"{alter_sql} SET TBLPROPERTIES ('{_REWRITE_PROPERTY}' = '{run.previous}')"
        )
        self._followed = run.previous


def has_expected_layout(metadata: dict[str, Any], table: Table) -> bool:
    """Check that a table is external, partitioned as declared and uses dynamic overwrite."""
    options = {
        key.lower(): value
        for key, value in metadata.get("storage_properties", {}).items()
    }
    return (
        metadata.get("type") == "EXTERNAL"
        and metadata.get("partition_columns") == table.partitions.names
        and all(
            options.get(key.lower()) == value
            for key, value in _DYNAMIC_OVERWRITE_OPTIONS.items()
        )
    )


def conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Select, order and cast columns to match ``schema``, filling missing columns with nulls."""
    source_columns = {name: quoted(name) for name in rows.columns}
    casts = [
        (source_columns.get(f.name, "NULL"), f.dataType.simpleString(), quoted(f.name))
        for f in schema
    ]
    return rows.selectExpr(
        *[f"CAST({expr} AS {data_type}) AS {name}" for expr, data_type, name in casts]
    )


def parse_partition_values(partition: str) -> list[str]:
    """Extract the column values from a partition name."""
    return [part.partition("=")[2] for part in partition.split("/")]


def _format_partition_spec(partition: str) -> str:
    pairs = (part.split("=", 1) for part in partition.split("/"))
    assignments = [
        f"{key} = {'NULL' if value == _NULL_PARTITION_VALUE else to_sql_literal(value)}"
        for key, value in pairs
    ]
    return f"PARTITION ({', '.join(assignments)})"
