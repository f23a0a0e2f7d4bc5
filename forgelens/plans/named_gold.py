"""Expose gold as catalog tables and views that SQL clients can query and operators can correct.

The cursors and the four counters are tables, and each refresh starts from their contents. To
recompute a counter from SQL, truncate or drop it and rewind or delete its cursor. Only a dropped
counter is reinitialized from the counts of expired events.

All reader-facing views are built on the ``gold_run`` view, which points to a run's directory. A
refresh writes its directory, repoints the five tables, and alters that view last. If it is
interrupted at any point, every view still serves the old run, and the next job finishes the switch.
"""

from __future__ import annotations

import re
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from forgelens.plans.gold import COUNTERS
from forgelens.reports.panels import ACTOR_SHARE_LABELS, EVENT_SHARE_LABELS
from forgelens.sources.catalog import describe_table
from forgelens.sources.literals import create_empty_df
from forgelens.sources.store import Run, Store
from forgelens.tables import CURSORS, SUMMARY, Table, quoted, to_sql_literal

STATE_TABLES = {
    table.name: table for table in (CURSORS, *(counter.counts for counter in COUNTERS))
}
VIEWS = {
    SUMMARY.name: SUMMARY,
    **{counter.name: counter.result for counter in COUNTERS},
    "counted_until": CURSORS,
}

_METRIC_SQL = "SELECT value FROM {{db}}.summary_metrics WHERE metric_name = '{}'"
_SHARES_SQL = (
    "SELECT * EXCEPT (last_updated) FROM {{db}}.summary_metrics WHERE metric_name IN {}"
)
_HOUR_COLUMNS_SQL = ", ".join(
    f"sum(if(hour_of_day = {h}, event_count, 0)) AS h{h:02d}" for h in range(24)
)

# The query behind each dashboard panel's ``panel_<name>`` view; ``db`` is the database name.
PANEL_SQL = {
    "total_events": _METRIC_SQL.format("Total Events"),
    "total_contributors": _METRIC_SQL.format("Distinct Actors"),
    "total_repositories": _METRIC_SQL.format("Distinct Repositories"),
    "event_types": "SELECT event_type, event_count, percentage FROM {db}.event_distribution",
    "activity_heatmap": (
        f"SELECT day_of_week_index, day_of_week_name, {_HOUR_COLUMNS_SQL} "
        "FROM {db}.temporal_patterns GROUP BY ALL"
    ),
    "top_contributors": "SELECT * EXCEPT (last_updated) FROM {db}.top_actors",
    "top_repositories": "SELECT * EXCEPT (last_updated) FROM {db}.top_repos",
    "bot_org_actors": _SHARES_SQL.format(tuple(ACTOR_SHARE_LABELS)),
    "bot_org_events": _SHARES_SQL.format(tuple(EVENT_SHARE_LABELS)),
}

# A single table holding the rows of all views (a few hundred), with one struct column per view.
_RESULTS = "gold_run"


def _parse_run_number(path: str) -> int:
    return int(re.findall(r"/run=(\d+)/", path)[-1])


class CatalogGoldStore(Store):
    """A store that keeps its state in catalog tables and can be passed to any gold job."""

    def __init__(self, spark: SparkSession, root: str, database: str) -> None:
        super().__init__(spark, root)
        self.root = self.files.qualified(root)
        self.database = database

    def begin(self, from_empty: bool = False, base: int | None = None) -> Run:
        self.switch()
        return _CatalogRun(self, from_empty, base)

    def switch(self) -> None:
        """Point all tables and views at the latest published run. Safe to retry if interrupted."""
        run = Run(self)
        sql = self.spark.sql
        db = self.database
        if not run.previous:
            return
        view_metadata = describe_table(self.spark, f"{db}.{_RESULTS}")
        source_query = f"SELECT * FROM parquet.{quoted(run.folder(_RESULTS))}"
        if view_metadata and view_metadata["view_text"] == source_query:
            return
        for name in sorted(STATE_TABLES.keys() & run.names()):
            if view_metadata and _parse_run_number(
                run.folder(name)
            ) <= _parse_run_number(view_metadata["view_text"]):
                continue
            if not self.spark.catalog.tableExists(f"{db}.{name}"):
                # Create a managed table, since TRUNCATE does not work on external tables.
                sql(
                    STATE_TABLES[name].ddl(
                        f"{db}.{name}", run.buckets(STATE_TABLES[name])
                    )
                )
            sql(
                f"ALTER TABLE {db}.{name} SET LOCATION {to_sql_literal(run.folder(name))}"
            )
        if not view_metadata:
            sql(f"CREATE VIEW {db}.{_RESULTS} AS {source_query} LIMIT 0")
        format_view_query = "SELECT own.* FROM (SELECT {} AS own FROM {}.{}) WHERE own IS NOT NULL".format
        queries = {name: format_view_query(name, db, _RESULTS) for name in VIEWS}
        queries |= {
            f"panel_{name}": query.format(db=db) for name, query in PANEL_SQL.items()
        }
        for name, query in queries.items():
            if not self.spark.catalog.tableExists(f"{db}.{name}"):
                sql(f"CREATE VIEW {db}.{name} AS {query}")
        sql(f"ALTER VIEW {db}.{_RESULTS} AS {source_query}")


class _CatalogRun(Run):
    """A run that reads its state from the catalog, unless ``from_empty`` or ``base`` is set."""

    def __init__(
        self, gold: CatalogGoldStore, from_empty: bool, base: int | None
    ) -> None:
        super().__init__(gold, from_empty, base)
        self._gold = gold
        self._by_name = () if from_empty or base is not None else STATE_TABLES

    def has(self, table: Table) -> bool:
        if table.name not in self._by_name:
            return super().has(table)
        return self.spark.catalog.tableExists(self._name(table))

    def read(self, table: Table) -> DataFrame:
        if table.name not in self._by_name:
            return super().read(table)
        if not self.has(table):
            return create_empty_df(self.spark, table.schema)
        # The cached file listing may be stale if another session replaced the files.
        self.spark.catalog.refreshTable(self._name(table))
        return self.spark.table(self._name(table)).select(*table.columns)

    def read_buckets(self, table: Table) -> tuple[DataFrame, int | None]:
        if table.name not in self._by_name:
            df, num_buckets = super().read_buckets(table)
            return df, (
                num_buckets
                if num_buckets and num_buckets == self.buckets(table)
                else None
            )
        return self.read(table), self.buckets(table) if self.has(table) else None

    def buckets(self, table: Table) -> int | None:
        """Return the catalog table's bucket count, even if None, since its readers rely on it."""
        metadata = (
            describe_table(self.spark, self._name(table))
            if table.name in STATE_TABLES
            else None
        )
        if metadata is None:
            return super().buckets(table)
        is_unpartitioned_parquet = (
            metadata.get("provider", "").lower() == "parquet"
            and "partition_columns" not in metadata
        )
        if not is_unpartitioned_parquet or metadata.get("bucket_columns") not in (
            None,
            [table.bucket_key],
        ):
            raise ValueError(
                f"{self._name(table)} must be plain Parquet, or bucketed by its key"
            )
        return metadata.get("num_buckets")

    def adopt(self, table: Table, path: str) -> None:
        """Import the data by copying it, since SQL can modify the files behind a catalog table."""
        self.replace(table, self.spark.read.schema(table.schema).parquet(path))

    def publish(self, **progress: Any) -> None:
        for name, table in STATE_TABLES.items():
            if name not in self.written and not self.has(table):
                self.replace(table, self.read(table))
        view_dfs = [self._as_struct(table, name) for name, table in VIEWS.items()]
        combined_df = reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), view_dfs
        )
        self.replace(Table(_RESULTS, combined_df.schema), combined_df.hint("rebalance"))
        super().publish(**progress)
        self._gold.switch()

    def _name(self, table: Table) -> str:
        return f"{self._gold.database}.{table.name}"

    def _as_struct(self, table: Table, name: str) -> DataFrame:
        """Return a view's pending rows as a struct column, read via a temp view named after it."""
        write_result = self.written.get(table.name)
        temp_view = quoted(f"{self._gold.database}_next_{name}")
        (
            self.read(table) if write_result is None else write_result.frame
        ).createOrReplaceTempView(temp_view)
        try:
            return self.spark.table(temp_view).select(
                struct(*table.columns).alias(name)
            )
        finally:
            self.spark.sql(f"DROP VIEW {temp_view}")
