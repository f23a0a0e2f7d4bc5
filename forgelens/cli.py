"""The command line: ``python -m forgelens <command>``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql.functions import expr

from forgelens.plans import cycle, learning
from forgelens.plans.bronze import load_staged_csv, unpack_downloads
from forgelens.plans.gold import GoldOptions, refresh_gold
from forgelens.plans.named_silver import load_catalog_silver
from forgelens.plans.purge import purge_accounts
from forgelens.plans.reporting import REPORTS, refresh_reports
from forgelens.plans.retention import expire_silver
from forgelens.plans.silver import add_action, compact_silver, repair_ids
from forgelens.queries.catalog import QUERIES
from forgelens.session import build_session
from forgelens.sources.store import Store
from forgelens.streaming import activity, gold
from forgelens.streaming.silver import STREAMED_SILVER, silver_job
from forgelens.tables import ACTOR_LABELS, BRONZE, DOWNLOADS, PAYLOAD_COLUMN, SILVER

# Each streaming job, and the table that it follows.
STREAMS = {
    "bursts": (activity.bursts_job, SILVER),
    "counters": (gold.counters_job, SILVER),
    "hourly": (partial(activity.hourly_activity_job, text=PAYLOAD_COLUMN), BRONZE),
    "leaderboards": (gold.leaderboards_job, SILVER),
    "sessions": (activity.sessions_job, SILVER),
    "silver": (silver_job, BRONZE),
    "totals": (gold.totals_job, SILVER),
}
STREAM_TABLES = (*activity.DATE_PARTITIONED_TABLES, STREAMED_SILVER)


def _create_warehouse(spark: SparkSession, args: argparse.Namespace) -> cycle.Warehouse:
    return cycle.Warehouse(spark, args.warehouse, args.database)


def _build_gold_options(args: argparse.Namespace) -> GoldOptions:
    """A warehouse that is refreshed every hour should not read all of silver each time."""
    return GoldOptions(
        incremental_summary=True, count_late_events=not args.event_time_cursors
    )


def _cycle(spark: SparkSession, args: argparse.Namespace) -> None:
    """Land waiting archives and carry them through silver and gold to the dashboard."""
    choices = (
        _build_gold_options(args),
        args.keep_copies,
        args.rebuild,
        args.archive_to,
    )
    cycle.run_cycle(
        _create_warehouse(spark, args), args.landing, args.run_time, *choices
    )


def _load_csv(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load a connector's new CSV files and carry them through to the dashboard."""
    warehouse = _create_warehouse(spark, args)
    load_staged_csv(
        warehouse.bronze,
        args.staged,
        args.run_time,
        args.header,
        archive_to=args.archive_to,
        line_end="\r\n" if args.crlf else "\n",
        set_aside=args.set_aside,
    )
    cycle.load_new_records(warehouse, args.run_time, args.keep_copies)
    cycle.update_gold(warehouse, args.run_time, _build_gold_options(args), args.rebuild)
    cycle.publish_dashboard(warehouse)


def _load_table(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load one catalog table of payloads into another, and refresh a warehouse's gold from that."""
    store = _create_warehouse(spark, args).gold
    load_catalog_silver(spark, args.bronze, args.silver, args.run_time)
    refresh_gold(store, spark.table(args.silver), args.run_time)


def _unpack(spark: SparkSession, args: argparse.Namespace) -> None:
    """Unpack a Parquet table of gzip downloads into lines, and list the unsound downloads."""
    downloads = spark.read.schema(DOWNLOADS.schema).parquet(args.downloads)
    unpack_downloads(Store(spark, args.store), downloads)


def _rebuild(spark: SparkSession, args: argparse.Namespace) -> None:
    """Recount gold from all of silver, which recovers late events."""
    warehouse = _create_warehouse(spark, args)
    if args.compact:
        compact_silver(warehouse.silver)
    cycle.update_gold(warehouse, args.run_time, _build_gold_options(args), rebuild=True)
    cycle.publish_dashboard(warehouse)


def _reload(spark: SparkSession, args: argparse.Namespace) -> None:
    """Delete the events that meet an SQL condition, and load those that bronze has again."""
    warehouse = _create_warehouse(spark, args)
    condition = expr(args.where)
    cycle.reload_events(
        warehouse, condition, args.run_time, _build_gold_options(args), args.since
    )
    cycle.publish_dashboard(warehouse)


def _compact_ids(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the small files that loads have added to silver's id table. No event is read."""
    print(
        f"compacted {_create_warehouse(spark, args).silver.compact_ids()} ranges of ids"
    )


def _repair_ids(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add the stored events that silver's id table lacks, so that none is loaded again."""
    print(f"listed {repair_ids(_create_warehouse(spark, args).silver)} ids")


def _expire(spark: SparkSession, args: argparse.Namespace) -> None:
    """Move old events out of silver. They stay counted, and are not loaded again."""
    warehouse = _create_warehouse(spark, args)
    warehouse.silver.finish()
    cycle.update_gold(warehouse, args.run_time, _build_gold_options(args))
    expire_silver(warehouse.silver, args.before, args.run_time)


def _purge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Remove the accounts that a Parquet table lists in its column actor_id."""
    listed = spark.read.parquet(args.accounts)
    print(
        purge_accounts(
            _create_warehouse(spark, args),
            listed,
            args.run_time,
            _build_gold_options(args),
        )
    )


def _add_action(spark: SparkSession, args: argparse.Namespace) -> None:
    """Widen silver with each event's action, such as "opened", filled in from bronze."""
    warehouse = _create_warehouse(spark, args)
    add_action(warehouse.silver, warehouse.bronze.read())


def _daily(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add newly loaded events to the stored counts and sketches per date and event type."""
    cycle.update_daily_tables(_create_warehouse(spark, args))


def _learn(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train a model on a warehouse's events and store what it finds among the reports."""
    warehouse = _create_warehouse(spark, args)
    store = warehouse.reports
    silver = warehouse.silver.read()
    if args.model == "automation":
        labels = spark.read.schema(ACTOR_LABELS.schema).parquet(args.labels)
        learning.store_automation_scores(store, silver, labels)
    elif args.model == "segments":
        learning.store_segments(store, silver)
    elif args.model == "forecast":
        learning.store_forecast(store, silver, args.as_of)
    else:
        learning.store_recommendations(store, silver, args.as_of)


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compute reports on a warehouse and store them in it."""
    refresh_reports(_create_warehouse(spark, args), args.names)


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Follow a warehouse's bronze or silver with a streaming job that has a store of its own."""
    warehouse = _create_warehouse(spark, args)
    job, table = STREAMS[args.name]
    store = Store(spark, args.store)
    rows = (warehouse.bronze if table is BRONZE else warehouse.silver.events).stream(
        store
    )
    job(rows.select(*table.columns), store).start(args.every).awaitTermination()


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a Spark SQL statement on a warehouse's tables and print the first rows."""
    warehouse = _create_warehouse(spark, args)
    current = spark.catalog.currentDatabase()
    warehouse.register()
    spark.catalog.setCurrentDatabase(warehouse.database.name)
    try:
        spark.sql(args.statement).show(args.rows, truncate=40)
    finally:
        spark.catalog.setCurrentDatabase(current)


def _unused(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the folders that no current table uses, for a retention job."""
    folders = _create_warehouse(spark, args).unused_folders(args.keep_gold)
    if args.store:
        store = Store(spark, args.store)
        kept = [
            t for t in STREAM_TABLES if store.files.exists(f"{store.root}/{t.name}")
        ]
        for holder in (
            store,
            *(activity.open_partitioned_table(store, table) for table in kept),
        ):
            folders += holder.unused_folders()
    for folder in folders:
        print(folder)


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a query on a folder of Parquet tables."""
    result = QUERIES[args.name](spark, args.data)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.rows, truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="forgelens")
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(action: Callable[..., None], *folders: str) -> argparse.ArgumentParser:
        name = action.__name__.strip("_").replace("_", "-")
        text = inspect.getdoc(action)
        sub = commands.add_parser(name, help=text, description=text)
        sub.set_defaults(action=action)
        for folder in folders:
            sub.add_argument(f"--{folder}", required=True, metavar="FOLDER")
        if "warehouse" in folders:
            sub.add_argument(
                "--database", help="its name in the catalog; by default, a hash"
            )
        return sub

    def switch(sub: argparse.ArgumentParser, name: str, text: str) -> None:
        sub.add_argument(f"--{name}", action="store_true", help=text)

    time = {"type": datetime.fromisoformat, "default": datetime.now(timezone.utc)}

    load_csv = command(_load_csv, "warehouse", "staged")
    load_csv.add_argument(
        "--header", nargs="+", default=BRONZE.columns, help="the files' columns"
    )
    switch(load_csv, "crlf", "rows end in a carriage return and a line feed")
    switch(load_csv, "set-aside", "list the files that do not fit, and land the others")
    loads = [command(_cycle, "warehouse", "landing"), load_csv]
    for sub in loads:
        switch(sub, "keep-copies", "append repeats of a new event too")
        switch(sub, "rebuild", "recount gold, as a backfill needs")
        sub.add_argument(
            "--archive-to", metavar="FOLDER", help="move landed files there"
        )

    sub = command(_load_table, "warehouse")
    sub.add_argument("--run-time", **time, help="the stamp on new rows; by default now")
    for layer in ("bronze", "silver"):
        sub.add_argument(f"--{layer}", required=True, metavar="TABLE")

    expire = command(_expire, "warehouse")
    expire.add_argument(
        "--before", required=True, type=datetime.fromisoformat, metavar="TIME"
    )

    rebuild = command(_rebuild, "warehouse")
    switch(rebuild, "compact", "first keep one row per event id")

    reload = command(_reload, "warehouse")
    reload.add_argument(
        "--where", required=True, metavar="SQL", help="a condition on silver"
    )
    reload.add_argument(
        "--since", type=datetime.fromisoformat, help="skip earlier deliveries"
    )

    for sub in (
        *loads,
        rebuild,
        reload,
        expire,
        command(_purge, "warehouse", "accounts"),
    ):
        switch(
            sub, "event-time-cursors", "follow event time, and so pass over late events"
        )
        sub.add_argument(
            "--run-time", **time, help="the stamp on new rows; by default now"
        )

    command(_unpack, "downloads", "store")
    command(_add_action, "warehouse")
    command(_compact_ids, "warehouse")
    command(_repair_ids, "warehouse")
    command(_daily, "warehouse")

    models = command(_learn, "warehouse").add_subparsers(dest="model", required=True)
    models.add_parser("automation").add_argument(
        "--labels", required=True, metavar="FOLDER"
    )
    models.add_parser("segments")
    for model in ("forecast", "recommendations"):
        models.add_parser(model).add_argument(
            "--as-of", **time, help="learn from before then"
        )

    sub = command(_report, "warehouse")
    sub.add_argument(
        "names", nargs="+", choices=REPORTS, metavar="NAME", help=", ".join(REPORTS)
    )

    sub = command(_stream, "warehouse", "store")
    sub.add_argument("name", choices=STREAMS)
    sub.add_argument(
        "--every", help='an interval such as "1 minute"; by default, until caught up'
    )

    sub = command(_sql, "warehouse")
    sub.add_argument("statement", nargs="?", default="SHOW TABLES")
    sub.add_argument("--rows", type=int, default=20)

    sub = command(_unused, "warehouse")
    sub.add_argument(
        "--store", metavar="FOLDER", help="that of a stream, to list as well"
    )
    sub.add_argument(
        "--keep-gold", type=int, default=0, help="how many of gold's runs to spare"
    )

    sub = command(_query, "data")
    sub.add_argument("name", choices=QUERIES, metavar="NAME", help=", ".join(QUERIES))
    sub.add_argument(
        "--out", metavar="FOLDER", help="write the result to this new folder"
    )
    sub.add_argument("--rows", type=int, default=20)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("forgelens").setLevel(logging.INFO)
    args.action(build_session(), args)
