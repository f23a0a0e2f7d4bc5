"""Helpers to build small test tables and compare results regardless of row order and time zone."""

from __future__ import annotations

import gzip
import json
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from forgelens.plans.cycle import Warehouse
from forgelens.tables import BRONZE, SILVER

# Disable broadcast joins and lower the hot-key threshold so small inputs use the large-data paths.
LARGE_DATA_SETTINGS = {
    "spark.forgelens.broadcastBytes": "0",
    "spark.forgelens.hotKeyRows": "4",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def utc(text: str | None) -> datetime | None:
    return (
        None
        if text is None
        else datetime.fromisoformat(text).replace(tzinfo=timezone.utc)
    )


RUN_TIME = utc("2024-04-02")


def make_arrow_table(schema: StructType, rows: Iterable[Sequence | dict]) -> pa.Table:
    field_names = schema.fieldNames()
    records = [
        row if isinstance(row, dict) else dict(zip(field_names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def frame(spark: SparkSession, schema: StructType | str, rows: Iterable) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_parquet(path: Path, schema: StructType, rows: Iterable) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(schema, rows), path)
    return str(path)


def _normalize_value(value: object) -> object:
    if isinstance(value, datetime):
        return value.replace(tzinfo=value.tzinfo or timezone.utc).astimezone(
            timezone.utc
        )
    return tuple(value) if isinstance(value, list) else value


def collect_multiset(
    result: DataFrame | pa.Table | Iterable[tuple], *columns: str
) -> Counter:
    """Count occurrences of each row, optionally selecting ``columns`` from a DataFrame first."""
    if isinstance(result, DataFrame):
        result = result.select(*(columns or result.columns)).toArrow()
    if isinstance(result, pa.Table):
        result = zip(
            *[map(_normalize_value, column.to_pylist()) for column in result.columns]
        )
    return Counter(result)


def collect_dict(df: DataFrame, key_column: str, *value_columns: str) -> dict:
    """Collect a DataFrame into a dict of key to value or tuple of values. Keys must be unique."""
    rows = list(collect_multiset(df, key_column, *value_columns).elements())
    values_by_key = {
        row[0]: row[1] if len(value_columns) == 1 else row[1:] for row in rows
    }
    assert len(values_by_key) == len(rows)
    return values_by_key


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run a statement in DuckDB with a view for each Parquet table in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    def get_column_types(table: pa.Table) -> list[tuple[str, int]]:
        return [(field.name, field.type.id) for field in table.schema]

    assert get_column_types(actual) == get_column_types(expected)
    assert collect_multiset(actual) == collect_multiset(expected)


def make_event(event_id=1, kind="PushEvent", at="2024-01-07 00:00", **columns) -> dict:
    """Build a silver event row. All accounts and repositories in these tests are synthetic."""
    return {
        "event_id": event_id,
        "event_type": kind,
        "created_at": utc(at),
        "actor_id": 10,
        "actor_login": "alice",
        "repo_id": 100,
        "repo_name": "acme/api",
        "org_id": None,
        "org_login": None,
        "loaded_at": utc("2024-02-01"),
        **columns,
    }


def document(row: dict, **extra) -> str:
    """Serialize a silver row to the raw JSON format used in archives."""
    created_at = row["created_at"]
    fields = {
        "id": None if row["event_id"] is None else str(row["event_id"]),
        "type": row["event_type"],
        "actor": {"id": row["actor_id"], "login": row["actor_login"]},
        "repo": {"id": row["repo_id"], "name": row["repo_name"]},
        "created_at": created_at and created_at.isoformat().replace("+00:00", "Z"),
    }
    if row["org_id"] is not None or row["org_login"] is not None:
        fields["org"] = {"id": row["org_id"], "login": row["org_login"]}
    return json.dumps({**fields, **extra}, ensure_ascii=False)


def make_silver_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return frame(spark, SILVER.schema, rows)


def make_bronze_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    records = [
        (row_number, utc("2024-03-01"), text)
        for row_number, text in enumerate(texts, start=1)
    ]
    return frame(spark, BRONZE.schema, records)


def write_archive(directory: Path, filename: str, lines: Iterable[str]) -> None:
    directory.mkdir(parents=True, exist_ok=True)
    (directory / filename).write_bytes(
        gzip.compress("".join(f"{line}\n" for line in lines).encode())
    )


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def find_shuffled_scans(plan: str) -> list[str]:
    """Return the plan's FileScan lines that have an Exchange ancestor, excluding IsNull scans."""
    ancestors: list[tuple[int, str]] = []
    scans = []
    for line in plan.splitlines():
        depth = re.search(r"[A-Za-z*]|$", line).start()
        ancestors = [entry for entry in ancestors if entry[0] < depth]
        if (
            "FileScan" in line
            and "[IsNull(" not in line
            and any("Exchange" in p for _, p in ancestors)
        ):
            scans.append(line)
        ancestors.append((depth, line))
    return scans


@contextmanager
def stopped_at(target: object, method_name: str, after: bool = False) -> Iterator[None]:
    """Inject a failure into a method and expect the block to raise it.

    If ``after`` is true, the original method runs to completion before the failure.
    """
    original_method = getattr(target, method_name)

    def inject_failure(*args, **kwargs):
        if after:
            original_method(*args, **kwargs)
        raise RuntimeError("stopped")

    with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(
        Exception, match="stopped"
    ):
        monkeypatch.setattr(target, method_name, inject_failure)
        yield


def reopen_in_new_catalog(warehouse: Warehouse) -> Warehouse:
    """Reopen the warehouse directories under a fresh database to simulate a new session."""
    return Warehouse(
        warehouse.spark, warehouse.root, f"{warehouse.database.name}_again"
    )


def list_files(root: str | Path) -> set[Path]:
    return {path for path in Path(root).rglob("*") if path.is_file()}
