"""Data quality gate between silver and gold: quarantine invalid rows and block failed loads."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    isnull,
    lit,
    size,
    when,
)
from pyspark.sql.types import ArrayType

from forgelens.functions.times import EPOCH, timestamp_literal
from forgelens.operators.joins import join_lookup
from forgelens.plans.gold import GoldRefreshResult, rebuild_gold
from forgelens.session import run_concurrently
from forgelens.sources.scratch import stage, temporary_staging
from forgelens.sources.store import Store
from forgelens.tables import BOOLEAN, LONG, SILVER, STRING, TIMESTAMP, Table, columns

REQUIRED_COLUMNS = ("event_id", "event_type", "created_at", "actor_id", "repo_id")

LOAD_VERDICTS = Table(
    "load_verdicts",
    columns(loaded_at=TIMESTAMP, row_count=LONG, bad_rows=LONG, passed=BOOLEAN),
)
QUARANTINED_EVENTS = Table(
    "quarantined_events", SILVER.with_columns(reasons=ArrayType(STRING)).schema
)
HELD_EVENTS = Table("held_events", SILVER.schema)


def validation_errors() -> Column:
    """Return an array column naming the checks a silver row fails; empty for a valid row."""
    checks = {f"null_{name}": isnull(name) for name in REQUIRED_COLUMNS}
    checks["after_its_load"] = col("created_at") > col("loaded_at")
    checks["not_after_epoch"] = col("created_at") <= timestamp_literal(EPOCH)
    return array_compact(
        array(*[when(failed, name) for name, failed in checks.items()])
    )


def _validate_schema(silver: DataFrame) -> None:
    actual_types = {field.name: field.dataType for field in silver.schema}
    if mismatched_columns := [
        field.name
        for field in SILVER.schema
        if actual_types.get(field.name) != field.dataType
    ]:
        raise ValueError(
            f"silver lacks these columns or has other types for them: {mismatched_columns}"
        )


@temporary_staging()
def rebuild_gated_gold(
    gold: Store,
    review_store: Store,
    silver: DataFrame,
    run_time: datetime,
    max_invalid_percent: int = 5,
) -> GoldRefreshResult:
    """Rebuild gold from the valid rows of loads with at most ``max_invalid_percent`` invalid rows.

    Each load's validation result, the invalid rows with their failure reasons, and the valid rows
    of failed loads are written to ``review_store``. All outputs are overwritten, so a rerun leaves
    the counts unchanged.
    """
    _validate_schema(silver)
    checked_df = silver.select(*SILVER.columns, validation_errors().alias("reasons"))
    is_invalid = size("reasons") > 0
    load_stats = stage(
        checked_df.groupBy("loaded_at")
        .agg(count(lit(1)).alias("row_count"), count_if(is_invalid).alias("bad_rows"))
        .withColumn(
            "passed", col("bad_rows") * 100 <= col("row_count") * max_invalid_percent
        )
    )
    failed_loads = stage(load_stats.frame.filter("NOT passed").select("loaded_at"))
    valid_df = checked_df.filter(~is_invalid).drop("reasons")
    run = review_store.begin()
    run_concurrently(
        run.spark,
        lambda: run.replace(LOAD_VERDICTS, load_stats.frame),
        lambda: run.replace(QUARANTINED_EVENTS, checked_df.filter(is_invalid)),
        lambda: run.replace(
            HELD_EVENTS, join_lookup(valid_df, failed_loads, ["loaded_at"], "left_semi")
        ),
    )
    run.publish()
    return rebuild_gold(
        gold, join_lookup(valid_df, failed_loads, ["loaded_at"], "left_anti"), run_time
    )
