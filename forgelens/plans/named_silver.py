"""Load silver from bronze using only their catalog table names."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from forgelens.functions.times import timestamp_literal
from forgelens.operators.joins import unseen
from forgelens.operators.parsing import parse_events
from forgelens.plans.silver import SilverLoadResult, load_silver
from forgelens.sources.catalog import (
    CatalogTable,
    describe_table,
    conform_to_schema,
    has_expected_layout,
)
from forgelens.sources.scratch import (
    new_scratch_path,
    stage,
    temporary_staging,
    write_with_metrics,
)
from forgelens.sources.silver_table import SilverTable
from forgelens.tables import EVENT_COLUMNS, PAYLOAD_COLUMN, SILVER


def load_catalog_silver(
    spark: SparkSession, bronze: str, silver: str, run_time: datetime
) -> SilverLoadResult:
    """Append records from the ``bronze`` table whose ids are not yet in the ``silver`` table.

    Bronze needs only the payload column. Duplicates of a new id and records with no id are also
    appended. Nothing is written if there are no new records. Silver is created only if it is
    missing from the catalog, with the nine typed columns and the load time, partitioned by load and
    date. Any other read failure is raised and never treated as an initial load.
    """
    spark.catalog.refreshTable(bronze)
    records = spark.table(bronze).select(PAYLOAD_COLUMN)
    silver_metadata = describe_table(spark, silver)
    if silver_metadata and not has_expected_layout(silver_metadata, SILVER):
        return _append_to_shared_table(records, silver, run_time).logged()
    table = CatalogTable(spark, silver, SILVER)
    load_result = load_silver(SilverTable(table), records, run_time, keep_copies=True)
    return replace(load_result, created_table=table.created)


@temporary_staging()
def _append_to_shared_table(
    records: DataFrame, silver: str, run_time: datetime
) -> SilverLoadResult:
    """Append to a table created elsewhere, scanning it for ids since it may have other writers."""
    spark = records.sparkSession
    spark.catalog.refreshTable(silver)
    target_df = spark.table(silver)
    actual_types = {field.name: field.dataType for field in target_df.schema}
    if mismatched_columns := [
        name
        for name in EVENT_COLUMNS
        if actual_types.get(name) != SILVER.schema[name].dataType
    ]:
        raise ValueError(
            f"{silver} lacks these columns or has other types for them: {mismatched_columns}"
        )
    new_events = unseen(
        stage(parse_events(records).select(*EVENT_COLUMNS)), target_df, ["event_id"]
    )
    # These files outlive the job: once appended, the new rows cannot be identified in the table.
    scratch_path = new_scratch_path(spark, "appended")
    row_count = write_with_metrics(new_events, scratch_path, {})["rows"]
    staged_df = spark.read.schema(new_events.schema).parquet(scratch_path)
    if row_count:
        output_df = SILVER.with_day(staged_df).withColumn(
            "loaded_at", timestamp_literal(run_time)
        )
        conform_to_schema(output_df, target_df.schema).write.insertInto(silver)
    return SilverLoadResult(row_count, 0, staged_df)
