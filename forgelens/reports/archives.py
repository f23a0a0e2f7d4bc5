"""Reports on hourly archive ingestion: requests, coverage gaps and backfills."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_prepend,
    array_size,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    length,
    lit,
    sequence,
    sort_array,
    split,
    when,
)

from forgelens.functions.archives import archive_name, lagged_hour
from forgelens.functions.times import (
    HOUR,
    period_number,
    period_start,
    to_hour_number,
    utc_date,
    within_hours,
)
from forgelens.operators.counters import TIME_CELL, count_by, time_cell
from forgelens.operators.cursors import events_after
from forgelens.sources.downloads import unpack_blocks
from forgelens.tables import PAYLOAD_COLUMN

HTTP_OK = 200


def requested_archives(fetch_runs: DataFrame, lag_months: int = 1) -> DataFrame:
    """Return the archive each run requests, based on its start hour minus ``lag_months``."""
    hours = fetch_runs.select(
        "run_id", lagged_hour("started_at", lag_months).alias("archive_hour")
    )
    return hours.withColumn("file_name", archive_name("archive_hour"))


def fetch_coverage(fetch_runs: DataFrame, lag_months: int = 1) -> DataFrame:
    """Return fetch counts and status for every hour from the first to the last one requested.

    Months differ in length, so a fixed lag skips some days' archives and loads others repeatedly.
    """
    succeeded = col("http_status") == HTTP_OK
    hour = period_number(lagged_hour("started_at", lag_months), HOUR).alias("hour")
    request_counts = fetch_runs.groupBy(hour).agg(
        count(lit(1)).alias("runs"),
        count_if(succeeded).alias("successes"),
        count_distinct(when(succeeded, utc_date("started_at"))).alias("success_days"),
    )
    all_hours = fetch_runs.agg(
        sequence(F.min(hour), F.max(hour)).alias("hours")
    ).select(explode("hours").alias("hour"))
    counts = all_hours.join(request_counts, "hour", "left").fillna(0)
    status = (
        when(col("runs") == 0, "skipped")
        .when(col("successes") == 0, "failed")
        .when(col("success_days") > 1, "repeated")
        .otherwise("fetched")
    )
    return counts.select(
        period_start(col("hour"), HOUR).alias("archive_hour"),
        "runs",
        "successes",
        "success_days",
        status.alias("status"),
    )


def missing_hours(events: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Return hours with no events in ``[start, end]``, each with its gap's start and length."""
    start_hour = to_hour_number(start)
    end_hour = to_hour_number(end)
    observed_hours = (
        events.filter(within_hours("created_at", start_hour, end_hour + 1))
        .select(period_number("created_at", HOUR).alias("hour"))
        .distinct()
        # The collected list is bounded: at most one value per hour in the range.
        .agg(sort_array(collect_list("hour")).alias("hours"))
    )
    adjacent_pairs = arrays_zip(
        array_prepend("hours", lit(start_hour - 1).cast("long")).alias("before"),
        array_append("hours", lit(end_hour + 1).cast("long")).alias("after"),
    )
    gap_start = col("before") + 1
    gap_end = col("after") - 1
    gap_hours = (
        observed_hours.select(inline(adjacent_pairs))
        .filter(gap_start <= gap_end)
        .withColumn("hour", explode(sequence(gap_start, gap_end)))
        .withColumn("archive_hour", period_start(col("hour"), HOUR))
    )
    return gap_hours.select(
        "archive_hour",
        archive_name("archive_hour").alias("file_name"),
        period_start(gap_start, HOUR).alias("gap_start"),
        (gap_end - gap_start + 1).cast("int").alias("gap_hours"),
    )


def audit_downloads(downloads: DataFrame) -> DataFrame:
    """Return each archive's total and invalid download counts, errors and valid downloads' lines."""
    download_counts = downloads.groupBy("file_name").agg(
        count(lit(1)).alias("downloads")
    )
    unpack_stats = (
        unpack_blocks(downloads)
        .groupBy("file_name")
        .agg(
            count("problem").alias("unsound"),
            sort_array(collect_set("problem")).alias("problems"),
            F.sum(array_size(split("text", "\n"))).alias("lines"),
        )
    )
    return (
        download_counts.join(unpack_stats, "file_name", "left")
        .fillna(0)
        .withColumn("problems", coalesce("problems", array()))
    )


def landed_archives(bronze: DataFrame) -> DataFrame:
    """Return record and payload character counts per archive and ingestion time."""
    return bronze.groupBy("file_name", "emitted_at").agg(
        count(lit(1)).alias("records"),
        F.sum(length(PAYLOAD_COLUMN)).alias("characters"),
    )


def recovered_events(time_counts: DataFrame, backfilled: DataFrame) -> DataFrame:
    """Return each heatmap cell's count after a backfill, with the increment as ``added``."""
    backfill_counts = count_by(events_after(backfilled), *time_cell()).toDF(
        *TIME_CELL, "added"
    )
    cell_counts = time_counts.select(*TIME_CELL, "event_count")
    return cell_counts.join(backfill_counts, list(TIME_CELL), "left").fillna(
        0, ["added"]
    )
