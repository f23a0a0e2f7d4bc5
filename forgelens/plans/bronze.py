"""Ingest raw records into the bronze layer without modifying them.

Bronze is a catalog table partitioned by feed and batch. Spark's file stream checkpoints track the
files in each batch, and a batch already in bronze is never appended again, so every file is
ingested exactly once. A run never lists bronze's files.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, lit, map_from_arrays, trim
from pyspark.sql.types import MapType

from forgelens.functions.numbers import total
from forgelens.functions.times import timestamp_literal
from forgelens.operators.copies import with_delivery_metadata
from forgelens.operators.joins import join_lookup, broadcast_if_small
from forgelens.operators.ranking import rank_all
from forgelens.session import run_concurrently
from forgelens.sources.archives import to_bronze_records, stream_archives
from forgelens.sources.catalog import CatalogTable, folder_digest
from forgelens.sources.downloads import (
    unpack_blocks,
    explode_lines,
    get_failed_downloads,
)
from forgelens.sources.files import FileSystem
from forgelens.sources.scratch import stage, temporary_staging
from forgelens.sources.staged_csv import (
    validate_csv_files,
    read_staged_csv,
    stream_staged_csv,
    stream_raw_csv,
    write_staged_csv,
)
from forgelens.sources.store import Store
from forgelens.streaming.runner import start_stream
from forgelens.tables import (
    BRONZE,
    BATCH_PARTITIONING,
    LONG,
    PAYLOAD_COLUMN,
    STRING,
    TIMESTAMP,
    Table,
    columns,
)

log = logging.getLogger(__name__)

UNPACKED_LINES = Table(
    "unpacked_lines",
    columns(download_id=LONG, file_name=STRING, line_no=LONG, line=STRING),
)
INVALID_DOWNLOADS = Table(
    "unsound_downloads", columns(download_id=LONG, file_name=STRING, problem=STRING)
)

# The stored bronze schema: each record plus whatever lineage metadata its feed provides.
_LINEAGE_COLUMNS = {
    "landed_at": TIMESTAMP,
    "file_name": STRING,
    "download_id": LONG,
    "line_no": LONG,
}
LANDED_BRONZE = Table(
    BRONZE.name,
    BRONZE.with_columns(**_LINEAGE_COLUMNS, attributes=MapType(STRING, STRING)).schema,
    partitions=columns(feed=STRING, batch_no=LONG),
)

# Downloads already processed for bronze, with the failure reason for each invalid one.
INGESTED_DOWNLOADS = Table(
    "downloads",
    INVALID_DOWNLOADS.with_columns(last_record=LONG).schema,
    BATCH_PARTITIONING,
)

# Staged files that failed validation. Their contents are not stored here.
REJECTED_FILES = Table(
    "rejected_files",
    columns(
        file_path=STRING,
        problem=STRING,
        bad_rows=LONG,
        first_bad_row=LONG,
        rejected_at=TIMESTAMP,
    ),
    LANDED_BRONZE.partitions,
)

ARCHIVE_FEED = "archives"
DOWNLOAD_FEED = "downloads"


def records_between(
    bronze: CatalogTable,
    start_batches: Mapping[str, int],
    end_batches: Mapping[str, int],
) -> DataFrame:
    """Return the records added to bronze between two ``last_batches`` snapshots."""
    in_range = lit(False)
    batch_no = col("batch_no")
    for feed, last_batch in end_batches.items():
        in_range |= (col("feed") == feed) & batch_no.between(
            start_batches.get(feed, -1) + 1, last_batch
        )
    return bronze.read().filter(in_range)


def _ingest_file_stream(
    bronze: CatalogTable,
    feed: str,
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], int],
) -> int:
    """Call ``write_batch`` once per pending micro-batch and return the number of records added."""
    record_counts = []

    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        last_batch = bronze.last_batches().get(feed, -1)
        if batch_no < last_batch:
            raise RuntimeError(
                f"the checkpoint of the feed {feed} is older than bronze"
            )
        if batch_no > last_batch:
            record_counts.append(write_batch(batch_df, batch_no))

    start_stream(
        stream_df, f"{bronze.location}_feeds/{feed}", process_batch
    ).awaitTermination()
    log.info("landed %d records in bronze", sum(record_counts))
    return sum(record_counts)


def _append_via_csv(
    bronze: CatalogTable, records: DataFrame, staging_dir: str, feed: str, batch_no: int
) -> int:
    """Append records via CSV files in a temporary directory, which is removed afterwards."""
    temp_dir = f"{staging_dir.rstrip('/')}/{uuid.uuid4().hex}"
    try:
        write_staged_csv(records, temp_dir, codec="lz4")
        return bronze.append(
            read_staged_csv(bronze.spark, temp_dir, records.schema), feed, batch_no
        )
    finally:
        FileSystem(bronze.spark, temp_dir).remove_folder(temp_dir)


def land_archives(
    bronze: CatalogTable,
    landing: str,
    staging_dir: str,
    run_time: datetime,
    archives_per_batch: int | None = None,
    archive_to: str | None = None,
) -> int:
    """Ingest new archives from ``landing`` and return the number of records added.

    Records are staged as small CSV files in ``staging_dir``, so even a single huge archive is
    processed in parallel from that point on. The job ends when no archives are pending and resumes
    after an interruption without skipping or duplicating any. If ``archive_to`` is set, ingested
    archives are moved there, so the cost of file listing does not grow over time.
    """

    def write_batch(lines: DataFrame, batch_no: int) -> int:
        records = to_bronze_records(lines, run_time).withColumn(
            "landed_at", timestamp_literal(run_time)
        )
        return _append_via_csv(bronze, records, staging_dir, ARCHIVE_FEED, batch_no)

    lines = stream_archives(bronze.spark, landing, archives_per_batch, archive_to)
    return _ingest_file_stream(bronze, ARCHIVE_FEED, lines, write_batch)


def load_staged_csv(
    bronze: CatalogTable,
    source_dir: str,
    run_time: datetime,
    header: Sequence[str] = BRONZE.columns,
    files_per_batch: int | None = None,
    archive_to: str | None = None,
    line_end: str = "\n",
    set_aside: bool = False,
) -> int:
    """Ingest new CSV files from a connector's directory and return the number of records added.

    Each file is ingested exactly once, regardless of its name, its age or any restarts. ``header``
    lists the files' columns in order and must include the payload. A record without an id is
    identified by a hash of its text, and a missing timestamp stays null. Extra columns are stored
    in ``attributes``.

    An invalid file fails every run until it is replaced. With ``set_aside`` it is recorded in the
    rejected files table instead, and the other files are ingested regardless of column order. This
    costs one extra write per batch. Deliver the corrected file under a new name.
    """
    if PAYLOAD_COLUMN not in header:
        raise ValueError(f"staged files need the column {PAYLOAD_COLUMN}")
    bronze_types = {field.name: field.dataType for field in BRONZE.schema}
    schema = columns(**{name: bronze_types.get(name, STRING) for name in header})
    feed = f"csv_{folder_digest(bronze.spark, source_dir)}"
    source_args = (bronze.spark, source_dir, schema, files_per_batch, archive_to)

    def write_batch(batch_df: DataFrame, batch_no: int) -> int:
        return bronze.append(
            _parse_staged_records(batch_df, header, run_time), feed, batch_no
        )

    @temporary_staging()
    def validate_and_write_batch(raw_df: DataFrame, batch_no: int) -> int:
        valid_df, rejected = validate_csv_files(raw_df, schema)
        if rejected.rows:
            # Record rejections first: a retry skips any batch already committed to bronze.
            rejected_df = rejected.frame.withColumn(
                "rejected_at", timestamp_literal(run_time)
            )
            bronze.beside(REJECTED_FILES).append(rejected_df, feed, batch_no)
            log.warning("set %d staged files aside", rejected.rows)
        return write_batch(valid_df, batch_no)

    if set_aside:
        stream_df = stream_raw_csv(*source_args, lineSep=line_end)
        return _ingest_file_stream(bronze, feed, stream_df, validate_and_write_batch)
    stream_df = stream_staged_csv(*source_args, lineSep=line_end)
    return _ingest_file_stream(
        bronze,
        feed,
        stream_df.selectExpr("struct(*) record", "_metadata.file_name"),
        write_batch,
    )


def _parse_staged_records(
    staged_df: DataFrame, header: Sequence[str], run_time: datetime
) -> DataFrame:
    """Build bronze records from the ``record`` and ``file_name`` columns of staged rows."""
    record = col("record")
    extra_columns = [name for name in header if name not in BRONZE.columns]
    projection = [
        record[name].alias(name) for name in header if name not in extra_columns
    ]
    if extra_columns:
        extra_values = array(*[record[name] for name in extra_columns])
        projection.append(
            map_from_arrays(lit(extra_columns), extra_values).alias("attributes")
        )
    return with_delivery_metadata(
        staged_df.select(
            *projection, "file_name", timestamp_literal(run_time).alias("landed_at")
        )
    )


@temporary_staging()
def unpack_downloads(store: Store, downloads: DataFrame) -> int:
    """Store the lines of valid downloads, record the invalid ones and return the invalid count.

    Each download is fully validated first, so lines from a corrupt one are never published.
    """
    blocks = stage(unpack_blocks(downloads)).frame
    run = store.begin()
    lines_result, invalid_result = run_concurrently(
        store.spark,
        lambda: run.replace(UNPACKED_LINES, explode_lines(blocks)),
        lambda: run.replace(INVALID_DOWNLOADS, get_failed_downloads(blocks)),
    )
    run.publish()
    log.info(
        "unpacked %d lines and set %d downloads aside",
        lines_result.rows,
        invalid_result.rows,
    )
    return invalid_result.rows


def _sync_ingested_downloads(bronze: CatalogTable) -> CatalogTable:
    """Return the ingestion log, repairing it from bronze if a run failed between the two writes."""
    ingestion_log = bronze.beside(INGESTED_DOWNLOADS)
    last_batch = bronze.last_batches().get(DOWNLOAD_FEED, 0)
    if last_batch > (ingestion_log.last_batch() or 0):
        records = records_between(
            bronze, {DOWNLOAD_FEED: last_batch - 1}, {DOWNLOAD_FEED: last_batch}
        )
        last_record = F.max("record_id").alias("last_record")
        ingestion_log.append(
            records.groupBy("download_id", "file_name").agg(last_record), last_batch
        )
    return ingestion_log


@temporary_staging()
def land_downloads(bronze: CatalogTable, downloads: DataFrame, staging_dir: str) -> int:
    """Ingest the lines of new downloads and return the number of records added.

    Blank lines are skipped, and failed or corrupt downloads are only recorded in the ingestion log.
    Within a run, ``record_id`` increases by fetch time, download id and line number. Each run
    continues the sequence from the previous one.
    """
    ingestion_log = _sync_ingested_downloads(bronze)
    metadata_df = downloads.select(
        "download_id", "file_name", col("fetched_at").alias("emitted_at")
    )
    new_downloads = stage(
        metadata_df.join(ingestion_log.read(), "download_id", "left_anti")
    )
    if not new_downloads.rows:
        return 0
    pending_df = downloads.join(
        broadcast_if_small(new_downloads, "download_id"), "download_id", "left_semi"
    )
    blocks = stage(unpack_blocks(pending_df)).frame
    lines = explode_lines(blocks).filter(trim("line") != "")
    line_counts = lines.groupBy("download_id").agg(F.max("line_no").alias("lines"))
    sort_keys = [col("emitted_at"), col("download_id")]
    ranked_df = rank_all(
        line_counts.join(new_downloads.frame, "download_id"), sort_keys, "lines"
    )
    previous_max_id = ingestion_log.read().agg(F.max("last_record")).first()[0] or 0
    offset = (col("running_count") - col("lines") + previous_max_id).alias("offset")
    offsets = stage(ranked_df.select(*sort_keys, offset, "lines"), lines=total("lines"))
    records = join_lookup(lines, offsets, ["download_id"]).withColumnRenamed(
        "line", PAYLOAD_COLUMN
    )
    records = records.withColumn("record_id", expr("offset + line_no")).drop(
        "offset", "lines"
    )
    batch_no = (ingestion_log.last_batch() or 0) + 1
    record_count = _append_via_csv(
        bronze, records, staging_dir, DOWNLOAD_FEED, batch_no
    )
    failed_df = get_failed_downloads(blocks).drop("file_name")
    last_record = lit(previous_max_id + offsets.metrics["lines"]).alias("last_record")
    ingestion_log.append(
        new_downloads.frame.join(failed_df, "download_id", "left").select(
            "*", last_record
        ),
        batch_no,
    )
    log.info(
        "landed %d records of %d downloads in bronze", record_count, new_downloads.rows
    )
    return record_count
