"""Readers for hourly archives: gzipped JSON Lines files in a landing folder.

Gzip is not splittable, so Spark decompresses archives in parallel with one task per file. A corrupt
archive fails the job instead of being partially ingested.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id, trim

from forgelens.functions.archives import ARCHIVE_GLOB, archive_hour_number
from forgelens.functions.times import timestamp_literal
from forgelens.sources.datasets import build_file_stream_options
from forgelens.tables import PAYLOAD_COLUMN

_READ_OPTIONS = {
    "lineSep": "\n",
    "pathGlobFilter": ARCHIVE_GLOB,
    "ignoreCorruptFiles": "false",
}

# monotonically_increasing_id() stores a row's position within its partition in the lower 33 bits.
_RECORD_IDS_PER_HOUR = 2**33


def _select_lines(text: DataFrame) -> DataFrame:
    return text.select(col("_metadata.file_name"), col("value").alias("line"))


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read every line of the archives in ``folder`` as ``file_name`` and ``line`` columns."""
    return _select_lines(spark.read.options(**_READ_OPTIONS).text(folder))


def stream_archives(
    spark: SparkSession,
    folder: str,
    files_per_batch: int | None = None,
    archive_to: str | None = None,
) -> DataFrame:
    """Streaming version of :func:`read_archives`. Each archive must be fully written on arrival."""
    options = {
        **_READ_OPTIONS,
        **build_file_stream_options(files_per_batch, archive_to),
    }
    return _select_lines(spark.readStream.options(**options).text(folder))


def to_bronze_records(lines: DataFrame, emitted_at: datetime) -> DataFrame:
    """Convert lines read directly from the archives to bronze records, dropping blank lines.

    ``record_id`` increases with the archive's hour, then with the line's position in the archive.
    """
    position = monotonically_increasing_id() % _RECORD_IDS_PER_HOUR
    return lines.filter(trim("line") != "").select(
        (archive_hour_number(col("file_name")) * _RECORD_IDS_PER_HOUR + position).alias(
            "record_id"
        ),
        timestamp_literal(emitted_at).alias("emitted_at"),
        col("line").alias(PAYLOAD_COLUMN),
        "file_name",
    )
