"""Read and write the CSV files that stage records for the bronze layer.

Files use standard CSV: a header, comma delimiters, and doubled quotes inside quoted fields. An
unquoted empty field is null and a quoted one is the empty string, so any text round-trips exactly.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    coalesce,
    col,
    count,
    get,
    isnotnull,
    isnull,
    lit,
    min_by,
    monotonically_increasing_id,
    struct,
    when,
)
from pyspark.sql.types import StructType

from forgelens.functions.documents import iso_time, whole_number
from forgelens.operators.joins import join_lookup
from forgelens.sources.datasets import build_file_stream_options
from forgelens.sources.scratch import StagedResult, stage
from forgelens.tables import LONG, STRING, TIMESTAMP, columns

# Multiline CSV files are not splittable, so cap the number of records a single task has to read.
RECORDS_PER_FILE = 100_000

_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    # Defaults to the NUL character, which would then be dropped from quoted fields.
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_TYPE_PARSERS = {LONG: whole_number, TIMESTAMP: iso_time}


def write_staged_csv(df: DataFrame, path: str, codec: str | None = None) -> None:
    """Write records as CSV to a staging directory, which must not already exist."""
    df.write.options(
        **_CSV_OPTIONS,
        timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
        maxRecordsPerFile=RECORDS_PER_FILE,
    ).csv(path, compression=codec)


def _strict_read_options() -> dict[str, str]:
    return {
        **_CSV_OPTIONS,
        "multiLine": "true",
        "enforceSchema": "false",
        "mode": "FAILFAST",
        "timeZone": "UTC",
        # Spark reads fields equal to this value as null, and the default is the empty string.
        "nullValue": uuid.uuid4().hex,
    }


def read_staged_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read staged CSV files, failing the job if a header or row does not match ``schema``."""
    return spark.read.schema(schema).options(**_strict_read_options()).csv(path)


def stream_staged_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
    archive_to: str | None = None,
    **options: str,
) -> DataFrame:
    """Stream existing and new CSV files under ``path``, recursively. Files must arrive atomically.

    ``options`` override the Spark CSV reader options, such as ``lineSep``.
    """
    options = {
        **_strict_read_options(),
        **build_file_stream_options(files_per_batch, archive_to),
        **options,
    }
    return (
        spark.readStream.schema(schema)
        .options(**options, recursiveFileLookup=True)
        .csv(path)
    )


def stream_raw_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
    archive_to: str | None = None,
    **options: str,
) -> DataFrame:
    """Like :func:`stream_staged_csv`, but keep rows and headers as strings for :func:`validate_csv_files`."""
    field_names = [f"field_{index}" for index in range(len(schema))]
    raw_schema = columns(**dict.fromkeys([*field_names, "misfit"], STRING))
    options |= {
        "header": "false",
        "mode": "PERMISSIVE",
        "columnNameOfCorruptRecord": "misfit",
    }
    return stream_staged_csv(
        spark, path, raw_schema, files_per_batch, archive_to, **options
    ).select(
        "_metadata.file_path",
        "_metadata.file_name",
        array(*field_names).alias("fields"),
        isnull("misfit").alias("complete"),
    )


def validate_csv_files(
    raw_df: DataFrame, schema: StructType
) -> tuple[DataFrame, StagedResult]:
    """Split a batch into rows from valid files (``record``, ``file_name``) and the rejected files.

    A file is valid if its header has the column names of ``schema``, in any order, and every row
    has an empty or parseable field for each column. Otherwise all of its rows are dropped and it is
    reported with a ``problem`` of ``wrong_header`` or ``bad_rows``. The header counts as row 0.
    """
    # A single task reads each file from the start, so row positions within a file are consecutive.
    rows_df = stage(raw_df.withColumn("position", monotonically_increasing_id())).frame
    column_indices = array(
        *[array_position("fields", name) - 1 for name in schema.names]
    )
    valid_indices = when(
        col("complete") & (array_min(column_indices) >= 0),
        column_indices.cast("array<int>"),
    )
    first_row = min_by(struct("position", "fields", "complete"), "position").alias(
        "first"
    )
    headers_df = (
        rows_df.groupBy("file_path").agg(first_row).select("file_path", "first.*")
    )
    headers_df = headers_df.select(
        "file_path", col("position").alias("start"), valid_indices.alias("places")
    )
    data_df = join_lookup(rows_df, stage(headers_df), ["file_path"])
    data_df = data_df.filter("position > start OR places IS NULL")

    parsed_columns: list[Column] = []
    is_valid = col("complete") & isnotnull("places")
    for index, field in enumerate(schema):
        raw_value = get("fields", get("places", index))
        parsed_value = _TYPE_PARSERS.get(field.dataType, lit)(raw_value)
        is_valid &= parsed_value.isNotNull() | (coalesce(raw_value, lit("")) == "")
        parsed_columns.append(parsed_value.alias(field.name))
    rejection_reason = (
        when(isnull("places"), "wrong_header").otherwise("bad_rows").alias("problem")
    )
    invalid_rows_by_file = data_df.filter(~is_valid).groupBy(
        "file_path", rejection_reason
    )
    first_bad_row = F.min(col("position") - col("start")).alias("first_bad_row")
    rejected_files = stage(
        invalid_rows_by_file.agg(count(lit(1)).alias("bad_rows"), first_bad_row)
    )
    records_df = data_df.select(
        "file_path", "file_name", struct(*parsed_columns).alias("record")
    )
    if rejected_files.rows:
        records_df = join_lookup(records_df, rejected_files, ["file_path"], "left_anti")
    return records_df.drop("file_path"), rejected_files
