"""Readers for a data directory with one ``<table>.parquet`` file or directory per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forgelens.tables import Table


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table in a data directory."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table from a data directory using its declared schema."""
    return spark.read.schema(table.schema).parquet(table_path(data_dir, table.name))


def stream_files(
    spark: SparkSession,
    pattern: str,
    table: Table,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream rows from existing and new Parquet files under a directory or glob."""
    reader = spark.readStream.schema(table.schema).options(
        **build_file_stream_options(max_files_per_trigger)
    )
    return reader.parquet(pattern).select(*table.columns)


def stream_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table from a data directory as a stream."""
    # The file stream source rejects a path to a single file but accepts a glob that matches it.
    return stream_files(
        spark, f"{data_dir.rstrip('/')}/{{{table.name}.parquet}}", table
    )


def build_file_stream_options(
    max_files_per_trigger: int | None = None, archive_dir: str | None = None
) -> dict[str, str]:
    """Build file stream options that stop Spark ignoring files a week older than the newest seen.

    If ``archive_dir`` is set, Spark moves the files of completed batches there, which keeps source
    listings small. It must be outside the source directory and on the same file system.
    """
    options = {"maxFileAge": "36500d"}
    if max_files_per_trigger:
        options["maxFilesPerTrigger"] = str(max_files_per_trigger)
    if archive_dir:
        options |= {"cleanSource": "archive", "sourceArchiveDir": archive_dir}
    return options
