"""Decompress downloaded archives stored in a table and split them into lines."""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, posexplode, split

from forgelens.sources import inflate

# Pickle the module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(inflate)


def unpack_blocks(downloads_df: DataFrame) -> DataFrame:
    """Decompress valid downloads into blocks of lines; emit a ``problem`` row per invalid one."""
    return downloads_df.select("download_id", "file_name", "body").mapInArrow(
        inflate.inflate_downloads,
        "download_id bigint, file_name string, first_line_no bigint, text string, problem string",
    )


def explode_lines(blocks_df: DataFrame) -> DataFrame:
    """Explode blocks into one row per line, numbered from 1 within each download."""
    return blocks_df.select(
        "*", posexplode(split("text", "\n")).alias("offset", "line")
    ).select(
        "download_id",
        "file_name",
        (col("first_line_no") + col("offset")).alias("line_no"),
        "line",
    )


def get_failed_downloads(blocks_df: DataFrame) -> DataFrame:
    """Return the downloads that produced no lines because they failed or are corrupt."""
    return blocks_df.filter(col("problem").isNotNull()).select(
        "download_id", "file_name", "problem"
    )
