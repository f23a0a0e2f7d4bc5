"""Spark session settings."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

# These settings do not affect query results.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Enables Parquet timestamp statistics so that cursor filters can skip files.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording the Python call site of each column costs a dozen calls into the JVM.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One pipeline cycle generates more than the 100 classes Spark caches by default, so a session
    # running multiple cycles would recompile them all each time.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Stores streaming leaderboard state off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(app_name: str = "forgelens") -> SparkSession:
    """Get or create the Spark session; master and resource settings come from ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=RECOMMENDED_SETTINGS)
        .getOrCreate()
    )


def with_settings(df: DataFrame, overrides: Mapping[str, str]) -> DataFrame:
    """Return ``df`` in an isolated session, so the config ``overrides`` affect no other job."""
    spark = df.sparkSession
    isolated_session = df.sparkSession.newSession()
    for key, value in {**spark.conf.getAll, **overrides}.items():
        if isolated_session.conf.isModifiable(key) or key.startswith(
            "spark.forgelens."
        ):
            isolated_session.conf.set(key, value)
    view_name = f"handed_over_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return isolated_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently, so a small one does not leave the cluster idle.

    Returns their results in order, or raises the first failure after all have finished.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
