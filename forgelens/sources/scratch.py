"""Intermediate results materialized in the cluster's shared checkpoint directory.

A staged result is computed once, survives executor loss and has a truncated lineage. Its size is
measured during the write, so joins can decide whether it is safe to broadcast.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, replace
from functools import cached_property
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    NumericType,
    StringType,
    StructType,
    TimestampType,
)

from forgelens.sources.files import FileSystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Output is only read after its write has returned, so no _SUCCESS marker is needed.
_WRITE_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}

_WORD_BYTES = 8
_staged_in_block: ContextVar[list[StagedResult] | None] = ContextVar(
    "staged", default=None
)


@dataclass(frozen=True)
class WriteResult:
    """The output of a Parquet write and the metrics observed during it."""

    spark: SparkSession
    path: str
    schema: StructType
    metrics: dict[str, Any]

    @property
    def rows(self) -> int:
        return self.metrics["rows"]

    @cached_property
    def frame(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.path)


class StagedResult(WriteResult):
    """A materialized intermediate result with a known uncompressed size."""

    def size(self, *columns: str) -> int:
        """Estimate the in-memory size in bytes of the given columns (default: all)."""
        names = columns or self.schema.fieldNames()
        variable_bytes = sum(
            self.metrics.get(f"bytes of {name}") or 0 for name in names
        )
        return self.rows * _WORD_BYTES * (len(names) + 1) + variable_bytes

    def without(self, *columns: str) -> StagedResult:
        """Return a copy with the given columns dropped from the schema."""
        return replace(
            self, schema=StructType([f for f in self.schema if f.name not in columns])
        )

    def in_session(self, spark: SparkSession) -> StagedResult:
        """Return a copy that reads the same data with another session's configuration."""
        return replace(self, spark=spark)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="forgelens-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/forgelens/{label}-{uuid.uuid4().hex}"


def observe_metrics(
    rows: DataFrame, metrics: dict[str, Column]
) -> tuple[DataFrame, Observation]:
    """Return the DataFrame and an Observation of its row count and ``metrics``, set on write."""
    observation = Observation()
    aggregates = [expr.alias(name) for name, expr in metrics.items()]
    return (
        rows.observe(observation, F.expr("count(1) AS rows"), *aggregates),
        observation,
    )


def write_with_metrics(
    rows: DataFrame,
    path: str,
    metrics: dict[str, Column],
    partition_by: Sequence[str] = (),
    bucket_by: tuple[int, str] | None = None,
    codec: str | None = None,
) -> dict[str, Any]:
    """Write Parquet to a new directory and return the row count and ``metrics``, in one pass."""
    observed_df, observation = observe_metrics(rows, metrics)
    writer = observed_df.write.options(**_WRITE_OPTIONS)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if bucket_by:
        # Bucketed writes require a catalog table. Use an external one so dropping it keeps the files.
        temp_table = f"forgelens_{uuid.uuid4().hex}"
        location = FileSystem(rows.sparkSession, path).qualified(path)
        writer.bucketBy(*bucket_by).sortBy(bucket_by[1]).saveAsTable(
            temp_table, "parquet", path=location
        )
        rows.sparkSession.sql(f"DROP TABLE {temp_table}")
    else:
        writer.parquet(path, compression=codec)
    return observation.get


def _variable_size_sql(expr: str, data_type: DataType) -> str | None:
    """Build SQL for a value's variable-length size in bytes, or None for fixed-width types."""
    if isinstance(data_type, (StringType, BinaryType)):
        return f"coalesce(octet_length({expr}), 0L)"
    if isinstance(data_type, StructType):
        field_sizes = [
            _variable_size_sql(f"{expr}.`{field.name}`", field.dataType)
            for field in data_type
        ]
        return " + ".join(
            [f"{_WORD_BYTES * len(data_type)}L", *filter(None, field_sizes)]
        )
    if isinstance(data_type, ArrayType):
        slots_size = f"coalesce(array_size({expr}), 0L) * {_WORD_BYTES}"
        if element_size := _variable_size_sql("item", data_type.elementType):
            return f"{slots_size} + coalesce(aggregate({expr}, 0L, (n, item) -> n + {element_size}), 0L)"
        return slots_size
    if isinstance(data_type, (NumericType, BooleanType, DateType, TimestampType)):
        return None
    raise TypeError(f"cannot measure a column of type {data_type.simpleString()}")


def stage(
    rows: DataFrame, *, codec: str | None = None, **metrics: Column
) -> StagedResult:
    """Materialize ``rows`` in the shared checkpoint directory and collect ``metrics``.

    ``codec`` overrides the session's Parquet compression, e.g. zstd for text-heavy data.
    """
    for field in rows.schema:
        if size_sql := _variable_size_sql(f"`{field.name}`", field.dataType):
            metrics[f"bytes of {field.name}"] = F.expr(f"sum({size_sql})")
    path = new_scratch_path(rows.sparkSession, "staged")
    observed_metrics = write_with_metrics(rows, path, metrics, codec=codec)
    staged = StagedResult(rows.sparkSession, path, rows.schema, observed_metrics)
    if (scoped_results := _staged_in_block.get()) is not None:
        scoped_results.append(staged)
    return staged


@contextmanager
def temporary_staging() -> Iterator[None]:
    """Delete the results staged within a ``with`` block or decorated job on exit.

    Use this for work whose output is persisted elsewhere. Other staged results must be retained
    because a lazily evaluated DataFrame may still read them.
    """
    scoped_results: list[StagedResult] = []
    token = _staged_in_block.set(scoped_results)
    try:
        yield
    finally:
        _staged_in_block.reset(token)
        for staged in scoped_results:
            FileSystem(staged.spark, staged.path).remove_folder(staged.path)
