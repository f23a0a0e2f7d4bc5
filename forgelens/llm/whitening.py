"""PCA whitening of embeddings using their leading principal components.

The covariance matrix is never materialized. In each pass, every task multiplies its centred vectors
by a tall, skinny matrix Q as ``X.T @ (X @ Q)`` and emits only a partial sum of that shape.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    desc,
    floor,
    forall,
    lit,
    size,
    spark_partition_id,
    when,
)

from forgelens.llm.chebyshev import leading_eigenpairs
from forgelens.sources.scratch import StagedResult, stage, temporary_staging

# Approximate number of values per packed block, and the minimum input size per task.
_BLOCK_VALUES = 1 << 16
_TASK_BYTES = 4 << 20
# Maximum number of partial sums collected to the driver; any more are tree-aggregated first.
FAN_IN = 64
# A variance below this fraction of the largest is rounding error and cannot be scaled to one.
_MIN_VARIANCE = 1e-11

_PARTIAL_SUM_SCHEMA = "task long, total binary"


@dataclass(frozen=True)
class WhiteningModel:
    """The element-wise sum of ``count`` fitted vectors and their principal components as columns.

    ``residual`` bounds each component's ``|Vu - eu|`` relative to the largest variance.
    ``identity_error`` is the maximum absolute deviation of the whitened covariance from identity.
    """

    count: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float = 0.0
    residual: float = 0.0
    identity_error: float = 0.0
    passes: int = 0

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance


def is_finite_vector(vector: Column | str) -> Column:
    """Check that the vector is non-empty and has no null, infinite or NaN elements."""
    all_finite = forall(vector, lambda x: coalesce(F.abs(x) < float("inf"), lit(False)))
    return coalesce(all_finite & (size(vector) > 0), lit(False))


def _centre_rows(rows: np.ndarray, count: int, sums: np.ndarray) -> np.ndarray:
    """Subtract the mean. Dividing last keeps integers exact even when their mean is large."""
    return (rows * count - sums) / count


def _pack_vector_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack vectors into raw binary blocks that need no decoding, using float32 when lossless."""
    for batch in batches:
        lengths = pc.list_value_length(batch["vector"])
        for dimension in pc.unique(lengths).to_pylist():
            values = (
                batch["vector"]
                .filter(pc.equal(lengths, dimension))
                .flatten()
                .to_numpy()
            )
            block_size = max(1, _BLOCK_VALUES // dimension) * dimension
            for block in np.split(values, range(block_size, len(values), block_size)):
                with np.errstate(over="ignore"):
                    block_f32 = block.astype(np.float32)
                packed = (
                    block_f32 if np.array_equal(block_f32, block) else block
                ).tobytes()
                num_rows = len(block) // dimension
                yield pa.record_batch(
                    {"dimension": [dimension], "rows": [num_rows], "data": [packed]}
                )


def _sum_over_blocks(
    blocks: StagedResult, dimension: int, block_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Sum the flattened results of ``block_fn`` over all blocks in one pass, in a fixed order."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task_id, total = None, 0.0
        for batch in batches:
            for task_id, num_rows, data in zip(
                batch["task"], batch["rows"].to_pylist(), batch["data"]
            ):
                buffer = data.as_buffer()
                values = np.frombuffer(
                    buffer, f"f{buffer.size // (num_rows * dimension)}"
                )
                total = total + block_fn(
                    values.reshape(num_rows, dimension).astype(float)
                )
        if task_id is not None:
            yield pa.record_batch(
                {"task": [task_id.as_py()], "total": [total.tobytes()]}
            )

    def merge_partial_sums(partial_sums: pa.Table) -> pa.Table:
        partial_sums = partial_sums.sort_by("task")
        total = sum(
            np.frombuffer(partial_sum.as_buffer())
            for partial_sum in partial_sums["total"]
        )
        return pa.table({"task": partial_sums["task"][:1], "total": [total.tobytes()]})

    num_tasks = ceil(blocks.size() / _TASK_BYTES)
    blocks_df = blocks.frame.filter(col("dimension") == dimension).coalesce(num_tasks)
    partial_sums_df = blocks_df.withColumn("task", spark_partition_id()).mapInArrow(
        sum_partition, _PARTIAL_SUM_SCHEMA
    )
    tasks_per_group = 1
    while num_tasks > tasks_per_group * FAN_IN:
        tasks_per_group *= FAN_IN
        grouped = partial_sums_df.withColumn(
            "group", floor(col("task") / tasks_per_group)
        ).groupBy("group")
        partial_sums_df = grouped.applyInArrow(merge_partial_sums, _PARTIAL_SUM_SCHEMA)
    return sum(np.frombuffer(total) for _, total in sorted(partial_sums_df.collect()))


@temporary_staging()
def fit_whitening(
    vectors: DataFrame,
    components: int = 16,
    column: str = "embedding",
    tolerance: float = 1e-13,
) -> WhiteningModel:
    """Fit a whitening model from the leading ``components`` of the population covariance.

    Vectors are excluded if they are null, empty, contain a null or non-finite element, or differ
    from the most common length (ties go to the longest). Duplicate vectors are all counted.
    Zero-variance directions are dropped, so small or empty inputs yield few or no components. Equal
    variances yield an arbitrary orthonormal basis of their eigenspace. Signs are normalized so that
    each component's largest-magnitude element is positive.
    """
    if components < 1:
        raise ValueError("components must be positive")
    valid_df = vectors.select(col(column).cast("array<double>").alias("vector"))
    valid_df = valid_df.filter(is_finite_vector("vector"))
    blocks = stage(
        valid_df.mapInArrow(
            _pack_vector_blocks, "dimension long, rows long, data binary"
        )
    )
    dimension_counts_df = blocks.frame.groupBy("dimension").agg(
        F.sum("rows").alias("rows")
    )
    most_common = dimension_counts_df.orderBy(desc("rows"), desc("dimension")).first()
    if most_common is None:
        return WhiteningModel(0, np.empty(0), np.empty((0, 0)), np.empty(0))
    dimension, count = most_common
    sums = _sum_over_blocks(blocks, dimension, lambda rows: rows.sum(axis=0))

    def average_over_centred(
        block_fn: Callable[[np.ndarray], np.ndarray],
    ) -> np.ndarray:
        return (
            _sum_over_blocks(
                blocks,
                dimension,
                lambda rows: block_fn(_centre_rows(rows, count, sums)),
            )
            / count
        )

    def multiply_by_covariance(matrix: np.ndarray) -> np.ndarray:
        return average_over_centred(lambda rows: rows.T @ (rows @ matrix)).reshape(
            matrix.shape
        )

    eigenpairs = leading_eigenpairs(
        multiply_by_covariance, dimension, components, tolerance
    )
    has_variance = eigenpairs.values > _MIN_VARIANCE * max(eigenpairs.values[0], 0)
    # Ignore spurious variance caused by rounding error in the mean of identical vectors.
    has_variance &= eigenpairs.values > np.square(1e-14 * sums / count).sum()
    axes = eigenpairs.vectors[:, has_variance]
    variances = eigenpairs.values[has_variance]
    axes = axes * np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(len(variances))])
    whitening_matrix = axes / np.sqrt(variances)

    def sum_second_moments(rows: np.ndarray) -> np.ndarray:
        whitened = rows @ whitening_matrix
        return np.append(whitened.T @ whitened, np.square(rows).sum())

    *covariance, trace = average_over_centred(sum_second_moments).tolist()
    identity_error = float(
        np.abs(covariance - np.eye(len(variances)).ravel()).max(initial=0)
    )
    return WhiteningModel(
        count,
        sums,
        axes,
        variances,
        trace,
        eigenpairs.residual,
        identity_error,
        eigenpairs.products,
    )


def whiten(
    vectors: DataFrame, model: WhiteningModel, column: str = "embedding"
) -> DataFrame:
    """Add ``whitened``: vectors centred, projected onto the components and scaled to unit variance.

    The result is null for vectors that fitting would exclude. No shuffle is needed. Other columns
    are preserved, an existing ``whitened`` column is replaced, and empty input gives empty output.
    """
    count = model.count
    sums = model.sums
    whitening_matrix = model.components / np.sqrt(model.variances)

    @arrow_udf("array<double>")
    def project(batch: pa.Array) -> pa.Array:
        valid_mask = batch.is_valid().to_numpy(zero_copy_only=False)
        rows = batch.flatten().to_numpy().reshape(valid_mask.sum(), len(sums))
        end_offsets = np.cumsum(valid_mask * whitening_matrix.shape[1])
        offsets = pa.array(np.append(0, end_offsets), pa.int32())
        values = (_centre_rows(rows, count, sums) @ whitening_matrix).ravel()
        return pa.ListArray.from_arrays(offsets, values, mask=batch.is_null())

    vector = col(column).cast("array<double>")
    valid_vector = when(is_finite_vector(vector) & (size(vector) == len(sums)), vector)
    return vectors.withColumn("whitened", project(valid_vector))
