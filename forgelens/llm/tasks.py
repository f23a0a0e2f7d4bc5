"""Arrow and NumPy helpers shared by the operators' Python UDFs."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import DataType
from pyspark.sql.pandas.types import to_arrow_type

# Number of texts converted to Python objects at a time, to bound task memory.
_SLICE_ROWS = 256


def iter_utf8_values(texts: pa.Array) -> Iterator[bytes]:
    """Yield the UTF-8 bytes of each text, or empty bytes for null."""
    for start in range(0, len(texts), _SLICE_ROWS):
        for value in (
            texts.slice(start, _SLICE_ROWS).cast(pa.large_binary()).to_pylist()
        ):
            yield value or b""


def make_text_udf(
    func: Callable[..., Any], return_type: str, only_if: str | None = None
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to each text.

    ``func`` receives the text (empty if null), followed by the row's values for any extra columns.
    Texts that do not match the RE2 pattern ``only_if`` return null, unless an extra value is truthy.
    """
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(texts: pa.Array, *extra_columns: pa.Array) -> pa.Array:
        matches = (
            pc.match_substring_regex(texts, only_if).to_pylist() if only_if else None
        )
        rows = zip(
            iter_utf8_values(texts), *[column.to_pylist() for column in extra_columns]
        )
        results = (
            (
                func(text.decode(errors="replace"), *extra_args)
                if not matches or matches[row_index] or any(extra_args)
                else None
            )
            for row_index, (text, *extra_args) in enumerate(rows)
        )
        return pa.array(results, arrow_type, size=len(texts))

    return arrow_udf(apply, spark_type)


def group_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys."""
    is_start = np.zeros(len(keys[0]), bool)
    is_start[:1] = True
    for key in keys:
        is_start[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(is_start)


def argsort_by_high_bits(values: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort uint64 values by their high bits.

    Sorting values with their index packed into the low bits is several times faster than
    ``argsort``, and leaves little work for a subsequent stable sort.
    """
    index_mask = np.uint64((1 << len(values).bit_length()) - 1)
    packed = values & ~index_mask | np.arange(len(values), dtype=np.uint64)
    packed.sort()
    return (packed & index_mask).view(np.int64)


def group_slices(keys: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Return a ``(key, slice)`` pair for each run of equal keys."""
    starts = group_starts(keys).tolist()
    return zip(keys[starts].tolist(), map(slice, starts, [*starts[1:], len(keys)]))


def rebatch_by_group(
    batches: Iterator[pa.RecordBatch], *keys: str
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rebatch input sorted by ``keys`` so that no group spans two tables.

    Yields each table with its group boundaries, including 0 and the table length.
    """
    remainder = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if remainder is None else pa.concat_tables([remainder, table])
        bounds = group_starts(*[table[key].to_numpy() for key in keys])
        if len(bounds) > 1:
            yield table.slice(0, bounds[-1]).combine_chunks(), bounds
        remainder = table.slice(bounds[-1]) if len(bounds) else None
    if remainder is not None:
        yield remainder.combine_chunks(), np.array([0, len(remainder)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )


def bounded_slices(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Return consecutive slices whose total weight, excluding the last item, is below ``limit``."""
    return (chunk for _, chunk in group_slices((np.cumsum(weights) - weights) // limit))


def iter_text_shards(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.Table]:
    """Rebatch rows into tables with about ``target_bytes`` of ``text``, never splitting a text."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        row_sizes = (
            pc.binary_length(batch["text"]).fill_null(0).to_numpy().astype(np.int64) + 8
        )
        for chunk in bounded_slices(row_sizes, max(target_bytes // 8, 1)):
            buffer.append(batch[chunk])
            buffered_bytes += row_sizes[chunk].sum()
            if buffered_bytes >= target_bytes:
                yield pa.Table.from_batches(buffer)
                buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)
