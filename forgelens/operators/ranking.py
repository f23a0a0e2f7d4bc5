"""Rankings and running totals that avoid sorting an entire table or group in a single task."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import accumulate
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    desc,
    get,
    greatest,
    lit,
    row_number,
    spark_partition_id,
    timestamp_micros,
    unix_micros,
)

from forgelens.functions.times import EPOCH, to_micros
from forgelens.sources.scratch import stage

_RANGE_COLUMN = "_range"


def leaderboard_order(key_col: str, count_col: str = "event_count") -> list[Column]:
    """Return the leaderboard sort order: count descending, then key ascending with nulls last."""
    return [desc(count_col), asc_nulls_last(key_col)]


def top_n(df: DataFrame, order: Sequence[Column], size: int) -> DataFrame:
    """Return the top ``size`` rows with their ``rank``. Each task emits at most ``size`` rows."""
    rank = row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(size).withColumn("rank", rank.cast("long"))


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], size: int
) -> DataFrame:
    """Return the top ``size`` rows of each group with their ``rank``.

    Spark also applies the row number filter before the shuffle, so large groups are pruned
    map-side.
    """
    window = Window.partitionBy(*group_cols).orderBy(*order)
    ranked = df.withColumn("rank", row_number().over(window))
    return ranked.filter(col("rank") <= size).withColumn(
        "rank", col("rank").cast("long")
    )


def rank_all(
    df: DataFrame, order: Sequence[Column], count_col: str = "event_count"
) -> DataFrame:
    """Add the global ``rank``, cumulative ``running_count`` and overall ``total_count``."""
    partitioned = _partition_by_range(df, order)
    row_counts, range_sums = _collect_range_totals(
        partitioned, count(lit(1)), F.sum(count_col)
    )
    window = (
        Window.partitionBy(_RANGE_COLUMN)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return partitioned.withColumns(
        {
            "rank": _range_offset(row_counts, add, 0) + row_number().over(window),
            "running_count": _range_offset(range_sums, add, 0)
            + F.sum(count_col).over(window),
            "total_count": lit(sum(range_sums.values())).cast("long"),
        }
    ).drop(_RANGE_COLUMN)


def with_preceding_max_time(
    df: DataFrame, order: Sequence[Column], time_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col``, the maximum ``time_col`` of all preceding rows, floored at the epoch."""
    partitioned = _partition_by_range(df, order)
    epoch_micros = to_micros(EPOCH)
    micros = coalesce(unix_micros(time_col), lit(epoch_micros))
    (range_maxima,) = _collect_range_totals(partitioned, F.max(micros))
    window = (
        Window.partitionBy(_RANGE_COLUMN)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_max = greatest(
        _range_offset(range_maxima, max, epoch_micros), F.max(micros).over(window)
    )
    return partitioned.withColumn(output_col, timestamp_micros(preceding_max)).drop(
        _RANGE_COLUMN
    )


def _partition_by_range(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Range-partition ``df`` and add the partition id. Staging pins the sampled boundaries."""
    return stage(
        df.repartitionByRange(*order).withColumn(_RANGE_COLUMN, spark_partition_id())
    ).frame


def _collect_range_totals(
    partitioned: DataFrame, *aggregates: Column
) -> list[dict[int, int]]:
    """Collect each aggregate by range id. There is at most one range per shuffle partition."""
    totals = partitioned.groupBy(_RANGE_COLUMN).agg(*aggregates).collect()
    return [
        {row[0]: row[index + 1] for row in totals} for index in range(len(aggregates))
    ]


def _range_offset(
    totals: dict[int, int], combine: Callable[[int, int], int], initial: int
) -> Column:
    """Return the cumulative aggregate of all ranges preceding the current row's range."""
    ordered_totals = (
        totals.get(range_id, initial) for range_id in range(max(totals, default=0))
    )
    offsets = list(accumulate(ordered_totals, combine, initial=initial))
    return get(lit(offsets).cast("array<long>"), col(_RANGE_COLUMN))
