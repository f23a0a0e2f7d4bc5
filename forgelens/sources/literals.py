"""Small literal DataFrames built in the JVM, without starting Python workers."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, named_struct
from pyspark.sql.types import StructType


def explode_rows(rows: Iterable[Mapping[str, object]]) -> Column:
    """Build an expression that explodes each input row into one row per name-to-value mapping."""
    structs = [[lit(part) for field in row.items() for part in field] for row in rows]
    return inline(array(*[named_struct(*fields) for fields in structs]))


def unpivot_values(
    label_column: str, value_column: str, values: Mapping[str, object]
) -> Column:
    """Build an expression that unpivots each input row into one (label, value) row per entry."""
    return explode_rows(
        {label_column: label, value_column: value} for label, value in values.items()
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping[str, object]]
) -> DataFrame:
    """Create a DataFrame with one row per mapping of column names to literals."""
    return spark.range(1, numPartitions=1).select(explode_rows(rows))


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can eliminate from joins and unions."""
    null_exprs = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    ]
    return spark.sql(f"SELECT {', '.join(null_exprs)} LIMIT 0")
