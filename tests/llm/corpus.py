"""Helpers for building small synthetic corpora."""

from __future__ import annotations

import random
from collections.abc import Iterable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tests.support import frame, write_parquet

# Column names that collide with the operators' output or intermediate columns.
CONFLICTING_COLUMNS = (
    "key",
    "document",
    "count",
    "score",
    "matches",
    "removed",
    "first",
    "size",
    "a.b",
)
CONFLICTING_COLUMNS += ("surrogates", "removed_lines", "secrets", "epoch")

TABLE_SCHEMAS = {
    "documents": "doc_id long, text string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "embeddings": "vec_id long, embedding array<float>",
    "pages": "page_id long, url string, html string",
}


def write_data_folder(path: Path, **rows_by_table: Iterable[tuple]) -> str:
    """Write all tables as Parquet. Omitted tables are empty, and short rows are padded with nulls."""
    for name, schema in TABLE_SCHEMAS.items():
        write_parquet(
            path / f"{name}.parquet",
            StructType.fromDDL(schema),
            rows_by_table.get(name, ()),
        )
    return str(path)


def prose(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    syllables = [
        "ka",
        "lo",
        "mi",
        "ren",
        "su",
        "té",
        "vo",
        "an",
        "ish",
        "ul",
        "bra",
        "ñe",
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple], extra_ddl: str = ""
) -> DataFrame:
    """Build a multi-partition DataFrame of document IDs and texts, plus ``CONFLICTING_COLUMNS``."""
    df = frame(spark, f"doc_id long, text string{extra_ddl}", rows).repartition(3)
    return df.select("*", *[lit(name).alias(name) for name in CONFLICTING_COLUMNS])


def collect_by_id(df: DataFrame, column: str, key: str = "doc_id") -> dict:
    table = df.select(key, column).toArrow()
    return dict(zip(table[key].to_pylist(), table[column].to_pylist()))


def brute_force_components(ids: list[int], is_linked) -> dict[int, int]:
    """Compute connected components by brute force. ``is_linked`` takes two indices into ``ids``."""
    labels = dict(enumerate(ids))
    for a in range(len(ids)):
        for b in range(a):
            if labels[a] != labels[b] and is_linked(a, b):
                low, high = sorted((labels[a], labels[b]))
                labels = {
                    index: low if label == high else label
                    for index, label in labels.items()
                }
    return {ids[index]: label for index, label in labels.items()}
