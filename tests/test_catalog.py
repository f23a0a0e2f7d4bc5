from __future__ import annotations

import pytest
from pyspark.sql.functions import lit

from forgelens.sources.catalog import CatalogTable, Database
from forgelens.tables import SILVER
from tests.support import (
    collect_multiset,
    make_event,
    list_files,
    collect_dict,
    make_silver_df,
    stopped_at,
)

ROWS = [
    make_event(1, at="2024-01-01 23:59"),
    make_event(2, at="2024-01-02"),
    make_event(3, at=None),
]


@pytest.fixture
def database(spark, tmp_path):
    return Database(spark, str(tmp_path / "it's a folder é"))


def reopen_silver(database):
    return Database(database.spark, database.root, f"{database.name}_again").open(
        SILVER
    )


def test_repeated_append_adds_only_missing_partitions(spark, database):
    table = database.open(SILVER)
    assert (
        table.created
        and table.last_batch() is None
        and not database.open(SILVER).created
    )
    appended_counts = [
        table.append(make_silver_df(spark, rows), 7)
        for rows in (ROWS[:1], ROWS, ROWS, [])
    ]
    assert (
        appended_counts == [1, 2, 0, 0]
        and table.last_batch() == 7
        and len(table.partitions()) == 3
    )
    assert collect_multiset(
        reopen_silver(database).read(), "event_id"
    ) == collect_multiset([(1,), (2,), (3,)])


@pytest.mark.parametrize("stops", [False, True])
def test_rewrite_replaces_empties_and_adds_partitions_without_deleting_files(
    spark, database, tmp_path, stops
):
    table = database.open(SILVER)
    table.append(make_silver_df(spark, ROWS), 7)
    files_before = list_files(tmp_path)
    old_partitions = table.partitions_of(table.read().filter("event_id > 1"))
    replacement_df = make_silver_df(
        spark, [make_event(4, at="2024-01-02"), make_event(5, at="2024-01-03")]
    )
    replacement_df = replacement_df.withColumns({"load_id": lit(7), "note": lit("new")})
    if stops:
        with stopped_at(CatalogTable, "_follow_rewrites"):
            table.rewrite(replacement_df, old_partitions)
        assert spark.table(table.name).count() == 3
    else:
        table.rewrite(replacement_df, old_partitions)
    for instance in (reopen_silver(database), table, database.open(SILVER)):
        assert collect_dict(instance.read(), "event_id", "note") == {
            1: None,
            4: "new",
            5: "new",
        }
    assert sorted(table.unused_folders()) == sorted(
        f"{table.location}/{name}" for name in old_partitions
    )
    assert files_before < list_files(tmp_path)


def test_rejects_table_with_incompatible_layout_or_location(spark, database, tmp_path):
    spark.sql(SILVER.ddl(f"{database.name}.static", location=f"{tmp_path}/static"))
    with pytest.raises(ValueError, match="not laid out"):
        CatalogTable(spark, f"{database.name}.static", SILVER)
    with pytest.raises(ValueError, match="lies in"):
        CatalogTable(spark, database.open(SILVER).name, SILVER, f"{tmp_path}/elsewhere")
