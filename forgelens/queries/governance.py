"""Data governance queries: catalog access, quality gates, retention and account purges."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from forgelens.functions.numbers import total
from forgelens.functions.times import timestamp_literal
from forgelens.operators.counters import count_by
from forgelens.plans import gate, gold
from forgelens.plans.cycle import update_gold
from forgelens.plans.named_silver import load_catalog_silver
from forgelens.plans.purge import purge_accounts
from forgelens.plans.retention import expire_silver, read_history
from forgelens.plans.silver import load_silver
from forgelens.queries.common import (
    RUN_TIME,
    read_bronze_events,
    create_scratch_store,
    create_scratch_warehouse,
    silver_events,
)
from forgelens.session import run_concurrently
from forgelens.sources.datasets import read_table, table_path
from forgelens.sources.store import Store
from forgelens.tables import (
    ACTOR_LABELS,
    BRONZE,
    EVENT_COLUMNS,
    EVENT_DISTRIBUTION,
    PAYLOAD_COLUMN,
    SILVER,
)

RETAINED_FROM = datetime(2024, 2, 24, tzinfo=timezone.utc)

_LEADERBOARDS_SQL = """
    SELECT 'top_actors' AS gold_table, rank, actor_login AS item, event_count, percentage_of_total
    FROM {db}.top_actors
    UNION ALL
    SELECT 'top_repos', rank, repo_name, event_count, percentage_of_total FROM {db}.top_repos
"""


def catalog_bronze_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline from raw payloads on catalog tables and query both leaderboards by name."""
    warehouse = create_scratch_warehouse(spark)
    db = warehouse.database.name
    bronze_table = f"{db}.{BRONZE.name}"
    silver_table = f"{db}.{SILVER.name}"
    read_bronze_events(spark, data_dir).select(PAYLOAD_COLUMN).write.saveAsTable(
        bronze_table
    )
    silver_events(spark, data_dir).select(*EVENT_COLUMNS).write.saveAsTable(
        silver_table
    )
    load_catalog_silver(spark, bronze_table, silver_table, RUN_TIME)
    gold.refresh_gold(warehouse.gold, spark.table(silver_table), RUN_TIME)
    return spark.sql(_LEADERBOARDS_SQL.format(db=db))


def gated_gold_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows per event type that the quality gate published, held or quarantined."""
    store = create_scratch_store(spark, "gold")
    review_store = create_scratch_store(spark, "review")
    silver = spark.read.parquet(table_path(data_dir, SILVER.name))
    refresh = gate.rebuild_gated_gold(store, review_store, silver, RUN_TIME)
    counts = {
        "published": store.read(EVENT_DISTRIBUTION),
        "held": count_by(review_store.read(gate.HELD_EVENTS), "event_type"),
        "quarantined": count_by(
            review_store.read(gate.QUARANTINED_EVENTS), "event_type"
        ),
    }
    status_dfs = [
        df.withColumnRenamed("event_count", status) for status, df in counts.items()
    ]
    default_percentage = lit(
        0.0 if refresh.totals[gold.EVENT_TYPES.name] else None
    ).cast("double")
    return (
        reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), status_dfs
        )
        .groupBy("event_type")
        .agg(
            *[total(status).alias(status) for status in counts],
            coalesce(F.max("percentage"), default_percentage).alias("percentage"),
        )
        .withColumn("new_cursor", timestamp_literal(refresh.latest or 0))
    )


def _union_item_counts(
    counts: Mapping[gold.Counter, DataFrame], name: str
) -> DataFrame:
    """Union the event type, login and repository counts, with the count aliased to ``name``."""
    counts_by_key = {
        counter.keys[0]: counts[counter]
        for counter in (gold.EVENT_TYPES, gold.ACTORS, gold.REPOS)
    }
    counter_dfs = [
        df.select(lit(key), key, "event_count") for key, df in counts_by_key.items()
    ]
    return reduce(DataFrame.union, counter_dfs).toDF("counter", "item", name)


def _read_item_counts(store: Store, name: str) -> DataFrame:
    run = store.begin()
    return _union_item_counts(
        {counter: run.read(counter.counts) for counter in gold.COUNTERS}, name
    )


def _combine_item_counts(first: DataFrame, second: DataFrame) -> DataFrame:
    """Merge two :func:`_union_item_counts` results by key, filling missing counts with 0."""
    combined = first.unionByName(second, allowMissingColumns=True)
    return combined.groupBy("counter", "item").agg(
        *[total(c).alias(c) for c in combined.columns[2:]]
    )


def account_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge automated accounts and return remaining and removed counts for every layer."""
    warehouse = create_scratch_warehouse(spark)
    run_concurrently(
        spark,
        lambda: warehouse.bronze.append(
            read_bronze_events(spark, data_dir), "export", 0
        ),
        lambda: warehouse.silver.start_from(silver_events(spark, data_dir)),
    )
    update_gold(warehouse, RUN_TIME)
    counts_before = _read_item_counts(warehouse.gold, "before")
    automated_accounts = read_table(spark, data_dir, ACTOR_LABELS).filter("automated")
    removed_counts = purge_accounts(warehouse, automated_accounts, RUN_TIME)
    counters = _combine_item_counts(
        counts_before, _read_item_counts(warehouse.gold, "remaining")
    )
    result = counters.filter("remaining > 0").selectExpr(
        "counter AS target", "item", "remaining", "before - remaining AS removed"
    )
    for name, layer in {"bronze": warehouse.bronze, "silver": warehouse.silver}.items():
        select_exprs = (
            f"'{name}'",
            "CAST(NULL AS string)",
            "count(1)",
            f"{removed_counts[name]}L",
        )
        result = result.union(layer.read().selectExpr(*select_exprs))
    return result


def silver_retention(
    spark: SparkSession, data_dir: str, before: datetime = RETAINED_FROM
) -> DataFrame:
    """Expire old events, load bronze and return the all-time and expired counts per item."""
    warehouse = create_scratch_warehouse(spark)
    silver = warehouse.silver.start_from(silver_events(spark, data_dir))
    expire_silver(silver, before, RUN_TIME)
    load_silver(silver, read_bronze_events(spark, data_dir), RUN_TIME, keep_copies=True)
    update_gold(warehouse, RUN_TIME, rebuild=True)
    counts = _read_item_counts(warehouse.gold, "event_count")
    history = read_history(silver)
    if history is None:
        return counts.withColumn("expired", lit(0).cast("long"))
    return _combine_item_counts(counts, _union_item_counts(history.counts, "expired"))
