"""Expire old events from silver without affecting load deduplication or gold results.

Expired event ids remain in silver's id table, so redelivered events are still skipped. Before rows
are deleted, the aggregates gold needs are saved to the history store: counts by each counter's keys
and per-id aggregates.
"""

from __future__ import annotations

import logging
from datetime import datetime
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from forgelens.functions.events import BOT_MARKER
from forgelens.functions.times import timestamp_literal, to_micros, utc_date
from forgelens.operators.counters import add_to_keys, count_by
from forgelens.operators.cursors import events_after
from forgelens.operators.id_sets import (
    ID_TALLIES,
    build_id_sets,
    merge_id_tallies,
    aggregate_by_id,
)
from forgelens.operators.joins import join_lookup
from forgelens.plans.gold import ACTORS, COUNTERS, ExpiredHistory, merge_counter_state
from forgelens.session import run_concurrently
from forgelens.sources.scratch import StagedResult
from forgelens.sources.silver_table import SilverTable, is_expired
from forgelens.sources.store import Run
from forgelens.tables import ACTOR_COUNTS, DAY_COLUMN, LOAD_COLUMN, LONG, Table

log = logging.getLogger(__name__)

# Login counts are also keyed by account id so that accounts can still be purged.
LOGIN_COUNTS = Table("login_counts", ACTOR_COUNTS.with_columns(actor_id=LONG).schema)
_OTHER_COUNTERS = [counter for counter in COUNTERS if counter is not ACTORS]


def expire_silver(
    silver: SilverTable,
    cutoff: datetime,
    run_time: datetime,
    bot_marker: str = BOT_MARKER,
) -> int:
    """Roll up events older than ``cutoff`` into the history and delete them; return their count.

    Events with a null timestamp are retained. Late-arriving old events remain until the next
    expiry. Partitions after the cutoff are pruned, and only a day that spans it is rewritten. If
    interrupted after the history is published, jobs skip the expired rows and the next expiry
    deletes them. Refresh gold first or rebuild it afterwards: a refresh cannot count expired rows.
    """
    _remove_expired(silver)
    silver.finish()
    expiry = {"before": to_micros(cutoff), "last_load": silver.last_load() or 0}
    expired_df = _filter_partitions_before(silver.read(), expiry["before"]).filter(
        is_expired(**expiry)
    )
    if expired_count := expired_df.count():
        run = silver.history.begin()
        _add_to_history(run, expired_df, run_time, bot_marker)
        last_day = str(
            np.datetime64(expiry["before"] - 1, "us").astype("datetime64[D]")
        )
        run.publish(expiry=expiry, last_day=max(last_day, last_expired_day(silver)))
        _remove_expired(silver)
    log.info("expired %d rows of silver", expired_count)
    return expired_count


def last_expired_day(silver: SilverTable) -> str:
    """Return the latest fully or partially expired date, or an empty string if there is none."""
    return silver.history.progress.get("last_day", "")


def read_history(silver: SilverTable) -> ExpiredHistory | None:
    """Read the expired-event aggregates that seed gold, or return None if nothing has expired."""
    run = silver.history.begin()
    if not run.previous:
        return None
    agg_exprs = [
        F.sum("event_count").alias("event_count"),
        F.max("last_updated").alias("last_updated"),
    ]
    counts = {counter: run.read(counter.counts) for counter in _OTHER_COUNTERS}
    counts[ACTORS] = run.read(LOGIN_COUNTS).groupBy("actor_login").agg(*agg_exprs)
    return ExpiredHistory(counts, build_id_sets(run.read(ID_TALLIES)))


def purge_accounts_from_history(silver: SilverTable, accounts: StagedResult) -> None:
    """Remove the given ``actor_id`` values and their logins from the history.

    Their expired events remain in the counts by type, repository and hour, which are not keyed by
    account.
    """
    run = silver.history.begin()
    tallies_df = run.read(ID_TALLIES).withColumn(
        "actor_id", when(col("is_actor"), col("id"))
    )
    matched_df = join_lookup(tallies_df, accounts, ["actor_id"], "left_semi")
    if matched_df.isEmpty():
        return
    unmatched_df = join_lookup(tallies_df, accounts, ["actor_id"], "left_anti")
    run.replace(
        ID_TALLIES,
        merge_id_tallies(
            unmatched_df.unionByName(matched_df.withColumn("id", lit(None)))
        ),
    )
    login_counts_df = join_lookup(
        run.read(LOGIN_COUNTS), accounts, ["actor_id"], "left_anti"
    )
    run.replace(LOGIN_COUNTS, login_counts_df)
    run.publish()


def _filter_partitions_before(events_df: DataFrame, cutoff_micros: int) -> DataFrame:
    """Filter to the daily partitions that start before ``cutoff_micros``."""
    return events_df.filter(
        col(DAY_COLUMN) <= utc_date(timestamp_literal(cutoff_micros - 1))
    )


def _add_to_history(
    run: Run, expired_df: DataFrame, run_time: datetime, bot_marker: str
) -> None:
    events_df = events_after(expired_df)
    keys = ["actor_id", "actor_login"]
    login_counts_df = add_to_keys(
        run.read(LOGIN_COUNTS), count_by(events_df, *keys), keys, run_time
    )
    tallies_df = merge_id_tallies(
        run.read(ID_TALLIES).unionByName(aggregate_by_id(expired_df, bot_marker))
    )
    writes = [
        (c.counts, *merge_counter_state(run, c, events_df, run_time))
        for c in _OTHER_COUNTERS
    ]
    writes += [(LOGIN_COUNTS, login_counts_df), (ID_TALLIES, tallies_df)]
    run_concurrently(run.spark, *[partial(run.replace, *args) for args in writes])


def _remove_expired(silver: SilverTable) -> None:
    if expiry := silver.unfinished_expiry():
        existing_df = silver.events.read().filter(
            col(LOAD_COLUMN) <= expiry["last_load"]
        )
        affected_df = _filter_partitions_before(existing_df, expiry["before"])
        cutoff = timestamp_literal(expiry["before"])
        retained_df = affected_df.filter(
            (col(DAY_COLUMN) == utc_date(cutoff)) & (col("created_at") >= cutoff)
        )
        silver.events.rewrite(
            retained_df, silver.events.partitions_of(affected_df), expiry=expiry
        )
