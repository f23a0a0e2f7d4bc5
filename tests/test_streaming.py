"""Test that streaming matches batch results despite out-of-order input, a failure and a replay."""

from __future__ import annotations

import random
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import timedelta
from functools import partial

import pytest
from pyspark.sql.functions import input_file_name

from forgelens.plans.arrivals import RUNNING_TOTALS
from forgelens.queries.statements import statement
from forgelens.queries.streams import stream_summary
from forgelens.sources.datasets import read_table, stream_files
from forgelens.sources.store import Store
from forgelens.streaming import activity, gold
from forgelens.streaming.silver import STREAMED_SILVER, silver_job
from forgelens.tables import ARCHIVE_LINES, BRONZE, SILVER
from tests.awkward import generate_edge_case_tables
from tests.support import collect_multiset, make_event, collect_dict, utc, write_parquet

JOBS = {
    "stream_bronze_to_silver": (BRONZE, silver_job, STREAMED_SILVER),
    "stream_gold_counters": (SILVER, gold.counters_job, gold.LIVE_COUNTERS),
    "stream_leaderboards": (SILVER, gold.leaderboards_job, gold.LIVE_LEADERBOARDS),
    "stream_summary": (SILVER, gold.totals_job, RUNNING_TOTALS),
    "stream_hourly_activity": (
        ARCHIVE_LINES,
        activity.hourly_activity_job,
        activity.HOURLY_ACTIVITY,
    ),
    "stream_repository_bursts": (SILVER, activity.bursts_job, activity.BURSTS),
    "stream_actor_sessions": (SILVER, activity.sessions_job, activity.SESSIONS),
}


def read(store, table):
    return (
        activity.open_partitioned_table(store, table).read()
        if table.day
        else store.read(table)
    )


def feed_in_pieces(spark, name, work_dir, data_dir):
    source_table, job_factory, sink_table = JOBS[name]
    rows = list(generate_edge_case_tables()[source_table.name][1])
    random.Random(name).shuffle(rows)
    batches = [rows[0::3], [], rows[1::3], rows[2::3]]
    extra_args = [read_table(spark, data_dir, SILVER)] if source_table is BRONZE else []
    store = Store(spark, str(work_dir / "store"))

    def build_job():
        return job_factory(
            stream_files(spark, str(work_dir / "in"), source_table, 1),
            store,
            *extra_args,
        )

    def write_batches(*batch_indices):
        for batch_index in batch_indices:
            write_parquet(
                work_dir / "in" / f"{batch_index}.parquet",
                source_table.schema,
                batches[batch_index],
            )

    def fail_before_publish(run, batch):
        build_job().apply(run, batch)
        raise RuntimeError("stopped")

    write_batches(0)
    build_job().catch_up()
    # Delete the checkpoint commit log to simulate a crash right after publishing.
    for commit_file in (work_dir / "store" / "_streams").glob("*/commits/*"):
        commit_file.unlink()
    write_batches(1, 2)
    with pytest.raises(Exception, match="stopped"):
        replace(build_job(), apply=fail_before_publish).catch_up()
    write_batches(3)
    return read(build_job().catch_up(), sink_table)


@pytest.fixture(scope="module")
def final_tables(spark, tmp_path_factory, awkward_dir):
    work_dirs = {name: tmp_path_factory.mktemp(name) for name in JOBS}
    with ThreadPoolExecutor(len(JOBS)) as pool:
        yield {
            name: pool.submit(feed_in_pieces, spark, name, work_dir, awkward_dir)
            for name, work_dir in work_dirs.items()
        }


def run_batches(store, work_dir, job_factory, sink_table, batches):
    for batch_index, rows in enumerate(batches):
        write_parquet(work_dir / "in" / f"{batch_index}.parquet", SILVER.schema, rows)
        job_factory(
            stream_files(store.spark, str(work_dir / "in"), SILVER), store
        ).catch_up()
        yield read(store, sink_table).select(*sink_table.columns)


def test_late_event_merges_long_sessions_without_rewriting_other_partitions(
    store, tmp_path
):
    start = utc("2024-01-01")
    five_day_session = [
        make_event(created_at=start + timedelta(minutes=30 * step))
        for step in range(240)
    ]
    batches = [
        [
            *five_day_session,
            make_event(at="2024-01-06 00:30"),
            make_event(at="2023-06-01"),
        ],
        [make_event(at="2024-01-06 00:00")],
    ]
    job_factory = activity.sessions_job
    sink_table = activity.SESSIONS
    sessions_before, sessions_after = (
        collect_multiset(sessions_df.withColumn("file", input_file_name()))
        for sessions_df in run_batches(
            store, tmp_path, job_factory, sink_table, batches
        )
    )
    assert len(sessions_before) == 3
    assert collect_multiset(row[:-1] for row in sessions_after) == collect_multiset(
        [
            (10, utc("2023-06-01"), utc("2023-06-01"), 1),
            (10, start, utc("2024-01-06 00:30"), 242),
        ]
    )
    (unchanged_session,) = sessions_before & sessions_after
    assert "2023-06-01" in unchanged_session[-1]


def test_actor_reenters_leaderboard_with_cumulative_count(store, tmp_path):
    batches = [
        [make_event(actor_login=login) for login in logins]
        for logins in ("aaabbc", "cc", "b")
    ]
    job_factory = partial(gold.leaderboards_job, size=2)
    leaderboards = [
        collect_dict(
            leaderboards_df.filter("board = 'actors'"), "rank", "name", "event_count"
        )
        for leaderboards_df in run_batches(
            store, tmp_path, job_factory, gold.LIVE_LEADERBOARDS, batches
        )
    ]
    assert leaderboards == [
        {1: ("a", 3), 2: ("b", 2)},
        {1: ("a", 3), 2: ("c", 3)},
        {1: ("a", 3), 2: ("b", 3)},
    ]


def test_streams_table_stored_as_directory_of_part_files(spark, tmp_path):
    for part in range(2):
        write_parquet(
            tmp_path / f"{SILVER.name}.parquet/{part}.parquet",
            SILVER.schema,
            [make_event()],
        )
    assert stream_summary(spark, str(tmp_path)).first().total_events == 2
