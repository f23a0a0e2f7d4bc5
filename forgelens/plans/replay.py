"""Find the gold run to replay from after already aggregated events are deleted.

Additive counts could be decremented, but removing an id from a distinct count requires scanning all
other events. An earlier run that never processed the deleted rows is still valid, however.
Refreshing from that run reads only subsequent loads, whereas a rebuild scans all of silver.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial
from typing import Any

from forgelens.functions.numbers import total
from forgelens.operators.cursors import LOAD_TIME, get_cursor_times
from forgelens.operators.id_sets import ID_SETS, id_set_totals
from forgelens.plans.arrivals import RUNNING_TOTALS
from forgelens.plans.gold import COUNTER_NAMES, COUNTERS, Counter
from forgelens.session import run_concurrently
from forgelens.sources.silver_table import SilverTable
from forgelens.sources.store import Run, Store
from forgelens.tables import CURSORS


def get_silver_change_markers(silver: SilverTable) -> dict[str, int]:
    """Return the markers a gold run stores to track which deletions and expiries it reflects."""
    return {
        "deletions": len(silver.deletions()),
        "history_run": silver.history.begin().previous,
    }


def runs_since_rebuild(gold: Store) -> list[int]:
    """Return gold run numbers since the last rebuild (inclusive), newest first."""
    last_rebuild_run = gold.progress.get("rebuilt_in", 0)
    return [
        run_number
        for run_number in reversed(gold.numbers())
        if run_number >= last_rebuild_run
    ]


def find_replay_base(gold: Store, silver: SilverTable) -> int | None:
    """Return the latest run from which a refresh matches a full recompute, or None to rebuild gold.

    The run's cursors must be based on load time and precede every row deleted since that run. The
    run must not predate the last rebuild, which could restore purged accounts, or the last expiry.
    """
    deletions = silver.deletions()
    history_run = get_silver_change_markers(silver)["history_run"]

    def precedes_deleted_rows(progress: Mapping[str, Any]) -> bool:
        cursor_times = [
            *progress["cursors"].values(),
            progress.get("totals_cursor") or 0,
        ]
        later_deletions = deletions[progress.get("deletions", 0) :]
        return None not in cursor_times and all(
            max(cursor_times) < d.loaded_at for d in later_deletions
        )

    for run_record in gold.published(runs_since_rebuild(gold)):
        progress = run_record["progress"]
        if (
            progress.get("clock") != LOAD_TIME
            or progress.get("history_run") != history_run
        ):
            return None
        if precedes_deleted_rows(progress):
            return (
                run_record["run"]
                if _is_state_consistent(gold, run_record["run"])
                else None
            )
    return None


def _is_state_consistent(gold: Store, run_number: int) -> bool:
    """Check a run's state against its recorded values, as SQL or retention may have modified it."""
    run = Run(gold, base=run_number)
    if not all(gold.files.exists(run.folder(name)) for name in run.names()):
        return False

    def cursors_match() -> bool:
        return (
            get_cursor_times(run.read(CURSORS), COUNTER_NAMES)
            == run.progress["cursors"]
        )

    def counts_match(counter: Counter) -> bool:
        actual_total = run.read(counter.counts).agg(total("event_count")).first()[0]
        return actual_total == run.progress["totals"].get(counter.name)

    def id_totals_match() -> bool:
        agg_exprs = id_set_totals()
        actual_df = run.read(ID_SETS).agg(*agg_exprs.values())
        return (
            not run.has(ID_SETS)
            or actual_df.first() == run.read(RUNNING_TOTALS)[[*agg_exprs]].first()
        )

    count_checks = [partial(counts_match, counter) for counter in COUNTERS]
    return all(
        run_concurrently(gold.spark, cursors_match, id_totals_match, *count_checks)
    )
