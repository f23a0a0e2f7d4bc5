"""Filter out bots by account id, so that a renamed bot is excluded under all of its logins."""

from __future__ import annotations

from pyspark.sql import DataFrame

from forgelens.functions.events import has_bot_login
from forgelens.operators.joins import join_lookup
from forgelens.sources.scratch import stage


def filter_human_activity(df: DataFrame, events: DataFrame) -> DataFrame:
    """Keep rows that have a repository and an account that never has a bot login in ``events``."""
    bot_ids = stage(
        events.filter(has_bot_login()).select("actor_id").dropna().distinct()
    )
    candidates = df.dropna(subset=["actor_id", "repo_id"]).filter(~has_bot_login())
    return join_lookup(candidates, bot_ids, ["actor_id"], "left_anti")
