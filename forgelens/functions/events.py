"""Column expressions for classifying events and resolving an entity's latest name."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, unix_micros, when

# Case-sensitive substring that identifies a bot login.
BOT_MARKER = "bot"

# Event types used in reports. A WatchEvent represents a star.
CREATE = "CreateEvent"
FORK = "ForkEvent"
ISSUE = "IssuesEvent"
ISSUE_COMMENT = "IssueCommentEvent"
PULL_REQUEST = "PullRequestEvent"
PUSH = "PushEvent"
STAR = "WatchEvent"


def has_type(event_type: str) -> Column:
    """Check whether the event has exactly this type, using null-safe equality."""
    return col("event_type").eqNullSafe(event_type)


def is_code_event() -> Column:
    """Check whether the event is a push or pull request event."""
    return col("event_type").isin(PUSH, PULL_REQUEST)


def has_bot_login(marker: str = BOT_MARKER) -> Column:
    """Check whether the login contains the marker: ``x-robot`` matches, ``ShipBot`` does not."""
    return coalesce(col("actor_login").contains(marker), lit(False))


def bot_rules() -> dict[str, Column]:
    """Return the bot detection rule used by the gold tables, plus two alternatives."""
    login = col("actor_login")
    return {
        "contains": has_bot_login(),
        "contains_any_case": login.rlike("[Bb][Oo][Tt]"),
        "bracket_suffix": login.endswith("[bot]"),
    }


def has_org() -> Column:
    """Check whether the event's repository belongs to an organization."""
    return col("org_id").isNotNull()


def is_bot_event(marker: str = BOT_MARKER) -> Column:
    """Check whether the event has a non-null ``actor_id`` and a bot login."""
    return col("actor_id").isNotNull() & has_bot_login(marker)


def is_org_event() -> Column:
    """Check whether the event has a non-null ``actor_id`` and is in an organization repository."""
    return col("actor_id").isNotNull() & has_org()


def latest_name(name_col: str, timestamp_col: str) -> Column:
    """Return an aggregate expression for the most recent non-null name.

    Null timestamps count as oldest. Ties resolve to the first name in code point order.
    """
    sort_key = struct(
        col(timestamp_col).isNull().alias("untimed"),
        (-unix_micros(timestamp_col)).alias("age"),
        col(name_col).alias("name"),
    )
    return F.min(when(col(name_col).isNotNull(), sort_key))["name"]
