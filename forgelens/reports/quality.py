"""Data quality checks for the bronze and silver tables, incremental loads and cursors."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    asc,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    lit,
    struct,
    trim,
    try_variant_get,
    when,
)

from forgelens.functions.documents import iso_time, json_kind, json_string, whole_number
from forgelens.functions.events import bot_rules
from forgelens.functions.numbers import percent, sum_if
from forgelens.functions.times import timestamp_literal, seconds_between, utc_date
from forgelens.operators.copies import find_duplicate_ids
from forgelens.operators.counters import count_by
from forgelens.operators.joins import join_lookup, unseen
from forgelens.operators.parsing import parse_variant_documents, with_document
from forgelens.operators.ranking import with_preceding_max_time
from forgelens.session import with_settings
from forgelens.sources.literals import explode_rows, unpivot_values
from forgelens.sources.scratch import stage
from forgelens.tables import EVENT_COLUMNS, PAYLOAD_COLUMN

# Parse text fields as variants to distinguish JSON strings from numbers in the same field.
_VALIDATED_FIELDS = """
    id string, type variant, created_at string,
    actor struct<id: string, login: variant>,
    repo struct<id: string, name: variant>,
    org struct<id: string>
"""


def invalid_records(bronze: DataFrame) -> DataFrame:
    """Return the bronze records that would be incomplete in silver, with their ``problems``."""
    converters = {
        "id": whole_number,
        "type": json_string,
        "created_at": iso_time,
        "actor.id": whole_number,
        "actor.login": json_string,
        "repo.id": whole_number,
        "repo.name": json_string,
    }
    failures = {
        path: convert(col(f"doc.{path}")).isNull()
        for path, convert in converters.items()
    }
    failures["org.id"] = (
        col("doc.org").isNotNull() & whole_number("doc.org.id").isNull()
    )
    problems = (
        when(col(PAYLOAD_COLUMN).isNull(), lit(["null_payload"]))
        .when(col("doc").isNull(), lit(["malformed"]))
        .otherwise(
            array_compact(
                array(*[when(failed, path) for path, failed in failures.items()])
            )
        )
    )
    invalid_df = with_document(bronze, _VALIDATED_FIELDS).filter(
        reduce(or_, failures.values())
    )
    return invalid_df.withColumn("problems", problems).drop("doc")


def field_inventory(bronze: DataFrame) -> DataFrame:
    """Count the records containing each top-level and payload field, by event and JSON type."""
    nesting_levels = [
        {
            "prefix": prefix,
            "fields": try_variant_get("doc", path, "map<string, variant>"),
        }
        for prefix, path in (("", "$"), ("payload.", "$.payload"))
    ]
    event_type = json_string(try_variant_get("doc", "$.type", "variant")).alias(
        "event_type"
    )
    field = concat("prefix", "key").alias("field")
    json_type = json_kind(col("value")).alias("kind")
    # Without this setting, Spark rejects the whole record if a JSON object has a duplicate key.
    permissive_bronze = with_settings(
        bronze, {"spark.sql.variant.allowDuplicateKeys": "true"}
    )
    counts = stage(
        parse_variant_documents(permissive_bronze)
        .select(event_type, "doc")
        .select("event_type", explode_rows(nesting_levels))
        .select("event_type", "prefix", explode("fields"))
        .groupBy("event_type", field, json_type)
        .agg(count(lit(1)).alias("records"))
    )
    return counts.in_session(bronze.sparkSession).frame


def reconcile_deliveries(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Count each day's bronze records as null payload, no id, already stored, duplicate or new."""
    deliveries = stage(
        with_document(bronze, "id string")
        .groupBy(
            whole_number("doc.id").alias("event_id"),
            utc_date("emitted_at").alias("emitted_date"),
            col(PAYLOAD_COLUMN).isNull().alias("is_empty"),
        )
        .agg(count(lit(1)).alias("records"))
    )
    has_id = col("event_id").isNotNull()
    delivered_counts = deliveries.frame.groupBy("emitted_date").agg(
        F.sum("records").alias("delivered"),
        sum_if(col("is_empty"), "records").alias("null_payload"),
        sum_if(~col("is_empty") & ~has_id, "records").alias("no_id"),
        sum_if(has_id, "records").alias("with_id"),
    )
    first_date = F.min("emitted_date").over(Window.partitionBy("event_id"))
    unmatched_counts = (
        unseen(deliveries, silver, ["event_id"])
        .filter(has_id)
        .withColumn("is_first", col("emitted_date") == first_date)
        .groupBy("emitted_date")
        .agg(
            F.sum("records").alias("unstored"), count_if("is_first").alias("new_events")
        )
    )
    return (
        delivered_counts.join(unmatched_counts, "emitted_date", "left")
        .fillna(0)
        .select(
            "emitted_date",
            "delivered",
            "null_payload",
            "no_id",
            (col("with_id") - col("unstored")).alias("already_stored"),
            (col("unstored") - col("new_events")).alias("repeated"),
            "new_events",
        )
    )


def silver_checks(silver: DataFrame) -> DataFrame:
    """Count silver rows with missing, duplicate or implausible values, one row per check."""
    required_cols = ("event_id", "event_type", "created_at", "actor_id", "repo_id")
    checks = {
        **{f"null_{name}": count_if(col(name).isNull()) for name in required_cols},
        "repeated_event_id": count("event_id") - count_distinct("event_id"),
        "future_created_at": count_if(col("created_at") > col("loaded_at")),
        "blank_actor_login": count_if(coalesce(trim("actor_login"), lit("")) == ""),
        "half_org": count_if(col("org_id").isNull() != col("org_login").isNull()),
    }
    counts = silver.agg(
        count(lit(1)).alias("total_rows"),
        *[failure_count.alias(name) for name, failure_count in checks.items()],
    )
    unpivoted = unpivot_values(
        "check_name", "failed_rows", {name: col(name) for name in checks}
    )
    return counts.select(unpivoted, "total_rows").withColumn(
        "percentage", percent("failed_rows", "total_rows")
    )


def conflicting_copies(silver: DataFrame) -> DataFrame:
    """Count the duplicate event ids that have conflicting values in each event column.

    A null conflicts with a non-null value. The result shows which columns depend on the row that
    deduplication keeps.
    """
    value_cols = [name for name in EVENT_COLUMNS if name != "event_id"]
    duplicates = join_lookup(
        silver, find_duplicate_ids(silver), ["event_id"], "left_semi"
    )
    conflict_flags = duplicates.groupBy("event_id").agg(
        *[
            (F.min(struct(name)) != F.max(struct(name))).alias(name)
            for name in value_cols
        ]
    )
    counts = conflict_flags.agg(
        count(lit(1)).alias("repeated_ids"),
        *[count_if(name).alias(name) for name in value_cols],
    )
    unpivoted = unpivot_values(
        "column_name", "conflicting_ids", {name: col(name) for name in value_cols}
    )
    return counts.select(unpivoted, "repeated_ids")


def shared_names(silver: DataFrame) -> DataFrame:
    """Find logins and repository names that map to more than one id.

    Leaderboards group by name, so each of these is a single entry that combines several actors or
    repositories. ``main_percentage`` is the percentage of its events from its most active id.
    """
    entities = [
        {"board": "actors", "name": col("actor_login"), "id": col("actor_id")},
        {"board": "repos", "name": col("repo_name"), "id": col("repo_id")},
    ]
    counts_by_id = count_by(
        silver.select(explode_rows(entities)).dropna(), "board", "name", "id"
    )
    counts_by_name = counts_by_id.groupBy("board", "name").agg(
        count(lit(1)).alias("ids"),
        F.sum("event_count").alias("event_count"),
        percent(F.max("event_count"), F.sum("event_count")).alias("main_percentage"),
    )
    return counts_by_name.filter(col("ids") > 1)


def _compare_to_cursor(cursor: Column) -> dict[str, Column]:
    event_time = col("created_at")
    return {
        "after": event_time > cursor,
        "at": event_time == cursor,
        "before": event_time < cursor,
    }


def compute_backlog(
    silver: DataFrame, cursors: Mapping[str, datetime | None]
) -> DataFrame:
    """Count the silver rows that the next refresh will process or skip, per cursor."""
    cursor_stats = []
    for table_name, cursor_time in cursors.items():
        conditions = _compare_to_cursor(timestamp_literal(cursor_time))
        pending_time = when(conditions["after"], col("created_at"))
        cursor_stats.append(
            struct(
                lit(table_name).alias("table_name"),
                timestamp_literal(cursor_time).alias("cursor_time"),
                count_if(conditions["after"]).alias("pending_rows"),
                count_if(conditions["at"]).alias("equal_rows"),
                count_if(conditions["before"]).alias("earlier_rows"),
                count_if(col("created_at").isNull()).alias("untimed_rows"),
                F.min(pending_time).alias("first_pending"),
                F.max(pending_time).alias("last_pending"),
            )
        )
    return silver.agg(array(*cursor_stats).alias("rows")).select(inline("rows"))


def late_events(silver: DataFrame) -> DataFrame:
    """Count the rows that an event-time cursor would process or skip, per load."""
    loads = silver.groupBy("loaded_at").agg(F.max("created_at").alias("latest"))
    cursors = with_preceding_max_time(
        loads, [asc("loaded_at")], "latest", "cursor_before"
    )
    events_with_cursor = join_lookup(
        silver, stage(cursors.drop("latest")), ["loaded_at"]
    )
    conditions = _compare_to_cursor(col("cursor_before"))
    oldest_late_time = F.min(when(conditions["before"], col("created_at")))
    return events_with_cursor.groupBy("loaded_at", "cursor_before").agg(
        count_if(conditions["after"]).alias("counted_rows"),
        count_if(conditions["at"]).alias("equal_rows"),
        count_if(conditions["before"]).alias("late_rows"),
        count_if(col("created_at").isNull()).alias("untimed_rows"),
        seconds_between(oldest_late_time, "cursor_before").alias("max_late_seconds"),
    )


def audit_bot_rules(events: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute each bot rule's confusion matrix and misclassified event count on labelled actors."""
    rules = bot_rules()
    predictions = events.groupBy("actor_id").agg(
        count(lit(1)).alias("events"),
        *[(count_if(condition) > 0).alias(name) for name, condition in rules.items()],
    )
    is_automated = col("automated")
    rule_stats = [
        struct(
            lit(name).alias("rule_name"),
            count_if(col(name) & is_automated).alias("true_positives"),
            count_if(col(name) & ~is_automated).alias("false_positives"),
            count_if(~col(name) & is_automated).alias("false_negatives"),
            count_if(~col(name) & ~is_automated).alias("true_negatives"),
            sum_if(col(name) != is_automated, "events").alias("misjudged_events"),
        )
        for name in rules
    ]
    labelled_predictions = predictions.join(labels, "actor_id")
    return labelled_predictions.agg(array(*rule_stats).alias("rows")).select(
        inline("rows")
    )
