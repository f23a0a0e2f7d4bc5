from __future__ import annotations

import calendar
from datetime import timedelta

import pytest
from pyspark.sql.functions import col, parse_json

from forgelens.functions import times
from forgelens.functions.archives import archive_hour_number, archive_name, lagged_hour
from forgelens.functions.documents import iso_time, json_kind, json_string, whole_number
from forgelens.functions.events import has_bot_login, latest_name
from forgelens.functions.numbers import percent
from tests.support import collect_multiset, frame, collect_dict, utc


def evaluate_expression(spark, data_type, inputs, expression, name="x"):
    df = frame(spark, f"{name} {data_type}", [(value,) for value in inputs])
    return collect_dict(df.withColumn("result", expression), name, "result")


def test_date_parts_use_utc_across_dst_transitions_and_before_epoch(spark):
    start_times = [
        utc("2024-03-09 20:30"),
        utc("2024-11-02 20:30"),
        utc("1969-12-31 12:59:59.999999"),
    ]
    timestamps = [
        start + timedelta(hours=hour) for start in start_times for hour in range(40)
    ]
    date_parts_df = frame(
        spark, "x timestamp", [(timestamp,) for timestamp in timestamps]
    ).select(
        "x",
        times.utc_hour("x"),
        times.utc_date("x"),
        times.week_start(times.utc_date("x")),
        times.hour_of_day("x"),
        times.day_of_week_index("x"),
        times.day_of_week_name(times.day_of_week_index("x")),
    )
    assert collect_multiset(date_parts_df.toArrow()) == collect_multiset(
        (
            timestamp,
            timestamp.replace(minute=0, second=0, microsecond=0),
            timestamp.date(),
            timestamp.date() - timedelta(days=timestamp.weekday()),
            timestamp.hour,
            timestamp.isoweekday() % 7 + 1,
            calendar.day_abbr[timestamp.weekday()],
        )
        for timestamp in timestamps
    )


def test_day_of_week_is_null_for_null_timestamp(spark):
    day_name = times.day_of_week_name(times.day_of_week_index("x"))
    assert evaluate_expression(spark, "timestamp", [None], day_name) == {None: None}


def test_archive_name_lags_run_time_by_one_month(spark):
    expected = {
        utc("2024-03-31 05:05"): "2024-02-29-5.json.gz",
        utc("2023-03-30 23:30"): "2023-02-28-23.json.gz",
        utc("2024-01-15 00:04"): "2023-12-15-0.json.gz",
        utc("2024-04-30 10:59"): "2024-03-30-10.json.gz",
    }
    assert (
        evaluate_expression(
            spark, "timestamp", expected, archive_name(lagged_hour("x"))
        )
        == expected
    )


def test_hour_number_round_trips_through_archive_name(spark):
    hours = [0, 474_791, 474_792, 474_802]
    file_name = archive_name(times.period_start(col("x"), times.HOUR))
    assert evaluate_expression(
        spark, "long", hours, archive_hour_number(file_name)
    ) == dict(zip(hours, hours))


def test_percent_rounds_half_up(spark):
    cases = [
        (201, 20_000, 1.01),
        (1, 32, 3.13),
        (0, 0, None),
        (5, 0, None),
        (2**62, 2**62, 100.0),
    ]
    df = frame(spark, "part long, whole long", [case[:2] for case in cases])
    assert collect_multiset(
        df.withColumn("share", percent("part", "whole"))
    ) == collect_multiset(cases)


def test_id_parsing_accepts_only_64_bit_integers(spark):
    expected = {"7": 7, "-7": -7, str(2**63 - 1): 2**63 - 1}
    expected |= dict.fromkeys([str(2**63), "1.5", "1e3", "x7", "", "true", None])
    assert evaluate_expression(spark, "string", expected, whole_number("x")) == expected


def test_timestamp_parsing_requires_iso_format_and_defaults_to_utc(spark):
    valid = {
        "2024-01-07T01:02:03Z": "2024-01-07 01:02:03",
        "2024-01-07T01:02:03+02:00": "2024-01-06 23:02:03",
        "2024-01-07T01:02:03-0330": "2024-01-07 04:32:03",
        "2024-01-07T01:02:03+01": "2024-01-07 00:02:03",
        "2024-01-07T01:02:03.1234567Z": "2024-01-07 01:02:03.123456",
        "2024-01-07T01:02Z": "2024-01-07 01:02",
        "2024-03-10T02:30:00": "2024-03-10 02:30",
        "2024-01-07 01:02:03": "2024-01-07 01:02:03",
        "2024-01-07": "2024-01-07",
    }
    invalid = [
        "2024-02-30T10:00:00Z",
        "2024-01-07T25:00:00Z",
        "10:00:00",
        "2024",
        "now",
        "",
        None,
    ]
    expected = {
        text: utc(timestamp) for text, timestamp in valid.items()
    } | dict.fromkeys(invalid)
    assert evaluate_expression(spark, "string", expected, iso_time("x")) == expected


def test_json_helpers_distinguish_strings_from_other_types(spark):
    expected_types = {
        '"1"': "string",
        '"null"': "string",
        "1": "number",
        "1.5": "number",
        "1e400": "number",
        "true": "boolean",
        "null": "null",
        '{"a":"b"}': "object",
        '["a"]': "array",
    }
    assert (
        evaluate_expression(spark, "string", expected_types, json_kind(parse_json("x")))
        == expected_types
    )
    parsed_strings = evaluate_expression(
        spark, "string", expected_types, json_string(parse_json("x"))
    )
    assert {text for text in parsed_strings.values() if text is not None} == {
        "1",
        "null",
    }


@pytest.mark.parametrize(
    ("marker", "bots"), [("bot", {"ci[bot]", "abbott"}), ("[bot]", {"ci[bot]"})]
)
def test_bot_marker_is_a_case_sensitive_substring(spark, marker, bots):
    logins = ["ci[bot]", "abbott", "DeployBot", "", None]
    flags = evaluate_expression(
        spark, "string", logins, has_bot_login(marker), name="actor_login"
    )
    assert flags == {login: login in bots for login in logins}


def test_latest_name_skips_nulls_and_breaks_ties_by_code_point(spark):
    earlier = utc("2024-01-01")
    later = utc("2024-01-02")
    rows = [
        (1, "old", earlier),
        (1, "b", later),
        (1, "B", later),
        (2, None, later),
        (2, "untimed", None),
        (2, "timed", utc("1960-01-01")),
        (3, None, later),
    ]
    grouped_by_id = frame(spark, "id long, name string, at timestamp", rows).groupBy(
        "id"
    )
    latest_df = grouped_by_id.agg(latest_name("name", "at").alias("name"))
    assert collect_dict(latest_df, "id", "name") == {1: "B", 2: "timed", 3: None}
