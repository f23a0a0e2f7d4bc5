from __future__ import annotations

import json
from datetime import timezone

from hypothesis import given, settings
from hypothesis import strategies as st

from forgelens.operators.parsing import (
    parse_events,
    records_of_type,
    parse_variant_documents,
    with_document,
)
from forgelens.reports.quality import field_inventory, invalid_records
from forgelens.tables import EVENT_COLUMNS
from tests.support import (
    collect_multiset,
    make_bronze_df,
    document,
    make_event,
    collect_dict,
    utc,
)

NULL_ROW = (None,) * len(EVENT_COLUMNS)

ids = st.none() | st.integers(-(2**63), 2**63 - 1)
names = st.none() | st.text()
events = st.fixed_dictionaries(
    {
        "event_id": ids,
        "event_type": names,
        "created_at": st.none() | st.datetimes(timezones=st.just(timezone.utc)),
        "actor_id": ids,
        "actor_login": names,
        "repo_id": ids,
        "repo_name": names,
        "org_id": ids,
        "org_login": names,
    }
)


def parse_payloads(spark, payloads):
    return collect_multiset(
        parse_events(make_bronze_df(spark, payloads)), *EVENT_COLUMNS
    )


def columns_of(row):
    return tuple(row[name] for name in EVENT_COLUMNS)


@settings(max_examples=15, deadline=None, database=None)
@given(st.lists(events, min_size=10, max_size=40))
def test_events_round_trip_through_json(spark, rows):
    payloads = [
        document(row, payload={"id": 1, "type": "User", "actor": {"id": 2}})
        for row in rows
    ]
    assert parse_payloads(spark, payloads) == collect_multiset(map(columns_of, rows))


def test_truncated_json_is_malformed(spark):
    # Synthetic payload, intentionally truncated.
    text = document(
        make_event(org_id=1, org_login="acme"), payload={"commits": [{"sha": "}"}]}
    )
    assert parse_payloads(spark, [text[:end] for end in range(len(text))]) == {
        NULL_ROW: len(text)
    }


def test_json_with_surrounding_text_is_malformed(spark):
    text = document(make_event())
    malformed = [
        text + text,
        f"{text},{text}",
        f"{text} x",
        text + "}",
        f"[{text}]",
        json.dumps(text),
    ]
    assert parse_payloads(spark, malformed) == {NULL_ROW: len(malformed)}
    assert parse_payloads(spark, [f" \r\n{text}\n\t"]) == {columns_of(make_event()): 1}


def test_field_type_mismatch_nulls_only_affected_columns(spark):
    invalid_actors = ["alice", "", 7, [{"id": 10}], '{"id":10}']
    expected = columns_of(make_event(actor_id=None, actor_login=None))
    assert parse_payloads(
        spark, [document(make_event(), actor=actor) for actor in invalid_actors]
    ) == {expected: 5}


def test_null_payloads_are_dropped(spark):
    assert parse_payloads(spark, [None, "null"]) == {NULL_ROW: 1}


def test_type_filter_matches_unicode_escapes_and_ignores_other_fields(spark):
    payloads = [
        '{"type":"ForkEvent"}',
        '{"type":"\\u0046orkEvent"}',
        '{"type":"X","n":"ForkEvent"}',
    ]
    forks_df = records_of_type(
        make_bronze_df(spark, payloads), "ForkEvent", "id string"
    )
    assert collect_multiset(forks_df, "record_id") == collect_multiset([(1,), (2,)])


def test_validation_lists_errors_in_order(spark):
    payloads = [
        document(make_event(actor_login="")),
        None,
        "[]",
        document(
            make_event(), type=5, actor={"id": "x", "login": 5}, org={"login": "acme"}
        ),
        document(make_event(), org=None, created_at="2024-02-30T00:00:00Z"),
    ]
    assert collect_dict(
        invalid_records(make_bronze_df(spark, payloads)), "record_id", "problems"
    ) == {
        2: ("null_payload",),
        3: ("malformed",),
        4: ("type", "actor.id", "actor.login", "org.id"),
        5: ("created_at",),
    }


def test_field_inventory_counts_duplicate_keys_once(spark):
    payloads = [
        '{"type":"A","payload":{"n":1,"n":2,"deep":{"k":1,"k":2}}}',
        '{"type":1,"x":null}',
    ]
    assert collect_multiset(
        field_inventory(make_bronze_df(spark, payloads))
    ) == collect_multiset(
        [
            ("A", "type", "string", 1),
            ("A", "payload", "object", 1),
            ("A", "payload.n", "number", 1),
            ("A", "payload.deep", "object", 1),
            (None, "type", "number", 1),
            (None, "x", "null", 1),
        ]
    )
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"


def test_fragments_of_enclosing_json_value_are_malformed(spark):
    # Synthetic payloads, intentionally corrupted.
    text = document(make_event())
    malformed = [text + ',"x":1', text + ',"closed":true} junk', '42,"doc":{"id":77}']
    malformed += [
        '{"id":10,"login":"alice"},"repo":{"id":100,"name":"a/b"}',
        text + '],"x":[1',
    ]
    assert parse_payloads(spark, malformed) == {NULL_ROW: len(malformed)}
    assert not parse_variant_documents(make_bronze_df(spark, malformed)).count()


def test_substring_validity_matches_python_json_parser(spark):
    def is_json_object(text):
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    text = document(make_event(), payload={"commits": [{"id": 1}, {"id": 2}]})
    substrings = [
        text[start:end] for end in range(len(text) + 1) for start in range(end)
    ]
    valid_df = with_document(make_bronze_df(spark, substrings), "id string").filter(
        "doc IS NOT NULL"
    )
    assert collect_multiset(valid_df, "_airbyte_data") == collect_multiset(
        (s,) for s in substrings if is_json_object(s)
    )


def test_parses_iso8601_basic_format_and_decimal_comma(spark):
    timestamps = [
        "20240212T010000Z",
        "2024-02-12T01Z",
        "20240212T0300+0200",
        "2024-02-12T01:00:00,5Z",
    ]
    events_df = parse_events(
        make_bronze_df(spark, [json.dumps({"created_at": ts}) for ts in timestamps])
    )
    assert collect_multiset(events_df, "created_at") == {
        (utc("2024-02-12 01:00"),): 3,
        (utc("2024-02-12 01:00:00.500"),): 1,
    }
