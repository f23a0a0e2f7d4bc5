"""Generate a small test dataset of edge cases and malformed records.

All names, addresses and corrupt payloads are synthetic. The data is skewed: a third of the rows
share one account and a third share one repository. Timestamps cluster on the jobs' time boundaries.
"""

from __future__ import annotations

import gzip
import json
import random
from datetime import timedelta
from pathlib import Path

from forgelens import tables
from forgelens.queries.common import SEED_COUNT_TABLES
from tests.support import document, make_event, utc, write_parquet

EVENT_TYPES = [
    *["PushEvent", "WatchEvent", "PullRequestEvent"] * 3,
    *[
        "CreateEvent",
        "ForkEvent",
        "IssuesEvent",
        "IssueCommentEvent",
        "createevent",
        "",
        None,
    ],
]
EDGE_CASE_NAMES = [
    "",
    " ",
    "/",
    "a",
    "A",
    "é",
    "e\u0301",
    "\uffee",
    "😀",
    "null",
    'x,"y"\\',
    "z" * 120,
    None,
]
BOT_NAMES = ["ci[bot]", "abbott", "ShipBot", "x[BOT]"]
BASE_TIMESTAMPS = [
    "2024-01-01",
    "2024-01-28 23:30",
    "2024-02-04",
    "2024-02-11 23:59:59",
]
BASE_TIMESTAMPS += ["2024-02-18 23:00"]
EDGE_CASE_TIMESTAMPS = [
    None,
    "1970-01-01",
    "1969-12-31 23:59:59.5",
    "2021-03-14 10:00",
    "2024-03-31 01:00",
]
LOAD_TIMESTAMPS = [
    "2024-02-01",
    "2024-02-14 23:59:59",
    "2024-02-15",
    "2024-03-01",
    "2024-03-10",
]
LOAD_TIMESTAMPS += ["2024-03-20"]

MALFORMED_PAYLOADS = [
    "",
    "  ",
    "not json",
    "[]",
    '[{"id":1}]',
    "42",
    "null",
    '{"id":"5","type":"Pu',
    "{}",
]
MALFORMED_PAYLOADS += ['{"id":7}{"id":8}', '{"id":7}}', "{'id':7}", "\t"]
EDGE_CASE_FIELDS = [
    {"id": "1.5"},
    {"id": "x7"},
    {"id": 2**63},
    {"id": -(2**63)},
    {"actor": "someone"},
    {"actor": [{"id": 1}]},
    {"repo": None},
    {"org": {}},
    {"org": "acme"},
    {"created_at": "2024-02-30T10:00:00Z"},
    {"created_at": "2024-02-12T01:00:00.250+05:30"},
    {"created_at": "2024-03-10T02:30:00"},
    {"created_at": "10:00:00"},
    {"note": 'line\u2028break, "quotes" and \\', "a.b": None, "Type": 1.5},
]


def _generate_events(rng: random.Random, count: int) -> list[dict]:
    def generate_skewed_key(hot_key: int, cardinality: int) -> int | None:
        return rng.choice(
            [hot_key] * 6 + [None] + [rng.randrange(cardinality) for _ in range(11)]
        )

    rows = []
    for _ in range(count):
        actor_id = generate_skewed_key(7, 40)
        repo_id = generate_skewed_key(3, 30)
        org_id = rng.choice([None, None, 1, 2, 3])
        row = make_event(
            generate_skewed_key(5, 5 * count),
            rng.choice(EVENT_TYPES),
            rng.choice(EDGE_CASE_TIMESTAMPS),
            actor_id=actor_id,
            actor_login=rng.choice([f"user{actor_id}"] * 20 + EDGE_CASE_NAMES),
            repo_id=repo_id,
            repo_name=rng.choice(
                [f"owner{(repo_id or 0) % 4}/repo{repo_id}"] * 30 + EDGE_CASE_NAMES
            ),
            org_id=org_id,
            org_login=rng.choice([org_id and f"org{org_id}"] * 20 + EDGE_CASE_NAMES),
            loaded_at=utc(rng.choice(LOAD_TIMESTAMPS)),
        )
        if actor_id in (1, 2, 4, None) and rng.random() < 0.3:
            row["actor_login"] = rng.choice(BOT_NAMES)
        if rng.random() < 0.95:
            offset = timedelta(
                minutes=15 * rng.randrange(12), microseconds=rng.choice([0, 0, 1])
            )
            row["created_at"] = utc(rng.choice(BASE_TIMESTAMPS)) + offset
        rows.append(row)
    null_row = {
        **dict.fromkeys(tables.EVENT_COLUMNS),
        "loaded_at": utc(LOAD_TIMESTAMPS[0]),
    }
    return rows + rows[:20] + [null_row]


def _generate_payload(rng: random.Random, event_type: str | None) -> object:
    if event_type == "PushEvent":
        authors = [
            {"author": {"email": email}}
            for email in ("a@x.invalid", "A@x.invalid", None, 5)
        ]
        commit_variants = [*authors, {"author": "nobody"}, {}, "sha", None]
        commits = rng.choices(commit_variants, k=rng.randrange(4))
        return {
            "size": rng.choice([1, 3, 1.5, "many", None]),
            "commits": rng.choice([commits] * 5 + [None, "x"]),
        }
    if event_type == "PullRequestEvent":
        return {
            "action": rng.choice(
                ["opened", "closed", "closed", "reopened", "Opened", 1]
            ),
            "number": rng.choice([1, "1", 2, None]),
            "pull_request": rng.choice(
                [{"merged": True}] * 3 + [{"merged": "true"}, {}, 0]
            ),
        }
    if event_type == "IssuesEvent":
        return {
            "action": rng.choice(
                ["opened", "opened", "closed", "closed", "reopened", None]
            ),
            "issue": rng.choice(
                [{"number": 1}] * 3 + [{"number": "1"}, {"number": 1.5}, 1]
            ),
        }
    if event_type == "ForkEvent":
        return {
            "forkee": {
                "id": rng.choice([rng.randrange(45), str(rng.randrange(45)), "x"])
            }
        }
    return rng.choice(
        [{"action": "started", "id": 1, "type": "User"}, {"action": None}, [], None]
    )


def _documents(rng: random.Random, count: int) -> list[str]:
    documents = []
    for row in _generate_events(rng, count):
        overrides = rng.choice(EDGE_CASE_FIELDS) if rng.random() < 0.15 else {}
        documents.append(
            document(
                row, payload=_generate_payload(rng, row["event_type"]), **overrides
            )
        )
    escaped = [text.replace("Event", "\\u0045vent") for text in documents[:30]]
    return documents + escaped + [f" {documents[0]} "] + MALFORMED_PAYLOADS


def _generate_existing_counts(rng: random.Random, keys: list) -> list[tuple]:
    row_keys = [*keys, None, None, *keys[:2]]
    return [
        (key, rng.randrange(30), utc(rng.choice(LOAD_TIMESTAMPS))) for key in row_keys
    ]


def generate_edge_case_tables(seed: int = 1) -> dict[str, tuple[tables.Table, list]]:
    """Return the definition and rows of each test table, keyed by file name."""
    rng = random.Random(seed)
    documents = _documents(rng, 500)
    documents += [
        None,
        json.dumps(json.loads(documents[1]), indent=1).replace("\n", "\r\n"),
    ]
    record_ids = rng.sample(range(10_000), len(documents))
    delivery_times = [
        "2024-03-23",
        "2024-03-24 23:59:59.999999",
        "2024-03-25",
        "2024-03-28",
    ]
    archive_names = [
        "2024-03-01-0",
        "2024-03-01-9",
        "2024-03-01-10",
        "2024-03-02-0",
        "2024-01-09-6",
    ]
    lines = _documents(rng, 200)
    gzip_body = gzip.compress("\n".join(lines[:5]).encode())
    fetch_start_times = [
        "2024-01-15 00:04",
        "2024-02-29 23:59",
        "2024-03-29 05:05",
        "2024-03-31 05:05",
    ]
    rows_by_table = {
        tables.SILVER: _generate_events(rng, 900),
        tables.BRONZE: [
            (record_id, utc(rng.choice(delivery_times)), text)
            for record_id, text in zip(record_ids, documents)
        ],
        tables.ARCHIVE_LINES: [
            (line_id, f"{rng.choice(archive_names)}.json.gz", line)
            for line_id, line in enumerate(lines)
        ],
        tables.DOWNLOADS: [
            (download_id, "2024-03-03-1.json.gz", utc("2024-04-03"), body)
            for download_id, body in enumerate(
                [gzip_body, gzip_body + gzip_body, gzip_body[:-1], None]
            )
        ],
        tables.FETCH_RUNS: [
            (run_id, utc(rng.choice(fetch_start_times)), rng.choice([200, 404, None]))
            for run_id in range(12)
        ],
        tables.CURSORS: [
            ("event_distribution", utc("2024-02-04 00:15"), utc("2024-03-01")),
            ("top_actors", None, utc("2024-03-01")),
            ("temporal_patterns", utc("2040-01-01"), utc("2024-03-01")),
            ("Top_Repos", utc("2024-02-01"), utc("2024-03-01")),
        ],
        tables.TYPE_COUNTS: _generate_existing_counts(
            rng, ["PushEvent", "", "GoneEvent"]
        ),
        tables.ACTOR_COUNTS: _generate_existing_counts(
            rng, ["user7", *EDGE_CASE_NAMES, *BOT_NAMES]
        ),
        tables.REPO_COUNTS: _generate_existing_counts(
            rng, ["owner3/repo3", *EDGE_CASE_NAMES]
        ),
        tables.TIME_COUNTS: [
            (0, 1, "Sunday", 5, utc(LOAD_TIMESTAMPS[0])),
            (9, 4, "Wed", 0, utc(LOAD_TIMESTAMPS[1])),
        ],
        tables.ACTOR_LABELS: [
            (actor_id, actor_id % 3 == 1) for actor_id in range(1, 60)
        ],
    }
    return {
        SEED_COUNT_TABLES.get(table.name, table.name): (table, rows)
        for table, rows in rows_by_table.items()
    }


def write_data_folder(output_dir: Path, seed: int = 1, empty: bool = False) -> str:
    for name, (table, rows) in generate_edge_case_tables(seed).items():
        write_parquet(
            output_dir / f"{name}.parquet", table.schema, [] if empty else rows
        )
    return str(output_dir)
