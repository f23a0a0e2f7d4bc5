from __future__ import annotations

import csv
import gzip
import os
import random
from contextlib import nullcontext
from datetime import timedelta
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from forgelens.plans.bronze import (
    REJECTED_FILES,
    INGESTED_DOWNLOADS,
    UNPACKED_LINES,
    INVALID_DOWNLOADS,
    land_archives,
    land_downloads,
    load_staged_csv,
    unpack_downloads,
)
from forgelens.plans.cycle import Warehouse
from forgelens.queries.archives import archive_unpack
from forgelens.reports.archives import audit_downloads
from forgelens.sources import inflate
from forgelens.sources.archives import read_archives
from forgelens.sources.catalog import CatalogTable
from forgelens.sources.staged_csv import read_staged_csv, write_staged_csv
from forgelens.tables import BRONZE, DOWNLOADS, PAYLOAD_COLUMN
from tests.support import (
    RUN_TIME,
    collect_multiset,
    frame,
    reopen_in_new_catalog,
    collect_dict,
    stopped_at,
    utc,
    write_archive,
)

CSV_SPECIAL_TOKENS = [
    '"',
    '""',
    ",",
    "\\",
    '\\"',
    "\n",
    "\r",
    "\r\n",
    " ",
    "\t",
    "\0",
    "#",
]
CSV_SPECIAL_TOKENS += ["\ufeff", "\u2028", "é😀"]


@pytest.fixture
def bronze(warehouse):
    return warehouse.bronze


def run_landing(bronze, tmp_path, **options):
    return land_archives(
        bronze, f"{tmp_path}/landing", f"{tmp_path}/staging", RUN_TIME, **options
    )


def write_staged_file(path, record_id):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(
        f'record_id,emitted_at,{PAYLOAD_COLUMN}\n{record_id},2024-03-01T00:00:00Z,"{{""id"":1}}"\n'
    )


def test_staged_csv_round_trips_arbitrary_text(spark, tmp_path):
    rng = random.Random(0)
    texts = [None, "", "null", "\\N", '"' * 200_000, *CSV_SPECIAL_TOKENS]
    texts += [
        "".join(rng.choices([*CSV_SPECIAL_TOKENS, "a"], k=rng.randrange(1, 9)))
        for _ in range(3000)
    ]
    start = utc("2024-03-10 02:30")
    rows = [
        (n, start + timedelta(microseconds=n), text) for n, text in enumerate(texts)
    ]
    write_staged_csv(
        frame(spark, BRONZE.schema, rows).repartition(3), str(tmp_path / "csv")
    )
    assert collect_multiset(
        read_staged_csv(spark, str(tmp_path / "csv"), BRONZE.schema)
    ) == collect_multiset(rows)


def test_new_csv_files_are_ingested_once_regardless_of_name_or_mtime(
    warehouse, bronze, tmp_path
):
    csv_dir = tmp_path / "csv"
    write_staged_file(csv_dir / "m.csv", 1)
    assert [load_staged_csv(bronze, str(csv_dir), RUN_TIME) for _ in range(2)] == [1, 0]
    assert collect_multiset(bronze.read(), *BRONZE.columns) == collect_multiset(
        [(1, utc("2024-03-01"), '{"id":1}')]
    )
    write_staged_file(csv_dir / "a.csv", 2)
    write_staged_file(csv_dir / "day=2" / "m.csv", 3)
    os.utime(csv_dir / "a.csv", (1e9, 1e9))
    reopened_bronze = reopen_in_new_catalog(warehouse).bronze
    assert [
        load_staged_csv(reopened_bronze, f"file:{csv_dir}/", RUN_TIME) for _ in range(2)
    ] == [2, 0]
    assert collect_dict(reopened_bronze.read(), "record_id", "file_name") == {
        1: "m.csv",
        2: "a.csv",
        3: "m.csv",
    }


@pytest.mark.parametrize("appended", [False, True])
def test_interrupted_csv_load_resumes_after_new_files_arrive(
    bronze, tmp_path, appended
):
    for record_id in range(3):
        write_staged_file(tmp_path / "csv" / f"{record_id}.csv", record_id)
        with (
            stopped_at(CatalogTable, "append", appended)
            if record_id == 1
            else nullcontext()
        ):
            load_staged_csv(bronze, str(tmp_path / "csv"), RUN_TIME)
    assert collect_multiset(bronze.read(), "record_id") == collect_multiset(
        [(0,), (1,), (2,)]
    )


def test_stale_checkpoint_raises_instead_of_skipping_files(bronze, tmp_path):
    bronze.append(frame(bronze.spark, BRONZE.schema, [(1, None, "a")]), "archives", 5)
    write_archive(tmp_path / "landing", "2024-03-01-0.json.gz", ["b"])
    with pytest.raises(Exception, match="older than bronze"):
        run_landing(bronze, tmp_path)


@pytest.mark.parametrize("others", [[], ["stream.name"]])
def test_staged_csv_requires_only_payload_column(bronze, tmp_path, others):
    (tmp_path / "csv").mkdir()
    header = [*others, PAYLOAD_COLUMN]
    lines = [
        header,
        *(["events"] * len(others) + [text] for text in ('"{""id"":1}"', "cut")),
    ]
    (tmp_path / "csv" / "1.csv").write_text(
        "".join(",".join(line) + "\n" for line in lines)
    )
    assert load_staged_csv(bronze, str(tmp_path / "csv"), RUN_TIME, header) == 2
    assert bronze.read().first().attributes == (dict.fromkeys(others, "events") or None)
    assert sorted(
        collect_dict(bronze.read(), "record_id", PAYLOAD_COLUMN).values()
    ) == ["cut", '{"id":1}']
    with pytest.raises(ValueError, match=PAYLOAD_COLUMN):
        load_staged_csv(bronze, str(tmp_path / "csv"), RUN_TIME, others)


def test_staged_csv_with_mismatched_header_raises(bronze, tmp_path):
    (tmp_path / "csv").mkdir()
    (tmp_path / "csv" / "1.csv").write_text(
        "emitted_at,record_id,text\n1,2024-03-01T00:00:00Z,x\n"
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        load_staged_csv(bronze, str(tmp_path / "csv"), RUN_TIME)


@pytest.mark.parametrize("set_aside", [False, True])
def test_csv_load_supports_crlf_and_parses_naive_timestamps_as_utc(
    bronze, tmp_path, set_aside
):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices([*CSV_SPECIAL_TOKENS, "a"], k=rng.randrange(1, 9)))
        for _ in range(2000)
    ]
    texts += [None, *CSV_SPECIAL_TOKENS]
    (tmp_path / "csv").mkdir()
    with open(tmp_path / "csv" / "1.csv", "w", encoding="utf-8", newline="") as file:
        rows = [
            (record_id, "2024-03-01T05:00:00", text)
            for record_id, text in enumerate(texts)
        ]
        csv.writer(file).writerows([BRONZE.columns, *rows])
    load_staged_csv(
        bronze, f"{tmp_path}/csv", RUN_TIME, line_end="\r\n", set_aside=set_aside
    )
    assert collect_dict(bronze.read(), "record_id", PAYLOAD_COLUMN) == dict(
        enumerate(texts)
    )
    assert set(collect_multiset(bronze.read(), "emitted_at")) == {
        (utc("2024-03-01 05:00"),)
    }


def test_malformed_files_are_fully_quarantined_without_blocking_valid_files(
    any_spark, tmp_path
):
    # The malformed files are synthetic.
    header = f"record_id,emitted_at,{PAYLOAD_COLUMN}\n"
    row = "9,2024-03-01T00:00:00Z,x\n"
    files = {
        "reordered": f'{PAYLOAD_COLUMN},record_id,emitted_at\n"a\nb",2,\n"",3,2024-03-01\n,4,""\n',
        "only_header": header,
        "empty": "",
        "no_header": row * 3,
        "lone_row": row,
        "wider_header": f"{header.strip()},more\n{row}",
        "cut": f"{header}{row}{row}9,2024-03",
        "wide_and_mistyped": f"{header}{row}9,,x,y\nnine,,x\n9,yesterday,x\n{row}",
    }
    bronze = Warehouse(any_spark, f"{tmp_path}/warehouse").bronze
    csv_dir = tmp_path / "csv"
    write_staged_file(csv_dir / "sound", 1)
    for name, text in files.items():
        (csv_dir / name).write_text(text)
    load = partial(load_staged_csv, bronze, str(csv_dir), RUN_TIME)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        load()
    with stopped_at(CatalogTable, "append", after=True):
        load(set_aside=True)
    assert [load(set_aside=True), load()] == [4, 0]
    assert collect_dict(bronze.read(), "record_id", PAYLOAD_COLUMN) == {
        1: '{"id":1}',
        2: "a\nb",
        3: "",
        4: None,
    }

    rejected_df = bronze.beside(REJECTED_FILES).read()
    errors_by_path = collect_dict(
        rejected_df, "file_path", "problem", "bad_rows", "first_bad_row"
    )
    assert {
        path.rpartition("/")[2]: error for path, error in errors_by_path.items()
    } == {
        "no_header": ("wrong_header", 3, 0),
        "lone_row": ("wrong_header", 1, 0),
        "wider_header": ("wrong_header", 2, 0),
        "cut": ("bad_rows", 1, 3),
        "wide_and_mistyped": ("bad_rows", 3, 2),
    }


def test_read_archives_ignores_non_hourly_files_and_splits_only_on_lf(spark, tmp_path):
    write_archive(tmp_path, "2024-03-01-5.json.gz", ["a\rb", "c\u2028d"])
    write_archive(tmp_path, "unfinished.json.gz", ["x"])
    assert collect_multiset(
        read_archives(spark, str(tmp_path)), "line"
    ) == collect_multiset([("a\rb",), ("c\u2028d",)])


def test_landing_preserves_payloads_and_assigns_ids_in_archive_order(bronze, tmp_path):
    write_archive(tmp_path / "landing", "2024-03-01-10.json.gz", ["c", "", "c"])
    write_archive(tmp_path / "landing", "2024-03-01-9.json.gz", [' "b", ', "   ", "\t"])
    assert run_landing(bronze, tmp_path) == 4
    records = collect_dict(bronze.read(), "record_id", PAYLOAD_COLUMN)
    assert [records[record_id] for record_id in sorted(records)] == [
        ' "b", ',
        "\t",
        "c",
        "c",
    ]


def test_archives_are_ingested_once_regardless_of_mtime(bronze, tmp_path):
    write_archive(tmp_path / "landing", "2024-03-01-0.json.gz", ["a"])
    assert run_landing(bronze, tmp_path) == 1
    write_archive(tmp_path / "landing", "2024-01-01-0.json.gz", ["b"])
    os.utime(tmp_path / "landing" / "2024-01-01-0.json.gz", (1e9, 1e9))
    assert [run_landing(bronze, tmp_path), run_landing(bronze, tmp_path)] == [1, 0]
    assert collect_multiset(bronze.read(), PAYLOAD_COLUMN) == collect_multiset(
        [("a",), ("b",)]
    )


@pytest.mark.parametrize("appended", [False, True])
def test_landing_resumes_after_interruption(bronze, tmp_path, appended):
    write_archive(tmp_path / "landing", "2024-03-01-0.json.gz", ["0"])
    run_landing(bronze, tmp_path)
    for hour in (1, 2):
        write_archive(tmp_path / "landing", f"2024-03-01-{hour}.json.gz", [str(hour)])
    with stopped_at(CatalogTable, "append", appended):
        run_landing(bronze, tmp_path, archives_per_batch=1)
    run_landing(bronze, tmp_path, archives_per_batch=1)
    assert collect_multiset(bronze.read(), PAYLOAD_COLUMN) == collect_multiset(
        [("0",), ("1",), ("2",)]
    )
    assert not list((tmp_path / "staging").iterdir())


def test_file_listing_stays_bounded_across_runs(spark, bronze, tmp_path):
    metrics = spark._jvm.org.apache.spark.metrics.source.HiveCatalogMetrics
    files_discovered = metrics.METRIC_FILES_DISCOVERED()
    listing_counts = []
    for hour in range(8):
        write_archive(tmp_path / "landing", f"2024-03-01-{hour}.json.gz", [str(hour)])
        landing_count = len(os.listdir(tmp_path / "landing"))
        count_before = files_discovered.getCount()
        assert run_landing(bronze, tmp_path, archive_to=f"{tmp_path}/landed") == 1
        listing_counts.append(
            (landing_count, files_discovered.getCount() - count_before)
        )
    assert len(set(listing_counts[2:])) == 1 and listing_counts[-1][0] <= 2
    assert len(list(tmp_path.rglob("*.json.gz"))) == bronze.read().count() == 8


def test_truncated_archive_loads_no_rows_until_replaced(bronze, tmp_path):
    lines = [str(number) for number in range(5000)]
    write_archive(tmp_path / "landing", "2024-03-01-0.json.gz", lines)
    archive = tmp_path / "landing" / "2024-03-01-0.json.gz"
    archive.write_bytes(archive.read_bytes()[:4000])
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        run_landing(bronze, tmp_path)
    assert bronze.read().isEmpty()
    write_archive(tmp_path / "landing", archive.name, lines)
    assert run_landing(bronze, tmp_path) == len(lines)


@pytest.mark.parametrize("stops", [False, True])
def test_downloads_are_ingested_once_with_increasing_ids(
    spark, bronze, tmp_path, stops
):
    def ingest(downloads):
        return land_downloads(
            bronze, frame(spark, DOWNLOADS.schema, downloads), f"{tmp_path}/csv"
        )

    # Synthetic downloads; one is deliberately truncated.
    rows = [
        (1, "a", utc("2024-03-02"), gzip.compress(b'late\n  \n"x",\r\nlast')),
        (2, "a", utc("2024-03-01"), gzip.compress(b"early\n")),
        (3, "b", utc("2024-03-01"), gzip.compress(b"cut\n")[:-3]),
        (4, "b", utc("2024-03-03"), gzip.compress(b"next run")),
    ]
    with stopped_at(CatalogTable, "append", after=True) if stops else nullcontext():
        assert ingest(rows[:3]) == 4
    assert [ingest(rows), ingest(rows)] == [1, 0]
    records = sorted(
        collect_dict(bronze.read(), "record_id", "line_no", PAYLOAD_COLUMN).items()
    )
    expected = [(1, "early"), (1, "late"), (3, '"x",\r'), (4, "last"), (1, "next run")]
    assert [row for _, row in records] == expected
    errors_by_id = collect_dict(
        bronze.beside(INGESTED_DOWNLOADS).read(), "download_id", "problem"
    )
    assert errors_by_id == {1: None, 2: None, 3: "cut_short", 4: None}
    assert not list((tmp_path / "csv").iterdir())


def test_invalid_downloads_are_recorded_and_yield_no_lines(spark, store):
    # The corrupt downloads are synthetic.
    valid_gzip = gzip.compress(b"a\n\nb\r\n")
    bad_checksum = valid_gzip[:-8] + bytes(4) + valid_gzip[-4:]
    bodies = [
        valid_gzip,
        gzip.compress("é".encode()[:1]) + gzip.compress("é\nlast".encode()[1:]),
        gzip.compress(b""),
        gzip.compress(b"\n"),
        None,
        b"",
        valid_gzip[:-1],
        valid_gzip + bad_checksum,
        valid_gzip + bytes(8),
        b"<html>503</html>",
    ]
    downloads = [
        (download_id, "f", RUN_TIME, body) for download_id, body in enumerate(bodies)
    ]
    assert unpack_downloads(store, frame(spark, DOWNLOADS.schema, downloads)) == 6
    assert collect_multiset(
        store.read(UNPACKED_LINES), "download_id", "line_no", "line"
    ) == collect_multiset(
        [
            (0, 1, "a"),
            (0, 2, ""),
            (0, 3, "b\r"),
            (1, 1, "é"),
            (1, 2, "last"),
            (3, 1, ""),
        ]
    )
    assert collect_dict(store.read(INVALID_DOWNLOADS), "download_id", "problem") == {
        4: "not_fetched",
        5: "empty_body",
        6: "cut_short",
        7: "damaged",
        8: "damaged",
        9: "not_gzip",
    }


def test_audit_counts_downloads_errors_and_lines_per_archive(spark):
    # The corrupt downloads are synthetic.
    valid_gzip = gzip.compress(b"a\n\nb")
    bodies = {
        "mixed": [valid_gzip, valid_gzip, None, None, valid_gzip[:-1]],
        "empty": [gzip.compress(b"")],
    }
    downloads = [(0, name, RUN_TIME, body) for name in bodies for body in bodies[name]]
    assert collect_multiset(
        audit_downloads(frame(spark, DOWNLOADS.schema, downloads))
    ) == collect_multiset(
        [("mixed", 5, 3, ("cut_short", "not_fetched"), 6), ("empty", 1, 0, (), 0)]
    )


@pytest.mark.parametrize("read_bytes", [1, 7, 1 << 20])
@pytest.mark.parametrize("members", [1, 3])
def test_large_download_is_decompressed_in_bounded_blocks(
    monkeypatch, read_bytes, members
):
    monkeypatch.setattr(inflate, "BLOCK_BYTES", 64)
    monkeypatch.setattr(inflate, "_READ_BYTES", read_bytes)
    lines = ["é" * (number % 50) for number in range(400)]
    data = "\n".join(lines).encode()
    member_size = len(data) // members + 1
    body = b"".join(
        gzip.compress(data[offset : offset + member_size])
        for offset in range(0, len(data), member_size)
    )
    batch = pa.record_batch({"download_id": [1], "file_name": ["f"], "body": [body]})
    blocks = pa.Table.from_batches(
        list(inflate.inflate_downloads(iter([batch])))
    ).to_pylist()
    numbered_lines = [
        pair
        for block in blocks
        for pair in enumerate(block["text"].split("\n"), block["first_line_no"])
    ]
    assert numbered_lines == list(enumerate(lines, 1))
    assert max(len(block["text"].encode()) for block in blocks) < 200


def test_unpacked_sample_downloads_match_stdlib_gzip(spark, sample_dir):
    expected = []
    for row in pq.read_table(f"{sample_dir}/{DOWNLOADS.name}.parquet").to_pylist():
        try:
            text = gzip.decompress(row["body"] or b"").decode()
        except (OSError, EOFError):
            continue
        lines = text.removesuffix("\n").split("\n") if text else []
        expected += [
            (row["download_id"], row["file_name"], *pair)
            for pair in enumerate(lines, 1)
        ]
    assert expected and collect_multiset(
        archive_unpack(spark, sample_dir)
    ) == collect_multiset(expected)
