"""Query catalog checks, plus smoke tests for queries that have no DuckDB reference SQL."""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from forgelens.queries.catalog import QUERIES
from forgelens.queries.statements import SQL_FOLDER, statement

QUERIES_WITH_SQL = sorted(path.stem for path in SQL_FOLDER.glob("*.sql"))
QUERIES_WITHOUT_SQL = sorted(set(QUERIES) - set(QUERIES_WITH_SQL))

# Spark session and data directory fixture names for each case.
CASES = {
    "sample": ("spark", "sample_dir"),
    "awkward": ("large_spark", "awkward_dir"),
    "empty": ("spark", "empty_dir"),
}


@pytest.fixture(scope="module")
def results(request):
    """Run the selected queries concurrently, since each leaves most cores idle on small inputs."""
    selected = [
        (item.callspec.params["name"], item.callspec.params["case"])
        for item in request.session.items
        if item.module is request.module and "results" in item.fixturenames
    ]
    inputs = {
        case: [request.getfixturevalue(name) for name in CASES[case]]
        for _, case in selected
    }

    def run_query(name, case):
        return QUERIES[name](*inputs[case]).toArrow()

    pool = ThreadPoolExecutor(6)
    yield {key: pool.submit(run_query, *key) for key in selected}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
@pytest.mark.parametrize("case", ["awkward", "empty"])
def test_query_without_sql_handles_edge_cases_and_empty_input(name, case, results):
    fixed_row_counts = {"approx_summary_distincts": 4, "hourly_volume_forecast": 168}
    row_count = results[name, case].result().num_rows
    assert (
        row_count == fixed_row_counts.get(name, 0) if case == "empty" else row_count > 0
    )


def test_every_sql_file_maps_to_documented_query():
    assert set(QUERIES_WITH_SQL) <= set(QUERIES)
    assert all(query.__doc__ for query in QUERIES.values())


def test_docs_list_every_query():
    guide = (Path(__file__).parent.parent / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert sorted(re.findall(r"^\| `(\w+)` \|", guide, re.MULTILINE)) == sorted(QUERIES)
