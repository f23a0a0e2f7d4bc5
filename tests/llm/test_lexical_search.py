from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forgelens.llm import postings
from forgelens.llm.lexical_index import search_index, write_index
from forgelens.llm.lexical_search import Ranking, search
from forgelens.llm.postings import Postings, top_documents
from forgelens.llm.queries import ranked_search, read
from forgelens.llm.statements import RANKED_SEARCH
from forgelens.sources.files import FileSystem
from tests.llm.corpus import write_data_folder, documents, prose
from tests.support import (
    assert_same_table,
    frame,
    get_executed_plan,
    run_sql,
    stopped_at,
)

WEIGHTED_LIST = st.tuples(
    st.dictionaries(st.integers(0, 29), st.integers(0, 3)), st.integers(0, 3)
)


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(WEIGHTED_LIST, max_size=6),
    st.integers(1, 5),
    st.integers(0, 12),
    st.integers(0, 6),
)
def test_pruned_top_k_matches_exhaustive_scoring(
    terms, k, short_list_limit, score_threshold
):
    posting_lists = [
        Postings(
            np.array(sorted(impacts), int),
            np.array([impacts[d] for d in sorted(impacts)], int),
            weight,
        )
        for impacts, weight in terms
    ]
    scores = [
        (sum(impacts.get(d, 0) * weight for impacts, weight in terms), d)
        for d in range(30)
    ]
    expected = sorted(
        (hit for hit in scores if hit[0] > score_threshold), key=lambda hit: -hit[0]
    )[:k]
    assert sorted(
        top_documents(posting_lists, 30, k, short_list_limit, score_threshold)
    ) == sorted(expected)


def test_long_posting_list_is_probed_only_for_candidates(monkeypatch):
    probes, original_bisect = [], postings.bisect_left
    monkeypatch.setattr(
        postings,
        "bisect_left",
        lambda *args: probes.append(1) or original_bisect(*args),
    )
    common_postings = Postings(np.arange(100_000), np.full(100_000, 5), 1)
    rare_postings = Postings(np.arange(0, 100_000, 2000), np.arange(100, 150), 10)
    top_hits = top_documents([common_postings, rare_postings], 100_000, 3, short=100)
    assert (
        sorted(top_hits) == [(1475, 94_000), (1485, 96_000), (1495, 98_000)]
        and len(probes) == 3
    )


def test_ranked_search_matches_reference_sql_without_shuffling_text(spark, sample_dir):
    result = ranked_search(spark, sample_dir)
    plan = get_executed_plan(result)
    assert plan.count("Exchange") == 1 and plan.index("Exchange") < plan.index(
        "MapInArrow"
    )
    assert_same_table(result.toArrow(), run_sql(RANKED_SEARCH, sample_dir))


@pytest.mark.parametrize(
    "ranking", [Ranking(), Ranking(shard_bytes=600, block_bytes=400)]
)
def test_edge_case_ranking_is_independent_of_shard_and_block_size(
    spark, tmp_path, ranking
):
    texts = [prose(n, n % 30) for n in range(150)] + ["Tied TEXT, ka"] * 60
    texts += [
        None,
        "",
        "?! _",
        "ÉTÉ été a_b x\u00a0y \x00z 😀",
        f"{prose(1, 60_000)} needle",
    ]
    random.Random(0).shuffle(texts)
    rows = list(enumerate(texts, start=-5))
    items = [(n, prose(n, 8)) for n in range(12)] + [(20, "tied tied ka")] * 2
    items += [
        (21, None),
        (22, ""),
        (23, "unknown"),
        (24, "needle"),
        (24, "b"),
        (None, "Été z x 😀"),
    ]
    queries = documents(spark, items).withColumnRenamed("doc_id", "item_id")
    docs = documents(spark, [*rows, (None, "needle")])
    index_path = str(tmp_path / "index")
    expected = run_sql(
        RANKED_SEARCH, write_data_folder(tmp_path, documents=rows, benchmark=items)
    )
    assert_same_table(search(docs, queries, ranking).toArrow(), expected)
    write_index(
        docs.selectExpr("*", "0 AS shard", "0 AS term"), index_path, ranking.shard_bytes
    )
    assert_same_table(search_index(index_path, queries, ranking).toArrow(), expected)


def test_search_handles_duplicate_documents_and_empty_tables(spark):
    def collect_hits(rows, items):
        queries = documents(spark, items).withColumnRenamed("doc_id", "item_id")
        return sorted(
            row[:3] for row in search(documents(spark, rows), queries).collect()
        )

    assert collect_hits([(7, "a")] * 2, [(1, "a")]) == [(1, 1, 7), (1, 2, 7)]
    assert (
        collect_hits([], [(1, "a")])
        == collect_hits([(7, "a")], [])
        == collect_hits([(7, None)], [(1, "a")])
        == []
    )


def test_stored_index_matches_reference_sql_and_pushes_down_term_filter(
    spark, sample_dir, tmp_path
):
    index_path = str(tmp_path / "index")
    items = read(spark, sample_dir, "benchmark")
    write_index(read(spark, sample_dir, "documents"), index_path, shard_bytes=1 << 18)
    assert_same_table(
        search_index(index_path, items).toArrow(), run_sql(RANKED_SEARCH, sample_dir)
    )
    assert "PushedFilters: [In(term" in get_executed_plan(
        search_index(index_path, items.limit(1))
    )


@pytest.mark.parametrize(
    ("rows", "asked", "expected"),
    [
        ([(7, "a")] * 2, ["a"], [7, 7]),
        ([], ["a"], []),
        ([(7, "?")], ["a"], []),
        ([(7, "a")], [], []),
    ],
)
def test_index_handles_duplicate_rows_and_empty_tables(
    spark, tmp_path, rows, asked, expected
):
    write_index(frame(spark, "doc_id long, text string", rows), str(tmp_path / "index"))
    queries = documents(spark, list(enumerate(asked))).withColumnRenamed(
        "doc_id", "item_id"
    )
    assert [
        row.doc_id for row in search_index(str(tmp_path / "index"), queries).collect()
    ] == expected


def test_incremental_index_matches_full_corpus_ranking(spark, tmp_path):
    rows = [(n, prose(n % 70, 20)) for n in range(90)]
    index_path = str(tmp_path / "index")
    items = [(n, prose(n, 8)) for n in range(12)]
    queries = documents(spark, items).withColumnRenamed("doc_id", "item_id")
    with stopped_at(FileSystem, "rename"):
        write_index(documents(spark, rows[30:]), index_path)
    with pytest.raises(FileNotFoundError):
        search_index(index_path, queries)
    for segment, segment_rows in enumerate([rows[30:], [], rows[:30]]):
        write_index(documents(spark, segment_rows), index_path, segment=segment)
    with pytest.raises(FileExistsError):
        write_index(documents(spark, rows[:30]), index_path, segment=2)
    expected = run_sql(
        RANKED_SEARCH, write_data_folder(tmp_path, documents=rows, benchmark=items)
    )
    assert_same_table(search_index(index_path, queries).toArrow(), expected)
