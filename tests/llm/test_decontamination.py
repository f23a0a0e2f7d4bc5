from __future__ import annotations

import random

import pytest

from forgelens.llm.decontamination import (
    ItemIndex,
    SearchParams,
    drop_contaminated,
    find_contamination,
    tokenize,
    shingles,
)
from tests.llm.corpus import collect_by_id, documents, prose
from tests.support import collect_multiset, frame

ITEM_SCHEMA = "item_id long, text string, bytes string, block string"


@pytest.mark.parametrize("block_bytes", [1 << 20, 4000])
def test_matches_brute_force_at_every_document_size(spark, block_bytes):
    rng = random.Random(0)
    items = [
        (item_id, prose(item_id, rng.choice([5, 9, 14, 40, 200])))
        for item_id in range(30)
    ]
    rows = []
    for doc_id in range(120):
        words = rng.choice(items)[1].split()
        excerpt = " ".join(words[: round(len(words) * rng.choice([0.5, 0.8, 0.85, 1]))])
        padding = prose(1000 + doc_id, rng.choice([0, 30, 500, 20000]))
        rows.append((doc_id, f"{padding} {excerpt} {padding[:50]}"))
    item_shingles = [
        (item_id, set(shingles(tokenize(text), 5))) for item_id, text in items
    ]
    expected = {}
    for doc_id, text in rows:
        doc_shingles = set(shingles(tokenize(text), 5))
        containments = [
            (item_id, len(item & doc_shingles) / len(item))
            for item_id, item in item_shingles
        ]
        expected[doc_id] = [
            {"item_id": i, "containment": c} for i, c in containments if c >= 0.8
        ]
    docs = documents(spark, rows)
    benchmark = frame(spark, ITEM_SCHEMA, items)
    assert (
        collect_by_id(
            find_contamination(docs, benchmark, block_bytes=block_bytes), "matches"
        )
        == expected
    )
    assert 40 < sum(map(bool, expected.values())) < 100


def test_signature_grows_with_document_size_and_shrinks_with_item_size():
    bin_width = SearchParams(0.8, 5, 1e-4).bin_width
    assert bin_width(15, 4) < bin_width(10, 4) < bin_width(10, 8)


def test_shared_prefix_causes_no_false_positives_or_negatives():
    prefix = "which of the following statements about this passage is true"
    texts = [f"{prefix} {n} {prose(n, n % 30)}" for n in range(2000)]
    index = ItemIndex(
        [(0, text.encode()) for text in texts], 5, SearchParams(0.8, 5, 1e-4)
    )
    item_shingles = [set(shingles(tokenize(text), 5)) for text in texts]
    for excerpt in (prefix, texts[31], texts[59]):
        tokens = tokenize(f"{prose(9000, 500)} {excerpt}")
        doc_shingles = set(shingles(tokens, 5))
        contained = {
            n
            for n, item in enumerate(item_shingles)
            if len(item & doc_shingles) / len(item) >= 0.8
        }
        assert set(index.candidates(tokens)) == contained


def test_edge_case_documents_and_items(spark):
    question = "What is the “capital” of São Tomé, and why?"
    items = [(1, question), (1, question), (2, None), (3, " ?! "), (None, "two words")]
    rows = [
        (1, None),
        (2, ""),
        (3, "Q: WHAT is the capital\nof SÃO TOMÉ and why"),
        (4, "two"),
    ]
    rows += [(None, "just Two Words."), (5, "clean"), (5, "clean")]
    docs = documents(spark, rows)
    benchmark = frame(spark, ITEM_SCHEMA, items)
    matches_df = find_contamination(docs, benchmark).selectExpr(
        "doc_id", "matches.item_id AS items"
    )
    assert collect_by_id(matches_df, "items") == {
        1: [],
        2: [],
        3: [1],
        4: [],
        5: [],
        None: [None],
    }
    clean_df = drop_contaminated(docs, benchmark)
    assert clean_df.columns == docs.columns
    assert collect_multiset(clean_df, "doc_id", "matches") == collect_multiset(
        (doc_id, "matches") for doc_id in (1, 2, 4, 5, 5)
    )


def test_empty_benchmark_or_corpus(spark):
    assert (
        drop_contaminated(
            documents(spark, [(1, "text")]), frame(spark, ITEM_SCHEMA, [])
        ).count()
        == 1
    )
    assert not find_contamination(
        documents(spark, []), frame(spark, ITEM_SCHEMA, [(1, "text")])
    ).count()
