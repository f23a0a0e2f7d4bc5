from __future__ import annotations

import os
import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from forgelens.llm import suffix_blocks, suffix_dedup, suffix_runs
from forgelens.llm.suffix_dedup import remove_repeated_passages
from forgelens.llm.suffix_runs import iter_entries, front_code, merge_runs
from tests.llm.corpus import documents, prose
from tests.support import collect_multiset


def encode_suffixes(suffixes: list[bytes]):
    rows = np.array([[*s.ljust(8, b"\0"), len(s)] for s in suffixes], np.uint8).reshape(
        -1, 9
    )
    parts = front_code(rows, np.arange(min(1, len(suffixes))))
    return iter_entries(*[part.tobytes() for part in parts], suffixes)


SUFFIX = st.lists(st.sampled_from([0, 1, 255]), min_size=1, max_size=8).map(bytes)


@given(st.lists(st.sets(SUFFIX, max_size=12).map(sorted), max_size=9))
def test_merge_yields_sorted_suffixes_with_lcp_lengths(runs):
    merged = list(merge_runs([encode_suffixes(run) for run in runs]))
    sorted_suffixes = sorted(suffix for run in runs for suffix in run)
    lcp_lengths = [
        len(os.path.commonprefix(pair))
        for pair in zip([b"", *sorted_suffixes], sorted_suffixes)
    ]
    assert merged == list(zip(lcp_lengths, sorted_suffixes, sorted_suffixes))


def test_merge_skips_known_common_prefix(monkeypatch):
    offsets = []
    original_compare = suffix_runs.compare_from
    monkeypatch.setattr(
        suffix_runs,
        "compare_from",
        lambda a, b, offset: offsets.append(offset) or original_compare(a, b, offset),
    )
    runs = [[b"prefix" + bytes([i, run]) for i in range(50)] for run in range(8)]
    assert len(list(merge_runs([encode_suffixes(run) for run in runs]))) == 400
    assert sum(offset < len(b"prefix") for offset in offsets) == len(runs) - 1


def brute_force_dedup(rows: list[tuple], width: int) -> list[tuple]:
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_ids: dict[bytes, int] = {}
    for doc_id, text in sorted(row for row in texts if row[0] is not None):
        for start in range(len(text) - width + 1):
            first_doc_ids.setdefault(text[start : start + width], doc_id)
    results = []
    for doc_id, text in texts:
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - width + 1):
            if (
                doc_id is not None
                and first_doc_ids[text[start : start + width]] < doc_id
            ):
                duplicate_mask[start : start + width] = b"\1" * width
        deduplicated = bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )
        results.append(
            (doc_id, len(text), (b"\0" + duplicate_mask).count(b"\0\1"), deduplicated)
        )
    return results


def make_corpus() -> list[tuple]:
    rng, base = random.Random(1), prose(0, 9000)
    rows = [
        (-5, base),
        (1, None),
        (2, ""),
        (3, "short"),
        (None, base[:300]),
        (4, "ab " * 3000),
    ]
    for doc_id in range(10, 130):
        starts = [rng.randrange(0, 2000), rng.randrange(len(base))]
        passages = [
            base[start : start + rng.choice([20, 44, 47, 50, 70, 400])]
            for start in starts
        ]
        prefix = prose(doc_id % 100, 25)
        rows.append(
            (doc_id, rng.choice(["", "\0", "ab " * 30]).join([prefix, *passages]))
        )
    return [
        *rows,
        (200, base[3:]),
        (300, "\0" * 60),
        (301, "\0" * 55),
        *[(7, prose(7, 40))] * 2,
    ]


def removed(docs_df, **options):
    result_df = remove_repeated_passages(docs_df, **options)
    return collect_multiset(
        result_df.selectExpr("doc_id", "n_bytes", "size(spans)", "kept")
    )


@pytest.mark.parametrize(
    "width,block_bytes", [(50, 8 << 20), (50, 9000), (5, 30000), (128, 20000)]
)
def test_matches_brute_force(spark, width, block_bytes):
    actual = removed(
        documents(spark, make_corpus()), min_bytes=width, block_bytes=block_bytes
    )
    assert actual == collect_multiset(brute_force_dedup(make_corpus(), width))


def test_matches_brute_force_with_many_runs_and_few_splitters(spark, monkeypatch):
    monkeypatch.setattr(suffix_blocks, "_RUN_SUFFIXES", 200)
    monkeypatch.setattr(suffix_dedup, "_MAX_SPLITTERS", 3)
    assert removed(
        documents(spark, make_corpus()), block_bytes=20000
    ) == collect_multiset(brute_force_dedup(make_corpus(), 50))


def test_spans_are_byte_offsets_and_matches_do_not_cross_documents(spark):
    rows = [(1, "x" * 25), (2, "x" * 25), (3, "x" * 50), (4, "é" + "x" * 60 + "!")]
    spans = {
        r.doc_id: r.spans
        for r in remove_repeated_passages(documents(spark, rows)).collect()
    }
    assert spans == {1: [], 2: [], 3: [], 4: [(2, 62)]}


def test_empty_input(spark):
    assert not removed(documents(spark, []))
