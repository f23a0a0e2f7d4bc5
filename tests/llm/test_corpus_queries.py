"""Compare query outputs with brute-force results on a subset of the sample plus edge-case rows."""

from __future__ import annotations

import re
import zlib
from hashlib import sha256

import numpy as np
import pyarrow.parquet as pq
import pytest

from forgelens.llm import queries
from forgelens.llm.decontamination import tokenize, shingles
from forgelens.llm.lookalikes import SurrogateGenerator
from forgelens.llm.surrogates import rewrite
from tests.llm.corpus import collect_by_id, write_data_folder, brute_force_components
from tests.llm.test_simhash import reference_simhash
from tests.llm.test_suffix_dedup import brute_force_dedup
from tests.support import collect_multiset

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Z0-9+/_.=-]+)"""
RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]


def read_sample_rows(folder, name, *columns):
    return list(
        zip(
            *pq.read_table(f"{folder}/{name}.parquet")
            .select(columns)
            .to_pydict()
            .values()
        )
    )


@pytest.fixture(scope="module")
def rows(sample_dir):
    # The token is fake test data.
    edge_cases = [(-1, None), (-2, ""), (-3, "🙂 Token = '" + "ab12" * 6)]
    return sorted(
        read_sample_rows(sample_dir, "documents", "doc_id", "text")[:400] + edge_cases
    )


@pytest.fixture(scope="module")
def folder(tmp_path_factory, rows, sample_dir):
    items = read_sample_rows(sample_dir, "benchmark", "item_id", "text")
    return write_data_folder(
        tmp_path_factory.mktemp("corpus"), documents=rows, benchmark=items
    )


def test_pii_surrogates_replaces_pii_and_warns_about_sample_secret(
    spark, folder, rows, caplog
):
    generator = SurrogateGenerator(queries.SAMPLE_SURROGATE_SECRET.encode())
    rewritten = [
        rewrite(text or "", generator) or {"text": text, "spans": []}
        for _, text in rows
    ]
    expected = [
        (doc_id, doc["text"], len(doc["spans"]))
        for (doc_id, _), doc in zip(rows, rewritten)
    ]
    assert collect_multiset(
        queries.pii_surrogates(spark, folder), "doc_id", "text", "n_replaced"
    ) == collect_multiset(expected)
    assert any(row[2] for row in expected) and "anyone can undo" in caplog.text


def test_contamination(spark, folder, rows):
    items = [
        set(shingles(tokenize(t), 5))
        for (t,) in read_sample_rows(folder, "benchmark", "text")
    ]
    expected = []
    for doc_id, text in rows:
        doc_shingles = set(shingles(tokenize(text or ""), 5))
        max_containment = max(len(item & doc_shingles) / len(item) for item in items)
        expected.append(
            (doc_id, max_containment >= 0.8, max_containment * (max_containment >= 0.8))
        )
    result = queries.benchmark_contamination(spark, folder)
    assert collect_multiset(
        result, "doc_id", "contaminated", "containment"
    ) == collect_multiset(expected)
    assert any(row[1] for row in expected)


def test_line_dedup(spark, folder, rows):
    seen, expected = set(), []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        stripped = [line.strip(" \t\r\x0b\x0c") for line in lines]
        spans = [
            range(start, min(start + size, len(lines)))
            for start in range(len(lines))
            for size in range(1, 12)
        ]
        blocks = [(span, tuple(stripped[n] for n in span)) for span in spans]
        removed = {
            n
            for span, block in blocks
            if block in seen and len("".join(block)) >= 50
            for n in span
        }
        deduped = "\n".join(line for n, line in enumerate(lines) if n not in removed)
        expected.append((doc_id, text and deduped, len(removed)))
        seen.update(block for _, block in blocks)
    result = queries.aligned_line_dedup(spark, folder)
    assert collect_multiset(result, "doc_id", "text", "n_removed") == collect_multiset(
        expected
    )


def test_repeated_passages(spark, folder, rows):
    expected = [
        (doc_id, size, size - len(deduped), spans, sha256(deduped).hexdigest())
        for doc_id, size, spans, deduped in brute_force_dedup(rows, 50)
    ]
    assert collect_multiset(
        queries.repeated_passages(spark, folder)
    ) == collect_multiset(expected)


def test_simhash(spark, folder, rows):
    ids = [doc_id for doc_id, _ in rows]
    fingerprints = [reference_simhash(text) for _, text in rows]
    components = brute_force_components(
        ids, lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    )
    expected = [
        (doc_id, f"{bits:016x}", components[doc_id])
        for doc_id, bits in zip(ids, fingerprints)
    ]
    assert collect_multiset(
        queries.simhash_near_duplicates(spark, folder)
    ) == collect_multiset(expected)


def test_embedding_near_duplicates(spark, tmp_path):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(30, 64))[rng.integers(0, 30, 80)] + rng.normal(
        0, 0.05, (80, 64)
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.9
    components = brute_force_components(list(range(80)), lambda a, b: adjacency[a, b])
    expected = [
        (n, adjacency[n].sum() - 1, components[n], components[n] == n)
        for n in range(80)
    ]
    folder = write_data_folder(
        tmp_path, embeddings=enumerate([*vectors.tolist(), None])
    )
    assert collect_multiset(
        queries.embedding_near_duplicates(spark, folder)
    ) == collect_multiset([*expected, (80, 0, 80, True)])


def test_quality_scores_do_not_depend_on_held_out_labels(
    spark, tmp_path, rows, sample_dir
):
    held_out = {doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id, _ in rows}
    true_labels = read_sample_rows(sample_dir, "labels", "doc_id", "quality")
    flipped_labels = [
        (doc_id, quality ^ held_out.get(doc_id, 0)) for doc_id, quality in true_labels
    ]
    baseline_df, flipped_df = (
        queries.quality_scores(
            spark, write_data_folder(tmp_path / name, documents=rows, labels=labels)
        )
        for name, labels in (("true", true_labels), ("flipped", flipped_labels))
    )
    assert (
        true_labels != flipped_labels
        and collect_multiset(baseline_df) == collect_multiset(flipped_df)
        and collect_by_id(baseline_df, "held_out") == held_out
    )
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.3)
        for *_, score, predicted in collect_multiset(baseline_df)
    )


def test_secret_spans(spark, folder, rows):
    expected = []
    for doc_id, text in rows:
        spans_by_rule = [
            [
                (kind, *m.span())
                for m in re.finditer(pattern, text or "")
                if len(m[group]) >= min_length
            ]
            for kind, pattern, group, min_length in RULES
        ]
        sorted_spans = sorted(sum(spans_by_rule, []), key=lambda span: span[1])
        spans = ",".join("{}:{}:{}".format(*span) for span in sorted_spans)
        expected.append(
            (
                doc_id,
                *map(len, spans_by_rule),
                sha256(spans.encode()).hexdigest(),
                spans,
            )
        )
    assert collect_multiset(queries.secret_spans(spark, folder)) == collect_multiset(
        expected
    )


def test_assignment_span_starts_at_keyword(spark, tmp_path):
    # The credentials are fake test data.
    cases = [
        ("🙂 Token = '" + "ab12" * 6 + "'", (1, 0, 1), "assign:2:35,hex:11:35"),
        ('{"API_KEY": "AKIA' + "X" * 16 + '"}', (1, 1, 0), "assign:2:33,access:13:33"),
        ("password=short my_passwd:longer", (1, 0, 0), "assign:18:31"),
        ("0" * 24 + "apikey=secret", (1, 0, 1), "hex:0:25,assign:24:37"),
        (None, (0, 0, 0), ""),
    ]
    folder = write_data_folder(
        tmp_path, documents=enumerate(text for text, *_ in cases)
    )
    expected = [
        (doc_id, *counts, sha256(spans.encode()).hexdigest(), spans)
        for doc_id, (_, counts, spans) in enumerate(cases)
    ]
    assert collect_multiset(queries.secret_spans(spark, folder)) == collect_multiset(
        expected
    )
