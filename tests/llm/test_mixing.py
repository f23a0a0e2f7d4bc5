from __future__ import annotations

import random
from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, lit, xxhash64

from forgelens.llm import mixing
from forgelens.llm.documents import document_key
from forgelens.llm.mixing import cyclic_weights, mix_sources, plan_mix
from forgelens.llm.queries import source_mix
from forgelens.session import with_settings
from tests.llm.corpus import collect_by_id, documents
from tests.support import (
    LARGE_DATA_SETTINGS,
    collect_multiset,
    frame,
    get_executed_plan,
    find_shuffled_scans,
)

SOURCE_COLUMN_DDL = ", source string"


def make_corpus() -> list[tuple]:
    rng = random.Random(0)
    counts = {"big": 900, "mid": 120, "tiny": 10, None: 200}
    sources = [source for source, count in counts.items() for _ in range(count)]
    return [
        (n, "word\t" * rng.randint(0, 20), source) for n, source in enumerate(sources)
    ]


def make_weights_df(spark, **weights):
    rows = [
        (None if source == "null" else source, weight)
        for source, weight in weights.items()
    ]
    return frame(spark, "source string, weight double", rows)


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    docs = documents(
        spark, [(1, "", s) for s in ("é", None, "a", "Z", "", "a")], SOURCE_COLUMN_DDL
    )
    expected = {"": 5, "Z": 2, "a": 1, "é": 5, None: 2}
    assert (
        collect_by_id(cyclic_weights(docs, (5, 2, 1)), "weight", "source") == expected
    )


def test_redistributes_excess_until_no_source_exceeds_cap(any_spark):
    docs = documents(any_spark, make_corpus(), SOURCE_COLUMN_DDL)
    rows = plan_mix(
        docs, make_weights_df(any_spark, big=2.0, mid=2.0, tiny=5.0, null=1.0)
    ).collect()
    source_sizes = Counter()
    for _, text, source in make_corpus():
        source_sizes[source] += len(text.split())
    remaining = (
        source_sizes.total() - 3 * source_sizes["tiny"] - 3 * source_sizes["mid"]
    )
    targets = {
        "tiny": 3 * source_sizes["tiny"],
        "mid": 3 * source_sizes["mid"],
        "big": remaining * 2 / 3,
        None: remaining / 3,
    }
    assert len(rows) == len(make_corpus())
    for source, target in targets.items():
        source_rows = [row for row in rows if row.source == source]
        assert all(
            r.target == pytest.approx(target) and r.source_size == source_sizes[source]
            for r in source_rows
        )
        assert abs(sum(row.taken for row in source_rows) - target) <= 10
        assert {
            row.repeats - target // source_sizes[source] for row in source_rows
        } <= {0, 1}
    assert all(row.taken == row.size * row.repeats <= 3 * row.size for row in rows)


def test_sampling_is_deterministic_per_seed_and_mix_matches_plan(any_spark):
    spark = any_spark
    docs = documents(spark, make_corpus(), SOURCE_COLUMN_DDL)
    weights = make_weights_df(spark, big=1.0, null=1.0)
    plan = collect_by_id(plan_mix(docs, weights), "repeats")
    assert plan != collect_by_id(plan_mix(docs, weights, seed=1), "repeats")
    mixed_df = mix_sources(docs.repartition(7), weights)
    assert mixed_df.columns == docs.columns
    expected = [
        (doc_id, epoch + 1)
        for doc_id, repeats in plan.items()
        for epoch in range(repeats)
    ]
    assert collect_multiset(mixed_df, "doc_id", "epoch") == collect_multiset(expected)


@pytest.mark.parametrize("short_gap", [8, 4096])
def test_sampling_skips_oversized_documents_like_sequential_greedy_fill(
    spark, monkeypatch, short_gap
):
    monkeypatch.setattr(mixing, "_SHORT_GAP", short_gap)
    rng = random.Random(1)
    sizes = [rng.choice([0, 3, 3, 7, 20, 45, 2500]) for _ in range(150)]
    docs = documents(
        spark,
        [(n, "w " * size, "one") for n, size in enumerate(sizes)],
        SOURCE_COLUMN_DDL,
    )
    sort_keys = collect_by_id(
        docs.withColumn("draw", xxhash64(lit(0), document_key())), "draw"
    )
    remaining, expected = round(0.3 * sum(sizes)), dict.fromkeys(sort_keys, 0)
    for doc_id in sorted(sort_keys, key=sort_keys.get):
        if 0 < sizes[doc_id] <= remaining:
            remaining, expected[doc_id] = remaining - sizes[doc_id], 1
    actual = collect_by_id(
        plan_mix(docs, make_weights_df(spark, one=1.0), share=0.3), "repeats"
    )
    sorted_ids = [
        doc_id for doc_id in sorted(sort_keys, key=sort_keys.get) if sizes[doc_id]
    ]
    selected, skipped = (
        [doc_id for doc_id in sorted_ids if expected[doc_id] == repeats]
        for repeats in (1, 0)
    )
    size_deltas = {doc_id: -sizes[doc_id] for doc_id in selected[-7:]} | {
        doc_id: sizes[doc_id] for doc_id in skipped[:7]
    }
    min_error = min(
        abs(sum(choice) - remaining)
        for choice in product(*[(0, n) for n in size_deltas.values()])
    )
    assert (
        abs(
            sum(
                size_deltas[doc_id]
                for doc_id in sort_keys
                if actual[doc_id] != expected[doc_id]
            )
            - remaining
        )
        == min_error
    )


@pytest.mark.parametrize(
    "sizes,target,taken",
    [
        ([4, 20], 14, 20),
        ([4, 20], 12, 4),
        ([10, 10, 10], 16, 20),
        ([10, 10, 10], 15, 10),
    ]
    + [([1, 10, 100, 1000, 3, 30, 300], 1131, 1131)],
)
def test_small_source_minimizes_target_error_and_undershoots_on_ties(
    spark, sizes, target, taken
):
    docs = documents(
        spark,
        [(n, "w " * size, "one") for n, size in enumerate(sizes)],
        SOURCE_COLUMN_DDL,
    )
    plan = plan_mix(docs, make_weights_df(spark, one=1.0), share=target / sum(sizes))
    assert sum(collect_by_id(plan, "taken").values()) == taken


def test_mix_does_not_shuffle_text_when_plan_exceeds_broadcast_limit(spark, sample_dir):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    docs = with_settings(
        docs, {**LARGE_DATA_SETTINGS, "spark.forgelens.broadcastBytes": "8000"}
    )
    mixed_df = mix_sources(docs, cyclic_weights(docs, (5, 2, 1)))
    assert not [
        scan
        for scan in find_shuffled_scans(get_executed_plan(mixed_df))
        if "documents.parquet" in scan
    ]


def test_sample_sources_are_within_tolerance_of_targets(spark, sample_dir):
    sources = source_mix(spark, sample_dir).groupBy("source", "source_size", "target")
    rows = sources.agg(F.sum("size"), F.sum("taken"), F.max("repeats")).collect()
    assert sum(row.target for row in rows) == pytest.approx(
        sum(row.source_size for row in rows)
    )
    for _, source_size, target, size, sampled_size, repeats in rows:
        assert (
            sampled_size == pytest.approx(target, rel=0.02)
            and size == source_size
            and repeats <= 3
        )


def test_sampling_is_near_optimal_for_tiny_sources(spark, sample_dir):
    plan = source_mix(spark, sample_dir.replace("sf0.01", "sf0.001")).groupBy(
        "source", "target"
    )
    rows = plan.agg(F.sum("taken"), collect_list("size")).collect()
    for _, target, sampled_size, sizes in rows:
        totals = {target // sum(sizes) * sum(sizes)}
        for size in sizes:
            totals |= {total + size for total in totals}
        tolerance = 1 if len(sizes) <= 14 else 0.02 * target
        assert (
            abs(sampled_size - target)
            <= min(abs(total - target) for total in totals) + tolerance
        )


def test_edge_case_rows(spark):
    rows = [
        (1, None, "empty"),
        (2, " \n", "empty"),
        (3, "a\u00a0b c", "kept"),
        (3, "a\u00a0b c", "kept"),
    ]
    rows += [(None, "x " * 100000, "unweighted")]
    weights = make_weights_df(spark, empty=1.0, kept=1.0, absent=1.0)
    plan = plan_mix(documents(spark, rows, SOURCE_COLUMN_DDL), weights)
    assert collect_multiset(
        plan, "doc_id", "size", "source_size", "target", "taken"
    ) == collect_multiset(
        [
            (1, 0, 0, 0, 0),
            (2, 0, 0, 0, 0),
            *[(3, 2, 4, 12, 6)] * 2,
            (None, 100000, 100000, 0, 0),
        ]
    )
    assert not plan_mix(documents(spark, [], SOURCE_COLUMN_DDL), weights).count()
