from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from forgelens.llm.buckets import partition_into_tiles
from forgelens.llm.simhash import (
    drop_near_duplicates,
    cluster_fingerprints,
    plan_subspaces,
    simhash_components,
    unary_counts,
)
from tests.llm.corpus import collect_by_id, documents, prose, brute_force_components
from tests.support import collect_multiset, frame


def reference_simhash(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[i : i + 4])
        for i in range(max(len(words) - 3, min(len(words), 1)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def test_fingerprints_and_components_match_brute_force(any_spark):
    long_text = prose(1, 900)
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "É TWO\u00a0x\x1c y",
        "a b c d e",
        long_text,
        long_text.upper(),
    ]
    texts += [long_text + " more", "less " + long_text, prose(2, 70000), prose(3, 50)]
    fingerprints = [reference_simhash(text) for text in texts]
    result_df = simhash_components(documents(any_spark, enumerate(texts)))
    assert [
        n % 2**64 for _, n in sorted(collect_by_id(result_df, "fingerprint").items())
    ] == fingerprints
    expected = brute_force_components(
        [*range(12)], lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    )
    assert collect_by_id(result_df, "component_id") == expected and expected[8] == 6


@pytest.mark.parametrize(
    "distance,segment_bits,shard_rows", [(4, 2, 8), (4, 4, 1024), (3, 8, 64)]
)
def test_clustering_matches_brute_force(spark, distance, segment_bits, shard_rows):
    rng, fingerprints = random.Random(0), []
    for _ in range(60):
        bits = rng.getrandbits(64)
        for _ in range(6):
            fingerprints.append(bits)
            bits ^= sum(
                1 << bit for bit in rng.sample(range(64), distance + rng.randint(0, 1))
            )
    fingerprints += [fingerprints[0] ^ 1 << bit for bit in range(64)]
    ids = rng.sample(range(10000), len(fingerprints))
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    input_df = frame(spark, "doc_id long, fingerprint long", zip(ids, signed))
    expected = brute_force_components(
        ids, lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= distance
    )
    clustered_df = cluster_fingerprints(input_df, distance, segment_bits, shard_rows)
    assert collect_by_id(clustered_df, "component_id") == expected


@pytest.mark.parametrize("rows", [10, 10**10])
@pytest.mark.parametrize("distance", range(9))
def test_subspaces_cover_full_search_radius(rows, distance):
    plan = plan_subspaces(rows, distance, 2)
    assert sum(subspace.radius + 1 for subspace in plan) == distance + 1
    assert sorted(shift for subspace in plan for shift in subspace.shifts) == [
        *range(0, 64, 2)
    ]


def test_unary_counts_give_manhattan_distance():
    a, b = unary_counts(np.array([0xF0_3, 0x11_C], np.uint64), 4)
    assert int(a ^ b).bit_count() == 3 + 1 + 0


def test_skewed_bucket_is_split_into_bounded_tiles(spark):
    members_df = spark.range(900).selectExpr(
        "id AS node", "if(id % 3 = 0, -1, id) AS bucket"
    )
    tile_sizes_df = (
        partition_into_tiles(members_df, 50).groupBy("bucket", "tile").count()
    )
    assert tile_sizes_df.agg(F.max("count")).first()[0] < 150


def test_keeps_one_document_per_cluster(any_spark):
    long_text = prose(1, 900)
    other_text = prose(2, 30)
    rows = [
        (5, long_text),
        (5, long_text),
        (6, long_text + " x"),
        (None, long_text),
        (7, None),
        (8, ""),
        (9, other_text),
    ]
    docs_df = documents(any_spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_multiset(deduplicated_df, "doc_id", "first") == collect_multiset(
        [(5, "first"), (7, "first"), (9, "first")]
    )


def test_empty_input(spark):
    assert not simhash_components(documents(spark, [])).count()
