from __future__ import annotations

from functools import reduce

import numpy as np
import pytest

from forgelens.llm.embedding_dedup import embedding_components
from forgelens.llm.product_codes import CapFilters, normalize_rows
from tests.llm.corpus import collect_by_id, brute_force_components
from tests.support import collect_multiset, frame

SCHEMA = (
    "vec_id long, embedding array<double>, content string, node string, kept string"
)


def make_vector_at_cosine(rng, x: np.ndarray, cosine: float) -> np.ndarray:
    direction = rng.normal(size=x.shape)
    direction = normalize_rows(
        direction - x * (direction * x).sum(axis=1, keepdims=True)
    )
    return cosine * x + np.sqrt(1 - cosine**2) * direction


@pytest.mark.parametrize("blocks", [2, 3])
def test_list_decoding_matches_brute_force(blocks):
    rng = np.random.default_rng(0)
    filters = CapFilters(
        normalize_rows(rng.normal(size=(1, blocks, 9, 12))) / blocks**0.5, 0.45
    )
    directions = reduce(lambda a, b: (a[:, None] + b).reshape(-1, 12), filters.words[0])
    vectors = normalize_rows(rng.normal(size=(300, 12)))
    np.testing.assert_array_equal(
        filters.decode(vectors), np.nonzero(vectors @ directions.T > 0.45)
    )


def test_high_recall_at_threshold_with_no_false_positives(spark):
    rng = np.random.default_rng(1)
    x = normalize_rows(rng.normal(size=(600, 64)))
    neighbors = [
        make_vector_at_cosine(rng, x[:400], 0.9001),
        make_vector_at_cosine(rng, x[400:], 0.8999),
    ]
    df = frame(spark, SCHEMA, enumerate(np.vstack([x, *neighbors]).tolist()))
    link_counts = collect_by_id(embedding_components(df), "n_links", "vec_id")
    assert sum(link_counts[vec_id] for vec_id in range(400)) >= 0.97 * 400
    assert max(link_counts.values()) == 1 and not any(
        link_counts[vec_id] for vec_id in range(400, 600)
    )


def test_sharded_dense_cluster_matches_brute_force(any_spark):
    rng = np.random.default_rng(2)
    centres = normalize_rows(rng.normal(size=(60, 32)))
    cluster = make_vector_at_cosine(rng, np.repeat(centres[:1], 40, axis=0), 0.995)
    vectors = np.vstack(
        [
            centres,
            cluster,
            cluster[:5],
            3 * cluster[5:7],
            make_vector_at_cosine(rng, centres, 0.98),
        ]
    )
    adjacency = normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.9
    ids = rng.permutation(len(vectors)).tolist()
    df = frame(any_spark, SCHEMA, zip(ids, vectors.tolist()))
    components = brute_force_components(ids, lambda a, b: adjacency[a, b])
    assert collect_multiset(
        embedding_components(df, shard_rows=16)
    ) == collect_multiset(
        (vec_id, link_count - 1, components[vec_id], vec_id == components[vec_id])
        for vec_id, link_count in zip(ids, adjacency.sum(axis=1).tolist())
    )


def test_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ]
    rows = [
        *enumerate(invalid_vectors * 2),
        (20, [1e300, 1e300]),
        (21, [1e-300, 1e-300]),
    ]
    rows += [(22, [1.0, 1.0, 0.0]), (22, [1.0, 1.0, 0.0]), (None, [1.0, 1.0])]
    expected = [(vec_id, 0, vec_id, True) for vec_id in [*range(12), None]]
    expected += [(20, 1, 20, True), (21, 1, 20, False), *[(22, 1, 22, True)] * 2]
    assert collect_multiset(
        embedding_components(frame(spark, SCHEMA, rows))
    ) == collect_multiset(expected)


def test_cosine_threshold_is_inclusive(spark):
    df = frame(spark, SCHEMA, enumerate([[1.0, 0.0, 0.0, 0.0], [1.0, 1.0, 1.0, 1.0]]))
    for threshold, link_count in ((0.5, 1), (0.5 + 1e-12, 0)):
        assert collect_multiset(embedding_components(df, threshold), "n_links") == {
            (link_count,): 2
        }


def test_empty_input(spark):
    assert not embedding_components(frame(spark, SCHEMA, [])).count()
