"""Tests that compare the graph algorithms with brute-force reference implementations."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

import pyarrow as pa
import pytest

from forgelens.operators import graphs, islands, overlap
from forgelens.operators.graphs import connected_components, find_roots
from forgelens.operators.joins import join_lookup
from forgelens.operators.overlap import (
    _select_prefix_members,
    _prune_memberships,
    find_overlapping_sets,
)
from forgelens.reports import network
from forgelens.sources.scratch import stage
from tests.awkward import generate_edge_case_tables
from tests.support import (
    LARGE_DATA_SETTINGS,
    collect_multiset,
    make_event,
    frame,
    collect_dict,
    make_silver_df,
)

EDGE_CASE_EVENTS = generate_edge_case_tables()["silver_events"][1]


def reference_components(edges):
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    component_by_node = {}
    for start in sorted(neighbours):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in component_by_node:
                component_by_node[node] = start
                stack += neighbours[node]
    return component_by_node


def partition(group_by_member):
    members_by_group = defaultdict(set)
    for member, group in group_by_member.items():
        members_by_group[group].add(member)
    return set(map(frozenset, members_by_group.values()))


def make_contribution_events(pairs):
    return [make_event(actor_id=actor, repo_id=repo) for actor, repo in pairs]


def test_connected_components_handles_chains_hubs_and_isolated_nodes(any_spark):
    rng = random.Random(0)
    edges = (
        [(n, n + 1) for n in range(300)]
        + [(1000, n) for n in range(1001, 1200)]
        + [(-5, -5)]
    )
    edges += [
        (rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(160)
    ]
    expected = reference_components(edges)
    nodes_df = frame(any_spark, "node long", [(node,) for node in expected])
    result_df = connected_components(
        nodes_df, frame(any_spark, "a long, b long", edges)
    )
    assert partition(collect_dict(result_df, "member", "group")) == partition(expected)


def test_local_moves_processes_edges_in_bounded_chunks(monkeypatch):
    monkeypatch.setattr(islands, "CHUNK_LINKS", 2)
    edges = {
        "a": [1, 2, 3],
        "b": [2, 3, 4],
        "priority_a": [9, 8, 7],
        "priority_b": [8, 7, 6],
    }
    chunks = islands.local_moves(iter(pa.table(edges).to_batches(max_chunksize=1)))
    moves = [
        dict(zip(*chunk.select(["node", "target"]).to_pydict().values()))
        for chunk in chunks
    ]
    assert moves == [{1: 3, 2: 3}, {3: 4}]


def test_only_human_code_contributors_connect_repositories(spark):
    rows = make_contribution_events(
        [
            (1, 5),
            (1, 2),
            (2, 9),
            (3, 9),
            (3, 5),
            (4, 7),
            (None, 7),
            (None, 2),
            (6, None),
        ]
    )
    rows += [
        make_event(actor_id=3, actor_login="was-a-bot", kind="WatchEvent"),
        make_event(actor_id=4, repo_id=9, kind="IssuesEvent"),
        make_event(
            actor_id=4, repo_id=8, kind="PullRequestEvent", at=None, actor_login=None
        ),
    ]
    result_df = network.components(make_silver_df(spark, rows))
    assert collect_multiset(result_df) == collect_multiset(
        [(2, 2, 2), (5, 2, 2), (9, 9, 1), (7, 7, 2), (8, 7, 2)]
    )


def test_communities_recover_teams_within_single_component(spark):
    rng = random.Random(0)
    pairs = [
        (100 * team + actor, 100 * team + repo)
        for team in range(6)
        for actor in range(12)
        for repo in rng.sample(range(6), 3)
    ]
    bridges = [(100 * team, 100 * (team + 1) + 5) for team in range(5)]
    assert (
        len(set(reference_components((-a - 1, r) for a, r in pairs + bridges).values()))
        == 1
    )

    events_df = make_silver_df(
        spark, make_contribution_events(pairs * 2 + bridges + [(900, 900)])
    )
    assignments = list(collect_multiset(network.communities(events_df)))
    assert {(node_type, node) for node_type, node, *_ in assignments} == {
        entry
        for a, r in [*pairs, (900, 900)]
        for entry in (("actor", a), ("repository", r))
    }
    assert all(community == node // 100 * 100 for _, node, community, _ in assignments)
    sizes = Counter(community for _, _, community, _ in assignments)
    assert all(size == sizes[community] for _, _, community, size in assignments)


def test_sample_communities_nest_in_components_with_higher_modularity(
    spark, sample_dir
):
    events_df = spark.read.parquet(f"{sample_dir}/silver_events.parquet")
    component_ids = collect_dict(
        network.components(events_df), "repo_id", "component_id"
    )
    community_ids = {
        row[:2]: row[2] for row in collect_multiset(network.communities(events_df))
    }
    assert all(
        component_ids[community_ids["repository", repo]] == component_ids[repo]
        for repo in component_ids
    )

    code_events_df = events_df.filter("event_type IN ('PushEvent', 'PullRequestEvent')")
    pairs = collect_multiset(
        code_events_df.dropna(subset=["repo_id"]), "actor_id", "repo_id"
    )
    edges = [
        (actor, repo) for actor, repo in pairs if ("actor", actor) in community_ids
    ]

    def compute_modularity(endpoint_groups):
        degrees = Counter(group for pair in endpoint_groups for group in pair)
        internal_fraction = sum(a == b for a, b in endpoint_groups) / len(
            endpoint_groups
        )
        return internal_fraction - sum(
            (degree / 2 / len(endpoint_groups)) ** 2 for degree in degrees.values()
        )

    community_modularity = compute_modularity(
        [(community_ids["actor", a], community_ids["repository", r]) for a, r in edges]
    )
    assert community_modularity > max(
        0.9,
        compute_modularity([(component_ids[r], component_ids[r]) for _, r in edges]),
    )


@pytest.mark.parametrize("iterations", [3, 20])
def test_influence_matches_reference_pagerank(any_spark, iterations):
    neighbours = defaultdict(set)
    for row in EDGE_CASE_EVENTS:
        if None not in (row["actor_id"], row["repo_id"]):
            neighbours["actor", row["actor_id"]].add(("repo", row["repo_id"]))
            neighbours["repo", row["repo_id"]].add(("actor", row["actor_id"]))
    node_count = len(neighbours)
    scores = dict.fromkeys(neighbours, 1 / node_count)
    for _ in range(iterations):
        scores = {
            node: 0.15 / node_count
            + 0.85 * sum(scores[n] / len(neighbours[n]) for n in adjacent)
            for node, adjacent in neighbours.items()
        }
    result_df = network.influence(
        make_silver_df(any_spark, EDGE_CASE_EVENTS), iterations
    )
    assert collect_dict(result_df, "repo_id", "contributors", "influence") == {
        node: (
            len(adjacent),
            pytest.approx(scores[node_type, node] * node_count, rel=1e-12),
        )
        for (node_type, node), adjacent in neighbours.items()
        if node_type == "repo"
    }


def test_find_roots_handles_long_chains_and_cycles(spark):
    parents = {node: node - 1 for node in range(1, 70)}
    parents |= {100: 100, 101: 100, 200: 201, 201: 202, 202: 200, 203: 202, 300: 35}
    expected = {node: (0, node) for node in range(1, 70)} | {300: (0, 36)}
    result_df = find_roots(frame(spark, "node long, parent long", parents.items()))
    assert (
        collect_dict(result_df, "node", "root", "depth")
        == dict.fromkeys(parents, (None, None)) | expected
    )


@pytest.mark.parametrize("min_shared", [1, 2, 3, 5])
def test_overlapping_sets_match_brute_force(large_spark, min_shared):
    rng = random.Random(min_shared)
    sets = {
        set_id: {member for member in range(40) if rng.random() < 1.5 / (1 + member)}
        for set_id in range(60)
    }
    rows = [(set_id, member) for set_id, members in sets.items() for member in members]
    expected = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in combinations(sets, 2)
        if len(sets[a] & sets[b]) >= min_shared
    ]
    result_df = find_overlapping_sets(
        frame(large_spark, "set_id long, member long", rows), min_shared
    )
    assert expected and collect_multiset(result_df) == collect_multiset(expected)


def test_prefix_filter_excludes_members_common_to_all_sets(spark):
    rows = [
        (set_id, member) for set_id in range(100) for member in (-1, -2, set_id // 2)
    ]
    memberships = _prune_memberships(frame(spark, "set_id long, member long", rows), 3)
    assert min(collect_multiset(_select_prefix_members(memberships, 3), "member")) == (
        0,
    )


def test_modularity_communities_converge_in_few_levels_on_long_weighted_chain(
    spark, monkeypatch
):
    levels, original_granted = [], graphs._granted
    monkeypatch.setattr(
        graphs, "_granted", lambda *args: levels.append(1) or original_granted(*args)
    )
    edges = [(node, node + 1, node + 1) for node in range(999)]
    result_df = graphs.modularity_communities(
        spark.range(1000), frame(spark, "a long, b long, weight long", edges)
    )
    community_ids = collect_dict(result_df, "member", "group")
    degrees = Counter()
    for a, b, weight in edges:
        degrees[community_ids[a]] += weight
        degrees[community_ids[b]] += weight
    cut_edges = [
        (community_ids[a], community_ids[b], weight)
        for a, b, weight in edges
        if community_ids[a] != community_ids[b]
    ]
    assert all(
        weight * degrees.total() <= degrees[a] * degrees[b]
        for a, b, weight in cut_edges
    )
    assert len(cut_edges) > 10 and len(levels) < 25


def make_skewed_links(count):
    """Return distinct ``(set_id, member)`` edges, a third sharing one set and a third one member."""
    ids = range(1, count // 3 + 1)
    return [(0, n) for n in ids] + [(n, 0) for n in ids] + [(n, n) for n in ids]


@pytest.fixture
def spread_spark(large_spark):
    """Return a session with enough shuffle partitions to expose skew from a hot key."""
    session = large_spark.newSession()
    overrides = {
        "spark.sql.shuffle.partitions": "16",
        "spark.forgelens.hotKeyRows": "50",
    }
    for key, value in {**LARGE_DATA_SETTINGS, **overrides}.items():
        session.conf.set(key, value)
    return session


def max_partition_size(df):
    partition_counts_df = (
        df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    return max(collect_dict(partition_counts_df, "task", "count").values())


@pytest.mark.parametrize("side, other", [("set_id", "member"), ("member", "set_id")])
def test_adjacency_lists_are_split_for_hot_keys(spread_spark, side, other):
    edges_df = frame(spread_spark, "set_id long, member long", make_skewed_links(3000))
    adjacency_df = graphs._build_adjacency_lists(edges_df, side, other).frame
    sizes = list(
        collect_multiset(adjacency_df.selectExpr("size(neighbours) AS size")).elements()
    )
    assert sum(size for (size,) in sizes) == 3000 and max(sizes) <= (100,)


def test_overlap_lookup_joins_spread_hot_keys_across_partitions(
    spread_spark, monkeypatch
):
    max_partition_sizes = []

    def spy_join_lookup(df, *args):
        # Unshuffled rows stay in their input partitions, so those must be small too.
        df = stage(df.repartition(16)).frame
        joined_df = join_lookup(df, *args)
        max_partition_sizes.append(max_partition_size(joined_df))
        return joined_df

    monkeypatch.setattr(overlap, "join_lookup", spy_join_lookup)
    # Set 0 and member 0 are in all 1,000 overlaps, making (0, 0) a hot join key.
    edges_df = frame(
        spread_spark, "set_id long, member long", [*make_skewed_links(3000), (0, 0)]
    )
    overlaps = collect_multiset(
        find_overlapping_sets(edges_df, 2), "set_a", "set_b", "shared"
    )
    assert overlaps == collect_multiset([(0, n, 2) for n in range(1, 1001)])
    assert max(max_partition_sizes) < 500
