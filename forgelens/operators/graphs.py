"""Graph algorithms implemented with joins and aggregations.

Each iteration is staged to truncate lineage, so a lost executor costs at most one iteration.
Skew from high-degree nodes (hubs) is handled by ``join_lookup`` and by aggregating before every
shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from forgelens.functions.numbers import total
from forgelens.operators import islands
from forgelens.operators.joins import fits_broadcast, hot_key_rows, join_lookup
from forgelens.session import run_concurrently
from forgelens.sources.literals import explode_rows
from forgelens.sources.scratch import StagedResult, stage

# Pickle the helper module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(islands)

_STEPS_PER_STAGE = 5


def _symmetrize_edges(links: DataFrame) -> DataFrame:
    """Emit each edge ``(a, b)`` in both directions as ``(node, neighbour)``."""
    a, b = col("a"), col("b")
    endpoints = explode_rows([{"node": a, "neighbour": b}, {"node": b, "neighbour": a}])
    return links.select(
        endpoints, *[name for name in links.columns if name not in ("a", "b")]
    )


def _relabel_nodes(rows: DataFrame, column: str, mapping: StagedResult) -> DataFrame:
    """Replace each node in ``column`` with its ``target`` in ``mapping``, if it has one."""
    joined_df = join_lookup(
        rows.withColumnRenamed(column, "node"), mapping, ["node"], "left"
    )
    relabelled_df = joined_df.withColumn(column, coalesce("target", "node")).select(
        *rows.columns
    )
    return relabelled_df if fits_broadcast(mapping) else stage(relabelled_df).frame


def _contract_edges(links: DataFrame, mapping: StagedResult) -> DataFrame:
    """Relabel both endpoints of each edge with their merge targets, ordered so that ``a <= b``."""
    relabelled_df = _relabel_nodes(_relabel_nodes(links, "a", mapping), "b", mapping)
    return relabelled_df.withColumns({"a": least("a", "b"), "b": greatest("a", "b")})


def _resolve_groups(nodes: DataFrame, mappings: Sequence[StagedResult]) -> DataFrame:
    """Apply each level's mapping in order to find the final ``group`` of each ``member``."""
    groups_df = nodes.toDF("member").withColumn("group", col("member"))
    for mapping in mappings:
        groups_df = _relabel_nodes(groups_df, "group", mapping)
    return groups_df


def connected_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Label each ``member`` of ``nodes`` with its component (``group``), given edges ``(a, b)``.

    At each level, nodes get new random priorities and each merges into the lowest-priority node
    visible to it. Considering only direct neighbours removes a constant fraction of the nodes in
    expectation, so even a long path takes a logarithmic number of levels (Bögeholz et al.,
    In-database connected component analysis). Each task also traverses the edges in its own
    partition, which reduces the number of levels.
    """
    mappings = []
    for level in count():
        remaining_edges = stage(links.filter(col("a") != col("b")).distinct())
        if not remaining_edges.rows:
            break
        # Hashing a single long is one-to-one, so no two nodes tie.
        priorities = {
            f"priority_{end}": xxhash64(lit(level), end) for end in ("a", "b")
        }
        candidates_df = remaining_edges.frame.withColumns(priorities).mapInArrow(
            islands.local_moves, "node bigint, target bigint, priority bigint"
        )
        mapping = stage(
            candidates_df.groupBy("node").agg(
                min_by("target", "priority").alias("target")
            )
        )
        mappings.append(mapping)
        links = _contract_edges(remaining_edges.frame, mapping)
    return _resolve_groups(nodes, mappings)


def modularity_communities(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Assign each ``member`` of ``nodes`` to a ``group`` by greedy modularity maximization.

    ``links`` are ``(a, b, weight)`` edges. At each level, a group picks the neighbour with the
    highest modularity gain and merges into it if that neighbour is larger and is not itself being
    merged. Groups only merge along edges, so each is connected. The algorithm stops when no merge
    would increase modularity.
    """
    mappings = []
    for level in count():
        aggregated_df = links.groupBy("a", "b").agg(F.sum("weight").alias("weight"))
        edges = stage(aggregated_df, whole=total("weight"))
        total_weight = edges.metrics["whole"]
        if not total_weight:
            break
        proposals = stage(_find_best_merges(edges.frame, total_weight))
        if not proposals.rows:
            break
        mappings.append(stage(_granted(proposals, level)))
        links = _contract_edges(edges.frame, mappings[-1])
    return _resolve_groups(nodes, mappings)


def _granted(proposals: StagedResult, level: int) -> DataFrame:
    """Accept merge proposals whose ``target`` is not itself merged at this level.

    A target with no proposal of its own always qualifies. In a chain of proposals, a seeded coin
    flip decides which nodes merge, so the chain shrinks by a constant fraction at each level.
    """

    def is_heads(column: str) -> Column:
        return xxhash64(lit(level), column) < 0

    def add_next_hop(rows: DataFrame, output_col: str) -> DataFrame:
        keyed_df = rows.withColumn("node", coalesce(*reversed(rows.columns[1:])))
        return join_lookup(keyed_df, proposals, ["node"], "left").withColumnRenamed(
            "target", output_col
        )

    two_hop_df = add_next_hop(proposals.frame.toDF("mover", "host"), "second").drop(
        "node"
    )
    chains_df = add_next_hop(
        two_hop_df if fits_broadcast(proposals) else stage(two_hop_df).frame, "third"
    )
    wins_coin_flip = col("third").isNotNull() & is_heads("mover") & ~is_heads("host")
    accepted_df = chains_df.filter(col("second").isNull() | wins_coin_flip)
    return accepted_df.select(col("mover").alias("node"), col("host").alias("target"))


def _find_best_merges(links: DataFrame, whole: int) -> DataFrame:
    """Find each node's ``target``: the neighbour with the highest positive modularity gain.

    A merge is proposed only if the target is larger by weighted degree, with ties broken by id.
    """
    degrees = stage(
        _symmetrize_edges(links).groupBy("node").agg(F.sum("weight").alias("degree"))
    )
    edges_df = links.filter(col("a") != col("b"))
    for end in ("a", "b"):
        edges_df = join_lookup(
            edges_df.withColumnRenamed(end, "node"), degrees, ["node"]
        )
        edges_df = edges_df.withColumn(end, struct("degree", "node")).drop(
            "node", "degree"
        )
    expected_weight = (
        col("node.degree").cast("double") * col("neighbour.degree") / (2 * whole)
    )
    gain = ((col("weight") - expected_weight) / whole).alias("gain")
    best_merges_df = (
        _symmetrize_edges(edges_df)
        .filter(gain > 0)
        .groupBy("node")
        .agg(F.max(struct(gain, "neighbour")).alias("best"))
    )
    return best_merges_df.filter(col("best.neighbour") > col("node")).select(
        "node.node", col("best.neighbour.node").alias("target")
    )


def find_roots(parents: DataFrame) -> DataFrame:
    """Add ``root`` and ``depth`` to each ``(node, parent)`` row using pointer jumping.

    Both are null for nodes in or descended from a cycle. Each pass doubles the distance traversed,
    and a pass that resolves no new nodes proves that only such nodes remain.
    """
    initial_df = parents.select(
        "node",
        "parent",
        col("parent").alias("root"),
        lit(1).cast("long").alias("depth"),
        lit(False).alias("done"),
    )
    state, num_resolved = stage(initial_df), 0
    while num_resolved < state.rows:
        unresolved_df = state.frame.filter(~col("done")).select(
            struct("node", "parent", "depth").alias("own"), col("root").alias("node")
        )
        updated_df = join_lookup(unresolved_df, state, ["node"], "left").select(
            "own.node",
            "own.parent",
            coalesce("root", "node").alias("root"),
            (col("own.depth") + coalesce("depth", lit(0))).alias("depth"),
            coalesce("done", lit(True)).alias("done"),
        )
        state = stage(
            updated_df.unionByName(state.frame.filter("done")), found=count_if("done")
        )
        if state.metrics["found"] == num_resolved:
            break
        num_resolved = state.metrics["found"]
    resolved_cols = {name: when(col("done"), col(name)) for name in ("root", "depth")}
    return state.frame.withColumns(resolved_cols).drop("done")


def bipartite_pagerank(
    links: DataFrame,
    side: str,
    other_side: str,
    iterations: int = 20,
    damping: float = 0.85,
) -> DataFrame:
    """Compute ``degree`` and PageRank ``score``, scaled to mean 1, for each ``node`` of ``side``.

    ``links`` are distinct pairs of the columns ``side`` and ``other_side``. A side's scores depend
    only on the other side's previous scores, so each iteration computes only the side it needs.
    """
    spark = links.sparkSession
    edges_df = stage(links).frame
    adjacency_by_side = run_concurrently(
        spark,
        lambda: _build_adjacency_lists(edges_df, side, other_side),
        lambda: _build_adjacency_lists(edges_df, other_side, side),
    )
    initial_df = adjacency_by_side[iterations % 2].frame
    scores_df = initial_df.select("node", "degree", lit(1.0).alias("score")).distinct()
    for remaining in range(iterations, 0, -1):
        scores_df = _propagate_scores(
            scores_df, adjacency_by_side[remaining % 2], damping
        )
        if remaining > 1 and remaining % _STEPS_PER_STAGE == 1:
            scores_df = stage(scores_df).frame
    return scores_df


def _shard_count(spark: SparkSession) -> Column:
    return ceil(col("degree") / hot_key_rows(spark))


def _build_adjacency_lists(
    edges: DataFrame, side: str, other_side: str
) -> StagedResult:
    """Build adjacency lists of bounded size, splitting each hub's neighbours by ``shard``."""
    directed_df = edges.select(
        col(side).alias("node"), col(other_side).alias("neighbour")
    )
    degrees = stage(directed_df.groupBy("node").agg(F.count(lit(1)).alias("degree")))
    shard = pmod(xxhash64("neighbour"), _shard_count(edges.sparkSession)).alias("shard")
    grouped = join_lookup(directed_df, degrees, ["node"]).groupBy(
        "node", "degree", shard
    )
    return stage(
        grouped.agg(collect_list("neighbour").alias("neighbours")), hubs=F.max("shard")
    )


def _propagate_scores(
    scores: DataFrame, adjacency: StagedResult, damping: float
) -> DataFrame:
    """Run one PageRank iteration: split each score among neighbours and sum the contributions."""
    contributions_df = scores.selectExpr("node", "degree", "score / degree AS share")
    join_keys = ["node"]
    if adjacency.metrics["hubs"]:
        # Salt the join key to spread hubs across tasks. Without hubs, the scores are already
        # partitioned by the join key.
        shards = sequence(lit(0), _shard_count(adjacency.spark) - 1)
        contributions_df = contributions_df.withColumn("shard", explode(shards))
        join_keys = ["node", "shard"]
    return (
        adjacency.frame.drop("degree")
        .join(contributions_df, join_keys)
        .selectExpr("explode(neighbours) AS node", "share")
        .groupBy("node")
        .agg(
            expr("count(1) AS degree"),
            (1 - damping + damping * F.sum("share")).alias("score"),
        )
    )
