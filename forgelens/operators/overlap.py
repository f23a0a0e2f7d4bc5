"""An exact set-overlap join that uses prefix filtering to limit candidate pairs.

Members are ordered by frequency, the number of sets that contain them. If two sets share ``k``
members, the first shared member is followed by ``k - 1`` more in both. Each set's ``k - 1`` most
frequent members, its suffix, can therefore be skipped during candidate generation (Chaudhuri et
al., A primitive operator for similarity joins). These are the members that would generate the most
pairs. They still count toward the overlap: suffixes are looked up for each candidate pair.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    explode_outer,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from forgelens.operators.joins import hot_key_rows, join_lookup
from forgelens.operators.ranking import top_n_per_group
from forgelens.sources.scratch import stage


def find_overlapping_sets(memberships: DataFrame, min_shared: int) -> DataFrame:
    """Return all pairs of sets with at least ``min_shared`` members in common.

    ``memberships`` must contain distinct ``(set_id, member)`` rows. In the result,
    ``set_a < set_b``, ``shared`` is the intersection size and ``either`` is the union size.
    """
    members = _prune_memberships(stage(memberships).frame, min_shared)
    candidates = _generate_candidate_pairs(_select_prefix_members(members, min_shared))

    # The earlier set's prefix sorts entirely before the later set's suffix, so only the earlier
    # set's suffix remains to be counted.
    probes = candidates.select(
        "earlier", "set_id", "sizes", "leading", explode_outer("tail").alias("member")
    )
    member_lookup = stage(
        members.select("set_id", "member", lit(True).alias("present"))
    )
    overlaps = (
        join_lookup(stage(probes).frame, member_lookup, ["set_id", "member"], "left")
        .groupBy("earlier", "set_id", "sizes", "leading")
        .agg((col("leading") + count("present")).alias("shared"))
    )
    return overlaps.filter(col("shared") >= min_shared).select(
        least("earlier", "set_id").alias("set_a"),
        greatest("earlier", "set_id").alias("set_b"),
        "shared",
        (col("sizes") - col("shared")).alias("either"),
    )


def _prune_memberships(memberships: DataFrame, min_shared: int) -> DataFrame:
    """Drop undersized sets and unshared members; add set ``size`` and frequency (``reach``)."""
    set_sizes = memberships.groupBy("set_id").agg(count(lit(1)).alias("size"))
    eligible = join_lookup(
        memberships, stage(set_sizes.filter(col("size") >= min_shared)), ["set_id"]
    )
    frequencies = eligible.groupBy("member").agg(count(lit(1)).alias("reach"))
    return stage(
        join_lookup(eligible, stage(frequencies.filter(col("reach") > 1)), ["member"])
    ).frame


def _select_prefix_members(members: DataFrame, min_shared: int) -> DataFrame:
    """Return each set's prefix rows with its suffix (``tail``) and prefix boundary (``last``)."""
    sort_key = struct("reach", "member")
    most_frequent = top_n_per_group(
        members, ["set_id"], [desc("reach"), desc("member")], min_shared
    )
    boundaries = most_frequent.groupBy("set_id").agg(
        F.min(when(col("rank") == min_shared, sort_key)).alias("last"),
        collect_list(when(col("rank") < min_shared, col("member"))).alias("tail"),
    )
    valid_boundaries = stage(boundaries.filter(col("last").isNotNull()))
    return join_lookup(members, valid_boundaries, ["set_id"]).filter(
        sort_key <= col("last")
    )


def _generate_candidate_pairs(prefixes: DataFrame) -> DataFrame:
    """Return candidate set pairs with their number of shared prefix members (``leading``).

    ``earlier`` is the set whose prefix boundary (``last``) sorts first. Each member's sets are
    hashed into blocks and each block pair is a separate join key, which bounds the number of pairs
    that a task generates for one member.
    """
    num_blocks = ceil(col("reach") / isqrt(hot_key_rows(prefixes.sparkSession)))
    block_id = pmod(xxhash64("set_id"), num_blocks)
    all_block_ids = explode(sequence(lit(0), num_blocks - 1))
    set_info = struct("last", "set_id", "size")
    left = prefixes.select(
        "member",
        block_id.alias("row"),
        all_block_ids.alias("column"),
        set_info.alias("left"),
        "tail",
    )
    right = prefixes.select(
        "member",
        all_block_ids.alias("row"),
        block_id.alias("column"),
        set_info.alias("right"),
    )
    return (
        left.join(right, ["member", "row", "column"])
        .filter(col("left") < col("right"))
        .groupBy(
            col("left.set_id").alias("earlier"),
            col("right.set_id").alias("set_id"),
            (col("left.size") + col("right.size")).alias("sizes"),
            "tail",
        )
        .agg(count(lit(1)).alias("leading"))
    )
