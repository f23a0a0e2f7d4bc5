"""Mix sources to target weights by capped water-filling, using only DataFrame operations."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_sort,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    expr,
    floor,
    get,
    least,
    lit,
    regexp_count,
    sequence,
    shiftright,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from forgelens.functions.numbers import sum_if
from forgelens.llm.documents import document_key, join_findings, unpack_documents
from forgelens.operators.joins import join_lookup
from forgelens.operators.ranking import rank_all, top_n_per_group
from forgelens.sources.scratch import StagedResult, stage

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Sampling finishes in one step once no source's gap (remaining word budget) exceeds this.
_SHORT_GAP = 4096
# Number of documents near each source's sampling cutoff whose subsets are searched exhaustively.
_MAX_REFINEMENT_CANDIDATES = 14


def word_count(text: str = "text") -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def _source_join_key(source_col: str = "source") -> Column:
    """Build a null-safe join key for the source. Structs compare equal even with a null field."""
    return struct(col(source_col).cast("string").alias("source")).alias("pool")


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign ``cycle``'s weights round-robin to the sources, sorted by code point, null last."""
    ranked = rank_all(
        docs.groupBy("source").count(), [asc_nulls_last("source")], "count"
    )
    index = ((col("rank") - 1) % len(cycle)).cast("int")
    return ranked.select(
        "source", get(lit([float(w) for w in cycle]), index).alias("weight")
    )


def water_fill(sources: StagedResult, budget: float, max_epochs: float) -> Column:
    """Compute each source's target out of ``budget`` words from its ``source_size`` and ``weight``.

    The budget is allocated in proportion to weight. Each iteration caps sources at ``max_epochs``
    and redistributes the remaining budget among the others, until no more sources are capped.
    """
    weight = col("weight")
    cap = col("source_size") * float(max_epochs)
    level, prev_num_capped = 0.0, -1
    while True:
        is_capped = weight * level >= cap
        num_capped, capped_words, uncapped_weight = sources.frame.agg(
            count_if(is_capped),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            return least(weight * level, cap)
        level = max(level, (budget - (capped_words or 0)) / uncapped_weight)
        prev_num_capped = num_capped


def _sampling_key(seed: int) -> Column:
    """Return the seeded hash that determines a document's sampling order."""
    return xxhash64(lit(seed), "key")


def _assign_bins(rows: StagedResult) -> DataFrame:
    """Split the sampling key range into about sqrt(n) bins to keep window partitions small."""
    bits = max(1, rows.rows.bit_length() // 2)
    return rows.frame.withColumn("bin", shiftright("draw", 64 - bits))


def _with_cumulative_fit(candidates: StagedResult) -> DataFrame:
    """Add ``fits``: whether the running word total is within the source's ``gap``."""
    bin_offset = F.sum("words").over(Window.partitionBy("pool").orderBy("bin")) - col(
        "words"
    )
    bin_totals = (
        _assign_bins(candidates)
        .groupBy("pool", "bin")
        .agg(F.sum("words").alias("words"))
    )
    offsets = stage(bin_totals.select("pool", "bin", bin_offset.alias("offset")))
    bin_window = Window.partitionBy("pool", "bin").orderBy("draw", "key")
    running_total = F.sum("words").over(
        bin_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    fits = (col("offset") + running_total <= col("gap")).alias("fits")
    with_offsets = join_lookup(_assign_bins(candidates), offsets, ["pool", "bin"])
    return with_offsets.select(*candidates.schema.names, fits)


def _fill_small_gaps(candidates: StagedResult) -> DataFrame:
    """Fill small gaps greedily. Only the first ``gap / words`` documents of each size can fit."""
    pruned = _assign_bins(candidates)
    for partition_cols in (["pool", "words", "bin"], ["pool", "words"]):
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy("draw", "key")
        )
        pruned = pruned.withColumn("place", row_number).filter("place * words <= gap")
    sorted_docs = array_sort(collect_list(struct("draw", "key", "words"))).alias(
        "turns"
    )

    def select_if_fits(acc: Column, doc: Column) -> Column:
        selected = array_append(acc.taken, doc).alias("taken")
        updated = struct((acc.gap - doc.words).alias("gap"), selected)
        return when(doc.words <= acc.gap, updated).otherwise(acc)

    initial = struct("gap", F.slice("turns", 1, 0).alias("taken"))
    keys = aggregate("turns", initial, select_if_fits).taken.key
    return (
        pruned.groupBy("pool", "gap")
        .agg(sorted_docs)
        .select(explode(keys).alias("key"), "pool")
    )


def _sample_greedily(doc_sizes: DataFrame, gaps: StagedResult, seed: int) -> DataFrame:
    """Scan each source in seeded order, selecting every document that fits its remaining gap.

    Each pass stops at the first document that does not fit, so the gap left is below its size.
    """
    remaining = doc_sizes.select(
        "key", "pool", "words", _sampling_key(seed).alias("draw")
    )
    samples = []
    while True:
        eligible = join_lookup(remaining, gaps, ["pool"]).filter(
            "words BETWEEN 1 AND gap"
        )
        candidates = stage(eligible, widest=F.max("gap"))
        if (candidates.metrics["widest"] or 0) <= _SHORT_GAP:
            return reduce(DataFrame.union, samples, _fill_small_gaps(candidates))
        flagged = stage(_with_cumulative_fit(candidates)).frame
        gap = col("gap") - sum_if(col("fits"), "words")
        gaps = stage(
            flagged.groupBy("pool", "gap").agg(gap).drop("gap").toDF("pool", "gap")
        )
        samples.append(flagged.filter("fits").select("key", "pool"))
        remaining = flagged.filter("NOT fits").drop("fits", "gap")


def _refine_sample(flagged: DataFrame, sources: StagedResult) -> DataFrame:
    """Choose the subset of the last selected and first skipped documents that best fits the gap."""
    boundary_order = [expr("if(drawn, ~draw, draw)"), col("key")]
    boundary_docs = top_n_per_group(
        flagged.filter("words > 0"),
        ["pool", "drawn"],
        boundary_order,
        _MAX_REFINEMENT_CANDIDATES,
    )
    candidate = struct(
        "rank", "drawn", "key", expr("if(drawn, -words, words) AS change")
    )
    candidates = F.slice(
        array_sort(collect_list(candidate)), 1, _MAX_REFINEMENT_CANDIDATES
    ).alias("turns")
    sampled_totals = flagged.groupBy("pool").agg(
        sum_if(col("drawn"), "words").alias("filled")
    )

    def extend_subset_sums(acc: Column, doc: Column) -> Column:
        return concat(acc, transform(acc, lambda error: error + doc.change))

    # An error's index is a bitmask of the candidates to toggle, so ties keep the original sample.
    initial_errors = expr("CAST(array(filled - gap) AS array<long>)")
    errors = aggregate("turns", initial_errors, extend_subset_sums)
    best_subsets = (
        sources.frame.join(sampled_totals, "pool")
        .join(boundary_docs.groupBy("pool").agg(candidates), "pool", "left")
        .withColumn("misses", transform(errors, lambda error: F.abs(error)))
        .withColumn(
            "best",
            expr("explode(array(array_position(misses, array_min(misses)) - 1))"),
        )
        .withColumn(
            "reversed", expr("filter(turns.key, (key, n) -> bit_get(best, n) = 1)")
        )
    )
    adjustments = stage(best_subsets.select(*sources.schema.names, "reversed"))
    is_selected = expr("drawn != coalesce(array_contains(reversed, key), false)")
    return join_lookup(flagged, adjustments, ["pool"]).withColumn("drawn", is_selected)


def _build_plan(
    docs: DataFrame, weights: DataFrame, share: float, max_epochs: float, seed: int
) -> DataFrame:
    """Return one row per distinct document, with its input row count (``rows``) and ``repeats``."""
    if share < 0 or max_epochs < 0:
        raise ValueError("share and max_epochs must not be negative")
    sizes = docs.select(document_key(), _source_join_key(), word_count().alias("size"))
    distinct = sizes.groupBy("key", "pool", "size").agg(count(lit(1)).alias("rows"))
    doc_sizes = stage(
        distinct.withColumn("words", expr("size * rows")), total=F.sum("words")
    )
    is_valid = (col("weight") > 0) & (col("weight") < float("inf"))
    source_weights = (
        weights.filter(is_valid)
        .groupBy(_source_join_key())
        .agg(F.max("weight").alias("weight"))
    )
    sources = stage(
        doc_sizes.frame.groupBy("pool")
        .agg(F.sum("words").alias("source_size"))
        .join(source_weights, "pool", "left")
        .withColumn("weight", coalesce(col("weight").cast("double"), lit(0.0)))
    )
    target = water_fill(sources, share * (doc_sizes.metrics["total"] or 0), max_epochs)
    full_epochs = coalesce(floor(try_divide(target, col("source_size"))), lit(0))
    remainder = F.round(target - full_epochs * col("source_size")).cast("long")
    gap = when(full_epochs + 1 <= max_epochs, remainder).otherwise(0)
    sources = stage(
        sources.frame.withColumns({"target": target, "whole": full_epochs, "gap": gap})
    )
    sampled = _sample_greedily(
        doc_sizes.frame,
        sources.without("source_size", "weight", "target", "whole"),
        seed,
    )
    joined = doc_sizes.frame.join(
        sampled.withColumn("drawn", lit(True)), ["key", "pool"], "left"
    )
    flagged = stage(joined.fillna(False, "drawn")).frame.withColumn(
        "draw", _sampling_key(seed)
    )
    refined = _refine_sample(flagged, sources)
    return refined.withColumn("repeats", col("whole") + col("drawn").cast("long"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """Compute each document's repeat count in the mix, given a ``weight`` for each ``source``.

    The mix has ``share`` times the corpus's words, or as many as ``max_epochs`` allows. All of a
    source's documents are included once per full epoch of its target. The fractional epoch is
    sampled in seeded order, skipping documents that exceed the remaining budget. A few documents
    near the cutoff are then swapped if that gets strictly closer to the target. No document is
    truncated or included more than ``max_epochs`` times, and the result is deterministic
    regardless of partitioning.

    Returns ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``, ``repeats`` and
    ``source`` for each row. Null text has size 0, and a null source is treated as its own source.
    Sources without a positive, finite weight get no budget; if a source has several weights, the
    highest is used. Duplicate rows are all counted and sampled together, other columns are
    ignored, and empty input produces empty output.
    """
    row_index = explode(sequence(lit(1), "rows")).alias("row")
    plan = _build_plan(docs, weights, share, max_epochs, seed).select("*", row_index)
    sampled_words = expr("size * repeats AS taken")
    return plan.select(
        "key.doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "repeats",
        "pool.source",
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """Build the mix described by ``plan_mix``, with one row per document and 1-based ``epoch``.

    Input columns are preserved, but an existing ``epoch`` column is overwritten. Texts without
    words appear only in full epochs, duplicate rows get the same repeat count, and empty input
    produces empty output.
    """
    # Nearly all sampled documents precede their source's first skipped document. Joining only that
    # cutoff and the few exceptions avoids shuffling the texts.
    plan = _build_plan(docs, weights, share, max_epochs, seed)
    cutoff = F.min(when(~col("drawn") & (col("size") > 0), _sampling_key(seed))).alias(
        "cut"
    )
    cutoffs = stage(plan.groupBy("pool", "whole").agg(cutoff))
    before_cutoff = coalesce(_sampling_key(seed) < col("cut"), lit(True))
    sampled_after_cutoff = join_lookup(
        plan.filter("drawn").select("key", "pool"), cutoffs, ["pool"]
    ).filter(~before_cutoff)
    exceptions = stage(
        sampled_after_cutoff.groupBy("key").agg(collect_list("pool").alias("late"))
    )
    keyed_docs = join_findings(docs, exceptions).select(
        "*", _source_join_key("document.source")
    )
    joined = join_lookup(keyed_docs, cutoffs, ["pool"])
    has_words = col("document.text").rlike(WORD_PATTERN)
    is_sampled = before_cutoff & has_words | expr("array_contains(late, pool)")
    repeats = col("whole") + coalesce(is_sampled, lit(False)).cast("long")
    epochs = explode(when(repeats > 0, sequence(lit(1), repeats))).alias("epoch")
    return unpack_documents(joined.select("document", epochs), epoch=col("epoch"))
