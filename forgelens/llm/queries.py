"""Queries that run each operator on a full table in a data directory with production parameters."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    crc32,
    expr,
    floor,
    get,
    lit,
    lower,
    lpad,
    posexplode_outer,
    sha2,
    size,
    transform,
    try_add,
    try_multiply,
    try_subtract,
    zip_with,
)

from forgelens.llm.decontamination import find_contamination
from forgelens.llm.embedding_dedup import embedding_components
from forgelens.llm.lexical_search import search
from forgelens.llm.line_dedup import remove_shared_lines
from forgelens.llm.mixing import cyclic_weights, plan_mix
from forgelens.llm.quality import QualityModel, fit_quality, score_quality
from forgelens.llm.secret_scan import PATTERN_KINDS, scan_secrets, span_list
from forgelens.llm.simhash import simhash_components
from forgelens.llm.site_templates import extract_main_text
from forgelens.llm.suffix_dedup import remove_repeated_passages
from forgelens.llm.surrogates import replace_personal_data
from forgelens.llm.toxicity import fit_toxicity, score_toxicity
from forgelens.llm.whitening import fit_whitening, is_finite_vector, whiten
from forgelens.sources.datasets import table_path

log = logging.getLogger(__name__)

MIN_QUALITY = 0.3
MIN_TOXICITY = 0.5
SOURCE_WEIGHTS = (5, 2, 1)

# Embeddings are quantised to an integer grid before whitening so that their sums are exact.
GRID_STEPS, GRID_ORIGIN = 64, 1_000_000

# Spark redacts config values from logs when the key contains "secret".
SURROGATE_SECRET_SETTING = "spark.forgelens.surrogateSecret"
# Public placeholder for trying out the query. Set the config key above for real data.
SAMPLE_SURROGATE_SECRET = "sample key, not for real data"


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(table_path(data_dir, table_name))


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout set used to evaluate the classifier."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0


def train_quality_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> QualityModel:
    """Train the quality classifier on the data directory's labels, excluding the holdout set."""
    return fit_quality(docs, read(spark, data_dir, "labels").filter(~is_held_out()))


def pii_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each document's PII with surrogates and report their positions."""
    secret = spark.conf.get(SURROGATE_SECRET_SETTING, SAMPLE_SURROGATE_SECRET)
    if secret == SAMPLE_SURROGATE_SECRET:
        log.warning(
            "%s is not set, so anyone can undo these surrogates",
            SURROGATE_SECRET_SETTING,
        )
    replaced = replace_personal_data(
        read(spark, data_dir, "documents"), secret.encode()
    )
    count = size("surrogates").cast("long").alias("n_replaced")
    return replaced.select("doc_id", "text", count, "surrogates")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, maximum containment and benchmark matches."""
    docs = read(spark, data_dir, "documents")
    items = read(spark, data_dir, "benchmark")
    return find_contamination(docs, items).selectExpr(
        "doc_id",
        "size(matches) > 0 AS contaminated",
        "coalesce(array_max(matches.containment), 0D) AS containment",
        "matches",
    )


def aligned_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the blocks of lines that each document shares with an earlier one."""
    deduplicated = remove_shared_lines(read(spark, data_dir, "documents"))
    count = size("removed_lines").cast("long").alias("n_removed")
    return deduplicated.select("doc_id", "text", count, "removed_lines")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count for a corpus-sized mix of at most three epochs."""
    docs = read(spark, data_dir, "documents")
    return plan_mix(docs, cyclic_weights(docs, SOURCE_WEIGHTS))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure passages of 50+ bytes repeated from earlier documents and hash the remaining text."""
    return remove_repeated_passages(read(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "cast(size(spans) AS long) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the first document in its connected component.

    Documents are linked when their Hamming distance is at most four.
    """
    components = simhash_components(read(spark, data_dir, "documents"))
    return components.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's main text, removing site template boilerplate."""
    texts = extract_main_text(read(spark, data_dir, "pages"))
    length = F.length("text").cast("long").alias("n_chars")
    return texts.select("page_id", "url", "text", length, "template_blocks")


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links (cosine >= 0.9) and its connected component's first vector."""
    return embedding_components(read(spark, data_dir, "embeddings"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and prediction, training on 80% of the labels."""
    docs = read(spark, data_dir, "documents")
    scored = score_quality(docs, train_quality_model(spark, docs, data_dir))
    predicted = (col("score") >= MIN_QUALITY).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the pattern-based matches.

    Pattern-based spans cover the whole match, so an assignment's span starts at its keyword.
    """
    secrets = col("secrets")
    counts = [
        size(expr(f"filter(secrets, s -> s.kind = '{kind}')"))
        .cast("long")
        .alias(f"n_{kind}")
        for kind in PATTERN_KINDS
    ]
    pattern_matches = F.filter(secrets, lambda secret: secret.kind.isin(*PATTERN_KINDS))
    return scan_secrets(
        read(spark, data_dir, "documents"), whole_assignments=True
    ).select(
        "doc_id",
        *counts,
        sha2(span_list(pattern_matches), 256).alias("base_sha256"),
        span_list(secrets).alias("spans"),
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each vector onto the top 16 principal components, scaled to unit variance.

    The components are fitted on distinct vectors. ``deviation`` is the squared distance from the
    mean times the squared count, or null on 64-bit overflow.
    """
    vectors = read(spark, data_dir, "embeddings").filter(is_finite_vector("embedding"))
    quantized = transform(
        "embedding",
        lambda c: try_add(floor(c.cast("double") * GRID_STEPS), lit(GRID_ORIGIN)),
    )
    points = vectors.select("vec_id", quantized.alias("embedding"))
    model = fit_whitening(points.select("embedding").distinct(), components=16)
    count = lit(model.count).cast("long")
    sums = lit(model.sums.tolist())
    diffs = zip_with(
        "embedding",
        sums,
        lambda x, s: try_subtract(try_multiply(count, x), s.try_cast("long")),
    )
    deviation = aggregate(
        diffs,
        lit(0).cast("long"),
        lambda acc, diff: try_add(acc, try_multiply(diff, diff)),
    )
    whitened = whiten(points.withColumn("deviation", deviation), model)
    explained = lit(model.explained.tolist()).cast("array<double>")
    # A non-outer explode would make Spark filter on the projection first, computing it twice.
    exploded = whitened.select("vec_id", "deviation", posexplode_outer("whitened"))
    return exploded.dropna(subset="pos").select(
        "vec_id",
        (col("pos") + 1).alias("component"),
        count.alias("n"),
        "deviation",
        col("col").alias("whitened"),
        get(explained, "pos").alias("explained"),
        lit(model.identity_error).alias("identity_error"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and prediction, training on 80% of the labels."""
    docs = read(spark, data_dir, "documents")
    model = fit_toxicity(docs, read(spark, data_dir, "labels").filter(~is_held_out()))
    predicted = (col("score") >= MIN_TOXICITY).cast("int").alias("predicted")
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def ranked_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 documents by BM25 score for each benchmark item."""
    return search(
        read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")
    )
