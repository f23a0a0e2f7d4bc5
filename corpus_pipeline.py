"""Build a training mix from a raw corpus in five stages, materializing the output of each.

Each stage takes a session, the previous stage's output, and the data directory containing the
``labels`` and ``benchmark`` tables. All but the last preserve the input columns. Every stage
handles null texts and sources, duplicate rows, extra columns and empty input, and never truncates
long texts. Score, length, distance and containment thresholds are inclusive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size, struct, when

from forgelens.llm.decontamination import drop_contaminated
from forgelens.llm.line_dedup import remove_shared_lines
from forgelens.llm.mixing import cyclic_weights, mix_sources
from forgelens.llm.quality import drop_low_quality
from forgelens.llm.queries import MIN_QUALITY, SOURCE_WEIGHTS, read, train_quality_model
from forgelens.llm.simhash import drop_near_duplicates
from forgelens.sources.scratch import new_scratch_path, temporary_staging


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Without labels, all are kept."""
    return drop_low_quality(docs, train_quality_model(spark, docs, sf_dir), MIN_QUALITY)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in an earlier document, and drop documents left blank as a result.

    Texts that were already null or blank are unchanged. ``n_chars`` is updated for modified texts.
    """
    packed_df = docs.select("doc_id", "text", struct("*").alias("document"))
    is_modified = size("removed_lines") > 0
    deduped_df = remove_shared_lines(packed_df).filter(
        ~is_modified | col("text").rlike(r"\S")
    )
    document = col("document").withField("text", col("text"))
    if "n_chars" in docs.columns:
        length = when(is_modified, F.length("text")).otherwise(col("document.n_chars"))
        document = document.withField(
            "n_chars", length.cast(docs.schema["n_chars"].dataType)
        )
    return deduped_df.select(document.alias("document")).select("document.*")


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each SimHash cluster. Null and blank texts form one cluster.

    Documents that had lines removed are also compared on their original text.
    """
    originals = read(spark, sf_dir, "documents")
    return drop_near_duplicates(
        docs, shingle_words=4, max_distance=4, originals=originals
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least 80% of a benchmark item's five-word shingles."""
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the source weights, adding an ``epoch`` column."""
    return mix_sources(docs, cyclic_weights(docs, SOURCE_WEIGHTS))


STAGES = [
    ("quality", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("decontamination", decontaminate),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each result to shared scratch storage."""
    docs = read(spark, sf_dir, "documents")
    scratch_dir = new_scratch_path(spark, "corpus")
    for name, transform in STAGES:
        with temporary_staging():
            output_df = transform(spark, docs, sf_dir)
            output_df.write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.schema(output_df.schema).parquet(f"{scratch_dir}/{name}")
    return docs
