"""A toxicity classifier: boosted trees over dense features, with isotonic calibration.

In addition to fixed word lists, it uses a lexicon of words and stems learned from the labels in
Spark. Examples are split into folds. Features use out-of-fold lexicons and calibration uses
out-of-fold predictions, so label leakage does not make either overconfident on unseen text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrow_udf,
    broadcast,
    col,
    concat,
    count_if,
    desc,
    explode,
    expr,
    left,
    length,
    lit,
    log,
    min_by,
    pmod,
    sqrt,
    struct,
    when,
    xxhash64,
)

from forgelens.llm.boosting import (
    BoostingParams,
    Forest,
    IsotonicCalibrator,
    fit_forest,
)
from forgelens.llm.tasks import iter_text_shards
from forgelens.llm.toxicity_features import (
    FEATURES,
    STEM_LENGTHS,
    WORD_END,
    Tokens,
    normalize_token,
    toxicity_features,
)
from forgelens.sources.literals import explode_rows
from forgelens.sources.scratch import stage, temporary_staging

NUM_FOLDS = 4
_SHARD_BYTES = 4 << 20

# A stem's weight is the log ratio of its toxic to non-toxic frequency, minus _CONFIDENCE_FACTOR
# standard errors. The lexicon only includes stems with a weight of at least _MIN_WEIGHT.
_CONFIDENCE_FACTOR = 2.5
_MIN_WEIGHT = 1.5


@dataclass(frozen=True)
class ToxicityModel:
    """Learned stem weights, one forest per fold, and a margin-to-probability calibrator."""

    lexicon: dict[str, float]
    forests: list[Forest]
    calibration: IsotonicCalibrator

    @classmethod
    def constant(cls, probability: float) -> ToxicityModel:
        return cls({}, [], IsotonicCalibrator(np.zeros(1), np.array([probability])))

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        features = toxicity_features(texts, self.lexicon)
        margins = sum(
            (forest.margins(features) for forest in self.forests),
            np.zeros(len(features)),
        )
        return self.calibration(margins / max(len(self.forests), 1))


def _with_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add each text's distinct ``words`` and its ``family``, a MinHash grouping near-duplicates."""
    for shard in iter_text_shards(batches, _SHARD_BYTES):
        tokens = Tokens.of(shard["text"])
        normalized = [normalize_token(token)[0] for token in tokens.spellings]
        encoded = pa.array(normalized, pa.string()).dictionary_encode()
        text_word_pairs = np.unique(
            tokens.text << 32 | encoded.indices.to_numpy()[tokens.spelling]
        )
        offsets = np.searchsorted(
            text_word_pairs >> 32, np.arange(len(shard) + 1)
        ).astype(np.int32)
        words = pa.ListArray.from_arrays(
            offsets, encoded.dictionary.take(text_word_pairs & 0xFFFFFFFF)
        )

        word_hashes = np.array(
            [xxhash.xxh64_intdigest(word.encode()) for word in normalized], np.uint64
        )
        word_hashes = word_hashes.view(np.int64)[tokens.spelling]
        shingles = word_hashes.copy()
        minhashes = np.full(len(shard), np.iinfo(np.int64).max)
        for step in range(1, 5):
            same_text = tokens.text[step:] == tokens.text[:-step]
            shingles[:-step] += word_hashes[step:] * same_text * (2 * step + 1)
        # Truncated shingles would group unrelated texts, so keep one only if it is the entire text.
        is_valid = np.diff(tokens.text, prepend=-1) != 0
        is_valid[:-4] |= same_text
        np.minimum.at(minhashes, tokens.text[is_valid], shingles[is_valid])
        enriched_shard = shard.append_column("words", words).append_column(
            "family", [minhashes]
        )
        yield from enriched_shard.to_batches()


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample labelled texts deterministically, deduplicate by family and label, and add ``fold``."""
    parsed_labels_df = labels.select(
        "doc_id", col("toxic").try_cast("double").alias("label")
    )
    valid_labels_df = parsed_labels_df.filter(col("label").isin(0, 1)).distinct()
    valid_labels_df = valid_labels_df.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sample_df = valid_labels_df.orderBy(xxhash64("doc_id"), "doc_id", "label").limit(
        max_examples
    )
    texts_df = docs.select("doc_id", "text").join(broadcast(sample_df), "doc_id")
    texts_df = texts_df.select("text", col("label").cast("int"))
    schema = "text string, label int, words array<string>, family long"
    representative = min_by(struct("text", "words"), xxhash64("text")).alias("example")
    deduplicated_df = (
        texts_df.mapInArrow(_with_words, schema)
        .groupBy("family", "label")
        .agg(representative)
    )
    fold = pmod(xxhash64("family"), lit(NUM_FOLDS)).alias("fold")
    return stage(
        deduplicated_df.select("family", "label", fold, "example.*"), codec="zstd"
    ).frame


def _learn_lexicons(examples_df: DataFrame, size: int) -> list[dict[str, float]]:
    """Return one out-of-fold lexicon per fold, followed by one learned from all folds.

    Lexicons average at most ``size`` entries. A prefix is included only if it has multiple
    continuations in toxic texts. A prefix seen in just one word there, such as ``mor`` in
    ``moron``, does not generalize to other words such as ``more``.
    """
    strata = {
        f"n{fold}_{label}": (fold, label)
        for fold in range(NUM_FOLDS)
        for label in (0, 1)
    }
    stratum_filters = {
        name: expr("fold = {} AND label = {}".format(*stratum))
        for name, stratum in strata.items()
    }
    word_count_aggs = [
        F.sum(when(condition, F.size("words"))).alias(name)
        for name, condition in stratum_filters.items()
    ]
    totals = examples_df.agg(*word_count_aggs).first()
    grouped_words = examples_df.select(
        "fold", "label", explode("words").alias("word")
    ).groupBy("word")
    prefixes = [when(length("word") >= n, left("word", lit(n))) for n in STEM_LENGTHS]
    stems = array_compact(array(concat("word", lit(WORD_END)), *prefixes))
    next_char = expr("substring(word, length(stem) + 1, 1)")

    def has_multiple_continuations(held_out_fold: int) -> Column:
        toxic_count = sum(
            col(f"n{fold}_1") for fold in range(NUM_FOLDS) if fold != held_out_fold
        )
        char_code = when(toxic_count > 0, F.ascii(next_char))
        return (F.min(char_code) < F.max(char_code)).alias(f"branches_{held_out_fold}")

    stem_counts_df = (
        grouped_words.agg(
            *[
                count_if(condition).alias(name)
                for name, condition in stratum_filters.items()
            ]
        )
        .select(explode(stems).alias("stem"), "word", *strata)
        .groupBy("stem")
        .agg(
            *[F.sum(name).alias(name) for name in strata],
            *map(has_multiple_continuations, range(NUM_FOLDS + 1)),
        )
    )

    def compute_weight(held_out_fold: int) -> Column:
        rates, variance = [], lit(0.0)
        for label in (0, 1):
            count_cols = [
                name
                for name, stratum in strata.items()
                if stratum[0] != held_out_fold and stratum[1] == label
            ]
            count = sum(map(col, count_cols))
            rates.append(
                (count + 0.5) / (sum(totals[name] or 0 for name in count_cols) + 1)
            )
            variance += 1 / (count + 1)
        has_support = (count > 1) & (
            col("stem").endswith(WORD_END) | col(f"branches_{held_out_fold}")
        )
        return when(
            has_support, log(rates[1] / rates[0]) - _CONFIDENCE_FACTOR * sqrt(variance)
        )

    weights = explode_rows(
        {"fold": fold, "weight": compute_weight(fold)} for fold in range(NUM_FOLDS + 1)
    )
    selected_stems_df = stem_counts_df.select("stem", weights).filter(
        col("weight") >= _MIN_WEIGHT
    )
    lexicons: list[dict[str, float]] = [{} for _ in range(NUM_FOLDS + 1)]
    for row in selected_stems_df.orderBy(desc("weight"), "stem", "fold").take(
        size * len(lexicons)
    ):
        lexicons[row.fold][row.stem] = row.weight
    return lexicons


def _featurize_batches(
    lexicons: list[dict[str, float]], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shard in iter_text_shards(batches, _SHARD_BYTES):
        for fold in range(NUM_FOLDS):
            fold_table = shard.filter(pc.field("fold") == fold)
            feature_matrix = toxicity_features(fold_table["text"], lexicons[fold])
            features = pa.array(list(feature_matrix), pa.list_(pa.float64()))
            yield from fold_table.drop_columns("text").append_column(
                "features", features
            ).to_batches()


@temporary_staging()
def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 30_000,
    lexicon_size: int = 1000,
    boosting: BoostingParams = BoostingParams(),
) -> ToxicityModel:
    """Train on at most ``max_examples`` documents whose ``toxic`` value in ``labels`` is 0 or 1.

    Features are derived from text only, and are collected to the driver without the texts. Other
    label values and null ids are ignored. Duplicate rows, duplicate texts and most near-duplicates
    count once, and a text with both labels counts for both classes. With fewer than two classes,
    the model always predicts the fraction of toxic labels, or 0 if there are no labels. Results
    are deterministic regardless of partitioning.
    """
    examples_df = _sample_examples(docs, labels, max_examples)
    *fold_lexicons, lexicon = _learn_lexicons(examples_df, lexicon_size)
    schema = "family long, label int, fold long, features array<double>"
    features_df = examples_df.drop("words").mapInArrow(
        partial(_featurize_batches, fold_lexicons), schema
    )
    table = features_df.orderBy("family", "label").limit(max_examples).toArrow()
    targets = table["label"].to_numpy()
    folds = table["fold"].to_numpy()
    if len(set(targets)) < 2:
        return ToxicityModel.constant(float(targets.any()))

    features = pc.list_flatten(table["features"]).to_numpy().reshape(-1, len(FEATURES))
    forests, margins = [], np.zeros(len(features))
    for fold in range(NUM_FOLDS):
        is_held_out = folds == fold
        forests.append(
            fit_forest(features[~is_held_out], targets[~is_held_out], boosting)
        )
        margins[is_held_out] = forests[-1].margins(features[is_held_out])
    return ToxicityModel(lexicon, forests, IsotonicCalibrator.fit(margins, targets))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` column with each document's toxicity probability, without a shuffle.

    Texts are never truncated, nulls are scored as empty, and identical texts get identical scores.
    An existing ``score`` column is overwritten and other columns are preserved. Empty input
    produces empty output.
    """

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        shards = iter_text_shards([pa.record_batch({"text": texts})], _SHARD_BYTES)
        return pa.array(
            np.concatenate([[], *(model.scores(shard["text"]) for shard in shards)])
        )

    return docs.withColumn("score", score("text"))
