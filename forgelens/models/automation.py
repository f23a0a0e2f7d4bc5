"""Recognizing automated accounts, also those whose login does not give them away."""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    exp,
    from_json,
    get,
    lit,
    log1p,
    lower,
    pmod,
    regexp_extract,
    try_divide,
    unix_seconds,
    when,
    xxhash64,
)

from forgelens.functions import events as kinds
from forgelens.functions.times import MINUTE, hour_of_day, is_weekend
from forgelens.operators.profiles import build_profiles
from forgelens.operators.sessions import slot_spans
from forgelens.sources.literals import create_literal_df
from forgelens.sources.scratch import stage

# One labelled account in this many is held out to judge the model.
HOLD_OUT = 5
THRESHOLD = 0.5

# Every ending of a login, such as "ci" in "build-ci", is hashed to one of this many features.
_SUFFIX_SLOTS = 1 << 12

_TYPE_SHARES = {
    "pushes": kinds.PUSH,
    "creations": kinds.CREATE,
    "pull_requests": kinds.PULL_REQUEST,
    "issues": kinds.ISSUE,
    "comments": kinds.ISSUE_COMMENT,
    "stars": kinds.STAR,
    "forks": kinds.FORK,
}


@dataclass(frozen=True)
class ClassificationResult:
    """A score for every account, and one row on how well the held-out accounts were scored."""

    scores: DataFrame
    quality: DataFrame


def account_features(events: DataFrame) -> DataFrame:
    """Numbers on what each account does, when and how fast, and the ``suffix`` of its login.

    Scheduled jobs start on the quarter hour, fire within seconds and ignore nights and weekends.
    """

    def share(part: str, whole: str) -> Column:
        return coalesce(col(part) / (col(whole) + 1), lit(0.0)).alias(part)

    rules = kinds.bot_rules()
    habits = {
        name: kinds.has_type(event_type) for name, event_type in _TYPE_SHARES.items()
    }
    habits["in_orgs"] = kinds.has_org()
    habits["on_weekends"] = is_weekend("created_at")
    habits["at_night"] = hour_of_day("created_at") < 6
    profiles = build_profiles(
        events,
        "actor_id",
        "actor_login",
        {**habits, **rules},
        {"repositories": col("repo_id")},
    )

    start = unix_seconds("started_at")
    end = unix_seconds("ended_at")
    pause = try_divide(end - start, col("event_count") - 1)
    bursts = {
        "on_schedule": pmod(start, lit(15 * MINUTE)) < MINUTE,
        "rapid": pause < MINUTE,
        "leisurely": pause >= MINUTE,
    }
    rhythm = (
        slot_spans(events)
        .groupBy("actor_id")
        .agg(
            count(lit(1)).alias("bursts"),
            *[count_if(condition).alias(name) for name, condition in bursts.items()],
        )
    )
    return profiles.join(rhythm, "actor_id", "left").select(
        "actor_id",
        regexp_extract(lower("actor_login"), r"[-_.]([a-z]+)$", 1).alias("suffix"),
        log1p("event_count").alias("volume"),
        log1p("repositories").alias("breadth"),
        *[share(name, "event_count") for name in habits],
        *[share(name, "bursts") for name in bursts],
        *[(col(name) > 0).cast("double").alias(name) for name in rules],
    )


def classify_accounts(events: DataFrame, labels: DataFrame) -> ClassificationResult:
    """Fit a logistic regression to the training accounts and score every account from 0 to 1.

    Until both classes have training examples, the login rule stands in for the model.
    """
    automated = col("automated")
    trains = col("role") == "train"
    role = (
        when(automated.isNull(), "unlabelled")
        .when(col("actor_id") % HOLD_OUT == 0, "test")
        .otherwise("train")
    )
    features = account_features(events)
    accounts = stage(
        features.join(labels, "actor_id", "left").withColumn("role", role),
        positives=count_if(trains & automated),
        negatives=count_if(trains & ~automated),
    )
    score = col("contains")
    if accounts.metrics["positives"] and accounts.metrics["negatives"]:
        numeric = [
            name for name in features.columns if name not in ("actor_id", "suffix")
        ]
        score = _fit_score_column(accounts.frame.filter(trains), numeric)

    score = F.round(score, 6).alias("score")
    scores = accounts.frame.select("actor_id", "role", "automated", score)
    scores = scores.withColumn("predicted", col("score") >= THRESHOLD)
    return ClassificationResult(
        scores.drop("automated"),
        _evaluate_classifier(scores.filter(col("role") == "test")),
    )


def _fit_score_column(examples: DataFrame, numeric: list[str]) -> Column:
    """The fitted model as a plain expression, so that scoring stays in generated code."""
    slot = pmod(xxhash64("suffix"), lit(_SUFFIX_SLOTS)).cast("int")
    examples = examples.withColumns(
        {"slot": slot, "label": col("automated").cast("double")}
    )
    endings = OneHotEncoder(inputCol="slot", outputCol="ending", dropLast=False).fit(
        examples
    )
    assembler = VectorAssembler(inputCols=[*numeric, "ending"], outputCol="features")
    training = assembler.transform(endings.transform(examples))
    model = LogisticRegression(regParam=0.02, maxIter=50, tol=1e-5).fit(training)
    weights = model.coefficients.toArray().tolist()
    by_slot = from_json(lit(json.dumps(weights[len(numeric) :])), "array<double>")
    start = model.intercept + coalesce(get(by_slot, slot), lit(0.0))
    terms = (col(name) * weight for name, weight in zip(numeric, weights))
    return 1 / (1 + exp(-sum(terms, start)))


def _evaluate_classifier(held_out: DataFrame) -> DataFrame:
    """The confusion matrix and, if both classes occur, the area under the ROC curve."""
    automated = col("automated")
    predicted = col("predicted")
    cells = {
        "true_positives": count_if(predicted & automated),
        "false_positives": count_if(predicted & ~automated),
        "false_negatives": count_if(~predicted & automated),
        "true_negatives": count_if(~predicted & ~automated),
    }
    judged = stage(held_out.select("score", "automated", "predicted"), **cells)
    matrix = {name: judged.metrics[name] for name in cells}
    area = None
    if 0 < matrix["true_positives"] + matrix["false_negatives"] < judged.rows:
        evaluator = BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0)
        area = evaluator.evaluate(
            judged.frame.withColumn("label", automated.cast("double"))
        )
    row = {name: lit(value).cast("long") for name, value in matrix.items()}
    return create_literal_df(
        held_out.sparkSession, [{**row, "roc_area": lit(area).cast("double")}]
    )
