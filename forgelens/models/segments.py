"""Segments of contributors with a similar mix of event types, such as coders and stargazers."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, lit

from forgelens.functions import events as kinds
from forgelens.sources.scratch import stage

# Clustering features: each event type's share of the account's total events.
PROFILE_FEATURES = {
    "push_share": kinds.PUSH,
    "create_share": kinds.CREATE,
    "pull_request_share": kinds.PULL_REQUEST,
    "issue_share": kinds.ISSUE,
    "comment_share": kinds.ISSUE_COMMENT,
    "star_share": kinds.STAR,
}


@dataclass(frozen=True)
class SegmentationResult:
    """Each account's segment assignment, and each segment's size and centroid."""

    members: DataFrame
    segments: DataFrame


def segment_contributors(
    events: DataFrame, num_segments: int = 5, min_events: int = 5
) -> SegmentationResult:
    """Cluster the accounts with at least ``min_events`` events by k-means on their profiles."""
    count = F.count(lit(1))
    shares = {
        name: count_if(kinds.has_type(event_type)) / count
        for name, event_type in PROFILE_FEATURES.items()
    }
    profiles = stage(
        events.filter(col("actor_id").isNotNull())
        .groupBy("actor_id")
        .agg(
            count.alias("event_count"),
            *[share.alias(name) for name, share in shares.items()],
        )
        .filter(col("event_count") >= min_events)
    )
    assignments_df = profiles.frame.withColumn("segment", lit(0))
    if profiles.rows:
        assembler = VectorAssembler(
            inputCols=list(PROFILE_FEATURES), outputCol="features"
        )
        features_df = assembler.transform(profiles.frame)
        # The default solver fails when there are fewer distinct profiles than segments.
        kmeans = KMeans(
            k=num_segments, predictionCol="segment", solver="row", tol=1e-3, seed=1
        )
        assignments_df = kmeans.fit(features_df).transform(features_df)
    centroids_df = assignments_df.groupBy("segment").agg(
        count.alias("actors"), *[avg(name).alias(name) for name in PROFILE_FEATURES]
    )
    return SegmentationResult(
        assignments_df.select("actor_id", "event_count", "segment"), centroids_df
    )
