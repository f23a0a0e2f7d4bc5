"""Train the models and store their outputs with the accompanying reports."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame

from forgelens.models.automation import classify_accounts
from forgelens.models.forecast import forecast_week
from forgelens.models.recommendations import recommend
from forgelens.models.segments import segment_contributors
from forgelens.sources.scratch import temporary_staging
from forgelens.sources.store import Store

log = logging.getLogger(__name__)

AUTOMATION_SCORES = "automation_scores"
AUTOMATION_QUALITY = "automation_quality"
SEGMENT_MEMBERS = "segment_members"
SEGMENT_CENTRES = "segment_centres"
VOLUME_FORECAST = "hourly_volume_forecast"
RECOMMENDATIONS = "repository_recommendations"


@temporary_staging()
def store_automation_scores(store: Store, silver: DataFrame, labels: DataFrame) -> None:
    """Store an automation score for every account, plus evaluation metrics for the holdout set."""
    result = classify_accounts(silver, labels)
    store.replace_results(
        {AUTOMATION_SCORES: result.scores, AUTOMATION_QUALITY: result.quality}
    )
    if log.isEnabledFor(logging.INFO):
        log.info("held-out accounts: %s", result.quality.first().asDict())


@temporary_staging()
def store_segments(store: Store, silver: DataFrame) -> None:
    """Assign regular contributors to segments, and store each segment's centroid and size."""
    result = segment_contributors(silver)
    store.replace_results(
        {SEGMENT_MEMBERS: result.members, SEGMENT_CENTRES: result.segments}
    )


@temporary_staging()
def store_forecast(store: Store, silver: DataFrame, start: datetime) -> None:
    """Store a forecast of hourly event volume for the week beginning at ``start``."""
    store.replace_results({VOLUME_FORECAST: forecast_week(silver, start)})


@temporary_staging()
def store_recommendations(store: Store, silver: DataFrame, cutoff: datetime) -> None:
    """Store repository recommendations for each person, based on activity before ``cutoff``."""
    store.replace_results({RECOMMENDATIONS: recommend(silver, cutoff)})
