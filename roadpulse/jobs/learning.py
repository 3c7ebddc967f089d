"""Jobs that publish model outputs along with their evaluation metrics or summary tables."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame

from roadpulse.models import (
    congestion_outlook,
    road_profiles,
    speed_estimates,
    volume_forecast,
)
from roadpulse.sources.published import publish

_log = logging.getLogger(__name__)


def publish_volume_forecast(readings: DataFrame, out_dir: str) -> DataFrame:
    """Publish ``volume_forecast``, and its errors as ``volume_forecast_quality``."""
    forecasts = volume_forecast.forecast_last_day(readings)
    return _publish_with_metrics(
        forecasts, volume_forecast.forecast_errors, f"{out_dir}/volume_forecast"
    )


def publish_congestion_outlook(readings: DataFrame, out_dir: str) -> DataFrame:
    """Publish ``congestion_outlook``, and how well it ranks as ``congestion_outlook_quality``."""
    predictions = congestion_outlook.predict_last_day(readings)
    path = f"{out_dir}/congestion_outlook"
    return _publish_with_metrics(predictions, congestion_outlook.ranking_quality, path)


def publish_speed_estimates(readings: DataFrame, out_dir: str) -> DataFrame:
    """Publish ``speed_estimates``, and their error as ``speed_estimates_quality``."""
    estimates = speed_estimates.estimate_speeds(readings)
    return _publish_with_metrics(
        estimates, speed_estimates.estimate_errors, f"{out_dir}/speed_estimates"
    )


def publish_road_clusters(readings: DataFrame, out_dir: str) -> DataFrame:
    """Publish ``road_clusters``, with each cluster's mean daily profile in ``cluster_profiles``."""
    clusters = road_profiles.cluster_roads(readings)
    publish(clusters.profiles, f"{out_dir}/cluster_profiles")
    return publish(clusters.roads, f"{out_dir}/road_clusters")


def _publish_with_metrics(
    predictions: DataFrame, evaluate: Callable[[DataFrame], DataFrame], path: str
) -> DataFrame:
    published = publish(predictions, path)
    metrics = publish(evaluate(published), f"{path}_quality")
    _log.info("%s on its held-out day: %s", path, metrics.first().asDict())
    return published
