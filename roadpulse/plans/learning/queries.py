"""Queries that fit models to the readings. Predictive models use the latest day as the test set."""

from pyspark.sql import DataFrame, SparkSession

from roadpulse.jobs import learning
from roadpulse.models import hour_effects, incidents, speed_curves
from roadpulse.session import new_run_folder
from roadpulse.sources.tables import read_table


def speed_occupancy_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress speed on occupancy to estimate each road's free-flow speed and rate of slowdown."""
    return speed_curves.fit_speed_regressions(read_table(spark, data_dir, "readings"))


def learn_congestion_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each road's breakdown occupancy, for comparison with the fixed threshold of 50."""
    return speed_curves.find_breakdown_occupancy(
        read_table(spark, data_dir, "readings")
    )


def adjusted_road_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust speeds for hour-of-day effects so that roads can be compared."""
    return hour_effects.adjusted_road_speed(read_table(spark, data_dir, "readings"))


def forecast_zone_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return day-ahead forecasts of each zone's hourly volume alongside the actuals."""
    readings = read_table(spark, data_dir, "readings")
    return learning.publish_volume_forecast(readings, new_run_folder(spark))


def predict_next_hour_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each road's next-hour congestion probability alongside the actual outcome."""
    readings = read_table(spark, data_dir, "readings")
    return learning.publish_congestion_outlook(readings, new_run_folder(spark))


def cluster_road_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group roads into four clusters by daily profile, such as morning or evening peaks."""
    readings = read_table(spark, data_dir, "readings")
    return learning.publish_road_clusters(readings, new_run_folder(spark))


def estimate_missing_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing speeds from each reading's traffic load and label columns."""
    readings = read_table(spark, data_dir, "readings")
    return learning.publish_speed_estimates(readings, new_run_folder(spark))


def detect_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify jams by cause (incident, rush hour or sensor fault) and locate incident origins."""
    return incidents.classify_jams(read_table(spark, data_dir, "readings"))
