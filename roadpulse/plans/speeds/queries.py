"""Queries for per-road speed distributions and speed time series."""

from pyspark.sql import DataFrame, SparkSession

from roadpulse.operators import smoothing, speed_over_time, speed_spread
from roadpulse.sources.tables import read_table


def road_speed_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact speed percentiles and the planning time index per road."""
    return speed_spread.compute_speed_percentiles(
        read_table(spark, data_dir, "readings")
    )


def approx_speed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate speed percentiles per road and day in a single pass, without sorting."""
    return speed_spread.approximate_daily_percentiles(
        read_table(spark, data_dir, "readings")
    )


def speed_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings whose speed is an outlier for their road, hour and weekend flag."""
    return speed_spread.speed_anomalies(read_table(spark, data_dir, "readings"))


def rolling_road_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute road speed and volume over a trailing five-minute window for every reading."""
    return speed_over_time.rolling_road_speed(read_table(spark, data_dir, "readings"))


def time_in_speed_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time sensors spent in the red, yellow and green speed bands per road and day."""
    return speed_over_time.time_in_speed_band(read_table(spark, data_dir, "readings"))


def smoothed_series_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth each series' speed so that single readings don't cause spikes in charts or alerts."""
    return smoothing.smoothed_speed(read_table(spark, data_dir, "readings"))
