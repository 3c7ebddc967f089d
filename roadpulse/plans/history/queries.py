"""Queries for batch KPIs and for hourly and daily traffic volume patterns."""

from pyspark.sql import DataFrame, SparkSession

from roadpulse.operators import history, patterns
from roadpulse.sources.tables import read_table


def zone_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the network's primary KPIs: total vehicles and mean occupancy per zone."""
    return history.zone_stats(read_table(spark, data_dir, "readings")).drop(
        "n_readings"
    )


def road_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean speed and reading count per road."""
    return history.road_speed(read_table(spark, data_dir, "readings"))


def congested_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return congested readings with all columns, so each can be traced back to its sensor."""
    return history.filter_congested_readings(read_table(spark, data_dir, "readings"))


def congestion_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time, location, speed and occupancy of every congested reading."""
    return history.congestion_report(read_table(spark, data_dir, "readings"))


def congestion_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of congested readings per zone, per road and per road type."""
    return history.compute_congestion_rates(read_table(spark, data_dir, "readings"))


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single-row summary of network-wide KPIs."""
    return history.summarize_network(read_table(spark, data_dir, "readings"))


def kpi_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all batch KPIs by day, zone and road type, including every subtotal."""
    return history.kpi_cube(read_table(spark, data_dir, "readings"))


def road_daily_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each road's hourly traffic profile for weekdays and weekends."""
    return patterns.build_daily_profile(read_table(spark, data_dir, "readings"))


def road_peak_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the busiest 60-minute window per road and day, with its peak hour factor."""
    return patterns.find_peak_hours(read_table(spark, data_dir, "readings"))


def zone_volume_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the day-over-day and week-over-week change in each zone's hourly volume."""
    return patterns.compute_volume_change(read_table(spark, data_dir, "readings"))
