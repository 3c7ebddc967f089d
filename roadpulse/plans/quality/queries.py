"""Queries that detect invalid readings and faulty sensors."""

from pyspark.sql import DataFrame, SparkSession

from roadpulse.jobs.quality import count_active_sensors, screen_readings
from roadpulse.operators import quality, sensors
from roadpulse.session import new_run_folder
from roadpulse.sources.tables import read_table


def quarantine_bad_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split readings into clean and quarantine tables, returning the quarantined rows' flags."""
    result = screen_readings(
        read_table(spark, data_dir, "readings"), new_run_folder(spark)
    )
    return result.quarantine.select("seq", *quality.QUALITY_FLAGS)


def deduplicate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by sensor and timestamp, dropping copies and retries and keeping corrections."""
    return quality.deduplicate(read_table(spark, data_dir, "readings"))


def zone_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map zone name variants, which fragment a zone's statistics, to the most common spelling."""
    return quality.build_zone_name_mapping(read_table(spark, data_dir, "readings"))


def sensor_label_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an effective-dated history of each sensor's reported road, zone and road type."""
    return sensors.build_label_history(read_table(spark, data_dir, "readings"))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure late and out-of-order arrivals per sensor, to help tune the allowed lateness."""
    return sensors.compute_lateness(read_table(spark, data_dir, "readings"))


def sensor_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of over two hours in each sensor's readings, including ongoing outages."""
    return sensors.find_outages(read_table(spark, data_dir, "readings"))


def stuck_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which a sensor repeated the same values for all three measures."""
    return sensors.find_frozen_periods(read_table(spark, data_dir, "readings"))


def approx_active_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of active sensors per zone and day, including rollups."""
    return count_active_sensors(
        read_table(spark, data_dir, "readings"), new_run_folder(spark)
    )
