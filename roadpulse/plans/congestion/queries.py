"""Queries that rank congested roads and track congestion over time and across the network."""

from pyspark.sql import DataFrame, SparkSession

from roadpulse.operators import congestion, network
from roadpulse.sources.tables import read_table


def top_congested_roads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five roads by congestion rate for each day."""
    return congestion.get_most_congested_roads(read_table(spark, data_dir, "readings"))


def approx_congestion_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find roads that each account for at least 0.5% of all congested readings."""
    return congestion.find_hotspots(read_table(spark, data_dir, "readings"))


def congestion_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each sensor's congestion episodes, with their severity and clearance time."""
    return congestion.find_episodes(read_table(spark, data_dir, "readings"))


def congestion_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster congestion that is contiguous in time and shares a road or zone."""
    return network.find_congestion_clusters(read_table(spark, data_dir, "readings"))


def co_congested_roads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find road pairs within a zone that tend to be congested in the same 15-minute windows."""
    return network.co_congested_roads(read_table(spark, data_dir, "readings"))


def sensor_road_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group roads whose statistics depend on shared sensors."""
    return network.find_road_groups(read_table(spark, data_dir, "readings"))
