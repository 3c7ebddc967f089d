"""Queries for the current dashboard state and for historical replays of it."""

from pyspark.sql import DataFrame, SparkSession

from roadpulse.jobs import dashboard
from roadpulse.operators import gauges, live, replay, snapshots
from roadpulse.session import new_run_folder
from roadpulse.sources.tables import read_table


def latest_per_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest measures per sensor, road and zone."""
    return snapshots.get_latest_per_placement(read_table(spark, data_dir, "readings"))


def series_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current measures per road, zone and road type, with their colour bands."""
    return snapshots.with_bands(_read_snapshot(spark, data_dir))


def metrics_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each series' current measures into three named gauges, covering all sensors."""
    return snapshots.as_gauges(_read_snapshot(spark, data_dir))


def first_registered_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' current measures, using only the first sensor that reported it."""
    return snapshots.first_registered_snapshot(read_table(spark, data_dir, "readings"))


def export_gauges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return three gauges per series, sourced from its first registered sensor."""
    return dashboard.export_gauges(
        read_table(spark, data_dir, "readings"), new_run_folder(spark)
    )


def hidden_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sensors that the gauge export omits or labels with a stale road type."""
    return snapshots.hidden_holders(read_table(spark, data_dir, "readings"))


def live_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all seven dashboard panels from one consistent snapshot and return their values."""
    return dashboard.publish_dashboard(
        _read_snapshot(spark, data_dir), new_run_folder(spark)
    )


def live_congestion_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the current congested series count and status label, per zone and network-wide."""
    return live.compute_congestion_status(_read_snapshot(spark, data_dir))


def live_zone_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's current vehicle count and its percentage of the total."""
    return live.zone_share(_read_snapshot(spark, data_dir))


def live_road_type_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean current speed per road type."""
    return live.road_type_speed(_read_snapshot(spark, data_dir))


def top_roads_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the five busiest series with their ranks, colours and total."""
    return dashboard.publish_top_roads(
        _read_snapshot(spark, data_dir), new_run_folder(spark)
    )


def live_versus_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each road's current speed and volume with its full history."""
    return live.live_versus_history(read_table(spark, data_dir, "readings"))


def sample_and_hold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the last five minutes of readings to simulate a two-second scrape interval."""
    return replay.sample_and_hold(read_table(spark, data_dir, "readings"))


def replay_congestion_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the last five minutes' congestion count from readings, at two-second intervals."""
    resampled = replay.sample_and_hold(read_table(spark, data_dir, "readings"))
    return gauges.compute_status_over_time(replay.as_gauge_samples(resampled))


def replay_hourly_zone_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each zone's live KPIs as of every hour boundary in the history."""
    return replay.replay_zone_kpis(read_table(spark, data_dir, "readings"))


def held_series_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-series legend statistics, weighted by how long each reading stayed current."""
    return replay.held_series_summary(read_table(spark, data_dir, "readings"))


def _read_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshots.series_snapshot(read_table(spark, data_dir, "readings"))
