"""Queries that run a streaming job on all available input and return its result table or log."""

from pyspark.sql import DataFrame, SparkSession

from roadpulse.session import new_run_folder
from roadpulse.sources.tables import read_table, stream_table
from roadpulse.streaming import alerts, current, windows
from roadpulse.streaming.running import read_log, open_result_table


def stream_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest measures per sensor, road and zone from the topic."""
    job_dir = new_run_folder(spark)
    current.keep_latest(
        stream_table(spark, data_dir, "topic_messages"), job_dir
    ).awaitTermination()
    return open_result_table(spark, job_dir).read()


def stream_live_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the dashboard's aggregate panels from the stream of readings."""
    job_dir = new_run_folder(spark)
    readings = stream_table(spark, data_dir, "readings")
    current.refresh_live_kpis(readings, job_dir, every=None).awaitTermination()
    return open_result_table(spark, job_dir).read()


def stream_raw_road_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the mean speed per road as raw files arrive."""
    job_dir = new_run_folder(spark)
    current.keep_road_speed(
        stream_table(spark, data_dir, "raw_files"), job_dir
    ).awaitTermination()
    return open_result_table(spark, job_dir).read()


def stream_zone_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five-minute zone KPIs, counting readings over ten minutes late separately."""
    job_dir = new_run_folder(spark)
    windows.zone_windows(
        stream_table(spark, data_dir, "readings"), job_dir
    ).awaitTermination()
    cols = (
        "zone_name",
        "window_start",
        "n_readings",
        "n_late",
        "total_vehicles",
        "avg_occupancy",
    )
    return open_result_table(spark, job_dir).read().select(*cols)


def stream_sliding_road_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-road speed and congestion rate in one-hour windows sliding every 15 minutes."""
    job_dir = new_run_folder(spark)
    windows.sliding_road_speed(
        stream_table(spark, data_dir, "readings"), job_dir
    ).awaitTermination()
    cols = ("road_id", "window_start", "n_readings", "avg_speed", "congestion_rate")
    return open_result_table(spark, job_dir).read().select(*cols)


def stream_congestion_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize congested readings per road, merging sessions that a late reading connects."""
    job_dir = new_run_folder(spark)
    windows.congestion_sessions(
        stream_table(spark, data_dir, "readings"), job_dir
    ).awaitTermination()
    return open_result_table(spark, job_dir).read().drop("day")


def stream_join_gauges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the three gauge streams into one row per series and timestamp, keeping partial rows."""
    job_dir = new_run_folder(spark)
    samples = stream_table(spark, data_dir, "gauge_samples")
    windows.join_gauge_streams([samples], job_dir).awaitTermination()
    return open_result_table(spark, job_dir).read().drop("slot")


def stream_congestion_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each congested reading as its message arrives."""
    job_dir = new_run_folder(spark)
    topic = stream_table(spark, data_dir, "topic_messages")
    alerts.alert_on_congestion(topic, job_dir).awaitTermination()
    return read_log(spark, job_dir)


def stream_slowdown_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each speed sample below half the baseline for its road and hour."""
    job_dir = new_run_folder(spark)
    samples = stream_table(spark, data_dir, "gauge_samples")
    history = read_table(spark, data_dir, "readings")
    alerts.alert_on_slowdowns(samples, history, job_dir).awaitTermination()
    return read_log(spark, job_dir)


def stream_band_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert whenever a sensor's speed moves into a different colour band."""
    job_dir = new_run_folder(spark)
    alerts.alert_on_band_changes(
        stream_table(spark, data_dir, "readings"), job_dir
    ).awaitTermination()
    return read_log(spark, job_dir)
