"""CLI commands for streaming jobs, run until stopped or, with ``--every once``, until caught up."""

from datetime import timedelta

from pyspark.sql import SparkSession

from roadpulse.operators.batches import BATCH_SIZE
from roadpulse.operators.messages import OFFSET_BITS
from roadpulse.operators.offsets import LANDING_GROUP
from roadpulse.sources.raw_zone import stream_raw_files
from roadpulse.sources.tables import read_with_schema, stream_with_schema
from roadpulse.sources.topic import open_topic
from roadpulse.streaming import alerts, current, windows
from roadpulse.streaming import ingest as consumers

Interval = timedelta | None
_DEFAULT_INTERVAL = current.REFRESH_INTERVAL


def subscribe(
    spark: SparkSession,
    topic: str,
    job: str,
    every: Interval = _DEFAULT_INTERVAL,
    offset_bits: int = OFFSET_BITS,
) -> None:
    """Decode the topic's messages into a readings table in the job's log directory."""
    messages = open_topic(topic).subscribe(spark)
    consumers.log_readings(messages, job, every, offset_bits).awaitTermination()


def ingest(
    spark: SparkSession,
    topic: str,
    raw: str,
    job: str,
    every: Interval = _DEFAULT_INTERVAL,
    by_time: bool = False,
) -> None:
    """Ingest the topic into the raw zone as JSON Lines, and quarantine invalid messages."""
    messages = open_topic(topic).subscribe(spark)
    consumers.land_topic(messages, raw, job, every, by_time).awaitTermination()


def ingest_arrays(
    spark: SparkSession,
    topic: str,
    raw: str,
    job: str,
    every: Interval = _DEFAULT_INTERVAL,
    size: int = BATCH_SIZE,
    arrays_per_file: int = 0,
) -> None:
    """Ingest the topic's readings into the raw zone as fixed-size JSON arrays."""
    messages = open_topic(topic).subscribe(spark)
    query = consumers.land_topic_in_arrays(
        messages, raw, job, every, size, arrays_per_file
    )
    query.awaitTermination()


def resume(
    spark: SparkSession,
    topic: str,
    commits: str,
    job: str,
    every: Interval = _DEFAULT_INTERVAL,
    group: str = LANDING_GROUP,
) -> None:
    """Resume consuming the topic from a consumer group's committed offsets."""
    messages = open_topic(topic).subscribe(spark)
    commit_log = read_with_schema(spark, commits, "offset_commits")
    consumers.resume_group(messages, commit_log, job, every, group).awaitTermination()


def drop_retries(
    spark: SparkSession,
    topic: str,
    job: str,
    every: Interval = _DEFAULT_INTERVAL,
    within: timedelta | None = None,
) -> None:
    """Deduplicate the topic's readings and append them to the job's log."""
    messages = open_topic(topic).subscribe(spark)
    if within is None:
        consumers.drop_retries(messages, job, every).awaitTermination()
    else:
        consumers.deduplicate_recent_messages(
            messages, job, within, every
        ).awaitTermination()


def keep_latest(
    spark: SparkSession, topic: str, job: str, every: Interval = _DEFAULT_INTERVAL
) -> None:
    """Maintain the latest measurements for each sensor, road and zone."""
    current.keep_latest(
        open_topic(topic).subscribe(spark), job, every
    ).awaitTermination()


def keep_road_speed(
    spark: SparkSession, raw: str, job: str, every: Interval = _DEFAULT_INTERVAL
) -> None:
    """Stream files from the raw zone and maintain the mean speed per road."""
    current.keep_road_speed(stream_raw_files(spark, raw), job, every).awaitTermination()


def follow_road_speed(
    spark: SparkSession, raw: str, job: str, every: Interval = _DEFAULT_INTERVAL
) -> None:
    """Maintain mean speed per road for large file counts, tracking files in a table, not memory."""
    if every is None:
        current.catch_up_road_speed(spark, raw, job)
    else:
        current.poll_road_speed(spark, raw, job, every).awaitTermination()


def live_kpis(
    spark: SparkSession, readings: str, job: str, every: Interval = _DEFAULT_INTERVAL
) -> None:
    """Continuously refresh the dashboard's aggregate panels."""
    current.refresh_live_kpis(
        stream_with_schema(spark, readings, "readings"), job, every
    ).awaitTermination()


def zone_windows(
    spark: SparkSession, readings: str, job: str, every: Interval = _DEFAULT_INTERVAL
) -> None:
    """Aggregate zone metrics over five-minute windows, and log late-arriving readings."""
    windows.zone_windows(
        stream_with_schema(spark, readings, "readings"), job, every
    ).awaitTermination()


def road_windows(
    spark: SparkSession, readings: str, job: str, every: Interval = _DEFAULT_INTERVAL
) -> None:
    """Aggregate road metrics over one-hour sliding windows."""
    stream = stream_with_schema(spark, readings, "readings")
    windows.sliding_road_speed(stream, job, every).awaitTermination()


def sessions(
    spark: SparkSession, readings: str, job: str, every: Interval = _DEFAULT_INTERVAL
) -> None:
    """Maintain a table of congestion sessions per road."""
    stream = stream_with_schema(spark, readings, "readings")
    windows.congestion_sessions(stream, job, every).awaitTermination()


def join_gauges(
    spark: SparkSession, samples: str, job: str, every: Interval = _DEFAULT_INTERVAL
) -> None:
    """Join the three gauge streams into one row per series and timestamp."""
    stream = stream_with_schema(spark, samples, "gauge_samples")
    windows.join_gauge_streams([stream], job, every).awaitTermination()


def congestion_alerts(
    spark: SparkSession, topic: str, job: str, every: Interval = _DEFAULT_INTERVAL
) -> None:
    """Log an alert for each congested reading."""
    alerts.alert_on_congestion(
        open_topic(topic).subscribe(spark), job, every
    ).awaitTermination()


def slowdown_alerts(
    spark: SparkSession,
    samples: str,
    readings: str,
    job: str,
    every: Interval = _DEFAULT_INTERVAL,
) -> None:
    """Log an alert for each speed below half the historical baseline for its road and hour."""
    stream = stream_with_schema(spark, samples, "gauge_samples")
    history = read_with_schema(spark, readings, "readings")
    alerts.alert_on_slowdowns(stream, history, job, every).awaitTermination()


def band_alerts(
    spark: SparkSession, readings: str, job: str, every: Interval = _DEFAULT_INTERVAL
) -> None:
    """Log an alert whenever a sensor's speed band changes."""
    stream = stream_with_schema(spark, readings, "readings")
    alerts.alert_on_band_changes(stream, job, every).awaitTermination()


COMMANDS = (
    subscribe,
    ingest,
    ingest_arrays,
    resume,
    drop_retries,
    keep_latest,
    keep_road_speed,
    follow_road_speed,
    live_kpis,
    zone_windows,
    road_windows,
    sessions,
    join_gauges,
    congestion_alerts,
    slowdown_alerts,
    band_alerts,
)
