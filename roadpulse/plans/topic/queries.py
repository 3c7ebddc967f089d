"""Queries that publish to the message topic, consume from it and monitor its consumers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from roadpulse.operators import messages, offsets, readings
from roadpulse.schema import POSITION_COLUMNS, POSITION_SCHEMA, READING_FIELDS
from roadpulse.session import new_run_folder
from roadpulse.sources.raw_zone import read_lines, read_manifest
from roadpulse.sources.tables import read_table, stream_table
from roadpulse.sources.topic import FolderTopic
from roadpulse.streaming import ingest
from roadpulse.streaming.running import read_log


def conform_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform queued measurements to the reading schema and timestamp string format."""
    return readings.conform_readings(read_table(spark, data_dir, "sensor_measures"))


def publish_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish queued measurements as JSON messages keyed by sensor and return the messages."""
    topic = FolderTopic(new_run_folder(spark))
    topic.publish(
        messages.encode_measurements(read_table(spark, data_dir, "sensor_measures"))
    )
    return topic.read(spark).select(
        col("msg_offset").alias("measure_id"), "msg_key", "payload"
    )


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each message into a typed reading with a parsed timestamp, or flag it as rejected."""
    decoded = messages.decode_messages(read_table(spark, data_dir, "topic_messages"))
    return readings.with_event_ts(
        decoded.select(*POSITION_COLUMNS, "rejected", *READING_FIELDS)
    )


def decode_zero_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the bias in each zone's speed and congestion from zero-filling missing measures."""
    decoded = messages.decode_valid_messages(
        read_table(spark, data_dir, "topic_messages")
    )
    return messages.measure_zero_fill_bias(decoded)


def subscribe_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic from the earliest offset into a readings table and return the table."""
    job_dir = new_run_folder(spark)
    ingest.log_readings(
        stream_table(spark, data_dir, "topic_messages"), job_dir
    ).awaitTermination()
    return read_log(spark, job_dir)


def ingest_topic_to_raw_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into the raw zone, quarantine invalid messages and return the readings."""
    run_dir = new_run_folder(spark)
    topic = stream_table(spark, data_dir, "topic_messages")
    ingest.land_topic(topic, f"{run_dir}/raw", f"{run_dir}/job").awaitTermination()
    return read_lines(spark, f"{run_dir}/raw", POSITION_SCHEMA)


def ingest_ten_reading_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into the raw zone as arrays of ten readings and return the manifest."""
    run_dir = new_run_folder(spark)
    topic = stream_table(spark, data_dir, "topic_messages")
    ingest.land_topic_in_arrays(
        topic, f"{run_dir}/raw", f"{run_dir}/job"
    ).awaitTermination()
    return read_manifest(spark, f"{run_dir}/raw").drop("checksum", "location")


def resume_from_committed_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume the ingest consumer group from its committed offsets and return the messages read."""
    job_dir = new_run_folder(spark)
    topic = stream_table(spark, data_dir, "topic_messages")
    commits = read_table(spark, data_dir, "offset_commits")
    ingest.resume_group(topic, commits, job_dir).awaitTermination()
    return read_log(spark, job_dir).drop("appended_at")


def stream_drop_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into a table of deduplicated readings."""
    job_dir = new_run_folder(spark)
    ingest.drop_retries(
        stream_table(spark, data_dir, "topic_messages"), job_dir
    ).awaitTermination()
    return read_log(spark, job_dir)


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the offset lag and time lag per consumer group and partition."""
    return offsets.consumer_lag(
        read_table(spark, data_dir, "topic_messages"),
        read_table(spark, data_dir, "offset_commits"),
    )
