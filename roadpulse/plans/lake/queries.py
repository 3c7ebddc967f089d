"""Queries that load, inspect and compact the raw zone, and refresh the analytics zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from roadpulse.functions.times import DAY, floor_time
from roadpulse.jobs import (
    analytics,
    end_to_end,
    incremental,
    raw_maintenance,
    recovery,
    scheduled,
)
from roadpulse.operators import batches, raw_files
from roadpulse.operators.generic.keyed import compute_global_aggregate
from roadpulse.schema import MEASURE_COLUMNS, SERIES_KEYS
from roadpulse.session import materialize, new_run_folder
from roadpulse.sources import raw_zone
from roadpulse.sources.folders import Load
from roadpulse.sources.tables import read_table, stream_table
from roadpulse.streaming import ingest


def land_raw_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write readings as JSON partitioned by date and hour, then read back per-partition stats."""
    raw_dir = new_run_folder(spark)
    readings = read_table(spark, data_dir, "readings")
    raw_zone.land_lines_by_time(readings, raw_dir, Load("readings"), origin=["seq"])
    landed = raw_zone.read_lines_by_time(spark, raw_dir, "seq bigint")
    return landed.groupBy(*raw_zone.TIME_PARTITION_COLUMNS).agg(
        count("*").alias("n_readings"),
        F.sum("vehicle_count").alias("total_vehicles"),
        F.min("seq").alias("min_seq"),
        F.max("seq").alias("max_seq"),
    )


def pack_json_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the raw zone with per-sensor JSON arrays of ten measurements and return them."""
    arrays = materialize(
        batches.pack_measurements(read_table(spark, data_dir, "sensor_measures"))
    )
    raw_zone.land_arrays(arrays, new_run_folder(spark), Load("backfill"))
    return arrays


def scan_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw files into typed rows, flagging invalid files and elements individually."""
    files = read_table(spark, data_dir, "raw_files")
    return raw_maintenance.scan_files(files, new_run_folder(spark)).drop(
        "rejected_text"
    )


def infer_raw_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every field found in the raw files with its inferred type."""
    return raw_files.infer_schema(read_table(spark, data_dir, "raw_files"))


def compact_raw_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and compact raw files into Parquet by day, returning input and output stats."""
    files = read_table(spark, data_dir, "raw_files")
    return raw_maintenance.compact_raw_zone(files, new_run_folder(spark))


def reconcile_topic_and_raw_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the topic with the raw zone, returning lost, pending and duplicated readings."""
    return raw_files.reconcile(
        read_table(spark, data_dir, "topic_messages"),
        read_table(spark, data_dir, "raw_files"),
    )


def repair_raw_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-ingest and return readings that were lost although their offsets were committed."""
    return recovery.repair_raw_zone(
        read_table(spark, data_dir, "topic_messages"),
        read_table(spark, data_dir, "offset_commits"),
        new_run_folder(spark),
        archived=read_table(spark, data_dir, "raw_files"),
    )


def fetch_batches_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic in batches of ten, fetch each batch by name and return the readings."""
    run_dir = new_run_folder(spark)
    topic = stream_table(spark, data_dir, "topic_messages")
    ingest.land_topic_in_arrays(
        topic, f"{run_dir}/raw", f"{run_dir}/job"
    ).awaitTermination()
    batch_names = raw_zone.read_manifest(spark, f"{run_dir}/raw").select("batch_name")
    return recovery.fetch_batches(batch_names, f"{run_dir}/raw").readings


def export_zone_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the zone table before and after adding the last day's files, returning both."""
    files = read_table(spark, data_dir, "raw_files")
    export_dir = new_run_folder(spark)
    is_earlier = col("written_at") < compute_global_aggregate(
        files, floor_time(F.max("written_at"), DAY)
    )

    def run_export(export_no: int, input_files: DataFrame) -> DataFrame:
        exported = analytics.export_zone_stats(input_files, export_dir)
        return materialize(exported.select(lit(export_no).alias("export_no"), "*"))

    exports = run_export(1, files.filter(is_earlier)).union(run_export(2, files))
    return exports.withColumnRenamed("zone", "zone_name")


def refresh_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the analytics zone from the raw files and return the written zone table."""
    files = read_table(spark, data_dir, "raw_files")
    return analytics.refresh_analytics(files, new_run_folder(spark)).zone_stats.drop(
        "n_readings"
    )


def scheduled_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Execute this hour's scheduled run (check, refresh, validate) and return its summary."""
    report = scheduled.scheduled_run(
        spark,
        lambda: read_table(spark, data_dir, "raw_files"),
        new_run_folder(spark),
        scheduled_at=datetime.now(UTC).replace(minute=0, second=0, microsecond=0),
        retry_delay=timedelta(0),
    )
    return report.drop("scheduled_at", "failure")


def end_to_end_zone_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process measurements through the topic and raw zone and return the resulting zone table."""
    measurements = read_table(spark, data_dir, "sensor_measures")
    return end_to_end.run_end_to_end(measurements, new_run_folder(spark))


def backfill_scheduled_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a zone table snapshot for each past scheduled run and return the history."""
    return incremental.backfill_runs(
        read_table(spark, data_dir, "readings"), new_run_folder(spark)
    )


def upsert_sensor_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's latest reading and the outcome of upserting the last day's data."""
    out_dir = new_run_folder(spark)
    earlier, last_day = _split_off_last_day(read_table(spark, data_dir, "readings"))
    incremental.upsert_sensor_state(earlier, out_dir)
    states = incremental.upsert_sensor_state(last_day, out_dir)
    return states.select(
        "sensor_id", "seq", "event_ts", *SERIES_KEYS, *MEASURE_COLUMNS, "outcome"
    )


def restate_late_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily zone statistics, flagging the dates rewritten by the last day's load."""
    out_dir = new_run_folder(spark)
    earlier, last_day = _split_off_last_day(read_table(spark, data_dir, "readings"))
    incremental.restate_days(earlier, out_dir, "earlier")
    return incremental.restate_days(last_day, out_dir, "last-day").select(
        "event_date",
        "zone_name",
        "n_readings",
        "total_vehicles",
        "avg_occupancy",
        (col("written_by") == "last-day").alias("rewritten"),
    )


def _split_off_last_day(readings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split readings into those received before the latest UTC day and those received on it."""
    is_earlier = col("received_at") < compute_global_aggregate(
        readings, floor_time(F.max("received_at"), DAY)
    )
    return readings.filter(is_earlier), readings.filter(~is_earlier)
