"""Streaming jobs that append alerts to a log as the triggering readings arrive."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from roadpulse.operators import band_changes, history, speed_spread
from roadpulse.operators.messages import decode_valid_messages
from roadpulse.schema import MEASURE_COLUMNS, POSITION_COLUMNS
from roadpulse.sources.folders import Folder, Load
from roadpulse.sources.published import PublishedTable
from roadpulse.streaming.running import (
    append_to_log,
    for_each_load,
    log_path,
    open_result_table,
)


def alert_on_congestion(
    messages: DataFrame, job_dir: str, every: timedelta | None = None
) -> StreamingQuery:
    """Log every congested reading with its partition and offset. Invalid messages are skipped."""
    alerts = history.filter_congested_readings(decode_valid_messages(messages))
    return append_to_log(
        alerts.select(*POSITION_COLUMNS, *history.REPORT_COLUMNS), job_dir, every
    )


def alert_on_slowdowns(
    samples: DataFrame,
    past_readings: DataFrame,
    job_dir: str,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Log every speed sample below half of its road's baseline speed for that hour.

    Baselines are computed from ``past_readings`` and stored when the job first starts, so
    micro-batches and restarts don't rescan the history.
    """
    baseline = PublishedTable(samples.sparkSession, f"{job_dir}/usual_speeds")
    if not baseline.exists():
        baseline.replace(speed_spread.usual_speeds(past_readings))
    return append_to_log(
        speed_spread.detect_slowdowns(samples, baseline.read()), job_dir, every
    )


def alert_on_band_changes(
    readings: DataFrame, job_dir: str, every: timedelta | None = None
) -> StreamingQuery:
    """Log each change of a sensor's speed band. A sensor's rows must arrive in ``seq`` order.

    The job's table holds each sensor's current band, and is written after the log.
    """
    spark = readings.sparkSession
    log = Folder(spark, log_path(job_dir))
    band_table = open_result_table(spark, job_dir)

    def process_batch(batch: DataFrame, load: Load) -> None:
        if band_table.includes(load):
            return
        bands = band_changes.track_bands(
            batch, band_table.read() if band_table.exists() else None
        )
        log.add_load(load, bands.changes.write.parquet)
        band_table.replace(bands.current, load)

    speeds = readings.select("seq", "sensor_id", "event_time", *MEASURE_COLUMNS)
    return for_each_load(speeds, process_batch, job_dir, every)
