"""Streaming jobs that maintain tables of current values. State is bounded to one row per key."""

from collections.abc import Callable, Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from roadpulse.operators import history, live
from roadpulse.operators.generic.keyed import latest
from roadpulse.operators.messages import decode_valid_messages
from roadpulse.operators.raw_files import file_readings
from roadpulse.operators.readings import filter_timed_readings
from roadpulse.operators.snapshots import series_snapshot
from roadpulse.operators.totals import merge_aggregates_sql, compute_totals
from roadpulse.schema import (
    PLACEMENT_KEYS,
    MEASURE_COLUMNS,
    POSITION_COLUMNS,
    SERIES_KEYS,
)
from roadpulse.sources.folders import Load
from roadpulse.sources.ledger import iter_new_file_loads
from roadpulse.sources.published import MergeSpec, PublishedTable
from roadpulse.sources.raw_zone import list_raw_files, open_raw_files
from roadpulse.streaming.running import (
    for_each_load,
    run_periodically,
    open_result_table,
)

REFRESH_INTERVAL = timedelta(seconds=5)
FILES_PER_LOAD = 100_000
LIVE_KPIS = ("congested", "zone_vehicles", "zone_share", "road_type_speed", "top_roads")


def keep_latest(
    messages: DataFrame, job_dir: str, every: timedelta | None = None
) -> StreamingQuery:
    """Maintain the latest reading per sensor, road and zone, by event time then topic position."""
    latest_readings = latest(
        filter_timed_readings(decode_valid_messages(messages)),
        PLACEMENT_KEYS,
        ["event_ts", *POSITION_COLUMNS],
        MEASURE_COLUMNS,
    )
    latest_readings = latest_readings.select(
        *PLACEMENT_KEYS, *POSITION_COLUMNS, "event_ts", *MEASURE_COLUMNS
    )
    upsert_batch = _make_upsert_sink(
        open_result_table(messages.sparkSession, job_dir), PLACEMENT_KEYS
    )
    return for_each_load(latest_readings, upsert_batch, job_dir, every, mode="update")


def keep_road_speed(
    files: DataFrame, job_dir: str, every: timedelta | None = None
) -> StreamingQuery:
    """Maintain each road's mean speed over all raw files seen so far."""
    road_speeds = history.road_speed(file_readings(files))
    upsert_batch = _make_upsert_sink(
        open_result_table(files.sparkSession, job_dir), ["road_id"]
    )
    return for_each_load(road_speeds, upsert_batch, job_dir, every, mode="update")


def poll_road_speed(
    spark: SparkSession, raw_dir: str, job_dir: str, every: timedelta = REFRESH_INTERVAL
) -> StreamingQuery:
    """Maintain road speeds like ``keep_road_speed``, for an unbounded number of small raw files.

    A file stream keeps every path that it has seen in memory. This job instead calls
    ``catch_up_road_speed`` on each trigger, and keeps no paths in memory between triggers.
    """
    return run_periodically(
        spark, partial(catch_up_road_speed, spark, raw_dir, job_dir), job_dir, every
    )


def catch_up_road_speed(
    spark: SparkSession,
    raw_dir: str,
    job_dir: str,
    files_per_load: int = FILES_PER_LOAD,
) -> None:
    """Append per-road totals for the files not yet in the job's ledger, regardless of their age.

    The table's totals include the columns of ``history.road_speed``.
    """
    table = open_result_table(spark, job_dir)
    ledger = PublishedTable(spark, f"{job_dir}/ledger")
    for new_files, load in iter_new_file_loads(
        list_raw_files(spark, raw_dir), table, ledger, files_per_load
    ):
        readings = file_readings(open_raw_files(spark, raw_dir, new_files))
        road_totals = compute_totals(readings, "road_id", event_count=count("road_id"))
        table.append(
            road_totals,
            MergeSpec(["road_id"], merge_aggregates_sql("event_count")),
            load,
        )


def refresh_live_kpis(
    readings: DataFrame, job_dir: str, every: timedelta | None = REFRESH_INTERVAL
) -> StreamingQuery:
    """Overwrite the dashboard's aggregate panels whenever new readings arrive.

    Spark can't chain a second aggregation onto a stream of latest values. Changed series are
    instead upserted into a snapshot table, and each refresh computes the panels from the full
    snapshot as a batch.
    """
    spark = readings.sparkSession
    snapshot = PublishedTable(spark, f"{job_dir}/snapshot")
    kpis = open_result_table(spark, job_dir)
    upsert_batch = _make_upsert_sink(snapshot, SERIES_KEYS)

    def process_batch(updates: DataFrame, load: Load) -> None:
        upsert_batch(updates, load)
        panels = live.compute_panel_values(snapshot.read(), LIVE_KPIS)
        kpis.replace(panels.withColumnRenamed("panel", "kpi"))

    return for_each_load(
        series_snapshot(readings), process_batch, job_dir, every, mode="update"
    )


def _make_upsert_sink(
    table: PublishedTable, keys: Sequence[str]
) -> Callable[[DataFrame, Load], None]:
    """Create a sink that appends an aggregation's updated rows; readers get the latest per key.

    A replayed micro-batch is written again. The write is idempotent, and the batch has to be
    computed anyway for Spark to commit its state.
    """
    return lambda updates, _: table.append(updates.hint("rebalance"), MergeSpec(keys))
