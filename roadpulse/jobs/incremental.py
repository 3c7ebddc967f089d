"""Jobs that update tables incrementally, without reprocessing earlier input.

An interrupted load leaves the previous table version readable and is safe to retry.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from roadpulse.functions.times import utc_date
from roadpulse.jobs.raw_maintenance import compact_raw_zone
from roadpulse.operators.generic.keyed import broadcast_if_small
from roadpulse.operators.patterns import compute_zone_stats_by_run
from roadpulse.operators.raw_files import file_readings
from roadpulse.operators.readings import filter_timed_readings
from roadpulse.operators.sensors import get_latest_sensor_states, upsert_states
from roadpulse.operators.totals import (
    merge_aggregates,
    combine_totals,
    compute_totals,
    with_indicators,
)
from roadpulse.session import materialize
from roadpulse.sources.folders import Load
from roadpulse.sources.ledger import iter_new_file_loads
from roadpulse.sources.published import PublishedTable
from roadpulse.sources.raw_zone import list_raw_files, open_raw_files, read_raw_files

RUNNING_ZONE_TABLE = "running_zone_stats"
MERGED_FILES = "merged_files"
COMPACTED_FILES = "compacted_files"
SENSOR_TABLE = "sensor_state"
DAILY_ZONE_TABLE = "daily_zone_stats"
RUN_HISTORY_TABLE = "zone_stats_history"


def merge_new_files(files: DataFrame, out_dir: str) -> DataFrame:
    """Merge unprocessed raw ``files`` into the zone statistics and return the updated table.

    ``new_readings`` counts the readings added by the most recent merge that found new files.
    """
    return _merge(
        files.select("file_name"),
        lambda names: _filter_files_by_name(files, names),
        out_dir,
    )


def merge_new_folder_files(
    spark: SparkSession, raw_dir: str, out_dir: str
) -> DataFrame:
    """Merge files from ``raw_dir`` as in ``merge_new_files``, reading only unprocessed files."""
    is_first = not PublishedTable(spark, f"{out_dir}/{RUNNING_ZONE_TABLE}").exists()
    return _merge(
        list_raw_files(spark, raw_dir), partial(_open, raw_dir, is_first), out_dir
    )


def compact_new_folder_files(
    spark: SparkSession, raw_dir: str, out_dir: str
) -> DataFrame:
    """Run ``compact_raw_zone`` on the files in ``raw_dir`` that have not been compacted yet."""
    ledger = PublishedTable(spark, f"{out_dir}/{COMPACTED_FILES}")
    names = list_raw_files(spark, raw_dir)
    is_first = not ledger.exists()
    new_names = materialize(
        names if is_first else names.join(ledger.read(), "file_name", "anti")
    )
    report = compact_raw_zone(_open(raw_dir, is_first, new_names), out_dir)
    ledger.append(new_names)
    return report


def _open(raw_dir: str, is_first: bool, names: DataFrame) -> DataFrame:
    # Every file is new on the initial load, so one listing is cheaper than per-file lookups.
    if is_first:
        return _filter_files_by_name(read_raw_files(names.sparkSession, raw_dir), names)
    return open_raw_files(names.sparkSession, raw_dir, names)


def _filter_files_by_name(files: DataFrame, names: DataFrame) -> DataFrame:
    return files.join(broadcast_if_small(names), "file_name", "semi")


def _merge(
    names: DataFrame, open_files: Callable[[DataFrame], DataFrame], out_dir: str
) -> DataFrame:
    table = PublishedTable(names.sparkSession, f"{out_dir}/{RUNNING_ZONE_TABLE}")
    ledger = PublishedTable(names.sparkSession, f"{out_dir}/{MERGED_FILES}")

    def merge_zone_totals(existing: DataFrame, updates: DataFrame) -> DataFrame:
        combined = existing.withColumn("new_readings", lit(0)).unionByName(updates)
        return with_indicators(
            combined.groupBy("zone_name").agg(*merge_aggregates("new_readings"))
        )

    for new_names, load in iter_new_file_loads(names, table, ledger):
        totals = compute_totals(file_readings(open_files(new_names)), "zone_name")
        table.merge(
            totals.withColumn("new_readings", col("n_readings")),
            merge_zone_totals,
            load,
        )
    return table.read()


def upsert_sensor_state(readings: DataFrame, out_dir: str) -> DataFrame:
    """Upsert each sensor's latest reading into the sensor state table and return the table."""
    table = PublishedTable(readings.sparkSession, f"{out_dir}/{SENSOR_TABLE}")
    table.merge(get_latest_sensor_states(readings), upsert_states)
    return table.read()


def restate_days(readings: DataFrame, out_dir: str, load_name: str) -> DataFrame:
    """Merge a load into the daily zone statistics and return the table.

    Only the affected date partitions are rewritten. ``written_by`` records the load that last
    rewrote a row's partition. A load whose name has already been processed is skipped.
    """
    spark = readings.sparkSession
    table = PublishedTable(
        spark, f"{out_dir}/{DAILY_ZONE_TABLE}", partition_by="event_date"
    )

    def with_written_by(totals: DataFrame) -> DataFrame:
        return totals.withColumn("written_by", lit(load_name))

    table.merge(
        with_written_by(
            compute_totals(
                filter_timed_readings(readings),
                utc_date("event_ts").alias("event_date"),
                "zone_name",
            )
        ),
        lambda existing, updates: with_written_by(
            combine_totals(existing, updates, "event_date", "zone_name")
        ),
        Load(load_name),
    )
    return table.read()


def backfill_runs(readings: DataFrame, out_dir: str) -> DataFrame:
    """Backfill zone statistics for each past scheduled run, upserting on ``run_ts``."""
    spark = readings.sparkSession
    table = PublishedTable(
        spark, f"{out_dir}/{RUN_HISTORY_TABLE}", partition_by="run_date"
    )
    table.upsert(
        compute_zone_stats_by_run(readings).withColumn("run_date", utc_date("run_ts")),
        ["run_ts"],
    )
    return table.read().drop("run_date")
