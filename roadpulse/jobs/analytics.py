"""Batch job that refreshes the analytics zone from the raw zone, and its validation checks."""

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_if,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from roadpulse.operators import history
from roadpulse.operators.generic.passes import staged
from roadpulse.operators.raw_files import file_readings
from roadpulse.schema import READING_FIELDS, READING_SCHEMA
from roadpulse.session import materialize
from roadpulse.sources.folders import Folder
from roadpulse.sources.published import PublishedTable, export, publish
from roadpulse.sources.raw_zone import read_raw_files

ZONE_TABLE = "traffic_zone_stats"
ROAD_TABLE = "traffic_road_speed"
CONGESTION_TABLE = "traffic_congestion"

_log = logging.getLogger(__name__)


class RefreshResult(NamedTuple):
    """The three refreshed tables, read back from storage, plus the input schema and a preview."""

    zone_stats: DataFrame
    road_speed: DataFrame
    congestion: DataFrame
    schema: str
    preview: list[Row]


def zone_table(spark: SparkSession, out_dir: str) -> PublishedTable:
    """Return the zone statistics table in the analytics zone ``out_dir``."""
    return PublishedTable(spark, f"{out_dir}/{ZONE_TABLE}")


def write_zone_stats(readings: DataFrame, out_dir: str) -> DataFrame:
    """Overwrite the zone table with statistics from ``readings``, and return the stored table."""
    return zone_table(readings.sparkSession, out_dir).replace(
        history.zone_stats(readings)
    )


def export_zone_stats(files: DataFrame, export_dir: str) -> DataFrame:
    """Overwrite the zone table's plain Parquet export for external tools, and read it back."""
    zone_stats = history.zone_stats(file_readings(files)).withColumnRenamed(
        "zone_name", "zone"
    )
    return export(
        zone_stats.select("zone", "total_vehicles", "avg_occupancy"),
        export_dir,
        ZONE_TABLE,
    )


def refresh_analytics(files: DataFrame, out_dir: str) -> RefreshResult:
    """Recompute the analytics zone from all raw ``files``, parsing them only once."""
    with staged(file_readings(files).select(*READING_FIELDS)) as readings:
        return publish_analytics(readings, out_dir)


def publish_analytics(
    readings: DataFrame, out_dir: str, preview_rows: int = 5
) -> RefreshResult:
    """Overwrite the zone, road and congestion tables, and log the input schema and a preview."""
    schema = readings.schema.treeString()
    preview = readings.take(preview_rows)
    _log.info("Raw readings have the schema\n%s", schema)
    _log.info("They begin with\n%s", "\n".join(map(str, preview)))
    return RefreshResult(
        zone_stats=write_zone_stats(readings, out_dir),
        road_speed=publish(history.road_speed(readings), f"{out_dir}/{ROAD_TABLE}"),
        congestion=publish(
            history.congestion_report(readings), f"{out_dir}/{CONGESTION_TABLE}"
        ),
        schema=schema,
        preview=preview,
    )


def validate_folders(spark: SparkSession, raw_dir: str, out_dir: str) -> DataFrame:
    """Run ``validate_zones``; a missing ``raw_dir`` fails its check instead of raising."""
    if Folder(spark, raw_dir).exists():
        return validate_zones(file_readings(read_raw_files(spark, raw_dir)), out_dir)
    return validate_zones(spark.createDataFrame([], READING_SCHEMA), out_dir)


def validate_zones(readings: DataFrame, out_dir: str) -> DataFrame:
    """Reconcile the stored zone table with the raw ``readings``, returning one row per check.

    ``raw_has_rows`` and ``table_has_rows`` expect 1 and report 0 if the source is missing or empty.
    ``zone_total`` compares each zone's raw vehicle total (expected) with the table's (actual),
    treating missing totals as 0.
    """
    vehicle_counts = readings.select(
        "zone_name", lit(True).alias("is_raw"), col("vehicle_count").alias("vehicles")
    )
    table = zone_table(readings.sparkSession, out_dir)
    if table.exists():
        vehicle_counts = vehicle_counts.union(
            table.read().select("zone_name", lit(False), "total_vehicles")
        )

    is_raw = col("is_raw")
    zone_totals = materialize(
        vehicle_counts.groupBy("zone_name").agg(
            zeroifnull(F.sum(when(is_raw, col("vehicles")))).alias("expected"),
            zeroifnull(F.sum(when(~is_raw, col("vehicles")))).alias("actual"),
            bool_or(is_raw).alias("raw_has_rows"),
            bool_or(~is_raw).alias("table_has_rows"),
        )
    )

    def check_non_empty(check_name: str) -> Column:
        return struct(
            lit(check_name).alias("check_name"),
            lit(None).cast("string").alias("zone_name"),
            lit(1).cast("bigint").alias("expected"),
            (count_if(check_name) > 0).cast("bigint").alias("actual"),
        )

    non_empty_checks = array(
        check_non_empty("raw_has_rows"), check_non_empty("table_has_rows")
    ).alias("presences")
    zone_total_checks = zone_totals.select(
        lit("zone_total"), "zone_name", "expected", "actual"
    )
    checks = (
        zone_totals.agg(non_empty_checks)
        .select(inline("presences"))
        .union(zone_total_checks)
    )
    return checks.withColumn("passed", col("expected") == col("actual"))
