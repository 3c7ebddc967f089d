"""Jobs that convert the raw zone's JSON files to Parquet tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from roadpulse.functions.times import parse_event_time, utc_date
from roadpulse.operators.generic.keyed import join_lookup
from roadpulse.operators.raw_files import (
    accepted,
    parse_file_elements,
    get_rejected_elements,
)
from roadpulse.session import cached, materialize
from roadpulse.sources.published import PublishedTable, publish

ELEMENTS_TABLE = "raw_elements"
COMPACTED_TABLE = "compacted_readings"
REJECTS_TABLE = "raw_rejects"


def scan_files(files: DataFrame, out_dir: str) -> DataFrame:
    """Publish and return one typed row per element of ``files``, keeping raw text for rejects."""
    return publish(parse_file_elements(files), f"{out_dir}/{ELEMENTS_TABLE}")


def compact_raw_zone(files: DataFrame, out_dir: str) -> DataFrame:
    """Compact ``files`` into a deduplicated, date-partitioned Parquet table and return a report.

    The job is idempotent and does not modify the raw files. Invalid input goes to the rejects
    table. For each date, the report compares ``n_read``, the number of input readings, with
    ``n_kept``, the number of rows now in the table.
    """
    spark = files.sparkSession
    table = PublishedTable(
        spark, f"{out_dir}/{COMPACTED_TABLE}", partition_by="event_date"
    )
    quarantine = PublishedTable(spark, f"{out_dir}/{REJECTS_TABLE}")
    with cached(parse_file_elements(files)) as elements:
        quarantine.upsert(get_rejected_elements(elements), ["file_name", "element_no"])
        event_date = utc_date(parse_event_time(col("event_time")))
        readings = accepted(elements).withColumn("event_date", event_date)
        table.merge(
            readings.drop("file_name").distinct(),
            lambda existing, updates: existing.unionByName(updates).distinct(),
        )
        source_stats = materialize(
            readings.groupBy("event_date").agg(
                count_distinct("file_name").alias("source_files"),
                count("*").alias("n_read"),
            )
        )
    target_stats = (
        table.read()
        .groupBy("event_date")
        .agg(count("*").alias("n_kept"), F.sum("vehicle_count").alias("total_vehicles"))
    )
    return join_lookup(source_stats, target_stats, ["event_date"])
