"""Jobs that restore missing readings to the raw zone and fetch readings by batch name."""

import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, md5, struct

from roadpulse.functions.times import floor_div
from roadpulse.operators import offsets
from roadpulse.operators.batches import BATCH_SIZE, pack_batches
from roadpulse.operators.raw_files import parse_file_elements, find_lost_readings
from roadpulse.schema import (
    POSITION_COLUMNS,
    POSITION_SCHEMA,
    READING_FIELDS,
    TABLE_SCHEMAS,
)
from roadpulse.session import materialize
from roadpulse.sources.folders import Folder, Load
from roadpulse.sources.raw_zone import (
    land_arrays,
    open_raw_files,
    read_lines,
    read_manifest,
    read_raw_files,
)


class IncompleteRepairError(RuntimeError):
    """Raised when consumed readings are still missing from the raw zone after a repair."""


class FetchResult(NamedTuple):
    """Readings from the batches that were found, and the ``batch_name`` of each missing batch."""

    readings: DataFrame
    missing: DataFrame


def repair_raw_zone(
    messages: DataFrame,
    commits: DataFrame,
    raw_dir: str,
    archived: DataFrame | None = None,
    group: str = offsets.LANDING_GROUP,
) -> DataFrame:
    """Restore readings that were committed by ``group`` but are missing from the raw zone.

    ``archived`` holds raw files that count as landed but are stored outside ``raw_dir``. The
    readings are written atomically as one new load, so a repair is safe to interrupt or rerun.
    The raw zone is then re-read to verify that it contains every consumed reading, and the
    restored readings are read back and returned.
    """
    spark = messages.sparkSession
    consumed = offsets.filter_consumed_messages(messages, commits, group)
    if archived is None:
        archived = spark.createDataFrame([], TABLE_SCHEMAS["raw_files"]).limit(0)

    def read_landed_files() -> DataFrame:
        raw_dir_exists = Folder(spark, raw_dir).exists()
        return (
            archived.unionByName(read_raw_files(spark, raw_dir))
            if raw_dir_exists
            else archived
        )

    missing_readings = materialize(find_lost_readings(consumed, read_landed_files()))
    if missing_readings.isEmpty():
        return missing_readings
    batched = missing_readings.withColumn(
        "batch_no", floor_div(col("msg_offset"), BATCH_SIZE)
    )
    batch_arrays = pack_batches(batched, *POSITION_COLUMNS, origin=POSITION_COLUMNS)
    load_dir = land_arrays(batch_arrays, raw_dir, Load(f"repair-{uuid.uuid4().hex}"))
    if n_missing := find_lost_readings(consumed, read_landed_files()).count():
        raise IncompleteRepairError(
            f"{n_missing} consumed readings are still missing from {raw_dir}."
        )
    return read_lines(spark, load_dir, POSITION_SCHEMA)


def fetch_batches(names: DataFrame, raw_dir: str) -> FetchResult:
    """Fetch the readings for each ``batch_name`` in ``names``, with their file ``location``.

    Uses the raw zone manifest to read only the files that contain the requested batches.
    """
    spark = names.sparkSession
    names = names.select("batch_name").distinct()
    entries = materialize(
        read_manifest(spark, raw_dir).join(names, "batch_name", "semi")
    )
    lines = open_raw_files(spark, raw_dir, entries.select("location")).select(
        col("file_name").alias("location"),
        md5("file_text").alias("checksum"),
        "file_text",
    )
    matched_batches = entries.join(lines.distinct(), ["location", "checksum"])
    origin = struct("batch_name", "location").alias("file_name")
    readings = parse_file_elements(matched_batches.select(origin, "file_text")).select(
        "file_name.batch_name", "element_no", "file_name.location", *READING_FIELDS
    )
    return FetchResult(readings, names.join(matched_batches, "batch_name", "anti"))
