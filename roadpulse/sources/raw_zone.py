"""The raw zone: an append-only folder of JSON text.

This library writes one subfolder per load, in which each line holds either one reading or an
array of readings. Writes are idempotent per load, so every writer can be retried. Files outside
the load folders come from external writers, and must each contain a single JSON array.
"""

import re
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, md5, regexp_replace, when

from roadpulse.functions.times import parse_event_time, utc_date, utc_hour
from roadpulse.functions.wire import KEEP_NULLS, WIRE_FIELDS, WIRE_SCHEMA, wire_columns
from roadpulse.sources.folders import (
    LOAD_PATTERN,
    Folder,
    Load,
    resolve_base_folder,
    build_escaped_path,
    list_input_files,
    relative_name,
    create_file_stream_reader,
)

TIME_PARTITION_COLUMNS = ("event_date", "event_hour")

# Raw zone readers skip names that start with an underscore.
_MANIFEST = "_manifest"
_MANIFEST_SCHEMA = (
    "partition_id bigint, batch_no bigint, first_offset bigint, last_offset bigint, "
    "total_vehicles bigint, batch_name string, checksum string, location string"
)
# JSON lines are mostly repeated field names, so even the fastest level compresses them well.
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}
_LOAD_FILE_PATTERN = r"/load=[^/]*-\d{8,}/(?:.*/)?part-[^/]*$"


def read_raw_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a raw folder of any layout into the schema of the ``raw_files`` table.

    Load files produce one row per line, and other files one row each. Empty files have a null
    timestamp. File names are relative to the folder. Raises if the folder doesn't exist.
    """
    base = resolve_base_folder(spark, path)
    folder = Folder(spark, path)
    lines = _lines_to_raw_files(spark.read.text(path, recursiveFileLookup=True), base)
    if 0 < folder.count(LOAD_PATTERN) == folder.count("[^_.]*"):
        return lines
    whole_texts = _whole_texts_to_raw_files(
        spark.read.text(path, wholetext=True, recursiveFileLookup=True), base
    )
    return lines.union(whole_texts).union(_list_empty_files(spark, path, base))


def stream_raw_files(spark: SparkSession, path: str) -> DataFrame:
    """Stream raw files as they arrive. Like ``read_raw_files``, but skips empty files."""
    base = resolve_base_folder(spark, path)
    lines = create_file_stream_reader(spark).text(
        path, pathGlobFilter="part-*", recursiveFileLookup=True
    )
    whole_texts = create_file_stream_reader(spark).text(
        path, wholetext=True, recursiveFileLookup=True
    )
    return _lines_to_raw_files(lines, base).union(
        _whole_texts_to_raw_files(whole_texts, base)
    )


def list_raw_files(spark: SparkSession, path: str) -> DataFrame:
    """List the ``file_name`` of each non-empty file, without opening any files."""
    return _scan_binary_files(spark, path).select(
        _file_name(resolve_base_folder(spark, path))
    )


def open_raw_files(spark: SparkSession, path: str, names: DataFrame) -> DataFrame:
    """Read only the files listed in the single column of ``names``, as ``read_raw_files`` would.

    The distinct names are collected to the driver, as they are for any file scan that Spark plans.
    """
    base = resolve_base_folder(spark, path)
    paths = [build_escaped_path(base, name) for (name,) in names.distinct().collect()]
    load_paths = [file for file in paths if re.search(_LOAD_FILE_PATTERN, file)]
    lines = spark.read.text(load_paths, recursiveFileLookup=True)
    external_paths = sorted(set(paths) - set(load_paths))
    whole_texts = spark.read.text(
        external_paths, wholetext=True, recursiveFileLookup=True
    )
    return _lines_to_raw_files(lines, base).union(
        _whole_texts_to_raw_files(whole_texts, base)
    )


def _scan_binary_files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.load(path, "binaryFile", recursiveFileLookup=True)


def _file_name(base: str, uri_col: str = "_metadata.file_path") -> Column:
    return relative_name(col(uri_col), base).alias("file_name")


def _is_load_file(uri_col: str = "_metadata.file_path") -> Column:
    """Match load files by path. Spark prunes on file metadata before it opens any files."""
    return col(uri_col).rlike(_LOAD_FILE_PATTERN)


def _to_raw_files(df: DataFrame, base: str, text: Column) -> DataFrame:
    written_at = col("_metadata.file_modification_time").alias("written_at")
    return df.select(_file_name(base), text.alias("file_text"), written_at)


def _lines_to_raw_files(lines: DataFrame, base: str) -> DataFrame:
    line = col("value")
    json_array = when(line.startswith("{"), concat(lit("["), line, lit("]"))).otherwise(
        line
    )
    return _to_raw_files(lines.filter(_is_load_file()), base, json_array)


def _whole_texts_to_raw_files(texts: DataFrame, base: str) -> DataFrame:
    text_without_bom = regexp_replace("value", "\\A\ufeff", "")
    return _to_raw_files(texts.filter(~_is_load_file()), base, text_without_bom)


def _list_empty_files(spark: SparkSession, path: str, base: str) -> DataFrame:
    scanned_files = _scan_binary_files(spark, path)
    listed_files = (
        list_input_files(scanned_files)
        .filter(~_is_load_file("uri"))
        .select(_file_name(base, "uri"))
    )
    empty_files = listed_files.join(
        scanned_files.filter(~_is_load_file()).select(_file_name(base)),
        "file_name",
        "anti",
    )
    return empty_files.select("file_name", lit(""), lit(None).cast("timestamp"))


def land_lines(
    readings: DataFrame, path: str, load: Load, origin: Sequence[str]
) -> None:
    """Append readings as JSON lines, including the lineage columns named in ``origin``."""
    writer = readings.select(*wire_columns(), *origin).write.options(**KEEP_NULLS)
    Folder(readings.sparkSession, path).add_load(load, writer.json)


def land_lines_by_time(
    readings: DataFrame, path: str, load: Load, origin: Sequence[str]
) -> None:
    """Append readings like ``land_lines``, partitioned by the UTC date and hour of event time.

    Readings without a valid event time go to the null date partition. Files are gzipped, and all
    raw zone readers decompress them. Rebalancing splits a skewed hour across several files.
    """
    timestamped = readings.withColumn("event_ts", parse_event_time(col("event_time")))
    df = timestamped.select(
        *wire_columns(),
        *origin,
        utc_date("event_ts").alias("event_date"),
        utc_hour("event_ts").alias("event_hour"),
    )
    writer = df.hint("rebalance", *TIME_PARTITION_COLUMNS).write.partitionBy(
        *TIME_PARTITION_COLUMNS
    )
    Folder(readings.sparkSession, path).add_load(
        load, writer.options(**KEEP_NULLS, **_GZIP_OPTIONS).json
    )


def land_arrays(
    batches: DataFrame, path: str, load: Load, arrays_per_file: int = 0
) -> str:
    """Append each batch's ``file_text`` as one line, and return the load's folder.

    Set ``arrays_per_file`` to 0 for no limit.
    """
    writer = batches.select("file_text").write.option(
        "maxRecordsPerFile", arrays_per_file
    )
    return Folder(batches.sparkSession, path).add_load(load, writer.text)


def land_named_arrays(
    batches: DataFrame, path: str, load: Load, arrays_per_file: int = 0
) -> None:
    """Write message batches with ``land_arrays``, and record them in the raw zone's manifest."""
    spark = batches.sparkSession
    lines = spark.read.text(land_arrays(batches, path, load, arrays_per_file))
    location = relative_name(
        F.min("_metadata.file_path"), resolve_base_folder(spark, path)
    )
    locations = lines.groupBy(md5("value").alias("checksum")).agg(
        location.alias("location")
    )
    columns = [column.split()[0] for column in _MANIFEST_SCHEMA.split(", ")]
    entries = batches.join(locations, "checksum").select(*columns)
    Folder(spark, f"{path}/{_MANIFEST}").add_load(load, entries.write.parquet)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read the manifest of named batches, each with its file ``location`` and line ``checksum``."""
    manifest = Folder(spark, f"{path}/{_MANIFEST}")
    load_paths = (
        [f"{manifest.path}/{LOAD_PATTERN}"] if manifest.count(LOAD_PATTERN) else []
    )
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(*load_paths)


def read_lines(spark: SparkSession, path: str, origin_schema: str) -> DataFrame:
    """Load readings stored as JSON lines, with their lineage and partition columns."""
    df = spark.read.schema(f"{origin_schema}, {WIRE_SCHEMA}").json(path)
    return df.withColumnsRenamed(WIRE_FIELDS).drop("load")


def read_lines_by_time(
    spark: SparkSession,
    path: str,
    origin_schema: str,
    date_range: tuple[date, date] | None = None,
) -> DataFrame:
    """Load time-partitioned readings, pruning partitions outside the inclusive ``date_range``."""
    df = read_lines(spark, path, f"{origin_schema}, event_date date, event_hour int")
    return df.filter(col("event_date").between(*date_range)) if date_range else df
