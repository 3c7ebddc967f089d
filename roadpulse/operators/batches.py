"""Batch consecutive readings into fixed-size JSON arrays for the raw zone."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    count,
    format_string,
    lit,
    max_by,
    md5,
    sort_array,
    struct,
    substring_index,
    translate,
)

from roadpulse.functions.times import floor_div, format_utc_timestamp
from roadpulse.functions.wire import encode_reading
from roadpulse.operators.generic.grouping import Grouping, apply_per_key
from roadpulse.operators.generic.ordering import rows_before, scan
from roadpulse.operators.readings import conform_readings

BATCH_SIZE = 10


def count_batches(
    readings: DataFrame, grouping: Grouping, order: str, size: int = BATCH_SIZE
) -> DataFrame:
    """Add a zero-based ``batch_no`` that increments every ``size`` rows within each key."""
    numbered = scan(readings, grouping, [order], batch_no=rows_before())
    return numbered.withColumn("batch_no", floor_div(col("batch_no"), size))


def pack_batches(
    batched: DataFrame,
    key: str,
    order: str,
    *extra_aggs: Column,
    origin: Sequence[str] = ()
) -> DataFrame:
    """Aggregate each batch into ``n_readings``, a ``file_text`` JSON array and ``extra_aggs``.

    The ``origin`` columns are serialized as additional fields of each reading.
    """
    entry = struct(order, encode_reading(*origin).alias("json"))
    json_objects = sort_array(collect_list(entry))["json"]
    return batched.groupBy(key, "batch_no").agg(
        count("*").cast("int").alias("n_readings"),
        concat(lit("["), array_join(json_objects, ","), lit("]")).alias("file_text"),
        *extra_aggs,
    )


def pack_measurements(measurements: DataFrame, size: int = BATCH_SIZE) -> DataFrame:
    """Pack measurements into arrays of ``size`` per sensor; ``is_full`` flags complete batches."""

    def pack_sensor_batches(df: DataFrame, by_sensor: Grouping) -> DataFrame:
        batched = count_batches(df, by_sensor, "measure_id", size)
        return pack_batches(conform_readings(batched), "sensor_id", "measure_id")

    is_full = (col("n_readings") == size).alias("is_full")
    return apply_per_key(measurements, ["sensor_id"], pack_sensor_batches).select(
        "sensor_id", "batch_no", "n_readings", is_full, "file_text"
    )


def pack_messages(batched: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Apply ``pack_batches`` to decoded messages and add manifest metadata for each batch.

    Batches are named ``traffic_<yyyyMMdd_HHmmss>_<partition>-<batch_no>.json`` using the broker
    timestamp of their last message, so reprocessing the same messages produces the same name.
    """
    packed = pack_batches(
        batched,
        "partition_id",
        "msg_offset",
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        F.sum("vehicle_count").alias("total_vehicles"),
        max_by("appended_at", "msg_offset").alias("closed_at"),
        *extra_aggs,
    )
    timestamp = translate(
        substring_index(format_utc_timestamp("closed_at"), ".", 1), "T-:", "_"
    )
    batch_name = format_string(
        "traffic_%s_%d-%d.json", timestamp, "partition_id", "batch_no"
    )
    return packed.withColumns({"batch_name": batch_name, "checksum": md5("file_text")})
