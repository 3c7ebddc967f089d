"""Serialization of readings to and from topic messages.

All functions except ``measure_zero_fill_bias`` also support streaming DataFrames.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    avg,
    col,
    count,
    count_if,
    explode,
    format_string,
    isnull,
    raise_error,
    shiftleft,
    when,
)

from roadpulse.functions.measures import CONGESTION
from roadpulse.functions.wire import decode_reading, encode_reading
from roadpulse.operators.readings import conform_readings
from roadpulse.schema import MEASURE_COLUMNS, POSITION_COLUMNS, READING_FIELDS

OFFSET_BITS = 48


def encode_measurements(measurements: DataFrame) -> DataFrame:
    """Encode measurements as JSON readings keyed by sensor: ``(measure_id, msg_key, payload)``."""
    return conform_readings(measurements).select(
        "measure_id",
        col("sensor_id").alias("msg_key"),
        encode_reading().alias("payload"),
    )


def decode_messages(messages: DataFrame) -> DataFrame:
    """Add the decoded reading columns, which are all null where ``rejected`` is true."""
    # Use a generator (explode) instead of a projection so that the payload is parsed only once.
    decoded = messages.withColumn(
        "reading", explode(array(decode_reading(col("payload"))))
    )
    is_rejected = col("reading").isNull().alias("rejected")
    return decoded.select(*messages.columns, is_rejected, "reading.*")


def decode_valid_messages(messages: DataFrame) -> DataFrame:
    """Decode messages and drop the rejected ones."""
    return (
        decode_messages(messages).filter(~col("rejected")).drop("rejected", "payload")
    )


def as_readings(messages: DataFrame, offset_bits: int = OFFSET_BITS) -> DataFrame:
    """Convert valid messages to the ``readings`` schema, plus their partition and offset.

    ``seq`` packs the offset into the low ``offset_bits`` bits and the partition into the high bits,
    so it increases within a partition. If either is out of range, the query fails rather than risk
    a ``seq`` collision.
    """
    if not 0 < offset_bits < 64:
        raise ValueError("offset_bits must be between 1 and 63.")
    partition, offset = map(col, POSITION_COLUMNS)
    is_in_range = partition.between(0, 2 ** (63 - offset_bits) - 1) & offset.between(
        0, 2**offset_bits - 1
    )
    error_template = (
        f"Partition %d, offset %d doesn't fit a seq with offset_bits={offset_bits}."
    )
    seq = when(is_in_range, shiftleft(partition, offset_bits) + offset).otherwise(
        raise_error(format_string(error_template, partition, offset))
    )
    return decode_valid_messages(messages).select(
        seq.alias("seq"),
        *READING_FIELDS,
        col("appended_at").alias("received_at"),
        *POSITION_COLUMNS,
    )


def fill_missing_measures(readings: DataFrame) -> DataFrame:
    """Fill null measures with 0, as a consumer without nullable numeric types would."""
    return readings.fillna(0, subset=list(MEASURE_COLUMNS))


def measure_zero_fill_bias(readings: DataFrame) -> DataFrame:
    """Compare each zone's mean speed and congested reading count before and after zero filling.

    A null speed becomes 0, which lowers the mean and causes false positives for congestion.
    """
    has_null_measure = array_contains(
        array(*[isnull(name) for name in MEASURE_COLUMNS]), True
    )
    pre_fill_cols = {
        "is_filled": has_null_measure,
        "sent_speed": col("average_speed"),
        "sent_congested": CONGESTION.matches(),
    }
    return (
        fill_missing_measures(readings.withColumns(pre_fill_cols))
        .groupBy("zone_name")
        .agg(
            count("*").alias("n_readings"),
            count_if("is_filled").alias("n_filled"),
            avg("sent_speed").alias("avg_speed"),
            avg("average_speed").alias("avg_speed_filled"),
            count_if("sent_congested").alias("congested"),
            count_if(CONGESTION.matches()).alias("congested_filled"),
        )
    )
