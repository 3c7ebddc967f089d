"""Approximate distinct counts of reporting sensors, using sketches that can be stored and merged."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    grouping_id,
    lit,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    xxhash64,
)

from roadpulse.functions.times import utc_date
from roadpulse.operators.readings import filter_timed_readings

# A theta sketch keeps the 2^14 lowest hashes: it is exact up to that many sensors and has a
# standard error under 1% beyond. Unlike HyperLogLog's, its estimate doesn't depend on row order.
_LG_NOMINAL_ENTRIES = 14


def sensor_sketches(readings: DataFrame) -> DataFrame:
    """Compute ``n_readings`` and a theta ``sketch`` of sensor IDs for each zone and day."""
    # Hash the IDs first because sketches ignore the empty string, which is a valid ID.
    sketch = theta_sketch_agg(xxhash64("sensor_id"), _LG_NOMINAL_ENTRIES)
    return (
        filter_timed_readings(readings.dropna(subset="sensor_id"))
        .groupBy("zone_name", utc_date("event_ts").alias("event_date"))
        .agg(count("*").alias("n_readings"), sketch.alias("sketch"))
    )


def active_sensors(sketches: DataFrame) -> DataFrame:
    """Estimate distinct ``sensors`` per zone and day, per zone, per day and network-wide."""
    coverage = lit(["zone_day", "zone", "day", "network"])[grouping_id()]
    counts = sketches.cube("zone_name", "event_date").agg(
        coverage.alias("coverage"),
        F.sum("n_readings").alias("n_readings"),
        theta_sketch_estimate(theta_union_agg("sketch", _LG_NOMINAL_ENTRIES)).alias(
            "sensors"
        ),
    )
    return counts.select("coverage", "zone_name", "event_date", "n_readings", "sensors")
