"""Detect changes in each sensor's speed band, processing readings in arrival order."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, lit, struct

from roadpulse.functions.bands import SPEED_BANDS
from roadpulse.operators.generic.grouping import (
    Grouping,
    drop_duplicate_rows,
    apply_per_key,
)
from roadpulse.operators.generic.ordering import max_before, scan
from roadpulse.operators.readings import filter_timed_readings


class TrackedBands(NamedTuple):
    """The band ``changes`` in a batch of readings and each sensor's resulting ``current`` band."""

    changes: DataFrame
    current: DataFrame


def track_bands(
    readings: DataFrame, previous_state: DataFrame | None = None
) -> TrackedBands:
    """Track band changes per sensor, optionally resuming from an earlier call's ``current`` bands.

    A reading is accepted only if its event time is later than that of all earlier arrivals, so
    duplicate and late readings are ignored. The last accepted reading is therefore the latest so
    far and can be found with a running maximum. A sensor's first reading is a change from null.
    """
    readings = readings.dropna(subset="sensor_id")
    band = SPEED_BANDS.of("average_speed").alias("band")
    arrivals = (
        filter_timed_readings(readings)
        .select("sensor_id", "seq", "event_ts", band)
        .dropna(subset="band")
    )
    arrivals = arrivals.withColumn("is_new", lit(True))
    if previous_state is not None:
        arrivals = arrivals.unionByName(previous_state.withColumn("is_new", lit(False)))

    # Break event time ties in favour of the earliest arrival.
    recency_key = struct("event_ts", ~col("is_new"), bitwise_not("seq"), "seq", "band")

    def add_last_accepted(df: DataFrame, by_sensor: Grouping) -> DataFrame:
        order = ["is_new", "seq"]
        deduplicated = drop_duplicate_rows(df, by_sensor, order)
        return scan(deduplicated, by_sensor, order, accepted=max_before(recency_key))

    tracked = apply_per_key(
        arrivals, ["sensor_id"], add_last_accepted, sized_like=readings
    )
    is_change = col("accepted").isNull() | (
        (col("event_ts") > col("accepted.event_ts"))
        & (col("band") != col("accepted.band"))
    )
    latest_per_sensor = arrivals.groupBy("sensor_id").agg(
        F.max(recency_key).alias("newest")
    )
    return TrackedBands(
        tracked.filter(col("is_new") & is_change).select(
            "seq",
            "sensor_id",
            "event_ts",
            col("accepted.band").alias("previous_band"),
            "band",
        ),
        latest_per_sensor.select(
            "sensor_id", "newest.seq", "newest.event_ts", "newest.band"
        ),
    )
