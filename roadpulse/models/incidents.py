"""Classify traffic jams as incidents, recurring congestion or sensor faults.

A road is jammed in a quarter hour if any of its sensors reports dense traffic far below the road's
normal speed. This relative threshold suits both minor roads and motorways. Each jam gets a cause:

``incident``
    The jam is sustained, at a time when the road is rarely busy, or far less busy, on other days
    of the same type (weekday or weekend).
``recurring``
    The road is often about as busy at that time of day.
``sensor_fault``
    Only frozen sensors report the jam, or it is unusual and at least as many sensors report free
    flow. Sensors that agree on a standstill confirm each other, even if their readings are frozen.
``unexplained``
    The jam is too short to classify, or there is no comparable day.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lag,
    last,
    lit,
    percentile,
    pmod,
    rint,
    struct,
    try_divide,
    when,
)

from roadpulse.functions.measures import CONGESTION
from roadpulse.functions.times import (
    DAY,
    QUARTER_HOUR,
    is_weekend,
    slot_index,
    slot_start,
)
from roadpulse.operators.generic.keyed import (
    broadcast_if_small,
    explode_range,
    join_lookup,
)
from roadpulse.operators.readings import filter_timed_readings
from roadpulse.operators.sensors import find_frozen_periods
from roadpulse.session import materialize

# Speeds above this value, in km/h, are error codes.
_MAX_VALID_SPEED = 250
# Fractions of a road's normal speed below which it is jammed and above which it is free-flowing.
_JAM_SPEED_RATIO = 0.5
_FREE_FLOW_SPEED_RATIO = 0.8
# Maximum speed and minimum occupancy for a standstill.
_STANDSTILL_SPEED = 5
_STANDSTILL_OCCUPANCY = 85
# Speed percentile used as the normal speed of a road with no light-traffic readings.
_BASELINE_SPEED_PERCENTILE = 0.85
# A road is busy if it reaches this occupancy within this many quarter hours on either side.
_BUSY_OCCUPANCY = 35
_BUSY_WINDOW_RADIUS = 2
# Congestion is recurring if the road is busy at that time on at least this fraction of other days,
# unless the occupancy exceeds their mean peak by this many percentage points.
_RECURRING_SHARE_THRESHOLD = 0.4
_ANOMALY_EXCESS_THRESHOLD = 30
# In quarter hours: the maximum step between a jam's quarters, and the minimum incident duration.
_MAX_STEP_QUARTERS = 2
_MIN_JAM_DURATION = 2
# Maximum time for an incident to spread to another road, and the bucket size for start times.
_PROPAGATION_WINDOW = timedelta(minutes=20)
_ONSET_BUCKET_SIZE = timedelta(minutes=5)

_ROAD_QUARTER_KEYS = ["road_id", "quarter"]


def classify_jams(readings: DataFrame) -> DataFrame:
    """Return one row per jam on a road, with its time range, severity and ``cause``.

    Incidents also include where (``origin_road``) and when (``origin_at``) they began. Readings
    carry no road topology, so incidents in a zone that start in close succession are grouped into
    a chain, with the earliest as their shared origin.
    """
    quarters = _with_recurrence_flag(_aggregate_road_quarters(readings))
    jams = materialize(_sessionize_jams(quarters.dropna(subset="first_at")))
    # A road without a zone has no known neighbours, so it forms its own area.
    area = struct("zone_name", when(col("zone_name").isNull(), col("road_id")))
    jams = jams.withColumns(
        {"area": area, "onset": slot_index("started_at", _ONSET_BUCKET_SIZE)}
    )
    origins = _find_incident_origins(jams.filter("cause = 'incident'"))
    return join_lookup(jams, origins, ["cause", "area", "onset"], "left").select(
        "road_id",
        "zone_name",
        "started_at",
        "last_at",
        "normal_speed",
        "lowest_speed",
        "cause",
        "origin.origin_road",
        "origin.origin_at",
    )


def _find_incident_origins(incidents: DataFrame) -> DataFrame:
    """Return the ``origin`` of the incident chain for each area and onset bucket."""
    start = struct(
        col("started_at").alias("origin_at"), col("road_id").alias("origin_road")
    )
    onsets = incidents.groupBy("cause", "area", "onset").agg(
        F.min(start).alias("origin")
    )
    window = Window.partitionBy("area").orderBy("onset")
    continues_chain = (
        col("onset") - lag("onset").over(window)
        <= _PROPAGATION_WINDOW // _ONSET_BUCKET_SIZE
    )
    chain_starts = onsets.withColumn(
        "origin", when(continues_chain, None).otherwise(col("origin"))
    )
    return chain_starts.withColumn(
        "origin", last("origin", ignorenulls=True).over(window)
    )


def _aggregate_sensor_quarters(readings: DataFrame) -> DataFrame:
    """Aggregate valid readings by sensor, road and quarter hour, and add an ``is_frozen`` flag."""
    speed = col("average_speed")
    occupancy = col("occupancy_rate")
    dense_at = when(CONGESTION.is_dense(), col("event_ts"))
    quarters = (
        filter_timed_readings(readings.dropna(subset="road_id"))
        .filter(speed.between(0, _MAX_VALID_SPEED) & occupancy.between(0, 100))
        .withColumn("quarter", slot_index("event_ts", QUARTER_HOUR))
        .groupBy("sensor_id", "zone_name", *_ROAD_QUARTER_KEYS)
        .agg(
            count("*").alias("n_readings"),
            avg(speed).alias("speed"),
            avg(occupancy).alias("occupancy"),
            F.min(dense_at).alias("first_at"),
            F.max(dense_at).alias("last_at"),
        )
    )
    frozen = explode_range(
        find_frozen_periods(readings),
        "quarter",
        slot_index("started_at", QUARTER_HOUR),
        slot_index("last_at", QUARTER_HOUR),
    )
    frozen = frozen.select(
        "sensor_id", "quarter", lit(True).alias("is_frozen")
    ).distinct()
    return join_lookup(quarters, frozen, ["sensor_id", "quarter"], "left").fillna(
        {"is_frozen": False}
    )


def _aggregate_road_quarters(readings: DataFrame) -> DataFrame:
    """Aggregate by road and quarter hour. Jam timestamps are null unless a sensor reports a jam."""
    sensor_quarters = materialize(_aggregate_sensor_quarters(readings))
    is_working = ~col("is_frozen")
    is_light_traffic = is_working & (col("occupancy") < _BUSY_OCCUPANCY)
    normal_speed = coalesce(
        avg(when(is_light_traffic, col("speed"))),
        # Round speeds to integers to bound the exact percentile's memory use.
        percentile(rint("speed"), _BASELINE_SPEED_PERCENTILE),
    )
    normal_speeds = broadcast_if_small(
        sensor_quarters.groupBy("road_id").agg(normal_speed.alias("normal_speed"))
    )

    speed_ratio = try_divide("speed", "normal_speed")
    is_standstill = (col("speed") <= _STANDSTILL_SPEED) & (
        col("occupancy") >= _STANDSTILL_OCCUPANCY
    )
    is_jammed = is_standstill | (
        (speed_ratio < _JAM_SPEED_RATIO) & CONGESTION.is_dense("occupancy")
    )
    standstill_sensor = when(is_standstill, col("sensor_id"))
    standstill_votes = when(
        F.min(standstill_sensor) != F.max(standstill_sensor), count(standstill_sensor)
    )
    jam_votes = greatest(count_if(is_working & is_jammed), standstill_votes)
    free_flow_votes = count_if(
        is_light_traffic & (speed_ratio > _FREE_FLOW_SPEED_RATIO)
    )
    # Unless several sensors agree on a standstill, use frozen sensors only when the road has no
    # working ones, and exclude those that report a jam.
    occupancy = coalesce(
        when(standstill_votes.isNotNull(), avg(when(is_standstill, col("occupancy")))),
        avg(when(is_working, col("occupancy"))),
        avg(when(~is_jammed, col("occupancy"))),
    )

    def when_jammed(value: Column) -> Column:
        return when(is_jammed, value)

    return (
        join_lookup(sensor_quarters, normal_speeds, ["road_id"])
        .groupBy(*_ROAD_QUARTER_KEYS, "normal_speed")
        .agg(
            F.min(when_jammed(col("first_at"))).alias("first_at"),
            F.max(when_jammed(col("last_at"))).alias("last_at"),
            F.min(when_jammed(col("speed"))).alias("speed"),
            F.max(when_jammed(struct("n_readings", "zone_name"))).alias("main_zone"),
            (jam_votes > 0).alias("is_witnessed"),
            (jam_votes > free_flow_votes).alias("is_confirmed"),
            occupancy.alias("occupancy"),
        )
    )


def _with_recurrence_flag(quarters: DataFrame) -> DataFrame:
    """Add ``is_habit``: whether the road is often about as busy at that time on comparable days.

    The flag is null if there is no other day of the same type (weekday or weekend).
    """
    road_window = Window.partitionBy("road_id").orderBy("quarter")
    peak = F.max("occupancy").over(
        road_window.rangeBetween(-_BUSY_WINDOW_RADIUS, _BUSY_WINDOW_RADIUS)
    )
    same_slot_window = Window.partitionBy(
        "road_id",
        is_weekend(slot_start(col("quarter"), QUARTER_HOUR)),
        pmod("quarter", lit(DAY // QUARTER_HOUR)),
    )

    def leave_one_out_mean(value: Column) -> Column:
        n_other_days = count(value).over(same_slot_window) - 1
        return try_divide(F.sum(value).over(same_slot_window) - value, n_other_days)

    is_often_busy = (
        leave_one_out_mean((col("peak") >= _BUSY_OCCUPANCY).cast("int"))
        >= _RECURRING_SHARE_THRESHOLD
    )
    in_normal_range = (
        col("occupancy") < leave_one_out_mean(col("peak")) + _ANOMALY_EXCESS_THRESHOLD
    )
    return quarters.withColumn("peak", peak).withColumn(
        "is_habit", is_often_busy & in_normal_range
    )


def _sessionize_jams(jammed_quarters: DataFrame) -> DataFrame:
    """Sessionize jammed quarter hours into jams and assign each a ``cause``."""
    road_window = Window.partitionBy("road_id").orderBy("quarter")
    is_new_jam = col("quarter") - lag("quarter").over(road_window) > _MAX_STEP_QUARTERS
    is_recurring = col("is_habit")
    cause = (
        when(~bool_or("is_witnessed"), "sensor_fault")
        .when(
            count_if(col("is_confirmed") & ~is_recurring) >= _MIN_JAM_DURATION,
            "incident",
        )
        .when(bool_or(is_recurring), "recurring")
        .when(~bool_or("is_confirmed"), "sensor_fault")
        .otherwise("unexplained")
    )
    return (
        jammed_quarters.withColumn("opens", is_new_jam)
        .withColumn("jam", count_if("opens").over(road_window))
        .groupBy("road_id", "normal_speed", "jam")
        .agg(
            F.max("main_zone")["zone_name"].alias("zone_name"),
            F.min("first_at").alias("started_at"),
            F.max("last_at").alias("last_at"),
            F.min("speed").alias("lowest_speed"),
            cause.alias("cause"),
        )
    )
