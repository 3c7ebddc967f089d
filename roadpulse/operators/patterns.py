"""Hourly and daily traffic patterns. Readings are not deduplicated.

Every function first aggregates readings into time buckets, so the size of a window partition
depends on the time range covered rather than on the key's reading count.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lead,
    least,
    lit,
    struct,
    try_divide,
    unix_date,
)

from roadpulse.functions.times import (
    DAY,
    HOUR,
    QUARTER_HOUR,
    is_weekend,
    slot_index,
    slot_start,
    utc_date,
    utc_hour,
)
from roadpulse.operators.generic.keyed import explode_range, compute_global_aggregate
from roadpulse.operators.readings import filter_timed_readings
from roadpulse.operators.totals import (
    TOTAL_COLUMNS,
    merge_aggregates,
    compute_totals,
    with_indicators,
)

# The UTC hours at which the batch job is scheduled: midnight, then hourly from 05:00.
RUN_HOURS = (0, *range(5, 24))

_QUARTERS_PER_HOUR = HOUR // QUARTER_HOUR
_QUARTERS_PER_DAY = DAY // QUARTER_HOUR


def build_daily_profile(readings: DataFrame) -> DataFrame:
    """Compute each road's volume, speed and congestion by hour of day, for weekdays and weekends."""
    hourly_totals = compute_totals(
        filter_timed_readings(readings),
        "road_id",
        is_weekend("event_ts").alias("is_weekend"),
        utc_hour("event_ts").alias("hour_of_day"),
        utc_date("event_ts"),
    )
    keys = ["road_id", "is_weekend", "hour_of_day"]
    profile = with_indicators(
        hourly_totals.groupBy(*keys).agg(
            *merge_aggregates(), count("*").alias("n_days")
        )
    )
    return profile.select(
        *keys, "n_readings", "n_days", "avg_vehicles", "avg_speed", "congestion_rate"
    )


def find_peak_hours(readings: DataFrame) -> DataFrame:
    """Find the busiest four consecutive quarter hours per road and day; ties go to the earliest.

    ``peak_hour_factor`` is the hourly volume divided by four times its peak quarter-hour volume: 1
    for uniform flow, 0.25 for a single burst. Only positive vehicle counts are used.
    """
    road_day_keys = ["road_id", "event_date"]
    quarter_volumes = (
        filter_timed_readings(
            readings.filter("road_id IS NOT NULL AND vehicle_count > 0")
        )
        .withColumns(
            {
                "event_date": utc_date("event_ts"),
                "quarter": slot_index("event_ts", QUARTER_HOUR),
            }
        )
        .groupBy(*road_day_keys, "quarter")
        .agg(F.sum("vehicle_count").alias("vehicles"))
        .withColumn(
            "day_vehicles", F.sum("vehicles").over(Window.partitionBy(*road_day_keys))
        )
    )

    # Assign each quarter hour to every sliding one-hour window that contains it and fits in the day.
    quarter = col("quarter")
    day_start = unix_date("event_date").cast("bigint") * _QUARTERS_PER_DAY
    earliest_start = greatest(quarter - (_QUARTERS_PER_HOUR - 1), day_start)
    latest_start = least(quarter, day_start + (_QUARTERS_PER_DAY - _QUARTERS_PER_HOUR))
    hourly_volumes = (
        explode_range(quarter_volumes, "start", earliest_start, latest_start)
        .groupBy(*road_day_keys, "day_vehicles", "start")
        .agg(
            F.sum("vehicles").alias("vehicles"),
            F.max("vehicles").alias("busiest_quarter"),
        )
    )

    peak = F.min(struct(-col("vehicles"), "start", "vehicles", "busiest_quarter"))
    peak_hour_factor = col("peak.vehicles") / (
        col("peak.busiest_quarter") * _QUARTERS_PER_HOUR
    )
    peaks = hourly_volumes.groupBy(*road_day_keys, "day_vehicles").agg(
        peak.alias("peak")
    )
    return peaks.select(
        *road_day_keys,
        "day_vehicles",
        slot_start(col("peak.start"), QUARTER_HOUR).alias("peak_start"),
        col("peak.vehicles").alias("peak_vehicles"),
        peak_hour_factor.alias("peak_hour_factor"),
    )


def compute_hourly_zone_volume(readings: DataFrame) -> DataFrame:
    """Return the total ``vehicles`` per zone and ``hour`` (hours since the epoch)."""
    by_zone_hour = filter_timed_readings(readings).groupBy(
        "zone_name", slot_index("event_ts", HOUR).alias("hour")
    )
    return by_zone_hour.agg(F.sum("vehicle_count").alias("vehicles"))


def compute_volume_change(readings: DataFrame) -> DataFrame:
    """Compare each zone's hourly volume with the same hour one day and one week earlier."""

    def lag_volume(hours: int) -> Column:
        lag_window = (
            Window.partitionBy("zone_name").orderBy("hour").rangeBetween(-hours, -hours)
        )
        return F.max("vehicles").over(lag_window)

    volumes = compute_hourly_zone_volume(readings).select(
        "zone_name",
        slot_start(col("hour"), HOUR).alias("hour_ts"),
        "vehicles",
        lag_volume(24).alias("day_before"),
        lag_volume(7 * 24).alias("week_before"),
    )
    return volumes.withColumns(
        {
            "day_ratio": try_divide("vehicles", "day_before"),
            "week_ratio": try_divide("vehicles", "week_before"),
        }
    )


def compute_zone_stats_by_run(
    readings: DataFrame, run_hours: Collection[int] = RUN_HOURS
) -> DataFrame:
    """Compute point-in-time zone statistics as of each scheduled run (``run_ts``).

    A run includes the readings received before it, and the output ends with the first run that
    includes them all. Each reading is aggregated once, under the first run that includes it, and
    running totals carry it forward to later runs.
    """
    hours_to_next_run = [
        min((run_hour - hour - 1) % 24 + 1 for run_hour in run_hours)
        for hour in range(24)
    ]
    first_run = (
        slot_index("received_at", HOUR)
        + lit(hours_to_next_run)[utc_hour("received_at")]
    )

    zone_window = Window.partitionBy("zone_name").orderBy("first_run")
    running_totals = compute_totals(
        readings, "zone_name", first_run.alias("first_run")
    ).withColumns(
        {
            **{name: F.sum(name).over(zone_window) for name in TOTAL_COLUMNS},
            "next_change": lead("first_run").over(zone_window),
        }
    )
    last_run = coalesce(
        col("next_change") - 1, compute_global_aggregate(readings, F.max(first_run))
    )
    runs = (
        explode_range(
            with_indicators(running_totals), "hour", col("first_run"), last_run
        )
        .withColumn("run_ts", slot_start(col("hour"), HOUR))
        .filter(utc_hour("run_ts").isin(*run_hours))
    )
    return runs.select(
        "run_ts", "zone_name", "n_readings", "total_vehicles", "avg_occupancy"
    )
