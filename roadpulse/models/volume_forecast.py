"""A day-ahead forecast of each zone's hourly volume."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    greatest,
    lit,
    pmod,
    try_divide,
    when,
    zeroifnull,
)

from roadpulse.functions.times import DAY, HOUR, floor_div, is_weekend, slot_start
from roadpulse.operators.generic.keyed import (
    explode_range,
    join_lookup,
    compute_global_aggregate,
)
from roadpulse.operators.patterns import compute_hourly_zone_volume
from roadpulse.session import materialize

# Sensors are added and removed over time, so daily weights decay with this half-life.
_HALF_LIFE_DAYS = 3
# Weight of a weekend day when forecasting a weekday, and vice versa.
_OTHER_DAY_TYPE_WEIGHT = 0.05
_MIN_WEIGHT = 1e-9
# Weight of the network-wide daily profile, relative to 1 for the zone's previous day.
_NETWORK_WEIGHT = 0.5


def forecast_last_day(readings: DataFrame) -> DataFrame:
    """Forecast each zone's volume for all 24 hours of the latest date, using only earlier dates.

    The ``forecast`` is a weighted mean of the same hour on earlier days, shrunk towards the
    network-wide daily profile where the zone's history is sparse. The result also includes the
    ``actual`` volume and the zone's unweighted mean as a ``baseline``.
    """
    hourly_volume = materialize(
        compute_hourly_zone_volume(
            readings.dropna(subset=["zone_name", "vehicle_count"])
        ).withColumns(
            {"day": floor_div(col("hour"), 24), "hour_of_day": pmod("hour", lit(24))}
        )
    )
    last_day = compute_global_aggregate(hourly_volume, F.max("day"))
    hourly_volume = hourly_volume.withColumn("last_day", last_day)

    history = _compute_weighted_history(hourly_volume.filter("day < last_day"))
    network_profile = history.groupBy("hour_of_day").agg(
        try_divide(F.sum("weighted"), F.sum(col("weight") * col("level"))).alias(
            "shape"
        )
    )
    zones = history.select("zone_name", "last_day", "level", "baseline").distinct()
    actuals = hourly_volume.filter("day = last_day").withColumnRenamed(
        "vehicles", "actual"
    )

    join_keys = ["zone_name", "hour_of_day"]
    grid = explode_range(zones, "hour_of_day", lit(0), lit(23))
    grid = join_lookup(grid, network_profile, ["hour_of_day"], "left")
    grid = join_lookup(
        grid, history.select(*join_keys, "weight", "weighted"), join_keys, "left"
    )
    grid = join_lookup(grid, actuals.select(*join_keys, "actual"), join_keys, "left")

    network_prior = col("level") * coalesce("shape", lit(1.0))
    forecast = (zeroifnull("weighted") + _NETWORK_WEIGHT * network_prior) / (
        zeroifnull("weight") + _NETWORK_WEIGHT
    )
    return grid.select(
        "zone_name",
        slot_start(col("last_day") * 24 + col("hour_of_day"), HOUR).alias("hour_ts"),
        "actual",
        "baseline",
        greatest(forecast, lit(0.0)).alias("forecast"),
    )


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Return one row with the mean absolute error of the forecast and of the baseline."""
    return forecasts.agg(
        count("actual").alias("n_tested"),
        avg(F.abs(col("forecast") - col("actual"))).alias("forecast_error"),
        avg(F.abs(col("baseline") - col("actual"))).alias("baseline_error"),
    )


def _compute_weighted_history(hourly_volume: DataFrame) -> DataFrame:
    """Compute weighted volume by zone and hour of day, plus weighted and unweighted zone means."""
    is_same_day_type = is_weekend(slot_start(col("day"), DAY)) == is_weekend(
        slot_start(col("last_day"), DAY)
    )
    decay = F.pow(lit(0.5), (col("last_day") - col("day") - 1) / _HALF_LIFE_DAYS)
    weight = (
        decay * when(is_same_day_type, 1.0).otherwise(_OTHER_DAY_TYPE_WEIGHT)
        + _MIN_WEIGHT
    )
    totals = hourly_volume.groupBy("zone_name", "hour_of_day", "last_day").agg(
        count("*").alias("n_hours"),
        F.sum("vehicles").alias("vehicles"),
        F.sum(weight).alias("weight"),
        F.sum(weight * col("vehicles")).alias("weighted"),
    )
    zone_window = Window.partitionBy("zone_name")
    return totals.withColumns(
        {
            "level": F.sum("weighted").over(zone_window)
            / F.sum("weight").over(zone_window),
            "baseline": F.sum("vehicles").over(zone_window)
            / F.sum("n_hours").over(zone_window),
        }
    )
