"""Impute missing speeds in sensor readings.

The model is multiplicative: a global baseline times factors for road type, traffic load, road,
sensor and the road-load interaction. Each factor is fitted to the residuals of the preceding
ones, and defaults to 1 for categories not seen in training.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    when,
    zeroifnull,
)

from roadpulse.functions.times import utc_date
from roadpulse.operators.generic.keyed import (
    broadcast_if_small,
    join_lookup,
    compute_global_aggregate,
)
from roadpulse.operators.readings import deduplicate_timed_readings
from roadpulse.schema import MEASURE_COLUMNS
from roadpulse.session import materialize

_LABEL_COLUMNS = ("road_id", "road_type", "sensor_id")
_FACTOR_KEYS = (
    ["road_type"],
    ["load"],
    ["road_id"],
    ["sensor_id"],
    ["road_id", "load"],
)
# Pseudo-count of readings that shrinks each factor towards 1.
_SHRINKAGE = 2
_OCCUPANCY_BIN_WIDTH = 5
_VEHICLE_COUNT_BIN_WIDTH = 10


def estimate_speeds(readings: DataFrame) -> DataFrame:
    """Return ``estimated_speed`` for readings without a positive speed and for the latest date.

    The latest date is held out from training, so its ``known_speed`` values form the test set.
    Estimates are null if there are no training rows.
    """
    known_speed = when(col("average_speed") > 0, col("average_speed"))
    deduped = deduplicate_timed_readings(
        readings, *_LABEL_COLUMNS, *MEASURE_COLUMNS
    ).withColumns({"known_speed": known_speed, "day": utc_date("event_ts")})

    # The model is additive in log space. Each reading contributes to both its occupancy bin and
    # its vehicle count bin.
    daily_stats = materialize(
        deduped.withColumn("load", explode(array(*_traffic_load_bins())))
        .groupBy(*_LABEL_COLUMNS, "load", "day")
        .agg(count("known_speed").alias("n"), F.sum(log("known_speed")).alias("total"))
    )
    is_test = col("day") == compute_global_aggregate(daily_stats, F.max("day"))
    is_target = is_test | col("known_speed").isNull()
    train_df = materialize(
        daily_stats.filter(~is_test & (col("n") > 0))
        .groupBy(*_LABEL_COLUMNS, "load")
        .agg(F.sum("n").alias("n"), (F.sum("total") / F.sum("n")).alias("observed"))
    )
    mean_log_speed, min_log_speed, max_log_speed = train_df.agg(
        F.sum(col("n") * col("observed")) / F.sum("n"),
        F.min("observed"),
        F.max("observed"),
    ).first()

    intercept = lit(mean_log_speed).cast("double")
    train_df = train_df.withColumn("fitted", intercept)
    target_df = deduped.filter(is_target).withColumns(
        {"load": coalesce(*_traffic_load_bins()), "fitted": intercept}
    )
    for keys in _FACTOR_KEYS:
        residual_sum = F.sum(col("n") * (col("observed") - col("fitted")))
        effect = residual_sum / (F.sum("n") + _SHRINKAGE)
        effects = broadcast_if_small(
            train_df.groupBy(*keys).agg(effect.alias("effect"))
        )
        train_df = _apply_effects(train_df, effects, keys)
        target_df = _apply_effects(target_df, effects, keys)

    clipped_log_speed = least(
        greatest("fitted", lit(min_log_speed)), lit(max_log_speed)
    )
    return target_df.select(
        "seq", "known_speed", exp(clipped_log_speed).alias("estimated_speed")
    )


def estimate_errors(estimates: DataFrame) -> DataFrame:
    """Return one row with the mean absolute error on known speeds and the imputed row count."""
    return estimates.agg(
        count("known_speed").alias("n_tested"),
        avg(F.abs(col("estimated_speed") - col("known_speed"))).alias("mean_error"),
        count_if(col("known_speed").isNull()).alias("n_filled"),
    )


def _traffic_load_bins() -> tuple[Column, Column]:
    """Return a reading's load bins by occupancy and by the less informative vehicle count."""
    occupancy = col("occupancy_rate")
    vehicles = col("vehicle_count")

    def format_bin(measure: str, scaled_value: Column) -> Column:
        return concat_ws(" ", lit(measure), floor(scaled_value).cast("string"))

    return (
        when(
            occupancy.between(0, 100),
            format_bin("occupancy", occupancy / _OCCUPANCY_BIN_WIDTH),
        ),
        when(
            vehicles >= 0, format_bin("vehicles", vehicles / _VEHICLE_COUNT_BIN_WIDTH)
        ),
    )


def _apply_effects(
    df: DataFrame, effects: DataFrame, join_keys: list[str]
) -> DataFrame:
    adjusted = col("fitted") + zeroifnull("effect")
    return (
        join_lookup(df, effects, join_keys, "left")
        .withColumn("fitted", adjusted)
        .drop("effect")
    )
