"""Per-road speed-occupancy curves. Readings are not deduplicated."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    greatest,
    lit,
    regr_intercept,
    regr_r2,
    regr_slope,
    struct,
    when,
)

from roadpulse.functions.measures import finite_or_null

# Splits whose squared errors differ by less than this per reading are treated as ties.
_TIE_TOLERANCE_PER_READING = 1e-6


def _filter_valid_readings(readings: DataFrame) -> DataFrame:
    in_range = (finite_or_null("average_speed") > 0) & col("occupancy_rate").between(
        0, 100
    )
    return readings.filter(col("road_id").isNotNull() & in_range)


def fit_speed_regressions(readings: DataFrame, min_readings: int = 10) -> DataFrame:
    """Fit a least-squares linear regression of speed on occupancy for each road.

    ``free_speed`` is the speed at zero occupancy and ``slope`` its change per occupancy point.
    ``r_squared`` is null if speed is constant. A road needs at least two distinct occupancies.
    """
    speed = "average_speed"
    occupancy = "occupancy_rate"
    fits = (
        _filter_valid_readings(readings)
        .groupBy("road_id")
        .agg(
            count("*").alias("n_readings"),
            regr_intercept(speed, occupancy).alias("free_speed"),
            regr_slope(speed, occupancy).alias("slope"),
            when(F.min(speed) < F.max(speed), regr_r2(speed, occupancy)).alias(
                "r_squared"
            ),
            (F.min(occupancy) < F.max(occupancy)).alias("is_spread"),
        )
    )
    return fits.filter(col("is_spread") & (col("n_readings") >= min_readings)).drop(
        "is_spread"
    )


def find_breakdown_occupancy(readings: DataFrame, min_per_side: int = 5) -> DataFrame:
    """Find the integer occupancy (1-99) that best splits each road's speeds into free and busy.

    The split minimizes the squared error around each side's mean; ties go to the lowest bound.
    Each side needs at least ``min_per_side`` readings. The search uses at most 100 bins per road.
    """
    bound = greatest(ceil("occupancy_rate").cast("int"), lit(1)).alias(
        "occupancy_bound"
    )
    bins = (
        _filter_valid_readings(readings)
        .groupBy("road_id", bound)
        .agg(count("*").alias("n"), F.sum("average_speed").alias("speed_sum"))
    )
    road_window = Window.partitionBy("road_id").orderBy("occupancy_bound")
    free_window = road_window.rowsBetween(Window.unboundedPreceding, 0)
    busy_window = road_window.rowsBetween(1, Window.unboundedFollowing)
    splits = bins.select(
        "road_id",
        "occupancy_bound",
        F.sum("n").over(free_window).alias("n_free"),
        F.sum("n").over(busy_window).alias("n_busy"),
        (F.sum("speed_sum").over(free_window) / F.sum("n").over(free_window)).alias(
            "free_speed"
        ),
        (F.sum("speed_sum").over(busy_window) / F.sum("n").over(busy_window)).alias(
            "busy_speed"
        ),
    ).filter((col("n_free") >= min_per_side) & (col("n_busy") >= min_per_side))

    # Maximizing the between-group sum of squares minimizes the error and is easier to compute.
    n_readings = col("n_free") + col("n_busy")
    speed_diff = col("free_speed") - col("busy_speed")
    gain = speed_diff * speed_diff * col("n_free") * col("n_busy") / n_readings
    excess_error = F.max(gain).over(Window.partitionBy("road_id")) - gain
    return (
        splits.withColumns({"n_readings": n_readings, "shortfall": excess_error})
        .filter(col("shortfall") <= col("n_readings") * _TIE_TOLERANCE_PER_READING)
        .groupBy("road_id", "n_readings")
        .agg(F.min(struct("occupancy_bound", "free_speed", "busy_speed")).alias("best"))
        .select("road_id", "n_readings", "best.*")
    )
