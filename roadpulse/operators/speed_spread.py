"""Per-road speed distributions and outlier detection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, percentile_approx, try_divide

from roadpulse.functions.measures import finite_or_null
from roadpulse.functions.times import is_weekend, utc_date, utc_hour
from roadpulse.operators.gauges import select_gauge
from roadpulse.operators.generic.grouping import (
    Grouping,
    drop_duplicate_rows,
    apply_per_key,
)
from roadpulse.operators.generic.keyed import join_lookup
from roadpulse.operators.generic.percentiles import (
    compute_exact_percentiles,
    with_percentiles,
)
from roadpulse.operators.readings import filter_timed_readings

# Scales a median absolute deviation to the standard deviation of a normal distribution.
_NORMAL_MAD = 0.6745


def compute_speed_percentiles(readings: DataFrame) -> DataFrame:
    """Compute exact percentiles of each road's positive speeds.

    The 85th percentile represents free-flow speed. ``planning_time_index`` is its ratio to the
    5th percentile, i.e. near-worst-case travel time as a multiple of free-flow travel time.
    """
    positive = readings.filter(finite_or_null("average_speed") > 0)
    stats = compute_exact_percentiles(
        positive, ["road_id"], "average_speed", p05=5, p50=50, p85=85
    )
    stats = stats.withColumnRenamed("n_values", "n_speeds")
    return stats.withColumn("planning_time_index", col("p85") / col("p05"))


def approximate_daily_percentiles(
    readings: DataFrame, accuracy: int = 1000
) -> DataFrame:
    """Estimate speed percentiles per road and day in a single pass.

    The relative rank error is at most ``1 / accuracy``.
    """
    quantiles = {"p15": 0.15, "p50": 0.5, "p85": 0.85}
    estimates = percentile_approx("average_speed", list(quantiles.values()), accuracy)
    return (
        filter_timed_readings(readings)
        .dropna(subset="average_speed")
        .groupBy("road_id", utc_date("event_ts").alias("event_date"))
        .agg(
            count("*").alias("n_speeds"),
            *[estimates[index].alias(name) for index, name in enumerate(quantiles)],
        )
    )


def speed_anomalies(
    readings: DataFrame, score_threshold: float = 3.5, min_readings: int = 10
) -> DataFrame:
    """Return readings whose speed is an outlier for their road, hour and weekend flag.

    ``score`` is the modified z-score (Iglewicz and Hoaglin, 1993). It uses the median
    (``usual_speed``) and the median absolute deviation (``spread``), both robust to outliers.
    """
    speeds = filter_timed_readings(readings).select(
        "seq",
        "road_id",
        "event_ts",
        "average_speed",
        utc_hour("event_ts").alias("hour_of_day"),
        is_weekend("event_ts").alias("is_weekend"),
    )
    difference = col("average_speed") - col("usual_speed")

    def with_median_and_mad(df: DataFrame, grouping: Grouping) -> DataFrame:
        deduplicated = drop_duplicate_rows(df, grouping, ["average_speed", "seq"])
        deviations = (
            with_percentiles(deduplicated, grouping, "average_speed", usual_speed=50)
            .filter(col("n_values") >= min_readings)
            .withColumn("deviation", F.abs(difference))
        )
        return with_percentiles(deviations, grouping, "deviation", spread=50)

    return (
        apply_per_key(
            speeds.dropna(),
            ["road_id", "hour_of_day", "is_weekend"],
            with_median_and_mad,
        )
        .withColumn("score", try_divide(_NORMAL_MAD * difference, "spread"))
        .filter(F.abs("score") > score_threshold)
        .select(
            "seq",
            "road_id",
            "event_ts",
            "average_speed",
            "usual_speed",
            "spread",
            "score",
        )
    )


def usual_speeds(readings: DataFrame) -> DataFrame:
    """Compute the median speed per road and ``hour_of_day``."""
    road_readings = filter_timed_readings(readings.dropna(subset="road_id"))
    speeds = road_readings.withColumn("hour_of_day", utc_hour("event_ts"))
    medians = compute_exact_percentiles(
        speeds, ["road_id", "hour_of_day"], "average_speed", usual_speed=50
    )
    return medians.drop("n_values")


def detect_slowdowns(
    samples: DataFrame, baseline: DataFrame, threshold_ratio: float = 0.5
) -> DataFrame:
    """Return speed samples below ``threshold_ratio`` times the baseline from ``usual_speeds``.

    Supports both batch and streaming input.
    """
    speeds = select_gauge(samples, "speed").withColumn(
        "hour_of_day", utc_hour("sample_ts")
    )
    joined = join_lookup(speeds, baseline, ["road_id", "hour_of_day"]).drop(
        "hour_of_day"
    )
    return joined.filter(col("speed") < col("usual_speed") * threshold_ratio)
