"""Congestion rankings, hotspots, episodes and sessions."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, row_number, when

from roadpulse.functions.measures import CONGESTION
from roadpulse.functions.times import QUARTER_HOUR, shift_time, slot_index, utc_date
from roadpulse.operators.generic.grouping import Grouping
from roadpulse.operators.generic.ordering import next_value, scan, sum_before
from roadpulse.operators.generic.runs import Runs
from roadpulse.operators.history import filter_congested_readings
from roadpulse.operators.readings import apply_per_sensor, filter_timed_readings
from roadpulse.operators.totals import compute_totals
from roadpulse.schema import TIME_ORDER

SESSION_GAP = QUARTER_HOUR


def get_most_congested_roads(readings: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` roads per day by share of congested readings."""
    road_readings = filter_timed_readings(readings.dropna(subset="road_id"))
    daily_totals = compute_totals(
        road_readings, utc_date("event_ts").alias("event_date"), "road_id"
    )
    # Spark also applies the row_number limit before the shuffle: at most k rows per day per task.
    rank_window = Window.partitionBy("event_date").orderBy(
        desc("congestion_rate"), desc("congested"), "road_id"
    )
    return (
        daily_totals.filter("congested > 0")
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= k)
        .select(
            "event_date",
            "place",
            "road_id",
            "n_readings",
            "congested",
            "congestion_rate",
        )
    )


def find_hotspots(readings: DataFrame, min_per_mille: int = 5) -> DataFrame:
    """Return roads with at least ``min_per_mille`` of all congested readings that have a road ID.

    Despite its name, ``congested_estimate`` is exact. Counts are partially aggregated before the
    shuffle, whereas frequent-item sketches would all have to be merged in a single task.
    """
    road_counts = (
        filter_congested_readings(readings.dropna(subset="road_id"))
        .groupBy("road_id")
        .agg(count("*").alias("congested_estimate"))
    )
    with_total = road_counts.withColumn(
        "all_congested", road_counts.agg(F.sum("congested_estimate")).scalar()
    )
    return with_total.filter(
        col("congested_estimate") * 1000 >= col("all_congested") * min_per_mille
    )


def find_episodes(
    readings: DataFrame, max_gap: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Return each sensor's runs of consecutive congested readings, numbered from 1.

    An episode ends at a non-congested reading or a gap longer than ``max_gap``. ``cleared_at``
    is the time of the reading that ended it, or null if no reading followed within ``max_gap``.
    """
    run_spec = Runs(
        TIME_ORDER,
        ["congested"],
        max_gap,
        lowest=["average_speed"],
        highest=["occupancy_rate"],
    )

    def number_runs(df: DataFrame, by_sensor: Grouping) -> DataFrame:
        runs = run_spec.find(
            df.withColumn("congested", CONGESTION.matches()), by_sensor
        )
        n_earlier = sum_before(col("congested").cast("int"))
        next_at = next_value(col("event_ts"))
        return scan(runs, by_sensor, TIME_ORDER, n_earlier=n_earlier, next_at=next_at)

    numbered = apply_per_sensor(
        readings, ["average_speed", "occupancy_rate"], number_runs
    )
    cleared_at = when(col("next_at") <= shift_time("last_at", max_gap), col("next_at"))
    return numbered.filter("congested").select(
        "sensor_id",
        (col("n_earlier") + 1).alias("episode_no"),
        col("event_ts").alias("started_at"),
        "last_at",
        cleared_at.alias("cleared_at"),
        col("n_rows").alias("n_readings"),
        col("average_speed").alias("min_speed"),
        col("occupancy_rate").alias("max_occupancy"),
    )


def sessions(readings: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Sessionize each road's congested readings across sensors, splitting on gaps over ``gap``.

    Readings in the same time bucket of length ``gap`` always share a session, so a high-volume
    road is pre-aggregated to one row per bucket before sorting.
    """
    buckets = filter_timed_readings(filter_congested_readings(readings)).groupBy(
        "road_id", slot_index("event_ts", gap)
    )
    partial_sessions = buckets.agg(
        F.min("event_ts").alias("started_at"),
        F.max("event_ts").alias("last_at"),
        count("*").alias("n_readings"),
        F.min("average_speed").alias("min_speed"),
    )
    return merge_sessions(partial_sessions, gap)


def merge_sessions(
    partial_sessions: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Merge each road's sessions that overlap or are at most ``gap`` apart."""
    road_window = Window.partitionBy("road_id").orderBy("started_at", "last_at")
    max_previous_end = F.max("last_at").over(
        road_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        partial_sessions.withColumn(
            "opens", col("started_at") > shift_time(max_previous_end, gap)
        )
        .withColumn("session", count_if("opens").over(road_window))
        .groupBy("road_id", "session")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("last_at").alias("last_at"),
            F.sum("n_readings").alias("n_readings"),
            F.min("min_speed").alias("min_speed"),
        )
        .drop("session")
    )
