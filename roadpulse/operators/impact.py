"""Traffic impact of reported incidents. Reports follow the ``incident_reports`` schema."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    greatest,
    least,
    lit,
    when,
    zeroifnull,
)

from roadpulse.functions.measures import CONGESTION, finite_or_null
from roadpulse.functions.times import HOUR, QUARTER_HOUR, shift_time, slot_index
from roadpulse.operators.generic.keyed import explode_range, join_lookup
from roadpulse.operators.generic.passes import find_reachable
from roadpulse.operators.readings import filter_timed_readings
from roadpulse.operators.routes import deduplicate_links, propagate_upstream
from roadpulse.session import materialize

_ROAD_QUARTER_KEYS = ["road_id", "quarter"]


def is_measurable() -> Column:
    """Return whether a report has a ``road_id`` and opened before it closed. Never null."""
    has_valid_period = coalesce(col("opened_at") < col("closed_at"), lit(False))
    return col("road_id").isNotNull() & has_valid_period


def incident_impact(
    reports: DataFrame, readings: DataFrame, links: DataFrame
) -> DataFrame:
    """Compute the slowdown, upstream congestion and recovery time for each measurable report.

    ``speed_before`` covers the hour before the report opened. ``roads_reached`` counts the upstream
    roads that were congested while it was open and connect to its road through only such roads.
    ``recovered_at`` is the time of the road's first non-slow reading at or after ``closed_at``.

    Reports are joined to readings on road and quarter hour to avoid skew on busy roads.
    """
    reports = reports.filter(is_measurable())
    speeds = materialize(
        filter_timed_readings(
            readings.filter(finite_or_null("average_speed").isNotNull()).dropna(
                subset="road_id"
            )
        )
        .withColumn("quarter", slot_index("event_ts", QUARTER_HOUR))
        .select(
            *_ROAD_QUARTER_KEYS,
            "seq",
            "event_ts",
            "average_speed",
            CONGESTION.matches().alias("congested")
        )
    )
    min_quarter, max_quarter = speeds.agg(
        zeroifnull(F.min("quarter")), zeroifnull(F.max("quarter"))
    ).first()

    def explode_quarters(df: DataFrame, start_ts: Column) -> DataFrame:
        # Clamp to the time range of the readings, since a report may have been left open for years.
        start = greatest(slot_index(start_ts, QUARTER_HOUR), lit(min_quarter))
        end = least(slot_index("closed_at", QUARTER_HOUR), lit(max_quarter))
        return explode_range(df, "quarter", start, end)

    unique_links = materialize(deduplicate_links(links))
    congested_readings = speeds.filter("congested").select(
        *_ROAD_QUARTER_KEYS, "event_ts"
    )

    def find_congested_upstream(frontier: DataFrame) -> DataFrame:
        upstream = explode_quarters(
            propagate_upstream(frontier, unique_links), col("opened_at")
        )
        return join_lookup(congested_readings, upstream, _ROAD_QUARTER_KEYS).filter(
            "opened_at <= event_ts AND event_ts < closed_at"
        )

    reach_by_report = find_reachable(reports, find_congested_upstream).groupBy(
        "report_id"
    )
    reach_by_report = reach_by_report.agg((count("*") - 1).alias("roads_reached"))
    report_speeds = _aggregate_report_speeds(
        join_lookup(
            speeds,
            explode_quarters(reports, shift_time("opened_at", -HOUR)),
            _ROAD_QUARTER_KEYS,
        )
    )
    report_metrics = _with_later_recovery(reports, speeds).join(
        report_speeds, "report_id", "left"
    )
    return report_metrics.join(reach_by_report, "report_id").select(
        "report_id",
        "road_id",
        "speed_before",
        "speed_during",
        "roads_reached",
        least("recovered_at", "flowing_at").alias("recovered_at"),
    )


def _aggregate_report_speeds(report_readings: DataFrame) -> DataFrame:
    """Compute each report's mean speeds, and its recovery time if within the closing quarter hour."""
    event_ts = col("event_ts")
    speed = col("average_speed")
    opened_at = col("opened_at")
    closed_at = col("closed_at")

    def mean_speed(start: Column, end: Column) -> Column:
        return avg(when((start <= event_ts) & (event_ts < end), speed))

    by_report = report_readings.distinct().groupBy("report_id")
    return by_report.agg(
        mean_speed(shift_time(opened_at, -HOUR), opened_at).alias("speed_before"),
        mean_speed(opened_at, closed_at).alias("speed_during"),
        F.min(when((event_ts >= closed_at) & ~CONGESTION.is_slow(), event_ts)).alias(
            "recovered_at"
        ),
    )


def _with_later_recovery(reports: DataFrame, speeds: DataFrame) -> DataFrame:
    """Add ``flowing_at``, the time of the first non-slow reading after the closing quarter hour."""
    closing_quarters = reports.withColumn(
        "quarter", slot_index("closed_at", QUARTER_HOUR)
    )
    flowing_readings = speeds.filter(~CONGESTION.is_slow()).select(
        *_ROAD_QUARTER_KEYS, "event_ts"
    )
    by_quarter = flowing_readings.union(
        closing_quarters.select(*_ROAD_QUARTER_KEYS, lit(None))
    ).groupBy(*_ROAD_QUARTER_KEYS)
    latest_first = Window.partitionBy("road_id").orderBy(desc("quarter"))
    later_quarters_window = latest_first.rowsBetween(Window.unboundedPreceding, -1)
    first_flow_times = by_quarter.agg(F.min("event_ts").alias("flowing_at"))
    return join_lookup(
        closing_quarters,
        first_flow_times.withColumn(
            "flowing_at", F.min("flowing_at").over(later_quarters_window)
        ),
        _ROAD_QUARTER_KEYS,
    )
