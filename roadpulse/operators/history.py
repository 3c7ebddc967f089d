"""Batch KPIs computed over the full history of readings, including duplicates."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    grouping,
    inline,
    lit,
    nvl2,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from roadpulse.functions.measures import CONGESTION, CongestionRule
from roadpulse.functions.times import utc_date
from roadpulse.operators.readings import filter_timed_readings
from roadpulse.operators.totals import (
    merge_aggregates,
    total_aggregates,
    compute_totals,
    with_indicators,
)

REPORT_COLUMNS = (
    "event_time",
    "road_id",
    "zone_name",
    "average_speed",
    "occupancy_rate",
)
RATE_GROUPINGS = {"zone": "zone_name", "road": "road_id", "road_type": "road_type"}


def road_speed(readings: DataFrame) -> DataFrame:
    """Return each road's mean speed (not weighted by vehicle count) and ``event_count``.

    Only readings with a non-null ``road_id`` are counted, so the count is 0 for the null group.
    """
    return compute_totals(readings, "road_id").select(
        "road_id",
        "avg_speed",
        nvl2("road_id", "n_readings", lit(0)).alias("event_count"),
    )


def zone_stats(readings: DataFrame) -> DataFrame:
    """Return the reading count, total vehicles and mean occupancy for each zone."""
    zone_totals = compute_totals(readings, "zone_name")
    return zone_totals.select(
        "zone_name", "n_readings", "total_vehicles", "avg_occupancy"
    )


def filter_congested_readings(
    readings: DataFrame, rule: CongestionRule = CONGESTION
) -> DataFrame:
    """Return the congested readings with all their columns."""
    return readings.filter(rule.matches())


def congestion_report(
    readings: DataFrame, rule: CongestionRule = CONGESTION
) -> DataFrame:
    """Return the time, location, speed and occupancy of each congested reading."""
    return filter_congested_readings(readings, rule).select(*REPORT_COLUMNS)


def compute_congestion_rates(
    readings: DataFrame, groupings: Mapping[str, str] = RATE_GROUPINGS
) -> DataFrame:
    """Compute the fraction of congested readings for several groupings in a single scan.

    ``groupings`` maps each ``grouped_by`` value to the source column for its ``group_label``.
    """
    grouping_structs = [
        struct(lit(name).alias("grouped_by"), col(column).alias("group_label"))
        for name, column in groupings.items()
    ]
    base_totals = compute_totals(readings, *groupings.values()).select(
        "*", inline(array(*grouping_structs))
    )
    rates = with_indicators(
        base_totals.groupBy("grouped_by", "group_label").agg(*merge_aggregates())
    )
    return rates.select(
        "grouped_by", "group_label", "n_readings", "congested", "congestion_rate"
    )


def summarize_network(readings: DataFrame) -> DataFrame:
    """Return a single row of network-wide KPIs, even if the input is empty."""
    network_totals = compute_totals(readings, "zone_name").agg(
        *merge_aggregates(), count("*").alias("zones")
    )
    return with_indicators(network_totals).select(
        zeroifnull("n_readings").alias("n_readings"),
        "zones",
        "avg_speed",
        "total_vehicles",
        "congestion_rate",
    )


def kpi_cube(readings: DataFrame) -> DataFrame:
    """Compute a cube of KPIs over date, zone and road type.

    ``by_date``, ``by_zone`` and ``by_type`` distinguish subtotals from null dimension values.
    ``weighted_speed`` is weighted by vehicle count. Readings are pre-aggregated once at the finest
    grain, and only those totals are expanded into the eight grouping sets.
    """
    dimensions = {
        "by_date": "event_date",
        "by_zone": "zone_name",
        "by_type": "road_type",
    }
    has_weight = (col("vehicle_count") > 0) & col("average_speed").isNotNull()
    weight = when(has_weight, col("vehicle_count"))
    base_totals = (
        filter_timed_readings(readings)
        .withColumn("event_date", utc_date("event_ts"))
        .groupBy(*dimensions.values())
        .agg(
            *total_aggregates(),
            F.sum(weight).alias("weight"),
            F.sum(weight * col("average_speed")).alias("weighted_sum"),
        )
    )
    cube = base_totals.cube(*dimensions.values()).agg(
        *[(grouping(column) == 0).alias(flag) for flag, column in dimensions.items()],
        *merge_aggregates("weight", "weighted_sum"),
    )
    return with_indicators(cube).select(
        *dimensions,
        *dimensions.values(),
        "n_readings",
        "total_vehicles",
        "avg_speed",
        try_divide("weighted_sum", "weight").alias("weighted_speed"),
        "avg_occupancy",
        "congestion_rate",
    )
