"""Additive aggregates of readings and the KPIs derived from them.

Sums and counts can be re-aggregated, but averages can't. Subtotals, running totals and
incrementally updated tables therefore store additive totals and derive KPIs as the last step.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, try_divide

from roadpulse.functions.measures import CONGESTION
from roadpulse.operators.readings import with_finite_measures

TOTAL_COLUMNS = (
    "n_readings",
    "congested",
    "total_vehicles",
    "n_counts",
    "speed_sum",
    "n_speeds",
    "occupancy_sum",
    "n_occupancies",
)
# Maps each KPI to its (numerator, denominator) columns.
INDICATORS = {
    "avg_vehicles": ("total_vehicles", "n_counts"),
    "avg_speed": ("speed_sum", "n_speeds"),
    "avg_occupancy": ("occupancy_sum", "n_occupancies"),
    "congestion_rate": ("congested", "n_readings"),
}


def total_aggregates() -> list[Column]:
    """Return aggregates that compute ``TOTAL_COLUMNS`` from readings with finite measures."""
    return [
        count("*").alias("n_readings"),
        count_if(CONGESTION.matches()).alias("congested"),
        F.sum("vehicle_count").alias("total_vehicles"),
        count("vehicle_count").alias("n_counts"),
        F.sum("average_speed").alias("speed_sum"),
        count("average_speed").alias("n_speeds"),
        F.sum("occupancy_rate").alias("occupancy_sum"),
        count("occupancy_rate").alias("n_occupancies"),
    ]


def merge_aggregates(*extra_cols: str) -> list[Column]:
    """Return aggregates that sum ``TOTAL_COLUMNS`` and any additive ``extra_cols``."""
    return [F.sum(name).alias(name) for name in (*TOTAL_COLUMNS, *extra_cols)]


def with_indicators(totals: DataFrame) -> DataFrame:
    """Add the mean of each measure and the congestion rate to ``totals``."""
    return totals.withColumns(
        {name: try_divide(*ratio) for name, ratio in INDICATORS.items()}
    )


def merge_aggregates_sql(*extra_cols: str) -> dict[str, str]:
    """Express ``merge_aggregates`` followed by ``with_indicators`` as SQL a table can store."""
    sums = {name: f"sum({name})" for name in (*TOTAL_COLUMNS, *extra_cols)}
    return sums | {
        name: f"try_divide({sums[a]}, {sums[b]})" for name, (a, b) in INDICATORS.items()
    }


def compute_totals(
    readings: DataFrame, *keys: Column | str, **extra_aggs: Column
) -> DataFrame:
    """Group readings by ``keys`` and compute totals, KPIs and any ``extra_aggs``."""
    aggregates = [
        *total_aggregates(),
        *[agg.alias(name) for name, agg in extra_aggs.items()],
    ]
    return with_indicators(
        with_finite_measures(readings).groupBy(*keys).agg(*aggregates)
    )


def combine_totals(existing: DataFrame, incoming: DataFrame, *keys: str) -> DataFrame:
    """Merge existing and incoming totals by ``keys`` and recompute the KPIs."""
    return with_indicators(
        existing.unionByName(incoming).groupBy(*keys).agg(*merge_aggregates())
    )
