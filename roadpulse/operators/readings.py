"""Preprocessing for most jobs: conform to the reading schema, clean measures, parse timestamps."""

from collections.abc import Callable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode

from roadpulse.functions.measures import finite_or_null
from roadpulse.functions.times import parse_event_time, format_utc_timestamp
from roadpulse.operators.generic.grouping import (
    Grouping,
    drop_duplicate_rows,
    apply_per_key,
)
from roadpulse.schema import LABEL_COLUMNS, MEASURE_METRICS, TIME_ORDER

# Maps ``sensor_measures`` column names to their equivalents in the reading schema.
MEASUREMENT_COLUMNS = {
    "speed_kmh": "average_speed",
    "occupancy_pct": "occupancy_rate",
    "measured_at": "event_time",
}


def conform_readings(
    rows: DataFrame, column_mapping: Mapping[str, str] = MEASUREMENT_COLUMNS
) -> DataFrame:
    """Conform ``rows`` to the reading schema, renaming source columns with ``column_mapping``.

    Labels and measures are cast to the schema's types, and the timestamp mapped to ``event_time``
    is formatted as a UTC string. Other columns are preserved.
    """
    return rows.withColumnsRenamed(dict(column_mapping)).withColumns(
        {
            **{label: col(label).cast("string") for label in LABEL_COLUMNS},
            "vehicle_count": col("vehicle_count").cast("int"),
            "average_speed": col("average_speed").cast("double"),
            "occupancy_rate": col("occupancy_rate").cast("double"),
            "event_time": format_utc_timestamp("event_time"),
        }
    )


def unpivot_measures(
    rows: DataFrame, keys: Sequence[str], value_name: str
) -> DataFrame:
    """Unpivot the three measures into rows of ``keys``, ``metric_name`` and a value column."""
    metrics = [
        col(measure).alias(metric) for measure, metric in MEASURE_METRICS.items()
    ]
    return rows.unpivot(list(keys), metrics, "metric_name", value_name)


def with_finite_measures(readings: DataFrame) -> DataFrame:
    """Replace non-finite speeds and occupancies with null."""
    return readings.withColumns(
        {
            "average_speed": finite_or_null("average_speed"),
            "occupancy_rate": finite_or_null("occupancy_rate"),
        }
    )


def with_event_ts(readings: DataFrame, time_zone: str = "Z") -> DataFrame:
    """Parse ``event_time`` into an ``event_ts`` column, which is null for invalid timestamps."""
    # Spark inlines a projected expression into every filter on it. A generator avoids reparsing.
    parsed_ts = explode(array(parse_event_time(col("event_time"), time_zone)))
    return readings.withColumn("event_ts", parsed_ts)


def filter_timed_readings(
    readings: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Keep readings with a valid time, up to ``as_of`` if given; null out non-finite measures."""
    rows = with_finite_measures(with_event_ts(readings))
    return rows.filter(
        col("event_ts") <= as_of if as_of else col("event_ts").isNotNull()
    )


def deduplicate_timed_readings(readings: DataFrame, *columns: str) -> DataFrame:
    """Select distinct ``seq``, ``event_ts`` and ``columns`` from readings with a valid time."""
    return (
        filter_timed_readings(readings).select("seq", "event_ts", *columns).distinct()
    )


def apply_per_timeline(
    readings: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    transform: Callable[[DataFrame, Grouping], DataFrame],
    order: Sequence[str] = TIME_ORDER,
) -> DataFrame:
    """Deduplicate timed readings per key and apply a ``transform`` that scans them in ``order``."""
    return apply_per_key(
        filter_timed_readings(readings).select("seq", "event_ts", *keys, *columns),
        keys,
        lambda rows, grouping: transform(
            drop_duplicate_rows(rows, grouping, order), grouping
        ),
        sized_like=readings,
    )


def apply_per_sensor(
    readings: DataFrame,
    columns: Sequence[str],
    transform: Callable[[DataFrame, Grouping], DataFrame],
    order: Sequence[str] = TIME_ORDER,
) -> DataFrame:
    """Run ``apply_per_timeline`` keyed by sensor, dropping readings with a null ``sensor_id``."""
    return apply_per_timeline(
        readings.dropna(subset="sensor_id"), ["sensor_id"], columns, transform, order
    )
