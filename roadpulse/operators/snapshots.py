"""Current values. A *snapshot* has one row per series, with its labels and three measures.

Readings are ordered by event time and then by ``seq``, so a late arrival never replaces a
newer reading. Pass ``as_of`` for a point-in-time snapshot.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, equal_null, struct

from roadpulse.functions.bands import OCCUPANCY_BANDS, SPEED_BANDS, VEHICLE_BANDS
from roadpulse.functions.labels import holder_key
from roadpulse.functions.measures import CONGESTION
from roadpulse.operators.generic.keyed import latest, join_lookup
from roadpulse.operators.readings import unpivot_measures, filter_timed_readings
from roadpulse.schema import PLACEMENT_KEYS, MEASURE_COLUMNS, SERIES_KEYS, TIME_ORDER
from roadpulse.session import materialize


def series_snapshot(readings: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Return the latest reading for each series, across all sensors."""
    snapshot = latest(
        filter_timed_readings(readings, as_of),
        SERIES_KEYS,
        TIME_ORDER,
        ["sensor_id", *MEASURE_COLUMNS],
    )
    return snapshot.select(
        *SERIES_KEYS, "seq", "sensor_id", "event_ts", *MEASURE_COLUMNS
    )


def with_bands(snapshot: DataFrame) -> DataFrame:
    """Add a colour band column for each measure."""
    return snapshot.withColumns(
        {
            "vehicle_band": VEHICLE_BANDS.of("vehicle_count"),
            "speed_band": SPEED_BANDS.of("average_speed"),
            "occupancy_band": OCCUPANCY_BANDS.of("occupancy_rate"),
        }
    )


def get_latest_per_placement(
    readings: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Return the latest reading for each placement (sensor, road and zone)."""
    placements = latest(
        filter_timed_readings(readings, as_of),
        PLACEMENT_KEYS,
        TIME_ORDER,
        ["road_type", *MEASURE_COLUMNS],
    )
    key = holder_key().alias("holder_key")
    return placements.select(
        *PLACEMENT_KEYS, key, "road_type", "seq", "event_ts", *MEASURE_COLUMNS
    )


def first_registered_snapshot(
    readings: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Return the snapshot a gauge registry exports, with the ``sensor_id`` that owns each series.

    A registry permanently binds a series to the first placement that registers its labels. Each
    placement therefore keeps its first road type, and later placements in the series are hidden.
    """
    return _resolve_series_owners(_get_registered_placements(readings, as_of))


def hidden_holders(readings: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Find placements that ``first_registered_snapshot`` hides or shows with a stale road type."""
    placements = materialize(_get_registered_placements(readings, as_of))
    owners = _resolve_series_owners(placements).select(
        *SERIES_KEYS, col("sensor_id").alias("exported_sensor_id")
    )
    flagged = join_lookup(placements, owners, SERIES_KEYS).select(
        *PLACEMENT_KEYS,
        col("road_type").alias("kept_type"),
        "latest_type",
        "exported_sensor_id",
        (~equal_null("sensor_id", "exported_sensor_id")).alias("is_hidden"),
        (~equal_null("road_type", "latest_type")).alias("is_retyped"),
        CONGESTION.matches().alias("congested"),
    )
    return flagged.filter("is_hidden OR is_retyped")


def as_gauges(snapshot: DataFrame) -> DataFrame:
    """Unpivot ``snapshot`` into three rows per series, with ``metric_name`` and ``gauge_value``."""
    gauges = unpivot_measures(snapshot, [*SERIES_KEYS, "sensor_id"], "gauge_value")
    return gauges.select(*SERIES_KEYS, "metric_name", "sensor_id", "gauge_value")


def _get_registered_placements(
    readings: DataFrame, as_of: datetime | None
) -> DataFrame:
    """Return each placement's first road type and sort keys, with its latest type and measures."""
    first_and_last = (
        filter_timed_readings(readings, as_of)
        .groupBy(*PLACEMENT_KEYS)
        .agg(
            F.min(struct(*TIME_ORDER, "road_type")).alias("first"),
            F.max(struct(*TIME_ORDER, "road_type", *MEASURE_COLUMNS)).alias("last"),
        )
    )
    latest_type = col("last.road_type").alias("latest_type")
    return first_and_last.select(
        *PLACEMENT_KEYS,
        "first.*",
        latest_type,
        *[f"last.{name}" for name in MEASURE_COLUMNS],
    )


def _resolve_series_owners(placements: DataFrame) -> DataFrame:
    earliest = F.min(struct(*TIME_ORDER, "sensor_id", *MEASURE_COLUMNS)).alias("owner")
    return (
        placements.groupBy(*SERIES_KEYS)
        .agg(earliest)
        .select(*SERIES_KEYS, "owner.*")
        .drop(*TIME_ORDER)
    )
