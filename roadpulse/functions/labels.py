"""Display strings built from labels. They aren't unique, so never use them as group or join keys."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, format_string, lit


def _format_legend(template: str, *label_cols: str) -> Column:
    return format_string(
        template, *[coalesce(col_name, lit("")) for col_name in label_cols]
    )


def holder_key() -> Column:
    """Return the display key, formatted as ``sensor-road-zone``."""
    return _format_legend("%s-%s-%s", "sensor_id", "road_id", "zone_name")


def vehicle_legend() -> Column:
    """Return the vehicle chart's series legend, formatted as ``zone - road``."""
    return _format_legend("%s - %s", "zone_name", "road_id")


def speed_legend() -> Column:
    """Return the speed chart's series legend, formatted as ``road (type)``."""
    return _format_legend("%s (%s)", "road_id", "road_type")


def occupancy_legend() -> Column:
    """Return the occupancy gauges' series legend, which is the zone name."""
    return _format_legend("%s", "zone_name")
