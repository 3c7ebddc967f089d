"""Colour bands and status labels for the dashboard."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col, when


@dataclass(frozen=True)
class Bands:
    """Labelled ranges: ``steps`` maps inclusive lower bounds to labels; ``base`` applies below."""

    base: str
    steps: dict[float, str]

    def of(self, col_name: str) -> Column:
        """Return the band label for ``col_name``, or null if the value is null."""
        value = col(col_name)
        band = when(value.isNull(), None)
        for lower_bound in sorted(self.steps, reverse=True):
            band = band.when(value >= lower_bound, self.steps[lower_bound])
        return band.otherwise(self.base)


# Dashboard panel thresholds.
VEHICLE_BANDS = Bands("green", {50: "yellow", 80: "red"})
SPEED_BANDS = Bands("red", {30: "yellow", 50: "green"})
OCCUPANCY_BANDS = Bands("green", {50: "yellow", 70: "orange", 85: "red"})
TOP_ROAD_BANDS = Bands("green", {30: "yellow", 70: "red"})

# Status labels and colours, based on the number of congested series.
STATUS_LABELS = Bands("Fluide", {1: "Modéré", 3: "Critique"})
STATUS_BANDS = Bands("green", {1: "orange", 3: "red"})
