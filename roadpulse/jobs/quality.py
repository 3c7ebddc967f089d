"""Jobs that publish data quality results for sensor readings."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from roadpulse.operators import coverage, quality
from roadpulse.operators.generic.passes import staged
from roadpulse.sources.published import publish

CLEAN_TABLE = "clean_readings"
QUARANTINE_TABLE = "quarantined_readings"
FAILURES_TABLE = "failed_checks"
SKETCH_TABLE = "sensor_sketches"


class ScreeningResult(NamedTuple):
    """The tables published by ``screen_readings``, read back from storage."""

    clean: DataFrame
    quarantine: DataFrame
    failures: DataFrame


def screen_readings(readings: DataFrame, out_dir: str) -> ScreeningResult:
    """Split deduplicated readings into clean and quarantine tables, and count failed checks."""
    with staged(readings) as staged_readings:
        # Spark pushes each table's filter below the shuffle, so each reading is shuffled only once.
        flagged = quality.flag_readings(staged_readings)
        valid_readings = flagged.filter(~quality.is_flagged()).drop(
            *quality.QUALITY_FLAGS
        )
        quarantine = publish(
            flagged.filter(quality.is_flagged()), f"{out_dir}/{QUARANTINE_TABLE}"
        )
        clean = publish(valid_readings, f"{out_dir}/{CLEAN_TABLE}")
    return ScreeningResult(
        clean=clean,
        quarantine=quarantine,
        failures=publish(
            quality.count_failures(quarantine), f"{out_dir}/{FAILURES_TABLE}"
        ),
    )


def count_active_sensors(readings: DataFrame, out_dir: str) -> DataFrame:
    """Publish a sensor sketch per zone and day, and count sensors using only those sketches."""
    sketches = publish(coverage.sensor_sketches(readings), f"{out_dir}/{SKETCH_TABLE}")
    return coverage.active_sensors(sketches)
