"""Data quality checks, deduplication and zone name normalisation for readings."""

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    lower,
    min_by,
    pandas_udf,
    struct,
    trim,
    when,
)

from roadpulse.functions.measures import finite_or_null
from roadpulse.functions.times import parse_event_time
from roadpulse.operators.generic.grouping import apply_per_key
from roadpulse.operators.generic.keyed import join_lookup
from roadpulse.operators.readings import with_event_ts, with_finite_measures
from roadpulse.schema import LABEL_COLUMNS, MEASURE_COLUMNS, SERIES_KEYS
from roadpulse.session import materialize

QUALITY_FLAGS = ("missing_label", "missing_measure", "out_of_range", "bad_time")


def _any_of(*conditions: Column | str) -> Column:
    """Return whether any of ``conditions`` is true. The result is never null."""
    return greatest(lit(False), *conditions)


def is_flagged() -> Column:
    """Return whether a row from ``flag_readings`` fails any quality check."""
    return _any_of(*QUALITY_FLAGS)


def flag_readings(readings: DataFrame) -> DataFrame:
    """Drop exact duplicates and add the four non-null ``QUALITY_FLAGS`` columns.

    A label is missing if it is null or empty, and a measure if it is null or non-finite.
    Negative measures and occupancies over 100 percent are out of range.
    """
    vehicles = col("vehicle_count")
    speed = finite_or_null("average_speed")
    occupancy = finite_or_null("occupancy_rate")
    # Duplicates share a seq. Partitioning by it first bounds the rows each task keeps in memory,
    # while heavily duplicated readings are still deduplicated before the shuffle.
    deduplicated = apply_per_key(readings, ["seq"], lambda rows, _: rows.distinct())
    return deduplicated.withColumns(
        {
            "missing_label": _any_of(
                *[coalesce(label, lit("")) == "" for label in LABEL_COLUMNS]
            ),
            "missing_measure": _any_of(
                vehicles.isNull(), speed.isNull(), occupancy.isNull()
            ),
            "out_of_range": _any_of(
                vehicles < 0, speed < 0, ~occupancy.between(0, 100)
            ),
            "bad_time": parse_event_time(col("event_time")).isNull(),
        }
    )


def count_failures(flagged: DataFrame) -> DataFrame:
    """Return ``(check_name, n_failed)`` for each of the ``QUALITY_FLAGS``."""
    counts = flagged.agg(*[count_if(flag).alias(flag) for flag in QUALITY_FLAGS])
    return counts.unpivot([], list(QUALITY_FLAGS), "check_name", "n_failed")


def deduplicate(readings: DataFrame) -> DataFrame:
    """Keep one reading per sensor and timestamp, with the original row count in ``copies``.

    The row with the highest ``seq`` is kept, so a correction replaces the original. Readings
    without a sensor ID or a valid timestamp can only be identified by ``seq``.
    """
    is_missing_key = col("sensor_id").isNull() | col("event_ts").isNull()
    groups = with_finite_measures(with_event_ts(readings)).groupBy(
        "event_ts", "sensor_id", when(is_missing_key, col("seq"))
    )
    latest_readings = groups.agg(
        F.max(struct("seq", *SERIES_KEYS, *MEASURE_COLUMNS)).alias("winner"),
        count("*").alias("copies"),
    )
    return latest_readings.select("*", "winner.*").select(
        "seq", "sensor_id", "event_ts", *SERIES_KEYS, *MEASURE_COLUMNS, "copies"
    )


def build_zone_name_mapping(readings: DataFrame) -> DataFrame:
    """Map each zone name variant to its canonical (most frequent) spelling.

    Variants match if they differ only in case, surrounding spaces or Unicode composition.
    ``merged_vehicles`` is the zone's total vehicle count across all variants.
    """

    # Spark has no Unicode normalisation. The UDF processes distinct spellings, not every reading.
    @pandas_udf("string")
    def normalize_unicode(names: pd.Series) -> pd.Series:
        return names.str.normalize("NFC")

    variants = materialize(
        readings.where(col("zone_name").isNotNull())
        .groupBy("zone_name")
        .agg(count("*").alias("n_readings"), F.sum("vehicle_count").alias("vehicles"))
        .withColumn("plain_name", lower(normalize_unicode(trim("zone_name"))))
    )
    canonical_names = variants.groupBy("plain_name").agg(
        min_by("zone_name", struct(-col("n_readings"), "zone_name")).alias(
            "canonical_zone"
        ),
        F.sum("vehicles").alias("merged_vehicles"),
    )
    return join_lookup(variants, canonical_names, ["plain_name"]).drop(
        "vehicles", "plain_name"
    )
