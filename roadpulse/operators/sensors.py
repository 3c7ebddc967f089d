"""Per-sensor state, label history and health checks for lateness, outages and frozen values.

Readings without a sensor ID or a valid timestamp are dropped, and redeliveries are deduplicated.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lead,
    lit,
    struct,
    when,
)

from roadpulse.functions.times import to_micros, micros_between, slot_index
from roadpulse.operators.generic.grouping import Grouping
from roadpulse.operators.generic.keyed import latest, compute_global_aggregate
from roadpulse.operators.generic.ordering import (
    max_before,
    next_value,
    rows_before,
    scan,
)
from roadpulse.operators.generic.percentiles import percentile, rank_values
from roadpulse.operators.generic.runs import Runs
from roadpulse.operators.readings import apply_per_sensor, filter_timed_readings
from roadpulse.schema import MEASURE_COLUMNS, SERIES_KEYS, TIME_ORDER
from roadpulse.session import materialize

_SENSOR_KEYS = ["sensor_id"]


def get_latest_sensor_states(readings: DataFrame) -> DataFrame:
    """Return the latest reading for each sensor, with ``outcome`` set to ``inserted``."""
    valid_readings = filter_timed_readings(readings).dropna(subset=_SENSOR_KEYS)
    states = latest(
        valid_readings, _SENSOR_KEYS, TIME_ORDER, [*SERIES_KEYS, *MEASURE_COLUMNS]
    )
    return states.withColumn("outcome", lit("inserted"))


def upsert_states(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    """Merge two ``get_latest_sensor_states`` results, keeping the newer state for each sensor.

    ``outcome`` records whether the state was ``inserted``, ``updated`` or ``unchanged``.
    """
    state = struct(*TIME_ORDER, *SERIES_KEYS, *MEASURE_COLUMNS)
    joined = stored.select("sensor_id", state.alias("old")).join(
        arrived.select("sensor_id", state.alias("new")), "sensor_id", "full"
    )
    outcome = (
        when(col("old").isNull(), "inserted")
        .when(col("new") > col("old"), "updated")
        .otherwise("unchanged")
    )
    merged = joined.withColumns({"state": greatest("old", "new"), "outcome": outcome})
    return merged.select("sensor_id", "state.*", "outcome")


def build_label_history(readings: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each sensor's road, zone and road type.

    A version is valid from its first reading until the next version; the last one is open-ended.
    """

    def build_versions(rows: DataFrame, by_sensor: Grouping) -> DataFrame:
        runs = Runs(TIME_ORDER, SERIES_KEYS).find(rows, by_sensor)
        valid_to = next_value(col("event_ts"))
        return scan(
            runs, by_sensor, TIME_ORDER, n_earlier=rows_before(), valid_to=valid_to
        )

    return apply_per_sensor(readings, SERIES_KEYS, build_versions).select(
        "sensor_id",
        (col("n_earlier") + 1).alias("version_no"),
        *SERIES_KEYS,
        col("event_ts").alias("valid_from"),
        "valid_to",
        col("n_rows").alias("n_readings"),
    )


def compute_lateness(readings: DataFrame) -> DataFrame:
    """Compute arrival delay and out-of-order statistics for each sensor.

    Delay is ``received_at`` minus the event time, and is negative if the sensor's clock is
    ahead. A reading is out of order if one with a later event time arrived before it.
    """

    def aggregate_lateness(rows: DataFrame, by_sensor: Grouping) -> DataFrame:
        arrivals = scan(
            rows, by_sensor, ["seq"], newest=max_before(col("event_ts"))
        ).select(
            "sensor_id",
            "seq",
            (col("event_ts") < col("newest")).alias("is_out_of_order"),
            micros_between("event_ts", "received_at").alias("delay_us"),
        )
        ranked = rank_values(arrivals, by_sensor, ["delay_us", "seq"])
        return ranked.groupBy("sensor_id").agg(
            count("*").alias("n_readings"),
            count_if("is_out_of_order").alias("out_of_order"),
            count_if(col("delay_us") < 0).alias("clock_ahead"),
            percentile("delay_us", 99).alias("p99_delay_us"),
            F.max("delay_us").alias("max_delay_us"),
        )

    return apply_per_sensor(
        readings, ["received_at"], aggregate_lateness, order=["seq"]
    )


def find_outages(
    readings: DataFrame, gap_threshold: timedelta = timedelta(hours=2)
) -> DataFrame:
    """Find gaps in each sensor's readings that exceed ``gap_threshold``.

    ``back_at`` is null if the outage is ongoing as of the network's latest reading. An outage
    can't fit inside a time slot of length ``gap_threshold``, so only the first and last timestamps
    of each slot need to be sorted.
    """
    slots = (
        filter_timed_readings(readings)
        .dropna(subset=_SENSOR_KEYS)
        .groupBy("sensor_id", slot_index("event_ts", gap_threshold).alias("slot"))
        .agg(
            F.min("event_ts").alias("first_at"), F.max("event_ts").alias("silent_from")
        )
    )
    back_at = lead("first_at").over(Window.partitionBy("sensor_id").orderBy("slot"))
    gaps = slots.select("sensor_id", "silent_from", back_at.alias("back_at"))
    exceeds_threshold = micros_between("silent_from", "back_at") > to_micros(
        gap_threshold
    )
    candidates = materialize(gaps.filter(exceeds_threshold | col("back_at").isNull()))

    gap_end = coalesce(
        "back_at", compute_global_aggregate(candidates, F.max("silent_from"))
    )
    gap_durations = candidates.withColumn(
        "silent_us", micros_between("silent_from", gap_end)
    )
    return gap_durations.filter(col("silent_us") > to_micros(gap_threshold))


def find_frozen_periods(readings: DataFrame, min_readings: int = 6) -> DataFrame:
    """Find runs of at least ``min_readings`` in which a sensor's three measures did not change."""
    runs = apply_per_sensor(
        readings,
        MEASURE_COLUMNS,
        Runs(TIME_ORDER, MEASURE_COLUMNS, min_rows=min_readings).find,
    )
    return runs.dropna(subset=list(MEASURE_COLUMNS)).select(
        "sensor_id",
        col("seq").alias("first_seq"),
        col("event_ts").alias("started_at"),
        "last_at",
        col("n_rows").alias("n_readings"),
        *MEASURE_COLUMNS,
    )
