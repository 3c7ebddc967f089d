"""Time series metrics for speed: rolling means and time spent in each band.

Redelivered rows are deduplicated.
"""

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    try_divide,
    unix_micros,
    when,
    zeroifnull,
)

from roadpulse.functions.bands import SPEED_BANDS
from roadpulse.functions.times import (
    DAY,
    to_micros,
    micros_between,
    shift_time,
    slot_index,
    slot_start,
    utc_date,
)
from roadpulse.operators.generic.grouping import (
    Grouping,
    drop_duplicate_rows,
    apply_per_key,
)
from roadpulse.operators.generic.keyed import (
    broadcast_if_small,
    explode_range,
    join_lookup,
)
from roadpulse.operators.generic.ordering import next_value, scan, sum_before
from roadpulse.operators.readings import apply_per_sensor, filter_timed_readings
from roadpulse.schema import TIME_ORDER

_ROLLING_SUMS = ("n_readings", "vehicles", "n_counts", "speed_sum", "n_speeds")


def rolling_road_speed(
    readings: DataFrame, span: timedelta = timedelta(minutes=5)
) -> DataFrame:
    """Compute each road's rolling reading count, vehicle total and mean speed at every reading.

    The window is the trailing ``span``. A sliding frame would recompute every window, in one task
    per road. Instead, time is bucketed into slots of one ``span``, and each reading is replicated
    into the next slot at the same offset. A window is then two running sums within one slot: the
    current slot's readings up to an offset, plus the previous slot's from that offset onwards.
    """
    replicated = (
        filter_timed_readings(readings.dropna(subset="road_id"))
        .select("seq", "road_id", "event_ts", "vehicle_count", "average_speed")
        .withColumn("is_own", explode(lit([True, False])))
        .withColumn("slot", slot_index("event_ts", span) + (~col("is_own")).cast("int"))
        .withColumn("offset", pmod(unix_micros("event_ts"), lit(to_micros(span))))
    )

    def add_rolling_sums(rows: DataFrame, by_slot: Grouping) -> DataFrame:
        compute_sums = (
            _compute_skewed_rolling_sums if by_slot.in_pieces else _compute_rolling_sums
        )
        with_sums = compute_sums(
            drop_duplicate_rows(rows, by_slot, ["offset", "seq"]), by_slot
        )
        return with_sums.filter("is_own").select(
            "seq", "road_id", "event_ts", *_ROLLING_SUMS
        )

    return apply_per_key(replicated, ["slot", "road_id"], add_rolling_sums).select(
        "seq",
        "road_id",
        "event_ts",
        "n_readings",
        when(col("n_counts") > 0, col("vehicles")).alias("vehicles"),
        try_divide("speed_sum", "n_speeds").alias("avg_speed"),
    )


def _rolling_sum_terms(condition: Column) -> dict[str, Column]:
    """Return a reading's contribution to each of ``_ROLLING_SUMS`` if ``condition``, else 0."""
    terms = {
        "n_readings": lit(1),
        "vehicles": col("vehicle_count"),
        "n_counts": isnotnull("vehicle_count").cast("int"),
        "speed_sum": col("average_speed"),
        "n_speeds": isnotnull("average_speed").cast("int"),
    }
    return {name: zeroifnull(when(condition, term)) for name, term in terms.items()}


def _compute_rolling_sums(rows: DataFrame, by_slot: Grouping) -> DataFrame:
    current_terms = _rolling_sum_terms(col("is_own"))
    previous_terms = _rolling_sum_terms(~col("is_own"))
    asc_window = by_slot.window(["offset"])
    desc_window = by_slot.window([desc("offset")])
    return rows.withColumns(
        {
            name: F.sum(current_terms[name]).over(asc_window)
            + F.sum(previous_terms[name]).over(desc_window)
            for name in _ROLLING_SUMS
        }
    )


def _compute_skewed_rolling_sums(rows: DataFrame, by_slot: Grouping) -> DataFrame:
    """Compute rolling sums for skewed keys, pre-aggregating by offset so chunks never split ties."""
    offset_keys = [*by_slot.keys, "offset"]
    slot_conditions = {"own": col("is_own"), "older": ~col("is_own")}
    offset_sums = rows.groupBy(*offset_keys).agg(
        *[
            F.sum(term).alias(f"{prefix}_{name}")
            for prefix, condition in slot_conditions.items()
            for name, term in _rolling_sum_terms(condition).items()
        ]
    )

    def accumulate(sums: DataFrame, prefix: str, order: Column) -> DataFrame:
        names = [f"{prefix}_{name}" for name in _ROLLING_SUMS]
        preceding_sums = {f"before_{name}": sum_before(col(name)) for name in names}
        running_sums = {name: col(name) + col(f"before_{name}") for name in names}
        return (
            scan(sums, by_slot, [order], **preceding_sums)
            .withColumns(running_sums)
            .drop(*preceding_sums)
        )

    offset_sums = accumulate(
        accumulate(offset_sums, "own", asc("offset")), "older", desc("offset")
    )
    totals = [
        (col(f"own_{name}") + col(f"older_{name}")).alias(name)
        for name in _ROLLING_SUMS
    ]
    return join_lookup(
        rows, broadcast_if_small(offset_sums.select(*offset_keys, *totals)), offset_keys
    )


def time_in_speed_band(
    readings: DataFrame, max_duration: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Compute the time, and share of time, that sensors spent in each speed band per road and day.

    A reading is valid until its sensor's next reading, capped at ``max_duration``. A sensor's last
    reading has zero duration. Readings without a speed are assigned the ``unknown`` band.
    """
    add_next_ts = partial(scan, order=TIME_ORDER, next_ts=next_value(col("event_ts")))
    intervals = (
        apply_per_sensor(readings, ["road_id", "average_speed"], add_next_ts)
        .dropna(subset="next_ts")
        .withColumn("until", least("next_ts", shift_time("event_ts", max_duration)))
    )

    day_start = slot_start(col("day"), DAY)
    day_end = slot_start(col("day") + 1, DAY)
    duration_us = micros_between(
        greatest("event_ts", day_start), least("until", day_end)
    )
    band_durations = (
        explode_range(
            intervals, "day", slot_index("event_ts", DAY), slot_index("until", DAY)
        )
        .groupBy(
            "road_id",
            utc_date(day_start).alias("event_date"),
            coalesce(SPEED_BANDS.of("average_speed"), lit("unknown")).alias("band"),
        )
        .agg(F.sum(duration_us.cast("double")).alias("held_us"))
        .filter("held_us > 0")
    )
    daily_total_us = F.sum("held_us").over(Window.partitionBy("road_id", "event_date"))
    return band_durations.withColumns(
        {
            "held_seconds": col("held_us") / 1e6,
            "time_share": col("held_us") / daily_total_us,
        }
    ).drop("held_us")
