"""Reconstruction of the live view's history from readings.

*Ticks* are the multiples of a step since the epoch, up to the latest reading's timestamp. Each
series is forward-filled to every tick, with no staleness limit. Instead of joining ticks to
readings, each reading is assigned the range of ticks for which it is current.
"""

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    try_divide,
    when,
)

from roadpulse.functions.measures import CONGESTION
from roadpulse.functions.times import (
    HOUR,
    ceil_slot_index,
    shift_time,
    slot_index,
    slot_start,
)
from roadpulse.operators.gauges import DASHBOARD_SPAN
from roadpulse.operators.generic.grouping import Grouping, apply_per_key
from roadpulse.operators.generic.keyed import (
    explode_range,
    latest,
    compute_global_aggregate,
)
from roadpulse.operators.generic.ordering import next_value, scan
from roadpulse.operators.readings import (
    unpivot_measures,
    apply_per_timeline,
    filter_timed_readings,
)
from roadpulse.schema import MEASURE_COLUMNS, SERIES_KEYS, TIME_ORDER
from roadpulse.session import materialize

SCRAPE_INTERVAL = timedelta(seconds=2)

# Fraction of readings sampled to estimate the latest timestamp, and so how much history to skip.
_PROBED_SHARE = 0.01


def sample_and_hold(
    readings: DataFrame,
    step: timedelta = SCRAPE_INTERVAL,
    span: timedelta | None = DASHBOARD_SPAN,
    as_of: datetime | None = None,
) -> DataFrame:
    """Forward-fill each series to every tick (``sample_ts``) in the last ``span``.

    The span ends at ``as_of`` or the latest reading, and includes both ends. A span of ``None``
    replays all history. A series has no samples before its first reading.
    """
    tick_ranges = _downsample_and_hold(readings, step, span, as_of)
    samples = explode_range(tick_ranges, "tick", col("first_tick"), col("last_tick"))
    sample_ts = slot_start(col("tick"), step).alias("sample_ts")
    return samples.select(*SERIES_KEYS, sample_ts, "seq", *MEASURE_COLUMNS)


def as_gauge_samples(resampled: DataFrame, exporter: str = "replay") -> DataFrame:
    """Convert ``sample_and_hold`` output to scraped gauge samples for the ``gauges`` operators."""
    samples = unpivot_measures(resampled, [*SERIES_KEYS, "sample_ts"], "sample_value")
    return samples.withColumn("exporter", lit(exporter))


def replay_zone_kpis(readings: DataFrame, step: timedelta = HOUR) -> DataFrame:
    """Compute live series count, vehicles, mean speed and congested series per zone and tick."""
    sum_columns = ("n_series", "vehicles", "speed_sum", "n_speeds", "congested")
    # Pre-aggregate series that share a tick range before exploding the range.
    range_totals = (
        _downsample_and_hold(readings, step)
        .groupBy("zone_name", "first_tick", "last_tick")
        .agg(
            count("*").alias("n_series"),
            F.sum("vehicle_count").alias("vehicles"),
            F.sum("average_speed").alias("speed_sum"),
            count("average_speed").alias("n_speeds"),
            count_if(CONGESTION.matches()).alias("congested"),
        )
    )
    zone_totals = (
        explode_range(range_totals, "tick", col("first_tick"), col("last_tick"))
        .groupBy(slot_start(col("tick"), step).alias("sample_ts"), "zone_name")
        .agg(*[F.sum(name).alias(name) for name in sum_columns])
    )
    avg_speed = try_divide("speed_sum", "n_speeds").alias("avg_speed")
    return zone_totals.select(
        "sample_ts", "zone_name", "n_series", "vehicles", avg_speed, "congested"
    )


def held_series_summary(
    readings: DataFrame, step: timedelta = SCRAPE_INTERVAL
) -> DataFrame:
    """Compute the chart legend statistics over all history, as if every tick had been sampled.

    Each reading is weighted by the number of ticks it covers, so the samples are never generated.
    """
    # The duration of a series' last reading depends on the global maximum timestamp. Keep it in
    # a separate group with a weight of one tick until that timestamp is known.
    n_ticks = coalesce(col("last_tick") - col("first_tick") + 1, lit(1))
    open_since = when(col("last_tick").isNull(), col("event_ts")).alias("open_since")
    measures = ["vehicle_count", "average_speed"]
    partial_aggs = materialize(
        apply_per_timeline(
            readings, SERIES_KEYS, measures, partial(_assign_tick_ranges, step=step)
        )
        .groupBy(*SERIES_KEYS, open_since)
        .agg(
            F.sum(n_ticks).alias("n_ticks"),
            *(
                F.sum(col(m).cast("double") * n_ticks).alias(f"{m}_sum")
                for m in measures
            ),
            *(
                F.sum(when(col(m).isNotNull(), n_ticks)).alias(f"{m}_ticks")
                for m in measures
            ),
            F.max("vehicle_count").alias("max_vehicles"),
            F.min("average_speed").alias("min_speed"),
        )
    )
    last_tick = slot_index(
        compute_global_aggregate(partial_aggs, F.max("open_since")), step
    )
    weight = coalesce(last_tick - ceil_slot_index("open_since", step) + 1, lit(1))

    def weighted_sum(name: str) -> Column:
        return F.sum(col(name) * weight)

    return (
        partial_aggs.filter(weight > 0)
        .groupBy(*SERIES_KEYS)
        .agg(
            weighted_sum("n_ticks").alias("n_ticks"),
            (
                weighted_sum("vehicle_count_sum") / weighted_sum("vehicle_count_ticks")
            ).alias("mean_vehicles"),
            F.max("max_vehicles").alias("max_vehicles"),
            (
                weighted_sum("average_speed_sum") / weighted_sum("average_speed_ticks")
            ).alias("mean_speed"),
            F.min("min_speed").alias("min_speed"),
        )
    )


def _downsample_and_hold(
    readings: DataFrame,
    step: timedelta,
    span: timedelta | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Downsample before ``_assign_tick_ranges``, for when readings far outnumber ticks.

    Only a series' last reading per tick is shuffled, and history before the span collapses to one
    row. The cutoff is estimated from a sample. The span can't end before the sample's latest
    timestamp, so sampling affects performance but never the result.
    """

    def get_end_ts(rows: DataFrame) -> Column:
        return (
            lit(as_of) if as_of else compute_global_aggregate(rows, F.max("event_ts"))
        )

    def clamp_to_span(tick: Column | str, end_ts: Column) -> Column:
        return greatest(tick, ceil_slot_index(shift_time(end_ts, -span), step))

    tick = ceil_slot_index("event_ts", step)
    if span is not None:
        tick = clamp_to_span(
            tick,
            get_end_ts(filter_timed_readings(readings.sample(_PROBED_SHARE, seed=0))),
        )
    rows = filter_timed_readings(readings, as_of).withColumn("tick", tick)
    downsampled = materialize(
        latest(rows, [*SERIES_KEYS, "tick"], TIME_ORDER, MEASURE_COLUMNS).drop("tick")
    )

    end_ts = get_end_ts(downsampled)
    tick_ranges = apply_per_key(
        downsampled, SERIES_KEYS, partial(_assign_tick_ranges, step=step)
    )
    tick_ranges = tick_ranges.withColumn(
        "last_tick", coalesce("last_tick", slot_index(end_ts, step))
    )
    return (
        tick_ranges
        if span is None
        else tick_ranges.withColumn("first_tick", clamp_to_span("first_tick", end_ts))
    )


def _assign_tick_ranges(
    rows: DataFrame, by_series: Grouping, step: timedelta
) -> DataFrame:
    """Add ``first_tick`` and ``last_tick``, dropping rows superseded before their first tick.

    ``last_tick`` is null for the last reading of each series.
    """
    with_next_ts = scan(
        rows, by_series, TIME_ORDER, next_ts=next_value(col("event_ts"))
    )
    tick_bounds = {
        "first_tick": ceil_slot_index("event_ts", step),
        "last_tick": ceil_slot_index("next_ts", step) - 1,
    }
    return with_next_ts.withColumns(tick_bounds).filter(
        "last_tick IS NULL OR first_tick <= last_tick"
    )
