"""Streaming jobs that maintain event-time tables and handle arbitrarily late data."""

from collections.abc import Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when
from pyspark.sql.streaming import StreamingQuery

from roadpulse.functions.times import (
    HOUR,
    QUARTER_HOUR,
    floor_time,
    shift_time,
    slot_index,
    slot_start,
    utc_date,
)
from roadpulse.operators import congestion, gauges, history
from roadpulse.operators.generic.keyed import (
    explode_range,
    join_lookup,
    compute_global_aggregate,
)
from roadpulse.operators.readings import filter_timed_readings
from roadpulse.operators.totals import (
    merge_aggregates,
    merge_aggregates_sql,
    compute_totals,
    with_indicators,
)
from roadpulse.schema import MEASURE_COLUMNS
from roadpulse.session import cached
from roadpulse.sources.folders import Folder, Load
from roadpulse.sources.published import MergeSpec
from roadpulse.streaming.running import for_each_load, log_path, open_result_table

_GAUGE_PARTITION_INTERVAL = timedelta(minutes=10)


def zone_windows(
    readings: DataFrame,
    job_dir: str,
    every: timedelta | None = None,
    width: timedelta = timedelta(minutes=5),
    deadline: timedelta = timedelta(minutes=10),
) -> StreamingQuery:
    """Maintain totals per zone and tumbling window, and log late readings.

    A reading is late if it was received more than ``deadline`` after its window's end, and counts
    only towards ``n_late``. Unlike a watermark, this rule is independent of micro-batch boundaries.
    """
    spark = readings.sparkSession
    table = open_result_table(spark, job_dir, "day")
    late_log = Folder(spark, log_path(job_dir))
    keys = ("zone_name", "window_start", "day")

    def process_batch(batch_df: DataFrame, load: Load) -> None:
        windowed_df = filter_timed_readings(batch_df).withColumn(
            "window_start", floor_time("event_ts", width)
        )
        is_late = col("received_at") > shift_time("window_start", width + deadline)
        late_log.add_load(load, windowed_df.filter(is_late).write.parquet)

        masked_df = windowed_df.withColumns(
            {name: when(~is_late, col(name)) for name in MEASURE_COLUMNS}
        )
        totals_df = compute_totals(
            masked_df.withColumn("day", utc_date("window_start")),
            *keys,
            n_late=count_if(is_late),
        )
        on_time_df = totals_df.withColumn(
            "n_readings", col("n_readings") - col("n_late")
        )
        table.append(
            with_indicators(on_time_df),
            MergeSpec(keys, merge_aggregates_sql("n_late")),
            load,
        )

    return for_each_load(readings, process_batch, job_dir, every)


def sliding_road_speed(
    readings: DataFrame,
    job_dir: str,
    every: timedelta | None = None,
    width: timedelta = HOUR,
    slide: timedelta = QUARTER_HOUR,
) -> StreamingQuery:
    """Maintain totals per road over sliding windows of ``width`` that start every ``slide``.

    Readings are pre-aggregated into panes of length ``slide``, and only those partial aggregates
    are exploded into windows.
    """
    if width % slide:
        raise ValueError(
            f"A window of {width} is no whole number of slides of {slide}."
        )
    table = open_result_table(readings.sparkSession, job_dir, "day")
    keys = ("road_id", "window_start", "day")

    def process_batch(batch_df: DataFrame, load: Load) -> None:
        panes_df = compute_totals(
            filter_timed_readings(batch_df),
            "road_id",
            slot_index("event_ts", slide).alias("pane"),
        )
        totals_df = (
            explode_range(
                panes_df, "start", col("pane") - (width // slide - 1), col("pane")
            )
            .withColumn("window_start", slot_start(col("start"), slide))
            .withColumn("day", utc_date("window_start"))
            .groupBy(*keys)
            .agg(*merge_aggregates())
        )
        table.append(
            with_indicators(totals_df), MergeSpec(keys, merge_aggregates_sql()), load
        )

    measures_df = readings.select("road_id", "event_time", *MEASURE_COLUMNS)
    return for_each_load(measures_df, process_batch, job_dir, every)


def congestion_sessions(
    readings: DataFrame,
    job_dir: str,
    every: timedelta | None = None,
    gap: timedelta = congestion.SESSION_GAP,
) -> StreamingQuery:
    """Maintain congestion sessions per road, merging those that new readings extend or connect.

    Sessions are partitioned by the ``day`` of their last reading, so a micro-batch can prune
    partitions too old to merge with its readings. It appends the updated sessions, plus tombstones
    (``n_readings = 0``) for the sessions they replace.
    """
    table = open_result_table(readings.sparkSession, job_dir, "day")
    merge_spec = MergeSpec(("road_id", "last_at", "day"), keep="n_readings > 0")

    def with_day(sessions_df: DataFrame) -> DataFrame:
        return sessions_df.withColumn("day", utc_date("last_at"))

    def read_merge_candidates(new_df: DataFrame) -> DataFrame:
        bounds_df = new_df.groupBy("road_id").agg(
            shift_time(F.min("started_at"), -gap).alias("from_at"),
            shift_time(F.max("last_at"), gap).alias("until_at"),
        )
        recent_df = table.read().filter(
            col("day")
            >= compute_global_aggregate(bounds_df, utc_date(F.min("from_at")))
        )
        joined_df = join_lookup(recent_df, bounds_df, ["road_id"])
        return joined_df.filter("last_at >= from_at AND started_at <= until_at").select(
            *new_df.columns
        )

    def process_batch(batch_df: DataFrame, load: Load) -> None:
        new_df = with_day(congestion.sessions(batch_df, gap))
        if not table.exists():
            table.append(new_df, merge_spec, load)
        elif not table.includes(load):
            with cached(new_df), cached(read_merge_candidates(new_df)) as candidates_df:
                merged_df = with_day(
                    congestion.merge_sessions(candidates_df.unionByName(new_df), gap)
                )
                tombstones_df = candidates_df.withColumn("n_readings", lit(0))
                table.append(
                    merge_spec.apply([tombstones_df, merged_df]), merge_spec, load
                )

    return for_each_load(
        history.filter_congested_readings(readings), process_batch, job_dir, every
    )


def join_gauge_streams(
    streams: Sequence[DataFrame], job_dir: str, every: timedelta | None = None
) -> StreamingQuery:
    """Maintain one row per series and timestamp with whichever of its three gauges have arrived.

    A stream-stream outer join requires a watermark and would drop matching samples that arrive
    after it. Instead, partial rows are written immediately and later samples are upserted.
    The gauges may arrive in separate ``streams`` or mixed in one; other metrics are ignored.
    """
    samples_df = reduce(lambda acc, df: acc.unionByName(df), streams)
    table = open_result_table(samples_df.sparkSession, job_dir, "slot")
    merge_spec = MergeSpec(
        (*gauges.SERIES_INSTANT_KEYS, "slot"), gauges.GAUGE_MERGE_SQL
    )

    def process_batch(batch_df: DataFrame, load: Load) -> None:
        slot = slot_index("sample_ts", _GAUGE_PARTITION_INTERVAL)
        table.append(
            gauges.join_gauges(batch_df).withColumn("slot", slot), merge_spec, load
        )

    is_gauge = col("metric_name").isin(*gauges.GAUGE_COLUMNS.values())
    return for_each_load(samples_df.filter(is_gauge), process_batch, job_dir, every)
