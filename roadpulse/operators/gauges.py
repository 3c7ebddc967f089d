"""Queries over scraped gauges. Inputs use the ``gauge_samples`` schema."""

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    desc,
    expr,
    least,
    lit,
    max_by,
    when,
)

from roadpulse.functions.bands import OCCUPANCY_BANDS, SPEED_BANDS, VEHICLE_BANDS, Bands
from roadpulse.functions.labels import occupancy_legend, speed_legend, vehicle_legend
from roadpulse.functions.measures import CONGESTION, CongestionRule, finite_or_null
from roadpulse.functions.times import MINUTE, floor_time, shift_time, slot_index
from roadpulse.operators.generic.grouping import Grouping, apply_per_key
from roadpulse.operators.generic.keyed import (
    broadcast_if_small,
    explode_range,
    join_lookup,
    compute_global_aggregate,
)
from roadpulse.operators.generic.ordering import next_value, rows_before, scan
from roadpulse.operators.generic.runs import Runs
from roadpulse.operators.live import with_status
from roadpulse.schema import (
    GAUGE_SERIES_KEYS,
    OCCUPANCY_METRIC,
    SERIES_KEYS,
    SPEED_METRIC,
    VEHICLES_METRIC,
)

DASHBOARD_SPAN = timedelta(minutes=5)
LOOK_BACK = timedelta(minutes=5)

SERIES_INSTANT_KEYS = (*GAUGE_SERIES_KEYS, "sample_ts")
GAUGE_COLUMNS = {
    "speed": SPEED_METRIC,
    "occupancy": OCCUPANCY_METRIC,
    "vehicles": VEHICLES_METRIC,
}
# Aggregates that merge partial rows per series and timestamp, as SQL so a table can store them.
GAUGE_MERGE_SQL = {name: f"max({name})" for name in GAUGE_COLUMNS} | {
    "n_metrics": "int(sum(n_metrics))",
    "congested": (
        f"coalesce(max(speed) < {CONGESTION.speed_below} "
        f"AND max(occupancy) > {CONGESTION.occupancy_above}, false)"
    ),
}

_GAUGE_KEYS = (*GAUGE_SERIES_KEYS, "metric_name")
_JOIN_BUCKET_SIZE = timedelta(seconds=10)


def filter_trailing_window(
    samples: DataFrame,
    duration: timedelta = DASHBOARD_SPAN,
    as_of: datetime | None = None,
) -> DataFrame:
    """Keep samples in the ``duration`` ending at ``as_of`` or the latest scrape, bounds inclusive."""
    end = lit(as_of) if as_of else compute_global_aggregate(samples, F.max("sample_ts"))
    return samples.filter(col("sample_ts").between(shift_time(end, -duration), end))


def select_gauge(samples: DataFrame, name: str) -> DataFrame:
    """Select one gauge from ``GAUGE_COLUMNS`` as column ``name``, nulling non-finite values."""
    metric_samples = samples.filter(col("metric_name") == GAUGE_COLUMNS[name])
    return metric_samples.select(
        *SERIES_INSTANT_KEYS, finite_or_null("sample_value").alias(name)
    )


def join_gauges(samples: DataFrame) -> DataFrame:
    """Pivot the three gauges into one row per series and timestamp, with a ``congested`` flag.

    ``n_metrics`` counts the gauges that were sampled. A single aggregation replaces two
    outer joins.
    """
    metric = col("metric_name")
    values = {
        name: when(metric == metric_name, finite_or_null("sample_value"))
        for name, metric_name in GAUGE_COLUMNS.items()
    }
    n_metrics = metric.isin(*GAUGE_COLUMNS.values()).cast("int")
    grouped = samples.withColumns({**values, "n_metrics": n_metrics}).groupBy(
        *SERIES_INSTANT_KEYS
    )
    return grouped.agg(
        *[expr(sql).alias(name) for name, sql in GAUGE_MERGE_SQL.items()]
    )


def get_latest_non_null(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return each key's latest non-null value and its ``sample_ts``, or nulls if there is none."""
    non_null_ts = when(col(value_col).isNotNull(), col("sample_ts"))
    return df.groupBy(*keys).agg(
        F.max(non_null_ts).alias("sample_ts"),
        max_by(value_col, non_null_ts).alias(value_col),
    )


def build_vehicle_chart(samples: DataFrame) -> DataFrame:
    """Return vehicle samples with their band, legend, and series mean and maximum."""
    series_max = F.max("vehicles").alias("series_max")
    return _build_chart(
        samples, "vehicles", VEHICLE_BANDS, vehicle_legend(), series_max
    )


def build_speed_chart(samples: DataFrame) -> DataFrame:
    """Return speed samples with their band, legend, and series mean and minimum."""
    return _build_chart(
        samples,
        "speed",
        SPEED_BANDS,
        speed_legend(),
        F.min("speed").alias("series_min"),
    )


def build_occupancy_chart(samples: DataFrame) -> DataFrame:
    """Return occupancy samples with their band, legend, and series mean and maximum."""
    series_max = F.max("occupancy").alias("series_max")
    return _build_chart(
        samples, "occupancy", OCCUPANCY_BANDS, occupancy_legend(), series_max
    )


def _build_chart(
    samples: DataFrame, name: str, bands: Bands, legend: Column, extremum_agg: Column
) -> DataFrame:
    points = select_gauge(samples, name)
    series_stats = points.groupBy(*GAUGE_SERIES_KEYS).agg(
        legend.alias("legend"), avg(name).alias("series_mean"), extremum_agg
    )
    return join_lookup(
        points.withColumn("band", bands.of(name)), series_stats, GAUGE_SERIES_KEYS
    )


def build_occupancy_dials(samples: DataFrame) -> DataFrame:
    """Return the latest non-null occupancy and its band for each series."""
    dials = get_latest_non_null(
        select_gauge(samples, "occupancy"), GAUGE_SERIES_KEYS, "occupancy"
    )
    return dials.withColumn("band", OCCUPANCY_BANDS.of("occupancy"))


def filter_slow_samples(
    samples: DataFrame, rule: CongestionRule = CONGESTION
) -> DataFrame:
    """Return speed samples below the congestion threshold, with their value as ``speed``."""
    return select_gauge(samples.filter(rule.is_slow("sample_value")), "speed")


def filter_congested_samples(
    samples: DataFrame, rule: CongestionRule = CONGESTION
) -> DataFrame:
    """Return slow samples whose series also has high occupancy at the same timestamp."""
    high_occupancy = select_gauge(
        samples.filter(rule.is_dense("sample_value")), "occupancy"
    )
    return join_lookup(
        filter_slow_samples(samples, rule), high_occupancy, SERIES_INSTANT_KEYS, "semi"
    )


def compute_status_over_time(
    samples: DataFrame, rule: CongestionRule = CONGESTION
) -> DataFrame:
    """Compute the congested series count and status at every scrape, including zero counts."""
    scrapes = samples.select("sample_ts", lit(0).alias("congested"))
    congested = filter_congested_samples(samples, rule).select(
        "sample_ts", lit(1).alias("congested")
    )
    grouped = scrapes.unionByName(congested).groupBy("sample_ts")
    return with_status(grouped.agg(F.sum("congested").alias("congested")))


def compute_kpis_over_time(samples: DataFrame) -> DataFrame:
    """Compute total vehicles per zone and mean speed per road type at every scrape."""
    is_volume = col("metric_name") == VEHICLES_METRIC
    grouped = _filter_chart_samples(samples).groupBy(
        "sample_ts",
        "metric_name",
        when(is_volume, col("zone_name"))
        .otherwise(col("road_type"))
        .alias("group_label"),
    )
    value = when(is_volume, F.sum("sample_value")).otherwise(avg("sample_value"))
    kpi = when(is_volume, "zone_vehicles").otherwise("road_type_speed").alias("kpi")
    return grouped.agg(value.alias("kpi_value")).select(
        "sample_ts", kpi, "group_label", "kpi_value"
    )


def last_known_kpis(samples: DataFrame) -> DataFrame:
    """Return the latest value and timestamp of each KPI and of the congested series count."""
    congestion_counts = compute_status_over_time(samples).select(
        "sample_ts", lit("congested"), lit(None), col("congested").cast("double")
    )
    return get_latest_non_null(
        compute_kpis_over_time(samples).union(congestion_counts),
        ["kpi", "group_label"],
        "kpi_value",
    )


def rank_series(samples: DataFrame) -> DataFrame:
    """Rank vehicle and speed samples per metric and scrape, highest first, in column ``place``."""
    partition_keys = ["sample_ts", "metric_name"]
    order = [desc("sample_value"), *map(asc_nulls_last, (*SERIES_KEYS, "exporter"))]
    rank = partial(scan, order=order, n_higher=rows_before())
    ranked = apply_per_key(_filter_chart_samples(samples), partition_keys, rank)
    place = (col("n_higher") + 1).alias("place")
    return ranked.select(*partition_keys, place, *GAUGE_SERIES_KEYS, "sample_value")


def _filter_chart_samples(samples: DataFrame) -> DataFrame:
    is_chart_metric = col("metric_name").isin(VEHICLES_METRIC, SPEED_METRIC)
    return samples.filter(is_chart_metric & finite_or_null("sample_value").isNotNull())


def fill_missed_scrapes(
    samples: DataFrame, look_back: timedelta = LOOK_BACK
) -> DataFrame:
    """Forward-fill each gauge at every scrape from its latest sample less than ``look_back`` old.

    ``source_ts`` is the source sample's timestamp. A sample is valid until the next one or until
    it expires, and is joined only to scrapes in the short time buckets that overlap that interval.
    """
    add_next_ts = partial(
        scan, order=["sample_ts"], next_ts=next_value(col("sample_ts"))
    )
    sources = apply_per_key(samples, _GAUGE_KEYS, add_next_ts).withColumnRenamed(
        "sample_ts", "source_ts"
    )
    sources = sources.withColumn(
        "until", least("next_ts", shift_time("source_ts", look_back))
    )
    bucketed_sources = explode_range(
        sources,
        "slot",
        slot_index("source_ts", _JOIN_BUCKET_SIZE),
        slot_index("until", _JOIN_BUCKET_SIZE),
    )
    scrapes = samples.select("sample_ts").distinct()
    scrapes = broadcast_if_small(
        scrapes.withColumn("slot", slot_index("sample_ts", _JOIN_BUCKET_SIZE))
    )
    filled = bucketed_sources.join(scrapes, "slot")
    return filled.filter("source_ts <= sample_ts AND sample_ts < until").select(
        *_GAUGE_KEYS,
        "sample_ts",
        "source_ts",
        finite_or_null("sample_value").alias("sample_value"),
    )


def downsample(samples: DataFrame) -> DataFrame:
    """Aggregate finite values per gauge and minute into count, min, max, mean and latest value."""
    value = finite_or_null("sample_value")
    return samples.groupBy(
        *_GAUGE_KEYS, floor_time("sample_ts", MINUTE).alias("minute_ts")
    ).agg(
        count(value).alias("n_values"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        avg(value).alias("mean_value"),
        max_by(value, when(value.isNotNull(), col("sample_ts"))).alias("latest_value"),
    )


def detect_sustained_congestion(
    samples: DataFrame,
    min_duration: timedelta = MINUTE,
    max_gap: timedelta = timedelta(seconds=10),
) -> DataFrame:
    """Return one alert per run in which a series stayed congested for at least ``min_duration``.

    A run ends at a scrape where the series isn't congested, or at a gap longer than ``max_gap``.
    The alert fires at the first scrape at which ``min_duration`` has elapsed.
    """

    def find_congested_runs(df: DataFrame, by_series: Grouping) -> DataFrame:
        pivoted = join_gauges(df).select(*SERIES_INSTANT_KEYS, "congested", "speed")
        run_spec = Runs(["sample_ts"], ["congested"], max_gap, lowest=["speed"])
        return run_spec.find(pivoted, by_series).filter("congested")

    alerts = apply_per_key(samples, GAUGE_SERIES_KEYS, find_congested_runs).select(
        *GAUGE_SERIES_KEYS,
        col("sample_ts").alias("started_at"),
        "last_at",
        col("n_rows").alias("n_instants"),
        col("speed").alias("min_speed"),
    )
    due_at = shift_time("started_at", min_duration)
    alerts = alerts.filter(col("last_at") >= due_at)

    # The firing scrape is within max_gap of due_at, so it is in the same time bucket or the next.
    bucketed_alerts = explode_range(
        alerts, "slot", slot_index(due_at, max_gap), slot_index(due_at, max_gap) + 1
    )
    scrapes = filter_slow_samples(samples).withColumn(
        "slot", slot_index("sample_ts", max_gap)
    )
    fired = (
        join_lookup(scrapes, bucketed_alerts, [*GAUGE_SERIES_KEYS, "slot"])
        .filter(col("sample_ts") >= due_at)
        .groupBy(*alerts.columns)
        .agg(F.min("sample_ts").alias("fired_at"))
    )
    return fired.select(
        *GAUGE_SERIES_KEYS,
        "started_at",
        "fired_at",
        "last_at",
        "n_instants",
        "min_speed",
    )
