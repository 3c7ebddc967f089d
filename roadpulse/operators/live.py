"""Dashboard panels computed from a snapshot with one row per series.

These intentionally differ from the batch KPIs: "vehicles per zone" here sums the latest value of
each series rather than every reading.
"""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_if,
    isnull,
    lit,
    posexplode,
    sort_array,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from roadpulse.functions.bands import STATUS_BANDS, STATUS_LABELS, TOP_ROAD_BANDS
from roadpulse.functions.measures import CONGESTION, CongestionRule
from roadpulse.operators.readings import with_event_ts, with_finite_measures
from roadpulse.operators.totals import (
    merge_aggregates,
    total_aggregates,
    with_indicators,
)
from roadpulse.schema import SERIES_KEYS, TIME_ORDER

TOP_ROADS = 5

# Column headers for the dashboard's table of busiest roads.
TOP_ROAD_HEADINGS = {
    "road_id": "Route",
    "road_type": "Type",
    "zone_name": "Zone",
    "vehicles": "Véhicules",
}


def congested_count(
    snapshot: DataFrame, rule: CongestionRule = CONGESTION
) -> DataFrame:
    """Return a single row with the number of congested series (0 for an empty snapshot)."""
    return snapshot.agg(count_if(rule.matches()).alias("congested"))


def with_status(counts: DataFrame) -> DataFrame:
    """Add the status label and colour band for the ``congested`` series count."""
    return counts.withColumns(
        {
            "status_text": STATUS_LABELS.of("congested"),
            "band": STATUS_BANDS.of("congested"),
        }
    )


def compute_congestion_status(
    snapshot: DataFrame, rule: CongestionRule = CONGESTION
) -> DataFrame:
    """Compute the congested series count and status for each zone and for the whole network."""
    zone_counts = snapshot.groupBy("zone_name").agg(
        count("*").alias("n_series"), count_if(rule.matches()).alias("congested")
    )
    network_counts = zone_counts.agg(
        lit("network").alias("coverage"),
        zeroifnull(F.sum("n_series")).alias("n_series"),
        zeroifnull(F.sum("congested")).alias("congested"),
    )
    zone_counts = zone_counts.select(lit("zone").alias("coverage"), "*")
    return with_status(
        zone_counts.unionByName(network_counts, allowMissingColumns=True)
    )


def zone_volume(snapshot: DataFrame) -> DataFrame:
    """Return the total ``vehicles`` for each zone."""
    return snapshot.groupBy("zone_name").agg(F.sum("vehicle_count").alias("vehicles"))


def zone_share(snapshot: DataFrame) -> DataFrame:
    """Return ``zone_volume`` with each zone's percentage of the total (null if the total is 0)."""
    volumes = zone_volume(snapshot)
    share = try_divide(col("vehicles") * 100.0, volumes.agg(F.sum("vehicles")).scalar())
    return volumes.withColumn("share_pct", share)


def road_type_speed(snapshot: DataFrame) -> DataFrame:
    """Return the mean current speed for each road type."""
    return snapshot.groupBy("road_type").agg(avg("average_speed").alias("avg_speed"))


def top_roads(snapshot: DataFrame, k: int = TOP_ROADS) -> DataFrame:
    """Return the top ``k`` series by vehicle count, with their rank, colour band and ``top_total``.

    Ties are broken by the series keys, nulls last. A road appears once per qualifying series.
    """
    sort_key = struct(
        -col("vehicle_count").cast("bigint"),
        *[struct(isnull(label), label) for label in SERIES_KEYS],
    )
    entry = struct(
        sort_key.alias("standing"), *SERIES_KEYS, col("vehicle_count").alias("vehicles")
    )
    entries = snapshot.filter(col("vehicle_count").isNotNull()).select(
        entry.alias("entry")
    )
    top_entries = (
        entries.orderBy("entry")
        .limit(k)
        .agg(
            sort_array(collect_list("entry")).alias("entries"),
            F.sum("entry.vehicles").alias("top_total"),
        )
        .select(posexplode("entries").alias("index", "entry"), "top_total")
    )
    return top_entries.select(
        (col("index") + 1).alias("place"),
        *[f"entry.{name}" for name in (*SERIES_KEYS, "vehicles")],
        TOP_ROAD_BANDS.of("entry.vehicles").alias("band"),
        "top_total",
    )


def format_top_roads(ranked_roads: DataFrame) -> DataFrame:
    """Sort ``top_roads`` output by rank, then select and rename the four dashboard columns."""
    sorted_roads = ranked_roads.coalesce(1).sortWithinPartitions("place")
    return sorted_roads.select(*TOP_ROAD_HEADINGS).withColumnsRenamed(TOP_ROAD_HEADINGS)


def _select_all_series(snapshot: DataFrame) -> DataFrame:
    return snapshot


# Maps each panel name to its snapshot transform and value column.
PANELS: dict[str, tuple[Callable[[DataFrame], DataFrame], str]] = {
    "vehicles": (_select_all_series, "vehicle_count"),
    "speed": (_select_all_series, "average_speed"),
    "occupancy": (_select_all_series, "occupancy_rate"),
    "congested": (congested_count, "congested"),
    "top_roads": (top_roads, "vehicles"),
    "zone_vehicles": (zone_volume, "vehicles"),
    "zone_share": (zone_share, "share_pct"),
    "road_type_speed": (road_type_speed, "avg_speed"),
}


def compute_panel_values(snapshot: DataFrame, panels: Sequence[str]) -> DataFrame:
    """Union the requested ``PANELS`` into one table of ``panel``, labels and ``kpi_value``.

    Labels that a panel doesn't use are null. Each panel reads ``snapshot``, so materialize it first.
    """

    def build_panel(panel: str) -> DataFrame:
        transform, value_col = PANELS[panel]
        panel_df = transform(snapshot)
        return panel_df.select(
            lit(panel).alias("panel"),
            *[_label_or_null(panel_df, label) for label in SERIES_KEYS],
            col(value_col).cast("double").alias("kpi_value"),
        )

    return reduce(lambda acc, df: acc.unionByName(df), map(build_panel, panels))


def _label_or_null(df: DataFrame, label: str) -> Column:
    return col(label) if label in df.columns else lit(None).cast("string").alias(label)


def live_versus_history(readings: DataFrame) -> DataFrame:
    """Compare each road's current speed and volume with its full history in a single scan.

    Readings without a valid timestamp contribute only to the historical metrics.
    """
    reading_struct = struct(*TIME_ORDER, "average_speed", "vehicle_count")
    series_totals = (
        with_finite_measures(with_event_ts(readings))
        .groupBy(*SERIES_KEYS)
        .agg(
            *total_aggregates(),
            F.max(when(col("event_ts").isNotNull(), reading_struct)).alias("current"),
        )
    )
    road_totals = series_totals.groupBy("road_id").agg(
        *merge_aggregates(),
        count("current").alias("n_series"),
        avg("current.average_speed").alias("live_speed"),
        F.sum("current.vehicle_count").alias("live_vehicles"),
    )
    return with_indicators(road_totals).select(
        "road_id",
        col("avg_speed").alias("history_speed"),
        col("total_vehicles").alias("history_vehicles"),
        "n_series",
        "live_speed",
        "live_vehicles",
        try_divide("live_speed", "avg_speed").alias("speed_ratio"),
    )
