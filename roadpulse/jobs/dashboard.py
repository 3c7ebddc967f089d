"""Jobs that publish the dashboard tables."""

from datetime import datetime

from pyspark.sql import DataFrame

from roadpulse.functions.times import utc_date
from roadpulse.operators import gauge_rules, gauges, live, snapshots
from roadpulse.schema import GAUGE_SERIES_KEYS
from roadpulse.session import cached, materialize
from roadpulse.sources.published import PublishedTable, publish

PANELS_TABLE = "dashboard_panels"
TOP_ROADS_TABLE = "top_roads"
GAUGES_TABLE = "exported_gauges"
MINUTE_TABLE = "gauge_minutes"
PASSING_TABLE = "passing_samples"

DASHBOARD_PANELS = (
    "vehicles",
    "speed",
    "occupancy",
    "congested",
    "top_roads",
    "zone_vehicles",
    "road_type_speed",
)


def publish_dashboard(snapshot: DataFrame, out_dir: str) -> DataFrame:
    """Overwrite the seven dashboard panels and return the published table.

    Each panel is a partition of one table, so readers always see panels from the same snapshot.
    """
    with cached(snapshot):
        panels = live.compute_panel_values(snapshot, DASHBOARD_PANELS)
        return publish(panels, f"{out_dir}/{PANELS_TABLE}", partition_by="panel")


def publish_top_roads(snapshot: DataFrame, out_dir: str) -> DataFrame:
    """Overwrite the display table of the busiest series and return the unformatted ranking."""
    ranking = materialize(live.top_roads(snapshot))
    publish(live.format_top_roads(ranking), f"{out_dir}/{TOP_ROADS_TABLE}")
    return ranking


def export_gauges(
    readings: DataFrame, out_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Overwrite and return the exported gauges table, using first-registration-wins semantics."""
    exported = snapshots.as_gauges(snapshots.first_registered_snapshot(readings, as_of))
    return publish(exported, f"{out_dir}/{GAUGES_TABLE}")


def upsert_minute_summaries(samples: DataFrame, out_dir: str) -> DataFrame:
    """Upsert per-minute summaries of ``samples`` into the long-term table and return the table.

    Reprocessing a minute overwrites its stored summary, so the input must cover complete minutes.
    """
    table = PublishedTable(
        samples.sparkSession, f"{out_dir}/{MINUTE_TABLE}", partition_by="day"
    )
    summaries = gauges.downsample(samples).withColumn("day", utc_date("minute_ts"))
    table.upsert(summaries, [*GAUGE_SERIES_KEYS, "metric_name", "minute_ts"])
    return table.read().drop("day")


def evaluate_rules(
    samples: DataFrame,
    out_dir: str,
    rules: gauge_rules.Rules = gauge_rules.DASHBOARD_RULES,
    as_of: datetime | None = None,
) -> DataFrame:
    """Publish samples in the dashboard's time window that pass ``rules``; return match counts."""
    recent = gauges.filter_trailing_window(samples, as_of=as_of)
    passing = publish(
        gauge_rules.passing_samples(recent, rules), f"{out_dir}/{PASSING_TABLE}"
    )
    return gauge_rules.count_rule_matches(recent, passing, rules)
