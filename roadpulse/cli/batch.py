"""CLI commands for batch jobs. Commands that run checks return exit code 1 if a check fails."""

from datetime import datetime, timedelta
from pathlib import PurePosixPath

from pyspark.sql import SparkSession

from roadpulse.jobs import (
    analytics,
    incident_review,
    incremental,
    learning,
    quality,
    recovery,
    scheduled,
)
from roadpulse.jobs import dashboard as dashboard_jobs
from roadpulse.jobs.end_to_end import run_end_to_end
from roadpulse.operators import routes, snapshots
from roadpulse.operators.batches import BATCH_SIZE, pack_measurements
from roadpulse.operators.gauge_rules import DASHBOARD_RULES, Threshold
from roadpulse.operators.messages import encode_measurements
from roadpulse.operators.offsets import LANDING_GROUP
from roadpulse.plans.catalog import discover_queries
from roadpulse.session import materialize
from roadpulse.sources import published
from roadpulse.sources.folders import Load
from roadpulse.sources.raw_zone import land_arrays, land_lines_by_time, read_raw_files
from roadpulse.sources.tables import read_with_schema
from roadpulse.sources.topic import open_topic


def publish(spark: SparkSession, measurements: str, topic: str) -> None:
    """Publish queued measurements as JSON messages keyed by sensor."""
    open_topic(topic).publish(
        encode_measurements(read_with_schema(spark, measurements, "sensor_measures"))
    )


def refresh(spark: SparkSession, raw: str, out: str) -> None:
    """Recompute zone statistics, road speeds and congested readings from the raw zone."""
    result = analytics.refresh_analytics(read_raw_files(spark, raw), out)
    result.road_speed.show()
    result.congestion.show()


def validate(spark: SparkSession, raw: str, out: str) -> int:
    """Check that the raw and analytics zones are non-empty and their vehicle totals match."""
    checks = analytics.validate_folders(spark, raw, out)
    checks.orderBy("passed", "check_name").show(truncate=False)
    return 0 if checks.filter("NOT passed").isEmpty() else 1


def scheduled_run(
    spark: SparkSession,
    raw: str,
    out: str,
    scheduled_at: datetime,
    retry_delay: timedelta = scheduled.RETRY_DELAY,
) -> int:
    """Check the input, refresh, validate and store a report, retrying failed steps."""
    report = scheduled.scheduled_run(
        spark, lambda: read_raw_files(spark, raw), out, scheduled_at, retry_delay
    )
    report.show(vertical=True, truncate=False)
    return 0 if report.first().run_status == "SUCCESS" else 1


def end_to_end(spark: SparkSession, measurements: str, out: str) -> None:
    """Run the full pipeline from measurements to the zone table, via a topic and the raw zone."""
    run_end_to_end(read_with_schema(spark, measurements, "sensor_measures"), out).show()


def dashboard(
    spark: SparkSession,
    readings: str,
    out: str,
    as_of: datetime | None = None,
    first_registered: bool = False,
) -> None:
    """Publish the seven dashboard panels and the table of the busiest series."""
    snapshot_fn = (
        snapshots.first_registered_snapshot
        if first_registered
        else snapshots.series_snapshot
    )
    snapshot = materialize(
        snapshot_fn(read_with_schema(spark, readings, "readings"), as_of)
    )
    dashboard_jobs.publish_dashboard(snapshot, out)
    dashboard_jobs.publish_top_roads(snapshot, out)


def export_gauges(
    spark: SparkSession, readings: str, out: str, as_of: datetime | None = None
) -> None:
    """Publish three gauges per series, using only the series' first registered sensor."""
    dashboard_jobs.export_gauges(
        read_with_schema(spark, readings, "readings"), out, as_of
    )


def downsample(spark: SparkSession, samples: str, out: str) -> None:
    """Downsample gauge samples to one-minute rows and upsert them into the long-term table."""
    dashboard_jobs.upsert_minute_summaries(
        read_with_schema(spark, samples, "gauge_samples"), out
    )


def land(spark: SparkSession, readings: str, raw: str, load: str) -> None:
    """Load readings into the raw zone, partitioned by date and hour."""
    land_lines_by_time(
        read_with_schema(spark, readings, "readings"), raw, Load(load), origin=["seq"]
    )


def pack(
    spark: SparkSession, measurements: str, raw: str, load: str, size: int = BATCH_SIZE
) -> None:
    """Backfill the raw zone with stored measurements, as JSON arrays."""
    measurements_df = read_with_schema(spark, measurements, "sensor_measures")
    land_arrays(pack_measurements(measurements_df, size), raw, Load(load))


def compact(spark: SparkSession, raw: str, out: str) -> None:
    """Compact new raw files into deduplicated Parquet, partitioned by day."""
    incremental.compact_new_folder_files(spark, raw, out).show()


def merge_files(spark: SparkSession, raw: str, out: str) -> None:
    """Incrementally merge unprocessed raw files into the running zone statistics."""
    incremental.merge_new_folder_files(spark, raw, out)


def export_zones(spark: SparkSession, raw: str, out: str) -> None:
    """Overwrite the plain Parquet export of the zone table, for use by external tools."""
    analytics.export_zone_stats(read_raw_files(spark, raw), out).show()


def repair(
    spark: SparkSession, topic: str, commits: str, raw: str, group: str = LANDING_GROUP
) -> None:
    """Re-ingest readings whose offsets were committed but that are missing from the raw zone."""
    messages = open_topic(topic).read(spark)
    commit_log = read_with_schema(spark, commits, "offset_commits")
    recovered = recovery.repair_raw_zone(messages, commit_log, raw, group=group)
    print(f"Recovered {recovered.count()} readings.")


def fetch(spark: SparkSession, raw: str, names: list[str], out: str) -> int:
    """Publish the readings of the requested batches, and list any batches that aren't found."""
    requested_batches = spark.createDataFrame(
        [(name,) for name in names], "batch_name string"
    )
    result = recovery.fetch_batches(requested_batches, raw)
    published.publish(result.readings, f"{out}/fetched_readings")
    missing = result.missing.collect()
    for row in missing:
        print(f"Not found: {row.batch_name}")
    return 1 if missing else 0


def evaluate_rules(
    spark: SparkSession,
    samples: str,
    out: str,
    rule: list[tuple[str, list[Threshold]]] | None = None,
    as_of: datetime | None = None,
) -> None:
    """Publish and count the samples from the last five minutes that match threshold rules."""
    samples_df = read_with_schema(spark, samples, "gauge_samples")
    dashboard_jobs.evaluate_rules(
        samples_df, out, dict(rule or DASHBOARD_RULES), as_of
    ).show()


def review_incidents(
    spark: SparkSession, reports: str, readings: str, links: str, out: str
) -> None:
    """Publish the traffic impact of each reported incident, and quarantine invalid reports."""
    network_dfs = read_with_schema(spark, readings, "readings"), read_with_schema(
        spark, links, "road_links"
    )
    incident_review.review_incidents(
        read_with_schema(spark, reports, "incident_reports"), *network_dfs, out
    )


def travel_times(
    spark: SparkSession,
    readings: str,
    links: str,
    out: str,
    destination: str | None = None,
) -> None:
    """Publish the fastest route from every road to a destination, for each hour of the day."""
    network_dfs = read_with_schema(spark, readings, "readings"), read_with_schema(
        spark, links, "road_links"
    )
    published.publish(
        routes.travel_times(*network_dfs, destination), f"{out}/travel_times"
    )


def upsert_sensors(spark: SparkSession, readings: str, out: str) -> None:
    """Upsert the latest reading for each sensor."""
    incremental.upsert_sensor_state(read_with_schema(spark, readings, "readings"), out)


def restate_days(spark: SparkSession, readings: str, out: str, load: str) -> None:
    """Merge a load into the daily zone statistics, rewriting only the affected days."""
    incremental.restate_days(read_with_schema(spark, readings, "readings"), out, load)


def backfill_runs(spark: SparkSession, readings: str, out: str) -> None:
    """Backfill a snapshot of the zone table for each past scheduled run."""
    incremental.backfill_runs(read_with_schema(spark, readings, "readings"), out)


def screen(spark: SparkSession, readings: str, out: str) -> None:
    """Validate readings and split them into clean and quarantine tables."""
    quality.screen_readings(
        read_with_schema(spark, readings, "readings"), out
    ).failures.show()


def learn(spark: SparkSession, readings: str, out: str) -> None:
    """Publish the volume forecast, congestion outlook, speed estimates and road clusters."""
    history = read_with_schema(spark, readings, "readings")
    learning.publish_volume_forecast(history, out)
    learning.publish_congestion_outlook(history, out)
    learning.publish_speed_estimates(history, out)
    learning.publish_road_clusters(history, out)


def queries() -> None:
    """List the predefined queries and their descriptions."""
    for name, query_fn in sorted(discover_queries().items()):
        print(f"{name}: {query_fn.__doc__}")


def query(
    spark: SparkSession, name: str, data: str, out: str | None = None, rows: int = 20
) -> None:
    """Run a predefined query, print its first rows and optionally publish the full result."""
    result = discover_queries()[name](spark, data)
    (published.publish(result, f"{out}/{name}") if out else result).show(rows)


def show(spark: SparkSession, table: str, rows: int = 20) -> None:
    """Print the schema and the first rows of a published table."""
    table_df = published.read_published(spark, table)
    table_df.printSchema()
    table_df.show(rows)


def locate(spark: SparkSession, table: str) -> None:
    """Print the plain Parquet folders that hold a published table's current rows."""
    for path in published.PublishedTable(spark, table).current_folders():
        print(path)


def export(spark: SparkSession, table: str, out: str) -> None:
    """Copy a published table into a plain Parquet folder of the same name."""
    published.export(
        published.read_published(spark, table), out, PurePosixPath(table).name
    )


def superseded(spark: SparkSession, table: str) -> None:
    """List the old data folders of a published table; run it while no job writes the table."""
    for path in published.PublishedTable(spark, table).superseded():
        print(path)


COMMANDS = (
    publish,
    refresh,
    validate,
    scheduled_run,
    end_to_end,
    dashboard,
    export_gauges,
    downsample,
    land,
    pack,
    compact,
    merge_files,
    export_zones,
    repair,
    fetch,
    evaluate_rules,
    review_incidents,
    travel_times,
    upsert_sensors,
    restate_days,
    backfill_runs,
    screen,
    learn,
    queries,
    query,
    show,
    locate,
    export,
    superseded,
)
