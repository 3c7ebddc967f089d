"""Queries over scraped gauge samples: charts, range queries, gap filling and alerts."""

from pyspark.sql import DataFrame, SparkSession

from roadpulse.jobs import dashboard
from roadpulse.operators import gauge_rules, gauges
from roadpulse.session import new_run_folder
from roadpulse.sources.tables import read_table


def vehicle_series_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart vehicle counts for the last five minutes, with colours and per-series mean and max."""
    return gauges.build_vehicle_chart(_read_recent_samples(spark, data_dir))


def speed_series_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart speeds for the last five minutes, with colours and per-series mean and min."""
    return gauges.build_speed_chart(_read_recent_samples(spark, data_dir))


def occupancy_gauge_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' latest occupancy and its colour, using a five-minute lookback."""
    return gauges.build_occupancy_dials(_read_recent_samples(spark, data_dir))


def occupancy_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart occupancy over the full time range, with colours and per-series mean and max."""
    return gauges.build_occupancy_chart(read_table(spark, data_dir, "gauge_samples"))


def series_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return speed samples below the congestion threshold, regardless of occupancy."""
    samples = read_table(spark, data_dir, "gauge_samples")
    slow_samples = gauge_rules.series_threshold(samples, gauge_rules.LOW_SPEED)
    return slow_samples.withColumnRenamed("sample_value", "speed")


def evaluate_gauge_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current and five-minute peak count of series matching each threshold rule."""
    samples = read_table(spark, data_dir, "gauge_samples")
    return dashboard.evaluate_rules(samples, new_run_folder(spark))


def congested_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return low-speed samples whose series had high occupancy at the same timestamp."""
    return gauges.filter_congested_samples(read_table(spark, data_dir, "gauge_samples"))


def congestion_status_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the congested series count and status label at every scrape."""
    return gauges.compute_status_over_time(read_table(spark, data_dir, "gauge_samples"))


def live_kpis_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute vehicles per zone and mean speed per road type at every scrape."""
    return gauges.compute_kpis_over_time(read_table(spark, data_dir, "gauge_samples"))


def last_known_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest zone volumes, road type speeds and congestion count (5-minute lookback)."""
    return gauges.last_known_kpis(_read_recent_samples(spark, data_dir))


def series_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all series by vehicle count and by speed at each scrape, in chart tooltip order."""
    return gauges.rank_series(read_table(spark, data_dir, "gauge_samples"))


def fill_missed_scrapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill each gauge's missed scrapes for gaps under five minutes, dropping stale series."""
    return gauges.fill_missed_scrapes(read_table(spark, data_dir, "gauge_samples"))


def downsample_gauges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert one row per gauge and minute for long-term retention and return the table."""
    samples = read_table(spark, data_dir, "gauge_samples")
    return dashboard.upsert_minute_summaries(samples, new_run_folder(spark))


def sustained_congestion_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert for each period in which a series stayed congested for a full minute."""
    return gauges.detect_sustained_congestion(
        read_table(spark, data_dir, "gauge_samples")
    )


def _read_recent_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return gauges.filter_trailing_window(read_table(spark, data_dir, "gauge_samples"))
