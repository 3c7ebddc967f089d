"""Queries that traverse road links to trace queues and compute travel times."""

from pyspark.sql import DataFrame, SparkSession

from roadpulse.jobs.incident_review import review_incidents
from roadpulse.operators import routes
from roadpulse.session import new_run_folder
from roadpulse.sources.tables import read_table


def incident_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each reported incident's speed reduction, queue extent and clearance time."""
    reports = read_table(spark, data_dir, "incident_reports")
    return review_incidents(
        reports, *_read_network_tables(spark, data_dir), new_run_folder(spark)
    )


def rank_bottlenecks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the roads at the head of queues by the amount of upstream congestion."""
    return routes.rank_bottlenecks(*_read_network_tables(spark, data_dir))


def travel_times_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest travel time from every road to the busiest road, by hour of day."""
    return routes.travel_times(*_read_network_tables(spark, data_dir))


def _read_network_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "readings"), read_table(
        spark, data_dir, "road_links"
    )
