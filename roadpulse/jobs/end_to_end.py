"""End-to-end pipeline from queued measurements to the zone statistics table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import zeroifnull

from roadpulse.jobs.analytics import publish_analytics
from roadpulse.operators.generic.passes import staged
from roadpulse.operators.messages import encode_measurements
from roadpulse.operators.raw_files import file_readings
from roadpulse.sources.raw_zone import read_raw_files
from roadpulse.sources.topic import FolderTopic
from roadpulse.streaming.ingest import land_topic


class ReadingCountMismatchError(RuntimeError):
    """Raised when reading counts differ between pipeline stages."""


def run_end_to_end(measurements: DataFrame, out_dir: str) -> DataFrame:
    """Publish ``measurements``, stream them into the raw zone, refresh and return the zone table.

    All output and state are stored under ``out_dir``. Rerunning with the same directory resumes
    an interrupted run without publishing or landing duplicates.
    """
    spark = measurements.sparkSession
    topic = FolderTopic(f"{out_dir}/topic")
    raw_dir = f"{out_dir}/raw"

    if not topic.has_messages(spark):
        topic.publish(encode_measurements(measurements))
    land_topic(topic.subscribe(spark), raw_dir, f"{out_dir}/ingest").awaitTermination()
    raw_readings = file_readings(read_raw_files(spark, raw_dir)).drop("file_name")
    with staged(raw_readings) as readings:
        zone_stats = publish_analytics(readings, f"{out_dir}/analytics").zone_stats
        n_landed = readings.count()

    stage_counts = {
        "source": measurements.count(),
        "topic": topic.read(spark).count(),
        "raw zone": n_landed,
        "zone table": zone_stats.agg(zeroifnull(F.sum("n_readings"))).first()[0],
    }
    if len(set(stage_counts.values())) > 1:
        raise ReadingCountMismatchError(
            f"The stages hold different numbers of readings: {stage_counts}"
        )
    return zone_stats
