"""Job that compares the control room's incident reports with sensor readings."""

from pyspark.sql import DataFrame

from roadpulse.operators import impact
from roadpulse.sources.published import publish

IMPACT_TABLE = "incident_impact"
UNUSABLE_TABLE = "unusable_reports"


def review_incidents(
    reports: DataFrame, readings: DataFrame, links: DataFrame, out_dir: str
) -> DataFrame:
    """Publish and return each incident's impact; quarantine reports with no road or time range."""
    publish(reports.filter(~impact.is_measurable()), f"{out_dir}/{UNUSABLE_TABLE}")
    return publish(
        impact.incident_impact(reports, readings, links), f"{out_dir}/{IMPACT_TABLE}"
    )
