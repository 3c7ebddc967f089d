"""Scheduled job that checks input, refreshes and validates the analytics, and writes a report."""

import logging
import time
from collections.abc import Callable
from contextlib import ExitStack
from datetime import datetime, timedelta
from functools import partial
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, count_if, lit

from roadpulse.jobs.analytics import publish_analytics, validate_zones
from roadpulse.operators.generic.passes import staged
from roadpulse.operators.history import summarize_network
from roadpulse.operators.raw_files import accepted, parse_file_elements
from roadpulse.sources.published import PublishedTable

REPORT_TABLE = "run_reports"
MAX_RETRIES = 2
RETRY_DELAY = timedelta(minutes=5)

# Maps each report metric to its data type and the default used if no input could be read.
_REPORT_METRICS = {
    "n_files": ("bigint", 0),
    "rejected": ("bigint", 0),
    "n_readings": ("bigint", 0),
    "zones": ("bigint", 0),
    "avg_speed": ("double", None),
    "total_vehicles": ("bigint", None),
    "congestion_rate": ("double", None),
    "run_status": ("string", "FAILED"),
    "failure": ("string", None),
}

_Result = TypeVar("_Result")
_log = logging.getLogger(__name__)


class StepFailedError(RuntimeError):
    """Raised when a step has exhausted its retries."""


def scheduled_run(
    spark: SparkSession,
    open_files: Callable[[], DataFrame],
    out_dir: str,
    scheduled_at: datetime,
    retry_delay: timedelta = RETRY_DELAY,
) -> DataFrame:
    """Run the steps in order, then upsert and return a one-row report keyed by ``scheduled_at``.

    A failed step is retried up to ``MAX_RETRIES`` times. Each input check calls ``open_files``
    again to pick up late-arriving input. Once retries are exhausted, the remaining steps are
    skipped and the report has ``run_status`` FAILED, with the reason in ``failure``.
    """
    metrics: dict[str, object] = {}
    run_step = partial(_with_retries, delay=retry_delay)

    with ExitStack() as staging_stack:

        def check_input() -> DataFrame:
            staging_stack.close()
            files = open_files()
            elements = staging_stack.enter_context(
                staged(parse_file_elements(files).drop("rejected_text"))
            )
            metrics.update(_compute_input_metrics(files, elements))
            if not metrics["n_readings"]:
                raise ValueError("the raw zone holds no readings")
            return accepted(elements)

        try:
            readings = run_step("input check", check_input)
            run_step("refresh", lambda: publish_analytics(readings, out_dir))
            run_step("validation", lambda: _require_valid(readings, out_dir))
            metrics["run_status"] = "SUCCESS"
        except StepFailedError as error:
            _log.error("The run scheduled at %s failed in its %s", scheduled_at, error)
            metrics["failure"] = str(error)

    return run_step(
        "report", lambda: _write_report(spark, metrics, out_dir, scheduled_at)
    )


def _with_retries(
    step: str, action: Callable[[], _Result], delay: timedelta
) -> _Result:
    for _ in range(MAX_RETRIES):
        try:
            return action()
        except Exception as error:
            _log.warning("The %s failed and will be retried: %s", step, error)
            time.sleep(delay.total_seconds())
    try:
        return action()
    except Exception as error:
        raise StepFailedError(f"{step}: {error}") from error


def _compute_input_metrics(files: DataFrame, elements: DataFrame) -> dict[str, object]:
    counts = {
        "n_files": files.agg(count_distinct("file_name")).scalar(),
        "rejected": elements.agg(count_if("rejected")).scalar(),
    }
    return summarize_network(accepted(elements)).withColumns(counts).first().asDict()


def _require_valid(readings: DataFrame, out_dir: str) -> None:
    n_failed = validate_zones(readings, out_dir).filter("NOT passed").count()
    if n_failed:
        raise ValueError(f"{n_failed} checks of the zone table failed")


def _write_report(
    spark: SparkSession,
    figures: dict[str, object],
    out_dir: str,
    scheduled_at: datetime,
) -> DataFrame:
    report = spark.range(1, numPartitions=1).select(
        lit(scheduled_at).alias("scheduled_at"),
        *[
            lit(figures.get(name, default)).cast(data_type).alias(name)
            for name, (data_type, default) in _REPORT_METRICS.items()
        ],
    )
    report_table = PublishedTable(spark, f"{out_dir}/{REPORT_TABLE}")
    report_table.upsert(report, ["scheduled_at"])
    return report_table.read().filter(col("scheduled_at") == scheduled_at)
