"""Helpers for starting streaming queries with a checkpoint, a trigger and an idempotent sink."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from roadpulse.functions.times import format_interval
from roadpulse.sources.folders import Load
from roadpulse.sources.published import PublishedTable


def open_result_table(
    spark: SparkSession, job_dir: str, partition_by: str | None = None
) -> PublishedTable:
    """Return the result table of the job in ``job_dir``. It can be read while the job runs."""
    return PublishedTable(spark, f"{job_dir}/table", partition_by)


def log_path(job_dir: str) -> str:
    """Return the path of the append-only output log of the job in ``job_dir``."""
    return f"{job_dir}/log"


def read_log(spark: SparkSession, job_dir: str) -> DataFrame:
    """Read all rows that the job in ``job_dir`` has appended to its log so far."""
    return spark.read.parquet(log_path(job_dir)).drop("load")


def append_to_log(
    df: DataFrame, job_dir: str, trigger_interval: timedelta | None
) -> StreamingQuery:
    """Append a stream to the job's log with exactly-once semantics."""
    writer = df.writeStream.format("parquet").option("path", log_path(job_dir))
    return _start_query(writer, job_dir, trigger_interval)


def for_each_load(
    df: DataFrame,
    handler: Callable[[DataFrame, Load], None],
    job_dir: str,
    trigger_interval: timedelta | None,
    mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``handler`` with each micro-batch.

    After a failure, the last micro-batch is replayed with the same ``Load``. The load's source is
    the query ID, which is tied to the checkpoint, so a run with a new checkpoint is never mistaken
    for a replay. Spark can't push column pruning or filters from ``handler`` down to the source,
    so apply them to ``df`` first.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        handler(batch_df, Load(query_id, batch_id))

    return _start_query(
        df.writeStream.outputMode(mode).foreachBatch(process_batch),
        job_dir,
        trigger_interval,
    )


def run_periodically(
    spark: SparkSession,
    callback: Callable[[], None],
    job_dir: str,
    trigger_interval: timedelta,
) -> StreamingQuery:
    """Call ``callback`` on every trigger, for jobs that track their own input progress."""
    rate_df = (
        spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    )
    return for_each_load(rate_df, lambda *_: callback(), job_dir, trigger_interval)


def _start_query(
    writer: DataStreamWriter, job_dir: str, trigger_interval: timedelta | None
) -> StreamingQuery:
    if trigger_interval is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=format_interval(trigger_interval))
    return writer.option("checkpointLocation", f"{job_dir}/checkpoint").start()
