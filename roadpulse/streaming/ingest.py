"""Streaming consumers that ingest topic messages into files."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    current_timestamp,
    lit,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from roadpulse.functions.times import format_interval
from roadpulse.operators import offsets
from roadpulse.operators.batches import BATCH_SIZE, count_batches, pack_messages
from roadpulse.operators.generic.grouping import apply_per_key
from roadpulse.operators.generic.keyed import join_lookup
from roadpulse.operators.messages import (
    OFFSET_BITS,
    as_readings,
    decode_messages,
    decode_valid_messages,
)
from roadpulse.schema import POSITION_COLUMNS, READING_FIELDS
from roadpulse.session import cached
from roadpulse.sources.folders import Folder, Load
from roadpulse.sources.published import PublishedTable
from roadpulse.sources.raw_zone import land_lines, land_lines_by_time, land_named_arrays
from roadpulse.streaming.running import (
    append_to_log,
    for_each_load,
    log_path,
    open_result_table,
)


def log_readings(
    messages: DataFrame,
    job_dir: str,
    every: timedelta | None = None,
    offset_bits: int = OFFSET_BITS,
) -> StreamingQuery:
    """Decode the topic into a log that other jobs can read or stream as their ``readings``."""
    return append_to_log(as_readings(messages, offset_bits), job_dir, every)


def land_topic(
    messages: DataFrame,
    raw_dir: str,
    job_dir: str,
    every: timedelta | None = None,
    by_time: bool = False,
) -> StreamingQuery:
    """Write each reading to the raw zone as a JSON line, including its partition and offset.

    Invalid messages are quarantined unchanged; see ``read_quarantine``. ``by_time`` partitions
    the output by date and hour.
    """
    write_lines = land_lines_by_time if by_time else land_lines
    quarantine = Folder(messages.sparkSession, f"{job_dir}/quarantine")

    def process_batch(batch_df: DataFrame, load: Load) -> None:
        rejected_payload = when(col("rejected"), col("payload"))
        with cached(
            decode_messages(batch_df).withColumn("payload", rejected_payload)
        ) as decoded_df:
            write_lines(
                decoded_df.filter("NOT rejected"), raw_dir, load, POSITION_COLUMNS
            )
            rejected_df = decoded_df.filter("rejected").select(*batch_df.columns)
            quarantine.add_load(load, rejected_df.write.parquet)

    return for_each_load(messages, process_batch, job_dir, every)


def read_quarantine(spark: SparkSession, job_dir: str) -> DataFrame:
    """Read the invalid messages quarantined by ``land_topic``."""
    return spark.read.parquet(f"{job_dir}/quarantine").drop("load")


def land_topic_in_arrays(
    messages: DataFrame,
    raw_dir: str,
    job_dir: str,
    every: timedelta | None = None,
    size: int = BATCH_SIZE,
    arrays_per_file: int = 0,
) -> StreamingQuery:
    """Write each batch of ``size`` consecutive readings from a partition as one JSON array.

    Each array is one line, and the raw zone's manifest records its name and location. The job's
    table stores the last batch of each partition: a partial batch is buffered until more readings
    arrive, and a full batch marks where numbering resumes. The table is written last, so a failed
    write can safely be retried.
    """
    state_table = open_result_table(messages.sparkSession, job_dir)

    def process_batch(batch_df: DataFrame, load: Load) -> None:
        if state_table.includes(load):
            return
        state_df = state_table.read() if state_table.exists() else None
        with cached(_assign_batch_numbers(batch_df, state_df, size)) as numbered_df:
            packed_df = pack_messages(numbered_df, bool_or("is_new").alias("is_new"))
            with cached(
                packed_df.filter(col("is_new") & (col("n_readings") == size))
            ) as full_df:
                land_named_arrays(full_df, raw_dir, load, arrays_per_file)
            # Small enough to broadcast: one row per topic partition.
            max_batch_df = numbered_df.groupBy("partition_id").agg(
                F.max("batch_no").alias("batch_no")
            )
            new_state_df = numbered_df.join(
                broadcast(max_batch_df), max_batch_df.columns, "semi"
            )
            state_table.replace(new_state_df.drop("is_new"), load)

    return for_each_load(messages, process_batch, job_dir, every)


def _assign_batch_numbers(
    messages: DataFrame, state_df: DataFrame | None, size: int
) -> DataFrame:
    """Union the stored last batches with the new readings, adding ``is_new`` and ``batch_no``."""

    def number_batches(df: DataFrame) -> DataFrame:
        batch_by_offset = partial(count_batches, order="msg_offset", size=size)
        return apply_per_key(df, ["partition_id"], batch_by_offset, sized_like=messages)

    new_df = decode_valid_messages(messages).withColumn("is_new", lit(True))
    if state_df is None:
        return number_batches(new_df)
    numbered_df = number_batches(
        new_df.unionByName(state_df.drop("batch_no").withColumn("is_new", lit(False)))
    )
    start_batch_df = state_df.groupBy("partition_id").agg(
        F.min("batch_no").alias("start")
    )
    return (
        join_lookup(numbered_df, start_batch_df, ["partition_id"], "left")
        .withColumn("batch_no", col("batch_no") + zeroifnull("start"))
        .drop("start")
    )


def resume_group(
    messages: DataFrame,
    commits: DataFrame,
    job_dir: str,
    every: timedelta | None = None,
    group: str = offsets.LANDING_GROUP,
) -> StreamingQuery:
    """Resume from a consumer group's committed offsets and log unconsumed messages unchanged.

    The group's offsets are snapshotted when the job first starts, so later commits can't cause it
    to skip messages. The job's table stores each partition's updated ``next_offset``.
    """
    spark = messages.sparkSession
    log = Folder(spark, log_path(job_dir))
    offsets_table = open_result_table(spark, job_dir)
    start_offsets_table = PublishedTable(spark, f"{job_dir}/starting_positions")
    if not start_offsets_table.exists():
        group_commits_df = commits.filter(col("group_name") == group)
        start_offsets_table.replace(
            offsets.get_committed_offsets(group_commits_df).drop("group_name")
        )
    start_offsets_df = start_offsets_table.read()

    def process_batch(batch_df: DataFrame, load: Load) -> None:
        path = log.add_load(
            load, offsets.filter_from_offsets(batch_df, start_offsets_df).write.parquet
        )
        new_offsets_df = offsets.compute_next_offsets(
            spark.read.schema(batch_df.schema).parquet(path)
        )
        offsets_df = (
            offsets_table.read() if offsets_table.exists() else start_offsets_df
        ).unionByName(new_offsets_df)
        max_offset = F.max("next_offset").alias("next_offset")
        offsets_table.replace(offsets_df.groupBy("partition_id").agg(max_offset))

    return for_each_load(messages, process_batch, job_dir, every)


def drop_retries(
    messages: DataFrame, job_dir: str, every: timedelta | None = None
) -> StreamingQuery:
    """Deduplicate readings into the job's log, no matter how far apart duplicates arrive.

    ``dropDuplicates`` would shuffle an entire retry storm to one task, whereas an aggregation
    combines duplicates before the shuffle. It tracks the timestamps of the first and latest
    micro-batches containing each reading; the reading is new if the two are equal.
    """
    log = Folder(messages.sparkSession, log_path(job_dir))
    deduplicated_df = (
        decode_valid_messages(messages)
        .withColumn("batch_at", current_timestamp())
        .groupBy(*READING_FIELDS)
        .agg((F.min("batch_at") == F.max("batch_at")).alias("is_new"))
    )

    def process_batch(batch_df: DataFrame, load: Load) -> None:
        if log.exists(load.folder_name):
            # A replayed micro-batch must still be evaluated so that its state is committed.
            batch_df.count()
        log.add_load(load, batch_df.filter("is_new").drop("is_new").write.parquet)

    return for_each_load(deduplicated_df, process_batch, job_dir, every, mode="update")


def deduplicate_recent_messages(
    messages: DataFrame,
    job_dir: str,
    watermark_delay: timedelta,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Deduplicate readings that arrive within ``watermark_delay`` of each other.

    This is the bounded-state variant of ``drop_retries``. The watermark uses processing time, so
    no message is ever dropped as late.
    """
    deduplicated_df = (
        decode_valid_messages(messages)
        .select(*READING_FIELDS, current_timestamp().alias("batch_at"))
        .withWatermark("batch_at", format_interval(watermark_delay))
        .dropDuplicatesWithinWatermark(list(READING_FIELDS))
    )
    return append_to_log(deduplicated_df.drop("batch_at"), job_dir, every)
