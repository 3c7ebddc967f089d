"""Consumer group offsets and lag."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    lit,
    nvl2,
    pmod,
    zeroifnull,
)

from roadpulse.functions.times import floor_div, micros_between
from roadpulse.operators.generic.keyed import (
    broadcast_if_small,
    explode_range,
    latest,
    join_lookup,
)
from roadpulse.session import materialize, get_shuffle_partitions

LANDING_GROUP = "raw-lander"

_CONSUMER_KEYS = ("group_name", "partition_id")
_OFFSETS_PER_BLOCK = 4096


def get_committed_offsets(commits: DataFrame) -> DataFrame:
    """Return the latest committed ``next_offset`` per group and partition, even after a rewind."""
    latest_commits = latest(
        commits, _CONSUMER_KEYS, ["committed_at", "commit_id"], ["next_offset"]
    )
    return latest_commits.select(*_CONSUMER_KEYS, "next_offset")


def filter_from_offsets(messages: DataFrame, offsets: DataFrame) -> DataFrame:
    """Return messages at or after their partition's ``next_offset``, or all if it has no offset."""
    joined = join_lookup(messages, offsets, ["partition_id"], "left")
    is_pending = col("next_offset").isNull() | (col("msg_offset") >= col("next_offset"))
    return joined.filter(is_pending).select(*messages.columns)


def filter_consumed_messages(
    messages: DataFrame, commits: DataFrame, group: str
) -> DataFrame:
    """Return messages before the committed offset of ``group``, skipping partitions without one."""
    offsets = get_committed_offsets(commits.filter(col("group_name") == group))
    # Safe to broadcast: there is only one row per topic partition.
    joined = messages.join(broadcast(offsets), "partition_id")
    return joined.filter("msg_offset < next_offset").select(*messages.columns)


def compute_next_offsets(messages: DataFrame) -> DataFrame:
    """Return each partition's ``next_offset`` after consuming ``messages``."""
    return messages.groupBy("partition_id").agg(
        (F.max("msg_offset") + 1).alias("next_offset")
    )


def consumer_lag(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Compute the ``pending`` message count and oldest pending time per group and partition.

    ``lag_us`` is the time from the oldest pending message to the partition's newest message. Offsets
    have gaps, so messages must be counted. Counts are pre-aggregated into offset blocks and
    accumulated from newest to oldest. The backlog is the total for all blocks after the committed
    offset's block, plus the remaining messages in that block.
    """
    block_keys = ["partition_id", "block"]
    messages = messages.withColumn(
        "block", floor_div(col("msg_offset"), _OFFSETS_PER_BLOCK)
    )
    offsets = broadcast_if_small(get_committed_offsets(commits))
    offsets_with_block = offsets.withColumn(
        "block", floor_div(col("next_offset"), _OFFSETS_PER_BLOCK)
    )
    # Include a row for each committed offset's block, even if it has no messages.
    block_stats = materialize(
        messages.select(*block_keys, "appended_at")
        .union(offsets_with_block.select(*block_keys, lit(None)))
        .groupBy(*block_keys)
        .agg(
            count("appended_at").alias("n_messages"),
            F.min("appended_at").alias("oldest_at"),
            F.max("appended_at").alias("newest_at"),
        )
    )

    newest_first = Window.partitionBy("partition_id").orderBy(desc("block"))
    later_blocks_window = newest_first.rowsBetween(Window.unboundedPreceding, -1)
    pending_after_block = block_stats.select(
        *block_keys,
        F.sum("n_messages").over(later_blocks_window).alias("pending"),
        F.min("oldest_at").over(later_blocks_window).alias("pending_since"),
    )
    pending_in_block = join_lookup(messages, offsets_with_block, block_keys).filter(
        "msg_offset >= next_offset"
    )
    backlog = (
        join_lookup(pending_after_block, offsets_with_block, block_keys)
        .select(*_CONSUMER_KEYS, "pending", "pending_since")
        .union(pending_in_block.select(*_CONSUMER_KEYS, lit(1), "appended_at"))
        .groupBy(*_CONSUMER_KEYS)
        .agg(
            F.sum("pending").alias("pending"),
            F.min("pending_since").alias("pending_since"),
        )
    )

    partition_stats = (
        block_stats.filter("n_messages > 0")
        .groupBy("partition_id")
        .agg(
            F.sum("n_messages").alias("n_retained"),
            F.min("oldest_at").alias("oldest_at"),
            F.max("newest_at").alias("newest_at"),
        )
    )
    consumers = join_lookup(
        _expand_by_consumer_group(partition_stats, commits),
        offsets,
        _CONSUMER_KEYS,
        "left",
    )
    oldest_pending_at = nvl2("next_offset", "pending_since", "oldest_at")
    return join_lookup(consumers, backlog, _CONSUMER_KEYS, "left").select(
        *_CONSUMER_KEYS,
        "next_offset",
        nvl2("next_offset", zeroifnull("pending"), "n_retained").alias("pending"),
        oldest_pending_at.alias("oldest_pending_at"),
        zeroifnull(micros_between(oldest_pending_at, "newest_at")).alias("lag_us"),
    )


def _expand_by_consumer_group(
    partition_stats: DataFrame, commits: DataFrame
) -> DataFrame:
    """Cross join topic partitions with consumer groups, using an equi-join on hash buckets."""
    n_buckets = get_shuffle_partitions(commits.sparkSession)
    groups = commits.select("group_name").distinct()
    replicated_groups = explode_range(groups, "bucket", lit(0), lit(n_buckets - 1))
    bucket = pmod(F.hash("partition_id"), lit(n_buckets))
    return (
        partition_stats.withColumn("bucket", bucket)
        .join(replicated_groups, "bucket")
        .drop("bucket")
    )
