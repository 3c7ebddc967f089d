"""Skew handling for order-dependent, per-key operations.

``Window.partitionBy(key)`` needs only one shuffle, but sends all rows of a key to one task.
``apply_per_key`` therefore detects hot keys first and handles them separately. Their ordered rows
are split into *chunks* of similar size. The operators in this package process each chunk and then
combine results across chunk boundaries. All other keys avoid the chunking overhead.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import col, lag, lit, pmod, spark_partition_id, xxhash64

from roadpulse.session import get_shuffle_partitions

CHUNK_COLUMN = "_piece"

# Session config for the maximum rows per key before the key is chunked. Defaults to the average
# row count per shuffle partition, with a minimum of _MIN_HOT_KEY_ROWS.
MAX_ROWS_PER_KEY_SETTING = "spark.roadpulse.maxRowsPerKey"
_MIN_HOT_KEY_ROWS = 10_000
_BUCKETS_PER_PARTITION = 8

# Session config for the approximate maximum rows per task for unchunked keys.
ROWS_PER_TASK_SETTING = "spark.roadpulse.rowsPerTask"
_DEFAULT_ROWS_PER_TASK = 500_000


@dataclass(frozen=True)
class Grouping:
    """The partition ``keys`` of an order-dependent operator; ``in_pieces`` enables chunking."""

    keys: tuple[str, ...]
    in_pieces: bool

    @property
    def scope(self) -> tuple[str, ...]:
        """The window partition columns: the keys, plus the chunk ID when chunking is enabled."""
        return (*self.keys, CHUNK_COLUMN) if self.in_pieces else self.keys

    def window(self, order: Sequence[Column | str]) -> WindowSpec:
        """Return a window partitioned by ``scope`` and sorted by ``order``."""
        return Window.partitionBy(*self.scope).orderBy(*order)


def _hash_bucket(df: DataFrame, keys: Sequence[str]) -> Column:
    n_buckets = get_shuffle_partitions(df.sparkSession) * _BUCKETS_PER_PARTITION
    return pmod(xxhash64(*keys), lit(n_buckets))


def _count_rows_per_bucket(df: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    return dict(df.groupBy(_hash_bucket(df, keys)).count().collect())


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], bucket_counts: dict[int, int] | None = None
) -> Column | None:
    """Return a predicate matching keys too large for one task, or ``None`` if there are none.

    Unless ``bucket_counts`` is given, this triggers a lightweight job that reads only the key
    columns and counts rows in a fixed number of hash buckets. Very little is shuffled or collected
    regardless of key cardinality. Keys that share a bucket with a hot key are also treated as hot.
    """
    bucket_counts = (
        _count_rows_per_bucket(df, keys) if bucket_counts is None else bucket_counts
    )
    default_limit = max(
        _MIN_HOT_KEY_ROWS,
        sum(bucket_counts.values()) // get_shuffle_partitions(df.sparkSession),
    )
    limit = int(df.sparkSession.conf.get(MAX_ROWS_PER_KEY_SETTING, str(default_limit)))
    hot_buckets = [bucket for bucket, count in bucket_counts.items() if count > limit]
    return _hash_bucket(df, keys).isin(hot_buckets) if hot_buckets else None


def _repartition_by_row_count(
    df: DataFrame, keys: Sequence[str], n_rows: int
) -> DataFrame:
    """Repartition ``df`` by ``keys``, scaling the partition count with the row count.

    Per-key operations need this shuffle anyway. Spark would size it by compressed bytes, but a sort
    uses many times that much memory. Inputs too small to occupy every core are returned unchanged.
    """
    spark = df.sparkSession
    n_tasks = -(
        -n_rows
        // int(spark.conf.get(ROWS_PER_TASK_SETTING, str(_DEFAULT_ROWS_PER_TASK)))
    )
    if n_tasks <= min(
        get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    ):
        return df
    return df.repartition(n_tasks, *keys)


def apply_per_key(
    df: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame, Grouping], DataFrame],
    sized_like: DataFrame | None = None,
) -> DataFrame:
    """Apply ``transform`` to regular keys unchunked and hot keys in chunks, and union the results.

    If ``df`` is expensive to compute, pass its source as ``sized_like`` to measure skew on that.
    """
    unchunked = Grouping(tuple(keys), False)
    chunked = Grouping(tuple(keys), True)
    sizing_df = df if sized_like is None else sized_like
    bucket_counts = _count_rows_per_bucket(sizing_df, keys)
    is_hot = find_hot_keys(sizing_df, keys, bucket_counts)
    regular_df = df if is_hot is None else df.filter(~is_hot)
    results = transform(
        _repartition_by_row_count(regular_df, keys, sum(bucket_counts.values())),
        unchunked,
    )
    return (
        results
        if is_hot is None
        else results.unionByName(transform(df.filter(is_hot), chunked))
    )


def split_into_chunks(
    df: DataFrame, grouping: Grouping, order: Sequence[Column | str]
) -> DataFrame:
    """Range-partition ``df`` and add a ``CHUNK_COLUMN`` that is non-decreasing in each key's ``order``.

    Boundaries are sampled from the data, so they also split traffic bursts and stuck timestamps.
    They are resampled on every evaluation: read the result only once, or materialize it.
    """
    return df.repartitionByRange(*grouping.keys, *order).withColumn(
        CHUNK_COLUMN, spark_partition_id()
    )


def repartition_by_chunk(chunks: DataFrame) -> DataFrame:
    """Partition directly by chunk ID for ``Grouping.window``, avoiding skew from hash collisions."""
    return chunks.repartitionById(
        get_shuffle_partitions(chunks.sparkSession), CHUNK_COLUMN
    )


def drop_duplicate_rows(
    df: DataFrame, grouping: Grouping, order: Sequence[str]
) -> DataFrame:
    """Deduplicate ``df``, assuming a key's rows are identical if their last ``order`` column matches.

    Unchunked keys are sorted downstream anyway, so comparing adjacent rows adds no cost. Range
    partitioning can't split up duplicates, so chunked keys are deduplicated before that shuffle.
    """
    if grouping.in_pieces:
        return df.distinct()
    is_duplicate = (
        lag(order[-1]).over(grouping.window(order)).eqNullSafe(col(order[-1]))
    )
    return (
        df.withColumn("_is_copy", is_duplicate).filter("NOT _is_copy").drop("_is_copy")
    )
