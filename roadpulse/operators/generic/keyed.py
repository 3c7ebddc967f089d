"""Helpers for selecting, joining and exploding rows by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    least,
    lit,
    octet_length,
    sequence,
    struct,
    to_json,
)

from roadpulse.session import materialize

_MAX_ARRAY_LENGTH = 4096
_MAX_BROADCAST_BYTES = 32 * 2**20


def latest(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Return the ``order`` columns and ``value_cols`` of the latest row for each key.

    Uses an aggregation instead of a window, so each task shuffles only one row per key and
    streaming DataFrames are supported.
    """
    latest_row = F.max(struct(*order, *value_cols)).alias("last")
    return df.groupBy(*keys).agg(latest_row).select(*keys, "last.*")


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` on ``keys`` using null-safe equality.

    Spark broadcasts ``lookup_df`` if it is small enough. Otherwise the null-safe keys force a
    dedicated shuffle on both sides, which lets adaptive query execution split a hot key.
    """
    key_aliases = {key: f"_table_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(
        lookup_df.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop(*key_aliases.values())


def broadcast_if_small(
    df: DataFrame, max_bytes: int = _MAX_BROADCAST_BYTES
) -> DataFrame:
    """Materialize ``df`` and add a broadcast hint if its measured size is at most ``max_bytes``.

    Intended for tables that are usually tiny but derived from a large one. Without the hint,
    Spark would shuffle the other side of the join before learning the actual size.
    """
    df = materialize(df)
    size_bytes = df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0]
    return broadcast(df) if (size_bytes or 0) <= max_bytes else df


def compute_global_aggregate(df: DataFrame, aggregate: Column) -> Column:
    """Eagerly compute ``aggregate`` over all of ``df`` and return it as a literal column."""
    result = df.agg(aggregate)
    # Arrow returns timezone-aware timestamps; collect() would give ambiguous local times.
    return lit(result.toArrow()[0][0].as_py()).cast(result.schema[0].dataType)


def explode_range(
    df: DataFrame, output_col: str, first: Column, last: Column
) -> DataFrame:
    """Explode each row over the integers from ``first`` to ``last`` inclusive, as ``output_col``.

    Rows with an empty range are dropped. Long ranges are exploded in two steps to keep arrays small.
    """
    ranges = df.withColumns({"_first": first, "_last": last}).filter("_first <= _last")
    starts = sequence("_first", "_last", lit(_MAX_ARRAY_LENGTH))
    numbers = sequence(
        "_first", least(col("_first") + (_MAX_ARRAY_LENGTH - 1), col("_last"))
    )
    return (
        ranges.withColumn("_first", explode(starts))
        .withColumn(output_col, explode(numbers))
        .drop("_first", "_last")
    )
