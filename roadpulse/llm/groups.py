"""Shared near-duplicate helpers for splitting skewed buckets and aggregating by component."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from roadpulse.operators.generic.components import connected_components
from roadpulse.operators.generic.keyed import broadcast_if_small, join_lookup
from roadpulse.session import materialize

TILE_KEY = ("low_slice", "high_slice")

_SAMPLES_PER_SLICE = 32


def with_slices(
    members: DataFrame, bucket_cols: Sequence[str], slice_rows: int, **subsets: Column
) -> DataFrame:
    """Add a ``slices`` column: how many slices of about ``slice_rows`` rows each bucket needs.

    If ``subsets`` is given, add one column per named condition instead, counting only the rows
    that satisfy it. Sizes are estimated by sampling on ``node``, so they may guide partitioning
    but must never affect results.
    """
    sample_interval, subsets = max(slice_rows // _SAMPLES_PER_SLICE, 1), subsets or {
        "slices": lit(True)
    }

    def estimate_slices(condition: Column) -> Column:
        return greatest(
            ceil(count_if(condition) * sample_interval / slice_rows), lit(1)
        ).cast("int")

    sample = members.filter(pmod(xxhash64("node"), lit(sample_interval)) == 0).groupBy(
        *bucket_cols
    )
    slice_counts = sample.agg(
        *(estimate_slices(condition).alias(name) for name, condition in subsets.items())
    )
    large_buckets = broadcast_if_small(
        slice_counts.filter(array_max(array(*subsets)) > 1)
    )
    return members.join(large_buckets, list(bucket_cols), "left").fillna(
        dict.fromkeys(subsets, 1)
    )


def split_into_tiles(
    members: DataFrame, bucket_cols: Sequence[str], slice_rows: int
) -> DataFrame:
    """Assign each row a ``slice`` and replicate it to its tiles, adding the ``TILE_KEY`` columns.

    Each pair of slices in a bucket forms a tile, so any two rows of the bucket share a tile and
    every tile is small enough for one task.
    """
    slice_pairs = with_slices(members, bucket_cols, slice_rows).select(
        *members.columns,
        pmod(F.hash("node"), "slices").alias("slice"),
        explode(sequence(lit(0), col("slices") - 1)).alias("partner"),
    )
    key_exprs = least("slice", "partner"), greatest("slice", "partner")
    return slice_pairs.withColumns(dict(zip(TILE_KEY, key_exprs, strict=True))).drop(
        "partner"
    )


def with_component_summary(
    df: DataFrame, edges: DataFrame, *agg_exprs: Column
) -> DataFrame:
    """Add ``agg_exprs`` to each row, aggregated over the connected component of its ``node``."""
    joined_df = join_lookup(df, connected_components(edges), ["node"], "left")
    members = materialize(
        joined_df.withColumn("component", coalesce("component", "node"))
    )
    component_stats = members.groupBy("component").agg(*agg_exprs)
    return join_lookup(members, component_stats, ["component"]).drop("component")
