"""Exact percentiles for groups of any size.

Uses the nearest-rank method: the p-th percentile is the smallest value with at least p percent of
the values at or below it, so the 50th is the lower median. Spark's built-in ``percentile`` would
hold all the distinct values of a group in one task's memory.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from roadpulse.operators.generic.grouping import Grouping, apply_per_key
from roadpulse.operators.generic.keyed import broadcast_if_small, join_lookup
from roadpulse.operators.generic.ordering import key_total, scan, sum_before
from roadpulse.session import materialize


def rank_values(
    rows: DataFrame, grouping: Grouping, order: Sequence[str], weight: Column | int = 1
) -> DataFrame:
    """Rank ``rows`` within each key by value (the first ``order`` column) for ``percentile``.

    Each row counts as ``weight`` values, and ``n_values`` is the total weight for its key.
    """
    weight = lit(weight)
    ranked = scan(
        rows, grouping, order, _rank=sum_before(weight), n_values=key_total(weight)
    )
    return ranked.withColumn("_rank", col("_rank") + weight)


def percentile(value_col: str, percent: int) -> Column:
    """Return an aggregate expression for a percentile of one key's ``rank_values`` output."""
    return F.min(when(col("_rank") * 100 >= col("n_values") * percent, col(value_col)))


def compute_exact_percentiles(
    rows: DataFrame, keys: Sequence[str], value_col: str, **percents: int
) -> DataFrame:
    """Return ``n_values`` and one column per percentile of ``value_col`` for each key.

    Nulls are ignored. Equal values are counted before the shuffle, so only one row per distinct
    value is sorted.
    """

    def aggregate_percentiles(value_counts: DataFrame, grouping: Grouping) -> DataFrame:
        ranked = rank_values(value_counts, grouping, [value_col], col("count"))
        return ranked.groupBy(*keys, "n_values").agg(
            *[
                percentile(value_col, percent).alias(name)
                for name, percent in percents.items()
            ]
        )

    return apply_per_key(
        materialize(rows.dropna(subset=value_col).groupBy(*keys, value_col).count()),
        keys,
        aggregate_percentiles,
    )


def with_percentiles(
    rows: DataFrame, grouping: Grouping, value_col: str, **percents: int
) -> DataFrame:
    """Add each key's ``compute_exact_percentiles`` columns. ``value_col`` must be non-null."""
    rows, keys = rows.drop("n_values"), grouping.keys
    if grouping.in_pieces:
        rows = materialize(rows)
        percentiles = broadcast_if_small(
            compute_exact_percentiles(rows, keys, value_col, **percents)
        )
        return join_lookup(rows, percentiles, keys)
    key_window = Window.partitionBy(*keys)
    percentile_cols = {
        name: percentile(value_col, percent).over(key_window)
        for name, percent in percents.items()
    }
    return (
        rank_values(rows, grouping, [value_col])
        .withColumns(percentile_cols)
        .drop("_rank")
    )
