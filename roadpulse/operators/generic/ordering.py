"""Window functions that also work on keys in pieces.

The window runs inside each piece, and what a piece needs from the key's other pieces is worked
out on one summary row per piece.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    lead,
    lit,
    zeroifnull,
)

from roadpulse.operators.generic.grouping import (
    CHUNK_COLUMN,
    Grouping,
    split_into_chunks,
    repartition_by_chunk,
)
from roadpulse.operators.generic.keyed import join_lookup
from roadpulse.session import materialize


@dataclass(frozen=True)
class Scan:
    """A window function that can be evaluated in chunks.

    ``over`` applies the function both to ``value`` within a chunk and to the chunk summaries
    produced by ``summarize``. ``combine`` merges the two results, in that order; the second is
    null for a key that fits in a single chunk.
    """

    value: Column
    summarize: Callable[[Column], Column]
    over: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def _before(
    agg_func: Callable[[Column], Column],
) -> Callable[[Column, WindowSpec], Column]:
    return lambda value, window: agg_func(value).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )


def _sum_over_partition(value: Column, window: WindowSpec) -> Column:
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return F.sum(value).over(unbounded_window)


def sum_before(value: Column) -> Scan:
    """Build a scan for the sum of ``value`` over the key's preceding rows, or 0 if there are none."""
    return Scan(
        value, F.sum, _before(F.sum), lambda a, b: zeroifnull(a) + zeroifnull(b)
    )


def rows_before() -> Scan:
    """Build a scan for the zero-based row number within each key."""
    return sum_before(lit(1))


def max_before(value: Column) -> Scan:
    """Build a scan for the maximum ``value`` in the key's preceding rows, or null if there are none."""
    return Scan(value, F.max, _before(F.max), greatest)


def key_total(value: Column) -> Scan:
    """Build a scan for the sum of ``value`` over all the key's rows."""
    return Scan(
        value,
        F.sum,
        _sum_over_partition,
        lambda within, across: coalesce(across, within),
    )


def next_value(value: Column) -> Scan:
    """Build a scan for the key's next ``value``, which must be non-null and non-decreasing."""
    return Scan(
        value, F.min, lambda column, window: lead(column).over(window), coalesce
    )


def scan(
    rows: DataFrame, grouping: Grouping, order: Sequence[Column | str], **scans: Scan
) -> DataFrame:
    """Add one column per scan to ``rows``, evaluated within each key in the given ``order``."""
    window_exprs = {
        name: spec.over(spec.value, grouping.window(order))
        for name, spec in scans.items()
    }
    if not grouping.in_pieces:
        return rows.withColumns(
            {
                name: spec.combine(window_exprs[name], lit(None))
                for name, spec in scans.items()
            }
        )

    chunk_keys = [*grouping.keys, CHUNK_COLUMN]
    chunks = materialize(split_into_chunks(rows, grouping, order))
    summaries = chunks.groupBy(*chunk_keys).agg(
        *[spec.summarize(spec.value).alias(name) for name, spec in scans.items()]
    )
    summary_window = Window.partitionBy(*grouping.keys).orderBy(CHUNK_COLUMN)
    cross_chunk_values = summaries.select(
        *chunk_keys,
        _sum_over_partition(lit(1), summary_window).alias("_n_pieces"),
        *[
            spec.over(col(name), summary_window).alias(name)
            for name, spec in scans.items()
        ],
    )
    # Each chunk boundary splits at most one key, leaving at most two rows per shuffle partition.
    cross_chunk_values = broadcast(
        cross_chunk_values.filter("_n_pieces > 1").drop("_n_pieces")
    )
    return (
        join_lookup(
            repartition_by_chunk(chunks), cross_chunk_values, chunk_keys, "left"
        )
        .withColumns(
            {
                name: spec.combine(window_exprs[name], col(name))
                for name, spec in scans.items()
            }
        )
        .drop(CHUNK_COLUMN)
    )
