"""Helpers for multi-pass computations and fixed-point iteration."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from roadpulse.session import materialize, get_shared_folder
from roadpulse.sources.folders import Folder


class ScratchTable:
    """Temporary Parquet storage in the shared folder for the latest iteration's result.

    A checkpoint would inherit Spark's size estimate, which joins multiply. Its number of digits
    grows exponentially across iterations until query planning stalls. Files report their real size.
    """

    def __init__(self, spark: SparkSession):
        self._folder = Folder(spark, get_shared_folder(spark))

    def store(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` and read them back, invalidating this instance's previous result."""
        name = f"roadpulse-pass-{uuid.uuid4().hex}"
        self._folder.create_in_place(name, rows.write.parquet)
        self._folder.discard_own(keep={name})
        return rows.sparkSession.read.schema(rows.schema).parquet(
            f"{self._folder.path}/{name}"
        )

    def clear(self) -> None:
        """Delete the data last stored by this instance."""
        self._folder.discard_own(keep=set())


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Stage ``rows`` as temporary Parquet, to reuse data too large to cache across actions."""
    scratch = ScratchTable(rows.sparkSession)
    try:
        yield scratch.store(rows)
    finally:
        scratch.clear()


def propagate_min(
    seeds: DataFrame, value_col: str, step: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Propagate the minimum ``value_col`` to each key, formed by the other columns of ``seeds``.

    ``step`` maps rows to candidate values for their neighbours. Each iteration expands only the
    rows improved by the previous one (Bellman-Ford), so the longest path sets the iteration count.
    """
    keys = [name for name in seeds.columns if name != value_col]
    scratch = ScratchTable(seeds.sparkSession)
    best, candidates = seeds.limit(0), seeds
    while True:
        rows = best.withColumn("_before", col(value_col)).unionByName(candidates, True)
        min_per_key = rows.groupBy(*keys).agg(
            F.min(value_col).alias(value_col),
            (~F.min(value_col).eqNullSafe(F.min("_before"))).alias("_is_new"),
        )
        stored = scratch.store(min_per_key)
        best = stored.select(*seeds.columns)
        frontier = stored.filter("_is_new").select(*seeds.columns)
        if frontier.isEmpty():
            break
        candidates = step(frontier).select(*seeds.columns)
    best = materialize(best)
    scratch.clear()
    return best


def find_reachable(
    seeds: DataFrame, step: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the distinct rows reachable from ``seeds`` by applying ``step`` zero or more times."""
    reached = lit(True)
    reachable = propagate_min(
        seeds.withColumn("_reached", reached),
        "_reached",
        lambda rows: step(rows.drop("_reached")).withColumn("_reached", reached),
    )
    return reachable.drop("_reached")
