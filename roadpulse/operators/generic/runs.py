"""Detection of runs of consecutive rows with the same state (gaps and islands)."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, last, lead, lit, struct, when

from roadpulse.functions.times import to_micros, micros_between
from roadpulse.operators.generic.grouping import (
    CHUNK_COLUMN,
    Grouping,
    split_into_chunks,
    repartition_by_chunk,
)


@dataclass(frozen=True)
class Runs:
    """Finds maximal runs of consecutive rows with equal ``state`` columns within each key.

    ``order`` must be unique within a key and start with a timestamp column. A gap longer than
    ``max_gap`` also ends a run. Runs with fewer than ``min_rows`` rows are dropped.
    """

    order: Sequence[str]
    state: Sequence[str]
    max_gap: timedelta | None = None
    min_rows: int = 1
    lowest: Sequence[str] = ()
    highest: Sequence[str] = ()

    def find(self, df: DataFrame, grouping: Grouping) -> DataFrame:
        """Return one row per run.

        The output has the key and state columns, the ``order`` columns of the run's first row, its
        last timestamp as ``last_at``, and ``n_rows``. Each ``lowest`` column holds the run's minimum
        and each ``highest`` column its maximum, under the original column name.
        """
        if grouping.in_pieces:
            df = repartition_by_chunk(split_into_chunks(df, grouping, self.order))
        single_row_runs = df.withColumns(
            {"last_at": col(self.order[0]), "n_rows": lit(1), "_settled_in": lit(None)}
        )
        runs = self._fuse(single_row_runs, grouping)

        has_min_rows = col("n_rows") >= self.min_rows
        if grouping.in_pieces:
            # Only runs at a chunk boundary can continue in another chunk. Move each key's boundary
            # runs to a null chunk for a second merge, while completed runs stay distributed.
            regrouped = runs.filter(col("_at_edge") | has_min_rows).withColumns(
                {
                    "_settled_in": col(CHUNK_COLUMN),
                    CHUNK_COLUMN: when(~col("_at_edge"), col(CHUNK_COLUMN)),
                }
            )
            runs = self._fuse(regrouped, grouping)
        id_cols = (*grouping.keys, *self.state, *self.order)
        return runs.filter(has_min_rows).select(
            *id_cols, "last_at", "n_rows", *self.lowest, *self.highest
        )

    def _fuse(self, partial_runs: DataFrame, grouping: Grouping) -> DataFrame:
        """Merge adjacent partial runs that belong to the same run.

        Running aggregates accumulate a run's statistics on its last row, and only that row is kept.
        Grouping by run would hold all of a task's runs in memory, and most rows are their own run.
        """
        window = grouping.window(self.order)
        running_window = window.rowsBetween(Window.unboundedPreceding, 0)
        is_first, is_last = (
            offset_fn("last_at").over(window).isNull() for offset_fn in (lag, lead)
        )
        marker_cols = {
            "_opens": is_first | ~self._continues(window),
            "_at_edge": is_first | is_last,
            "_n_before": F.sum("n_rows").over(running_window) - col("n_rows"),
        }
        run_start = when(col("_opens"), struct("_at_edge", "_n_before", *self.order))
        boundary_cols = {
            "_first": last(run_start, ignorenulls=True).over(running_window),
            "_closes": lead("_opens", default=True).over(window),
        }
        # The preceding row count increases with each run, so the current run has the highest ID.
        run_id = col("_first._n_before")
        extrema = {
            name: _running_extremum(F.min, -run_id, name, running_window)
            for name in self.lowest
        }
        extrema |= {
            name: _running_extremum(F.max, run_id, name, running_window)
            for name in self.highest
        }
        # -0.0 and 0.0 are the same state; adding 0 normalizes both to 0.0.
        float_cols = {
            name for name, dtype in partial_runs.dtypes if dtype in ("float", "double")
        }
        return (
            partial_runs.withColumns(marker_cols)
            .withColumns(boundary_cols)
            .withColumns(extrema)
            .filter("_closes")
            .select(
                *grouping.scope,
                *[
                    (col(name) + 0).alias(name) if name in float_cols else name
                    for name in self.state
                ],
                *[col("_first")[name].alias(name) for name in self.order],
                *extrema,
                "last_at",
                (col("_first._at_edge") | col("_at_edge")).alias("_at_edge"),
                (col("_n_before") + col("n_rows") - run_id).alias("n_rows"),
            )
        )

    def _continues(self, window: WindowSpec) -> Column:
        def previous(name: str) -> Column:
            return lag(name).over(window)

        # Runs from the same chunk may look adjacent, but the first pass already found them separate.
        is_continuation = coalesce(
            previous("_settled_in") != col("_settled_in"), lit(True)
        )
        for name in self.state:
            is_continuation &= previous(name).eqNullSafe(col(name))
        if self.max_gap is not None:
            is_continuation &= micros_between(
                previous("last_at"), self.order[0]
            ) <= to_micros(self.max_gap)
        return is_continuation


def _running_extremum(
    agg_fn: Callable[[Column], Column],
    run_rank: Column,
    col_name: str,
    running_window: WindowSpec,
) -> Column:
    """Return the running minimum or maximum of a column within the current run.

    ``run_rank`` must order the runs so that ``agg_fn`` prefers the current run to earlier ones.
    """
    ranked_value = when(
        col(col_name).isNotNull(), struct(run_rank.alias("_rank"), col_name)
    )
    extremum = agg_fn(ranked_value).over(running_window)
    return when(extremum["_rank"] == run_rank, extremum[col_name])
