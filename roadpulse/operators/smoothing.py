"""Exponential smoothing of each series' speed."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    count,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    zeroifnull,
)

from roadpulse.operators.generic.grouping import (
    CHUNK_COLUMN,
    Grouping,
    split_into_chunks,
    repartition_by_chunk,
)
from roadpulse.operators.generic.keyed import join_lookup
from roadpulse.operators.readings import apply_per_timeline
from roadpulse.schema import SERIES_KEYS, TIME_ORDER
from roadpulse.session import materialize


def smoothed_speed(readings: DataFrame, alpha: float = 0.3) -> DataFrame:
    """Compute the exponentially weighted moving average (EWMA) of speed over each full series.

    The average starts at the series' first speed and uses the smoothing factor ``alpha``.
    Redelivered rows are deduplicated.
    """

    def smooth_series(rows: DataFrame, by_series: Grouping) -> DataFrame:
        rows = rows.dropna(subset="average_speed").withColumnRenamed(
            "average_speed", "speed"
        )
        if by_series.in_pieces:
            rows = repartition_by_chunk(split_into_chunks(rows, by_series, TIME_ORDER))
        rows = rows.withColumn(
            "row_no", row_number().over(by_series.window(TIME_ORDER))
        )
        rows = _smooth_sorted(
            rows.sortWithinPartitions(*by_series.scope, *TIME_ORDER), alpha
        )
        if by_series.in_pieces:
            rows = _correct_chunk_boundaries(materialize(rows), alpha)
        return rows.select(
            "seq", *SERIES_KEYS, "event_ts", col("speed").alias("smoothed_speed")
        )

    return apply_per_timeline(readings, SERIES_KEYS, ["average_speed"], smooth_series)


def _smooth_sorted(sorted_rows: DataFrame, alpha: float) -> DataFrame:
    """Compute the EWMA of ``speed`` over sorted partitions, resetting wherever ``row_no`` is 1.

    A window function can't reference its own previous result, so rows are streamed through pandas
    one batch at a time. Only ``row_no`` and ``speed`` are converted.
    """

    def smooth_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prev_ewma = None
        for batch in batches:
            pdf = batch.select(["row_no", "speed"]).to_pandas().copy()
            if pdf.at[0, "row_no"] > 1:
                pdf.at[0, "speed"] = (
                    alpha * pdf.at[0, "speed"] + (1 - alpha) * prev_ewma
                )
            grouped_speeds = pdf["speed"].groupby((pdf["row_no"] == 1).cumsum())
            smoothed = grouped_speeds.ewm(alpha=alpha, adjust=False).mean()
            prev_ewma = smoothed.iloc[-1]
            yield batch.set_column(
                batch.schema.names.index("speed"), "speed", pa.array(smoothed)
            )

    return sorted_rows.mapInArrow(smooth_batches, sorted_rows.schema)


def _correct_chunk_boundaries(chunks: DataFrame, alpha: float) -> DataFrame:
    """Correct the EWMA of series whose chunks were smoothed independently.

    The recurrence is linear, so a chunk's initialisation error decays by a factor of ``1 - alpha``
    per reading and can be removed once the true EWMA before the chunk is known.
    """

    def apply_correction(
        value: Column, start: Column, prev_ewma: Column, n_readings: Column
    ) -> Column:
        return value + zeroifnull(
            (prev_ewma - start) * F.pow(lit(1 - alpha), n_readings)
        )

    chunk_stats = chunks.groupBy(*SERIES_KEYS, CHUNK_COLUMN).agg(
        min_by("speed", "row_no").alias("start"),
        max_by("speed", "row_no").alias("end"),
        count("*").alias("size"),
    )
    preceding_window = (
        Window.partitionBy(*SERIES_KEYS)
        .orderBy(CHUNK_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    ewma_before_chunk = aggregate(
        collect_list(struct("start", "end", "size")).over(preceding_window),
        lit(None).cast("double"),
        lambda acc, chunk: apply_correction(
            chunk["end"], chunk["start"], acc, chunk["size"]
        ),
    )
    # Only a chunk's first series can have started earlier, so we broadcast at most one row each.
    carryover = chunk_stats.select(
        *SERIES_KEYS, CHUNK_COLUMN, "start", ewma_before_chunk.alias("before")
    )
    carryover = broadcast(carryover.dropna(subset="before"))

    speed = apply_correction(col("speed"), col("start"), col("before"), col("row_no"))
    return join_lookup(
        chunks, carryover, [*SERIES_KEYS, CHUNK_COLUMN], "left"
    ).withColumn("speed", speed)
