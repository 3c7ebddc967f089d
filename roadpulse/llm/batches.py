"""Helpers for running NumPy code on executors over size-bounded chunks of Arrow batches."""

import os
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, col

import roadpulse
from roadpulse.llm.kernels.arrays import run_starts

# Used unless set in the session config. Spark's default is eight times larger, and a worker
# retains several times the memory of its largest batch for its whole lifetime.
BATCH_BYTES = 8 * 2**20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# Small enough for a chunk's working arrays to fit in the CPU cache.
_CHUNK_SIZE = 1 << 18
# Fixed per-row overhead, so that chunks of empty rows are also bounded.
_ROW_SIZE = 256


def _prepare_workers(spark: SparkSession) -> None:
    """Set a small default Arrow batch size and let workers import this library if not installed."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, BATCH_BYTES)
    environment = spark.sparkContext.environment
    root = str(Path(roadpulse.__file__).resolve().parent.parent)
    python_paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if root not in python_paths:
        environment["PYTHONPATH"] = os.pathsep.join([*python_paths, root])


def map_arrays(
    column: Column | str, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to batches of ``column`` as an Arrow UDF that returns ``return_type``."""

    def process_batch(values: pa.Array) -> pa.Array:
        result = func(values)
        pa.default_memory_pool().release_unused()
        return result

    _prepare_workers(SparkSession.active())
    return arrow_udf(process_batch, return_type)(column)


def map_texts(
    text: Column | str,
    func: Callable[[list[str]], pa.Array],
    return_type: str,
    chunk_size: int = _CHUNK_SIZE,
) -> Column:
    """Like ``map_arrays``, but pass lists of complete texts totaling about ``chunk_size`` bytes.

    Nulls are passed as empty strings, and invalid UTF-8 bytes as replacement characters.
    """

    def process_in_chunks(texts: pa.Array) -> pa.Array:
        texts = texts.fill_null(b"")
        results = [
            func([text.decode(errors="replace") for text in chunk.to_pylist()])
            for chunk in pieces(texts, pc.binary_length(texts).to_numpy(), chunk_size)
        ]
        return pa.concat_arrays(results)

    column = col(text) if isinstance(text, str) else text
    return map_arrays(column.cast("binary"), process_in_chunks, return_type)


def pieces(
    values: pa.Array, sizes: np.ndarray, limit: int = _CHUNK_SIZE
) -> Iterator[pa.Array]:
    """Yield consecutive chunks whose ``sizes``, excluding the first, sum to at most ``limit``."""
    chunk_ids = np.cumsum(sizes.astype(np.int64) + _ROW_SIZE) // limit
    for start, end in pairwise([0, *run_starts(chunk_ids)[1:], len(values)]):
        yield values[start:end]
