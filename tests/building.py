"""Helpers for building small synthetic input rows, tables and streams for tests."""

import json
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from roadpulse.functions.wire import WIRE_FIELDS
from roadpulse.schema import TABLE_SCHEMAS

# A Monday.
START = datetime(2026, 1, 5, 8)

_ARROW_TYPES = {
    "string": pa.string(),
    "smallint": pa.int16(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(**offset: float) -> datetime:
    """Return the naive UTC datetime at the given offset from ``START``."""
    return START + timedelta(**offset)


def as_utc(naive_time: datetime) -> datetime:
    """Convert a naive UTC datetime to a timezone-aware one."""
    return naive_time.replace(tzinfo=UTC)


def reading(seq: int, time: datetime = START, **fields) -> dict:
    """Build a ``readings`` row with free-flow defaults that ``fields`` can override."""
    return {
        "seq": seq,
        "sensor_id": "s1",
        "road_id": "r1",
        "road_type": "street",
        "zone_name": "north",
        "vehicle_count": 10,
        "average_speed": 60.0,
        "occupancy_rate": 20.0,
        "event_time": time.isoformat(),
        "received_at": time,
    } | fields


def jammed(seq: int, time: datetime = START, **fields) -> dict:
    """Build a congested ``readings`` row."""
    return reading(
        seq, time, **{"average_speed": 10.0, "occupancy_rate": 90.0, **fields}
    )


def payload(row: Mapping) -> str:
    """Serialize a reading as a JSON object."""
    return json.dumps({field: row[column] for field, column in WIRE_FIELDS.items()})


def make_message(offset: int, payload_text: str | None, partition: int = 0) -> dict:
    """Build a ``topic_messages`` row."""
    return {
        "partition_id": partition,
        "msg_offset": offset,
        "msg_key": None,
        "payload": payload_text,
        "appended_at": at(seconds=offset),
    }


def make_measurement(measure_id: int, **fields) -> dict:
    """Build a ``sensor_measures`` row."""
    row = {
        "measure_id": measure_id,
        "speed_kmh": 60,
        "occupancy_pct": 20,
        "measured_at": START,
    }
    return reading(measure_id) | row | fields


def make_gauge_sample(
    metric: str, value: float | None, time: datetime = START, **labels
) -> dict:
    """Build a ``gauge_samples`` row; ``metric`` is speed, occupancy or vehicles."""
    sample = {
        "sample_ts": time,
        "metric_name": f"traffic_{metric}",
        "sample_value": value,
    }
    return reading(0) | sample | {"exporter": "e1"} | labels


def make_offset_commit(
    commit_id: int, next_offset: int, partition: int = 0, group: str = "raw-lander"
) -> dict:
    """Build an ``offset_commits`` row."""
    return {
        "commit_id": commit_id,
        "group_name": group,
        "partition_id": partition,
        "next_offset": next_offset,
        "committed_at": START,
    }


def to_json_array(*rows: Mapping | str) -> str:
    """Serialize readings as a JSON array, inserting string elements verbatim."""
    return (
        f"[{','.join(row if isinstance(row, str) else payload(row) for row in rows)}]"
    )


def make_raw_file(name: str, text: str, written_at: datetime = START) -> dict:
    """Build a ``raw_files`` row."""
    return {"file_name": name, "file_text": text, "written_at": written_at}


def count_rows_per_file(directory: Path | str) -> dict[Path, int]:
    """Return the row count of each Parquet file under ``directory``."""
    return {
        file: pq.read_metadata(file).num_rows
        for file in Path(directory).rglob("part-*.parquet")
    }


def create_input_df(
    spark: SparkSession, rows: list[dict], table: str = "readings"
) -> DataFrame:
    """Create a DataFrame from ``rows`` using the schema of the given input table."""
    return spark.createDataFrame(_to_arrow_table(rows, table))


def write_tables(directory: Path, **tables: list[dict]) -> str:
    """Write input tables to ``directory`` as Parquet and return its path."""
    for name, rows in tables.items():
        pq.write_table(_to_arrow_table(rows, name), directory / f"{name}.parquet")
    return str(directory)


class IncrementalSource:
    """A file-based streaming source that grows by one Parquet file per ``deliver`` call."""

    def __init__(self, spark: SparkSession, directory: Path, table: str = "readings"):
        self._spark, self._table = spark, table
        self._folder = directory / f"{table}.parquet"
        self._folder.mkdir(parents=True)

    def deliver(self, rows: list[dict]) -> None:
        """Append ``rows`` atomically, so a running stream sees them all at once."""
        temp_path = self._folder / "_draft"
        pq.write_table(_to_arrow_table(rows, self._table), temp_path)
        temp_path.rename(self._folder / f"{len(list(self._folder.iterdir()))}.parquet")

    def stream(self) -> DataFrame:
        """Read the table as a streaming DataFrame."""
        return self._spark.readStream.schema(TABLE_SCHEMAS[self._table]).parquet(
            str(self._folder)
        )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _to_arrow_table(rows: list[dict], table: str) -> pa.Table:
    columns = (column.split() for column in TABLE_SCHEMAS[table].split(", "))
    schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns])
    return pa.Table.from_pylist(rows, schema)
