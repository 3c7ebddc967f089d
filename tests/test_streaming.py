"""Check that streaming jobs match batch results across micro-batch splits, restarts and replays."""

import itertools
import json
import os
from collections.abc import Callable
from datetime import timedelta
from hashlib import md5
from pathlib import Path
from typing import NamedTuple
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from roadpulse.operators.messages import encode_measurements
from roadpulse.plans.catalog import discover_queries
from roadpulse.schema import MEASURE_METRICS, POSITION_COLUMNS, POSITION_SCHEMA
from roadpulse.sources.folders import BATCH_BYTES_SETTING, Folder
from roadpulse.sources.raw_zone import (
    read_lines,
    read_manifest,
    read_raw_files,
    stream_raw_files,
)
from roadpulse.sources.tables import read_table
from roadpulse.sources.topic import FolderTopic
from roadpulse.streaming import alerts, current, ingest, windows
from roadpulse.streaming.running import read_log, open_result_table
from tests.building import (
    IncrementalSource,
    to_json_array,
    at,
    create_input_df,
    make_gauge_sample,
    jammed,
    make_measurement,
    make_message,
    payload,
    make_raw_file,
    reading,
    count_rows_per_file,
    settings,
)
from tests.comparing import assert_same_rows


def table_of(spark, job):
    return open_result_table(spark, job).read()


class StreamingCase(NamedTuple):
    """A streaming job's input tables, start function, result reader and input sort column."""

    table: str
    start: Callable
    result: Callable = table_of
    arrival_order: str | None = None
    static_table: str | None = None


CASES = {
    "subscribe_readings": StreamingCase(
        "topic_messages", ingest.log_readings, read_log
    ),
    "ingest_topic_to_raw_zone": StreamingCase(
        "topic_messages",
        lambda stream, job: ingest.land_topic(stream, f"{job}/raw", job),
        lambda spark, job: read_lines(spark, f"{job}/raw", POSITION_SCHEMA),
    ),
    "ingest_ten_reading_files": StreamingCase(
        "topic_messages",
        lambda stream, job: ingest.land_topic_in_arrays(stream, f"{job}/raw", job),
        lambda spark, job: read_manifest(spark, f"{job}/raw"),
        arrival_order="msg_offset",
    ),
    "resume_from_committed_offsets": StreamingCase(
        "topic_messages", ingest.resume_group, read_log, static_table="offset_commits"
    ),
    "stream_drop_retries": StreamingCase(
        "topic_messages", ingest.drop_retries, read_log
    ),
    "stream_latest": StreamingCase("topic_messages", current.keep_latest),
    "stream_raw_road_speed": StreamingCase("raw_files", current.keep_road_speed),
    "stream_live_kpis": StreamingCase(
        "readings",
        lambda stream, job: current.refresh_live_kpis(stream, job, every=None),
    ),
    "stream_zone_windows": StreamingCase("readings", windows.zone_windows),
    "stream_sliding_road_speed": StreamingCase("readings", windows.sliding_road_speed),
    "stream_congestion_sessions": StreamingCase(
        "readings", windows.congestion_sessions
    ),
    "stream_join_gauges": StreamingCase(
        "gauge_samples",
        lambda stream, job: windows.join_gauge_streams(
            [
                stream.filter(stream.metric_name == name)
                for name in MEASURE_METRICS.values()
            ],
            job,
        ),
    ),
    "stream_congestion_alerts": StreamingCase(
        "topic_messages", alerts.alert_on_congestion, read_log
    ),
    "stream_slowdown_alerts": StreamingCase(
        "gauge_samples", alerts.alert_on_slowdowns, read_log, static_table="readings"
    ),
    "stream_band_changes": StreamingCase(
        "readings", alerts.alert_on_band_changes, read_log, arrival_order="seq"
    ),
}


@pytest.fixture
def job(tmp_path):
    return str(tmp_path / "job")


def delete_checkpoint_commit(job, batch_id):
    """Delete a micro-batch's commit file to simulate a crash after its output was written."""
    for file in Path(job, "checkpoint", "commits").iterdir():
        if file.name in (str(batch_id), f".{batch_id}.crc"):
            file.unlink()


def make_reading_messages(offsets):
    return [
        make_message(offset, payload(reading(offset, vehicle_count=offset)))
        for offset in offsets
    ]


@pytest.mark.parametrize("name", CASES)
def test_matches_batch_after_restarts_and_replays(
    spark, awkward_dir, tmp_path, job, monkeypatch, name
):
    monkeypatch.setattr("roadpulse.sources.published._GENERATION_SIZE", 3)
    case = CASES[name]
    rows = read_table(spark, awkward_dir, case.table).toArrow().to_pylist()
    if case.arrival_order:
        rows.sort(key=lambda row: row[case.arrival_order])
    static_dfs = (
        [read_table(spark, awkward_dir, case.static_table)] if case.static_table else []
    )
    source = IncrementalSource(spark, tmp_path, case.table)

    batch_boundaries = [0, len(rows) // 3, len(rows) // 3, len(rows) - 3, len(rows)]
    for batch_id, (start, end) in enumerate(itertools.pairwise(batch_boundaries)):
        source.deliver(rows[start:end])
        case.start(source.stream(), *static_dfs, job).awaitTermination()
        if batch_id in (0, 2):
            delete_checkpoint_commit(job, batch_id)
            case.start(source.stream(), *static_dfs, job).awaitTermination()

    expected_df = discover_queries()[name](spark, awkward_dir)
    assert_same_rows(case.result(spark, job).select(*expected_df.columns), expected_df)


@pytest.mark.parametrize(
    ("name", "most_rows"),
    [
        ("stream_latest", 1),
        ("stream_raw_road_speed", 1),
        ("stream_live_kpis", 10),
        ("stream_zone_windows", 1),
        ("stream_sliding_road_speed", 4),
        ("stream_congestion_sessions", 2),
        ("stream_join_gauges", 1),
    ],
)
def test_micro_batch_writes_only_changed_rows(spark, tmp_path, job, name, most_rows):
    case = CASES[name]

    def make_row(seq, road_number, event_time):
        congested_reading = jammed(seq, event_time, road_id=f"r{road_number}")
        return {
            "readings": congested_reading,
            "topic_messages": make_message(seq, payload(congested_reading)),
            "raw_files": make_raw_file(str(seq), to_json_array(congested_reading)),
            "gauge_samples": make_gauge_sample(
                "speed", 9.0, event_time, road_id=f"r{road_number}"
            ),
        }[case.table]

    source = IncrementalSource(spark, tmp_path, case.table)
    source.deliver([make_row(n, n % 50, at(hours=5 * (n // 50))) for n in range(500)])
    case.start(source.stream(), job).awaitTermination()
    files_before = count_rows_per_file(job)
    source.deliver([make_row(500, 7, at(hours=10, minutes=1))])
    case.start(source.stream(), job).awaitTermination()
    assert (
        0
        < sum(
            n
            for file, n in count_rows_per_file(job).items()
            if file not in files_before
        )
        <= most_rows
    )


def test_backlog_is_processed_in_order_across_micro_batches(spark, tmp_path, job):
    topic = FolderTopic(str(tmp_path / "topic"))
    measurements_df = create_input_df(
        spark, [make_measurement(n) for n in range(45)], "sensor_measures"
    )
    one_file_per_batch_conf = {
        BATCH_BYTES_SETTING: "1",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, one_file_per_batch_conf):
        topic.publish(encode_measurements(measurements_df))
        query = ingest.land_topic_in_arrays(topic.subscribe(spark), f"{job}/raw", job)
        query.awaitTermination()
    assert len(query.recentProgress) == 4
    batches_df = read_manifest(spark, f"{job}/raw").select(
        "batch_no", "first_offset", "last_offset"
    )
    assert_same_rows(batches_df, [(n, 10 * n, 10 * n + 9) for n in range(4)])


def test_every_message_is_landed_or_quarantined(spark, awkward_dir, tmp_path, job):
    messages_df = read_table(spark, awkward_dir, "topic_messages")
    source = IncrementalSource(spark, tmp_path, "topic_messages")
    source.deliver(messages_df.toArrow().to_pylist())
    ingest.land_topic(
        source.stream(), f"{job}/raw", job, by_time=True
    ).awaitTermination()

    landed_df = read_lines(spark, f"{job}/raw", POSITION_SCHEMA)
    assert "event_hour" in landed_df.columns
    rejected_df = messages_df.join(landed_df, list(POSITION_COLUMNS), "anti")
    assert 0 < rejected_df.count() == messages_df.count() - landed_df.count()
    assert_same_rows(ingest.read_quarantine(spark, job), rejected_df)


@pytest.mark.parametrize("failing_step", ["add_load", "create_text"])
def test_failed_write_preserves_buffered_readings(spark, tmp_path, job, failing_step):
    source = IncrementalSource(spark, tmp_path, "topic_messages")

    def ingest_offsets(offsets):
        source.deliver(make_reading_messages(offsets))
        query = ingest.land_topic_in_arrays(
            source.stream(), f"{job}/raw", job, arrays_per_file=1
        )
        query.awaitTermination()

    ingest_offsets(range(7))
    with (
        patch.object(Folder, failing_step, side_effect=OSError("disk full")),
        pytest.raises(StreamingQueryException, match="disk full"),
    ):
        ingest_offsets(range(7, 20))
    ingest_offsets([])
    ingest_offsets(range(20, 39))

    files = read_raw_files(spark, f"{job}/raw").collect()
    assert len({row.file_name for row in files}) == len(files) == 3
    manifest = read_manifest(spark, f"{job}/raw").collect()
    names_by_checksum = {row.checksum: row.batch_name for row in manifest}
    vehicle_counts_by_batch = {
        names_by_checksum[md5(text.encode()).hexdigest()]: [
            item["vehicleCount"] for item in json.loads(text)
        ]
        for _, text, _ in files
    }
    assert vehicle_counts_by_batch == {
        "traffic_20260105_080009_0-0.json": list(range(10)),
        "traffic_20260105_080019_0-1.json": list(range(10, 20)),
        "traffic_20260105_080029_0-2.json": list(range(20, 30)),
    }
    assert sorted(row.location for row in manifest) == sorted(
        row.file_name for row in files
    )


def test_resume_group_records_offsets_and_ignores_later_commits(spark, tmp_path, job):
    def create_commits_df(*partition_offsets):
        commit = {"commit_id": 1, "group_name": "raw-lander", "committed_at": at()}
        rows = [
            commit | {"partition_id": p, "next_offset": offset}
            for p, offset in partition_offsets
        ]
        return create_input_df(spark, rows, "offset_commits")

    source = IncrementalSource(spark, tmp_path, "topic_messages")
    source.deliver(
        [make_message(4, "a"), make_message(5, "b"), make_message(2, "c", partition=1)]
    )
    ingest.resume_group(
        source.stream(), create_commits_df((0, 5), (2, 30)), job
    ).awaitTermination()
    source.deliver([make_message(8, "d")])
    ingest.resume_group(
        source.stream(), create_commits_df((0, 99)), job
    ).awaitTermination()

    assert_same_rows(read_log(spark, job).select("payload"), [("b",), ("c",), ("d",)])
    assert_same_rows(table_of(spark, job), [(0, 9), (1, 3), (2, 30)])


@pytest.mark.parametrize(
    ("within", "n_logged"), [(timedelta(hours=1), 1), (timedelta(0), 2)]
)
def test_retries_are_dropped_only_within_dedup_window(
    spark, tmp_path, job, within, n_logged
):
    source = IncrementalSource(spark, tmp_path, "topic_messages")
    for offsets in ([1, 1], [2], [3], [1]):
        source.deliver(make_reading_messages(offsets))
        ingest.deduplicate_recent_messages(
            source.stream(), job, within
        ).awaitTermination()
    assert_same_rows(
        read_log(spark, job).select("vehicle_count"), [(2,), (3,), *[(1,)] * n_logged]
    )


def test_late_reading_merges_sessions_across_midnight(spark, tmp_path, job):
    source = IncrementalSource(spark, tmp_path)
    before, midnight, after = (
        at(hours=16, minutes=minutes) for minutes in (-15, 0, 15)
    )
    source.deliver([jammed(1, before), jammed(2, after)])
    windows.congestion_sessions(source.stream(), job).awaitTermination()
    assert table_of(spark, job).count() == 2

    source.deliver([jammed(3, midnight, average_speed=4.0)])
    windows.congestion_sessions(source.stream(), job).awaitTermination()
    assert_same_rows(
        table_of(spark, job), [("r1", before, after, 3, 4.0, after.date())]
    )


def test_readings_beyond_allowed_lateness_go_to_side_output(spark, tmp_path, job):
    source = IncrementalSource(spark, tmp_path)
    on_time = at(minutes=15)
    late = at(minutes=15, microseconds=1)
    source.deliver([reading(1, received_at=on_time), jammed(2, received_at=late)])
    windows.zone_windows(source.stream(), job).awaitTermination()
    actual_df = table_of(spark, job).select(
        "n_readings", "n_late", "avg_occupancy", "congestion_rate"
    )
    assert_same_rows(actual_df, [(1, 1, 20.0, 0.0)])
    assert_same_rows(read_log(spark, job).select("seq", "occupancy_rate"), [(2, 90.0)])


def test_window_duration_must_be_multiple_of_slide(spark, tmp_path, job):
    with pytest.raises(ValueError, match="whole number"):
        windows.sliding_road_speed(
            IncrementalSource(spark, tmp_path).stream(), job, slide=timedelta(minutes=7)
        )


def test_live_kpi_refresh_includes_unchanged_series(spark, tmp_path, job):
    source = IncrementalSource(spark, tmp_path)
    query = current.refresh_live_kpis(
        source.stream(), job, every=timedelta(milliseconds=50)
    )
    try:
        for seq, road, total in [(1, "r1", 10.0), (2, "r2", 20.0), (3, "r2", 20.0)]:
            source.deliver([reading(seq, road_id=road)])
            query.processAllAvailable()
            assert (
                table_of(spark, job).filter("kpi = 'zone_vehicles'").first().kpi_value
                == total
            )
    finally:
        query.stop()


def test_file_stream_processes_each_file_once_regardless_of_age(spark, tmp_path, job):
    raw_dir = tmp_path / "raw"
    raw_dir.mkdir()
    (raw_dir / "new.json").write_text(to_json_array(reading(1)))
    current.keep_road_speed(
        stream_raw_files(spark, str(raw_dir)), job
    ).awaitTermination()

    (raw_dir / "restored.json").write_text(to_json_array(reading(1), jammed(2)))
    os.utime(raw_dir / "restored.json", (0, 1_000_000_000))
    current.keep_road_speed(
        stream_raw_files(spark, str(raw_dir)), job
    ).awaitTermination()
    assert_same_rows(table_of(spark, job), [("r1", 130 / 3, 3)])
