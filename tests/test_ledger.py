"""Tests for incremental ingestion of a raw folder using a ledger of processed files."""

import os
import time
from datetime import timedelta
from unittest.mock import patch

import pytest

from roadpulse.cli import streams
from roadpulse.streaming import current
from roadpulse.streaming.running import open_result_table
from tests.building import to_json_array, jammed, reading
from tests.comparing import assert_same_rows


@pytest.fixture
def raw(tmp_path):
    (tmp_path / "raw").mkdir()
    return tmp_path / "raw"


@pytest.fixture
def job(tmp_path):
    return str(tmp_path / "job")


def roads(spark, job):
    return (
        open_result_table(spark, job)
        .read()
        .select("road_id", "avg_speed", "event_count")
    )


def test_processes_each_file_once_regardless_of_mtime(spark, raw, job):
    streams.follow_road_speed(spark, str(raw), job, every=None)
    assert roads(spark, job).isEmpty()

    (raw / "new.json").write_text(to_json_array(reading(1), reading(2, road_id=None)))
    current.catch_up_road_speed(spark, str(raw), job)
    (raw / "restored.json").write_text(to_json_array(reading(1), jammed(2)))
    os.utime(raw / "restored.json", (0, 1_000_000_000))
    for _ in range(2):
        current.catch_up_road_speed(spark, str(raw), job)
    assert_same_rows(roads(spark, job), [("r1", 130 / 3, 3), (None, 60.0, 0)])


def test_backlog_loads_in_batches_and_resumes_after_failure(spark, raw, job):
    for seq in range(12):
        (raw / f"{seq}.json").write_text(to_json_array(reading(seq)))
    batch_sizes = []
    original_open = current.open_raw_files

    def fail_on_second_call(spark, path, names):
        batch_sizes.append(names.count())
        if len(batch_sizes) == 2:
            raise OSError("Made up for the test.")
        return original_open(spark, path, names)

    with patch.object(current, "open_raw_files", fail_on_second_call):
        with pytest.raises(OSError, match="Made up"):
            current.catch_up_road_speed(spark, str(raw), job, files_per_load=4)
        current.catch_up_road_speed(spark, str(raw), job, files_per_load=4)
    assert max(batch_sizes) < sum(batch_sizes) - batch_sizes[1] == 12
    assert_same_rows(roads(spark, job), [("r1", 60.0, 12)])


def test_running_job_picks_up_new_files(spark, raw, job):
    query = current.poll_road_speed(spark, str(raw), job, timedelta(milliseconds=200))
    try:
        for seq in (1, 2):
            (raw.parent / "draft").write_text(to_json_array(reading(seq)))
            (raw.parent / "draft").rename(raw / f"{seq}.json")
            # Wait for two triggers: the one in progress may have already listed the folder.
            target_progress_count = len(query.recentProgress) + 2
            while query.isActive and len(query.recentProgress) < target_progress_count:
                time.sleep(0.1)
            assert_same_rows(roads(spark, job), [("r1", 60.0, seq)])
    finally:
        query.stop()
