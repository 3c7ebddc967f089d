"""Tests for repairing the raw zone and fetching batches by name."""

from pathlib import Path
from unittest.mock import patch

import pytest

from roadpulse.cli import main
from roadpulse.jobs import recovery
from roadpulse.operators.raw_files import file_readings
from roadpulse.sources.folders import Folder
from roadpulse.sources.raw_zone import read_raw_files
from roadpulse.streaming.ingest import land_topic_in_arrays
from tests.building import (
    IncrementalSource,
    to_json_array,
    make_offset_commit,
    create_input_df,
    make_message,
    payload,
    reading,
)
from tests.comparing import assert_same_rows


class TestRepair:
    @pytest.fixture
    def repair(self, spark, tmp_path):
        """Return a callable that repairs an incomplete raw zone.

        The readings have vehicle counts 1, 1, 1, 2 and 3. The last has not been consumed yet,
        and the raw zone contains only one of the three duplicates.
        """
        readings = [reading(0, vehicle_count=count) for count in (1, 1, 1, 2, 3)]
        (tmp_path / "landed.json").write_text(to_json_array(readings[0]))
        messages = [
            make_message(offset, payload(row)) for offset, row in enumerate(readings)
        ]
        messages_df = create_input_df(
            spark,
            [*messages, make_message(0, payload(readings[0]), 1)],
            "topic_messages",
        )
        commits_df = create_input_df(
            spark,
            [make_offset_commit(1, 5), make_offset_commit(2, 4)],
            "offset_commits",
        )
        return lambda: recovery.repair_raw_zone(messages_df, commits_df, str(tmp_path))

    def test_backfills_missing_records_exactly_once_after_failure(
        self, spark, either_grouping, tmp_path, repair
    ):
        with patch.object(Folder, "rename", side_effect=OSError), pytest.raises(
            OSError
        ):
            repair()
        assert_same_rows(
            repair().select("msg_offset", "vehicle_count"), [(1, 1), (2, 1), (3, 2)]
        )
        assert repair().isEmpty()
        landed_df = file_readings(read_raw_files(spark, str(tmp_path)))
        assert_same_rows(landed_df.select("vehicle_count"), [(1,), (1,), (1,), (2,)])

    def test_incomplete_repair_raises(self, repair):
        with patch.object(recovery, "land_arrays"), pytest.raises(
            recovery.IncompleteRepairError
        ):
            repair()


def test_fetch_reads_only_the_batch_file_after_later_loads(spark, tmp_path, capsys):
    source = IncrementalSource(spark, tmp_path, "topic_messages")
    raw_dir = str(tmp_path / "raw")
    for offsets in (range(20), range(20, 30)):
        source.deliver(
            [
                make_message(n, payload(reading(n, vehicle_count=n % 10)))
                for n in offsets
            ]
        )
        land_topic_in_arrays(
            source.stream(), raw_dir, str(tmp_path / "job")
        ).awaitTermination()

    batch_name = "traffic_20260105_080019_0-1.json"
    names_df = spark.createDataFrame(
        [(batch_name,), (batch_name,), ("unknown",)], "batch_name string"
    )
    readings_df, missing_df = recovery.fetch_batches(names_df, raw_dir)
    actual_df = readings_df.select("batch_name", "element_no", "vehicle_count")
    assert_same_rows(actual_df, [(batch_name, n, n) for n in range(10)])
    assert_same_rows(missing_df, [("unknown",)])
    (input_file,) = readings_df.inputFiles()
    assert input_file == f"file://{Path(raw_dir, readings_df.first().location)}"

    assert (
        main(
            f"fetch --raw {raw_dir} --out {tmp_path} --names {batch_name} unknown".split(),
            spark,
        )
        == 1
    )
    assert capsys.readouterr().out == "Not found: unknown\n"
