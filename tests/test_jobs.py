"""Tests for batch job outputs, idempotency and failure recovery."""

import json
import os
from datetime import date, timedelta
from pathlib import Path
from unittest.mock import Mock, patch

import pytest

from roadpulse.jobs import (
    analytics,
    dashboard,
    incremental,
    quality,
    raw_maintenance,
    scheduled,
)
from roadpulse.jobs.end_to_end import ReadingCountMismatchError, run_end_to_end
from roadpulse.operators.batches import pack_measurements
from roadpulse.operators.generic.grouping import (
    MAX_ROWS_PER_KEY_SETTING,
    ROWS_PER_TASK_SETTING,
)
from roadpulse.operators.snapshots import series_snapshot
from roadpulse.sources.folders import Folder, Load
from roadpulse.sources.published import PublishedTable, read_published
from roadpulse.sources.raw_zone import land_arrays, read_raw_files
from roadpulse.sources.tables import read_table
from tests.building import (
    START,
    IncrementalSource,
    to_json_array,
    at,
    create_input_df,
    jammed,
    make_measurement,
    make_raw_file,
    reading,
    count_rows_per_file,
    settings,
    as_utc,
)
from tests.comparing import assert_same_rows


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def raw(tmp_path):
    folder = tmp_path / "raw"
    folder.mkdir()
    (folder / "a.json").write_text(
        to_json_array(reading(1), jammed(2, zone_name=None), "17")
    )
    (folder / "b.json").write_text(to_json_array(reading(1)))
    # Synthetic file with intentionally truncated JSON.
    (folder / "c.json").write_text('[{"zone":')
    return str(folder)


def fail_before_commit():
    """Make every table write fail after its data is written."""
    return patch.object(Folder, "create_text", side_effect=OSError("stopped"))


def failed_checks(checks):
    return checks.filter("NOT passed").drop("passed")


class TestRefresh:
    def test_produces_all_three_outputs_and_is_idempotent(self, spark, raw, out):
        for _ in range(2):
            result = analytics.refresh_analytics(read_raw_files(spark, raw), out)
        zones = read_published(spark, f"{out}/traffic_zone_stats")
        assert_same_rows(zones, [("north", 2, 20, 20.0), (None, 1, 10, 90.0)])
        assert_same_rows(result.road_speed, [("r1", 130 / 3, 3)])
        assert_same_rows(
            result.congestion, [(START.isoformat(), "r1", None, 10.0, 90.0)]
        )
        assert "vehicle_count: integer" in result.schema
        assert len(result.preview) == 3

    def test_validation_passes_until_the_table_is_tampered_with(self, spark, raw, out):
        analytics.refresh_analytics(read_raw_files(spark, raw), out)
        assert failed_checks(analytics.validate_folders(spark, raw, out)).isEmpty()

        mismatched_rows = [reading(1, vehicle_count=20), reading(2, zone_name="south")]
        analytics.write_zone_stats(create_input_df(spark, mismatched_rows), out)
        assert_same_rows(
            failed_checks(analytics.validate_folders(spark, raw, out)),
            [("zone_total", None, 10, 0), ("zone_total", "south", 0, 10)],
        )

    @pytest.mark.parametrize("folder", ["", "nowhere"], ids=["empty", "missing"])
    def test_empty_or_missing_folders_fail_validation(self, spark, tmp_path, folder):
        path = str(tmp_path / folder)
        assert_same_rows(
            failed_checks(analytics.validate_folders(spark, path, path)),
            [("raw_has_rows", None, 1, 0), ("table_has_rows", None, 1, 0)],
        )


class TestScheduledRun:
    @staticmethod
    def run(spark, open_files, out, scheduled_at=START):
        return scheduled.scheduled_run(
            spark, open_files, out, as_utc(scheduled_at), timedelta(0)
        ).first()

    def test_step_succeeds_after_two_retries(self, spark, raw, out):
        open_files = Mock(
            side_effect=[OSError(), OSError(), read_raw_files(spark, raw)]
        )
        report = self.run(spark, open_files, out)
        assert (report.run_status, report.failure) == ("SUCCESS", None)
        assert (report.n_files, report.rejected, report.n_readings, report.zones) == (
            3,
            2,
            3,
            2,
        )

    def test_retry_picks_up_newly_arrived_files(self, spark, tmp_path, out):
        source = IncrementalSource(spark, tmp_path, "raw_files")
        batches = iter(
            [
                [make_raw_file("a", "[]")],
                [make_raw_file("b", to_json_array(reading(1)))],
                [],
            ]
        )

        def open_files():
            source.deliver(next(batches))
            return read_table(spark, str(tmp_path), "raw_files")

        report = self.run(spark, open_files, out)
        assert (report.run_status, report.n_files, report.n_readings) == (
            "SUCCESS",
            2,
            1,
        )

    def test_run_fails_after_three_attempts(self, spark, out):
        open_files = Mock(side_effect=OSError("no such folder"))
        report = self.run(spark, open_files, out)
        assert open_files.call_count == 3
        assert (report.run_status, report.failure) == (
            "FAILED",
            "input check: no such folder",
        )
        assert not analytics.zone_table(spark, out).exists()

    def test_run_fails_when_output_validation_fails(self, spark, raw, out):
        with patch.object(scheduled, "publish_analytics"):
            report = self.run(spark, lambda: read_raw_files(spark, raw), out)
        assert (report.run_status, report.n_readings) == ("FAILED", 3)
        assert report.failure.startswith("validation")

    def test_keeps_one_report_per_scheduled_time(self, spark, raw, out):
        self.run(spark, Mock(side_effect=OSError()), out, at(hours=1))
        self.run(spark, Mock(side_effect=OSError()), out)
        self.run(spark, lambda: read_raw_files(spark, raw), out)
        reports = read_published(spark, f"{out}/run_reports").select(
            "scheduled_at", "run_status"
        )
        assert_same_rows(reports, [(START, "SUCCESS"), (at(hours=1), "FAILED")])


class TestEndToEnd:
    @staticmethod
    def queue(spark, size):
        rows = [
            make_measurement(n, zone_name=None, occupancy_pct=None) for n in range(size)
        ]
        return create_input_df(spark, rows, "sensor_measures")

    def test_rerun_after_ingestion_failure_is_idempotent(self, spark, out):
        with (
            patch.object(Folder, "add_load", side_effect=OSError("stopped")),
            pytest.raises(Exception, match="stopped"),
        ):
            run_end_to_end(self.queue(spark, 3), out)
        for _ in range(2):
            assert_same_rows(
                run_end_to_end(self.queue(spark, 3), out), [(None, 3, 30, None)]
            )

    def test_count_mismatch_between_stages_raises(self, spark, out):
        run_end_to_end(self.queue(spark, 3), out)
        with pytest.raises(ReadingCountMismatchError, match="'source': 4, 'topic': 3"):
            run_end_to_end(self.queue(spark, 4), out)


class TestRawMaintenance:
    def test_backfill_writes_each_measurement_once_in_order(self, spark, tmp_path):
        rows = [make_measurement(n, vehicle_count=n) for n in range(23)]
        measurements = create_input_df(spark, rows, "sensor_measures")
        for _ in range(2):
            land_arrays(pack_measurements(measurements), str(tmp_path), Load("history"))
        lines = read_raw_files(spark, str(tmp_path)).collect()
        arrays = [json.loads(line.file_text) for line in lines]
        counts = sorted([item["vehicleCount"] for item in array] for array in arrays)
        assert counts == [list(range(10)), list(range(10, 20)), [20, 21, 22]]

    def test_scan_preserves_text_of_rejected_records(self, spark, raw, out):
        elements = raw_maintenance.scan_files(read_raw_files(spark, raw), out)
        expected = [(True, "17"), (True, '[{"zone":'), *[(False, None)] * 3]
        assert_same_rows(elements.select("rejected", "rejected_text"), expected)

    def test_compaction_is_idempotent(self, spark, raw, out):
        for _ in range(2):
            report = raw_maintenance.compact_raw_zone(read_raw_files(spark, raw), out)
            assert_same_rows(report, [(START.date(), 2, 3, 2, 20)])
        rejects = read_published(spark, f"{out}/raw_rejects").drop("file_name")
        assert_same_rows(rejects, [(2, "17"), (-1, '[{"zone":')])
        assert read_raw_files(spark, raw).count() == 3

    def test_compacts_each_file_once_regardless_of_mtime(self, spark, raw, out):
        incremental.compact_new_folder_files(spark, raw, out)
        Path(raw, "restored.json").write_text(
            to_json_array(reading(1), reading(2, road_id="r2"))
        )
        os.utime(Path(raw, "restored.json"), (0, 0))
        report = incremental.compact_new_folder_files(spark, raw, out)
        assert_same_rows(report, [(START.date(), 1, 2, 3, 30)])
        assert incremental.compact_new_folder_files(spark, raw, out).isEmpty()


class TestIncrementalTables:
    @staticmethod
    def files(spark, **texts):
        return create_input_df(
            spark,
            [make_raw_file(name, text) for name, text in texts.items()],
            "raw_files",
        )

    def test_merges_each_file_once_despite_failed_commit(self, spark, out):
        one_reading = to_json_array(reading(1))
        two_readings = to_json_array(jammed(2), jammed(3))
        incremental.merge_new_files(self.files(spark, a=one_reading), out)
        with fail_before_commit(), pytest.raises(OSError, match="stopped"):
            incremental.merge_new_files(self.files(spark, b=two_readings), out)
        assert (
            read_published(spark, f"{out}/running_zone_stats").first().n_readings == 1
        )

        for _ in range(2):
            table = incremental.merge_new_files(
                self.files(spark, a=one_reading, b=two_readings, c=one_reading), out
            )
            actual = table.select("n_readings", "new_readings", "avg_occupancy")
            assert_same_rows(actual, [(4, 3, 55.0)])

    def test_merge_reads_only_new_files_after_folder_is_moved(self, spark, raw, out):
        land_arrays(self.files(spark, a=to_json_array(reading(1))), raw, Load("old"))
        assert incremental.merge_new_folder_files(spark, raw, out).count() == 2
        moved_dir = Path(raw).rename(f"{raw} moved")
        (moved_dir / "new [1]*.json").write_text(
            to_json_array(reading(3)).replace(",", ",\n")
        )
        land_arrays(
            self.files(spark, a=to_json_array(reading(1))), str(moved_dir), Load("a/b")
        )

        with patch.object(
            incremental, "file_readings", wraps=incremental.file_readings
        ) as parse_spy:
            for _ in range(2):
                table = incremental.merge_new_folder_files(spark, str(moved_dir), out)
        (((opened_files,), _),) = parse_spy.call_args_list
        assert len(opened_files.inputFiles()) == 2
        assert_same_rows(table.select("n_readings", "new_readings"), [(5, 2), (1, 0)])

    def test_ledger_folder_count_stays_bounded_across_merges(
        self, spark, out, monkeypatch
    ):
        monkeypatch.setattr("roadpulse.sources.published._GENERATION_SIZE", 2)
        for name in "abcd":
            incremental.merge_new_files(self.files(spark, **{name: "[]"}), out)
        ledger = PublishedTable(spark, f"{out}/merged_files")
        assert (len(ledger.current_folders()), ledger.read().count()) == (1, 4)
        assert len(PublishedTable(spark, f"{out}/running_zone_stats").loads()) == 1

    def test_sensor_state_upsert_ignores_late_readings(self, spark, out):
        first_batch = [reading(1, sensor_id="late"), reading(2, sensor_id="newer")]
        second_batch = [
            reading(3, at(seconds=-1), sensor_id="late"),
            reading(4, sensor_id="newer"),
            reading(5, sensor_id="new"),
        ]
        incremental.upsert_sensor_state(create_input_df(spark, first_batch), out)
        with fail_before_commit(), pytest.raises(OSError, match="stopped"):
            incremental.upsert_sensor_state(create_input_df(spark, second_batch), out)
        state = incremental.upsert_sensor_state(
            create_input_df(spark, second_batch), out
        )
        rerun_state = incremental.upsert_sensor_state(
            create_input_df(spark, second_batch), out
        )
        expected = [(1, "unchanged"), (4, "updated"), (5, "inserted")]
        assert_same_rows(state.select("seq", "outcome"), expected)
        assert_same_rows(rerun_state.drop("outcome"), state.drop("outcome"))

    def test_load_restates_only_affected_days_once(self, spark, out):
        incremental.restate_days(
            create_input_df(spark, [reading(1), reading(2, at(days=1))]), out, "first"
        )
        for _ in range(2):
            table = incremental.restate_days(
                create_input_df(spark, [jammed(3)]), out, "late"
            )
        assert_same_rows(
            table.select("event_date", "n_readings", "avg_occupancy", "written_by"),
            [(date(2026, 1, 5), 2, 55.0, "late"), (date(2026, 1, 6), 1, 20.0, "first")],
        )

    def test_backfill_rerun_overwrites_only_affected_runs(self, spark, out):
        around_midnight = create_input_df(
            spark, [reading(1, at(hours=15)), reading(2, at(hours=16))]
        )
        incremental.backfill_runs(around_midnight, out)
        rerun_readings = create_input_df(
            spark, [reading(3, at(hours=18), zone_name="south")]
        )
        runs = incremental.backfill_runs(rerun_readings, out).select(
            "run_ts", "zone_name", "n_readings"
        )
        assert_same_rows(runs, [(at(hours=16), "north", 1), (at(hours=21), "south", 1)])


def test_publish_dashboard_overwrites_previous_panels(spark, out):
    initial_panels = dashboard.publish_dashboard(
        series_snapshot(create_input_df(spark, [jammed(1)])), out
    )
    assert sorted(row.panel for row in initial_panels.collect()) == sorted(
        dashboard.DASHBOARD_PANELS
    )
    dashboard.publish_dashboard(series_snapshot(create_input_df(spark, [])), out)
    panels = read_published(spark, f"{out}/dashboard_panels")
    assert_same_rows(panels, [("congested", None, None, None, 0.0)])


def test_upsert_minute_summaries_is_idempotent(spark, awkward_dir, out):
    samples = read_table(spark, awkward_dir, "gauge_samples")
    first_result = dashboard.upsert_minute_summaries(samples, out)
    assert_same_rows(
        dashboard.upsert_minute_summaries(samples.filter("exporter = 'a'"), out),
        first_result,
    )


def test_every_reading_is_either_clean_or_quarantined(spark, awkward_dir, out):
    readings = read_table(spark, awkward_dir, "readings")
    clean, quarantine, failures = quality.screen_readings(readings, out)
    assert_same_rows(
        clean.union(quarantine.select(*clean.columns)), readings.distinct()
    )
    for check, n_failed in failures.collect():
        assert n_failed == quarantine.filter(check).count() > 0


def test_screening_limits_task_size_and_drops_only_exact_duplicates(spark, out):
    valid_rows = [*map(reading, range(4000)), reading(1, road_id="r2")]
    invalid_rows = [reading(2, road_id=None), reading(4000, vehicle_count=-1)]
    readings = create_input_df(
        spark,
        [
            *valid_rows,
            *valid_rows[:50],
            *[reading(7)] * 2000,
            *invalid_rows,
            *invalid_rows,
        ],
    )
    with settings(
        spark, {ROWS_PER_TASK_SETTING: "200", MAX_ROWS_PER_KEY_SETTING: "1000"}
    ):
        clean, quarantine, _ = quality.screen_readings(readings, out)
    assert_same_rows(clean, create_input_df(spark, valid_rows))
    assert_same_rows(
        quarantine.select(*clean.columns), create_input_df(spark, invalid_rows)
    )
    assert max(count_rows_per_file(f"{out}/{quality.CLEAN_TABLE}").values()) < 300
